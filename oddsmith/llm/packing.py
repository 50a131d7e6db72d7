"""Pack documents into training sequences of several allowed lengths, splitting only those that exceed the longest.

Uses best-fit decreasing bin packing with variable bin sizes and costs (Crainic et al., 2011). Chunks are processed
longest first. Each is assigned to the open sequence, of any length, that it leaves with the least free space. If
it fits in none, a new sequence is opened with the lowest cost per token among the lengths that fit. Finally, every
sequence is downsized to the cheapest length that holds its contents.

Documents are hash-partitioned into shards, so each shard has the corpus's length distribution and packs about as
efficiently as the full corpus would. The text is shuffled once, before tokenization.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from oddsmith.llm.corpus import (
    to_list_array,
    ragged_range,
    slice_bounds,
    slice_text_batches,
    select_texts,
)
from oddsmith.llm.tokens import ENCODE_BYTES, Encoder, broadcast_tokenizer

# Training cost per sequence, in tokens: a fixed overhead, the sequence length, and a quadratic attention term.
COSTS = {
    length: 64 + length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}
END_OF_TEXT = 50256

DOCS_PER_SHARD = 4096
# Past this limit, shards grow in size instead. A task packs one pool at a time, so its memory stays bounded.
MAX_SHARDS = 200_000
POOL_TOKENS = 8_000_000

_TOKENS_PER_BATCH = 1_000_000
_SCHEMA = "capacity int, n_tokens int, doc_ids array<long>, doc_offsets array<long>, lengths array<int>, token_ids array<int>"


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = COSTS,
    end_id: int = END_OF_TEXT,
    tokenizer_path: str | None = None,
    docs_per_shard: int = DOCS_PER_SHARD,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence. ``costs`` maps each allowed sequence length to its cost.

    Each row has a ``sequence_id``, a ``capacity``, and ``n_tokens`` unpadded ``token_ids``. ``doc_ids``,
    ``doc_offsets`` and ``lengths`` give the source document and token range of each chunk. Every token appears
    exactly once. Documents end with ``end_id``, so an empty document is a single token. A document over the maximum
    length is split into chunks of that length plus a remainder. Duplicate rows are all packed. The result is
    independent of input order and partitioning, and empty input produces no sequences.

    Chunks can share a sequence only within the same shard of about ``docs_per_shard`` documents and the same pool
    of about ``pool_tokens`` tokens. Larger values reduce padding slightly but use more memory.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs needs at least one length, and lengths must be positive"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    if (
        not 0
        <= end_id
        < Tokenizer.from_str(tokenizer.value["definition"]).get_vocab_size()
    ):
        raise ValueError(f"the tokenizer has no id {end_id}; pass its own end_id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_batches = (
            _pieces(
                batch["doc_id"],
                Encoder.on_worker(tokenizer).encode(batch["text"], end_id),
                max(costs),
            )
            for batch in slice_text_batches(batches, ENCODE_BYTES)
        )
        for pool in _pool_batches(chunk_batches, pool_tokens):
            yield from _pack_pool(pool, costs)

    n_shards = min(max(math.ceil(docs.count() / docs_per_shard), 1), MAX_SHARDS)
    keyed_df = select_texts(docs).select(
        "doc_id", "text", xxhash64("doc_id", "text_hash").alias("draw")
    )
    sequences_df = (
        keyed_df.repartition(n_shards, "draw")
        .sortWithinPartitions("draw")
        .mapInArrow(pack_partition, _SCHEMA)
    )
    return sequences_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def best_fit_pack(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each chunk's bin and each bin's final capacity. Ties go to the earlier chunk or bin, or smaller size."""
    sizes_by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, size))
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    assignments = [0] * len(lengths)
    loads = []
    open_bins = []
    for chunk_id in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[chunk_id]
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = next(size for size in sizes_by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        assignments[chunk_id] = bin_id
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return assignments, [
        next(size for size in sizes_by_cost if size >= load) for load in loads
    ]


def _pieces(doc_ids: pa.Array, ids: pa.ListArray, max_length: int) -> pa.RecordBatch:
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64)
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
    offsets = ragged_range(np.zeros_like(chunk_counts), chunk_counts) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - offsets, max_length).astype(
        np.int32
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "offset": offsets,
        "length": lengths,
        "ids": to_list_array(ids.values, lengths),
    }
    return pa.record_batch(columns)


def _pool_batches(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += len(batch["ids"].values)
        if n_tokens >= pool_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pool: pa.RecordBatch, costs: Mapping[int, float]
) -> Iterator[pa.RecordBatch]:
    lengths = pool["length"].to_numpy()
    assignments, capacities = best_fit_pack(lengths.tolist(), costs)
    chunk_counts = np.bincount(assignments)
    loads = np.bincount(assignments, lengths).astype(np.int32)
    order = np.argsort(assignments, kind="stable")
    bin_offsets = np.append(0, np.cumsum(chunk_counts))
    for start, end in slice_bounds(loads, _TOKENS_PER_BATCH):
        chunks = pool.take(order[bin_offsets[start] : bin_offsets[end]])
        yield pa.record_batch(
            {
                "capacity": pa.array(capacities[start:end], pa.int32()),
                "n_tokens": loads[start:end],
                "doc_ids": to_list_array(chunks["doc_id"], chunk_counts[start:end]),
                "doc_offsets": to_list_array(chunks["offset"], chunk_counts[start:end]),
                "lengths": to_list_array(chunks["length"], chunk_counts[start:end]),
                "token_ids": to_list_array(chunks["ids"].flatten(), loads[start:end]),
            }
        )
