"""Near-duplicate detection with SimHash and an anchor-point similarity join (Afrati et al., 2012).

Two fingerprints within Hamming distance ``d`` differ in at most ``t = d // 2`` bits in one of their 32-bit halves.
The anchors of a half are the codewords of a Hamming code with one free bit, whose covering radius is 1. Each
fingerprint is replicated to every anchor within ``1 + t`` bits; the nearest is its *home* anchor, flagged by
``resides``. By the triangle inequality it then reaches the home anchor of each of its neighbours, so the join is
exact. For ``d`` of 2 or 3 that takes 33 replicas, spread over 2 ** 28 anchors.

Fingerprints are deduplicated first, hot anchors are split into tiles, and tasks emit spanning stars instead of
all pairs. As a result, neither exact duplicates nor dense clusters of near duplicates can overload a task.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    isnull,
    pmod,
    struct,
    xxhash64,
)

from oddsmith.llm.components import connected_components, local_components
from oddsmith.llm.corpus import (
    with_row_key,
    ragged_range,
    row_key,
    slice_bounds,
    slice_text_batches,
    select_texts,
)
from oddsmith.operators.lookups import join_lookup, salted_join
from oddsmith.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# An anchor with more replicas than this is split into blocks, and each pair of blocks (a tile) is compared separately.
BLOCK_ROWS = 4096

_SAMPLES_PER_BLOCK = 32
_PAIRS_AT_ONCE = 1_000_000
# Matches a chunk of up to 64 KiB of text, extended to the end of its last word.
_STRETCH = re.compile(rb"(?s).{1,65536}\S*")
# Parity-check masks of the Hamming code: check j covers the bits whose position has bit j set.
_CHECKS = (0xAAAAAAAA, 0xCCCCCCCC, 0xF0F0F0F0, 0xFF00FF00, 0xFFFF0000)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, including those of texts with no words.
    Rows that share an id are treated separately. A group whose ids are all null has a null ``component_id``.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = salted_join(
        members, component_ids, ["root"], spread_by=["doc_id", "text_hash"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest id, nulls last."""
    first_row = F.min(struct(isnull("doc_id"), "doc_id", row_key().alias("key")))
    keys_to_keep = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(first_row["key"].alias("key"))
    )
    # Duplicate rows share a key. Spark deduplicates them map-side, before the only shuffle of the texts.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        with_row_key(docs).withColumn("number", row_number).filter("number = 1")
    )
    return deduplicated.join(keys_to_keep.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``node``, ``link``) giving the same components as all ``fingerprint`` pairs within the distance."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be 0 to 7")
    distinct = fingerprints.select("fingerprint").distinct()
    flips = anchor_flips(1 + max_distance // 2)

    def replicate(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_replicate_to_tiles, flips=flips),
            "anchor int, fingerprint long, resides boolean",
        )

    # Sampling only affects how finely anchors are split, never which pairs are compared.
    row_hash = xxhash64("fingerprint")
    sample_every = max(BLOCK_ROWS // _SAMPLES_PER_BLOCK, 1)
    sample_counts = (
        replicate(distinct.filter(pmod(row_hash, sample_every) == 0))
        .groupBy("anchor")
        .count()
    )
    hot_anchors = sample_counts.selectExpr(
        "anchor", f"ceil(count * {sample_every} / {BLOCK_ROWS}) as blocks"
    ).filter("blocks > 1")

    tiled = (
        join_lookup(
            replicate(distinct), hot_anchors, ["anchor"], spread_by=["fingerprint"]
        )
        .fillna({"blocks": 1})
        .select(
            "*",
            pmod(row_hash, "blocks").alias("own"),
            explode(expr("sequence(0, blocks - 1)")).alias("other"),
        )
        .selectExpr(
            "xxhash64(anchor, least(own, other), greatest(own, other)) as tile",
            "fingerprint",
            "resides",
        )
    )
    by_tile = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return by_tile.mapInArrow(
        partial(_compare_within_tiles, max_distance=max_distance),
        "node long, link long",
    )


def anchor_flips(radius: int) -> list[list[int]]:
    """Return, for each syndrome, all XOR masks of up to ``radius`` bits that yield an anchor, fewest bits first."""
    flips = [[] for _ in range(32)]
    for n_bits in range(radius + 1):
        for bits in combinations(range(32), n_bits):
            flips[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return flips


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk, so the words of a long text are never all in memory."""
    words, is_short = [], True
    for chunk in _STRETCH.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk[0].lower().split()
        is_short &= len(words) < size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if is_short and words:
        yield [b" ".join(words)]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, text hash, fingerprint and ``root``, the smallest fingerprint in its group."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = [
                simhash(text, shingle_words)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    hashed = materialize(
        select_texts(docs).mapInArrow(
            hash_texts, "doc_id long, text_hash long, fingerprint long"
        )
    )
    roots = connected_components(hamming_links(hashed, max_distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = salted_join(
        hashed, roots, ["fingerprint"], spread_by=["doc_id", "text_hash"]
    )
    return materialize(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _replicate_to_tiles(
    batches: Iterable[pa.RecordBatch], flips: list[list[int]]
) -> Iterator[pa.RecordBatch]:
    flip_counts = np.array([len(masks) for masks in flips])
    all_flips = np.concatenate(flips)
    flip_starts = np.cumsum(flip_counts) - flip_counts
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for side in (0, 1):
            half = fingerprints >> (32 * side) & 0xFFFFFFFF
            syndrome = sum(
                (np.bitwise_count(half & check) & 1) << j
                for j, check in enumerate(_CHECKS)
            )
            row_idx = np.repeat(np.arange(len(fingerprints)), flip_counts[syndrome])
            flip_idx = ragged_range(flip_starts[syndrome], flip_counts[syndrome])
            # Flipping a parity-checked bit never yields a codeword, so the two halves' anchor ids cannot collide.
            anchors = (half[row_idx] ^ all_flips[flip_idx] ^ 2 * side).astype(np.int32)
            is_home = flip_idx == flip_starts[syndrome][row_idx]
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "fingerprint": fingerprints[row_idx],
                    "resides": is_home,
                }
            )


def _compare_within_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's home fingerprints with all its fingerprints, a bounded number of pairs at a time."""
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        home_rows = np.flatnonzero(batch["resides"].to_numpy(zero_copy_only=False))
        tile_starts = tiles.searchsorted(tiles[home_rows])
        tile_sizes = tiles.searchsorted(tiles[home_rows], side="right") - tile_starts
        nodes = roots = np.empty(0, np.int64)
        for start, end in slice_bounds(tile_sizes, _PAIRS_AT_ONCE):
            left = np.repeat(fingerprints[home_rows[start:end]], tile_sizes[start:end])
            right = fingerprints[
                ragged_range(tile_starts[start:end], tile_sizes[start:end])
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            nodes, roots = local_components(
                np.append(nodes, left[is_match]), np.append(roots, right[is_match])
            )
        yield pa.record_batch({"node": nodes, "link": roots})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = tiles.searchsorted(tiles[-1])
        yield batch.slice(0, last_tile_start)
        pending = [batch.slice(last_tile_start)]
    yield from pending
