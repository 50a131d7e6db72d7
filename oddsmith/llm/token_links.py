"""Co-occurrence counts of the token ids that two tokenizers assign to the same text in an aligned corpus.

Within an alignment group, every A token is linked to every B token. The links are never enumerated: multiplying
the (A id, group) matrix by the (group, B id) matrix counts them for each id pair. A group with a million identical
tokens on each side therefore costs a single term.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from oddsmith.llm.alignment import LAST, OF_B, code_slices, segment_sums, unpack_codes
from oddsmith.llm.corpus import to_list_array
from oddsmith.llm.sparse import Csr
from oddsmith.workspace import materialize

# Broadcast at most this many of the most frequent pairs, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

_SCORES_SCHEMA = "n_links long, n_best long, count_sum long, _rare array<struct<a_id: int, b_id: int, links: long>>"


class _LinkCounts(NamedTuple):
    """Each text's distinct id ``pairs``, packed into one integer each, and their ``links`` counts, in text order."""

    pairs: np.ndarray
    links: np.ndarray
    pairs_per_text: np.ndarray


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its document frequency ``n_docs`` and total ``n_links``.

    ``is_best`` marks the pairs with the highest ``n_docs`` for their A id, including ties. Every row from
    :func:`~oddsmith.llm.alignment.align_tokens` counts as a document, even a duplicate. Empty input gives no pairs.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in (
            batch["codes"][rows]
            for batch in batches
            for rows in code_slices(batch["codes"])
        ):
            link_counts = _shared_group_links(codes)
            by_pair = pa.table(
                {"pair": link_counts.pairs, "links": link_counts.links}
            ).group_by("pair", use_threads=False)
            yield from by_pair.aggregate(
                [("links", "count"), ("links", "sum")]
            ).to_batches()

    # An A id has at most one row per B id, so each window partition is bounded by the vocabulary size.
    return (
        aligned.select("codes")
        .mapInArrow(count_pairs, "pair long, links_count long, links_sum long")
        .groupBy("pair")
        .agg(F.sum("links_count").alias("n_docs"), F.sum("links_sum").alias("n_links"))
        .selectExpr(
            "int(shiftright(pair, 32)) as a_id",
            f"int(pair % {2**32}) as b_id",
            "n_docs",
            "n_links",
        )
        .withColumn(
            "is_best", col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
        )
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    **derived: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Score how common each row's links are, using stored :func:`pair_counts` from this corpus or another.

    Replaces ``codes`` with ``n_links``, ``n_best`` (the number of links whose pair is ``is_best``) and ``count_sum``
    (the sum of ``n_docs`` over the links), overwriting columns of those names. Pairs missing from ``counts`` add 0.
    Each ``derived`` function maps a batch of codes to a new string column, without another pass or Python process.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and looked up map-side. Only rarer pairs
    go through a shuffle join, so that join has no hot keys. The limit affects the plan, never the result.
    """
    added_schema = StructType.fromDDL(
        ", ".join([*(f"{name} string" for name in derived), _SCORES_SCHEMA])
    )
    passthrough_fields = [
        field
        for field in aligned.schema
        if field.name not in ("codes", "_row", *added_schema.names)
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    freq_bucket = floor(16 * log2("n_docs"))
    buckets, bucket_sizes = np.reshape(
        sorted(counts.groupBy(freq_bucket).count().collect(), reverse=True), (-1, 2)
    ).T
    frequent_pairs = counts.filter(
        freq_bucket.isin(buckets[bucket_sizes.cumsum() <= max_broadcast_pairs].tolist())
    )
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        _as_sorted_arrays(frequent_pairs)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n_docs, is_best = broadcast_counts.value
        for chunk in (
            batch[rows] for batch in batches for rows in code_slices(batch["codes"])
        ):
            link_counts = _shared_group_links(chunk["codes"])
            encoded_pairs = pa.array(link_counts.pairs).dictionary_encode()
            lookup_idx = pairs.searchsorted(encoded_pairs.dictionary.to_numpy())[
                encoded_pairs.indices.to_numpy()
            ]
            is_rare = pairs[lookup_idx] != link_counts.pairs
            matched_links = np.where(is_rare, 0, link_counts.links)
            rare_ids = (
                ids.astype(np.int32)
                for ids in np.divmod(link_counts.pairs[is_rare], 2**32)
            )
            rare_links = pa.StructArray.from_arrays(
                [*rare_ids, link_counts.links[is_rare]], ["a_id", "b_id", "links"]
            )
            terms = (
                link_counts.links,
                matched_links * is_best[lookup_idx],
                matched_links * n_docs[lookup_idx],
                is_rare,
            )
            *sums, n_rare = (
                segment_sums(values, link_counts.pairs_per_text) for values in terms
            )
            leading_arrays = [
                *chunk.select(passthrough_cols).columns,
                *(func(chunk["codes"]) for func in derived.values()),
            ]
            yield pa.record_batch(
                [*leading_arrays, *sums, to_list_array(rare_links, n_rare)],
                [*passthrough_cols, *added_schema.names],
            )

    scored = aligned.select(*passthrough_cols, "codes").mapInArrow(
        score_batches, StructType([*passthrough_fields, *added_schema])
    )
    return (
        scored.drop("_rare")
        if bucket_sizes.sum() <= max_broadcast_pairs
        else _add_rare_link_scores(scored, counts)
    )


def _add_rare_link_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    with_row_ids = materialize(scored.withColumn("_row", monotonically_increasing_id()))
    rare_sums = expr(
        "struct(sum(links * int(is_best)) as n_best, sum(links * n_docs) as count_sum)"
    ).alias("_rare")
    rare_links = with_row_ids.select("_row", inline("_rare")).join(
        counts.hint("merge"), ["a_id", "b_id"]
    )
    joined = with_row_ids.drop("_rare").join(
        rare_links.groupBy("_row").agg(rare_sums).hint("merge"), "_row", "left"
    )
    totals = {
        name: expr(f"{name} + coalesce(_rare.{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return joined.withColumns(totals).drop("_row", "_rare")


def _as_sorted_arrays(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect sorted pairs with their ``n_docs`` and ``is_best``, plus a sentinel that keeps searches in bounds."""
    table = counts.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id as pair", "n_docs", "is_best"
    ).toArrow()
    return tuple(
        map(
            np.append,
            map(np.asarray, table.sort_by("pair").columns),
            (2**63 - 1, 0, False),
        )
    )


def _shared_group_links(packed: pa.Array) -> _LinkCounts:
    codes, lengths = unpack_codes(packed)
    is_b = (codes & OF_B) > 0
    a_codes, b_codes = codes[~is_b], codes[is_b]
    a_group, b_group = (
        np.cumsum(side & LAST) - (side & LAST) for side in (a_codes, b_codes)
    )
    n_groups = np.count_nonzero(a_codes & LAST)
    n_ids = int(codes.max(initial=0) >> 2) + 1

    # The left matrix has one row per distinct (text, A id).
    text_idx = np.repeat(np.arange(len(packed)), lengths - segment_sums(is_b, lengths))
    row_keys, row_idx = np.unique(
        text_idx * n_ids + (a_codes >> 2), return_inverse=True
    )
    product = Csr.of_pairs(row_idx, a_group, len(row_keys), n_groups) @ Csr.of_pairs(
        b_group, b_codes >> 2, n_groups, n_ids
    )
    pairs = (
        np.repeat((row_keys % n_ids) << 32, np.diff(product.starts)) + product.columns
    )
    first_rows = row_keys.searchsorted(np.arange(len(packed) + 1) * n_ids)
    return _LinkCounts(pairs, product.values, np.diff(product.starts[first_rows]))
