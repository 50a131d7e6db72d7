"""Select documents that resemble a target distribution using importance resampling (Xie et al., 2023).

A generative model over hashed word unigrams and bigrams is fitted to both the target and the raw text. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

Both models count every n-gram but downweight those from long documents. Otherwise a few very long documents
would determine which languages and topics resemble the target. For the same reason, exact duplicates are
counted once and near duplicates share the weight of a single text.

There are five passes: one to detect duplicates, two to fit, one to find the k-th key and one to filter. Only
duplicated texts are shuffled, unless their hashes are too large to broadcast, in which case all texts are
shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from oddsmith.llm.corpus import (
    map_text_scores,
    slice_text_batches,
    select_texts,
    sanitized_text,
)
from oddsmith.llm.families import near_duplicate_counts, sketch_documents
from oddsmith.llm.words import split_words, top_bits
from oddsmith.operators.lookups import materialize_lookup, is_broadcastable
from oddsmith.workspace import materialize

BUCKET_BITS = 16
# Pseudocount added to every bucket, which shrinks the ratio of a rare n-gram towards 1.
SMOOTHING = 10.0
# A document is target-like unless its raw log-likelihood is higher by more than this many nats per n-gram.
TOLERANCE = 0.1
# Document length at which n-grams get half weight, so even a book weighs only about as much as two such documents.
HALF_LIFE_WORDS = 300

# Two extra buckets: bigrams that repeat the bigram two words earlier (as in keyword stuffing), and end of text.
_STUTTER, _END, _BUCKETS = range(2**BUCKET_BITS, 2**BUCKET_BITS + 3)
_SELECTION_BINS = 4096
# Fixed-point scale for counts. Summing integers keeps the totals independent of row order.
_COUNT_PARTS = 2**20


@dataclass(frozen=True)
class Resampling:
    """A sample. ``weights`` has each input row's ``doc_id``, ``n_grams``, ``log_weight``, ``key`` and ``selected``."""

    weights: DataFrame
    documents: DataFrame


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, max_target_docs: int = 200_000
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target to its probability in all of ``docs``.

    A text is in the target if any of its rows has a ``doc_id`` in ``target_ids``. The target is capped at the
    ``max_target_docs`` texts with the smallest hashes; the raw model uses every text. Both models deduplicate
    texts, so additional duplicates, labelled or not, don't change the ratios. A near-duplicate group also counts
    roughly once, and is in the target if any member is. If the target is empty, all ratios are 1.
    """
    ids_df = target_ids.select(col("doc_id").cast("long").alias("doc_id")).distinct()
    hashes_df = materialize(sketch_documents(docs))
    target_hashes_df = materialize(
        hashes_df.join(ids_df, "doc_id", "left_semi").select("text_hash").distinct()
    )
    # Prefilter the hashes so that each task doesn't send all its rows to the single task that applies the limit.
    uniform_hash = col("text_hash") / 2.0**64 + 0.5
    fraction = 2 * max_target_docs / max(target_hashes_df.count(), 1)
    target_df = (
        target_hashes_df.filter(uniform_hash <= fraction)
        .orderBy("text_hash")
        .limit(max_target_docs)
        .withColumn("mark", lit(True))
    )
    target_df = broadcast(materialize(target_df))
    sketches_df = (
        hashes_df.select("text_hash", "draws")
        .distinct()
        .join(target_df, "text_hash", "left")
    )
    groups_df = materialize_lookup(
        near_duplicate_counts(
            materialize(sketches_df.withColumn("is_marked", isnotnull("mark")))
        )
    )
    joined_df = (
        _distinct_texts(docs, hashes_df)
        .join(target_df, "text_hash", "left")
        .join(groups_df, "text_hash", "left")
    )
    labelled_df = joined_df.selectExpr(
        "text",
        "(mark or family_is_marked) is true as in_target",
        "nvl(family_size, 1) as kin",
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "bucket long, raw long, target long"
    )
    totals = partial_counts_df.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, *counts = (column.to_numpy() for column in totals.columns)

    raw_counts, target_counts = (
        np.bincount(buckets, bucket_counts, _BUCKETS) / _COUNT_PARTS
        for bucket_counts in counts
    )
    # Leave-one-out correction: the n-gram being scored is in the raw counts and must not penalize its own document.
    expected_counts = (
        np.maximum(raw_counts - 1, 0) * target_counts.sum() / max(raw_counts.sum(), 1)
    )
    return np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, size: int | None = None, seed: int = 0
) -> Resampling:
    """Sample ``size`` documents using Gumbel top-k.

    By default, sampling continues until the number of distinct texts selected with all their duplicates equals the
    number of target-like texts (see ``TOLERANCE``). This stops duplicates of one text from displacing other texts.

    The noise is a hash of the seed, id and text, so reruns and task retries produce the same sample. Duplicate rows
    share a key and are selected together, which is the only way the sample can exceed ``size``. A text with no
    words has weight 0 (a log weight of negative infinity) and is never selected.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def add_log_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            n_grams, log_weight = compute_log_weights(
                batch["text"], broadcast_ratios.value
            )
            metadata = batch.drop_columns("text")
            yield metadata.append_column("n_grams", pa.array(n_grams)).append_column(
                "log_weight", pa.array(log_weight)
            )

    with_noise_df = select_texts(docs).select(
        "doc_id", "text_hash", _gumbel_noise(seed).alias("noise"), "text"
    )
    weighted_df = with_noise_df.mapInArrow(
        add_log_weights,
        "doc_id long, text_hash long, noise double, n_grams long, log_weight double",
    )
    keyed_df = materialize(
        weighted_df.withColumn("key", expr("log_weight + noise")).drop("noise")
    )
    weights_df = keyed_df.drop("text_hash")
    candidates_df = keyed_df.filter("n_grams > 0")
    if size is None:
        is_target_like = bool_or(
            col("log_weight") >= -TOLERANCE * col("n_grams")
        ).alias("is_alike")
        candidates_df = materialize(
            candidates_df.groupBy("text_hash").agg(
                F.min("key").alias("key"), is_target_like
            )
        )
        size = candidates_df.filter("is_alike").count()
    cutoff = kth_largest(candidates_df.select("key"), size)

    key = map_text_scores(
        lambda texts: compute_log_weights(texts, broadcast_ratios.value)[1]
    ) + _gumbel_noise(seed)
    return Resampling(
        weights_df.withColumn("selected", col("key") >= cutoff),
        docs.filter(key >= cutoff),
    )


def compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram count and the sum of its n-grams' log ratios."""
    unigrams, bigrams, n_words = hash_ngrams(texts)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    sums = np.bincount(
        text_indices, log_ratios[unigrams] + log_ratios[bigrams], len(texts)
    )
    return 2 * n_words, np.where(n_words > 0, sums, -np.inf)


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram starting at each word, and each text's word count."""
    words = split_words(texts, keep_symbols=True)
    bigram_hashes = words.grams((0, 1))
    n_words = np.diff(words.bounds)
    bigrams = np.empty(len(words.hashes), np.int64)
    bigrams[:-1] = top_bits(bigram_hashes, BUCKET_BITS)
    bigrams[
        words.in_one_text(np.flatnonzero(bigram_hashes[2:] == bigram_hashes[:-2]), 4)
        + 2
    ] = _STUTTER
    bigrams[words.bounds[1:][n_words > 0] - 1] = _END
    return top_bits(words.hashes, BUCKET_BITS), bigrams, n_words


def kth_largest(keys_df: DataFrame, k: int) -> float:
    """Return the exact k-th largest finite ``key``, using iterative histogram refinement to avoid a sort.

    Returns the smallest key if there are fewer than ``k``, and infinity if there are none or ``k`` is below 1.
    """
    low, high, count = keys_df.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if min(k, count) < 1:
        return np.inf
    while low < high and k < count:
        bin_index = floor((col("key") - low) / (high - low) * _SELECTION_BINS).alias(
            "place"
        )
        histogram_df = (
            keys_df.filter(col("key").between(low, high))
            .groupBy(bin_index)
            .agg(F.min("key"), F.max("key"), F.count("*"))
        )
        for _, low, high, count in sorted(histogram_df.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low


def _distinct_texts(docs: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``text_hash``. ``hashes_df`` holds the hash of every row of ``docs``."""
    texts_df = select_texts(docs).drop("doc_id")
    duplicate_hashes_df = materialize(
        hashes_df.groupBy("text_hash").count().filter("count > 1").drop("count")
    )
    if not is_broadcastable(duplicate_hashes_df):
        return texts_df.dropDuplicates(["text_hash"])
    unique_df, duplicates_df = (
        texts_df.join(broadcast(duplicate_hashes_df), "text_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _BUCKETS, np.int64)
    for batch in slice_text_batches(batches):
        unigrams, bigrams, n_words = hash_ngrams(batch["text"])
        bucket_offsets = np.repeat(
            batch["in_target"].to_numpy(zero_copy_only=False) * _BUCKETS, n_words
        )
        doc_weights = (
            HALF_LIFE_WORDS / (HALF_LIFE_WORDS + n_words) / batch["kin"].to_numpy()
        )
        scaled_weights = np.repeat(np.round(_COUNT_PARTS * doc_weights), n_words)
        for ngrams in (unigrams, bigrams):
            counts += np.bincount(
                ngrams + bucket_offsets, scaled_weights, len(counts)
            ).astype(np.int64)
    non_target, target = counts.reshape(2, _BUCKETS)
    nonzero_buckets = np.flatnonzero(non_target + target)
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "raw": (non_target + target)[nonzero_buckets],
            "target": target[nonzero_buckets],
        }
    )


def _gumbel_noise(seed: int) -> Column:
    bits = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long"), sanitized_text()), 12
    )
    return -log(-log((bits + 0.5) / 2**52))
