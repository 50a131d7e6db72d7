import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import jobs, quality
from oddsmith.operators import lookups
from oddsmith.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    collect_retained_docs,
)
from tests.support import load, get_query_plan


def buckets_of(text):
    unigrams, bigrams, _ = quality.hash_ngrams(pa.array([text or ""]))
    return [*unigrams.tolist(), *bigrams.tolist()]


def damped_counts(texts):
    counts = collections.Counter()
    for buckets in map(buckets_of, set(texts)):
        weight = quality.HALF_LIFE_WORDS / (quality.HALF_LIFE_WORDS + len(buckets) / 2)
        for bucket in buckets:
            counts[bucket] += round(weight * 2**20) / 2**20
    return counts


def test_weights_match_reference_counts_over_distinct_texts(spark):
    docs = documents(spark, EDGE_CASE_ROWS).repartition(3)
    target_ids = [6, 6, 4, None, 99]
    raw_counts = damped_counts(text for _, text in EDGE_CASE_ROWS)
    target_counts = damped_counts(
        text for doc_id, text in EDGE_CASE_ROWS if doc_id in (4, 6)
    )
    target_fraction = target_counts.total() / raw_counts.total()

    def log_ratio(bucket):
        expected_count = max(raw_counts[bucket] - 1, 0) * target_fraction
        return math.log(
            (target_counts[bucket] + quality.SMOOTHING)
            / (expected_count + quality.SMOOTHING)
        )

    ratios = quality.fit_log_ratios(
        docs, create_small_df(spark, [[doc_id] for doc_id in target_ids], "doc_id long")
    )
    sample = quality.resample(docs, ratios, size=99)

    weights = sort_null_safe(
        sample.weights.select("doc_id", "n_grams", "log_weight").collect()
    )
    ngrams = [(doc_id, buckets_of(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = sort_null_safe(
        (doc_id, len(buckets), sum(map(log_ratio, buckets)) if buckets else -math.inf)
        for doc_id, buckets in ngrams
    )
    assert weights == [
        (doc_id, count, pytest.approx(weight)) for doc_id, count, weight in expected
    ]
    assert collect_retained_docs(sample.documents) == sort_null_safe(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )


def test_samples_documents_in_proportion_to_weight(spark):
    ratios = np.zeros(2**quality.BUCKET_BITS + 2)
    ratios[buckets_of("likely")[0]] = math.log(3)
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "if(id % 2 = 0, 'likely', 'plain') as text"
    )

    sample = quality.resample(docs, ratios, size=800)

    sampled_ids = [row.doc_id for row in sample.documents.collect()]
    assert sorted(sampled_ids) == sorted(
        row.doc_id for row in sample.weights.orderBy("key").tail(800)
    )
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 800 == pytest.approx(
        0.75, abs=0.05
    )
    assert "Exchange" not in get_query_plan(sample.documents)


@pytest.mark.parametrize(
    ("k", "expected"), [(0, math.inf), (2, 2e-9), (4, 1e-9), (6, 0), (99, -1e12)]
)
def test_kth_largest_is_exact_with_ties_and_outliers(spark, k, expected):
    keys_df = create_small_df(
        spark,
        [[key] for key in (1e12, 2e-9, 1e-9, 1e-9, 1e-9, 0.0, -1e12)],
        "key double",
    )
    assert quality.kth_largest(keys_df, k) == expected


def test_resampling_separates_held_out_documents_by_quality(spark, medium_dir):
    docs, labels = (
        jobs.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    ratios = quality.fit_log_ratios(
        docs, labels.filter("quality = 1 and doc_id % 2 = 0")
    )
    selected = dict(
        quality.resample(docs, ratios).weights.select("doc_id", "selected").collect()
    )
    held_out = [row for row in load(medium_dir, "labels") if row["doc_id"] % 2]
    false_positive_rate, recall = (
        np.mean(
            [selected[row["doc_id"]] for row in held_out if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert recall > 0.97 and false_positive_rate < 0.15


def test_long_target_document_does_not_exclude_other_languages(spark):
    rng = random.Random(1)

    def generate_text(language, n_words):
        return " ".join(f"{language}{rng.randrange(50)}" for _ in range(n_words))

    # Two synthetic languages with ten target documents each, plus a very long target document in one of them.
    docs = documents(
        spark,
        [
            (-1, generate_text("a", 50_000)),
            *((n, generate_text("ab"[n % 2], 100)) for n in range(100)),
        ],
    )
    sample = quality.resample(
        docs, quality.fit_log_ratios(docs, docs.filter("doc_id < 20"))
    )
    assert sample.weights.filter("not selected").isEmpty()


def clean_rows():
    # A synthetic language with a 50-word vocabulary.
    rng = random.Random(2)
    return [
        (n, " ".join(f"a{rng.randrange(50)}" for _ in range(100))) for n in range(100)
    ]


@pytest.mark.parametrize(
    "labelled",
    ["doc_id between 0 and 39", "doc_id < 40"],
    ids=["unlabelled", "labelled"],
)
def test_large_duplicate_group_does_not_exclude_clean_documents(spark, labelled):
    rows = clean_rows()
    rows += [(-n, rows[0][1]) for n in range(1, 1000)]
    docs = documents(spark, rows).repartition(3)
    sample = quality.resample(docs, quality.fit_log_ratios(docs, docs.filter(labelled)))
    assert sample.weights.filter("not selected").count() == 0
    assert collect_retained_docs(sample.documents) == sort_null_safe(rows)


@pytest.mark.parametrize(("n_copies", "are_labelled"), [(99, False), (5000, True)])
def test_near_duplicates_do_not_exclude_original_or_high_quality_documents(
    spark, medium_dir, n_copies, are_labelled
):
    texts = {doc["doc_id"]: doc["text"] for doc in load(medium_dir, "documents")}
    high_quality_ids = [
        row["doc_id"] for row in load(medium_dir, "labels") if row["quality"] == 1
    ]
    original_id = next(
        doc_id for doc_id in high_quality_ids if len(texts[doc_id].split()) > 150
    )
    words = texts[original_id].split(" ")
    for n in range(1, n_copies + 1):
        texts[-n] = " ".join(
            [*words[: n % len(words)], f"changed{n}", *words[n % len(words) + 1 :]]
        )
    docs = documents(spark, texts.items())
    target_df = docs.filter(
        docs["doc_id"].isin(high_quality_ids) | (docs["doc_id"] < 0) & are_labelled
    )

    weights = quality.resample(docs, quality.fit_log_ratios(docs, target_df)).weights

    selected = dict(weights.select("doc_id", "selected").collect())
    assert (
        selected[original_id]
        and np.mean([selected[doc_id] for doc_id in high_quality_ids]) >= 0.99
    )


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_duplicates_count_once_in_log_ratios_and_target_limit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = clean_rows()
    duplicates = [
        (doc_id, rows[0][1]) for doc_id in [0, 0, None, None, *range(-500, 0)]
    ]
    dfs = documents(spark, rows), documents(spark, rows + duplicates).repartition(3)
    expected, actual = (
        quality.fit_log_ratios(docs, docs.filter("doc_id < 40"), max_target_docs=30)
        for docs in dfs
    )
    assert expected.any() and np.array_equal(expected, actual)


def test_short_low_quality_duplicates_do_not_displace_clean_documents(spark):
    ratios = np.full(2**quality.BUCKET_BITS + 2, -quality.TOLERANCE / 2)
    ratios[buckets_of("spam")[0]] = -1
    docs = documents(spark, clean_rows() + [(-n, "spam") for n in range(1, 1000)])
    samples = (
        quality.resample(df, ratios) for df in (docs.filter("doc_id >= -1"), docs)
    )
    n_baseline, n_with_duplicates = (
        sample.weights.filter("selected and doc_id >= 0").count() for sample in samples
    )
    assert n_with_duplicates >= n_baseline >= 99


def test_empty_input_returns_empty_sample(spark):
    docs = documents(spark, [])
    ratios = quality.fit_log_ratios(docs, docs)
    sample = quality.resample(docs, ratios)
    assert (
        not ratios.any()
        and sample.weights.isEmpty()
        and collect_retained_docs(sample.documents) == []
    )
