"""Toxicity scores for whole documents, from a recurrent network trained on a bounded labelled sample.

Scoring takes a single pass with no shuffle. See :mod:`oddsmith.llm.toxicity_model` for the network.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from oddsmith.llm import toxicity_model
from oddsmith.llm.corpus import SLICE_BYTES, map_text_scores, select_texts
from oddsmith.llm.toxicity_model import ToxicityModel
from oddsmith.llm.words import split_words
from oddsmith.workspace import create_small_df

THRESHOLD = 0.7

# Texts larger than this fraction of their class's byte budget are sampled last, from whatever budget remains.
MAX_SHARE = 0.02


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 1500,
    max_bytes: int = 5_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``). Text is the only model input.

    For each class, up to ``max_docs`` ids are sampled by hash, and their full texts are added until ``max_bytes`` is
    reached, very long ones last. Null labels are ignored, and an id with both labels counts as toxic. Exact and
    near duplicates count once. With no toxic examples, every text scores near 0.
    """
    doc_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    by_label = (
        doc_labels.filter(col("toxic") == label).orderBy(sample_key).limit(max_docs)
        for label in (0, 1)
    )
    sampled_labels = create_small_df(
        docs.sparkSession,
        DataFrame.union(*by_label).collect(),
        "doc_id long, toxic int",
    )

    is_long = col("size") > MAX_SHARE * max_bytes
    cumulative_window = Window.partitionBy("toxic").orderBy(
        is_long, xxhash64(lit(seed), "text"), "text"
    )
    sample = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text", octet_length("text").alias("size"))
        .filter(col("size") <= max_bytes)
        .distinct()
        .select("toxic", F.sum("size").over(cumulative_window).alias("used"), "text")
        .filter(col("used") <= max_bytes)
    )
    rows = sorted(sample.collect())
    toxic_rate = doc_labels.agg(avg("toxic")).first()[0] or 0.0
    clean, toxic = (
        filter_near_duplicates([row.text for row in rows if row.toxic == label])
        for label in (0, 1)
    )
    return toxicity_model.train(
        clean + toxic, [0] * len(clean) + [1] * len(toxic), toxic_rate, seed
    )


def filter_near_duplicates(texts: list[str]) -> list[str]:
    """Drop texts for which more than half of the five-word shingles occur in earlier texts.

    Otherwise many near duplicates of one toxic text would make all its harmless words look predictive.
    """
    if not texts:
        return texts
    shingles = [split_words(pa.array([text])).grams(range(5)) for text in texts]
    counts = np.array([len(text_shingles) for text_shingles in shingles])
    text_idx = np.repeat(np.arange(len(texts)), counts)
    _, first_idx, inverse = np.unique(
        np.concatenate(shingles), return_index=True, return_inverse=True
    )
    is_duplicate = (
        np.bincount(text_idx, text_idx[first_idx][inverse] != text_idx, len(texts))
        > counts / 2
    )
    return [texts[i] for i in np.flatnonzero(~is_duplicate)]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 at or above ``threshold``.

    Texts are never truncated. Null and empty texts get the same low score. Duplicate rows and null ids are
    scored like any others, other columns are ignored, and empty input gives empty output.
    """
    scored = select_texts(docs).select(
        "doc_id", _score_column(docs, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns. Null and empty texts are kept."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.as_arrays())
    return map_text_scores(
        lambda batch: ToxicityModel.from_arrays(broadcast_model.value).score(batch),
        2 * SLICE_BYTES,
    )
