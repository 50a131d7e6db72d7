"""Estimate near-duplicate counts per text, so that statistics can count a heavily duplicated text about once.

No pairwise comparison is needed. Each text gets a MinHash signature over its five-word shingles, and near-duplicates
share most signature values. The median corpus frequency of a text's values therefore approximates the size of its
near-duplicate cluster (its family), while a shared passage covering a small part of the text leaves the estimate at 1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    count_if,
    explode,
    get,
    sort_array,
)

from oddsmith.llm.corpus import (
    to_list_array,
    ragged_range,
    slice_text_batches,
    select_texts,
)
from oddsmith.llm.words import mix64, split_words
from oddsmith.operators.lookups import salted_join
from oddsmith.workspace import materialize

SHINGLE_WORDS, DRAWS = 5, 9


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and MinHash signature ``draws`` (empty if it has no full shingle)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        multipliers = mix64(np.arange(1, DRAWS + 1, dtype=np.uint64)) | 1
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            counts = np.maximum(np.diff(words.bounds) - SHINGLE_WORDS + 1, 0)
            shingles = words.grams(range(SHINGLE_WORDS))[
                ragged_range(words.bounds[:-1], counts)
            ]
            offsets = (np.cumsum(counts) - counts)[counts > 0]
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(shingles * multiplier, offsets)
                    for multiplier in multipliers
                ]
            )
            signatures = to_list_array(
                min_hashes.ravel().view(np.int64), DRAWS * (counts > 0)
            )
            yield batch.drop_columns("text").append_column("draws", signatures)

    return select_texts(docs).mapInArrow(
        compute_signatures, "doc_id long, text_hash long, draws array<long>"
    )


def near_duplicate_counts(sketches: DataFrame) -> DataFrame:
    """Return the ``text_hash`` and estimated ``family_size`` of each text that has near-duplicates.

    ``sketches`` must be materialized, with one row per distinct text holding its ``draws`` and an ``is_marked``
    flag. The output column ``family_is_marked`` indicates whether any text in the family is marked.
    """
    min_hashes = sketches.select(
        "text_hash", "is_marked", explode("draws").alias("draw")
    )
    hash_counts = min_hashes.groupBy("draw").agg(
        count("*").alias("size"), bool_or("is_marked").alias("has_mark")
    )
    shared_hashes = salted_join(
        min_hashes,
        materialize(hash_counts.filter("size > 1")),
        ["draw"],
        ["text_hash"],
        "inner",
    )
    median = get(sort_array(collect_list("size"), asc=False), DRAWS // 2).alias(
        "family_size"
    )
    families = shared_hashes.groupBy("text_hash").agg(
        median, (count_if("has_mark") > DRAWS // 2).alias("family_is_marked")
    )
    return families.filter("family_size is not null")
