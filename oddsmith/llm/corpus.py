"""Document table conventions and batching utilities shared by all text operators.

A document table has ``doc_id`` and ``text`` columns. Null text is treated as empty, and invalid UTF-8 bytes as
U+FFFD. Ids may be null or duplicated. Other columns are never read, so their names can't collide with an
operator's internal columns, and filters pass them through unchanged.
"""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from oddsmith.operators.lookups import materialize_lookup

# Approximate amount of text a task processes at a time. Longer documents are not split.
SLICE_BYTES = 1024**2

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 128,
}


def sanitized_text() -> Column:
    """Return the ``text`` column as valid, non-null UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``text_hash``. The hash distinguishes different texts that share an id."""
    normalized = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return normalized.withColumn("text_hash", xxhash64("text"))


def row_key(text_hash: Column | str = "text_hash") -> Column:
    """Combine ``doc_id`` and the text hash into one non-null key for joining results back to the source rows."""
    return concat_ws(":", col("doc_id").cast("long"), text_hash)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct alongside its join ``key``."""
    return docs.select(
        row_key(xxhash64(sanitized_text())).alias("key"), struct("*").alias("row")
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents on ``doc_id`` and ``text_hash``. No text is shuffled when ``exclusions`` is small."""
    keys = exclusions.select(row_key().alias("key")).distinct()
    return (
        with_row_key(docs)
        .join(materialize_lookup(keys), "key", "left_anti")
        .select("row.*")
    )


def prefer_small_batches(spark: SparkSession) -> None:
    """Apply the :func:`small_batches` settings for the rest of the session, keeping any sizes already configured.

    Use this for lazy results that the caller evaluates later. Spark's defaults suit short rows, not documents.
    """
    for name, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, str(value)))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet and Arrow batch sizes, since several copies of each batch are held in memory."""
    original_conf = {name: spark.conf.get(name, None) for name in _SMALL_BATCH_CONF}
    try:
        for name, value in _SMALL_BATCH_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, end)`` index ranges whose ``sizes`` sum to roughly ``target_size``."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with roughly ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for start, end in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)
    _release_free_memory()


def map_text_scores(
    score_fn: Callable[[pa.Array], np.ndarray], target_bytes: int = SLICE_BYTES
) -> Column:
    """Return a column with one score per text, applying ``score_fn`` to size-bounded arrays of complete texts."""

    @arrow_udf("double")
    def score_texts(column: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": column})], target_bytes)
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_fn(batch["text"]) for batch in slices)]
            )
        )

    return score_texts(sanitized_text())


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _release_free_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
