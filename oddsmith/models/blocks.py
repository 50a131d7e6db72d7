"""Training data cached as dense blocks, for iterative algorithms that repeatedly aggregate over all rows.

The data stays on the executors. Each pass sends the current parameters to the tasks and collects one array whose
size depends only on the model, not on the data.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import SparkContext
from pyspark.sql import DataFrame

from oddsmith.functions.numbers import feature_array
from oddsmith.functions.vectors import to_matrix

BLOCK_ROWS = 2000

# Partial sums are combined by tree aggregation. The fan-in is the number that fit in SUM_BYTES, within these bounds.
SUM_BYTES = 16 * 1024**2
MIN_FAN_IN, FAN_IN = 4, 32

# By default, a task buffers dozens of blocks into one growing Arrow batch before Python receives the first block.
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass(frozen=True)
class Blocks:
    """Rows cached as NumPy blocks. ``dtype`` describes one row: a numeric vector or a structured record."""

    rows: DataFrame
    dtype: np.dtype
    partitions: int

    @property
    def width(self) -> int:
        """The number of values per row."""
        return self.dtype.shape[0]

    def coalesced(self, partitions: int) -> "Blocks":
        """Coalesce the blocks to at most the given number of partitions."""
        return replace(
            self,
            rows=self.rows.coalesce(partitions),
            partitions=min(partitions, self.partitions),
        )

    def converted(
        self,
        transform: Callable[[Iterator[np.ndarray]], Iterator[np.ndarray]],
        dtype: np.dtype,
    ) -> AbstractContextManager["Blocks"]:
        """Apply ``transform`` to each partition's blocks and cache the result. Lost blocks are recomputed."""
        input_dtype = self.dtype

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _encode(block, dtype.base)
                for block in transform(_decode(batches, input_dtype))
            )

        return _persist_blocks(
            Blocks(
                self.rows.mapInArrow(transform_partition, "values binary"),
                dtype,
                self.partitions,
            )
        )

    def sum(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Sum ``statistic`` over all blocks."""
        return self.sum_partitions(
            lambda blocks: sum(map(statistic, blocks), np.zeros(shape)), shape
        )

    def sum_partitions(
        self,
        statistic: Callable[[Iterator[np.ndarray]], np.ndarray],
        shape: Sequence[int],
    ) -> np.ndarray:
        """Sum ``statistic`` over all partitions, passing each one as an iterator of blocks."""
        dtype = self.dtype

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _encode(statistic(_decode(batches, dtype)))

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _encode(sum(_decode(batches), np.zeros(math.prod(shape))))

        sums = self.rows.mapInArrow(aggregate_partition, "values binary")
        count = self.partitions
        fan_in = min(max(SUM_BYTES // (8 * math.prod(shape)), MIN_FAN_IN), FAN_IN)
        while count > fan_in:
            count = math.ceil(count / fan_in)
            shuffled = sums.selectExpr(
                "*", f"spark_partition_id() % {count} as task"
            ).repartitionById(count, "task")
            sums = shuffled.mapInArrow(merge_sums, "values binary")
        with _single_block_batches(self.rows.sparkSession.sparkContext):
            return sum(
                _decode(sums.toArrow().to_batches()), np.zeros(math.prod(shape))
            ).reshape(shape)


def joined(
    blocks: Iterator[np.ndarray], count: int, axis: int = 0
) -> Iterator[np.ndarray]:
    """Concatenate every ``count`` consecutive blocks along ``axis``."""
    return (np.concatenate(batch, axis) for batch in itertools.batched(blocks, count))


def cached_blocks(
    rows: DataFrame, leading_exprs: Sequence[str]
) -> AbstractContextManager[Blocks]:
    """Cache the result of :func:`pack_blocks`. Blocks lost with an executor are recomputed from the stored rows."""
    return _persist_blocks(pack_blocks(rows, leading_exprs))


def pack_blocks(rows: DataFrame, leading_exprs: Sequence[str]) -> Blocks:
    """Pack a non-empty, materialised DataFrame into blocks: the SQL ``leading_exprs`` followed by ``features``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["values"])
            yield from map(
                _encode, np.array_split(matrix, math.ceil(len(matrix) / BLOCK_ROWS))
            )

    vectors = rows.selectExpr(f"{feature_array(leading_exprs)} || features as values")
    dtype = np.dtype((np.float64, (len(vectors.first()[0]),)))
    return Blocks(
        vectors.mapInArrow(pack_partition, "values binary"),
        dtype,
        vectors.rdd.getNumPartitions(),
    )


@contextmanager
def _persist_blocks(blocks: Blocks) -> Iterator[Blocks]:
    try:
        blocks.rows.persist().count()
        yield blocks
    finally:
        blocks.rows.unpersist()


@contextmanager
def _single_block_batches(context: SparkContext) -> Iterator[None]:
    """Use one block per Arrow batch for this thread's jobs only, unless the session sets its own batch size."""
    previous = context.getLocalProperty(_BATCH_SETTING)
    context.setLocalProperty(_BATCH_SETTING, "1")
    try:
        yield
    finally:
        context.setLocalProperty(_BATCH_SETTING, previous)


def _encode(values: np.ndarray, dtype: DTypeLike = np.float64) -> pa.RecordBatch:
    return pa.record_batch({"values": [np.asarray(values, dtype).tobytes()]})


def _decode(
    batches: Iterator[pa.RecordBatch], dtype: DTypeLike = np.float64
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_buffer(), dtype)
        for batch in batches
        for value in batch["values"]
    )
