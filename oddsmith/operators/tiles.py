"""Co-partition bounded-size blocks of two DataFrames for tiled matrix multiplication."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


def map_tiles(
    left: DataFrame, right: DataFrame, n_tiles: int, func: TileFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to the left and right rows of each tile, skipping tiles where either side is empty.

    Both inputs need a ``tile`` column from 0 to ``n_tiles - 1``, and the caller must ensure that each tile fits in
    memory. Unlike a cogroup, which hash-partitions its keys, this runs every tile in its own task: tiles are few
    and expensive, so two in one task would double the running time.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            col("tile").cast("int"), struct(*df.drop("tile").columns).alias(name)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        left_chunks, right_chunks = [], []
        for batch in batches:
            left_chunks.append(batch["left"].drop_null())
            right_chunks.append(batch["right"].drop_null())
        if sum(map(len, left_chunks)) and sum(map(len, right_chunks)):
            blocks = (
                pa.Table.from_struct_array(pa.concat_arrays(chunks))
                for chunks in (left_chunks, right_chunks)
            )
            for table in func(*blocks):
                yield from table.to_batches()

    combined = pack_as_struct(left, "left").unionByName(
        pack_as_struct(right, "right"), allowMissingColumns=True
    )
    return combined.repartitionById(max(n_tiles, 1), "tile").mapInArrow(
        process_partition, schema
    )
