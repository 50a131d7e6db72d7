"""Compute the RBF kernel ``exp(-squared distance / width)`` between DataFrames of ``features`` vectors."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from oddsmith.functions.numbers import finite_or_default, literal
from oddsmith.functions.vectors import to_matrix
from oddsmith.operators.lookups import broadcast_if_small
from oddsmith.operators.neighbours import NeighbourIndex, with_ordered_ids
from oddsmith.operators.tiles import map_tiles
from oddsmith.workspace import materialize

# Approximate number of anchors and rows per task. Rows are only blocked when the anchors span multiple blocks.
ANCHOR_BLOCK_SIZE = 4096
ROW_BLOCK_SIZE = 65_536


def filter_valid_vectors(df: DataFrame, length: int) -> DataFrame:
    """Keep rows whose ``features`` array contains exactly ``length`` values, all finite."""
    return df.filter(
        f"size(features) = {length} and forall(features, value -> {finite_or_default('value')} is not null)"
    )


def kernel_matrix(
    df: DataFrame, key: Sequence[str], anchors: DataFrame, width: float
) -> DataFrame:
    """Return the kernel matrix in long format, with the ``key`` columns, ``anchor_id`` and ``kernel``.

    If the anchors fit in one block, they are embedded in a generated expression and ``df`` is not shuffled.
    Otherwise, both inputs are partitioned into blocks.
    """
    key = list(key)
    df = df.select(*key, "features")
    anchors = anchors.select("anchor_id", "features")
    columns = [*df.select(key).dtypes, anchors.dtypes[0], ("kernel", "double")]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns)

    def compute_tile(row_block: pa.Table, anchor_block: pa.Table) -> Iterator[pa.Table]:
        vectors = to_matrix(row_block["features"])
        for anchor_id, anchor in zip(
            anchor_block["anchor_id"], anchor_block["features"]
        ):
            kernel = np.exp(
                -np.square(vectors - anchor.values.to_numpy()).sum(axis=1) / width
            )
            ids = row_block.select(key).append_column(
                "anchor_id", pa.repeat(anchor_id, len(row_block))
            )
            yield ids.append_column("kernel", pa.array(kernel))

    n_anchors = anchors.count()
    if n_anchors <= ANCHOR_BLOCK_SIZE:
        collected_anchors = materialize(
            anchors.selectExpr(
                "collect_list(struct(anchor_id, features as anchor)) as anchors"
            )
        )
        length = (
            collected_anchors.selectExpr("array_size(get(anchors, 0).anchor)").first()[
                0
            ]
            or 0
        )
        # Multiply instead of using pow: Spark's codegen extracts each repeated difference into a small method,
        # whereas pow puts the whole sum in one method that is too large to compile.
        diffs = (f"(features[{i}] - anchor[{i}])" for i in range(length))
        squared_distance = " + ".join(["0D", *(f"{diff} * {diff}" for diff in diffs)])
        pairs = df.withColumn("anchors", collected_anchors.scalar()).selectExpr(
            *key, "features", "inline(anchors)"
        )
        return pairs.selectExpr(
            *key,
            "anchor_id",
            f"exp(-({squared_distance}) / {literal(width)}) as kernel",
        )

    n_anchor_blocks = math.ceil(n_anchors / ANCHOR_BLOCK_SIZE)
    n_row_blocks = max(1, math.ceil(df.count() / ROW_BLOCK_SIZE))
    row_start = pmod(xxhash64(*key), lit(n_row_blocks)) * n_anchor_blocks
    anchor_start = pmod(xxhash64("anchor_id"), lit(n_anchor_blocks))
    return map_tiles(
        df.withColumn(
            "tile", explode(sequence(row_start, row_start + n_anchor_blocks - 1))
        ),
        anchors.withColumn(
            "tile",
            explode(
                sequence(
                    anchor_start,
                    lit(n_anchor_blocks * n_row_blocks - 1),
                    lit(n_anchor_blocks),
                )
            ),
        ),
        n_anchor_blocks * n_row_blocks,
        compute_tile,
        schema,
    )


def top_k_similar(
    df: DataFrame, id_col: str, neighbour_col: str, k: int, width: float
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each unique ``id_col`` value, with ``rank`` and ``kernel``.

    A row is never its own neighbour. The kernel decreases with distance, so an exact nearest-neighbour search
    avoids computing the full matrix.
    """
    points = with_ordered_ids(df.select(id_col, "features"), [id_col])
    neighbours_sql = (
        f"slice(filter(arrays_zip(ids, distances), it -> not it.ids <=> id), 1, {k})"
    )
    return (
        NeighbourIndex.build(points, k + 1, recall=1)
        .search(points, [id_col, "id"], exact=True)
        .selectExpr(id_col, f"posexplode({neighbours_sql}) as (place, near)")
        .join(
            broadcast_if_small(points.select("id", id_col)).toDF("id", neighbour_col),
            expr("near.ids = id"),
        )
        .selectExpr(
            id_col,
            "place + 1 as rank",
            neighbour_col,
            f"exp(-pow(near.distances, 2) / {literal(width)}) as kernel",
        )
    )
