"""Skew-aware running totals, maxima and run lengths over ordered groups.

A standard window sorts an entire group in one task. That works for a team's 80 games a season, but not for the
shared guest team, which grows with the number of leagues. Group sizes are therefore estimated first, and unskewed
groups use a standard window. Skewed groups are range-partitioned; each partition applies the same window and then
merges in the aggregates of the preceding partitions. Either way, each row is shuffled once. Sampling affects only
the partitioning, never the results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, get, lit, struct, when

from oddsmith.workspace import get_parallelism, materialize

# A group is skewed if its size exceeds the average row count per core, clamped to these bounds.
MIN_PIECE_ROWS = 50_000
MAX_PIECE_ROWS = 1_000_000

# Past this count, partitions grow in size instead, which bounds the lists of skewed groups and range boundaries.
MAX_PIECES = 50_000

_SAMPLES_PER_PIECE = 20


@dataclass(frozen=True)
class RunningMeasure:
    """A running aggregate. The window frame includes the current row unless ``before`` is set."""

    aggregate: str
    operand: str
    before: bool
    is_run: bool = False


def total(expression: str, before: bool = False) -> RunningMeasure:
    """Define the running sum of a SQL expression, which is null until the first non-null value."""
    return RunningMeasure("sum", expression, before)


def running_max(expression: str, before: bool = False) -> RunningMeasure:
    """Define the running maximum of a SQL expression, which is null until the first non-null value."""
    return RunningMeasure("max", expression, before)


def run_length(condition: str, before: bool = False) -> RunningMeasure:
    """Define a count of the rows since a SQL condition was last false or null."""
    return RunningMeasure(
        "max", f"if({condition}, null, position)", before, is_run=True
    )


def with_running_measures(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
    drop_repeats: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and one column per measure.

    With ``drop_repeats``, rows are deduplicated on the group and order columns, reusing the window's sort.
    ``rows`` is read more than once, so it should be a plain scan or materialized.
    With ``in_ranges``, groups are range-partitioned, so the output can be written by group without another shuffle.
    """

    def apply_standard_window(df: DataFrame) -> DataFrame:
        return _apply_window(
            df.repartitionByRange(*group) if in_ranges else df,
            group,
            order,
            measures,
            drop_repeats,
        )

    group_hash = f"xxhash64({', '.join(group)})"
    skewed_groups, rows_per_partition = _find_skewed_groups(
        rows.selectExpr(f"{group_hash} as hash")
    )
    if skewed_groups:
        is_skewed = (
            f"{group_hash} in ({', '.join(f'{value}L' for value in skewed_groups)})"
        )
        partitioned = _range_partition(
            rows.filter(is_skewed),
            [*group, *order],
            sum(skewed_groups.values()),
            rows_per_partition,
            drop_repeats,
        )
        partial_aggs = materialize(
            _apply_window(
                partitioned, [*group, "_piece"], order, measures, drop_repeats
            )
        )
        unskewed = apply_standard_window(rows.filter(f"not {is_skewed}"))
        windowed = unskewed.unionByName(
            _merge_partition_aggregates(partial_aggs, group, measures)
        )
    else:
        windowed = apply_standard_window(rows)

    output_exprs = (
        (
            f"position - {int(measure.before)} - coalesce({name}, 0) as {name}"
            if measure.is_run
            else name
        )
        for name, measure in measures.items()
    )
    return windowed.selectExpr(*rows.columns, "position", *output_exprs)


def _find_skewed_groups(hashes: DataFrame) -> tuple[dict[int, float], float]:
    """Return the estimated size of each skewed group, keyed by ``hash``, and the target rows per partition."""
    sample_fraction = min(10 * _SAMPLES_PER_PIECE / MIN_PIECE_ROWS, 1.0)
    group_sizes = (
        hashes.sample(sample_fraction, seed=0)
        .groupBy("hash")
        .agg((count("*") / sample_fraction).alias("size"))
    )
    total_rows, max_group_size = group_sizes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    rows_per_core = min(
        max(total_rows / get_parallelism(hashes.sparkSession), MIN_PIECE_ROWS),
        MAX_PIECE_ROWS,
    )
    rows_per_partition = max(rows_per_core, total_rows / MAX_PIECES)
    if max_group_size <= rows_per_partition:
        return {}, rows_per_partition
    return (
        dict(group_sizes.filter(col("size") > rows_per_partition).collect()),
        rows_per_partition,
    )


def _over_clause(
    group: Sequence[str], order: Sequence[str], before: bool | None = None
) -> str:
    frame_end = "1 preceding" if before else "current row"
    frame = (
        "" if before is None else f" rows between unbounded preceding and {frame_end}"
    )
    return f"over (partition by {', '.join(group)} order by {', '.join(order)}{frame})"


def _apply_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
    drop_repeats: bool = False,
) -> DataFrame:
    """Add row positions and raw window aggregates using a single shuffle and sort."""
    if drop_repeats:
        sort_key = f"struct({', '.join(order)})"
        flagged = rows.selectExpr(
            "*",
            f"lag({sort_key}) {_over_clause(group, order)} <=> {sort_key} as _repeat",
        )
        rows = flagged.filter("not _repeat").drop("_repeat")
    numbered = rows.selectExpr(
        "*", f"bigint(row_number() {_over_clause(group, order)}) as position"
    )
    window_exprs = (
        f"{measure.aggregate}({measure.operand}) {_over_clause(group, order, measure.before)} as {name}"
        for name, measure in measures.items()
    )
    return numbered.selectExpr("*", *window_exprs)


def _range_partition(
    rows: DataFrame,
    order: Sequence[str],
    n_rows: float,
    rows_per_partition: float,
    drop_repeats: bool,
) -> DataFrame:
    """Range-partition rows into roughly equal partitions, adding the partition index as ``_piece``."""
    n_partitions = max(
        math.ceil(n_rows / rows_per_partition), 2 * get_parallelism(rows.sparkSession)
    )
    keyed = rows.withColumn("_place", struct(*order))
    sample = keyed.select("_place").sample(
        min(_SAMPLES_PER_PIECE * n_partitions / n_rows, 1.0), seed=1
    )
    every_nth = f"(place, n) -> n > 0 and n % {_SAMPLES_PER_PIECE} = 0"
    boundaries = materialize(
        sample.selectExpr(
            f"filter(sort_array(collect_list(_place)), {every_nth}) as cuts"
        )
    )
    duplicates_expr = "filter(cuts, (place, n) -> place = get(cuts, n + 1))"
    n_boundaries, n_duplicates = boundaries.selectExpr(
        "size(cuts)", f"size({duplicates_expr})"
    ).first()
    if drop_repeats and n_duplicates:
        # One row has enough duplicates to fill a partition and no boundary can split them, so deduplicate first.
        keyed = keyed.distinct()

    # Binary search over the boundaries, unrolled so that it stays in whole-stage codegen.
    keyed = keyed.withColumn("_piece", lit(0))
    partition_id = col("_piece")
    for step in (2**power for power in reversed(range(n_boundaries.bit_length()))):
        is_past_boundary = get(boundaries.scalar(), partition_id + (step - 1)) <= col(
            "_place"
        )
        keyed = keyed.withColumn(
            "_piece",
            when(is_past_boundary, partition_id + step).otherwise(partition_id),
        )
    return keyed.drop("_place").repartitionById(n_boundaries + 1, "_piece")


def _merge_partition_aggregates(
    partial_aggs: DataFrame,
    group: Sequence[str],
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    """Convert materialized per-partition positions and aggregates into values over the whole group."""
    over_preceding = _over_clause(["_key"], ["_piece"], before=True)
    partition_aggs = []
    carry_exprs = []
    merge_exprs = {"position": "position + _offset"}
    for name, measure in measures.items():
        local_value = f"{name} + _offset" if measure.is_run else name
        partition_aggs.append(expr(f"{measure.aggregate}({measure.operand}) as {name}"))
        carry_exprs.append(
            f"{measure.aggregate}({local_value}) {over_preceding} as _carried_{name}"
        )
        if measure.aggregate == "sum":
            merge_exprs[name] = (
                f"coalesce(_carried_{name} + {local_value}, _carried_{name}, {local_value})"
            )
        else:
            merge_exprs[name] = f"greatest(_carried_{name}, {local_value})"

    keyed = partial_aggs.withColumn("_key", struct(*group))
    prefix_aggs = (
        keyed.groupBy("_key", "_piece")
        .agg(count("*").alias("_rows"), *partition_aggs)
        .selectExpr("*", f"coalesce(sum(_rows) {over_preceding}, 0) as _offset")
        .selectExpr("_key", "_piece", "_offset", *carry_exprs)
    )
    # Safe to broadcast: one row per skewed group plus one per boundary, so at most about 2 * MAX_PIECES rows.
    joined = keyed.join(broadcast(materialize(prefix_aggs)), ["_key", "_piece"])
    return joined.selectExpr(
        *(
            f"{merge_exprs.get(name, name)} as {name}"
            for name in partial_aggs.columns
            if name != "_piece"
        )
    )
