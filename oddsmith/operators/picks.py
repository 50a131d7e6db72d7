"""Select the latest, earliest or top N rows per key. All operators reduce map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``."""
    return _select_row_per_key(df, key_cols, order_cols, max_by)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``."""
    return _select_row_per_key(df, key_cols, order_cols, min_by)


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based ``rank``.

    Spark limits each partition to ``n`` rows per key before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable,
) -> DataFrame:
    columns = df.columns
    value_cols = [name for name in columns if name not in key_cols]
    aggregated = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return aggregated.selectExpr(
        *(name if name in key_cols else f"_row.{name}" for name in columns)
    )
