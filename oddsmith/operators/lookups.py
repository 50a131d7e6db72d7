"""Skew-tolerant many-to-one joins: broadcast when the lookup table is small enough, salted otherwise."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64

from oddsmith.workspace import materialize

BROADCAST_BYTES = 64 * 1024**2
_BYTES_PER_VALUE = 16

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame of primitive columns and add a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize(rows))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the limit. Use for joins without key skew."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame fits within ``BROADCAST_BYTES``.

    Supports primitive columns and numeric arrays. The size estimate is cached per DataFrame.
    """
    if rows not in _size_cache:
        string_sizes = [
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in rows.dtypes
            if dtype in ("string", "binary")
        ]
        array_sizes = [
            f"8 * coalesce(array_size({name}), 0)"
            for name, dtype in rows.dtypes
            if dtype.startswith("array")
        ]
        row_bytes = " + ".join(
            [f"{_BYTES_PER_VALUE * len(rows.columns)}L", *string_sizes, *array_sizes]
        )
        _size_cache[rows] = rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return _size_cache[rows] <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Materialize ``lookup`` and join it using :func:`join_materialized`."""
    return join_materialized(rows, materialize(lookup), key, spread_by, how)


def join_materialized(
    rows: DataFrame,
    materialized_lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
    renamed: Sequence[str] = (),
) -> DataFrame:
    """Join a materialized lookup table, using a broadcast join if it is small and :func:`salted_join` otherwise.

    If given, ``renamed`` replaces the lookup table's column names before the join.
    """
    lookup = materialized_lookup.toDF(*renamed) if renamed else materialized_lookup
    if is_broadcastable(materialized_lookup):
        return rows.join(broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Shuffle join with a salt that spreads hot keys across all tasks. ``how`` is inner, left, semi or anti.

    The salt is a hash of the ``spread_by`` columns, which default to the join key and all int and bigint columns.
    Each ``lookup`` row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    This requires reading the key and salt of ``rows`` twice.
    """
    spread_by = spread_by or [
        *key,
        *(name for name, dtype in rows.dtypes if dtype in ("int", "bigint")),
    ]
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(*spread_by), n_salts))
    # Force sort-merge joins: Spark estimates sizes from compressed files and could broadcast a side that is too large.
    replicated = (
        salted.select(*key, "_salt").distinct().join(lookup.hint("merge"), list(key))
    )
    return salted.join(
        replicated.repartition(*key, "_salt").hint("merge"), [*key, "_salt"], how
    ).drop("_salt")


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys of ``rows`` for use with :func:`filter_by_keys`."""
    return materialize(rows.select(*key).distinct())


def filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Semi-join ``rows`` on all columns of the materialized ``keys``, or return all rows if ``keys`` is None.

    Small key sets are broadcast to avoid a shuffle.
    """
    return (
        rows
        if keys is None
        else join_materialized(rows, keys, keys.columns, how="left_semi").selectExpr(
            *rows.columns
        )
    )
