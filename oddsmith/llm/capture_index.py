"""Build the capture history of every URL across many archives, using an external merge sort.

Each task sorts its captures into a run. Sampled boundaries range-partition the key space into partitions of
bounded size, and each partition merges its slice of every run with a loser tree. The boundaries use the full
sort key, so even a heavily skewed URL is spread across many partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lag,
    lit,
    lower,
    lpad,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from oddsmith.operators.lookups import materialize_lookup
from oddsmith.workspace import get_parallelism, materialize

RANGE_ROWS = 200_000

_URL = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"  # scheme and user
    r"(?:www\d*\.)?([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?"  # host and port
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"  # path, query and fragment
)


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL, as in CDX indexes: ``http://example.com/a?y&x`` is ``com,example)/a?x&y``.

    Case, scheme, user, ``www``, default ports, the fragment and the order of arguments are ignored. Null is empty.
    """
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def build_capture_index(captures: DataFrame) -> DataFrame:
    """Order all captures by ``url_key`` and ``captured_at``, with ties broken by ``record_id`` and nulls first.

    Prepends three columns, replacing any with the same names: the ``url_key`` of ``url``, the 0-based global
    ``position``, and the 1-based ``visit`` number within that key. Duplicate rows are preserved.
    """
    # Flip the sign bit so that the hex strings of pre-1970 timestamps sort first.
    time_key = lpad(F.hex(unix_micros("captured_at").bitwiseXOR(-(2**63))), 16, "0")
    line = concat_ws(" ", url_key(col("url")), coalesce(time_key, lit("")), "record_id")
    entries = captures.drop("url_key", "position", "visit").select(
        line.alias("line"), struct("*").alias("capture")
    )
    id_cols = spark_partition_id().alias("run"), monotonically_increasing_id().alias(
        "place"
    )
    runs = materialize(entries.sortWithinPartitions("line").select("*", *id_cols))

    n_partitions = max(
        get_parallelism(captures.sparkSession), math.ceil(runs.count() / RANGE_ROWS)
    )
    schema = StructType.fromDDL("url_key string, position long, visit long").add(
        entries.schema["capture"]
    )
    merged = runs.repartitionByRange(n_partitions, "line", "place").mapInArrow(
        _merge_range, schema
    )
    merged = materialize(merged.withColumn("range", spark_partition_id()))
    return merged.join(materialize_lookup(_range_offsets(merged)), "range").selectExpr(
        "url_key",
        "position + rows_before as position",
        "visit + if(url_key = open_key, open_visits, 0) as visit",
        "capture.*",
    )


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a k-way merge of sorted runs with a loser tree, using about log2(k) comparisons per item.

    Each internal node stores the loser of its comparison. When the winning run advances, its next item is compared
    only with the losers on the path from its leaf to the root. The merge is stable: equal items keep run order.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run: int) -> tuple:
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    winners = [None] * k + [next_entry(run) for run in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run = winners[1] if k else (True, None, 0)
    while not is_exhausted:
        yield item
        candidate, node = next_entry(run), (k + run) // 2
        while node:
            if losers[node] < candidate:
                candidate, losers[node] = losers[node], candidate
            node //= 2
        is_exhausted, item, run = candidate


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    # A shuffle doesn't guarantee row order, so restore the order within each run first.
    entries = pa.concat_batches(buffered).sort_by("place")
    lines = entries["line"].to_numpy(zero_copy_only=False)
    rows_by_run = np.split(
        np.arange(len(entries)), np.flatnonzero(np.diff(entries["run"].to_numpy())) + 1
    )
    keys, visits, order = [], [], []
    for line, row in merge_runs(
        [zip(lines[rows], rows.tolist(), strict=True) for rows in rows_by_run]
    ):
        key = line.partition(" ")[0]
        visits.append(visits[-1] + 1 if keys and keys[-1] == key else 1)
        keys.append(key)
        order.append(row)
    columns = {"url_key": keys, "position": np.arange(len(keys)), "visit": visits}
    yield pa.record_batch(columns | {"capture": entries["capture"].take(order)})


def _range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's row offset, plus the previous range's last key and that key's cumulative visit count."""
    range_stats = merged.groupBy("range").agg(
        count("*").alias("rows"),
        F.max("url_key").alias("key"),
        max_by("visit", "position").alias("visits"),
    )
    window = Window.orderBy("range")
    return range_stats.withColumn(
        "visits", F.sum("visits").over(window.partitionBy("key"))
    ).select(
        "range",
        (F.sum("rows").over(window) - col("rows")).alias("rows_before"),
        lag("key").over(window).alias("open_key"),
        lag("visits").over(window).alias("open_visits"),
    )
