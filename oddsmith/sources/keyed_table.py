"""A partitioned Parquet table with atomic upserts, for jobs that must recover from a failure at any point."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from oddsmith.operators.lookups import join_lookup, filter_by_keys
from oddsmith.sources import files

FOLD_EVERY = 24

# Up to this many ids are pushed down to the scan as a filter. Larger lookups join against the id column alone.
PROBED_IDS = 4096

_SNAPSHOT = "snapshot"
_ADDED = "added"
_CHANGES = "changes"


def id_range_partition_expr(column: str, bits: int = 20) -> str:
    """Return SQL that partitions by ranges of ``2 ** bits`` ids, modulo 1,024, so new ids land in few partitions."""
    return f"pmod(shiftright({column}, {bits}), 1024)"


class KeyedTable:
    """A single-writer, merge-on-read table with one version folder per write. Cost scales with the affected rows.

    ``partition`` is a SQL expression over key columns that yields a small range of integers; it defaults to
    :func:`id_range_partition_expr` of the first key column. Each write commits atomically with a manifest of the
    folders in each partition. Only partitions with more than ``FOLD_EVERY`` folders are compacted into one.
    Folders that no manifest references any more can be left to the storage retention policy.

    Keys must not be null. Set ``hot_keys`` for skewed data, where one key may have any number of rows. Files are
    sorted by the ``order`` columns. A write may pass Parquet ``options`` and store metadata as ``notes``; both
    persist until they are set again. Rows are shuffled by partition before writing, unless the caller sets
    ``gathered`` to indicate that each task already holds few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: str | None = None,
        hot_keys: bool = False,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition = partition or id_range_partition_expr(self.key[0])
        self.hot_keys = hot_keys
        self.order = order

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.latest_version_path(self.spark, self.path) is not None

    def partitions(self) -> list[int]:
        """Return the partitions that have been written to."""
        return sorted(map(int, self._manifest()["parts"]))

    def notes(self) -> dict:
        """Return the most recently stored ``notes`` metadata."""
        return self._manifest().get("notes", {})

    def read(
        self, only: DataFrame | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``partitions`` or to the materialized keys in ``only``.

        All other partitions are pruned. Later writes don't change the returned rows.
        """
        manifest = self._manifest()
        selected_parts = manifest["parts"].keys()
        if partitions is not None:
            selected_parts &= set(map(str, partitions))
        if only is not None and len(selected_parts) > 1:
            selected_parts &= {
                str(row[0])
                for row in only.selectExpr(self.partition).distinct().collect()
            }
        return self._rows(manifest, sorted(selected_parts), only)

    def find(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up rows by materialized, distinct keys from which the partition can't be derived.

        ``lookup_keys`` must include the integer id that files are sorted by. Parquet skips the row groups and pages
        that can't contain any of the ids, using their statistics and, if the table has them, Bloom filters.
        """
        ids = [
            row[0]
            for row in lookup_keys.select(self.order[0]).distinct().take(PROBED_IDS + 1)
        ]
        if len(ids) <= PROBED_IDS:
            rows = self.read().filter(
                f"{self.order[0]} in ({', '.join(f'{id_}L' for id_ in ids) or 'null'})"
            )
        else:
            parts = (
                filter_by_keys(self.read(), lookup_keys)
                .selectExpr(self.partition)
                .distinct()
            )
            rows = self.read(partitions=[row[0] for row in parts.collect()])
        return filter_by_keys(rows, lookup_keys)

    def overwrite(
        self, rows: DataFrame, gathered: bool = False, **settings: Mapping
    ) -> None:
        """Replace the whole table."""
        self._commit(
            {"schema": rows.schema.jsonValue(), "parts": {}, **settings},
            rows,
            _SNAPSHOT,
            gathered,
        )

    def upsert(
        self,
        rows: DataFrame,
        clear: DataFrame | None = None,
        gathered: bool = False,
        **settings: Mapping,
    ) -> None:
        """Replace the rows of every key in ``rows``, and delete those of other keys in ``clear``. Idempotent."""
        if not self.exists():
            self.overwrite(rows, gathered, **settings)
            return
        changes = rows.withColumn("_removed", lit(False))
        if clear is not None:
            tombstones = clear.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        manifest = self._manifest() | settings
        seq_num = manifest.get("upserts", 0) + 1
        self._commit(
            manifest | {"upserts": seq_num},
            changes.withColumn("_upsert", lit(seq_num)),
            _CHANGES,
            gathered,
        )

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append rows to a table that is never upserted into. A replay of the last ``batch`` is ignored."""
        manifest = (
            self._manifest()
            if self.exists()
            else {"schema": rows.schema.jsonValue(), "parts": {}}
        )
        if manifest.get("batch") != batch:
            self._commit(manifest | {"batch": batch}, rows, _ADDED)

    def _manifest(self) -> dict:
        version_path = files.latest_version_path(self.spark, self.path)
        if version_path is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return files.read_json(self.spark, f"{version_path}/manifest.json")

    def _commit(
        self, manifest: dict, rows: DataFrame, kind: str, gathered: bool = False
    ) -> None:
        folder = files.next_version_path(self.spark, self.path, kind)
        output_df = rows.selectExpr("*", f"{self.partition} as _part")
        if not gathered:
            # Rebalance so that tasks don't each write a file to every partition. Large partitions still get several.
            output_df = output_df.hint("rebalance", "_part")
        writer = output_df.sortWithinPartitions("_part", *self.order).write.options(
            **manifest.get("options", {})
        )
        writer.partitionBy("_part").parquet(f"{folder}/rows")
        parts = dict(manifest["parts"])
        for name in files.glob_names(self.spark, f"{folder}/rows/_part=*"):
            part = name.removeprefix("_part=")
            parts[part] = [*parts.get(part, []), folder.rpartition("/")[2]]
        manifest = manifest | {"parts": parts}
        files.write_json(self.spark, f"{folder}/manifest.json", manifest)
        files.mark_complete(self.spark, folder)

        if parts_to_compact := [
            part for part, folders in parts.items() if len(folders) > FOLD_EVERY
        ]:
            other_parts = {
                part: folders
                for part, folders in parts.items()
                if part not in parts_to_compact
            }
            self._commit(
                manifest | {"parts": other_parts},
                self._rows(manifest, parts_to_compact, None),
                _SNAPSHOT,
            )

    def _rows(
        self, manifest: Mapping, parts: Sequence[str], only: DataFrame | None
    ) -> DataFrame:
        def scan(deltas: bool) -> DataFrame:
            entries = (
                (folder, part) for part in parts for folder in manifest["parts"][part]
            )
            paths = [
                f"{self.path}/{name}/rows/_part={part}"
                for name, part in entries
                if name.endswith(_CHANGES) == deltas
            ]
            schema = (
                StructType.fromJson(manifest["schema"])
                .add("_removed", "boolean")
                .add("_upsert", "integer")
            )
            return filter_by_keys(self.spark.read.schema(schema).parquet(*paths), only)

        base_df = scan(deltas=False)
        columns = StructType.fromJson(manifest["schema"]).names
        if not any(
            folder.endswith(_CHANGES)
            for part in parts
            for folder in manifest["parts"][part]
        ):
            return base_df.select(columns)
        delta_df = scan(deltas=True)
        latest_seq = delta_df.groupBy(self.key).agg(F.max("_upsert").alias("_newest"))
        rows = base_df.union(delta_df.filter("not _removed"))
        joined = (
            join_lookup(rows, latest_seq, self.key)
            if self.hot_keys
            else rows.join(latest_seq, self.key, "left")
        )
        return joined.filter("_upsert <=> _newest").select(columns)
