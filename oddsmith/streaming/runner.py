"""Helpers for writing streams to tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from oddsmith.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> DataFrame:
    """Update ``table`` by calling ``process_batch`` on each micro-batch of new or changed rows, and return its contents.

    The checkpoint is stored under the table's path. An interrupted batch is replayed on restart, so
    ``process_batch`` must be idempotent. The call returns once all available input is processed, unless ``every``
    sets a trigger interval, such as '5 minutes', in which case the query keeps running.

    Late rows are never dropped, so state grows with the ids seen. Unless the session configures a state store
    provider, RocksDB is used, which keeps that state off-heap and checkpoints only a changelog.
    """
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No input files have arrived yet. Process an empty batch to create the table with its schema.
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)
    return table.read()


def upsert_stream(stream: DataFrame, table: KeyedTable, every: str | None) -> DataFrame:
    """Upsert the rows of a streaming aggregation into ``table`` as they change, and return its contents."""
    return run_stream(stream, table, lambda batch_df, _: table.upsert(batch_df), every)
