"""Input table I/O. Each table is a Parquet file or folder ``<name>.parquet``, read with its declared schema."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from oddsmith.schemas import TABLE_SCHEMAS
from oddsmith.sources import files

BYTES_PER_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def append_new_rows(df: DataFrame, data_dir: str, name: str) -> None:
    """Append the rows of a materialized ``df`` whose id (the table's first column) is new. Idempotent on retry."""
    spark = df.sparkSession
    path = f"{data_dir}/{name}.parquet"
    files.make_folder(spark, path)
    table = read_table(spark, data_dir, name)
    key = table.columns[0]
    # With increasing ids, this range filter lets the scan skip all older files using their statistics.
    existing_in_range = table.filter(
        col(key).between(*df.agg(F.min(key), F.max(key)).first())
    )
    with files.staging(spark, path) as staging_path:
        df.join(existing_in_range.select(key), key, "left_anti").select(
            table.columns
        ).write.parquet(staging_path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. A backlog is processed in size-limited micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # A plain path would have to be a folder; a glob pattern also matches a table that is a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    """Union several tables into one stream for a single writer. Each row is a struct named after its source table."""
    streams = (
        stream_table(spark, data_dir, name).select(struct("*").alias(name))
        for name in names
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


def extract_table_rows(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract one table's rows from a micro-batch of :func:`stream_tables`."""
    return batch_df.filter(f"{name} is not null").select(f"{name}.*")
