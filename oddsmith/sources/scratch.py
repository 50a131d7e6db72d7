"""Temporary tables for large intermediate results, deleted immediately after use."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from oddsmith.sources import files
from oddsmith.workspace import get_shared_folder


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the shared folder, readable with column pruning until the context exits."""
    spark = rows.sparkSession
    with files.temporary(spark, get_shared_folder(spark)) as path:
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
