"""Lossless round-trip CSV I/O, with headers, for the game history, results and reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddsmith.schemas import GAME_LOG_COLUMNS, GAME_LOG_HEADERS, to_ddl
from oddsmith.sources.files import is_complete
from oddsmith.workspace import materialize

# Multiline CSV files aren't splittable, so each is read by a single task and its size must be capped.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads fields equal to nullValue as null. The default, '', would turn empty strings into nulls.
_NULL_SENTINEL = "\uffff no text \uffff"

_NULLIFY_TEMPLATES = {"double": "nanvl({0}, null)", "string": "nullif({0}, '')"}

# Columns of the published results file, as (name, data type, CSV header).
RESULT_COLUMNS = (
    ("fixture_id", "bigint", "Fixture"),
    ("home_team", "string", "Home Team"),
    ("away_team", "string", "Away Team"),
    ("home_odds", "int", "Home Odds"),
    ("away_odds", "int", "Away Odds"),
    ("home_prob", "double", "Home Prob"),
    ("away_prob", "double", "Away Prob"),
    ("avg_home_profit", "double", "Avg. Home Profit"),
    ("avg_away_profit", "double", "Avg. Away Profit"),
    ("home_std", "double", "Home Std"),
    ("away_std", "double", "Away Std"),
)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with headers. Nulls are written as empty fields; empty strings are quoted."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, matching columns to ``schema`` by position."""
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=_NULL_SENTINEL
        )
        .csv(path)
    )


def write_game_log(game_log: DataFrame, path: str) -> None:
    """Write a game log as CSV. Nulls, empty strings and NaNs are all written as empty fields."""
    select_exprs = [
        _NULLIFY_TEMPLATES.get(dtype, "{0}").format(name)
        for name, dtype in GAME_LOG_COLUMNS.items()
    ]
    write_csv(game_log.selectExpr(*select_exprs).toDF(*GAME_LOG_HEADERS.values()), path)


def read_game_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV game log using the declared schema."""
    schema = to_ddl(
        {GAME_LOG_HEADERS[name]: dtype for name, dtype in GAME_LOG_COLUMNS.items()}
    )
    return read_csv(spark, path, schema).toDF(*GAME_LOG_COLUMNS)


def materialize_game_log(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame], reuse: bool
) -> DataFrame:
    """Write the game log from ``build_fn`` and read it back. With ``reuse``, skip the write if a complete copy exists."""
    if not (reuse and is_complete(spark, path)):
        write_game_log(build_fn(), path)
    return read_game_log(spark, path)


def publish_results(results: DataFrame, path: str) -> DataFrame:
    """Overwrite the results CSV with the slate's valuations and read the published rows back."""
    names = [name for name, _, _ in RESULT_COLUMNS]
    write_csv(
        results.select(names).toDF(*(header for _, _, header in RESULT_COLUMNS)), path
    )
    schema = to_ddl({f"`{header}`": dtype for _, dtype, header in RESULT_COLUMNS})
    return read_csv(results.sparkSession, path, schema).toDF(*names)


def write_results_sheet(results: DataFrame, path: str) -> DataFrame:
    """Overwrite the results CSV for end users, omitting ``fixture_id``, and return the full materialized results."""
    materialized_results = materialize(results)
    names, _, headers = zip(*RESULT_COLUMNS[1:])
    write_csv(materialized_results.select(*names).toDF(*headers), path)
    return materialized_results
