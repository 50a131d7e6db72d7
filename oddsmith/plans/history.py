"""Jobs that ingest, store, upsert and validate the game history."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from oddsmith.operators import cleaning
from oddsmith.operators.picks import latest_per_key
from oddsmith.schemas import GAME_LOG_COLUMNS, SIDE_KEY
from oddsmith.sources.csv_files import materialize_game_log, write_csv
from oddsmith.sources.extracts import (
    parse_extract_files,
    parse_extracts,
    rejection_reason,
)
from oddsmith.sources.game_store import GameStore
from oddsmith.sources.landing import listed_extracts
from oddsmith.sources.tables import read_table
from oddsmith.workspace import materialize, resolve_output_folder, spread


def game_history_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: datetime.date = cleaning.START_DATE,
    reuse: bool = False,
    archive_dir: str | None = None,
) -> DataFrame:
    """Ingest the game history from the CSV extracts of each team in the catalog.

    Drops games before ``start_date`` and deduplicates overlapping files, keeping the latest record per game and
    team. Writes the history to ``game_log`` for the daily run, and invalid lines to ``quarantine``. With ``reuse``,
    an existing complete history is returned unchanged. Extracts are read from ``archive_dir`` if set, otherwise
    from the ``game_extracts`` table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    ingest = partial(archived_games, spark, data_dir, out_dir, start_date, archive_dir)
    return materialize_game_log(spark, f"{out_dir}/game_log", ingest, reuse)


def union_game_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Union all CSV extracts into one typed table, for inspecting the data as delivered.

    Each row includes its extract ID and line number, and duplicates are kept. Lines whose fields don't match the
    header are dropped and written to ``malformed_lines``. Extracts are read from ``archive_dir`` if set (files may
    be of any size), otherwise from the ``game_extracts`` table.
    """
    parsed_df = _load_extract_lines(
        spark, data_dir, archive_dir, lambda extracts_df: extracts_df
    )
    report_path = f"{resolve_output_folder(spark, out_dir)}/malformed_lines"
    return _report_and_drop_rejects(parsed_df, col("problem"), report_path).drop(
        "fetched_at"
    )


def game_log_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, reuse: bool = False
) -> DataFrame:
    """Export the game log to ``game_log`` as CSV for other tools, and return the data as read back.

    The round trip preserves every row and value, except that NaN and empty strings become null.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/game_log"
    return materialize_game_log(
        spark, path, lambda: spread(read_table(spark, data_dir, "game_log")), reuse
    )


def game_log_since(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = cleaning.START_DATE,
    store: str | None = None,
) -> DataFrame:
    """Filter the game log to the daily run's training data: known teams, on or after ``start_date``.

    If ``store`` is set, read that stored log (such as ``game_log_table``) instead, pruning earlier seasons.
    """
    if store:
        game_log = GameStore(spark, store).since(start_date).select(*GAME_LOG_COLUMNS)
    else:
        game_log = read_table(spark, data_dir, "game_log")
    return cleaning.filter_games_since(
        game_log, read_table(spark, data_dir, "team_catalog"), start_date
    )


def game_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched game updates into ``game_log_table``.

    The first run creates the table from the game log. The latest update per game and team replaces the whole row.
    Each row tracks its source update, so stale late-arriving updates and duplicates are no-ops. Only the affected
    seasons are read and rewritten.
    """
    store = GameStore(spark, f"{resolve_output_folder(spark, out_dir)}/game_log_table")
    if not store.exists():
        store.create(read_table(spark, data_dir, "game_log"))
    store.apply(store.changes(read_table(spark, data_dir, "game_updates")))
    return store.read().selectExpr(*GAME_LOG_COLUMNS, "update_id")


def game_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would silently distort features, with one row per game and issue type.

    A valid game has two known teams, exactly one away team and one winner, no missing statistics and no duplicates.
    """
    game_log, team_catalog = (
        read_table(spark, data_dir, name) for name in ("game_log", "team_catalog")
    )
    return cleaning.audit_games(game_log, team_catalog)


def season_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each game log row's ``season_id`` into season type and year."""
    decoded_df = cleaning.with_season(read_table(spark, data_dir, "game_log"))
    return decoded_df.select(*SIDE_KEY, "season_id", "season_type", "season")


def regular_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the game log to regular-season rows and drop the descriptive columns."""
    games = cleaning.filter_regular_season(read_table(spark, data_dir, "game_log"))
    return games.drop("season_id", "season_type", "team_name", "matchup")


def home_win_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``home`` and ``win`` flags for each game log row."""
    return cleaning.with_flags(read_table(spark, data_dir, "game_log")).select(
        *SIDE_KEY, "home", "win"
    )


def clean_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the game log for aggregation: keep distinct regular-season rows and fill missing statistics with 0.

    ``home`` and ``win`` replace the matchup and result columns; any result other than 'W' counts as a loss.
    """
    return cleaning.clean_games(read_table(spark, data_dir, "game_log")).distinct()


def archived_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    start_date: datetime.date,
    archive_dir: str | None,
) -> DataFrame:
    """Return the latest valid record for each game and team, skipping extracts for unknown teams."""
    team_catalog = read_table(spark, data_dir, "team_catalog")

    def filter_extracts(extracts_df: DataFrame) -> DataFrame:
        return cleaning.filter_known_teams(extracts_df, team_catalog).union(
            extracts_df.filter("team_id is null")
        )

    parsed_df = _load_extract_lines(spark, data_dir, archive_dir, filter_extracts)
    recent_df = _report_and_drop_rejects(
        parsed_df, rejection_reason(), f"{out_dir}/quarantine"
    ).filter(col("game_date") >= start_date)
    return latest_per_key(recent_df, SIDE_KEY, ["fetched_at", "extract_id", "line_no"])


def _load_extract_lines(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None,
    choose: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if archive_dir:
        return parse_extract_files(
            choose(listed_extracts(spark, archive_dir)), archive_dir
        )
    return parse_extracts(choose(spread(read_table(spark, data_dir, "game_extracts"))))


def _report_and_drop_rejects(
    parsed_df: DataFrame, reason: Column, report_path: str
) -> DataFrame:
    """Write rows with a non-null rejection ``reason`` to ``report_path`` and return the valid rows.

    The input is materialized so that it is parsed only once.
    """
    flagged_df = parsed_df.withColumn("reason", reason).drop("problem")
    diagnostic_cols = [name for name in ("line", "path") if name in flagged_df.columns]
    lines_df = materialize(
        flagged_df.withColumns(
            {
                name: expr(f"if(reason is null, null, {name})")
                for name in diagnostic_cols
            }
        )
    )
    write_csv(
        lines_df.filter("reason is not null").select(
            "extract_id", "line_no", "reason", *diagnostic_cols
        ),
        report_path,
    )
    return lines_df.filter("reason is null").drop("reason", *diagnostic_cols)
