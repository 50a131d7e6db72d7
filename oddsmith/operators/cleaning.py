"""Cleaning and validation of the raw game log ahead of feature engineering."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from oddsmith.functions.numbers import finite_or_default
from oddsmith.operators.lookups import join_materialized, filter_by_keys
from oddsmith.schemas import STATISTICS

START_DATE = datetime.date(1994, 10, 1)
CURRENT_SEASON = 2025

# A season id is a type digit followed by the year, as in 22025. Type 2 is the regular season.
REGULAR_SEASON = 2
_SEASON_TYPE_MULTIPLIER = 10_000

GAME_COLUMNS = (
    "season",
    "team_id",
    "team_abbreviation",
    "game_id",
    "game_date",
    "home",
    "win",
)


def filter_games_since(
    game_log: DataFrame, catalog: DataFrame, start_date: datetime.date = START_DATE
) -> DataFrame:
    """Filter the game log to teams in the catalogue and games on or after ``start_date``."""
    return filter_known_teams(game_log.filter(col("game_date") >= start_date), catalog)


def filter_known_teams(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows whose ``team_id`` is in the catalogue."""
    return filter_by_keys(df, catalog.select("team_id"))


def with_season(game_log: DataFrame) -> DataFrame:
    """Add ``season_type`` and ``season`` (the year), parsed from ``season_id``."""
    return game_log.selectExpr(
        "*",
        f"int(season_id div {_SEASON_TYPE_MULTIPLIER}) as season_type",
        f"season_id % {_SEASON_TYPE_MULTIPLIER} as season",
    )


def with_flags(game_log: DataFrame) -> DataFrame:
    """Add ``home`` (no '@' in the matchup) and ``win`` (exactly 'W'; a missing result is a loss) as 0 or 1."""
    return game_log.selectExpr(
        "*", "if(contains(matchup, '@'), 0, 1) as home", "if(wl = 'W', 1, 0) as win"
    )


def regular_season_id(season: int) -> int:
    """Return the regular-season id for the given year."""
    return REGULAR_SEASON * _SEASON_TYPE_MULTIPLIER + season


def filter_regular_season(game_log: DataFrame, season: int | None = None) -> DataFrame:
    """Keep regular-season rows, optionally for one year. Filters on the raw id to allow predicate pushdown."""
    min_year, max_year = (
        (0, _SEASON_TYPE_MULTIPLIER - 1) if season is None else (season, season)
    )
    return with_season(
        game_log.filter(
            f"season_id between {regular_season_id(min_year)} and {regular_season_id(max_year)}"
        )
    )


def clean_games(game_log: DataFrame, season: int | None = None) -> DataFrame:
    """Return regular-season games with home and win flags, filling missing statistics with 0.

    Duplicate rows are kept: the form operators deduplicate them without an extra shuffle.
    """
    filled_stats = (
        f"{finite_or_default(name, otherwise='0D')} as {name}" for name in STATISTICS
    )
    return with_flags(filter_regular_season(game_log, season)).selectExpr(
        *GAME_COLUMNS, *filled_stats
    )


def audit_games(game_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per game and failed data quality check.

    A valid game has two known teams, one away team, one winner, no missing statistics and no duplicate rows.
    """
    issue_conditions = {
        "repeated_row": "n_rows > n_teams",
        "side_count": "n_teams <> 2",
        "venue": "n_teams = 2 and not (has_home and has_away)",
        "result": "n_teams = 2 and not (has_winner and has_loser)",
        "missing_statistic": "has_gap",
        "unknown_team": "has_stranger",
    }
    has_missing_stat = " or ".join(
        f"{finite_or_default(name)} is null" for name in STATISTICS
    )
    team_games = with_flags(game_log).selectExpr(
        "game_id", "team_id", "home", "wl", f"{has_missing_stat} as gap"
    )
    games = (
        join_materialized(
            team_games, catalog.selectExpr("team_id", "true as known"), ["team_id"]
        )
        .groupBy("game_id")
        .agg(
            count_distinct("team_id").alias("n_teams"),
            count("*").alias("n_rows"),
            expr("any(home = 1) as has_home"),
            expr("any(home = 0) as has_away"),
            expr("any(wl <=> 'W') as has_winner"),
            expr("any(wl <=> 'L') as has_loser"),
            expr("any(gap) as has_gap"),
            expr("any(known is null) as has_stranger"),
        )
    )
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', null)"
        for issue, condition in issue_conditions.items()
    )
    exploded = games.selectExpr(
        "game_id", f"explode(array({issue_exprs})) as issue", "n_teams", "n_rows"
    )
    return exploded.filter("issue is not null")
