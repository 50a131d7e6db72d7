"""Input table schemas and the column lists shared across jobs."""

from collections.abc import Mapping

# Box-score statistics, in game log column order.
STATISTICS = (
    "mins",
    "pts",
    "fgm",
    "fga",
    "fg_pct",
    "fg3m",
    "fg3a",
    "fg3_pct",
    "ftm",
    "fta",
    "ft_pct",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "plus_minus",
)

GAME_LOG_COLUMNS = {
    "season_id": "int",
    "team_id": "bigint",
    "team_abbreviation": "string",
    "team_name": "string",
    "game_id": "bigint",
    "game_date": "date",
    "matchup": "string",
    "wl": "string",
    **dict.fromkeys(STATISTICS, "double"),
}

# Maps each game log column to its CSV header name.
GAME_LOG_HEADERS = {name: name.upper() for name in GAME_LOG_COLUMNS} | {"mins": "MIN"}

SIDE_KEY = ("game_id", "team_id")
MATCHUP_KEY = ("game_id", "team_id", "opp_team_id")

MEAN_FEATURES = tuple(f"{name}_avg" for name in STATISTICS)
RECORD_FEATURES = ("win_pct", "win_streak", "loss_streak", "home_win_pct")
FORM_FEATURES = (*MEAN_FEATURES, *RECORD_FEATURES)
MODEL_FEATURES = (
    *MEAN_FEATURES,
    "home",
    *RECORD_FEATURES,
    *(f"opp_{name}" for name in FORM_FEATURES),
)

# External models whose probabilities are stored in columns p_a to p_d of the forecast tables.
FORECASTERS = ("a", "b", "c", "d")

BOOKMAKERS_TYPE = (
    "array<struct<key: string, markets: array<struct<key: string, "
    "outcomes: array<struct<name: string, price: int>>>>>>"
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


_PROBABILITY_COLUMNS_DDL = to_ddl(
    {f"p_{forecaster}": "double" for forecaster in FORECASTERS}
)

TABLE_SCHEMAS = {
    "game_log": to_ddl(GAME_LOG_COLUMNS),
    "game_updates": f"update_id bigint, fetched_at timestamp, {to_ddl(GAME_LOG_COLUMNS)}",
    "game_extracts": "extract_id bigint, team_id bigint, fetched_at timestamp, body string",
    "team_catalog": "team_id bigint, abbreviation string, full_name string, nickname string, city string",
    "name_aliases": "alias_id bigint, alias_name string, code string",
    "alias_files": "file_id bigint, body string",
    "odds_feed": (
        "fixture_id bigint, commence_time timestamp, home_team string, away_team string, "
        f"bookmakers {BOOKMAKERS_TYPE}"
    ),
    "odds_polls": "poll_id bigint, fetched_at timestamp, status_code int, body string",
    "odds_quotes": (
        "quote_id bigint, game_id bigint, team_id bigint, side string, bookmaker string, "
        "odds_text string, quoted_at timestamp"
    ),
    "game_forecasts": (
        "forecast_id bigint, game_id bigint, team_id bigint, issued_at timestamp, split string, "
        f"label int, {_PROBABILITY_COLUMNS_DDL}"
    ),
    "fixture_forecasts": f"fixture_id bigint, issued_at timestamp, {_PROBABILITY_COLUMNS_DDL}",
    "kernel_anchors": "anchor_id bigint, features array<double>",
}
