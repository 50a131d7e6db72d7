"""DuckDB SQL equivalents of the feature jobs, run against views named after the input tables."""

from oddsmith.plans.history_sql import GAME_LOG_UPSERT, clean_games
from oddsmith.schemas import FORM_FEATURES, MEAN_FEATURES, STATISTICS

_FORM = ", ".join(FORM_FEATURES)
_GAME = "season, team_id, team_abbreviation, game_id, game_date, home, win"
_CHOSEN = ("pts", "fg3_pct", "reb", "ast", "plus_minus")


def _with_streaks(games_sql: str, season: str, result: str) -> str:
    """Return SQL that adds win and loss streak columns. ``result`` is an expression giving 1 (win) or 0 (loss).

    Uses gaps-and-islands: the difference between the two row numbers is constant within a streak.
    """
    order_by = "ORDER BY game_date, game_id"
    streak_length = (
        f"row_number() OVER (PARTITION BY {season}, team_id, result, run {order_by})"
    )
    return f"""
SELECT *, (CASE result WHEN 1 THEN {streak_length} ELSE 0 END)::INT AS win_streak,
          (CASE result WHEN 0 THEN {streak_length} ELSE 0 END)::INT AS loss_streak
FROM (SELECT *, row_number() OVER (PARTITION BY {season}, team_id {order_by})
              - row_number() OVER (PARTITION BY {season}, team_id, result {order_by}) AS run
      FROM (SELECT *, {result} AS result FROM ({games_sql})))"""


def form_after_games(source: str = "game_log") -> str:
    """Return SQL for each team's season-to-date form features after each regular-season game."""
    return f"""
SELECT {_GAME}, count(*) OVER so_far AS n_games,
       {", ".join(f"avg({name}) OVER so_far AS {name}_avg" for name in STATISTICS)},
       avg(win) OVER so_far AS win_pct, win_streak, loss_streak,
       avg(win) FILTER (home = 1) OVER so_far AS home_win_pct
FROM ({_with_streaks(clean_games(source), "season", "win")})
WINDOW so_far AS (PARTITION BY season, team_id ORDER BY game_date, game_id)"""


def form_before_games(source: str, least_prior: int = 1) -> str:
    return f"""
SELECT {_GAME}, n_games - 1 AS n_prior,
       {", ".join(f"coalesce(lag({name}) OVER team, 0) AS {name}" for name in FORM_FEATURES)}
FROM ({form_after_games(source)})
WINDOW team AS (PARTITION BY season, team_id ORDER BY n_games)
QUALIFY n_games > {least_prior}"""


PREGAME_FEATURES = form_before_games("game_log")
PREGAME_FEATURES_REFRESH = form_before_games(f"({GAME_LOG_UPSERT})")

PREGAME_SPREAD_FEATURES = f"""
SELECT features.*, games.plus_minus AS spread
FROM ({PREGAME_FEATURES}) features JOIN ({clean_games()}) games USING (game_id, team_id)"""

PRIOR_MEANS = f"SELECT game_id, team_id, n_prior, {', '.join(MEAN_FEATURES)} FROM ({PREGAME_FEATURES})"
PRIOR_WIN_PCT = f"SELECT game_id, team_id, n_prior, win_pct FROM ({PREGAME_FEATURES})"

_WITH_OPENERS = form_before_games("game_log", least_prior=0)
PRIOR_STREAKS = (
    f"SELECT game_id, team_id, win_streak, loss_streak FROM ({_WITH_OPENERS})"
)
PRIOR_HOME_WIN_PCT = f"SELECT game_id, team_id, home_win_pct FROM ({_WITH_OPENERS})"

STREAKS = f"""
SELECT season_id, team_id, game_id, game_date, win_streak, loss_streak,
       lag(win_streak) OVER team AS prior_win_streak, lag(loss_streak) OVER team AS prior_loss_streak
FROM ({_with_streaks("SELECT DISTINCT * FROM game_log", "season_id", "CASE wl WHEN 'W' THEN 1 WHEN 'L' THEN 0 END")})
WINDOW team AS (PARTITION BY season_id, team_id ORDER BY game_date, game_id)"""

GENERIC_PRIOR_FEATURES = f"""
SELECT season_id, team_id, game_id, count(*) OVER earlier AS n_prior,
       {", ".join(f"sum({name}) FILTER (isfinite({name})) OVER earlier / n_prior AS {name}_avg" for name in _CHOSEN)},
       avg(result) OVER earlier AS win_pct,
       last_value(win_streak) OVER earlier AS win_streak, last_value(loss_streak) OVER earlier AS loss_streak
FROM ({_with_streaks("SELECT DISTINCT * FROM game_log", "season_id", "(wl IS NOT DISTINCT FROM 'W')::INT")})
WINDOW earlier AS (
    PARTITION BY season_id, team_id ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY {" AND ".join(f"{name}_avg IS NOT NULL" for name in _CHOSEN)}"""

CURRENT_FORM = f"SELECT * FROM ({form_after_games()}) WHERE season = 2025 AND home_win_pct IS NOT NULL"

LATEST_FORM = f"""
SELECT team_abbreviation, team_id, game_id, game_date, n_games, {_FORM} FROM ({CURRENT_FORM})
QUALIFY row_number() OVER (PARTITION BY team_abbreviation ORDER BY game_date DESC, game_id DESC, team_id DESC) = 1"""

OPPONENT_PAIRS = f"""
WITH sides AS MATERIALIZED ({PREGAME_FEATURES})
SELECT own.game_id, own.team_id, opp.team_id AS opp_team_id, own.season, own.game_date, own.home, own.win,
       {", ".join(f"own.{name}" for name in FORM_FEATURES)}, {", ".join(f"opp.{name} AS opp_{name}" for name in FORM_FEATURES)}
FROM sides own JOIN sides opp ON own.game_id = opp.game_id AND own.team_id <> opp.team_id"""

FORM_AT_QUOTE_TIME = f"""
WITH quotes AS (SELECT DISTINCT quote_id, team_id, make_timestamp(epoch_us(quoted_at))::DATE AS day FROM odds_quotes),
days AS (
    SELECT * FROM ({form_after_games()})
    QUALIFY row_number() OVER (PARTITION BY team_id, game_date ORDER BY game_id DESC) = 1)
SELECT quote_id, quotes.team_id, game_id AS last_game_id, season, n_games, pts_avg, plus_minus_avg,
       win_pct, win_streak, loss_streak
FROM quotes ASOF LEFT JOIN days ON quotes.team_id = days.team_id AND day > game_date"""
