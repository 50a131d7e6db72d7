"""Batch DuckDB SQL over the input tables for the expected final contents of each streaming table."""

from oddsmith.plans.betting_sql import BET_VALUE
from oddsmith.plans.features_sql import form_after_games
from oddsmith.plans.forecasts_sql import CALIBRATION_APPLY, MEMBER_FORECASTS, utc_time
from oddsmith.plans.history_sql import GAME_LOG_UPSERT, NEWEST_UPDATES
from oddsmith.plans.odds_sql import PRICED_QUOTES
from oddsmith.schemas import FORM_FEATURES

STREAM_TEAM_FORM = f"""
SELECT team_id, game_id AS last_game_id, n_games, {", ".join(FORM_FEATURES)}
FROM ({form_after_games(f"({GAME_LOG_UPSERT})")}) WHERE season = 2025
QUALIFY n_games = max(n_games) OVER (PARTITION BY team_id)"""

STREAM_CURRENT_FORM = f"""
SELECT * FROM ({form_after_games(f"({GAME_LOG_UPSERT})")}) WHERE season = 2025 AND home_win_pct IS NOT NULL"""

STREAM_LATEST_FORM = f"""
SELECT team_abbreviation, team_id, game_id, game_date, n_games, {", ".join(FORM_FEATURES)} FROM ({STREAM_CURRENT_FORM})
QUALIFY row_number() OVER (PARTITION BY team_abbreviation ORDER BY game_date DESC, game_id DESC, team_id DESC) = 1"""

STREAM_GAME_PAIRS = f"""
WITH sides AS ({NEWEST_UPDATES})
SELECT own.game_id, own.team_id, opp.team_id AS opp_team_id, own.update_id, opp.update_id AS opp_update_id,
       own.game_date, (own.matchup NOT LIKE '%@%')::INT AS home, own.wl, opp.wl AS opp_wl, own.pts,
       opp.pts AS opp_pts, list_sort([own.wl, opp.wl]) IS NOT DISTINCT FROM ['L', 'W'] AS settled
FROM sides own JOIN sides opp ON own.game_id = opp.game_id AND own.team_id <> opp.team_id"""

STREAM_LINE_MOVES = f"""
SELECT game_id, team_id, to_timestamp(floor(epoch(quoted_at) / 21600) * 21600) AS window_start,
       count(*) AS n_quotes, first(payout ORDER BY quoted_at, quote_id) AS open_payout,
       last(payout ORDER BY quoted_at, quote_id) AS close_payout, min(payout) AS min_payout, max(payout) AS max_payout
FROM ({PRICED_QUOTES}) WHERE payout > 0 GROUP BY ALL"""

STREAM_VALUE_ALERTS = f"""
SELECT quote_id, forecast_id, game_id, team_id, bookmaker, quoted_at, odds, calibrated AS prob, {BET_VALUE}
FROM ({PRICED_QUOTES}) JOIN ({CALIBRATION_APPLY}) USING (game_id, team_id)
WHERE payout > 0 AND issued_at <= quoted_at
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY issued_at DESC, forecast_id DESC) = 1 AND avg_profit > 0"""

STREAM_BET_SETTLEMENT = f"""
SELECT quote_id, game_id, team_id, bookmaker, quoted_at, odds, avg_profit, update_id,
       CASE wl WHEN 'W' THEN 'won' WHEN 'L' THEN 'lost' ELSE 'open' END AS status,
       CASE wl WHEN 'W' THEN if(odds > 0, odds, 1e4 / -odds) WHEN 'L' THEN -100 END AS profit
FROM ({STREAM_VALUE_ALERTS}) LEFT JOIN ({GAME_LOG_UPSERT}) USING (game_id, team_id)"""

STREAM_FORECAST_MONITOR = f"""
SELECT member, date_trunc('week', {utc_time("issued_at")})::DATE AS week_start, count(*) AS n_rows,
       avg(((probability > 0.5)::INT = label)::INT) AS accuracy, avg(probability) AS mean_probability,
       avg(label) AS win_rate, avg((probability - label) ** 2) AS brier
FROM ({MEMBER_FORECASTS}) GROUP BY ALL"""
