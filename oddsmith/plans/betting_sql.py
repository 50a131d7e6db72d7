"""DuckDB reference SQL for the betting jobs, over views named after the input tables."""

from oddsmith.plans.features_sql import LATEST_FORM
from oddsmith.plans.forecasts_sql import (
    CALIBRATION_APPLY,
    COMPLETE,
    FITTED_BLEND,
    WEIGHTED_SUM,
    calibrated,
    utc_time,
)
from oddsmith.plans.names_sql import RESOLVE_NAMES_EXACT
from oddsmith.plans.odds_sql import (
    CHOSEN_BOOKS,
    H2H_PRICES,
    IMPLIED_PROBABILITIES,
    OFFERS,
    PRICED_QUOTES,
    payout,
)
from oddsmith.schemas import FORM_FEATURES, MEAN_FEATURES, RECORD_FEATURES

BET_VALUE = """
100 * payout * (prob - 5e-2) - 100 * (1 - prob + 5e-2) AS avg_profit,
CASE WHEN prob BETWEEN 0 AND 1 THEN 100 * (payout + 1) * sqrt(prob * (1 - prob)) END AS profit_std"""

FIXTURE_PROBABILITIES = f"""
SELECT fixture_id, {calibrated("p")} AS home_prob, {calibrated("1 - p")} AS away_prob
FROM (SELECT *, {WEIGHTED_SUM} AS p FROM fixture_forecasts, ({FITTED_BLEND}) WHERE {COMPLETE})"""

_INPUTS = [
    *(f"home.{name}" for name in MEAN_FEATURES),
    "1",
    *(f"home.{name}" for name in RECORD_FEATURES),
    *(f"away.{name}" for name in FORM_FEATURES),
]

_FIXTURES = f"""
WITH resolved AS MATERIALIZED ({RESOLVE_NAMES_EXACT}), form AS MATERIALIZED ({LATEST_FORM})
SELECT fixture_id, host.code AS home_code, guest.code AS away_code,
       home.team_id AS home_team_id, away.team_id AS away_team_id,
       CASE WHEN home.team_id IS NOT NULL AND away.team_id IS NOT NULL THEN [{", ".join(_INPUTS)}] END AS features,
       coalesce(host.tier, 'none') = 'none' OR coalesce(guest.tier, 'none') = 'none' AS unmapped
FROM odds_feed
LEFT JOIN resolved host ON home_team = host.raw_name
LEFT JOIN resolved guest ON away_team = guest.raw_name
LEFT JOIN form home ON host.code = home.team_abbreviation
LEFT JOIN form away ON guest.code = away.team_abbreviation"""

FIXTURE_FEATURES = f"SELECT * EXCLUDE (unmapped) FROM ({_FIXTURES})"

SLATE_COVERAGE = f"""
SELECT fixture_id, home_code, away_code,
       CASE WHEN has_market IS NULL THEN 'no_bookmaker' WHEN NOT has_market THEN 'no_market'
            WHEN unmapped THEN 'unmapped_name' WHEN features IS NULL THEN 'no_form'
            WHEN coalesce(home_odds, 0) = 0 OR coalesce(away_odds, 0) = 0 THEN 'no_price'
            ELSE 'ready' END AS status
FROM ({_FIXTURES}) LEFT JOIN ({CHOSEN_BOOKS}) USING (fixture_id)"""

EXPECTED_PROFIT = f"""
SELECT offers.*, CASE side WHEN 'home' THEN home_prob ELSE away_prob END AS prob, {BET_VALUE}
FROM ({OFFERS}) offers LEFT JOIN ({FIXTURE_PROBABILITIES}) USING (fixture_id)"""

EXPECTED_PROFIT_AS_PUBLISHED = f"""
SELECT fixture_id, away_odds, home_prob, away_prob,
       100 * {payout("away_odds")} * (away_prob - 5e-2) - 100 * (1 - home_prob + 5e-2) AS published_profit,
       100 * {payout("away_odds")} * (away_prob - 5e-2) - 100 * (1 - away_prob + 5e-2) AS symmetric_profit,
       (published_profit > 0) <> (symmetric_profit > 0) AS verdict_differs
FROM ({H2H_PRICES}) JOIN ({FIXTURE_PROBABILITIES}) USING (fixture_id) WHERE away_odds <> 0"""

TOP_VALUE_BETS = f"""
WITH best AS (
    SELECT * FROM ({EXPECTED_PROFIT})
    QUALIFY row_number() OVER (PARTITION BY fixture_id, side ORDER BY payout DESC, book_pos) = 1)
SELECT {utc_time("commence_time")}::DATE AS game_day,
       (row_number() OVER (PARTITION BY game_day ORDER BY avg_profit DESC, fixture_id, side))::INT AS rank,
       fixture_id, side, team, bookmaker, odds, prob, avg_profit, profit_std
FROM best JOIN odds_feed USING (fixture_id) WHERE avg_profit > 0 QUALIFY rank <= 10"""

_LAST_TEST_FORECASTS = f"""
SELECT game_id, team_id, issued_at, label, calibrated AS prob
FROM ({CALIBRATION_APPLY}) WHERE split = 'test' AND label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY issued_at DESC, forecast_id DESC) = 1"""

VALUE_BET_BACKTEST = f"""
WITH bets AS (
    SELECT {utc_time("quoted_at")}::DATE AS bet_day, label, payout, {BET_VALUE}
    FROM ({_LAST_TEST_FORECASTS}) JOIN ({PRICED_QUOTES}) USING (game_id, team_id)
    WHERE payout > 0 AND quoted_at >= issued_at
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY quoted_at, quote_id) = 1)
SELECT *, sum(profit) OVER (ORDER BY bet_day) AS running_profit
FROM (SELECT bet_day, count(*) AS n_bets, sum(label)::BIGINT AS n_won, sum(avg_profit) AS expected,
             sum(CASE label WHEN 1 THEN 100 * payout ELSE -100 END) AS profit
      FROM bets WHERE avg_profit > 0 GROUP BY bet_day)"""

MODEL_VERSUS_MARKET = f"""
SELECT bookmaker, count(*) AS n_games, avg((prob - label) ** 2) AS model_brier,
       avg((market - label) ** 2) AS market_brier, avg(abs(prob - market)) AS mean_gap
FROM ({IMPLIED_PROBABILITIES}) JOIN ({_LAST_TEST_FORECASTS}) USING (game_id, team_id) GROUP BY bookmaker"""
