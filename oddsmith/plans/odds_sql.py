"""DuckDB SQL equivalents of the odds jobs. Queries run on views named after the input tables."""


def payout(odds: str) -> str:
    """Return a SQL expression for the profit per unit stake, which is null for null or zero odds."""
    return f"CASE WHEN {odds} > 0 THEN {odds} / 100 WHEN {odds} < 0 THEN 100 / abs({odds}::BIGINT) END"


def _implied_probability_sql(odds: str) -> str:
    return f"CASE WHEN {odds} > 0 THEN 100 / ({odds} + 100) ELSE abs({odds}) / (abs({odds}) + 100) END"


def _team_price_sql(team: str) -> str:
    return (
        f"list_filter(market.outcomes, lambda outcome: outcome.name = {team})[-1].price"
    )


_BOOKS = f"""
SELECT fixture_id, home_team, away_team, book_pos, book.key AS bookmaker, market IS NOT NULL AS has_market,
       {_team_price_sql("home_team")} AS home_odds, {_team_price_sql("away_team")} AS away_odds
FROM (SELECT *, list_filter(book.markets, lambda listed: listed.key = 'h2h')[1] AS market
      FROM (SELECT *, unnest(bookmakers) AS book, (generate_subscripts(bookmakers, 1) - 1)::INT AS book_pos
            FROM odds_feed)
      WHERE book IS NOT NULL)"""

CHOSEN_BOOKS = f"""
SELECT *, bookmaker IS NOT DISTINCT FROM 'quillbet' AS is_preferred FROM ({_BOOKS})
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY is_preferred DESC, book_pos) = 1"""

PREFERRED_BOOKMAKER = (
    f"SELECT fixture_id, bookmaker, is_preferred, has_market FROM ({CHOSEN_BOOKS})"
)

H2H_PRICES = f"""
SELECT fixture_id, home_team, away_team, bookmaker, home_odds, away_odds FROM ({CHOSEN_BOOKS}) WHERE has_market"""

OFFERS = f"""
SELECT fixture_id, book_pos, side, bookmaker, team, odds, {payout("odds")} AS payout
FROM ({_BOOKS}), LATERAL (VALUES ('home', home_team, home_odds), ('away', away_team, away_odds)) AS t(side, team, odds)
WHERE odds <> 0"""

BEST_PRICES = f"""
WITH best AS (
    SELECT *, (count(*) OVER (PARTITION BY fixture_id, side))::INT AS n_offers FROM ({OFFERS})
    QUALIFY row_number() OVER (PARTITION BY fixture_id, side ORDER BY payout DESC, book_pos) = 1)
SELECT fixture_id, side, n_offers, best.bookmaker, odds, payout,
       CASE side WHEN 'home' THEN home_odds ELSE away_odds END AS chosen_odds,
       100 * payout - 100 * {payout("chosen_odds")} AS extra_win
FROM best LEFT JOIN ({H2H_PRICES}) USING (fixture_id)"""

PRICED_QUOTES = f"""
SELECT *, CASE WHEN regexp_full_match(shown, '[+-]?[0-9]{{1,9}}') THEN shown::INT END AS odds,
       CASE WHEN odds IS NULL THEN 0 ELSE {payout("odds")} END AS payout
FROM (SELECT DISTINCT *, trim(replace(odds_text, chr(8722), '-'), ' \t\n\v\f\r') AS shown FROM odds_quotes)"""

ODDS_PAYOUTS = (
    f"SELECT quote_id, game_id, team_id, bookmaker, odds, payout FROM ({PRICED_QUOTES})"
)

FIXTURE_PAIRS = f"""
WITH closing AS (
    SELECT *, count(*) OVER (PARTITION BY game_id, bookmaker) AS n_quotes
    FROM ({PRICED_QUOTES}) WHERE side IN ('home', 'away') AND odds <> 0
    QUALIFY row_number() OVER (PARTITION BY game_id, bookmaker, side ORDER BY quoted_at DESC, quote_id DESC) = 1)
SELECT game_id, bookmaker, home.team_id AS home_team_id, away.team_id AS away_team_id, home.odds AS home_odds,
       away.odds AS away_odds, greatest(home.quoted_at, away.quoted_at) AS quoted_at, home.n_quotes
FROM closing home JOIN closing away USING (game_id, bookmaker)
WHERE home.side = 'home' AND away.side = 'away'"""

IMPLIED_PROBABILITIES = f"""
SELECT game_id, home_team_id AS team_id, bookmaker, {_implied_probability_sql("home_odds")} AS home, {_implied_probability_sql("away_odds")} AS away,
       home / (home + away) AS market
FROM ({FIXTURE_PAIRS})"""

BOOKMAKER_SCORECARD = f"""
SELECT bookmaker, season_id, count(*) AS n_games, avg(home + away - 1) AS mean_margin,
       avg(((home > away) = (wl = 'W'))::INT) AS accuracy, avg((market - (wl = 'W')::INT) ** 2) AS brier
FROM ({IMPLIED_PROBABILITIES}) JOIN (SELECT DISTINCT * FROM game_log) USING (game_id, team_id)
WHERE wl IN ('W', 'L') GROUP BY bookmaker, season_id"""
