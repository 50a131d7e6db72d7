"""Jobs that value upcoming games and backtest bets using blended forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from oddsmith.functions import odds
from oddsmith.functions.dates import utc_date
from oddsmith.functions.odds import HAIRCUT, STAKE
from oddsmith.operators import prices, quotes, risk, valuation
from oddsmith.operators.cleaning import CURRENT_SEASON
from oddsmith.operators.lookups import join_materialized
from oddsmith.operators.matchups import with_fixture_features
from oddsmith.operators.names import (
    SIDES,
    UNRESOLVED_TIER,
    NameResolver,
    with_team_codes,
)
from oddsmith.operators.picks import latest_per_key, top_n_per_key
from oddsmith.operators.prices import PREFERRED_BOOKMAKER
from oddsmith.plans.features import latest_form
from oddsmith.plans.forecasts import calibration_apply, fit_blend, settled
from oddsmith.plans.names import (
    build_name_resolver,
    resolve_and_report,
    resolve_names_exact,
)
from oddsmith.plans.odds import fixture_pairs, h2h_prices
from oddsmith.schemas import SIDE_KEY
from oddsmith.sources.csv_files import publish_results
from oddsmith.sources.tables import read_table
from oddsmith.workspace import run_concurrently, materialize, resolve_output_folder

PREVIEW_ROWS = 5
_BET_VALUES = ("prob", "avg_profit", "profit_std")


def fixture_features(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Build the 49 unscaled model features for each upcoming game, from the home team's perspective.

    Features are null if either team name has no exact match to a team with form data this season.
    """
    fixtures = _load_feed_with_exact_codes(spark, data_dir).select(
        "fixture_id", "home_code", "away_code"
    )
    return with_fixture_features(fixtures, latest_form(spark, data_dir, season))


def slate_coverage(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Report each upcoming game's status, to diagnose missing results: 'ready', or the first check that it fails."""
    failure_conditions = {
        "no_bookmaker": "not has_book",
        "no_market": "not has_market",
        "unmapped_name": f"(home_tier <> '{UNRESOLVED_TIER}' and away_tier <> '{UNRESOLVED_TIER}') is not true",
        "no_form": "not has_form",
        "no_price": "(home_odds <> 0 and away_odds <> 0) is not true",
    }
    cases = " ".join(
        f"when {condition} then '{status}'"
        for status, condition in failure_conditions.items()
    )
    games = prices.with_prices(_load_feed_with_exact_codes(spark, data_dir))
    return with_form_flag(
        games, load_codes_with_form(spark, data_dir, season)
    ).selectExpr(
        "fixture_id",
        "home_code",
        "away_code",
        f"case {cases} else 'ready' end as status",
    )


def slate_valuation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = CURRENT_SEASON,
    preferred: str = PREFERRED_BOOKMAKER,
    stake: float = STAKE,
    haircut: float = HAIRCUT,
    away_loss_from: str = "away",
) -> DataFrame:
    """Value both sides of every priced game from the ensemble forecasts, and publish the ``results`` file.

    Games without a complete forecast, or with a team that has no form data this season, are kept with null values.
    Also writes ``unmapped_names`` and prints a preview of the results.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    fixtures, codes, forecasts = run_concurrently(
        spark,
        [
            lambda: load_priced_fixtures(
                spark,
                data_dir,
                out_dir,
                preferred,
                build_name_resolver(spark, data_dir),
            ),
            lambda: load_codes_with_form(spark, data_dir, season),
            lambda: _fixture_probabilities(spark, data_dir),
        ],
    )
    slate = with_form_flag(fixtures, codes).join(forecasts, "fixture_id", "left")
    masked_slate = slate.withColumns(
        {f"{side}_prob": expr(f"if(has_form, {side}_prob, null)") for side in SIDES}
    )
    results = valuation.value_slate(masked_slate, stake, haircut, away_loss_from)
    return show_preview(publish_results(results, f"{out_dir}/results"))


def results_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the slate valuation and return its first five rows."""
    return _preview_rows(slate_valuation(spark, data_dir, out_dir))


def slate_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stake: float = STAKE
) -> DataFrame:
    """Compute the portfolio risk of placing every value bet on each UTC game day.

    Returns the day's expected profit and standard deviation without the haircut, the probability of a net loss, and
    the 5th percentile of profit. Bets on both sides of a game offset each other.
    """
    game_days = read_table(spark, data_dir, "odds_feed").select(
        "fixture_id", utc_date("commence_time").alias("game_day")
    )
    games = risk.games_with_value_bets(
        slate_valuation(spark, data_dir, out_dir, stake=stake), stake
    )
    return risk.portfolio_risk(games.join(game_days, "fixture_id"), "game_day")


def expected_profit(
    spark: SparkSession, data_dir: str, stake: float = STAKE, haircut: float = HAIRCUT
) -> DataFrame:
    """Compute the expected profit and its standard deviation for each offer in the odds feed.

    Offers on games without a complete forecast are kept with null values.
    """
    bets = valuation.value_bets(
        prices.explode_offers(_offers_with_probabilities(spark, data_dir)),
        stake,
        haircut,
    )
    return bets.select(
        "fixture_id",
        "book_pos",
        "side",
        "bookmaker",
        "team",
        "odds",
        "payout",
        *_BET_VALUES,
    )


def expected_profit_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy and symmetric expected away profit, flagging games where they disagree on profitability.

    The legacy formula derived the away team's loss probability from the home probability, which overvalues underdogs.
    """
    away_payout = odds.payout(col("away_odds"))
    away_prob = col("away_prob")
    return (
        h2h_prices(spark, data_dir)
        .filter("away_odds <> 0")
        .join(_fixture_probabilities(spark, data_dir), "fixture_id")
        .select(
            "fixture_id",
            "away_odds",
            "home_prob",
            "away_prob",
            odds.expected_profit(
                away_payout, away_prob, loss_from=col("home_prob")
            ).alias("published_profit"),
            odds.expected_profit(away_payout, away_prob).alias("symmetric_profit"),
        )
        .selectExpr(
            "*", "(published_profit > 0) <> (symmetric_profit > 0) as verdict_differs"
        )
    )


def top_value_bets(spark: SparkSession, data_dir: str, per_day: int = 10) -> DataFrame:
    """Return the top ``per_day`` bets for each UTC day, ranked by positive expected profit at the best price."""
    bets = valuation.value_bets(
        prices.select_best_offer(_offers_with_probabilities(spark, data_dir))
    ).filter("avg_profit > 0")
    dated_bets = bets.withColumn("game_day", utc_date("commence_time"))
    ranked = top_n_per_key(
        dated_bets, ["game_day"], [desc("avg_profit"), "fixture_id", "side"], per_day
    )
    return ranked.select(
        "game_day",
        "rank",
        "fixture_id",
        "side",
        "team",
        "bookmaker",
        "odds",
        *_BET_VALUES,
    )


def value_bet_backtest(
    spark: SparkSession, data_dir: str, stake: float = STAKE, haircut: float = HAIRCUT
) -> DataFrame:
    """Backtest the forecasts, comparing expected and realised profit per day.

    Each test forecast places a bet at the first quote at or after its issue time, if the expected profit is positive.
    """
    valid_quotes = quotes.usable_quotes(read_table(spark, data_dir, "odds_quotes"))
    return valuation.backtest_by_day(
        _latest_test_forecasts(spark, data_dir), valid_quotes, stake, haircut
    )


def model_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and market Brier scores for each bookmaker.

    Only test games for which the bookmaker has a closing line are included.
    """
    return (
        quotes.market_view(fixture_pairs(spark, data_dir))
        .join(_latest_test_forecasts(spark, data_dir), list(SIDE_KEY))
        .groupBy("bookmaker")
        .agg(
            count("*").alias("n_games"),
            expr("avg(pow(calibrated - label, 2)) as model_brier"),
            expr("avg(pow(market_probability - label, 2)) as market_brier"),
            expr("avg(abs(calibrated - market_probability)) as mean_gap"),
        )
    )


def load_priced_fixtures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    preferred: str,
    resolver: NameResolver,
) -> DataFrame:
    """Load priced upcoming games with team codes, and write a report of unresolved team names."""
    feed = read_table(spark, data_dir, "odds_feed")
    resolved_names = resolve_and_report(resolver, feed, "commence_time", out_dir)
    return with_team_codes(prices.priced_games(feed, preferred), resolved_names)


def show_preview(results: DataFrame) -> DataFrame:
    """Print the first rows of materialized results and return the full DataFrame."""
    _preview_rows(results).show(truncate=False)
    return results


def load_codes_with_form(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """Load the team codes that have form data this season, materialized for :func:`with_form_flag`."""
    return materialize(
        latest_form(spark, data_dir, season).selectExpr(
            "team_abbreviation", "true as in_form"
        )
    )


def with_form_flag(games: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a ``has_form`` column that is true when both team codes are in ``codes``."""
    for side in SIDES:
        games = join_materialized(
            games, codes, [f"{side}_code"], renamed=[f"{side}_code", f"{side}_in_form"]
        )
    return games.selectExpr("*", "(home_in_form and away_in_form) is true as has_form")


def _preview_rows(results: DataFrame) -> DataFrame:
    return results.orderBy("fixture_id").limit(PREVIEW_ROWS)


def _load_feed_with_exact_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_team_codes(
        read_table(spark, data_dir, "odds_feed"),
        materialize(resolve_names_exact(spark, data_dir)),
    )


def _fixture_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    blend = fit_blend(read_table(spark, data_dir, "game_forecasts"))
    scored = blend.apply(read_table(spark, data_dir, "fixture_forecasts"))
    return scored.selectExpr(
        "fixture_id", "calibrated as home_prob", "opp_calibrated as away_prob"
    )


def _offers_with_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = prices.side_offers(read_table(spark, data_dir, "odds_feed"))
    joined = offers.join(_fixture_probabilities(spark, data_dir), "fixture_id", "left")
    return joined.selectExpr("*", "if(side = 'home', home_prob, away_prob) as prob")


def _latest_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    test_forecasts = settled(calibration_apply(spark, data_dir), "test")
    scores = test_forecasts.select(
        *SIDE_KEY, "issued_at", "forecast_id", "calibrated", "label"
    )
    return latest_per_key(scores, SIDE_KEY, ["issued_at", "forecast_id"])
