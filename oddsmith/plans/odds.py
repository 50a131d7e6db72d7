"""Jobs that flatten provider responses, the current slate and scraped quotes into price tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from oddsmith.functions.odds import STAKE, payout
from oddsmith.operators import prices, quotes
from oddsmith.operators.names import with_team_codes
from oddsmith.operators.prices import PREFERRED_BOOKMAKER
from oddsmith.plans.names import (
    build_name_resolver,
    resolve_and_report,
    resolve_names_fuzzy,
)
from oddsmith.schemas import SIDE_KEY
from oddsmith.sources import polls
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.landing import landed_polls
from oddsmith.sources.tables import read_table
from oddsmith.workspace import materialize, resolve_output_folder

_SIDE_VALUES = ("bookmaker", "team", "home_team", "away_team", "odds", "profit")


def odds_feed_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polls_dir: str | None = None,
) -> DataFrame:
    """Flatten the provider's raw responses into one row per price, with its position in each nested array.

    Reads the JSON files in ``polls_dir`` if given, otherwise the ``odds_polls`` table. Failed and malformed polls
    produce no rows and are written to ``rejected_polls``.
    """
    raw_polls = (
        landed_polls(spark, polls_dir)
        if polls_dir
        else read_table(spark, data_dir, "odds_polls")
    )
    games = parse_valid_polls(raw_polls, resolve_output_folder(spark, out_dir))
    position_cols = ("poll_id", "game_pos", "book_pos", "market_pos", "outcome_pos")
    game_cols = ("fetched_at", "fixture_id", "home_team", "away_team")
    return polls.offered_prices(games).select(
        *position_cols, *game_cols, "bookmaker", "market", "outcome_name", "price"
    )


def odds_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferred: str = PREFERRED_BOOKMAKER,
) -> DataFrame:
    """Ingest the provider's raw responses into the ``odds_sides`` table, with one row per side of each game.

    Each row has a team code, the selected bookmaker's odds and the profit per unit stake. Rows are upserted by
    ``poll_id``, so reruns are idempotent. Also writes ``rejected_polls`` and ``unmapped_names``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    games = parse_valid_polls(read_table(spark, data_dir, "odds_polls"), out_dir)
    resolved_names = resolve_and_report(
        build_name_resolver(spark, data_dir), games, "fetched_at", out_dir
    )
    games_with_codes = with_team_codes(
        prices.priced_games(games, preferred), resolved_names
    )
    sides = prices.priced_sides(
        games_with_codes, "poll_id", "game_pos", "fetched_at", "fixture_id"
    )
    table = KeyedTable(spark, f"{out_dir}/odds_sides", ["poll_id"])
    table.upsert(
        sides.select(
            "poll_id", "game_pos", "side", "fetched_at", "fixture_id", *_SIDE_VALUES
        )
    )
    return table.read()


def preferred_bookmaker(
    spark: SparkSession, data_dir: str, preferred: str = PREFERRED_BOOKMAKER
) -> DataFrame:
    """Return the bookmaker selected for each upcoming game: ``preferred`` if available, else the first listed."""
    games = prices.with_prices(
        read_table(spark, data_dir, "odds_feed"), preferred
    ).filter("has_book")
    is_preferred = col("bookmaker").eqNullSafe(preferred).alias("is_preferred")
    return games.select("fixture_id", "bookmaker", is_preferred, "has_market")


def h2h_prices(
    spark: SparkSession, data_dir: str, preferred: str = PREFERRED_BOOKMAKER
) -> DataFrame:
    """Return each upcoming game's home and away odds from the ``preferred`` bookmaker, else the first listed.

    A game is dropped if the selected bookmaker has no head-to-head (h2h) market for it.
    """
    return prices.priced_games(
        read_table(spark, data_dir, "odds_feed"), preferred
    ).drop("commence_time")


def odds_sides(
    spark: SparkSession, data_dir: str, preferred: str = PREFERRED_BOOKMAKER
) -> DataFrame:
    """Return the current slate as one away row and one home row per game, with team codes and payouts."""
    resolved_names = materialize(resolve_names_fuzzy(spark, data_dir))
    games_with_codes = with_team_codes(
        h2h_prices(spark, data_dir, preferred), resolved_names
    )
    return prices.priced_sides(games_with_codes, "fixture_id").select(
        "fixture_id", "side", *_SIDE_VALUES
    )


def best_prices(
    spark: SparkSession, data_dir: str, preferred: str = PREFERRED_BOOKMAKER
) -> DataFrame:
    """Return the highest payout for each side of each upcoming game, and the bookmaker offering it.

    ``extra_win`` is the additional profit on a winning bet of 100, compared with the bookmaker selected for the
    slate.
    """
    games = prices.with_prices(
        read_table(spark, data_dir, "odds_feed"), preferred
    ).drop("bookmaker")
    best_offers = prices.select_best_offer(prices.side_offers(games)).selectExpr(
        "fixture_id",
        "side",
        "n_offers",
        "bookmaker",
        "odds",
        "payout",
        "if(side = 'home', home_odds, away_odds) as chosen_odds",
    )
    return best_offers.withColumn(
        "extra_win", STAKE * col("payout") - STAKE * payout(col("chosen_odds"))
    )


def odds_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped quote's odds text and compute the profit per unit stake.

    Text that isn't a plain signed integer gives null odds and a payout of 0.
    """
    priced_quotes = quotes.priced_quotes(read_table(spark, data_dir, "odds_quotes"))
    return priced_quotes.select("quote_id", *SIDE_KEY, "bookmaker", "odds", "payout")


def fixture_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing line per game and bookmaker: the latest valid quote for each side."""
    return quotes.closing_lines(read_table(spark, data_dir, "odds_quotes"))


def bookmaker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each bookmaker's closing lines by season, as a baseline for the models.

    Returns the mean margin (overround), accuracy and Brier score.
    """
    completed_games = read_table(spark, data_dir, "game_log").filter("wl in ('W', 'L')")
    results = completed_games.selectExpr(
        *SIDE_KEY, "season_id", "int(wl = 'W') as label"
    ).distinct()
    return (
        quotes.market_view(fixture_pairs(spark, data_dir))
        .join(results, list(SIDE_KEY))
        .groupBy("bookmaker", "season_id")
        .agg(
            count("*").alias("n_games"),
            avg("margin").alias("mean_margin"),
            expr("avg(int(favourite = label)) as accuracy"),
            expr("avg(pow(market_probability - label, 2)) as brier"),
        )
    )


def parse_valid_polls(raw_polls: DataFrame, out_dir: str) -> DataFrame:
    parsed_polls = materialize(polls.parse_polls(raw_polls))
    polls.rejected_polls(parsed_polls).write.mode("overwrite").parquet(
        f"{out_dir}/rejected_polls"
    )
    return polls.polled_games(parsed_polls)
