"""Extract winner-market (moneyline) prices from each game's nested bookmakers. No operator here shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    try_element_at,
)

from oddsmith.functions.odds import payout, payout_or_zero

PREFERRED_BOOKMAKER = "quillbet"

# Market key for bets on the winner ("head to head").
WINNER_MARKET = "h2h"


def select_bookmaker(
    bookmakers: Column, preferred_bookmaker: str = PREFERRED_BOOKMAKER
) -> Column:
    """Return the preferred bookmaker's first entry, falling back to the first listed, or null if there are none."""
    return coalesce(
        _first_with_key(bookmakers, preferred_bookmaker),
        get(array_compact(bookmakers), 0),
    )


def get_winner_market(bookmaker: Column) -> Column:
    """Return the bookmaker's first winner market, or null if it has none."""
    return _first_with_key(bookmaker["markets"], WINNER_MARKET)


def get_team_price(market: Column, team_col: str) -> Column:
    """Return the price of the market's last outcome whose name exactly matches the value in ``team_col``."""
    team_outcomes = F.filter(
        market["outcomes"], lambda outcome: outcome["name"] == col(team_col)
    )
    return try_element_at(team_outcomes, lit(-1))["price"]


def with_prices(
    games: DataFrame, preferred_bookmaker: str = PREFERRED_BOOKMAKER
) -> DataFrame:
    """Add the selected ``bookmaker``, its ``home_odds`` and ``away_odds``, and ``has_book`` and ``has_market`` flags.

    There is no fallback to another bookmaker if the selected one has no winner market.
    """
    return (
        games.withColumn(
            "book", select_bookmaker(col("bookmakers"), preferred_bookmaker)
        )
        .withColumn("market", get_winner_market(col("book")))
        .select(
            *games.columns,
            isnotnull("book").alias("has_book"),
            isnotnull("market").alias("has_market"),
            col("book.key").alias("bookmaker"),
            get_team_price(col("market"), "home_team").alias("home_odds"),
            get_team_price(col("market"), "away_team").alias("away_odds"),
        )
    )


def priced_games(
    games: DataFrame, preferred_bookmaker: str = PREFERRED_BOOKMAKER
) -> DataFrame:
    """Return games whose selected bookmaker has a winner market, replacing ``bookmakers`` with its prices."""
    return (
        with_prices(games, preferred_bookmaker)
        .filter("has_market")
        .drop("bookmakers", "has_book", "has_market")
    )


def priced_sides(games: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot priced games with team codes into away and home rows, adding the ``profit`` per unit stake."""
    stack_expr = "stack(2, 'away', away_code, away_odds, 'home', home_code, home_odds) as (side, team, odds)"
    sides = games.selectExpr(
        *passthrough_cols,
        "bookmaker",
        "home_code as home_team",
        "away_code as away_team",
        stack_expr,
    )
    return sides.withColumn("profit", payout_or_zero(col("odds")))


def side_offers(games: DataFrame) -> DataFrame:
    """Return one row per game and ``side`` with its ``team`` and all valid ``offers``, in bookmaker order.

    Each offer is a struct of ``book_pos, bookmaker, odds, payout``.
    """

    def build_offers(team_col: str) -> Column:
        def to_offer(bookmaker: Column, position: Column) -> Column:
            odds = get_team_price(get_winner_market(bookmaker), team_col)
            return struct(
                position.alias("book_pos"),
                bookmaker["key"].alias("bookmaker"),
                odds.alias("odds"),
            )

        valid_offers = F.filter(
            transform("bookmakers", to_offer), lambda offer: offer["odds"] != 0
        )
        return transform(
            valid_offers, lambda offer: offer.withField("payout", payout(offer["odds"]))
        )

    passthrough_cols = [name for name in games.columns if name != "bookmakers"]
    game_offers = games.select(
        *passthrough_cols,
        build_offers("home_team").alias("home_offers"),
        build_offers("away_team").alias("away_offers"),
    )
    stack_expr = "stack(2, 'home', home_team, home_offers, 'away', away_team, away_offers) as (side, team, offers)"
    return game_offers.selectExpr(*passthrough_cols, stack_expr).filter(
        "size(offers) > 0"
    )


def explode_offers(sides: DataFrame) -> DataFrame:
    """Explode the output of :func:`side_offers` into one row per offer."""
    return sides.selectExpr("*", "inline(offers)").drop("offers")


def select_best_offer(sides: DataFrame) -> DataFrame:
    """Select the highest-payout offer per :func:`side_offers` row and add ``n_offers``. Ties go to the first listed."""
    return (
        sides.selectExpr("*", "array_max(offers.payout) as most")
        .selectExpr(
            "*",
            "size(offers) as n_offers",
            "inline(slice(filter(offers, it -> it.payout = most), 1, 1))",
        )
        .drop("offers", "most")
    )


def _first_with_key(entries: Column, key: str) -> Column:
    return get(F.filter(entries, lambda entry: entry["key"] == key), 0)
