"""Column expressions for parsing American odds and valuing bets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, sqrt, translate, when

# Default stake for valuing a bet, and the haircut subtracted from its win probability as a safety margin.
STAKE = 100.0
HAIRCUT = 0.05


def parse_odds(text: Column | str) -> Column:
    """Parse an odds string such as ``+150`` or ``-250`` as an integer; null if it is malformed."""
    normalized = translate(text, "\N{MINUS SIGN}", "-")
    return regexp_extract(normalized, r"\A\s*([+-]?[0-9]{1,9})\s*\z", 1).try_cast("int")


def payout(odds: Column) -> Column:
    """Return the profit per unit stake of a winning bet: 1.5 at +150, 0.4 at -250. Null for null or zero odds."""
    return when(odds > 0, odds / 100).when(odds < 0, -100 / odds)


def payout_or_zero(odds: Column) -> Column:
    """Like :func:`payout`, but return 0 for null odds. Odds of 0 are invalid and still yield null."""
    return when(odds.isNull(), 0.0).otherwise(payout(odds))


def implied_probability(odds: Column) -> Column:
    """Return the win probability at which a bet at these odds breaks even."""
    abs_odds = F.abs(odds.cast("double"))
    return when(odds > 0, 100.0).when(odds < 0, abs_odds) / (abs_odds + 100)


def expected_profit(
    unit_payout: Column,
    probability: Column,
    stake: float = STAKE,
    haircut: float = HAIRCUT,
    loss_from: Column | None = None,
) -> Column:
    """Return a bet's expected profit. ``loss_from`` overrides the win probability used in the loss term."""
    loss_from = probability if loss_from is None else loss_from
    return stake * unit_payout * (probability - haircut) - stake * (
        1 - loss_from + haircut
    )


def profit_std(
    unit_payout: Column, probability: Column, stake: float = STAKE
) -> Column:
    """Return the standard deviation of a bet's profit; null if the probability is outside [0, 1]."""
    bernoulli_std = when(
        probability.between(0, 1), sqrt(probability * (1 - probability))
    )
    return stake * (unit_payout + 1) * bernoulli_std


def settled_profit(
    unit_payout: Column, has_won: Column, stake: float = STAKE
) -> Column:
    """Return a bet's realised profit or loss; null if ``has_won`` is null."""
    return when(has_won, stake * unit_payout).when(~has_won, -stake)
