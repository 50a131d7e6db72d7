"""Risk metrics for a portfolio of bets, from the distribution of its total profit over all game outcomes."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from oddsmith.functions.odds import STAKE, payout
from oddsmith.operators.lookups import join_materialized
from oddsmith.operators.splitting import SEED
from oddsmith.workspace import materialize

# With this many scenarios, the probability of a 0.01 error anywhere in the empirical CDF is below 1e-8 for any
# portfolio (Dvoretzky-Kiefer-Wolfowitz inequality).
SCENARIOS = 100_000
BAD_DAY = 0.05

# Loss threshold, slightly below zero so that rounding error does not turn a break-even total into a loss.
LOSS_BELOW = -0.005

# Approximate number of games simulated per task. Each task emits only its per-scenario totals.
GAMES_PER_PART = 500


def games_with_value_bets(valued_games: DataFrame, stake: float = STAKE) -> DataFrame:
    """Return games with a positive expected profit on either side, adding ``n_bets`` and the home win ``chance``.

    ``if_home`` and ``if_away`` are the net profit of all bets on the game if that side wins.
    """
    value_bet_flags = {
        side: (col(f"avg_{side}_profit") > 0).eqNullSafe(True)
        for side in ("home", "away")
    }
    n_bets = value_bet_flags["home"].cast("int") + value_bet_flags["away"].cast("int")
    outcome_profits = {
        f"if_{side}": stake
        * (when(is_value_bet, payout(col(f"{side}_odds")) + 1).otherwise(0) - n_bets)
        for side, is_value_bet in value_bet_flags.items()
    }
    home_win_prob = expr("least(greatest(home_prob, 0D), 1D)")
    return valued_games.withColumns(
        {"n_bets": n_bets, "chance": home_win_prob, **outcome_profits}
    ).filter("n_bets > 0")


def portfolio_risk(
    games: DataFrame, portfolio_col: str, n_scenarios: int = SCENARIOS, seed: int = SEED
) -> DataFrame:
    """Compute risk metrics per ``portfolio_col`` from :func:`games_with_value_bets`, assuming independent games.

    ``expected`` and ``profit_std`` are exact. ``loss_prob`` and the 5% quantile ``profit_p05`` are estimated from
    ``n_scenarios`` Monte Carlo runs, since a normal approximation is poor for a few bets or one long shot. Each game's
    draws are seeded by ``seed`` and its unique ``fixture_id``, so results don't depend on partitioning.
    """
    games = materialize(
        games.select(
            portfolio_col, "fixture_id", "n_bets", "chance", "if_home", "if_away"
        )
    )
    agg_exprs = (
        "sum(n_bets) as n_bets",
        "sum(chance * if_home + (1 - chance) * if_away) as expected",
        "sqrt(sum(chance * (1 - chance) * pow(if_home - if_away, 2))) as profit_std",
        f"ceil(count(*) / {GAMES_PER_PART}) as parts",
    )
    portfolios = materialize(games.groupBy(portfolio_col).agg(*map(expr, agg_exprs)))

    def simulate_bucket(bucket: pa.Table) -> pa.Table:
        totals = np.zeros(n_scenarios)
        for game in bucket.sort_by("fixture_id").to_pylist():
            draws = np.random.default_rng([seed, game["fixture_id"] % 2**64]).random(
                n_scenarios
            )
            totals += np.where(draws < game["chance"], game["if_home"], game["if_away"])
        return pa.table(
            {portfolio_col: bucket[portfolio_col][:1], "totals": [totals.tobytes()]}
        )

    def compute_tail_risk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = (
            row
            for batch in batches
            for row in zip(batch[portfolio_col], batch["totals"])
        )
        for portfolio, portfolio_rows in groupby(partial_totals, lambda row: row[0]):
            totals = sum(
                np.frombuffer(packed.as_buffer()) for _, packed in portfolio_rows
            )
            tail_metrics = [(totals < LOSS_BELOW).mean()], [
                np.quantile(totals, BAD_DAY, method="inverted_cdf")
            ]
            yield pa.record_batch(
                [pa.repeat(portfolio, 1), *tail_metrics],
                [portfolio_col, "loss_prob", "profit_p05"],
            )

    key_schema = f"{portfolio_col} {dict(games.dtypes)[portfolio_col]}"
    joined = join_materialized(
        games,
        portfolios.select(portfolio_col, "parts"),
        [portfolio_col],
        ["fixture_id"],
        "inner",
    )
    # Rows are small but expensive to simulate, so set the partition count explicitly instead of by data size.
    n_partitions = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = joined.withColumn(
        "part", expr("pmod(xxhash64(fixture_id), parts)")
    ).repartition(n_partitions, portfolio_col, "part")
    simulated = bucketed.groupBy(portfolio_col, "part").applyInArrow(
        simulate_bucket, f"{key_schema}, totals binary"
    )
    sorted_totals = simulated.repartition(portfolio_col).sortWithinPartitions(
        portfolio_col
    )
    return portfolios.drop("parts").join(
        sorted_totals.mapInArrow(
            compute_tail_risk, f"{key_schema}, loss_prob double, profit_p05 double"
        ),
        portfolio_col,
    )
