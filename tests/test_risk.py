import collections
import math

import numpy as np
import pytest

from oddsmith.operators import risk
from oddsmith.plans import betting
from oddsmith.workspace import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, load, rows_of

SLATE_SCHEMA = (
    "book string, fixture_id long, home_odds int, away_odds int, home_prob double,"
    " avg_home_profit double, avg_away_profit double"
)


def assert_matches_enumerated_outcomes(row, games):
    profit_distribution, n_bets = {0: 1.0}, 0
    for game in games:
        bet_sides = [
            side for side in ("home", "away") if (game[f"avg_{side}_profit"] or 0) > 0
        ]
        home_prob = min(max(game["home_prob"] or 0, 0), 1)
        next_distribution = collections.Counter()
        n_bets = n_bets + len(bet_sides)
        for winner, win_prob in (("home", home_prob), ("away", 1 - home_prob)):
            game_profit = sum(
                (
                    100 * brute_force.payout(game[f"{side}_odds"])
                    if side == winner
                    else -100
                )
                for side in bet_sides
            )
            for total_profit, prob in profit_distribution.items():
                next_distribution[round(total_profit + game_profit, 7)] += (
                    prob * win_prob
                )
        profit_distribution = next_distribution
    profits, probs = np.array(sorted(profit_distribution.items())).T
    mean, (p04, p06) = (
        profits @ probs,
        profits[probs.cumsum().searchsorted([0.04, 0.06])],
    )
    expected_stats = n_bets, mean, math.sqrt(np.square(profits - mean) @ probs)
    assert (row["n_bets"], row["expected"], row["profit_std"]) == pytest.approx(
        expected_stats, abs=1e-4
    )
    assert row["loss_prob"] == pytest.approx(probs[profits < -0.005].sum(), abs=0.01)
    assert p04 - 1e-4 <= row["profit_p05"] <= p06 + 1e-4


def test_portfolio_risk_handles_hedges_long_shots_and_large_portfolios(
    spark, monkeypatch
):
    portfolios = {
        "hedge": [(100, 100, 0.5, 1.0, 1.0)],
        "long shot": [(9000, -300, 0.07, 5.0, None), (-150, 130, 0.8, 2.0, -1.0)],
        "beyond certain": [(-400, 300, 1.02, 9.0, -9.0), (None, 250, -0.1, None, 3.0)],
        "crowded": [(110, -130, 0.5, 1.0, -1.0)] * 400,
        "no bets": [(100, 100, 0.5, 0.0, None), (100, 100, None, None, None)],
    }
    portfolio_games = [
        (name, game) for name, games in portfolios.items() for game in games
    ]
    slate_df = create_small_df(
        spark,
        [(name, i - 3, *game) for i, (name, game) in enumerate(portfolio_games)],
        SLATE_SCHEMA,
    )
    risk_rows = rows_of(
        risk.portfolio_risk(risk.games_with_value_bets(slate_df), "book")
    )

    assert {row["book"] for row in risk_rows} == set(portfolios) - {"no bets"}
    for row in risk_rows:
        assert_matches_enumerated_outcomes(
            row, [game for game in rows_of(slate_df) if game["book"] == row["book"]]
        )
    monkeypatch.setattr(risk, "GAMES_PER_PART", 50)
    assert_same_rows(
        rows_of(
            risk.portfolio_risk(
                risk.games_with_value_bets(slate_df.repartition(5)), "book"
            )
        ),
        risk_rows,
        1e-6,
    )


def test_slate_risk_matches_enumerated_outcomes_per_game_day(spark, small_dir):
    game_day_by_fixture = {
        game["fixture_id"]: game["commence_time"].date()
        for game in load(small_dir, "odds_feed")
    }
    slate_rows, risk_rows = (
        rows_of(job(spark, small_dir))
        for job in (betting.slate_valuation, betting.slate_risk)
    )
    value_bet_games = [
        game
        for game in slate_rows
        if max(game["avg_home_profit"] or 0, game["avg_away_profit"] or 0) > 0
    ]
    assert (
        sorted(row["game_day"] for row in risk_rows)
        == sorted({game_day_by_fixture[game["fixture_id"]] for game in value_bet_games})
        != []
    )
    for row in risk_rows:
        assert_matches_enumerated_outcomes(
            row,
            [
                game
                for game in value_bet_games
                if game_day_by_fixture[game["fixture_id"]] == row["game_day"]
            ],
        )
