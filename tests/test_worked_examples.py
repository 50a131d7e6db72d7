"""Check job outputs against hand-calculated results for two teams and two games.

The train split has no forecasts, so ensemble members are weighted equally and calibration is a no-op.
"""

import pytest

from oddsmith.jobs import all_jobs
from tests.support import (
    make_bookmaker,
    make_date,
    make_fixture,
    append_to_tables,
    moment,
    make_game_row,
    run_cases_concurrently,
    update,
)

AWAY_MATCHUP = "AAA @ BBB"


def make_forecast_row(shared_id, hours, label, *member_probs):
    ids = dict.fromkeys(["forecast_id", "fixture_id", "game_id", "team_id"], shared_id)
    probs_by_member = dict(zip(["p_a", "p_b", "p_c", "p_d"], member_probs))
    return {
        **ids,
        "issued_at": moment(hours),
        "split": "test",
        "label": label,
        **probs_by_member,
    }


def make_quote_row(quote_id, game_id, team_id, odds_text, hours):
    ids = {
        "quote_id": quote_id,
        "game_id": game_id,
        "team_id": team_id,
        "bookmaker": "b",
    }
    return {
        **ids,
        "side": "home" if game_id == team_id else "away",
        "odds_text": odds_text,
        "quoted_at": moment(hours),
    }


INPUT_TABLES = {
    # Team 1 wins game 1 at home and game 2 away. Game 3 arrives as updates, starting with a half-time row.
    "game_log": [
        make_game_row(1, 1),
        make_game_row(1, 2, matchup=AWAY_MATCHUP, wl="L"),
        make_game_row(2, 2, wl="L"),
        make_game_row(2, 1, matchup=AWAY_MATCHUP),
    ],
    "game_updates": [
        update(1, 1, make_game_row(3, 1, wl=None, pts=40.0)),
        update(2, 2, make_game_row(3, 1, wl="L", pts=88.0)),
        update(3, 9, make_game_row(3, 2, matchup=AWAY_MATCHUP, pts=91.0)),
    ],
    # The ensemble's home win probabilities are 0.72 and 0.62.
    "game_forecasts": [
        make_forecast_row(1, 0, 1, 0.9, 0.8, 0.78, 0.4),
        make_forecast_row(2, 24, 0, 0.6, 0.6, 0.88, 0.4),
    ],
    # Closing-line implied probabilities (home vs. away) are 0.25 vs. 0.75 and 0.5 vs. 0.6.
    "odds_quotes": [
        make_quote_row(1, 1, 1, "+100", 1),
        make_quote_row(2, 1, 1, "+300", 5),
        make_quote_row(3, 1, 2, "-300", 6),
        make_quote_row(4, 2, 2, "+100", 25),
        make_quote_row(5, 2, 1, "-150", 25),
    ],
    "team_catalog": [
        {"team_id": team_id, "abbreviation": f"T{team_id}", "nickname": nickname}
        for team_id, nickname in enumerate(["Otters", "Otters", "Herons"], 1)
    ],
    "name_aliases": [{"alias_id": 1, "alias_name": "HERONS!", "code": "T1"}],
    "odds_feed": [
        make_fixture(
            1,
            "T1",
            "T2",
            [
                make_bookmaker("x", ("T1", 100), ("T2", -200)),
                make_bookmaker("y", ("T1", 150)),
            ],
        ),
        make_fixture(2, "T1", "T2", []),
        make_fixture(3, "T1", "T2", [make_bookmaker("x", market="totals")]),
        make_fixture(4, "Nobody", "T2", [make_bookmaker("x")]),
        make_fixture(5, "T3", "T2", [make_bookmaker("x")]),
        make_fixture(6, "T1", "T2", [make_bookmaker("x", ("T1", 0), ("T2", 100))]),
    ],
    "fixture_forecasts": [make_forecast_row(1, 0, None, 0.6, 0.6, 0.6, 0.6)],
}
MARKET_BRIER = (0.75**2 + (5 / 11) ** 2) / 2

# Job name -> (filter condition, columns to select, expected rows).
EXPECTED_OUTPUTS = {
    "value_bet_backtest": (
        "true",
        "*",
        [
            (make_date(0), 1, 1, 67 - 33, 100, 100),
            (make_date(1), 1, 0, 57 - 43, -100, 0),
        ],
    ),
    "model_versus_market": (
        "true",
        "*",
        [("b", 2, (0.28**2 + 0.62**2) / 2, MARKET_BRIER, (0.47 + 0.62 - 5 / 11) / 2)],
    ),
    "bookmaker_scorecard": ("true", "*", [("b", 22025, 2, 0.05, 0.5, MARKET_BRIER)]),
    "top_value_bets": (
        "true",
        "rank side bookmaker odds avg_profit",
        [(1, "home", "y", 150, 150 * 0.55 - 45)],
    ),
    "slate_coverage": (
        "true",
        "fixture_id status",
        list(
            enumerate(
                [
                    "ready",
                    "no_bookmaker",
                    "no_market",
                    "unmapped_name",
                    "no_form",
                    "no_price",
                ],
                1,
            )
        ),
    ),
    "name_key_clashes": (
        "true",
        "*",
        [("herons", 2, "T1", "alias"), ("otters", 2, "T2", "catalog")],
    ),
    "extreme_threshold_sweep": (
        "bottom_pct = 50 and top_pct in (60, 70)",
        "top_pct n_min n_max brier",
        [(60, 0, 2, (0.1**2 + 0.88**2) / 2), (70, 0, 1, (0.1**2 + 0.62**2) / 2)],
    ),
    "ensemble_ablation": (
        "members = 'ad'",
        "*",
        [("ad", 2, (0.35**2 + 0.5**2) / 2, 0.5)],
    ),
    "confusion_matrix": (
        "member = 'd'",
        "label prediction n_rows",
        [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 0)],
    ),
    "stream_value_alerts": (
        "true",
        "quote_id prob avg_profit",
        [(1, 0.72, 34), (2, 0.72, 201 - 33), (4, 0.62, 14)],
    ),
    "stream_line_moves": (
        "game_id = 1",
        "team_id n_quotes open_payout close_payout max_payout",
        [(1, 2, 1, 3, 3), (2, 1, 1 / 3, 1 / 3, 1 / 3)],
    ),
    "stream_forecast_monitor": (
        "member = 'a'",
        "*",
        [("a", make_date(-2), 2, 0.5, 0.75, 0.5, (0.1**2 + 0.6**2) / 2)],
    ),
    "stream_game_pairs": (
        "true",
        "team_id update_id opp_pts settled",
        [(1, 2, 91, True), (2, 3, 88, True)],
    ),
    "stream_team_form": (
        "true",
        "team_id n_games pts_avg win_pct win_streak loss_streak home_win_pct",
        [(1, 3, 30, 2 / 3, 0, 1, 0.5), (2, 3, 31, 1 / 3, 1, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = append_to_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)

    def run_job(job_name):
        condition, columns, _ = EXPECTED_OUTPUTS[job_name]
        return sorted(
            all_jobs()[job_name](spark, data_dir)
            .filter(condition)
            .select(*columns.split())
            .collect()
        )

    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_job_matches_hand_calculated_output(results, name):
    rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in results[name].result()
    ]
    assert rows == EXPECTED_OUTPUTS[name][2]
