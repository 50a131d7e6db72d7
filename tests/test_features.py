import math

import pytest

from oddsmith.operators import form
from oddsmith.operators.cleaning import clean_games
from oddsmith.plans import features, features_sql
from oddsmith.schemas import FORM_FEATURES
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_date,
    append_to_tables,
    load,
    get_query_plan,
    rows_of,
    run_sql,
    make_game_row,
    update,
)

AWAY_MATCHUP = "AAA @ BBB"
FEATURE_COLUMNS = ("pts_avg", "win_pct", "win_streak", "loss_streak", "home_win_pct")
SEASON_GAME_LOG = [
    make_game_row(1, 1, matchup=AWAY_MATCHUP, pts=100.0),
    make_game_row(2, 1, pts=110.0),
    make_game_row(3, 1, matchup=AWAY_MATCHUP, wl="L", pts=90.0),
    make_game_row(4, 1, wl="L", pts=None),
    make_game_row(5, 1, matchup=AWAY_MATCHUP, wl=None, pts=95.0),
    make_game_row(6, 1, pts=120.0),
]


def collect_by_game_id(df, columns=FEATURE_COLUMNS):
    return {row["game_id"]: tuple(row[name] for name in columns) for row in rows_of(df)}


def test_pregame_features_use_earlier_games_only(spark, tmp_path):
    assert collect_by_game_id(
        features.pregame_features(
            spark,
            append_to_tables(tmp_path, game_log=SEASON_GAME_LOG + SEASON_GAME_LOG[1:3]),
        )
    ) == {
        2: (100, 1, 1, 0, 0),
        3: (105, 1, 2, 0, 1),
        4: (100, 2 / 3, 0, 1, 1),
        5: (75, 1 / 2, 0, 2, 1 / 2),
        6: (79, 2 / 5, 0, 3, 1 / 2),
    }


def test_current_form_starts_at_first_home_game(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        game_log=[
            *SEASON_GAME_LOG,
            make_game_row(7, 2, matchup=AWAY_MATCHUP),
            make_game_row(8, 1, season_id=22024),
        ],
    )
    assert collect_by_game_id(features.current_form(spark, data_dir)) == {
        2: (105, 1, 2, 0, 1),
        3: (100, 2 / 3, 0, 1, 1),
        4: (75, 1 / 2, 0, 2, 1 / 2),
        5: (79, 2 / 5, 0, 3, 1 / 2),
        6: (515 / 6, 1 / 2, 1, 0, 2 / 3),
    }
    unfiltered_df = form.postgame_form(
        clean_games(read_table(spark, data_dir, "game_log")), require_home_game=False
    )
    assert collect_by_game_id(unfiltered_df)[1] == (100, 1, 1, 0, 0)


def test_games_are_ordered_by_date_then_id_and_non_finite_values_count_as_zero(
    spark, tmp_path
):
    game_log = [
        make_game_row(9, 1, game_date=make_date(1), pts=math.inf),
        make_game_row(3, 1, game_date=make_date(2), pts=math.nan),
        make_game_row(4, 1, game_date=make_date(2), pts=30.0),
        make_game_row(5, 1, game_date=make_date(2), pts=-math.inf, season_id=42025),
        make_game_row(1, 1, game_date=make_date(3)),
    ]
    result = features.pregame_features(
        spark, append_to_tables(tmp_path, game_log=game_log)
    )
    assert collect_by_game_id(result, ("n_prior", "pts_avg")) == {
        3: (1, 0),
        4: (2, 0),
        1: (3, 10),
    }


def test_changing_game_affects_only_later_features(spark, tmp_path):
    modified_log = [
        {**row, "wl": "W", "pts": 500.0} if row["game_id"] == 4 else row
        for row in SEASON_GAME_LOG
    ]
    before, after = (
        collect_by_game_id(
            features.pregame_features(
                spark, append_to_tables(tmp_path / name, game_log=game_log)
            ),
            FORM_FEATURES,
        )
        for name, game_log in (("before", SEASON_GAME_LOG), ("after", modified_log))
    )
    assert {game_id for game_id in before if before[game_id] != after[game_id]} == {
        5,
        6,
    }


def test_null_or_invalid_result_resets_both_streaks(spark, tmp_path):
    game_log = [
        make_game_row(game_id, 1, wl=wl)
        for game_id, wl in enumerate(["W", "W", None, "L", "L", "w", "W"])
    ]
    result = features.streaks(spark, append_to_tables(tmp_path, game_log=game_log))
    postgame_streaks = [(1, 0), (2, 0), (0, 0), (0, 1), (0, 2), (0, 0), (1, 0)]
    assert collect_by_game_id(result, ("win_streak", "loss_streak")) == dict(
        enumerate(postgame_streaks)
    )
    assert collect_by_game_id(
        result, ("prior_win_streak", "prior_loss_streak")
    ) == dict(enumerate([(None, None), *postgame_streaks[:-1]]))


def test_generic_features_support_custom_grouping_and_count_missing_values_in_denominator(
    spark, tmp_path
):
    game_log = [
        make_game_row(n, 1, season_id=12020 + n, stl=stl)
        for n, stl in enumerate([None, 6.0, math.nan, 3.0, 1.0])
    ]
    result = features.generic_prior_features(
        spark,
        append_to_tables(tmp_path, game_log=game_log),
        ["team_id"],
        ["game_id"],
        ["stl"],
    )
    assert collect_by_game_id(result, ("n_prior", "stl_avg")) == {
        2: (2, 3),
        3: (3, 2),
        4: (4, 2.25),
    }


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"order": ["game_date"]}, {(2, 1): (1, 10), (3, 1): (2, 20), (2, 2): (1, 20)}),
        (
            {"group": ["season_id"]},
            {(1, 2): (1, 10), (2, 1): (2, 15), (2, 2): (3, 20), (3, 1): (4, 25)},
        ),
    ],
)
def test_generic_features_retain_games_with_tied_sort_keys(
    spark, tmp_path, options, expected
):
    game_team_keys = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    game_log = [
        make_game_row(*key, game_date=make_date(0), pts=10.0 * n)
        for n, key in enumerate(game_team_keys, 1)
    ]
    result = features.generic_prior_features(
        spark,
        append_to_tables(tmp_path, game_log=game_log * 2),
        statistics=["pts"],
        **options
    )
    assert sorted(
        ((row.game_id, row.team_id), (row.n_prior, row.pts_avg))
        for row in result.collect()
    ) == sorted(expected.items())


def test_prior_streaks_and_home_win_pct_include_season_opener(spark, tmp_path):
    data_dir = append_to_tables(tmp_path, game_log=SEASON_GAME_LOG)
    streaks = collect_by_game_id(
        features.prior_streaks(spark, data_dir), ("win_streak", "loss_streak")
    )
    assert streaks == {1: (0, 0), 2: (1, 0), 3: (2, 0), 4: (0, 1), 5: (0, 2), 6: (0, 3)}
    rates = dict(features.prior_home_win_pct(spark, data_dir).drop("team_id").collect())
    assert rates == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0.5, 6: 0.5}


def test_opponent_pairs_evaluate_feature_windows_once(spark, small_dir):
    plan = get_query_plan(features.opponent_pairs(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_latest_form_is_keyed_by_abbreviation_not_team_id(spark, tmp_path):
    games = [(1, 1, "OLD"), (2, 1, "NEW"), (3, 2, "TWIN"), (3, 3, "TWIN")]
    game_log = [
        make_game_row(game_id, team_id, team_abbreviation=abbreviation)
        for game_id, team_id, abbreviation in games
    ]
    rows = rows_of(
        features.latest_form(spark, append_to_tables(tmp_path, game_log=game_log))
    )
    actual = {
        row["team_abbreviation"]: (row["team_id"], row["n_games"]) for row in rows
    }
    assert actual == {"OLD": (1, 1), "NEW": (1, 2), "TWIN": (3, 1)}


def test_opponent_pairs_require_history_for_both_teams(spark, tmp_path):
    teams_by_game = {1: [1, 2], 2: [1, 3], 3: [1, 2], 4: [2], 5: [1, 2, 3]}
    game_log = [
        make_game_row(game_id, team_id)
        for game_id, team_ids in teams_by_game.items()
        for team_id in team_ids
    ]
    pairs_df = features.opponent_pairs(
        spark, append_to_tables(tmp_path, game_log=game_log)
    )
    assert dict(pairs_df.groupBy("game_id").count().collect()) == {3: 2, 5: 6}


def test_current_form_shuffles_once_and_pushes_down_season_filter(spark, small_dir):
    plan = get_query_plan(features.current_form(spark, small_dir))
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert "GreaterThanOrEqual(season_id,22025)" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["pregame_features", "streaks", "generic_prior_features", "form_at_quote_time"],
)
def test_splitting_oversized_team_seasons_preserves_features(
    spark, messy_dir, cut_groups_above, name
):
    cut_groups_above(20)
    expected = run_sql(messy_dir, getattr(features_sql, name.upper()))
    assert_same_rows(rows_of(getattr(features, name)(spark, messy_dir)), expected)


def test_out_of_order_incremental_refresh_matches_full_rebuild(
    spark, small_dir, tmp_path
):
    data_dir = append_to_tables(tmp_path / "in", game_log=load(small_dir, "game_log"))
    out_dir = str(tmp_path / "out")
    updates = load(small_dir, "game_updates")
    for batch in (updates[70:], updates[:80], []):
        result = features.pregame_features_refresh(
            spark, append_to_tables(data_dir, game_updates=batch), out_dir
        )
        assert_same_rows(
            rows_of(result), run_sql(data_dir, features_sql.PREGAME_FEATURES_REFRESH)
        )


def test_interrupted_refresh_still_clears_stale_rows_when_game_changes_season(
    spark, tmp_path, monkeypatch
):
    game_log = [
        make_game_row(1, 1),
        make_game_row(2, 1),
        make_game_row(1, 2),
        make_game_row(2, 2),
    ]
    data_dir = append_to_tables(
        tmp_path / "in",
        game_log=game_log,
        game_updates=[update(1, 0, make_game_row(2, 1, season_id=12025))],
    )
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, rows, clear=None):
        original_upsert(table, rows, clear)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        features.pregame_features_refresh(spark, data_dir, str(tmp_path / "out"))
    result = features.pregame_features_refresh(spark, data_dir, str(tmp_path / "out"))

    assert result.select("game_id", "team_id").collect() == [(2, 2)]
    changes_df = spark.read.parquet(
        *map(str, tmp_path.glob("out/pregame_features/*-changes/rows/_part=*"))
    )
    assert {row.team_id for row in changes_df.collect()} == {1}
