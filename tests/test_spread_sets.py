import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from oddsmith.functions.vectors import to_matrix
from oddsmith.operators.splitting import Split
from oddsmith.plans import training, training_sql
from oddsmith.schemas import FORM_FEATURES, MODEL_FEATURES, STATISTICS
from tests.support import (
    assert_same_rows,
    collect_columns,
    append_to_tables,
    run_sql,
    make_game_row,
)


@pytest.fixture(scope="module")
def league_dir(spark, tmp_path_factory):
    """Write a game log with synthetic statistics and return its data directory. The last game has three teams."""
    rng = random.Random(1)
    game_log = [
        make_game_row(
            game_id,
            team_id,
            wl=rng.choice("WL"),
            **{name: rng.uniform(0, 99) for name in STATISTICS},
        )
        for game_id in range(1, 151)
        for team_id in rng.sample(range(1, 7), 3 if game_id == 150 else 2)
    ]
    return append_to_tables(tmp_path_factory.mktemp("league"), game_log=game_log)


def test_output_contains_all_terms_and_mirrored_rows_have_identical_values(
    spark, league_dir, tmp_path
):
    training.spread_training_table(spark, league_dir, str(tmp_path))
    output_table = pq.read_table(tmp_path / "spread_training_set").sort_by("game_id")
    assert_same_rows(
        output_table.to_pylist(),
        run_sql(league_dir, training_sql.SPREAD_TRAINING_TABLE),
    )
    sorted_terms = np.sort(
        to_matrix(output_table["terms"])[output_table["game_id"].to_numpy() < 150]
    )
    assert np.array_equal(sorted_terms[::2], sorted_terms[1::2])
    metadata = json.loads((tmp_path / "spread_terms.json").read_text())
    scaling_stats = dict(
        zip(metadata["names"], zip(metadata["means"], metadata["scales"]))
    )
    assert [scaling_stats[f"opp_{name}"] for name in FORM_FEATURES] == [
        scaling_stats[name] for name in FORM_FEATURES
    ]


def test_row_split_standardizes_team_and_opponent_features_independently(
    spark, league_dir, tmp_path
):
    result_df = training.spread_training_table(
        spark, league_dir, str(tmp_path), Split("row")
    )
    train_features = collect_columns(result_df.filter("split = 'train'"), "game_id")[
        "terms"
    ][:, : len(MODEL_FEATURES)]
    assert train_features.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert train_features.std(axis=0) == pytest.approx(
        [float(name != "home") for name in MODEL_FEATURES], abs=1e-9
    )


def test_spread_training_table_is_empty_without_train_rows(spark, league_dir, tmp_path):
    assert (
        training.spread_training_table(
            spark, league_dir, str(tmp_path), Split(test_share=0.99999)
        ).count()
        == 0
    )
