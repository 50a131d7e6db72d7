import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from oddsmith.operators import splitting
from oddsmith.operators.scaling import Scaler, degree_two_names, degree_two_terms
from oddsmith.plans import features_sql, training
from oddsmith.schemas import FORM_FEATURES, MODEL_FEATURES
from tests.support import append_to_tables, get_query_plan, run_sql, make_game_row


def held_out(df, **options):
    return {
        row.id
        for row in splitting.split_exact_size(df, ["id"], **options)
        .filter("split = 'test'")
        .collect()
    }


@pytest.mark.parametrize(
    ("n_rows", "test_size", "expected"),
    [
        (15, 0.2, 3),
        (16, 0.2, 4),
        (1, 0.2, 1),
        (0, 0.2, 0),
        (9, 2, 2),
        (3, 7, 3),
        (9, 0, 0),
    ],
)
def test_exact_split_returns_expected_test_size(spark, n_rows, test_size, expected):
    assert len(held_out(spark.range(n_rows), test_size=test_size)) == expected


def test_exact_split_depends_only_on_seed(spark, monkeypatch):
    df = spark.range(30_000)
    baseline_test_ids = held_out(df)
    monkeypatch.setattr(splitting, "SORTABLE_ROWS", 1)
    assert (
        held_out(df.repartition(3).sortWithinPartitions(desc("id")))
        == baseline_test_ids
    )
    assert len(held_out(df, seed=1) & baseline_test_ids) == pytest.approx(
        1200, rel=0.15
    )
    assert sum(row_id < 15_000 for row_id in baseline_test_ids) == pytest.approx(
        3000, rel=0.05
    )


def test_train_test_split_holds_out_20_percent_of_matchups(spark, messy_dir):
    pairs = run_sql(
        messy_dir,
        f"SELECT game_id, team_id, opp_team_id, win FROM ({features_sql.OPPONENT_PAIRS})",
    )
    rows = training.train_test_split(spark, messy_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        tuple(pair.values()) for pair in pairs
    )
    assert sum(row.split == "test" for row in rows) == math.ceil(len(pairs) / 5)


def test_scaler_fits_on_train_rows_and_ignores_rounding_noise(spark):
    rows = [
        ("train", [1.0, 0.1, 0.0]),
        ("train", [5.0, (0.1 + 0.1 + 0.1) / 3, 0.0]),
        ("test", [9.0, 2.1, 4.0]),
    ]
    df = spark.createDataFrame(rows, "split string, features array<double>")
    scaler = Scaler.fit(df, "abc")
    assert scaler.scales == [2, 1, 1]
    assert scaler.apply(df).collect()[-1].features == pytest.approx([3, 2, 4])
    assert Scaler.fit(df.filter("split = 'test'"), "abc") is None


def test_scaler_unrolls_full_length_arrays_and_matches_lambda_expression(spark):
    scaler = Scaler("ab", [0.1, -3.0], [0.7, 1e-3])
    df = spark.createDataFrame(
        [([0.3, 5.0],), ([None, 1.0],), ([2.0],), (None,)], "features array<double>"
    )
    scaled_df = scaler.apply(df)
    assert scaled_df.collect() == df.select(scaler.scaled(col("features"))).collect()
    assert "THEN array(" in get_query_plan(scaled_df)


def test_degree_two_terms_match_name_order():
    terms = dict(
        zip(
            degree_two_names("xyz"),
            degree_two_terms(np.array([[2.0, 3.0, 5.0]]))[0],
            strict=True,
        )
    )
    assert terms == {
        "x": 2,
        "y": 3,
        "z": 5,
        "x*x": 4,
        "x*y": 6,
        "x*z": 10,
        "y*y": 9,
        "y*z": 15,
        "z*z": 25,
    }


def test_training_sets_are_written_with_serving_metadata(spark, small_dir, tmp_path):
    split_counts = dict(
        training.training_table(spark, small_dir, str(tmp_path))
        .groupBy("split")
        .count()
        .collect()
    )
    training.spread_training_table(spark, small_dir, str(tmp_path))
    for name in ("training_set", "spread_training_set"):
        assert {
            split: spark.read.parquet(f"{tmp_path}/{name}/split={split}").count()
            for split in ("train", "test")
        } == split_counts
    scaler_params, spread_metadata = (
        json.loads((tmp_path / name).read_text())
        for name in ("scaler.json", "spread_terms.json")
    )
    assert Scaler(**scaler_params).names == list(MODEL_FEATURES)
    assert (len(spread_metadata["terms"]), spread_metadata["scales"]) == (
        1274,
        pytest.approx(scaler_params["scales"]),
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    feature_rows = run_sql(medium_dir, features_sql.PREGAME_FEATURES)
    quantile_rows = training.feature_quantiles_approx(spark, medium_dir).collect()
    assert {row[:2] for row in quantile_rows} == {
        (row["season"], name) for row in feature_rows for name in FORM_FEATURES
    }
    for season, name, n_rows, min_value, max_value, *quantiles in quantile_rows:
        values = np.array(
            [row[name] for row in feature_rows if row["season"] == season]
        )
        assert (n_rows, min_value, max_value) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for prob, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert np.isclose(values, quantile, rtol=1e-12, atol=1e-12).any()
            assert (values < quantile - 1e-9).sum() <= (prob + 0.003) * n_rows + 1
            assert (values <= quantile + 1e-9).sum() >= (prob - 0.003) * n_rows - 1


def test_training_sets_are_compressed_with_zstd(spark, tmp_path):
    game_log = [
        make_game_row(game_id, team_id, pts=float(game_id * team_id))
        for game_id in range(1, 9)
        for team_id in (1, 2)
    ]
    assert (
        training.training_table(
            spark, append_to_tables(tmp_path / "in", game_log=game_log), str(tmp_path)
        ).count()
        == 14
    )
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("training_set/*/*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
