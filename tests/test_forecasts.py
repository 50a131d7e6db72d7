import json
import math

import numpy as np
import pytest

from oddsmith.operators import ensemble, metrics
from oddsmith.operators.calibration import Calibration
from oddsmith.plans import forecasts, forecasts_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_to_tables,
    load,
    moment,
    read_report,
    rows_of,
    run_sql,
)

SCORE_LABEL_PAIRS = [
    (0.0, 0),
    (0.1, 0),
    (0.3, 1),
    (0.3, 0),
    (0.5, 0),
    (0.7, 1),
    (0.7, 1),
    (1.0, 1),
]


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(
        [("m", *row) for row in SCORE_LABEL_PAIRS],
        "member string, probability double, label int",
    )


def members(spark, *rows):
    return spark.createDataFrame(
        rows, ", ".join(f"p_{name} double" for name in "wxyz"[: len(rows[0])])
    )


def test_auc_counts_ties_as_half(scores):
    assert metrics.exact_auc(scores, ["member"]).collect() == [("m", 4, 4, 0.90625)]
    assert metrics.exact_auc(scores.filter("label = 1"), ["member"]).collect() == [
        ("m", 4, 0, None)
    ]
    assert (
        scores.selectExpr(metrics.balanced_accuracy_sql("probability")).first()[0]
        == 0.875
    )


def test_splitting_oversized_groups_preserves_auc(spark, small_dir, cut_groups_above):
    cut_groups_above(30)
    assert_same_rows(
        rows_of(forecasts.roc_auc(spark, small_dir)),
        run_sql(small_dir, forecasts_sql.ROC_AUC),
    )


def test_auc_is_null_for_small_test_split(spark):
    rows = [
        (size, split, n / size, n % 2)
        for size in (50, 51)
        for split in ("train", "test")
        for n in range(size)
    ]
    df = spark.createDataFrame(
        rows, "size int, split string, probability double, label int"
    )
    assert [
        row[:2] for row in metrics.auc_by_split(df, "size").collect() if row.auc is None
    ] == [(50, "test")]


def test_monthly_auc_error_is_bounded_by_near_tie_rate(spark, medium_dir):
    groups = {}
    for row in run_sql(medium_dir, forecasts_sql.MEMBER_FORECASTS):
        month = row["issued_at"].astimezone(moment(0).tzinfo).date().replace(day=1)
        groups.setdefault((row["member"], month), []).append(
            (row["probability"], row["label"])
        )
    result = forecasts.monthly_auc_approx(spark, medium_dir).collect()
    assert len(result) == len(groups)
    for member, month, n_wins, n_losses, auc in result:
        probs, labels = np.array(groups[member, month]).T
        pairwise_diffs = np.abs(
            np.subtract.outer(probs[labels == 1], probs[labels == 0])
        )
        assert (n_wins, n_losses) == pairwise_diffs.shape
        if pairwise_diffs.size:
            assert (
                abs(auc - brute_force.auc(probs, labels))
                <= ((pairwise_diffs > 0) & (pairwise_diffs < 0.001)).mean() + 1e-12
            )
        else:
            assert auc is None


def test_reliability_bins_exclude_probability_of_one(scores):
    bins = {
        row.bin: row
        for row in metrics.reliability_curve(scores, "member", ["m"], 15).collect()
    }
    assert {bin_id: row.n_rows for bin_id, row in bins.items() if row.n_rows} == {
        0: 1,
        1: 1,
        4: 2,
        7: 1,
        10: 2,
    }
    assert (bins[4].win_rate, bins[4].error) == (0.5, pytest.approx(0.883883))
    assert (bins[2].win_rate, bins[2].error, bins[2].share) == (2.5 / 15, 0.5, 0)
    assert sum(row.share for row in bins.values()) == 7 / 8


def test_majority_vote_can_disagree_with_probability_and_tie_predicts_loss(spark):
    row = ensemble.blend(
        members(spark, (0.9, 0.45, 0.45)), dict.fromkeys("wxy", 1 / 3)
    ).first()
    assert (row.probability, row.prediction) == (pytest.approx(0.6), 0)
    assert (
        ensemble.blend(members(spark, (0.9, 0.5)), dict.fromkeys("wx", 0.5))
        .first()
        .prediction
        == 0
    )


def test_extreme_probability_is_selected_only_beyond_threshold(spark):
    members_df = members(spark, (0.875, 0.5), (0.125, 0.5), (0.25, 0.5))

    def collect_selections(lower, upper):
        return [
            (row.branch, row.probability)
            for row in ensemble.with_extreme_probability(
                members_df, "wx", lower, upper
            ).collect()
        ]

    assert collect_selections(0.375, 0.625) == [
        ("max", 0.875),
        ("min", 0.125),
        ("mean", 0.375),
    ]
    assert collect_selections(0.9, 0.1)[0] == ("min", 0.5)


def test_falls_back_to_equal_weights_and_identity_calibration_without_valid_training_rows(
    spark, tmp_path
):
    base_row = {
        "game_id": 1,
        "team_id": 1,
        "issued_at": moment(0),
        "split": "train",
        "label": 1,
    }
    base_row |= {"p_b": 0.5, "p_c": 0.5, "p_d": 0.5}
    overrides = [
        {"p_a": math.nan},
        {"p_a": None},
        {"p_a": 55.0},
        {"p_a": 0.5, "label": 2},
        {"p_a": 0.9, "split": "test"},
    ]
    data_dir = append_to_tables(
        tmp_path,
        game_forecasts=[
            base_row | override | {"forecast_id": n}
            for n, override in enumerate(overrides)
        ],
    )
    assert forecasts.ensemble_weights(spark, data_dir).collect() == [
        (member, None, 0.25) for member in "abcd"
    ]
    curve = forecasts.calibration_fit(spark, data_dir).collect()
    assert [row.calibrated for row in curve] == pytest.approx(
        [n / 99 for n in range(100)], abs=1e-12
    )


def test_held_out_labels_do_not_leak_into_calibration(spark, small_dir, tmp_path):
    relabeled_rows = [
        row | {"label": 0} if row["split"] == "test" else row
        for row in load(small_dir, "game_forecasts")
    ]
    expected, actual = (
        rows_of(forecasts.calibration_apply(spark, data_dir).drop("label"))
        for data_dir in (
            small_dir,
            append_to_tables(tmp_path, game_forecasts=relabeled_rows),
        )
    )
    assert_same_rows(actual, expected, tolerance=0)


def test_calibration_can_clip_and_rescale(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (None,)], "probability double")

    def calibrate(**options):
        return [
            row[1:] for row in Calibration((0.25, 1.0)).apply(df, **options).collect()
        ]

    assert calibrate() == [(1.25, -0.75), (0.25, 0.25), (None, None)]
    assert calibrate(clip=True, rescale=True) == [(1, 0), (0.5, 0.5), (None, None)]


def test_writes_fitted_calibration_and_reports(spark, small_dir, tmp_path):
    curve = forecasts.calibration_fit(spark, small_dir, str(tmp_path)).collect()
    saved = json.loads((tmp_path / "calibration.json").read_text())
    assert Calibration(saved["coefficients"]).curve(spark).collect() == curve

    forecasts.calibration_report(spark, small_dir, str(tmp_path))
    assert len(read_report(tmp_path / "reliability")) == 45
    report_values = [
        float(row["calibrated"]) for row in read_report(tmp_path / "calibration_curve")
    ]
    assert report_values == [point.calibrated for point in curve]
