import functools

import numpy as np
import pytest
from pyspark.sql.functions import expr

from oddsmith.models import blocks, logistic
from oddsmith.models.margin import MarginModel
from oddsmith.operators.scaling import degree_two_terms
from oddsmith.plans import features_sql, models, training_sql
from oddsmith.schemas import MATCHUP_KEY, MODEL_FEATURES
from oddsmith.workspace import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_columns,
    append_to_tables,
    load,
    read_report,
    rows_of,
    run_sql,
    run_cases_concurrently,
)


def query_column_arrays(data_dir, sql):
    rows = run_sql(data_dir, f"FROM ({sql}) ORDER BY game_id, team_id, opp_team_id")
    return {name: np.array([row[name] for row in rows]) for name in rows[0]}


@pytest.fixture(scope="module")
def small_set(small_dir):
    table = query_column_arrays(small_dir, training_sql.TRAINING_TABLE)
    return table["features"], table["label"], table["split"] == "train"


@pytest.fixture(scope="module")
def scored(request, spark, medium_dir):
    return run_cases_concurrently(
        request,
        lambda name: collect_columns(
            getattr(models, name)(spark, medium_dir), *MATCHUP_KEY
        ),
    )


def examples(spark, features, target, target_ddl="label int"):
    rows = list(
        zip(
            range(len(features)),
            np.asarray(target).tolist(),
            np.asarray(features, float).tolist(),
        )
    )
    return create_small_df(
        spark, rows, f"game_id long, {target_ddl}, features array<double>"
    )


def test_sum_over_many_partitions_uses_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = examples(spark, np.arange(20).reshape(10, 2), np.arange(10)).repartition(14)
    with blocks.cached_blocks(df, ["label"]) as cached:
        assert cached.sum(lambda block: block.sum(axis=0), [3]).tolist() == [
            45,
            90,
            100,
        ]
    assert not cached.rows.is_cached


def test_large_partial_sums_are_merged_before_collecting_to_driver(spark, monkeypatch):
    df = examples(spark, np.ones((18, 1)), np.arange(18)).repartition(9)
    size = 600_000
    collected_row_counts = []
    to_arrow = type(df).toArrow

    def to_arrow_spy(partials_df):
        collected_row_counts.append(len(table := to_arrow(partials_df)))
        return table

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    with blocks.cached_blocks(df, ["label"]) as cached:
        assert (
            cached.sum(lambda block: np.full(size, block[:, 0].sum()), [size]) == 153
        ).all()
    assert collected_row_counts == [3]


def test_models_share_hessian_only_if_all_margins_are_close():
    inputs = np.random.default_rng(9).normal(size=(200, 3))
    margins = inputs[:, 0] + np.array([[0], [0.05], [1], [0], [0.01]])
    margins[3, -1] += 5
    hessian_groups = list(logistic._shared_hessians(inputs, margins))
    assert sorted(model_indices.tolist() for model_indices, _ in hessian_groups) == [
        [0, 1, 4],
        [2],
        [3],
    ]
    for model_indices, hessian in hessian_groups:
        for probabilities in 1 / (1 + np.exp(-margins[model_indices])):
            exact_hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
            assert np.linalg.eigvals(
                np.linalg.solve(hessian, exact_hessian)
            ) == pytest.approx(1, abs=0.1)


def test_logistic_path_converges_at_every_regularization_strength(
    spark, small_dir, small_set
):
    features, labels, train_mask = small_set
    expected = []
    for step, c in enumerate(np.logspace(-4, 4, 10).tolist()):
        weights = brute_force.fit_logistic_newton(
            features[train_mask], labels[train_mask], c
        )
        probabilities = brute_force.predict_probabilities(weights, features)
        losses = [
            brute_force.mean_log_loss(probabilities[mask], labels[mask])
            for mask in (train_mask, ~train_mask)
        ]
        objective = float(
            losses[0] + weights[1:] @ weights[1:] / (2 * c * train_mask.sum())
        )
        loss_by_split = {"train_log_loss": losses[0], "test_log_loss": losses[1]}
        expected.append({"step": step, "c": c, "objective": objective, **loss_by_split})
    assert_same_rows(
        rows_of(models.logistic_path(spark, small_dir)), expected, tolerance=1e-8
    )


def test_cross_validation_reports_fold_accuracies_and_refits_best_model(
    spark, small_set
):
    features, labels, train_mask = small_set
    features, labels = features[train_mask], labels[train_mask]
    df = examples(spark, features, labels)
    folds = collect_columns(
        df.withColumn("fold", expr(logistic.stratified_fold(df, 5))), "game_id"
    )["fold"]
    assert all(np.ptp(np.bincount(folds[labels == label])) <= 1 for label in (0, 1))

    model = logistic.LogisticModel.cross_validate(df, strengths=[10, 1e-4, 0.03])

    mean_accuracies = {}
    for c, fold, accuracy in model.validation:
        weights = brute_force.fit_logistic_newton(
            features[folds != fold], labels[folds != fold], c
        )
        is_correct = (
            brute_force.predict_probabilities(weights, features) > 0.5
        ) == labels
        assert accuracy == pytest.approx(is_correct[folds == fold].mean())
        mean_accuracies[c] = mean_accuracies.get(c, 0) + accuracy / 5
    assert (len(model.validation), model.c) == (
        15,
        max(mean_accuracies, key=mean_accuracies.get),
    )
    expected_weights = brute_force.fit_logistic_newton(features, labels, model.c)
    assert [model.intercept, *model.coefficients] == pytest.approx(
        expected_weights, abs=1e-7
    )


def test_scores_and_coefficient_ranking_use_same_model(
    spark, small_dir, small_set, tmp_path
):
    predictions = collect_columns(
        models.logistic_cv(spark, small_dir, str(tmp_path)), *MATCHUP_KEY
    )
    ranking = collect_columns(
        models.coefficient_ranking(spark, small_dir), "feature_pos"
    )
    weights = np.append(ranking["intercept"][0], ranking["coefficient"])
    assert predictions["probability"] == pytest.approx(
        brute_force.predict_probabilities(weights, small_set[0])
    )
    assert tuple(ranking["feature"]) == MODEL_FEATURES
    assert list(ranking["rank"]) == [
        *((-ranking["coefficient"][:45]).argsort().argsort() + 1),
        None,
        None,
        None,
        None,
    ]
    assert len(read_report(tmp_path / "validation_accuracy")) == 50


@pytest.mark.parametrize(
    "labels", [[0, 0, 1, 1], [1, 1, 1, 1]], ids=["separable", "one label"]
)
def test_logistic_fit_terminates_on_degenerate_data(spark, labels):
    df = examples(spark, [[-300, 0], [-1, 0], [1, 0], [2, 0]], labels)
    for model in (
        logistic.LogisticModel.fit(df, c=1e4),
        logistic.LogisticModel.cross_validate(df, [1e4]),
    ):
        assert collect_columns(model.predict(df, ["game_id"]), "game_id")[
            "probability"
        ] == pytest.approx(labels, abs=0.01)


def test_walk_forward_matches_per_season_retraining(spark, medium_dir):
    pairs = query_column_arrays(medium_dir, features_sql.OPPONENT_PAIRS)
    raw = np.column_stack([pairs[name] for name in MODEL_FEATURES])
    labels = pairs["win"]
    expected = []
    for season in np.unique(pairs["season"])[1:].tolist():
        train_mask = pairs["season"] < season
        test_mask = pairs["season"] == season
        features = (raw - raw[train_mask].mean(axis=0)) / np.where(
            np.ptp(raw[train_mask], axis=0), raw[train_mask].std(axis=0), 1
        )
        weights = brute_force.fit_logistic_newton(
            features[train_mask], labels[train_mask], 0.01
        )
        probabilities = brute_force.predict_probabilities(weights, features[test_mask])
        expected.append(
            {
                "season": season,
                "n_train": int(train_mask.sum()),
                "n_test": int(test_mask.sum()),
                "log_loss": brute_force.mean_log_loss(probabilities, labels[test_mask]),
                "brier": float(np.square(probabilities - labels[test_mask]).mean()),
            }
        )
    assert_same_rows(
        rows_of(models.walk_forward_backtest(spark, medium_dir)),
        expected,
        tolerance=1e-8,
    )


def test_outlier_in_last_season_does_not_leak_into_earlier_seasons(
    spark, small_dir, tmp_path
):
    log = load(small_dir, "game_log")
    first_game = min(
        (row for row in log if row["season_id"] == 22025),
        key=lambda row: row["game_date"],
    )
    log_with_outlier = [
        row | {"pts": 1e9} if row["game_id"] == first_game["game_id"] else row
        for row in log
    ]
    before, after = (
        sorted(
            rows_of(models.walk_forward_backtest(spark, data_dir)),
            key=lambda row: row["season"],
        )
        for data_dir in (
            small_dir,
            append_to_tables(tmp_path, game_log=log_with_outlier),
        )
    )
    assert_same_rows(after[:-1], before[:-1], tolerance=1e-12)
    assert after[-1]["log_loss"] != pytest.approx(before[-1]["log_loss"])


def test_margin_model_matches_ridge_on_polynomial_features(spark):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(600, 4))
    spread = (
        3 + features[:, 0] - 2 * features[:, 1] * features[:, 3] + rng.normal(size=600)
    )
    df = examples(spark, features, spread, "spread double")

    model = MarginModel.fit(df)

    inputs = np.column_stack([np.ones(600), degree_two_terms(features)])
    weights = np.linalg.solve(
        inputs.T @ inputs + np.diag([0] + [model.penalty] * 14), inputs.T @ spread
    )
    assert model.penalty < 100
    assert collect_columns(df.withColumn("it", model.prediction()), "game_id")[
        "it"
    ] == pytest.approx(inputs @ weights)


def test_margin_model_beats_mean_baseline_on_test_set(spark, medium_dir):
    result = collect_columns(models.spread_regression(spark, medium_dir), *MATCHUP_KEY)
    spread = result["spread"]
    test_mask = result["split"] == "test"
    baseline_mse = np.square(spread[~test_mask].mean() - spread[test_mask]).mean()
    assert (
        np.square(result["predicted_spread"] - spread)[test_mask].mean()
        < 0.9 * baseline_mse
    )


@pytest.mark.parametrize(
    "name", ["random_forest", "gradient_boosting", "mlp_classifier", "logistic_cv"]
)
def test_models_are_competitive_with_win_record_baseline(scored, record_auc, name):
    result = scored[name].result()
    probabilities = result["probability"]
    labels = result["label"]
    test_mask = result["split"] == "test"
    assert (
        (probabilities >= 0)
        & (probabilities <= 1)
        & (result["prediction"] == (probabilities > 0.5))
    ).all()
    assert (
        brute_force.auc(probabilities[test_mask], labels[test_mask]) > record_auc - 0.01
    )
    assert np.square(probabilities - labels)[test_mask].mean() < 0.23


def test_sum_reads_one_block_per_arrow_batch(spark, monkeypatch):
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "1 as label", "array_repeat(1D, 49) features"
    )
    decode = blocks._decode
    monkeypatch.setattr(
        blocks,
        "_decode",
        lambda batches, *dtype: decode((batch[:1] for batch in batches), *dtype),
    )
    with blocks.cached_blocks(df, ["label"]) as cached:
        assert cached.sum(len, [1]).tolist() == [6000]
    assert (
        spark.sparkContext.getLocalProperty(
            "spark.sql.execution.arrow.maxRecordsPerBatch"
        )
        is None
    )
