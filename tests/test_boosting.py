import numpy as np
import pytest

from oddsmith.models import boosting
from oddsmith.models.boosting import BoostedTrees
from oddsmith.plans import models, models_sql, training, training_sql
from oddsmith.schemas import MATCHUP_KEY
from oddsmith.workspace import run_concurrently, create_small_df
from tests import brute_force
from tests.support import collect_columns, rows_of, run_sql


def examples(spark, features, labels):
    rows = zip(range(len(labels)), labels, np.asarray(features, float).tolist())
    return create_small_df(
        spark, rows, "game_id long, label int, features array<double>"
    )


def best_split_gain(features, residuals):
    """Return the largest reduction in squared error over all splits of these rows."""
    order = np.argsort(features, axis=0)
    n = np.arange(1, len(residuals))[:, None]
    left_sums = np.cumsum(residuals[order] - residuals.mean(), axis=0)[:-1]
    can_split = np.diff(np.take_along_axis(features, order, axis=0), axis=0) > 2e-8
    return (can_split * left_sums**2 * (1 / n + 1 / n[::-1])).max(initial=0)


def verify_tree_nodes(nodes, features, labels):
    """Validate each node against its training rows and return the ratio of actual to optimal total split gain."""
    scores = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    actual_gain = 0
    optimal_gain = 0
    assert nodes[0]["base_score"] == pytest.approx(scores[0])
    for node in sorted(nodes, key=lambda row: (row["tree_no"], row["node"])):
        if node["node"] == 1:
            probs = 1 / (1 + np.exp(-scores))
            node_ids = np.ones(len(labels), int)
        in_node = node_ids == node["node"]
        residuals, is_internal = (labels - probs)[in_node], node[
            "feature_pos"
        ] is not None
        assert node["n_rows"] == in_node.sum() and (node["value"] is None) == (
            is_internal or not in_node.any()
        )
        if in_node.any() and node["node"] < 8:
            optimal_gain += best_split_gain(features[in_node], residuals)
        if is_internal:
            column = features[:, node["feature_pos"]]
            assert np.abs(column - node["threshold"]).min() > 1e-8
            goes_right = column[in_node] > node["threshold"]
            node_ids[in_node] = 2 * node["node"] + goes_right
            child_residuals = residuals[goes_right], residuals[~goes_right]
            actual_gain += sum(
                len(child) * (child.mean() - residuals.mean()) ** 2
                for child in child_residuals
            )
        elif in_node.any():
            assert node["value"] == pytest.approx(
                residuals.sum() / (probs * (1 - probs))[in_node].sum(), abs=1e-9
            )
            scores[in_node] += 0.1 * node["value"]
    return actual_gain / optimal_gain


@pytest.fixture(scope="module")
def exported(spark, medium_dir, tmp_path_factory):
    """Return the export path, the exported tree nodes and the scores from Spark ML's first-order boosted trees."""
    out_dir = tmp_path_factory.mktemp("trees")
    tasks = [
        lambda: rows_of(models.boosted_tree_export(spark, medium_dir, str(out_dir))),
        lambda: collect_columns(
            models.gradient_boosting(spark, medium_dir), *MATCHUP_KEY
        ),
    ]
    return out_dir / "boosted_trees", *run_concurrently(spark, tasks)


def test_leaf_values_use_newton_step_and_splits_are_near_optimal(exported, medium_dir):
    train_rows = run_sql(
        medium_dir, f"FROM ({training_sql.TRAINING_TABLE}) WHERE split = 'train'"
    )
    features, labels = (
        np.array([row[name] for row in train_rows]) for name in ("features", "label")
    )
    assert (
        len(exported[1]) == 1500
        and verify_tree_nodes(exported[1], features, labels) > 0.85
    )


def test_exported_model_matches_sql_and_is_no_worse_than_first_order_baseline(
    spark, exported, medium_dir
):
    export_dir, _, baseline = exported
    model = BoostedTrees.from_nodes(spark.read.parquet(str(export_dir)))
    predictions = collect_columns(
        model.predict(training.training_set(spark, medium_dir).rows, MATCHUP_KEY),
        *MATCHUP_KEY,
    )
    scoring_sql = f"WITH boosted_trees AS (FROM '{export_dir}/*.parquet') FROM ({models_sql.SCORES_FROM_TREES}) ORDER BY ALL"
    assert predictions["probability"] == pytest.approx(
        [row["probability"] for row in run_sql(medium_dir, scoring_sql)]
    )

    labels = baseline["label"]
    is_test = baseline["split"] == "test"
    losses = [
        brute_force.mean_log_loss(result["probability"][is_test], labels[is_test])
        for result in (predictions, baseline)
    ]
    assert losses[0] <= losses[1]


def test_staged_training_and_save_load_preserve_scores(spark, tmp_path, monkeypatch):
    features = np.random.default_rng(0).normal(size=(300, 3)).round(1)
    train_df = examples(
        spark, features, (features[:, 0] * features[:, 1] > 0).astype(int).tolist()
    )
    single_stage_model = BoostedTrees.fit(train_df, trees=5, depth=2)
    monkeypatch.setattr(boosting, "_TREES_PER_STAGE", 2)
    BoostedTrees.fit(train_df.repartition(5), trees=5, depth=2).save(
        spark, str(tmp_path)
    )
    assert BoostedTrees.load(spark, str(tmp_path)).scores(features) == pytest.approx(
        single_stage_model.scores(features)
    )


@pytest.mark.parametrize(
    ("labels", "chance"), [([1, 1, 1, 0], 0.75), ([1, 1, 1, 1], 1), ([0, 0, 0, 0], 0)]
)
def test_predicts_base_rate_when_no_split_is_possible(spark, tmp_path, labels, chance):
    train_df = examples(spark, [[0.3], [0.1 + 0.2], [0.3], [0.3]], labels)
    BoostedTrees.fit(train_df, trees=2).save(spark, str(tmp_path))
    scored_df = BoostedTrees.load(spark, str(tmp_path)).predict(train_df, ["game_id"])
    assert collect_columns(scored_df, "game_id")["probability"] == pytest.approx(
        [chance] * 4
    )


def test_histograms_are_aggregated_only_for_smaller_sibling(spark, monkeypatch):
    features = np.random.default_rng(1).normal(size=(900, 5)).round(1)
    labels = (features.sum(axis=1) > 0).astype(int)
    row_counts, original_sum = [], boosting.Blocks.sum

    def spy_sum(blocks, statistic, shape):
        sums = original_sum(blocks, statistic, shape)
        if len(shape) == 4:
            row_counts.append(sums[:, 0, 0].sum())
        return sums

    monkeypatch.setattr(boosting.Blocks, "sum", spy_sum)
    model = BoostedTrees.fit(examples(spark, features, labels.tolist()), trees=1)
    assert row_counts[0] == 900 and len(row_counts) == 3 and max(row_counts[1:]) <= 450
    assert verify_tree_nodes(rows_of(model.nodes(spark)), features, labels) > 0.99
