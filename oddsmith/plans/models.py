"""Jobs that train, score and compare win and margin models on the standard training set."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from oddsmith.models import studies
from oddsmith.models.boosting import TREES, BoostedTrees
from oddsmith.models.exported_trees import ExportedTrees
from oddsmith.models.knn import N_NEIGHBOURS, NeighbourModel
from oddsmith.models.logistic import LogisticModel
from oddsmith.models.margin import MarginModel
from oddsmith.models.win_model import (
    DAILY_MEMBERS,
    TRAINERS,
    Member,
    WinModel,
    fit_member,
    trainers_for,
)
from oddsmith.operators import ensemble, metrics
from oddsmith.operators.neighbours import TARGET_RECALL
from oddsmith.operators.splitting import Split
from oddsmith.operators.training_sets import (
    SCORED_KEY,
    TrainingSet,
    build_matchup_examples,
)
from oddsmith.plans.training import training_set
from oddsmith.schemas import MATCHUP_KEY, MODEL_FEATURES
from oddsmith.sources.csv_files import write_csv
from oddsmith.sources.files import find_unused_path
from oddsmith.sources.tables import read_table
from oddsmith.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_small_df,
)

# The coefficient chart excludes the last four features: the opponent's win rates and streaks.
RANKED_FEATURES = 45

# The default split, a different seed, a larger test set, and a row-level split that can separate a game's two rows.
TRIED_SPLITS = (Split(), Split(seed=421), Split(test_share=0.4), Split(unit="row"))

_SENSITIVITY = (
    "unit string, test_pct int, seed int, split string, n_rows long, n_wins long, n_shared_games long,"
    " tn long, fp long, fn long, tp long, accuracy double, auc double"
)
_PREDICTION = "int(probability > 0.5D) as prediction"


def logistic_path(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Compute the logistic model's train and test loss at ten regularisation strengths."""
    return studies.regularisation_path(training_set(spark, data_dir, split))


def logistic_cv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Score every matchup with a logistic model, tuning its regularisation ``c`` by five-fold cross-validation.

    Writes the accuracy for each value of ``c`` and each fold to ``validation_accuracy``.
    """
    dataset = training_set(spark, data_dir, split)
    model = _cross_validate_logistic(dataset)
    validation_df = create_small_df(
        spark, model.validation, "c double, fold int, accuracy double"
    )
    write_csv(
        validation_df.coalesce(1),
        f"{resolve_output_folder(spark, out_dir)}/validation_accuracy",
    )
    return _predict_with_member(model, dataset).withColumn("c", lit(model.c))


def coefficient_ranking(
    spark: SparkSession,
    data_dir: str,
    ranked: int = RANKED_FEATURES,
    split: Split = Split(),
) -> DataFrame:
    """Return each feature's coefficient in the cross-validated logistic model.

    Features are standardised, so coefficients are comparable. The first ``ranked`` features are ranked in
    descending order.
    """
    model = _cross_validate_logistic(training_set(spark, data_dir, split))
    return studies.rank_coefficients(spark, model, MODEL_FEATURES, ranked)


def knn_classifier(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS, split: Split = Split()
) -> DataFrame:
    """Score each test matchup as the win rate of its exact ``k`` nearest neighbours in the train split.

    ``radius`` is the distance to the farthest neighbour, so a large value indicates an outlier.
    """
    return _predict_with_knn(training_set(spark, data_dir, split), k, exact=True)


def knn_classifier_approx(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS, split: Split = Split()
) -> DataFrame:
    """Approximate :func:`knn_classifier` by searching only nearby cells, which scales to large datasets."""
    return _predict_with_knn(training_set(spark, data_dir, split), k, exact=False)


def random_forest(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Score every matchup with a random forest of 100 trees of depth 5, fitted on the train split."""
    dataset = training_set(spark, data_dir, split)
    return _predict_with_member(fit_member(dataset, TRAINERS["forest"]), dataset)


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    second_order: bool = False,
    split: Split = Split(),
) -> DataFrame:
    """Score every matchup with 100 gradient-boosted trees of depth 3, fitted on the train split.

    With ``second_order``, leaf values are computed with a Newton step, as in :func:`boosted_tree_export`.
    """
    dataset = training_set(spark, data_dir, split)
    return _predict_with_member(
        fit_member(dataset, BoostedTrees.fit if second_order else TRAINERS["boost"]),
        dataset,
    )


def boosted_tree_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = TREES,
    split: Split = Split(),
) -> DataFrame:
    """Export the boosted win model as a table with one row per node, for auditing or external scoring.

    To score a row, start at node 1 of each tree and move from node n to 2n if the standardised feature is at most
    the threshold, otherwise to 2n + 1. The log odds are ``base_score`` plus 0.1 times the sum of the leaf values
    (``value``). The ``boosted_trees`` output, numbered on reruns, also includes each feature's name, mean and
    scale. No trees are exported unless the training data contains both classes.
    """
    path = find_unused_path(
        spark, f"{resolve_output_folder(spark, out_dir)}/boosted_trees"
    )
    ExportedTrees.fit(training_set(spark, data_dir, split), trees).write(spark, path)
    output_cols = (
        "tree_no",
        "node",
        "feature_pos",
        "threshold",
        "n_rows",
        "value",
        "base_score",
    )
    return spark.read.parquet(path).select(*output_cols)


def mlp_classifier(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Score every matchup with a multilayer perceptron with four hidden tanh layers, fitted on the train split."""
    dataset = training_set(spark, data_dir, split)
    return _predict_with_member(fit_member(dataset, TRAINERS["mlp"]), dataset)


def spread_regression(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Predict each matchup's point spread using ridge regression on the features and their interaction terms."""
    dataset = training_set(spark, data_dir, split)
    predicted_spread = (
        lit(0.0) if dataset.is_empty else MarginModel.fit(dataset.train).prediction()
    )
    return dataset.rows.select(
        *MATCHUP_KEY, "split", "spread", predicted_spread.alias("predicted_spread")
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, c: float = 0.01
) -> DataFrame:
    """Compute each season's loss metrics for a logistic model trained only on earlier seasons.

    A random split leaks future data into training, so this gives a better estimate of production performance.
    """
    return studies.walk_forward(
        materialize(build_matchup_examples(read_table(spark, data_dir, "game_log"))), c
    )


def model_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members: Sequence[str] = tuple(TRAINERS),
    split: Split = Split(),
) -> DataFrame:
    """Compare win model types by train balanced accuracy, ensemble weight, test accuracy and test AUC.

    Saves the fitted ``members`` and their weights to ``model``.
    """
    model, scored_df = WinModel.train(
        training_set(spark, data_dir, split), trainers_for(members)
    )
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/model")

    member_scores_df = ensemble.unpivot_members(
        scored_df, members, "split", "label"
    ).selectExpr("*", _PREDICTION)
    member_stats_df = member_scores_df.groupBy("member").agg(
        expr("count_if(split = 'train') as n_train"),
        expr("count_if(split = 'test') as n_test"),
        expr("avg(if(split = 'test', int(prediction = label), null)) as test_accuracy"),
    )
    return (
        ensemble.compute_member_weights(scored_df.filter("split = 'train'"), members)
        .join(member_stats_df, "member", "left")
        .join(
            metrics.exact_auc(member_scores_df.filter("split = 'test'"), ["member"]),
            "member",
            "left",
        )
        .selectExpr(
            "member",
            "coalesce(n_train, 0) as n_train",
            "coalesce(n_test, 0) as n_test",
            "balanced_accuracy as train_balanced_accuracy",
            "weight",
            "test_accuracy",
            "auc as test_auc",
        )
    )


def ensemble_training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members: Sequence[str] = DAILY_MEMBERS,
    split: Split = Split(),
) -> DataFrame:
    """Train the ensemble win model from ``members`` and return a score breakdown for every matchup.

    The result includes each member's probability, the weighted blend and vote, and the calibrated probability.
    Saves the full ``model`` for serving, and writes the ``weights`` and ``evaluation`` reports.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    model, scored_df = WinModel.train(
        training_set(spark, data_dir, split), trainers_for(members)
    )
    write_tasks = [
        lambda: model.save(spark, f"{out_dir}/model"),
        lambda: write_evaluation(model, scored_df, out_dir),
    ]
    run_concurrently(spark, write_tasks)
    return scored_df.select(
        *SCORED_KEY,
        *(f"p_{name}" for name in members),
        "probability",
        "prediction",
        "calibrated",
    )


def split_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: Sequence[Split] = TRIED_SPLITS,
    members: Sequence[str] = DAILY_MEMBERS,
) -> DataFrame:
    """Measure how sensitive the win model's metrics are to the train/test split by retraining on each of ``splits``.

    Each run fits the scaling, members and weights on its own train rows, and is skipped unless they contain both
    classes. Scores are written under ``split_scores``, numbered on reruns. ``n_shared_games`` counts games with
    rows in both train and test, which indicates data leakage.
    """
    scores_dir = find_unused_path(
        spark, f"{resolve_output_folder(spark, out_dir)}/split_scores"
    )
    trainers = trainers_for(members)
    examples_df = materialize(
        build_matchup_examples(read_table(spark, data_dir, "game_log"))
    )
    empty_df = create_small_df(spark, [], _SENSITIVITY)

    def train_and_evaluate(split: Split) -> DataFrame:
        dataset = TrainingSet.standardise(split.apply(examples_df))
        if not dataset.has_both_labels():
            return empty_df
        path = f"{scores_dir}/unit={split.unit}/test_share={split.test_share}/seed={split.seed}"
        WinModel.train(dataset, trainers)[1].write.parquet(path)
        scored_df = spark.read.parquet(path)
        overlap_df = scored_df.groupBy("game_id").agg(
            expr("any(split = 'train') and any(split = 'test') as is_shared")
        )
        return metrics.evaluate_splits(scored_df).selectExpr(
            *(
                f"'{split.unit}'",
                str(round(100 * split.test_share)),
                f"int({split.seed})",
                "split",
                "n_rows",
            ),
            *(
                "tp + fn",
                f"{overlap_df.filter('is_shared').count()}L",
                "tn",
                "fp",
                "fn",
                "tp",
                "accuracy",
                "auc",
            ),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(train_and_evaluate, split) for split in dict.fromkeys(splits)],
        ),
        empty_df,
    )


def write_evaluation(model: WinModel, scored_df: DataFrame, out_dir: str) -> None:
    """Write the member weights to ``weights``, and each split's confusion matrix, accuracy and AUC to ``evaluation``."""
    weights_df = create_small_df(
        scored_df.sparkSession, model.weights.items(), "member string, weight double"
    )
    write_csv(weights_df.coalesce(1), f"{out_dir}/weights")
    write_csv(metrics.evaluate_splits(scored_df), f"{out_dir}/evaluation")


def _cross_validate_logistic(dataset: TrainingSet) -> LogisticModel:
    if dataset.is_empty:
        return LogisticModel(
            c=1.0, intercept=0.0, coefficients=[0.0] * len(MODEL_FEATURES)
        )
    return LogisticModel.cross_validate(dataset.train)


def _predict_with_member(member: Member, dataset: TrainingSet) -> DataFrame:
    return member.predict(dataset.rows, SCORED_KEY).selectExpr("*", _PREDICTION)


def _predict_with_knn(dataset: TrainingSet, k: int, exact: bool) -> DataFrame:
    if dataset.is_empty:
        scored_df = dataset.rows.selectExpr(
            *SCORED_KEY, "0.5D as probability", "0D as radius"
        )
    else:
        model = NeighbourModel.fit(dataset.train, k, 1 if exact else TARGET_RECALL)
        scored_df = model.predict_with_radius(dataset.test, SCORED_KEY, exact)
    return scored_df.selectExpr(
        *MATCHUP_KEY, "label", "probability", _PREDICTION, "radius"
    )
