"""Jobs that weight, blend, calibrate and evaluate the forecasts of the four external models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmith.functions.dates import utc_month
from oddsmith.operators import ensemble, metrics
from oddsmith.operators.calibration import Calibration, calibration_check
from oddsmith.schemas import FORECASTERS, SIDE_KEY
from oddsmith.sources.csv_files import write_csv
from oddsmith.sources.files import write_json
from oddsmith.sources.tables import read_table
from oddsmith.workspace import materialize, resolve_output_folder


@dataclass(frozen=True)
class BlendModel:
    """Ensemble weights and calibration fitted on the train split."""

    weights: dict[str, float]
    calibration: Calibration

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Blend and calibrate the forecasts that have a probability from every member."""
        return self.calibration.apply(
            ensemble.blend(
                ensemble.filter_complete_forecasts(forecasts, FORECASTERS), self.weights
            )
        )


def fit_blend(forecasts: DataFrame) -> BlendModel:
    """Fit the weights and calibration on labelled train forecasts; test rows are not used."""
    train_df = settled(
        ensemble.filter_complete_forecasts(forecasts, FORECASTERS), "train"
    )
    weights = ensemble.fit_weights(train_df, FORECASTERS)
    return BlendModel(weights, Calibration.fit(ensemble.blend(train_df, weights)))


def settled(forecasts: DataFrame, *splits: str) -> DataFrame:
    """Filter to labelled forecasts, optionally restricted to the given splits."""
    labelled_df = forecasts.filter("label in (0, 1)")
    return labelled_df.filter(col("split").isin(*splits)) if splits else labelled_df


def unpivot_member_forecasts(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot labelled forecasts to one row per member with a valid probability, including incomplete forecasts."""
    return ensemble.unpivot_members(
        settled(forecasts), FORECASTERS, "label", *extra_cols
    ).filter("probability between 0 and 1")


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's weight: its balanced accuracy on the train split, normalised to sum to 1."""
    return ensemble.compute_member_weights(
        settled(_load_complete_forecasts(spark, data_dir), "train"), FORECASTERS
    )


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blended probability and weighted majority vote for each complete forecast."""
    blended_df = ensemble.blend(
        _load_complete_forecasts(spark, data_dir), _fit_train_weights(spark, data_dir)
    )
    return blended_df.select(
        "forecast_id", "split", "label", "probability", "vote_share", "prediction"
    )


def ensemble_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean member probability per forecast; a wide range indicates uncertainty."""
    range_cols = (
        f"{outcome}_{stat}"
        for outcome in ("win", "loss")
        for stat in ("max", "min", "mean")
    )
    return ensemble.with_probability_range(
        _load_complete_forecasts(spark, data_dir), FORECASTERS
    ).select("forecast_id", *range_cols)


def ensemble_extreme(
    spark: SparkSession,
    data_dir: str,
    bottom: float = ensemble.BOTTOM,
    top: float = ensemble.TOP,
) -> DataFrame:
    """Use the most confident member's probability when the mean is below ``bottom`` or above ``top``.

    This offsets the underconfidence caused by averaging.
    """
    combined_df = ensemble.with_extreme_probability(
        _load_complete_forecasts(spark, data_dir), FORECASTERS, bottom, top
    )
    return combined_df.select("forecast_id", "branch", "probability", "prediction")


def extreme_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score of :func:`ensemble_extreme` over a grid of thresholds in 5% steps, for tuning."""
    return ensemble.threshold_sweep(
        settled(_load_complete_forecasts(spark, data_dir), "train", "test"), FORECASTERS
    )


def ensemble_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study: compute the test Brier score and accuracy of the blend for each member subset."""
    return ensemble.evaluate_member_subsets(
        settled(_load_complete_forecasts(spark, data_dir), "test"),
        _fit_train_weights(spark, data_dir),
    )


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the blend per split: confusion matrix and accuracy of the vote, and AUC of the probability."""
    return metrics.evaluate_splits(
        settled(ensemble_blend(spark, data_dir), "train", "test")
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's accuracy on the train and test splits."""
    return _member_confusion_matrix(spark, data_dir).select(
        "member", "split", "n_rows", "accuracy"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's test forecasts by label and prediction, including zero counts."""
    unpivot_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, prediction, n_rows)"
    return (
        _member_confusion_matrix(spark, data_dir)
        .filter("split = 'test'")
        .selectExpr("member", unpivot_expr)
    )


def reliability_bins(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Compute each member's reliability curve: the observed win rate and error bar per probability bin."""
    forecasts = settled(read_table(spark, data_dir, "game_forecasts"))
    member_probs_df = ensemble.unpivot_members(forecasts, FORECASTERS, "label").filter(
        "nanvl(probability, null) is not null"
    )
    reliability_df = metrics.reliability_curve(
        member_probs_df, "member", FORECASTERS, bins
    )
    return reliability_df.select(
        "member", "bin", "midpoint", "n_rows", "win_rate", "share", "error"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC for each member and split, counting ties as half.

    The AUC is null when the test split is too small for a reliable estimate.
    """
    return metrics.auc_by_split(_split_member_forecasts(spark, data_dir), "member")


def monthly_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each member's AUC per UTC month from 1,024-bin histograms, to monitor model drift."""
    forecasts = read_table(spark, data_dir, "game_forecasts").withColumn(
        "month_start", utc_month("issued_at")
    )
    return metrics.binned_auc(
        unpivot_member_forecasts(forecasts, "month_start"), ["member", "month_start"]
    )


def calibration_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the calibration curve from blended probability to observed win rate, and sample it at 100 points.

    Saves the member weights and polynomial coefficients to ``calibration.json``.
    """
    model = fit_blend(read_table(spark, data_dir, "game_forecasts"))
    model_params = {
        "weights": model.weights,
        "coefficients": model.calibration.coefficients,
    }
    write_json(
        spark, f"{resolve_output_folder(spark, out_dir)}/calibration.json", model_params
    )
    return model.calibration.curve(spark)


def calibration_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended probability and both teams' calibrated win probabilities for each complete forecast."""
    forecasts = read_table(spark, data_dir, "game_forecasts")
    passthrough_cols = ("forecast_id", *SIDE_KEY, "issued_at", "split", "label")
    return (
        fit_blend(forecasts)
        .apply(forecasts)
        .select(*passthrough_cols, "probability", "calibrated", "opp_calibrated")
    )


def calibration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate calibration with reliability curves for the raw train, raw test and calibrated test forecasts.

    Also writes the result to ``reliability`` and the sampled polynomial to ``calibration_curve``.
    """
    forecasts = read_table(spark, data_dir, "game_forecasts")
    model = fit_blend(forecasts)
    return write_calibration_tables(
        model.calibration,
        settled(model.apply(forecasts)),
        resolve_output_folder(spark, out_dir),
    )


def write_calibration_tables(
    calibration: Calibration, scored_df: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``reliability`` and ``calibration_curve`` for calibration charts, and return the reliability table."""
    reliability_df = materialize(calibration_check(scored_df))
    write_csv(reliability_df, f"{out_dir}/reliability")
    write_csv(calibration.curve(scored_df.sparkSession), f"{out_dir}/calibration_curve")
    return reliability_df


def _load_complete_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.filter_complete_forecasts(
        read_table(spark, data_dir, "game_forecasts"), FORECASTERS
    )


def _fit_train_weights(spark: SparkSession, data_dir: str) -> dict[str, float]:
    return ensemble.fit_weights(
        settled(_load_complete_forecasts(spark, data_dir), "train"), FORECASTERS
    )


def _split_member_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_member_forecasts(
        settled(read_table(spark, data_dir, "game_forecasts"), "train", "test"), "split"
    )


def _member_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = _split_member_forecasts(spark, data_dir).selectExpr(
        "*", "int(probability > 0.5D) as prediction"
    )
    return metrics.confusion(predictions_df, ["member", "split"])
