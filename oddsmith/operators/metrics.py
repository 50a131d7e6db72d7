"""Binary classification and calibration metrics. Inputs have a ``label`` of 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from oddsmith.operators.running import with_running_measures, total
from oddsmith.workspace import materialize, create_small_df

# A test split with this many rows or fewer is too small for a meaningful AUC.
TINY_TEST_SPLIT_ROWS = 50

# Half-width of a reliability bin's error bar, in standard errors (a 98.75% confidence interval).
ERROR_BAR_MULTIPLIER = 2.5


def confusion(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, the confusion matrix of ``label`` against ``prediction``, and ``accuracy`` per key."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    count_exprs = [
        expr(f"count_if(label = {label} and prediction = {prediction}) as {name}")
        for name, (label, prediction) in cells.items()
    ]
    counts = df.groupBy(*key).agg(count("*").alias("n_rows"), *count_exprs)
    return counts.selectExpr("*", "(tp + tn) / n_rows as accuracy")


def balanced_accuracy_sql(probability: str) -> str:
    """Build a SQL aggregate for the mean of sensitivity and specificity; null unless both labels occur."""
    sensitivity = f"avg(if(label = 1, int({probability} > 0.5D), null))"
    specificity = f"avg(if(label = 0, int({probability} <= 0.5D), null))"
    return f"({sensitivity} + {specificity}) / 2"


def exact_auc(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``n_wins``, ``n_losses`` and the ROC AUC of ``probability`` per key.

    AUC is the fraction of correctly ranked (win, loss) pairs, with ties counting half; null unless both labels
    occur. It uses a cumulative count of losses over the distinct scores, computed in chunks for large groups.
    """
    label_counts = materialize(_count_labels_by_score(df, key, "probability"))
    return _auc_from_counts(
        with_running_measures(
            label_counts, key, ["score"], {"losses_so_far": total("losses")}
        ),
        key,
    )


def binned_auc(df: DataFrame, key: Sequence[str], n_bins: int = 1024) -> DataFrame:
    """Approximate :func:`exact_auc` in one pass, treating probabilities in the same equal-width bin as tied."""
    cumulative_losses = F.sum("losses").over(Window.partitionBy(*key).orderBy("score"))
    return _auc_from_counts(
        _count_labels_by_score(df, key, f"floor(probability * {n_bins})").withColumn(
            "losses_so_far", cumulative_losses
        ),
        key,
    )


def auc_by_split(df: DataFrame, *key: str) -> DataFrame:
    """Compute :func:`exact_auc` per key and ``split``. The AUC is null if the test split is too small."""
    auc_sql = (
        f"if(split = 'test' and n_wins + n_losses <= {TINY_TEST_SPLIT_ROWS}, null, auc)"
    )
    return exact_auc(df, [*key, "split"]).withColumn("auc", expr(auc_sql))


def evaluate_splits(df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and AUC for each ``split``."""
    return confusion(df, ["split"]).join(
        auc_by_split(df).select("split", "auc"), "split"
    )


def reliability_curve(
    df: DataFrame, key: str, key_values: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the observed win rate in ``n_bins`` equal-width ``probability`` bins for each value of ``key``.

    Probabilities outside [0, 1) are not binned but count towards the denominator of ``share``. Empty bins are
    reported as perfectly calibrated with the maximum error bar, so they do not distort a fitted curve.
    """
    bin_col = expr(
        f"if(probability >= 0 and probability * {n_bins} < {n_bins}, int(probability * {n_bins}), -1) as bin"
    )
    bin_counts = df.groupBy(key, bin_col).agg(
        count("*").alias("n_rows"), F.sum("label").alias("wins")
    )
    empty_bins = [
        (value, bin_index, 0, 0) for value in key_values for bin_index in range(n_bins)
    ]
    all_bins = bin_counts.union(
        create_small_df(
            df.sparkSession,
            empty_bins,
            f"{key} string, bin int, n_rows long, wins long",
        )
    )
    return (
        all_bins.repartition(key)
        .groupBy(key, "bin")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("try_divide(sum(wins), sum(n_rows)) as rate"),
        )
        .selectExpr("*", f"(bin + 0.5D) / {n_bins} as midpoint")
        .selectExpr(
            key,
            "bin",
            "midpoint",
            "n_rows",
            "coalesce(rate, midpoint) as win_rate",
            f"if(n_rows = 0, 0.5D, {ERROR_BAR_MULTIPLIER}D * sqrt(rate * (1 - rate) / n_rows)) as error",
            f"n_rows / greatest(sum(n_rows) over (partition by {key}), 1) as share",
            f"n_rows / greatest(max(if(bin < 0, 0, n_rows)) over (partition by {key}), 1) as relative_share",
        )
        .filter("bin >= 0")
    )


def _count_labels_by_score(
    df: DataFrame, key: Sequence[str], score_sql: str
) -> DataFrame:
    count_exprs = expr("count_if(label = 1) as wins"), expr(
        "count_if(label = 0) as losses"
    )
    return df.groupBy(*key, expr(score_sql).alias("score")).agg(*count_exprs)


def _auc_from_counts(label_counts: DataFrame, key: Sequence[str]) -> DataFrame:
    concordant_pairs = "sum(wins * (losses_so_far - losses / 2))"
    return label_counts.groupBy(*key).agg(
        F.sum("wins").alias("n_wins"),
        F.sum("losses").alias("n_losses"),
        expr(f"try_divide({concordant_pairs}, double(sum(wins)) * sum(losses)) as auc"),
    )
