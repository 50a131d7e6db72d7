"""Model ensembling. Each member ``m`` is a column ``p_m`` of win probabilities from any source."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from oddsmith.functions.numbers import literal
from oddsmith.operators.metrics import balanced_accuracy_sql

Weights = Mapping[str, float]

# The minimum or maximum member probability is used when the members' mean falls outside this range.
BOTTOM, TOP = 0.45, 0.55


def filter_complete_forecasts(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Keep the rows where every member has a probability in [0, 1]."""
    return df.filter(" and ".join(f"p_{member} between 0 and 1" for member in members))


def unpivot_members(
    df: DataFrame, members: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and ``member``, with its ``probability``."""
    stack_args = ", ".join(f"'{member}', p_{member}" for member in members)
    return df.selectExpr(
        *id_columns, f"stack({len(members)}, {stack_args}) as (member, probability)"
    )


def compute_member_weights(train_df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Compute each member's ``balanced_accuracy`` and its ``weight``, the accuracy normalised to sum to 1.

    Weights are equal if the accuracies are undefined or all 0.
    """
    scores = train_df.selectExpr(
        *(f"{balanced_accuracy_sql(f'p_{member}')} as p_{member}" for member in members)
    )
    scores_with_total = scores.selectExpr("*", f"{_sum_sql(members)} as together")
    return unpivot_members(scores_with_total, members, "together").selectExpr(
        "member",
        "probability as balanced_accuracy",
        f"coalesce(try_divide(probability, together), 1 / {len(members)}) as weight",
    )


def fit_weights(train_df: DataFrame, members: Sequence[str]) -> dict[str, float]:
    """Collect the weights from :func:`compute_member_weights` into a dict for blending."""
    weights = {
        row.member: row.weight
        for row in compute_member_weights(train_df, members).collect()
    }
    return {member: weights[member] for member in members}


def blend(df: DataFrame, weights: Weights) -> DataFrame:
    """Add the weighted ``probability``, and the weighted vote as ``vote_share`` and ``prediction``.

    The two can disagree: a highly confident member shifts the probability, but its vote carries no extra weight.
    """
    return df.selectExpr(
        "*",
        f"{_weighted_sum_sql(weights)} as probability",
        f"{_weighted_votes_sql(weights, '>')} as vote_share",
        f"{_majority_vote_sql(weights)} as prediction",
    )


def with_probability_range(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Add the maximum, minimum and mean member probability for both a win and a loss."""
    return df.selectExpr(
        "*",
        f"{_extreme_sql('greatest', members)} as win_max",
        f"{_extreme_sql('least', members)} as win_min",
        f"({_sum_sql(members)}) / {len(members)} as win_mean",
    ).selectExpr(
        "*",
        "1 - win_min as loss_max",
        "1 - win_max as loss_min",
        "1 - win_mean as loss_mean",
    )


def with_extreme_probability(
    df: DataFrame, members: Sequence[str], lower: float, upper: float
) -> DataFrame:
    """Add a ``probability`` chosen by thresholding the members' mean, the ``branch`` taken and a ``prediction``.

    Uses the minimum if the mean is below ``lower``, the maximum if it is above ``upper``, and otherwise the mean.
    """
    branch = f"if(win_mean < {literal(lower)}, 'min', if(win_mean > {literal(upper)}, 'max', 'mean'))"
    probability = (
        "case branch when 'min' then win_min when 'max' then win_max else win_mean end"
    )
    return (
        with_probability_range(df, members)
        .selectExpr("*", f"{branch} as branch")
        .selectExpr(*df.columns, "branch", f"{probability} as probability")
        .selectExpr("*", "int(probability > 0.5D) as prediction")
    )


def threshold_sweep(df: DataFrame, members: Sequence[str], step: int = 5) -> DataFrame:
    """Compute the Brier score of :func:`with_extreme_probability` per split and threshold pair, in percent.

    Rows whose means lie between the same two thresholds always take the same branch. They are pre-aggregated,
    so the threshold grid expands a few dozen aggregate rows instead of the full dataset.
    """
    lower_pcts = range(0, 51, step)
    upper_pcts = range(50, 101, step)
    first_above = " ".join(
        f"when win_mean < {literal(pct / 100)} then {pct}" for pct in lower_pcts
    )
    last_below = " ".join(
        f"when win_mean > {literal(pct / 100)} then {pct}"
        for pct in reversed(upper_pcts)
    )
    squared_errors = [
        expr(f"sum(pow(win_{name} - label, 2)) as {name}_error")
        for name in ("min", "max", "mean")
    ]
    uses_min = "bottom_pct >= first_above"
    uses_max = "top_pct <= last_below"
    return (
        with_probability_range(df, members)
        .selectExpr(
            "*",
            f"case {first_above} end as first_above",
            f"case {last_below} end as last_below",
        )
        .groupBy("split", "first_above", "last_below")
        .agg(count("*").alias("n"), *squared_errors)
        .withColumn("bottom_pct", explode(lit(list(lower_pcts))))
        .withColumn("top_pct", explode(lit(list(upper_pcts))))
        .groupBy("split", "bottom_pct", "top_pct")
        .agg(
            F.sum("n").alias("n_rows"),
            expr(f"sum(if({uses_min}, n, 0)) as n_min"),
            expr(f"sum(if({uses_max}, n, 0)) as n_max"),
            expr(
                f"sum(if({uses_min}, min_error, if({uses_max}, max_error, mean_error))) / sum(n) as brier"
            ),
        )
    )


def evaluate_member_subsets(
    df: DataFrame, weights: Weights, separator: str = ""
) -> DataFrame:
    """Compute the Brier score and accuracy of the blend of every non-empty subset of members, in one pass."""
    subsets = (
        subset
        for size in range(len(weights))
        for subset in itertools.combinations(weights, size + 1)
    )
    score_exprs = []
    for subset in subsets:
        total_weight = sum(weights[member] for member in subset)
        subset_weights = {
            member: weights[member] / total_weight if total_weight else 1 / len(subset)
            for member in subset
        }
        score_exprs.append(
            f"named_struct('members', '{separator.join(subset)}', 'n_rows', count(*),"
            f" 'brier', avg(pow({_weighted_sum_sql(subset_weights)} - label, 2)),"
            f" 'accuracy', avg(int({_majority_vote_sql(subset_weights)} = label)))"
        )
    return df.selectExpr(f"array({', '.join(score_exprs)}) as scores").selectExpr(
        "inline(scores)"
    )


def _sum_sql(members: Sequence[str]) -> str:
    return " + ".join(f"p_{member}" for member in members)


def _extreme_sql(function: str, members: Sequence[str]) -> str:
    columns = [f"p_{member}" for member in members]
    return f"{function}({', '.join(columns)})" if len(columns) > 1 else columns[0]


def _weighted_sum_sql(weights: Weights) -> str:
    """Build SQL for the weighted sum, clamped to the members' range to guard against rounding error."""
    terms = " + ".join(
        f"{literal(weight)} * p_{member}" for member, weight in weights.items()
    )
    return f"least(greatest({terms}, {_extreme_sql('least', list(weights))}), {_extreme_sql('greatest', list(weights))})"


def _weighted_votes_sql(weights: Weights, comparison: str) -> str:
    return " + ".join(
        f"if(p_{member} {comparison} 0.5D, {literal(weight)}, 0D)"
        for member, weight in weights.items()
    )


def _majority_vote_sql(weights: Weights) -> str:
    return f"int({_weighted_votes_sql(weights, '>')} > {_weighted_votes_sql(weights, '<=')})"
