"""Calibration of predicted probabilities against observed win rates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.numbers import literal
from oddsmith.operators.metrics import reliability_curve

N_BINS = 15
POLYNOMIAL_DEGREE = 7
CURVE_POINTS = 100


@dataclass(frozen=True)
class Calibration:
    """A polynomial that maps raw to calibrated probabilities, with coefficients in ascending order of degree.

    It is expressed in powers of ``2p - 1``, which are far better conditioned than powers of ``p``.
    """

    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_bins: int = N_BINS, degree: int = POLYNOMIAL_DEGREE
    ) -> "Calibration":
        """Regress the win rates of equal-width ``probability`` bins on their midpoints by ordinary least squares."""
        scores = train_df.selectExpr("'train' as variant", "probability", "label")
        points = (
            reliability_curve(scores, "variant", ["train"], n_bins)
            .select("midpoint", "win_rate")
            .collect()
        )
        midpoints, win_rates = np.array(sorted(points)).T
        return cls(
            tuple(
                np.polynomial.polynomial.polyfit(
                    2 * midpoints - 1, win_rates, degree
                ).tolist()
            )
        )

    def apply(
        self, rows: DataFrame, clip: bool = False, rescale: bool = False
    ) -> DataFrame:
        """Add ``calibrated`` for ``probability``, and ``opp_calibrated`` for the opponent's ``1 - probability``.

        The two are calibrated independently, so they can fall outside [0, 1] and need not sum to 1. ``clip``
        clamps them to [0, 1], and ``rescale`` normalises them to sum to 1.
        """
        team_expr, opp_expr = self._at("probability"), self._at("1 - probability")
        if clip:
            team_expr, opp_expr = (
                f"if(probability is null, null, least(greatest({expr}, 0D), 1D))"
                for expr in (team_expr, opp_expr)
            )
        divisor = "own + other" if rescale else "1"
        return rows.selectExpr(
            "*", f"{team_expr} as own", f"{opp_expr} as other"
        ).selectExpr(
            *rows.columns,
            f"try_divide(own, {divisor}) as calibrated",
            f"try_divide(other, {divisor}) as opp_calibrated",
        )

    def curve(self, spark: SparkSession, n_points: int = CURVE_POINTS) -> DataFrame:
        """Evaluate the polynomial at evenly spaced probabilities from 0 to 1."""
        indices = spark.range(n_points, numPartitions=1)
        grid = indices.selectExpr(
            "int(id) as point_no", f"id / {n_points - 1} as probability"
        )
        return grid.selectExpr("*", f"{self._at('probability')} as calibrated")

    def _at(self, probability: str) -> str:
        expr = "0D"
        for coefficient in reversed(self.coefficients):
            expr = f"({expr} * (2 * ({probability}) - 1) + {literal(coefficient)})"
        return expr


def calibration_check(scored_df: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Compute reliability curves for the training split, and for the test split before and after calibration."""
    variants = {
        "train_raw": ("train", "probability"),
        "test_raw": ("test", "probability"),
        "test_calibrated": ("test", "calibrated"),
    }
    stack_args = ", ".join(
        f"'{name}', split = '{split}', {score}"
        for name, (split, score) in variants.items()
    )
    unpivoted = scored_df.selectExpr(
        "label",
        f"stack({len(variants)}, {stack_args}) as (variant, applies, probability)",
    )
    return reliability_curve(
        unpivoted.filter("applies"), "variant", list(variants), n_bins
    )
