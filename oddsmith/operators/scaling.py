"""Standardisation and degree-two polynomial expansion of the ``features`` array."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, transform, when

from oddsmith.functions.numbers import array_literal, literal

# A standard deviation this small relative to the mean is floating-point noise from averaging a constant feature.
_MIN_SCALE = 1e-12


def scaling_profile(rows: DataFrame) -> DataFrame:
    """Return the train ``mean`` and ``scale`` per ``feature_pos``, with the mean and std of the scaled test rows.

    The scale is the population standard deviation (Spark ML's scaler uses the sample one), or 1 for a constant feature.
    """
    moments = [
        expr(f"{agg_func}(if(split = '{split}', value, null)) as {split}_{agg_func}")
        for split in ("train", "test")
        for agg_func in ("avg", "stddev_pop")
    ]
    scale = (
        f"if(train_stddev_pop <= {_MIN_SCALE} * abs(train_avg), 1D, train_stddev_pop)"
    )
    return (
        rows.selectExpr("split", "posexplode(features) as (feature_pos, value)")
        .groupBy("feature_pos")
        .agg(*moments)
        .filter("train_avg is not null")
        .selectExpr(
            "feature_pos",
            "train_avg as mean",
            f"{scale} as scale",
            f"(test_avg - train_avg) / {scale} as test_mean",
            f"test_stddev_pop / {scale} as test_std",
        )
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the ordered feature names and the means and scales fitted on the train split."""

    names: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, rows: DataFrame, feature_names: Sequence[str]) -> "Scaler | None":
        """Fit on the rows whose ``split`` is 'train', or return None if there are none."""
        profile = scaling_profile(rows.filter("split = 'train'"))
        stats = sorted(profile.select("feature_pos", "mean", "scale").collect())
        return (
            cls(
                list(feature_names),
                [row.mean for row in stats],
                [row.scale for row in stats],
            )
            if stats
            else None
        )

    @classmethod
    def from_moments(
        cls, feature_names: Sequence[str], means: np.ndarray, stddevs: np.ndarray
    ) -> "Scaler":
        """Create a scaler from precomputed means and population standard deviations."""
        scales = np.where(stddevs <= _MIN_SCALE * np.abs(means), 1.0, stddevs)
        return cls(list(feature_names), means.tolist(), scales.tolist())

    @classmethod
    def neutral(cls, feature_names: Sequence[str]) -> "Scaler":
        """Create an identity scaler that leaves features unchanged."""
        return cls(
            list(feature_names), [0.0] * len(feature_names), [1.0] * len(feature_names)
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Standardise the ``features`` column."""
        # Spark compiles unrolled expressions but interprets lambdas, so use the lambda only for other array lengths.
        moments = enumerate(zip(map(literal, self.means), map(literal, self.scales)))
        elements_sql = ", ".join(
            f"(features[{i}] - {mean}) / {scale}" for i, (mean, scale) in moments
        )
        unrolled = when(
            array_size("features") == len(self.means), expr(f"array({elements_sql})")
        )
        return rows.withColumn(
            "features", unrolled.otherwise(self.scaled(col("features")))
        )

    def scaled(self, features: Column) -> Column:
        """Return an expression that standardises a feature array."""
        means, scales = (
            expr(array_literal(values)) for values in (self.means, self.scales)
        )
        return transform(features, lambda value, i: (value - means[i]) / scales[i])


def degree_two_names(feature_names: Sequence[str]) -> list[str]:
    """Return the feature names for the output of :func:`degree_two_terms`."""
    return [
        *feature_names,
        *map("*".join, itertools.combinations_with_replacement(feature_names, 2)),
    ]


def degree_two_terms(features: np.ndarray) -> np.ndarray:
    """Return each row's features followed by all pairwise products with i <= j, ordered by i, then j."""
    products = (features[:, [i]] * features[:, i:] for i in range(features.shape[1]))
    return np.hstack([features, *products])
