"""Ridge regression of the point margin on degree-two polynomial features, in a single pass over the data.

Each row's 1,274 terms are expanded only temporarily inside a task. Only their Gram matrix is aggregated, which
gives the fit and the validation error for every penalty without rescanning the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from oddsmith.functions.vectors import map_vectors
from oddsmith.models.blocks import cached_blocks
from oddsmith.operators.scaling import degree_two_terms

PENALTIES = np.logspace(0, 8, 33)

# Hold out 20% of the training games to select the penalty. They are included again in the final fit.
_IS_VALIDATION = "pmod(xxhash64('validation', game_id), 5) = 0"


@dataclass(frozen=True)
class MarginModel:
    """A fitted ridge regression: the selected penalty, the intercept and one coefficient per term."""

    penalty: float
    intercept: float
    coefficients: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> "MarginModel":
        """Fit ``spread`` using the penalty with the lowest validation error."""
        train_gram, validation_gram = _gram_matrices(train_df)
        best_index = len(PENALTIES) - 1
        if train_gram[0, 0] and validation_gram[0, 0]:
            residual_weights = np.column_stack(
                [-_solve_ridge(train_gram), np.ones(len(PENALTIES))]
            )
            best_index = int(
                ((residual_weights @ validation_gram) * residual_weights)
                .sum(axis=1)
                .argmin()
            )
        weights = _solve_ridge(train_gram + validation_gram)[best_index]
        return cls(float(PENALTIES[best_index]), float(weights[0]), weights[1:])

    def prediction(self) -> Column:
        """Return the predicted margin for ``features``, evaluated as a quadratic form to avoid polynomial expansion."""

        def predict(features: np.ndarray) -> np.ndarray:
            n_features = features.shape[1]
            quadratic_weights = np.zeros((n_features, n_features))
            quadratic_weights[np.triu_indices(n_features)] = self.coefficients[
                n_features:
            ]
            slopes = (
                np.einsum("ri,ij->rj", features, quadratic_weights)
                + self.coefficients[:n_features]
            )
            return self.intercept + (slopes * features).sum(axis=1)

        return map_vectors(predict, "features", "double")


def _gram_matrices(train_df: DataFrame) -> np.ndarray:
    """Compute the Gram matrices of the columns (1, terms, spread) for the training and validation splits."""
    with cached_blocks(train_df, [_IS_VALIDATION, "spread"]) as blocks:
        n_columns = degree_two_terms(np.zeros((1, blocks.width - 2))).size + 2

        def aggregate_partition(partition: Iterator[np.ndarray]) -> np.ndarray:
            sums = np.zeros((2, n_columns, n_columns))
            for block in partition:
                for split in (0, 1):
                    rows = block[block[:, 0] == split]
                    columns = np.column_stack(
                        [np.ones(len(rows)), degree_two_terms(rows[:, 2:]), rows[:, 1]]
                    )
                    sums[split] += columns.T @ columns
            return sums[:, np.tri(n_columns, dtype=bool)]

        packed_triangles = blocks.sum_partitions(
            aggregate_partition, (2, n_columns * (n_columns + 1) // 2)
        )
    lower = np.zeros((2, n_columns, n_columns))
    lower[:, np.tri(n_columns, dtype=bool)] = packed_triangles
    return lower + np.tril(lower, -1).transpose(0, 2, 1)


def _solve_ridge(gram: np.ndarray) -> np.ndarray:
    """Return one row per penalty: the unpenalised intercept followed by the coefficients."""
    means = gram[0, 1:] / gram[0, 0]
    centred = gram[1:, 1:] - gram[0, 0] * np.outer(means, means)
    eigenvalues, eigenvectors = np.linalg.eigh(centred[:-1, :-1])
    coefficients = (
        centred[-1, :-1]
        @ eigenvectors
        / (np.maximum(eigenvalues, 0) + PENALTIES[:, None])
    ) @ eigenvectors.T
    return np.column_stack([means[-1] - coefficients @ means[:-1], coefficients])
