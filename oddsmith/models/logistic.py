"""L2-regularised logistic regression that fits many related models in shared passes over the data.

Cross-validating ten values of ``c`` takes sixty fits. Run sequentially, each would scan the data dozens of times.
With only fifty coefficients, Newton's method converges in about eight passes, and each pass can update every
model, so the whole grid search costs about eight scans. The objective is the total log loss plus
``sum(coefficient ** 2) / (2 * c)``; the intercept is not penalised.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsmith.functions.numbers import array_literal, dot, literal
from oddsmith.functions.vectors import log_loss, sigmoid
from oddsmith.models.blocks import Blocks, cached_blocks, joined
from oddsmith.sources.files import read_json, write_json

C_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))
N_FOLDS = 5
MAX_ITERATIONS = 1000

_TOLERANCE = 1e-10

# Models share a batch's Hessian if their log odds are this close on every row, keeping the curvature within about 10%.
_MARGIN_TOLERANCE = 0.1
_BLOCKS_PER_BATCH = 4


def grouped_blocks(df: DataFrame, group_expr: str) -> AbstractContextManager[Blocks]:
    """Pack rows into cached blocks with a group index, such as a fold or a season, given as a SQL expression."""
    return cached_blocks(df, [group_expr, "label", "1"])


def unpack(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a :func:`grouped_blocks` block into groups, labels and inputs. The first input column is a constant 1."""
    return block[:, 0].astype(int), block[:, 1], block[:, 2:]


def fit_models(
    blocks: Blocks, train_mask: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit one model per row of ``train_mask``, which flags the groups that the model is trained on.

    ``penalties`` has one row per model holding ``1 / c``, either as a single value or per coefficient. Returns
    one row per model: the intercept followed by the coefficients.
    """
    n_params = blocks.width - 2
    ridge = np.zeros((len(train_mask), n_params))
    ridge[:, 1:] = penalties
    weights = np.zeros_like(ridge)
    steps = np.zeros_like(ridge)
    objectives = np.full(len(train_mask), np.inf)
    is_active = np.ones(len(train_mask), bool)

    for _ in range(MAX_ITERATIONS):
        models = np.flatnonzero(is_active)
        if not len(models):
            break
        trials = weights[models] - steps[models]
        for model, trial, sums in zip(
            models, trials, _loss_derivatives(blocks, trials, train_mask[models])
        ):
            objective = sums[0] + ridge[model] @ np.square(trial) / 2
            if objective > objectives[model] * (1 + _TOLERANCE):
                steps[model] /= 2
                continue
            gradient = sums[1 : n_params + 1] + ridge[model] * trial
            hessian = sums[n_params + 1 :].reshape(n_params, n_params) + np.diag(
                ridge[model] + 1e-12
            )
            weights[model], objectives[model], steps[model] = (
                trial,
                objective,
                np.linalg.solve(hessian, gradient),
            )
            is_active[model] = gradient @ steps[model] > _TOLERANCE * max(objective, 1)
    return weights - steps


def _loss_derivatives(
    blocks: Blocks, weights: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return each model's total log loss, followed by its gradient and flattened Hessian."""
    n_params = weights.shape[1]
    shape = (len(weights), 1 + n_params + n_params**2)

    def aggregate_partition(partition: Iterator[np.ndarray]) -> np.ndarray:
        sums = np.zeros(shape)
        for block in joined(partition, _BLOCKS_PER_BATCH):
            for group in np.unique(block[:, 0]).astype(int):
                _, labels, inputs = unpack(block[block[:, 0] == group])
                models = np.flatnonzero(train_mask[:, group])
                margins = weights[models] @ inputs.T
                sums[models, 0] += log_loss(margins, labels).sum(axis=1)
                sums[models, 1 : n_params + 1] += (sigmoid(margins) - labels) @ inputs
                for similar, hessian in _shared_hessians(inputs, margins):
                    sums[models[similar], n_params + 1 :] += hessian.ravel()
        return sums

    return blocks.sum_partitions(aggregate_partition, shape)


def _shared_hessians(
    inputs: np.ndarray, margins: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the models by similar ``margins``, and yield each group's model indices and shared Hessian.

    The Hessian affects only the step direction, never the optimum, but nearly collinear statistics such as total,
    offensive and defensive rebounds still require double precision. Sharing increases with the number of rows.
    """
    remaining = np.arange(len(margins))
    while len(remaining):
        reference = remaining[-1]
        candidates = remaining[:-1]
        # Check a few rows first, which is enough to rule out most dissimilar models.
        for rows in (slice(32), slice(None)):
            candidates = candidates[
                np.abs(margins[candidates, rows] - margins[reference, rows]).max(axis=1)
                <= _MARGIN_TOLERANCE
            ]
        probabilities = sigmoid(margins[reference])
        similar = np.append(candidates, reference)
        scaled = inputs * np.sqrt(probabilities * (1 - probabilities))[:, None]
        yield similar, scaled.T @ scaled
        remaining = np.delete(remaining, remaining.searchsorted(similar))


@dataclass(frozen=True)
class GroupScores:
    """Mean metrics with one row per model and one column per group; NaN for empty groups."""

    n_rows: np.ndarray
    log_loss: np.ndarray
    brier: np.ndarray
    accuracy: np.ndarray


def score_models(blocks: Blocks, weights: np.ndarray, n_groups: int) -> GroupScores:
    """Score every model on every group in one pass."""

    def score_block(block: np.ndarray) -> np.ndarray:
        groups, labels, inputs = unpack(block)
        margins = weights @ inputs.T
        squared_errors = np.square(sigmoid(margins) - labels)
        row_metrics = np.stack(
            [
                np.ones_like(margins),
                log_loss(margins, labels),
                squared_errors,
                (margins > 0) == labels,
            ]
        )
        return row_metrics @ np.equal.outer(groups, np.arange(n_groups)).astype(float)

    counts, *sums = blocks.sum(score_block, (4, len(weights), n_groups))
    return GroupScores(
        counts[0], *(values / np.where(counts > 0, counts, np.nan) for values in sums)
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. ``validation`` lists ``(c, fold, accuracy)`` if ``c`` was cross-validated."""

    c: float
    intercept: float
    coefficients: list[float]
    validation: list[Sequence] = field(default_factory=list)

    is_row_wise = True

    @classmethod
    def fit(cls, train_df: DataFrame, c: float = 1.0) -> "LogisticModel":
        """Fit a single model with inverse regularisation strength ``c``."""
        with grouped_blocks(train_df, "0") as blocks:
            intercept, *coefficients = fit_models(
                blocks, np.ones((1, 1), bool), np.array([[1 / c]])
            )[0].tolist()
        return cls(c, intercept, coefficients)

    @classmethod
    def cross_validate(
        cls,
        train_df: DataFrame,
        strengths: Sequence[float] = C_GRID,
        n_folds: int = N_FOLDS,
    ) -> "LogisticModel":
        """Fit with the ``c`` that has the best mean accuracy over stratified folds, choosing the smallest on a tie."""
        strengths = sorted(strengths)
        # For each value of c: one model per held-out fold, followed by one trained on all folds.
        train_mask = np.tile(
            ~np.eye(n_folds + 1, n_folds, dtype=bool), (len(strengths), 1)
        )
        with grouped_blocks(train_df, stratified_fold(train_df, n_folds)) as blocks:
            weights = fit_models(
                blocks, train_mask, 1 / np.repeat(strengths, n_folds + 1)[:, None]
            )
            scores = score_models(blocks, weights, n_folds)
        non_empty_folds = np.flatnonzero(scores.n_rows)
        accuracy = scores.accuracy[~train_mask].reshape(len(strengths), n_folds)
        best_index = int(accuracy[:, non_empty_folds].mean(axis=1).round(12).argmax())
        intercept, *coefficients = weights[
            best_index * (n_folds + 1) + n_folds
        ].tolist()
        cv_results = [
            (c, int(fold), float(row[fold]))
            for c, row in zip(strengths, accuracy)
            for fold in non_empty_folds
        ]
        return cls(strengths[best_index], intercept, coefficients, cv_results)

    def predict(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each row's ``key`` and win ``probability``."""
        margin = f"{literal(self.intercept)} + {dot('features', array_literal(self.coefficients))}"
        return df.selectExpr(*key, f"1 / (1 + exp(-({margin}))) as probability")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_json(spark, f"{path}/logistic.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, f"{path}/logistic.json"))


def stratified_fold(train_df: DataFrame, n_folds: int) -> str:
    """Build a SQL expression that assigns rows to equal-sized folds, stratified by label and ordered by game id hash."""
    game_hash = "shiftright(xxhash64('fold', game_id), 12)"
    quantiles = array_literal(fold / n_folds for fold in range(1, n_folds))
    label_bounds = (
        train_df.groupBy("label")
        .agg(expr(f"percentile_approx({game_hash}, {quantiles})"))
        .collect()
    )
    cases = (
        f"when {label} then {' + '.join(f'int({game_hash} > {bound})' for bound in bounds)}"
        for label, bounds in label_bounds
    )
    return f"case label {' '.join(cases)} end"
