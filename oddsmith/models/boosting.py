"""Gradient-boosted trees on the log loss, with Newton steps (Friedman, 2001) or gradient steps as in Spark ML.

Features are binned once and cached as one byte per value. Each pass over the data builds histograms of residuals
and Hessians by node, feature and bin, which is enough to split a whole tree level and compute the child values.
Only the smaller of two siblings is aggregated; the other is derived by histogram subtraction from the parent.
The amount of data collected per pass depends on the number of bins, not on the number of rows.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode

from oddsmith.functions.numbers import array_literal
from oddsmith.functions.vectors import map_vectors, sigmoid, to_matrix
from oddsmith.models.blocks import Blocks, joined, pack_blocks
from oddsmith.operators.splitting import SEED
from oddsmith.workspace import get_parallelism, create_small_df

TREES, DEPTH, RATE = 100, 3, 0.1
BINS = 128

# First-order trees match Spark ML's bin count and its sample size for choosing bin edges.
_FIRST_ORDER_BINS, _CUT_ROWS = 32, 10_000

NODES = (
    "tree_no int, node int, feature_pos int, threshold double, n_rows bigint, value double,"
    " base_score double, learning_rate double"
)

# Bin edges sit _OFFSET above a quantile and are dropped if a training value is within _CLEARANCE. Values that
# differ only by rounding error are therefore never split, and recomputed features map to the same leaves.
_OFFSET, _CLEARANCE = 1e-5, 1e-7

# Cached scores are refreshed after this many trees. In between, each pass adds the newer trees' scores on the fly.
_TREES_PER_STAGE = 20

# Binned rows are small and cheap to aggregate, so use large blocks and partitions.
_BLOCKS_AT_ONCE = 32
_MIN_TASK_ROWS = 250_000
_MAX_TASK_ROWS = 2_000_000
_BYTES = np.dtype(np.uint8)


@dataclass(frozen=True)
class Tree:
    """A decision tree as arrays indexed by node id. The root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    A row goes to the left child if its feature value is at most the threshold. Leaves have feature -1.
    """

    features: np.ndarray
    thresholds: np.ndarray
    n_rows: np.ndarray
    values: np.ndarray

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf node id of each row."""
        nodes = np.ones(len(inputs), np.min_scalar_type(len(self.features)))
        for node in np.flatnonzero(self.features >= 0).astype(nodes.dtype):
            goes_right = inputs[:, self.features[node]] > self.thresholds[node]
            nodes += (nodes == node) * (node + goes_right)
        return nodes


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. A row's log odds of winning are ``base_score`` plus ``rate`` times its summed leaf values."""

    base_score: float
    rate: float
    trees: Sequence[Tree]

    is_row_wise = True

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        trees: int = TREES,
        depth: int = DEPTH,
        rate: float = RATE,
    ) -> "BoostedTrees":
        """Fit on all rows of a materialised DataFrame. If only one class is present, the model has no trees.

        Splits minimise the squared error of the residuals (label minus probability). A leaf's value is the sum of
        its residuals divided by the sum of ``p * (1 - p)``, or 0 if the denominator is 0.
        """
        n_rows, wins = train.agg(count("*"), F.sum("label")).first()
        if wins in (0, n_rows):
            return cls(math.inf if wins else -math.inf, rate, [])
        blocks = pack_blocks(train, ["label"])
        model = cls(math.log(wins / (n_rows - wins)), rate, [])
        return model._boosted(
            blocks,
            n_rows,
            _filter_bin_edges(blocks, _quantiles(train) + _OFFSET),
            depth,
            [None] * trees,
        )

    @classmethod
    def fit_first_order(
        cls,
        train: DataFrame,
        trees: int = TREES,
        depth: int = DEPTH,
        rate: float = RATE,
        seed: int = SEED,
    ) -> "BoostedTrees":
        """Fit trees equivalent to Spark ML's ``GBTClassifier`` on all rows of a non-empty, materialised DataFrame.

        In log odds, a leaf adds ``8 * rate`` times its mean residual, or four times that mean in the first tree.
        """
        n_rows = train.count()
        cuts = sample_bin_edges(train, n_rows, seed)
        curvatures = [1 / 8 if tree_idx else rate / 4 for tree_idx in range(trees)]
        return cls(0.0, rate, [])._boosted(
            pack_blocks(train, ["label"]), n_rows, cuts, depth, curvatures
        )

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        tree_scores = (
            (self.rate * tree.values).take(tree.leaves(inputs)) for tree in self.trees
        )
        return sum(tree_scores, np.full(len(inputs), self.base_score))

    def predict(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``key`` columns and win ``probability`` of each row."""
        probability = map_vectors(
            lambda inputs: sigmoid(self.scores(np.asfortranarray(inputs))),
            "features",
            "double",
        )
        return rows.select(*key, probability.alias("probability"))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Export the model with the ``NODES`` schema. Only leaves have a value; nodes below them have ``n_rows`` 0."""
        return create_small_df(spark, self._node_rows(), NODES)

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "BoostedTrees":
        """Rebuild a model from the DataFrame returned by :meth:`nodes`."""
        table = (
            nodes.fillna({"feature_pos": -1})
            .toArrow()
            .sort_by([("tree_no", "ascending"), ("node", "ascending")])
        )
        columns = ("feature_pos", "threshold", "n_rows", "value")
        arrays = (
            table[column].to_numpy().reshape(-1, table["node"][-1].as_py())
            for column in columns
        )
        trees = [
            Tree(*(np.append(-1, values) for values in tree_arrays))
            for tree_arrays in zip(*arrays)
        ]
        return cls(
            table["base_score"][0].as_py(), table["learning_rate"][0].as_py(), trees
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new directory."""
        noop_tree = [(1, 1, None, None, 0, 0.0, self.base_score, self.rate)]
        create_small_df(spark, list(self._node_rows()) or noop_tree, NODES).coalesce(
            1
        ).write.parquet(f"{folder}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""
        return cls.from_nodes(spark.read.parquet(f"{folder}/nodes"))

    def _boosted(
        self,
        blocks: Blocks,
        n_rows: int,
        cuts: Sequence[np.ndarray],
        depth: int,
        curvatures: Sequence[float | None],
    ) -> "BoostedTrees":
        """Fit one tree per entry of ``curvatures``: a constant Hessian for all rows, or None for per-row Hessians."""
        grid = (len(cuts), max(1, *map(len, cuts)) + 1)
        trees = []
        with binned_blocks(blocks, n_rows, cuts) as binned:
            for stage_start in range(0, len(curvatures), _TREES_PER_STAGE):
                current_model = replace(self, trees=list(trees))
                with binned.converted(
                    partial(current_model._records, n_features=len(cuts)), _BYTES
                ) as records:
                    for curvature in curvatures[
                        stage_start : stage_start + _TREES_PER_STAGE
                    ]:
                        stage_model = replace(
                            self, base_score=0.0, trees=trees[stage_start:]
                        )
                        trees.append(
                            _grow_tree(records, stage_model, depth, grid, curvature)
                        )
        return replace(self, trees=[with_real_thresholds(tree, cuts) for tree in trees])

    def _node_rows(self) -> Iterator[tuple]:
        for tree_no, tree in enumerate(self.trees, 1):
            fields = (values[1:].tolist() for values in vars(tree).values())
            for node, (feature, threshold, n_rows, value) in enumerate(zip(*fields), 1):
                split = (feature, threshold) if feature >= 0 else (None, None)
                is_leaf = feature < 0 < n_rows
                yield tree_no, node, *split, n_rows, (
                    value if is_leaf else None
                ), self.base_score, self.rate

    def _records(
        self, binned: Iterator[np.ndarray], n_features: int
    ) -> Iterator[np.ndarray]:
        """Prepend each block's row scores to it as raw bytes. During training, tree thresholds are bin indices."""
        for block in binned:
            yield np.append(
                self.scores(block.reshape(1 + n_features, -1)[1:].T).view(np.uint8),
                block,
            )


def sample_bin_edges(train: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's bin edges from a bounded sample of the ``n_rows`` training rows, as Spark ML does."""
    sample = (
        train.select("features").sample(min(_CUT_ROWS / n_rows, 1.0), seed).toArrow()
    )
    return [
        _equal_frequency_edges(values) for values in to_matrix(sample["features"]).T
    ]


def binned_blocks(
    blocks: Blocks, n_rows: int, cuts: Sequence[np.ndarray]
) -> AbstractContextManager[Blocks]:
    """Bin label and feature blocks with :func:`_bin_blocks` and cache them, sizing the partitions from ``n_rows``."""
    parallelism = get_parallelism(blocks.rows.sparkSession)
    n_tasks = min(
        parallelism * math.ceil(n_rows / _MAX_TASK_ROWS / parallelism),
        math.ceil(n_rows / _MIN_TASK_ROWS),
    )
    return blocks.coalesced(n_tasks).converted(partial(_bin_blocks, cuts=cuts), _BYTES)


def with_real_thresholds(tree: Tree, cuts: Sequence[np.ndarray]) -> Tree:
    """Return the tree with its thresholds converted from bin indices to raw feature values."""
    thresholds = [
        cuts[feature][cut] if feature >= 0 else 0.0
        for feature, cut in zip(tree.features, tree.thresholds)
    ]
    return Tree(tree.features, np.array(thresholds), tree.n_rows, tree.values)


def _bin_blocks(
    blocks: Iterator[np.ndarray], cuts: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Encode blocks as bytes in columnar layout: all labels first, then each feature's bin indices."""

    def bin_block(block: np.ndarray) -> np.ndarray:
        return np.array(
            [block[:, 0], *map(np.searchsorted, cuts, block[:, 1:].T)], np.uint8
        )

    return joined(map(bin_block, blocks), _BLOCKS_AT_ONCE, axis=1)


def _quantiles(train: DataFrame) -> np.ndarray:
    """Compute ``BINS - 1`` quantiles per feature, denser in the tails, where a few rows can determine a split."""
    levels = array_literal(np.sin(np.linspace(0, np.pi / 2, BINS + 1)[1:-1]) ** 2)
    quantiles = (
        train.select(posexplode("features"))
        .groupBy("pos")
        .agg(expr(f"percentile_approx(col, {levels})"))
    )
    return np.array([values for _, values in sorted(quantiles.collect())])


def _filter_bin_edges(blocks: Blocks, cuts: np.ndarray) -> list[np.ndarray]:
    """Deduplicate each feature's bin edges and drop those within ``_CLEARANCE`` of a training value."""

    def count_near_edges(block: np.ndarray) -> np.ndarray:
        columns = zip(np.sort(block[:, 1:].T), cuts)
        return np.array(
            [
                x.searchsorted(edges + _CLEARANCE) - x.searchsorted(edges - _CLEARANCE)
                for x, edges in columns
            ]
        )

    return [
        np.unique(edges[n_near == 0])
        for edges, n_near in zip(cuts, blocks.sum(count_near_edges, cuts.shape))
    ]


def _equal_frequency_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values: all if there are few, else those giving near equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    ranks = np.arange(1, _FIRST_ORDER_BINS)
    if len(midpoints) <= len(ranks):
        return midpoints
    indices = np.searchsorted(
        (counts.cumsum() - counts / 2)[1:],
        ranks * len(values) / _FIRST_ORDER_BINS,
        "right",
    )
    # A frequent value can map several edges to the same index. Shift each duplicate to the next unused index.
    indices = np.maximum.accumulate(indices - ranks) + ranks
    return midpoints[indices[indices < len(midpoints)]]


def _grow_tree(
    records: Blocks,
    newer: BoostedTrees,
    depth: int,
    grid: tuple[int, int],
    curvature: float | None,
) -> Tree:
    """Grow a tree level-wise on the cached scores plus those of ``newer``. ``grid`` is ``(n_features, n_bins)``."""
    size = 2 ** (depth + 1)
    tree = Tree(
        np.full(size, -1),
        np.zeros(size, np.uint8),
        np.zeros(size, np.int64),
        np.zeros(size),
    )

    def set_node_stats(node: int, sums: np.ndarray) -> None:
        tree.n_rows[node], tree.values[node] = sums[0], (
            sums[1] / sums[2] if sums[2] else 0
        )

    histograms, pending = {}, [1]
    while pending and pending[0] < 2**depth:
        parent_histograms = histograms
        shape = (len(pending), 3, *grid)
        statistic = partial(
            _build_histograms,
            newer=newer,
            tree=tree,
            nodes=pending,
            grid=grid,
            curvature=curvature,
        )
        histograms = dict(zip(pending, records.sum(statistic, shape)))
        for node in pending if parent_histograms else ():
            sibling_hist = parent_histograms[node // 2] - histograms[node]
            histograms[node ^ 1] = np.where(sibling_hist[0] > 0, sibling_hist, 0)
        pending = []
        for node, hist in histograms.items():
            set_node_stats(node, hist[:, 0].sum(axis=1))
            left = hist.cumsum(axis=2)[..., :-1]
            right = hist[..., ::-1].cumsum(axis=2)[..., -2::-1]
            # A split reduces the squared error by nL * nR / n times the squared difference of the child means.
            gains = np.square(left[1] * right[0] - right[1] * left[0]) / np.maximum(
                left[0] * right[0], 1
            )
            if gains.max() > 0:
                feature, split_bin = np.argwhere(gains >= gains.max() * (1 - 1e-9))[0]
                tree.features[node], tree.thresholds[node] = feature, split_bin
                set_node_stats(2 * node, left[:, feature, split_bin])
                set_node_stats(2 * node + 1, right[:, feature, split_bin])
                pending.append(min(2 * node, 2 * node + 1, key=tree.n_rows.item))
    return tree


def _build_histograms(
    records: np.ndarray,
    newer: BoostedTrees,
    tree: Tree,
    nodes: Sequence[int],
    grid: tuple[int, int],
    curvature: float | None,
) -> np.ndarray:
    """Sum row counts, residuals and Hessians by feature and bin for the given ``nodes`` of the deepest level."""
    n_features, n_bins = grid
    n_rows = len(records) // (9 + n_features)
    scores = records[: 8 * n_rows].view(np.float64)
    columns = records[8 * n_rows :].reshape(-1, n_rows)
    labels, bins = columns[0], columns[1:]
    scores = scores + newer.scores(bins.T)
    leaf_ids = tree.leaves(bins.T)

    # Process two features at a time with a joint 2D histogram, whose marginals are the per-feature histograms.
    pairs = [
        (first, min(first + 1, n_features - 1)) for first in range(0, n_features, 2)
    ]
    joint_bins = [
        bins[first] * np.uint16(n_bins) + bins[second] for first, second in pairs
    ]
    histograms = np.empty((len(nodes), 3, *grid))
    for node, hist in zip(nodes, histograms):
        rows = np.flatnonzero(leaf_ids == node)
        probabilities = sigmoid(scores.take(rows))
        row_stats = (
            None,
            labels.take(rows) - probabilities,
            probabilities * (1 - probabilities),
        )
        for (first, second), pair_bins in zip(pairs, joint_bins):
            node_bins = (pair_bins if node == 1 else pair_bins.take(rows)).astype(
                np.intp
            )
            for sums, weights in zip(hist, row_stats[: 2 if curvature else 3]):
                joint_hist = np.bincount(node_bins, weights, n_bins**2).reshape(
                    n_bins, n_bins
                )
                sums[first], sums[second] = joint_hist.sum(axis=1), joint_hist.sum(
                    axis=0
                )
    if curvature:
        histograms[:, 2] = curvature * histograms[:, 0]
    return histograms
