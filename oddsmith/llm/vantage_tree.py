"""Vantage-point trees (Yianilos, 1993) over unit vectors, with batched query traversal.

Each node splits its points at their median distance from a vantage point. By the triangle inequality, a query's
distance to that boundary is a lower bound on its distance to any point on the other side. The largest such bound
on the path to a leaf is the leaf's *gap*.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_CANDIDATES, _WITNESSES = 8, 256


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Points within node ``n``'s radius go to child ``2n + 1``, the rest to ``2n + 2``."""

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> tuple["VantageTree", np.ndarray]:
        """Build a tree over at least ``2 ** depth`` points, plus the point order that :func:`leaf_bounds` splits into leaves."""
        rng = np.random.default_rng(0)
        order = np.arange(len(points))
        vantages = []
        radii = []
        for level in range(depth):
            for low, high in pairwise(leaf_bounds(len(points), 2**level)):
                node_points = points[order[low:high]]
                # Pick the candidate with the highest distance variance, so fewer queries lie near the boundary.
                sample = node_points[rng.integers(len(node_points), size=_WITNESSES)]
                vantages.append(
                    sample[
                        chord_distance(sample[:_CANDIDATES] @ sample.T)
                        .var(axis=1)
                        .argmax()
                    ].copy()
                )
                distances = chord_distance(node_points @ vantages[-1])
                by_distance = np.argsort(distances, kind="stable")
                order[low:high] = order[low:high][by_distance]
                n_inner = (2 * (len(radii) - 2**level) + 3) * len(points) // 2 ** (
                    level + 1
                ) - low
                radii.append(distances[by_distance[n_inner - 1 : n_inner + 1]].mean())
        return (
            cls(np.reshape(vantages, (-1, points.shape[1])), np.array(radii, float)),
            order,
        )

    @property
    def n_leaves(self) -> int:
        """The number of leaves, a power of two."""
        return len(self.radii) + 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.radii).bit_length()):
            distances = chord_distance(
                np.einsum("pd,pd->p", points, self.vantages[nodes])
            )
            nodes = 2 * nodes + 1 + (distances > self.radii[nodes])
        return nodes - len(self.radii)

    def walk(
        self,
        queries: np.ndarray,
        get_max_gap: Callable[[np.ndarray], np.ndarray | float],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the tree depth-first, yielding each visited leaf, the queries that reach it, and their gaps.

        ``get_max_gap`` maps query indices to their pruning thresholds, which may shrink during the traversal.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, gaps = stack.pop()
            is_active = gaps <= get_max_gap(rows)
            if not is_active.any():
                continue
            rows, gaps = rows[is_active], gaps[is_active]
            if node >= len(self.radii):
                yield node - len(self.radii), rows, gaps
            else:
                signed_distance = (
                    chord_distance(queries[rows] @ self.vantages[node])
                    - self.radii[node]
                )
                stack.append((2 * node + 2, rows, np.maximum(gaps, -signed_distance)))
                stack.append((2 * node + 1, rows, np.maximum(gaps, signed_distance)))

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """Return the matrix of gaps from each query to each leaf. Requires at least one query."""
        return np.column_stack(
            [gaps for _, _, gaps in self.walk(queries, lambda _: np.inf)]
        )


def leaf_bounds(n_points: int, n_leaves: int) -> np.ndarray:
    """Return each leaf's start offset in the tree's point order, followed by the end offset of the last leaf."""
    return np.arange(n_leaves + 1) * n_points // n_leaves


def chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
