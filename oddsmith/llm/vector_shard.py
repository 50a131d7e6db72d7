"""Task-local shard of a vector index: a vantage-point tree for maximum inner product search.

The inner product is not a metric, so each vector is divided by the maximum norm and augmented with one component
that gives it unit length. The nearest neighbours of a normalised query are then exactly the vectors with the largest
inner product (Bachrach et al., 2014). Trees are built in this augmented space; scores always use the original vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddsmith.functions.nearest import top_k_indices, drop_excess_duplicates
from oddsmith.functions.vectors import unpack
from oddsmith.llm.vantage_tree import VantageTree, chord_distance, leaf_bounds

LEAF_ROWS = 64
SHARD_SCHEMA = "ids binary, vectors binary, vantages binary, radii binary"

# Rounding error tolerances: absolute for distances, and relative to the maximum possible value for scores.
_DISTANCE_SLACK, _SCORE_SLACK = 1e-6, 1e-12
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class VectorSpace:
    """The dimension (``width``), element type and maximum norm (``longest``) of the indexed vectors."""

    width: int
    dtype: str
    longest: float

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode packed vectors into a float64 matrix with one row per vector."""
        return unpack(packed, self.dtype).reshape(-1, self.width).astype(np.float64)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors to unit vectors in the augmented space."""
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def directions(self, queries: np.ndarray) -> np.ndarray:
        """Normalise queries and map them into the augmented space."""
        return np.column_stack(
            [queries / _norms(queries)[:, None], np.zeros(len(queries))]
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible score: its inner product with a vector at distance 0."""
        return _norms(queries) * self.longest


def reach(cosines: np.ndarray, factor: float) -> np.ndarray:
    """Return the largest gap to search, given each query's k-th best score as a fraction of its maximum possible."""
    return chord_distance(cosines) / factor + _DISTANCE_SLACK


@dataclass(frozen=True)
class Shard:
    """A vantage-point tree with its ids and vectors, stored in leaf order."""

    space: VectorSpace
    ids: np.ndarray
    vectors: np.ndarray
    tree: VantageTree

    @classmethod
    def grow(cls, space: VectorSpace, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        """Build a shard from one or more rows, deduplicated by id and vector. Input order does not affect the result."""
        rows = np.column_stack([ids, vectors.view(np.int64)])
        unique_idx = np.unique(rows.view(f"V{rows[0].nbytes}"), return_index=True)[1]
        depth = max(len(unique_idx) // LEAF_ROWS, 1).bit_length() - 1
        tree, order = VantageTree.grow(space.points(vectors[unique_idx]), depth)
        return cls(space, ids[unique_idx[order]], vectors[unique_idx[order]], tree)

    def columns(self) -> dict[str, list[bytes]]:
        """Serialise the shard to a single row matching ``SHARD_SCHEMA``."""
        arrays = {
            "ids": self.ids,
            "vectors": self.vectors.astype(self.space.dtype),
            **vars(self.tree),
        }
        return {name: [values.tobytes()] for name, values in arrays.items()}

    @classmethod
    def of_row(cls, space: VectorSpace, row: pa.Table | pa.RecordBatch) -> "Shard":
        """Deserialise a shard from a single ``row`` produced by :meth:`columns`."""
        tree = VantageTree(
            unpack(row["vantages"]).reshape(-1, space.width + 1), unpack(row["radii"])
        )
        return cls(
            space, unpack(row["ids"], np.int64), space.unpack(row["vectors"]), tree
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        factor: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, vector index and score of each query's top ``k`` hits, excluding those below ``min_scores``."""
        directions = self.space.directions(queries)
        max_scores = self.space.ceilings(queries)
        bounds = leaf_bounds(len(self.ids), self.tree.n_leaves)
        home_leaves = self.tree.leaf_of(directions)
        # Among duplicate vectors only the lowest ids can rank. Keep k + 1, as one of them may be the query itself.
        candidates = np.sort(drop_excess_duplicates(self.vectors, self.ids, k + 1))
        leaves = np.split(candidates, candidates.searchsorted(bounds[1:-1]))
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        hits = []

        def get_threshold(rows: np.ndarray) -> np.ndarray:
            return top_scores[rows, 0] - _SCORE_SLACK * max_scores[rows]

        def scan_leaf(leaf_members: np.ndarray, rows: np.ndarray) -> None:
            scores = queries[rows] @ self.vectors[leaf_members].T
            scores[query_ids[rows, None] == self.ids[leaf_members]] = -np.inf
            has_hit = scores.max(axis=1, initial=-np.inf) > get_threshold(rows)
            rows, scores = rows[has_hit], scores[has_hit]
            top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -k)[
                :, -k:
            ]
            row, column = np.nonzero(scores > get_threshold(rows)[:, None])
            hits.append((rows[row], leaf_members[column], scores[row, column]))

        for leaf in np.unique(home_leaves):
            scan_leaf(leaves[leaf], np.flatnonzero(home_leaves == leaf))
        for leaf, rows, _ in self.tree.walk(
            directions,
            lambda rows: reach(top_scores[rows, 0] / max_scores[rows], factor),
        ):
            scan_leaf(leaves[leaf], rows[home_leaves[rows] != leaf])

        query_idx, vector_idx, approx_scores = map(np.concatenate, zip(*hits))
        query_idx, vector_idx = np.compress(
            approx_scores > get_threshold(query_idx), (query_idx, vector_idx), axis=1
        )
        scores = self._products(queries, query_idx, vector_idx)
        top_k = top_k_indices(query_idx, self.ids[vector_idx], -scores, k)
        return query_idx[top_k], vector_idx[top_k], scores[top_k]

    def gaps(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Return the gap from the query to the vector's leaf for each (query index, vector index) pair."""
        leaves = (
            leaf_bounds(len(self.ids), self.tree.n_leaves).searchsorted(
                vector_idx, side="right"
            )
            - 1
        )
        return self.tree.gaps(self.space.directions(queries))[query_idx, leaves]

    def _products(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products, summing left to right so that scores and ties are identical across tasks."""
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            scores[batch] = np.cumsum(
                queries[query_idx[batch]] * self.vectors[vector_idx[batch]], axis=1
            )[:, -1]
        return scores


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny ** 0.5)
