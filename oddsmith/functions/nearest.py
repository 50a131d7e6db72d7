"""NumPy kernels for nearest-neighbour search, operating on blocks that fit in a single task."""

import math
from collections.abc import Iterable

import numpy as np

from oddsmith.functions.vectors import squared_distances

# Upper bound on the relative error of a squared distance computed in float32.
_ROUGHNESS = 1e-4
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 512, 256

# Sampling stride for estimating distance bounds, and the safety margin added in standard deviations.
_GUESS_STRIDE, _GUESS_MARGIN = 32, 2.5

# Prune the candidate list once it has grown by this multiple of the number of requested pairs.
_SHORTLIST_GROWTH = 3


def nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    batches = (
        vectors[start : start + _ROWS_AT_ONCE]
        for start in range(0, len(vectors), _ROWS_AT_ONCE)
    )
    return np.concatenate(
        [squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    ).astype(np.int32)


def fit_centroids(vectors: np.ndarray, count: int, n_iterations: int = 6) -> np.ndarray:
    """Fit up to ``count`` k-means centroids to distinct vectors. The result is deterministic."""
    centres = np.random.default_rng(0).permutation(vectors)[:count]
    for _ in range(n_iterations):
        assignments = nearest_centroid(vectors, centres)
        sums = np.zeros_like(centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        np.add.at(sums, assignments, vectors)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def order_by_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return indices that group the vectors by centroid, keeping the groups of nearby centroids close together."""
    coarse_clusters = nearest_centroid(
        centres, fit_centroids(centres, math.isqrt(len(centres)))
    )
    assignments = nearest_centroid(vectors, centres)
    return np.lexsort((assignments, coarse_clusters.take(assignments)))


def probe_radii(
    vectors: np.ndarray,
    centres: np.ndarray,
    cell_sizes: np.ndarray,
    n_probes: int,
    k: int,
    scale: float = 1.0,
) -> np.ndarray:
    """Return the radius within which each vector probes centroids.

    This is ``scale`` times the distance to the ``n_probes``-th nearest centroid, widened if the cells in range
    hold fewer than ``k`` points.
    """
    sq_dists = squared_distances(vectors, centres)
    sq_radii = np.partition(sq_dists, n_probes - 1)[:, n_probes - 1] * scale**2
    for row in np.flatnonzero(
        (sq_dists <= sq_radii[:, None]).astype(float) @ cell_sizes < k
    ):
        order = np.argsort(sq_dists[row])
        sq_radii[row] = sq_dists[
            row, order[np.searchsorted(np.cumsum(cell_sizes[order])[:-1], k)]
        ]
    return np.sqrt(sq_radii)


def drop_excess_duplicates(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of vectors that can be neighbours: among identical vectors, the ``k`` with the lowest ids."""
    fingerprints = np.einsum(
        "pd,d->p", vectors, np.random.default_rng(0).random(vectors.shape[1])
    )
    order = np.lexsort((ids, fingerprints))
    positions = np.arange(len(ids))
    candidates = np.flatnonzero(np.diff(fingerprints[order]) == 0) + 1
    group_starts = positions.copy()
    group_starts[
        candidates[
            (vectors[order[candidates]] == vectors[order[candidates - 1]]).all(axis=1)
        ]
    ] = 0
    return order[positions - np.maximum.accumulate(group_starts) < k]


def augment_points(points: np.ndarray) -> np.ndarray:
    """Convert each point to float32 and append 1 and its squared norm."""
    augmented = np.ones((len(points), points.shape[1] + 2), np.float32)
    augmented[:, :-2], augmented[:, -1] = points, np.einsum("pd,pd->p", points, points)
    return augmented


def guessed_bounds(queries: np.ndarray, prepared: np.ndarray, k: int) -> np.ndarray:
    """Estimate a radius for each query that is likely, but not guaranteed, to contain ``k`` points.

    ``prepared`` is the output of :func:`augment_points`.
    """
    rank = math.ceil(k / _GUESS_STRIDE + _GUESS_MARGIN * math.sqrt(k / _GUESS_STRIDE))
    # The nearest few points rarely share a bucket, so ranking the per-bucket minima is sufficient.
    sample = prepared[::_GUESS_STRIDE]
    n_buckets = 8 * rank
    aug_queries = _augment_queries(queries)
    minima = np.full((len(queries), n_buckets), np.inf, np.float32)
    for start in range(0, len(sample) - n_buckets + 1, n_buckets):
        np.fmin(minima, aug_queries @ sample[start : start + n_buckets].T, out=minima)
    return np.sqrt(
        np.abs(np.partition(minima, rank - 1)[:, rank - 1]), dtype=np.float64
    )


def scan_cells(
    queries: np.ndarray,
    bounds: np.ndarray,
    points: np.ndarray,
    probes: Iterable[tuple[np.ndarray, slice]],
    k: int,
    prepared: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for a superset of each query's top ``k`` within its bound.

    Each probe pairs query indices with a slice of points to scan; the nearest should come first. A fast float32
    matrix product selects candidates with a safety margin, and exact distances are computed only for those.
    Pass the output of :func:`augment_points` as ``prepared`` to reuse it across scans of the same points.
    """
    sq_norms = np.square(queries).sum(axis=1)
    aug_points = augment_points(points) if prepared is None else prepared
    aug_queries = _augment_queries(queries)
    thresholds = np.full(len(queries), np.inf, np.float32)

    def tighten_thresholds(rows: np.ndarray | slice, sq_dists: np.ndarray) -> None:
        thresholds[rows] = np.fmin(
            thresholds[rows],
            (sq_dists + _ROUGHNESS * sq_norms[rows]) * (1 + _ROUGHNESS),
        )

    def prune(candidates: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_idx, point_idx, approx_sq_dists = map(np.concatenate, zip(*candidates))
        # Non-negative floats sort like their bit patterns, so one integer sort orders the pairs of every query.
        sort_keys = np.left_shift(query_idx, 32, dtype=np.int64)
        sort_keys |= np.abs(approx_sq_dists).view(np.uint32)
        sort_keys.sort()
        starts = sort_keys.searchsorted(np.arange(len(queries) + 1) << 32)
        full_queries = np.flatnonzero(np.diff(starts) >= k)
        tighten_thresholds(
            full_queries,
            sort_keys[starts[full_queries] + k - 1].astype(np.uint32).view(np.float32),
        )
        keep_idx = np.flatnonzero(approx_sq_dists <= thresholds.take(query_idx))
        return (
            query_idx.take(keep_idx),
            point_idx.take(keep_idx),
            approx_sq_dists.take(keep_idx),
        )

    tighten_thresholds(slice(None), np.square(bounds))
    candidates, n_added = [
        (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))
    ], 0
    for rows, span in probes:
        approx_sq_dists = aug_points[span] @ aug_queries.take(rows, axis=0).T
        hits = np.flatnonzero(approx_sq_dists <= thresholds.take(rows))
        point_idx = hits // len(rows)
        candidates.append(
            (
                rows.take(hits - point_idx * len(rows)),
                span.start + point_idx,
                approx_sq_dists.take(hits),
            )
        )
        n_added += len(hits)
        if n_added > max(_SHORTLIST_GROWTH * k * len(queries), len(candidates[0][0])):
            candidates, n_added = [prune(candidates)], 0

    query_idx, point_idx, _ = prune(candidates)
    sq_dists = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        diffs = queries.take(query_idx[batch], axis=0)
        diffs -= points.take(point_idx[batch], axis=0)
        np.einsum("pd,pd->p", diffs, diffs, out=sq_dists[batch])
    return query_idx, point_idx, np.sqrt(sq_dists, out=sq_dists)


def top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest pairs, ordered by query, then distance, then id."""
    counts = np.bincount(query_idx)
    # Pack the query, the high bits of the distance and the pair index into one integer key. Sorting these is many
    # times faster than a lexicographic sort, which is then needed only to break ties.
    query_bits = len(counts).bit_length()
    index_bits = len(query_idx).bit_length()
    prefixes = (
        query_idx.astype(np.int64) << (63 - query_bits)
        | _to_sortable_bits(distances) >> query_bits
    )
    sort_keys = np.sort(
        prefixes >> index_bits << index_bits | np.arange(len(query_idx))
    )
    order = sort_keys & (2**index_bits - 1)
    ties = np.flatnonzero(np.diff(sort_keys >> index_bits) == 0)
    tied_idx = order[tie_positions := np.union1d(ties, ties + 1)]
    order[tie_positions] = tied_idx[
        np.lexsort((ids[tied_idx], distances[tied_idx], query_idx[tied_idx]))
    ]
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    """Augment queries so that their dot products with :func:`augment_points` rows are squared distances."""
    return np.column_stack(
        [-2 * queries, np.square(queries).sum(axis=1), np.ones(len(queries))]
    ).astype(np.float32)


def _to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Map floats to monotonically non-decreasing 63-bit integers, treating -0.0 as 0.0 and NaN as infinity."""
    bits = (np.fmin(values, np.inf, dtype=np.float64) + 0.0).view(np.int64)
    return ((bits ^ (bits >> 63 & 2**63 - 1)) >> 1) + 2**62
