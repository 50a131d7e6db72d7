"""Tune the probe limits of an approximate nearest-neighbour search against exact results over the whole index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from oddsmith.functions import nearest
from oddsmith.functions.vectors import squared_distances, to_matrix, unpack
from oddsmith.operators.picks import top_n_per_key

# Number of points sampled as trial queries for the exact search.
NUM_TRIAL_QUERIES = 384

# A query's unit distance is the distance to the Nth-nearest cell centroid in its first shard, or to the farthest
# if the shard has fewer than N cells.
CELLS_PER_UNIT = 16

# Trial queries may use only _SAFE_SHARE of the allowed miss rate, leaving a margin for sampling error.
# Up to _REGION_SHARE of those misses may come from regions that are not probed.
_SAFE_SHARE, _REGION_SHARE = 0.75, 0.6
_POINT_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class Reach:
    """Probe limits: a query scans cells in its nearest ``regions`` with centroids within ``stretch`` unit distances."""

    regions: int
    stretch: float

    @classmethod
    def tune(
        cls,
        queries: np.ndarray,
        region_centroids: np.ndarray,
        cells: DataFrame,
        k: int,
        recall: float,
    ) -> "Reach":
        """Find the smallest probe limits that achieve ``recall`` for ``queries``, which must be indexed points."""
        region_ranks = (
            squared_distances(queries, region_centroids)
            .argsort(axis=1, kind="stable")
            .argsort(axis=1)
        )
        ground_truth = _exact_neighbours(
            queries, region_ranks.argmin(axis=1), cells, k + 1
        )
        nearest_cells = ground_truth.filter(pc.field("is_cell"))
        unit_distances = np.zeros(len(queries))
        np.maximum.at(
            unit_distances,
            nearest_cells["trial"].to_numpy(),
            nearest_cells["distance"].to_numpy(),
        )

        # Exclude each query's nearest point, which is the query itself.
        neighbours = ground_truth.filter(~pc.field("is_cell") & (pc.field("rank") > 1))
        query_idx, region_ids, centroid_distances = (
            neighbours[name].to_numpy() for name in ("trial", "region", "to_centre")
        )
        if not len(query_idx):
            return cls(len(region_centroids), 1.0)
        max_miss_rate = _SAFE_SHARE * (1 - recall)
        ranks = region_ranks[query_idx, region_ids]
        n_regions = (
            int(np.quantile(ranks, 1 - _REGION_SHARE * max_miss_rate, method="higher"))
            + 1
        )
        distance_ratios = np.divide(
            centroid_distances,
            unit_distances[query_idx],
            out=np.ones(len(query_idx)),
            where=unit_distances[query_idx] > 0,
        )
        required_ratios = np.where(ranks < n_regions, distance_ratios, np.inf)
        return cls(
            n_regions,
            float(np.quantile(required_ratios, 1 - max_miss_rate, method="higher")),
        )


def trial_points(points: DataFrame, n_points: int) -> np.ndarray:
    """Sample about ``NUM_TRIAL_QUERIES`` feature vectors (at least one), filtering by hash to avoid a full sort."""
    hash_bucket = pmod(xxhash64("features"), lit(n_points))
    sample = (
        points.filter(hash_bucket < 2 * NUM_TRIAL_QUERIES)
        .select("features")
        .distinct()
        .orderBy(hash_bucket, "features")
        .limit(NUM_TRIAL_QUERIES)
    )
    return to_matrix(
        (sample.toArrow() or points.select("features").limit(1).toArrow())["features"]
    )


def _exact_neighbours(
    queries: np.ndarray, nearest_regions: np.ndarray, cells: DataFrame, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest points, with their region and the query's distance to their cell centroid.

    The cells that define the query's unit distance are also included, flagged by ``is_cell``.
    """
    all_query_idx = np.arange(len(queries))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, region_ids = unpack(batch["ids"], np.int64), batch["region"].to_numpy()
            point_to_cell = np.repeat(
                np.arange(len(batch)),
                pc.binary_length(batch["ids"]).to_numpy() // ids.itemsize,
            )
            centroid_distances = np.sqrt(
                squared_distances(
                    queries, unpack(batch["centre"]).reshape(len(batch), -1)
                )
            )
            probes = (
                (all_query_idx, slice(start, start + _POINT_BLOCK_SIZE))
                for start in range(0, len(ids), _POINT_BLOCK_SIZE)
            )
            vectors = unpack(batch["vectors"]).reshape(len(ids), -1)
            query_idx, point_idx, distances = nearest.scan_cells(
                queries, np.full(len(queries), np.inf), vectors, probes, k
            )
            top_k_idx = nearest.top_k_indices(query_idx, ids[point_idx], distances, k)
            first_shard_pairs = np.nonzero(
                (nearest_regions[:, None] == region_ids)
                & (batch["part"].to_numpy() == 0)
            )
            for is_cell, pairs, distance in (
                (
                    False,
                    (query_idx[top_k_idx], point_to_cell[point_idx[top_k_idx]]),
                    distances[top_k_idx],
                ),
                (True, first_shard_pairs, centroid_distances[first_shard_pairs]),
            ):
                columns = [
                    pairs[0],
                    np.full(len(distance), is_cell),
                    distance,
                    region_ids[pairs[1]],
                    centroid_distances[pairs],
                ]
                yield pa.record_batch(
                    columns, ["trial", "is_cell", "distance", "region", "to_centre"]
                )

    candidates = cells.mapInArrow(
        scan_partition,
        "trial long, is_cell boolean, distance double, region int, to_centre double",
    )
    ranked = top_n_per_key(
        candidates,
        ["trial", "is_cell"],
        ["distance", "to_centre", "region"],
        max(k, CELLS_PER_UNIT),
    )
    return ranked.filter(f"rank <= if(is_cell, {CELLS_PER_UNIT}, {k})").toArrow()
