"""Exact and approximate k-nearest-neighbour joins between large sets of vectors.

The index has two levels, both fitted on the executors. Points are partitioned into regions by k-means centroid,
and a region too large for one task is hash-partitioned into shards. Each shard then clusters its points into
small cells. Cell size therefore stays constant as the data grows. Only the region centroids, whose count grows
with the square root of the data size, are sent to every task.

A query first probes a shard of its home region, which gives an upper bound on its k-th neighbour distance. Any
region or cell whose centroid distance exceeds the nearest centroid's by more than twice that bound is pruned
(Lu et al., 2012). Approximate search also applies probe limits, tuned across all regions to meet a target recall.

Cells and partial results are shuffled as packed bytes, which Spark copies without decoding. They are much larger
than the queries, so queries are processed in waves, and each wave's files are deleted before the next one starts.
Voting needs neither full ids nor double-precision distances, so its partial results are a quarter of the size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from oddsmith.functions import nearest
from oddsmith.functions.vectors import (
    map_vectors,
    pack_rows,
    squared_distances,
    to_lists,
    unpack,
)
from oddsmith.operators.lookups import join_materialized, join_lookup
from oddsmith.operators.neighbour_reach import CELLS_PER_UNIT, Reach, trial_points
from oddsmith.operators.tiles import map_tiles
from oddsmith.sources.scratch import scratch_table
from oddsmith.workspace import (
    run_concurrently,
    get_parallelism,
    materialize,
    materialize_and_release,
    release_unused,
)

ROWS_PER_CELL = 256

# Approximate maximum number of points and queries, respectively, per task.
ROWS_PER_SHARD = 200_000
ROWS_PER_BATCH = 100_000

# Target number of shard probes per wave, raised to half a batch per shard if that is larger.
VISITS_PER_WAVE = 4_000_000

# Fraction of the true neighbours that an approximate search aims to find.
TARGET_RECALL = 0.9

# Block sizes for matrix multiplication within a task. Larger query blocks would allocate for every candidate list.
QUERY_BLOCK_SIZE = 1024
POINT_BLOCK_SIZE = 1024

_SAMPLES_PER_CENTROID = 30
_DISTANCE_TOLERANCE = 1e-6

_NEIGHBOUR_DTYPE = np.dtype([("id", np.int64), ("distance", np.float64)])
_CELL_SCHEMA = "region int, part int, centre binary, ids binary, vectors binary"
_FORWARDED_QUERY_SCHEMA = (
    "vector binary, home int, regions array<int>, horizon double, bound double"
)


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index of region centroids and one materialized row per cell with its points' ids and vectors.

    If ``reach`` is None, every search is exact.
    """

    regions: np.ndarray
    cells: DataFrame
    k: int
    reach: Reach | None = None

    @classmethod
    def build(
        cls, points: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> "NeighbourIndex":
        """Build an index from non-empty ``points`` with a unique long ``id`` and ``features``.

        Ties are broken by lowest id. Approximate search is tuned for an average recall of at least ``recall``.
        """
        n_points = points.count()
        region_centroids = _fit_region_centroids(points, n_points)
        assigned = _assign_regions(points, "id", region_centroids)
        if n_points > ROWS_PER_SHARD:
            shard_counts = assigned.groupBy("region").agg(
                ceil(count("*") / ROWS_PER_SHARD).alias("parts")
            )
            assigned = join_lookup(assigned, shard_counts, ["region"])
        else:
            assigned = assigned.withColumn("parts", lit(1))
        shards = assigned.selectExpr(
            "*", "int(pmod(xxhash64(id), parts)) as part"
        ).groupBy("region", "part")
        clustered = shards.applyInArrow(
            lambda shard: _cluster_shard(shard, k), _CELL_SCHEMA
        )
        if recall >= 1:
            return cls(region_centroids, materialize_and_release(clustered), k)
        jobs = [
            partial(materialize_and_release, clustered),
            partial(trial_points, points, n_points),
        ]
        cells, tuning_points = run_concurrently(points.sparkSession, jobs)
        return cls(
            region_centroids,
            cells,
            k,
            Reach.tune(tuning_points, region_centroids, cells, k, recall),
        )

    def search(
        self,
        queries: DataFrame,
        key_cols: Sequence[str],
        exact: bool,
        output_exprs: Sequence[str] = ("ids", "distances"),
    ) -> DataFrame:
        """Return each query's unique ``key_cols`` with its neighbours' ``ids`` and ``distances``, nearest first.

        Pass SQL expressions over those arrays as ``output_exprs`` to return them instead, without storing the arrays.
        """
        return self._answer(
            queries,
            key_cols,
            _Search(self.regions, self.k, None if exact else self.reach),
            output_exprs,
        )

    def vote(self, queries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each query's unique ``key_cols`` with the ``share`` of odd ids among its approximate neighbours.

        The neighbours match :meth:`search`, unless points from several shards tie at rank k in single precision.
        The remaining slots are then split proportionally between the tied odd and even ids.
        """
        return self._answer(
            queries, key_cols, _VoteSearch(self.regions, self.k, self.reach), ["share"]
        )

    def _answer(
        self,
        queries: DataFrame,
        key_cols: Sequence[str],
        searcher: "_Search",
        output_exprs: Sequence[str],
    ) -> DataFrame:
        shards = materialize(self.cells.select("region", "part").distinct())
        assigned = _assign_regions(
            queries.select(struct(*key_cols).alias("key"), "features"),
            "key",
            self.regions,
        )
        merge_udf = arrow_udf(
            lambda shard_results: searcher.merge(shard_results), searcher.merged
        )

        def merge_results(collected: DataFrame) -> DataFrame:
            merged = collected.select("key", merge_udf("lists").alias("merged")).select(
                "key", "merged.*"
            )
            return merged.selectExpr("key.*", *output_exprs)

        def search_wave(wave: DataFrame) -> DataFrame:
            release_unused(wave.sparkSession)
            with scratch_table(
                self._visit(wave, shards.filter("part = 0"), searcher, onward=True)
            ) as home_results:
                probes = home_results.selectExpr(
                    "key",
                    "vector",
                    "explode(regions) as region",
                    "home",
                    "horizon",
                    "bound",
                )
                forwarded_results = self._visit(
                    probes, shards, searcher, onward=False
                ).filter("length(found) > 0")
                all_results = home_results.select("key", "found").union(
                    forwarded_results
                )
                return materialize_and_release(
                    merge_results(
                        all_results.groupBy("key").agg(
                            expr("collect_list(found) lists")
                        )
                    )
                )

        n_shards = shards.count()
        if n_shards == 1:
            results = self._visit(materialize(assigned), shards, searcher, onward=False)
            return merge_results(results.select("key", array("found").alias("lists")))
        probes_per_query = (
            n_shards * searcher.reach.regions / len(self.regions)
            if searcher.reach
            else n_shards
        )
        with scratch_table(assigned) as staged_queries:
            waves = _split_into_waves(
                staged_queries,
                max(VISITS_PER_WAVE, n_shards * ROWS_PER_BATCH / 2) / probes_per_query,
            )
            return reduce(DataFrame.union, map(search_wave, waves))

    def _visit(
        self, probes: DataFrame, shards: DataFrame, searcher: "_Search", onward: bool
    ) -> DataFrame:
        """Search the ``shards`` of each probe's region, replicating each shard once per batch of queries."""
        probes_per_core = math.ceil(
            probes.count() / get_parallelism(probes.sparkSession)
        )
        n_batches = ceil(
            F.sum("count") / min(max(probes_per_core, 1024), ROWS_PER_BATCH)
        ).alias("batches")
        # Forwarded queries have already searched the first shard of their home region, so skip it.
        is_home = (
            col("region") == col("home") if "home" in probes.columns else lit(False)
        )
        flagged = probes.withColumn("is_home", is_home)
        is_unsearched = "not is_home or part > 0"
        probe_counts = (
            flagged.groupBy("region", "is_home")
            .count()
            .join(shards, "region")
            .filter(is_unsearched)
        )
        # The unpartitioned window is safe because there is only one row per shard.
        first_tile = F.sum("batches").over(Window.orderBy("region", "part")) - col(
            "batches"
        )
        tile_plan = materialize(
            probe_counts.groupBy("region", "part")
            .agg(n_batches)
            .withColumn("first", first_tile)
        )

        shard_probes = join_materialized(
            flagged, tile_plan, ["region"], ["key"], "inner"
        ).filter(is_unsearched)
        cells = join_materialized(
            self.cells, tile_plan, ["region", "part"], ["centre"], "inner"
        )
        schema = f"key {dict(probes.dtypes)['key']}, found binary"
        return map_tiles(
            shard_probes.selectExpr(
                *probes.columns, "first + pmod(xxhash64(key), batches) as tile"
            ),
            cells.selectExpr(
                *self.cells.columns,
                "explode(sequence(first, first + batches - 1)) as tile",
            ),
            tile_plan.agg(F.sum("batches")).first()[0] or 0,
            partial(searcher.search, onward=onward),
            f"{schema}, {_FORWARDED_QUERY_SCHEMA}" if onward else schema,
        )


def with_ordered_ids(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add an ``id`` that increases with the unique sort key ``order_cols``, and materialize the result."""
    return materialize_and_release(
        df.orderBy(*order_cols).withColumn("id", monotonically_increasing_id())
    )


def _split_into_waves(queries: DataFrame, rows_per_wave: float) -> list[DataFrame]:
    """Split materialized queries into one or more equal waves by region, so each wave has few home shards."""
    region_sizes = np.zeros(1, np.int64)
    if counts := dict(queries.groupBy("region").count().collect()):
        region_sizes = np.array(
            [counts.get(region, 0) for region in range(max(counts) + 1)]
        )
    size, end = (
        lit(values)[col("region")] for values in (region_sizes, region_sizes.cumsum())
    )
    n_rows = max(int(region_sizes.sum()), 1)
    n_waves = math.ceil(n_rows / rows_per_wave)
    position = end - size + pmod(xxhash64(lit("wave"), "key"), size)
    return [
        queries.filter(floor(position * n_waves / n_rows) == wave)
        for wave in range(n_waves)
    ]


@dataclass(frozen=True)
class _Search:
    """Executor-side search. A query scans cells within its probe radius (``horizon``) for points within ``bound``."""

    regions: np.ndarray
    k: int
    reach: Reach | None

    merged = "ids array<bigint>, distances array<double>"

    def search(
        self, probes: pa.Table, cells: pa.Table, onward: bool
    ) -> Iterator[pa.Table]:
        """Yield each query's neighbours in one shard as ``found`` and, if ``onward``, the regions to probe next."""
        ids = unpack(cells["ids"], np.int64)
        centroids = unpack(cells["centre"]).reshape(len(cells), -1)
        vectors = unpack(cells["vectors"]).reshape(len(ids), -1)
        cell_sizes = pc.binary_length(cells["ids"]).to_numpy() // ids.itemsize
        starts = np.union1d(
            np.cumsum(cell_sizes) - cell_sizes, np.arange(0, len(ids), POINT_BLOCK_SIZE)
        )
        blocks = list(map(slice, starts, [*starts[1:], len(ids)]))
        block_centroids = centroids[_parent_indices(cell_sizes)[starts]]
        augmented_points = nearest.augment_points(vectors)

        def scan(
            queries: np.ndarray, probe_radius: np.ndarray, bound: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            sq_distances = squared_distances(block_centroids, queries)
            passes = [should_probe := _probe_mask(sq_distances, probe_radius, bound)]
            if np.isinf(bound).any():
                is_closest = sq_distances == sq_distances.min(axis=0)
                passes = [should_probe & is_closest, should_probe & ~is_closest]
            block_scans = (
                (np.flatnonzero(mask), block)
                for masks in passes
                for mask, block in zip(masks, blocks)
                if mask.any()
            )
            return nearest.scan_cells(
                queries, bound, vectors, block_scans, self.k, augmented_points
            )

        def scan_with_estimated_bound(
            queries: np.ndarray, probe_radius: np.ndarray, bound: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            """Limit candidates with an estimated bound, then rescan queries with fewer than k points within it."""
            estimate = nearest.guessed_bounds(queries, augmented_points, self.k)
            query_idx, _, distances = candidates = scan(queries, probe_radius, estimate)
            counts = np.bincount(
                query_idx[distances <= estimate.take(query_idx)], minlength=len(queries)
            )
            needs_rescan = (counts < self.k) & (estimate < bound)
            if not needs_rescan.any():
                return candidates
            rescan_idx, *rescan_arrays = scan(
                queries[needs_rescan], probe_radius[needs_rescan], bound[needs_rescan]
            )
            keep_mask = ~needs_rescan.take(query_idx)
            rescanned = (np.flatnonzero(needs_rescan).take(rescan_idx), *rescan_arrays)
            return tuple(
                np.append(old[keep_mask], new)
                for old, new in zip(candidates, rescanned)
            )

        # Nearby queries probe the same cells, so ordering by centroid improves CPU cache locality.
        order = nearest.order_by_centroid(
            unpack(probes["vector"]).reshape(len(probes), -1), centroids
        )
        for start in range(0, len(order), QUERY_BLOCK_SIZE):
            (batch,) = (
                probes.take(np.sort(order[start : start + QUERY_BLOCK_SIZE]))
                .combine_chunks()
                .to_batches()
            )
            queries = unpack(batch["vector"]).reshape(len(batch), -1)
            probe_radius = bound = np.full(len(batch), np.inf)
            if "bound" in batch.schema.names:
                probe_radius, bound = (
                    batch["horizon"].to_numpy(),
                    batch["bound"].to_numpy(),
                )
            elif self.reach and len(ids) >= self.k:
                cells_per_unit = min(CELLS_PER_UNIT, len(cells))
                probe_radius = nearest.probe_radii(
                    queries,
                    centroids,
                    cell_sizes,
                    cells_per_unit,
                    self.k,
                    self.reach.stretch,
                )
            query_idx, point_idx, distances = (
                scan_with_estimated_bound if np.isinf(bound).all() else scan
            )(queries, probe_radius, bound)
            neighbours, lengths = self._shorten(
                query_idx,
                np.rec.fromarrays([ids[point_idx], distances], _NEIGHBOUR_DTYPE),
                len(batch),
            )
            columns = {
                "key": batch["key"],
                "found": pack_rows(self._for_merging(neighbours), lengths),
            }
            if onward:
                columns |= self._onward(batch, neighbours, lengths, probe_radius)
            yield pa.table(columns)

    def merge(self, shard_results: pa.Array) -> pa.Array:
        """Merge the per-shard results, each with at most k candidates, into each query's k nearest neighbours."""
        packed = shard_results.flatten()
        counts = pc.binary_length(packed).to_numpy() // _NEIGHBOUR_DTYPE.itemsize
        query_idx = np.repeat(
            _parent_indices(shard_results.value_lengths().to_numpy()), counts
        )
        neighbours, lengths = self._shorten(
            query_idx, unpack(packed, _NEIGHBOUR_DTYPE), len(shard_results)
        )
        return _to_struct_array(
            ids=to_lists(neighbours["id"], lengths),
            distances=to_lists(neighbours["distance"], lengths),
        )

    def _for_merging(self, neighbours: np.ndarray) -> np.ndarray:
        return neighbours

    def _shorten(
        self, query_idx: np.ndarray, candidates: np.ndarray, n_queries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        top_k_idx = nearest.top_k_indices(
            query_idx, candidates["id"], candidates["distance"], self.k
        )
        return candidates.take(top_k_idx), np.bincount(
            query_idx.take(top_k_idx), minlength=n_queries
        )

    def _onward(
        self,
        batch: pa.RecordBatch,
        neighbours: np.ndarray,
        lengths: np.ndarray,
        probe_radius: np.ndarray,
    ) -> dict:
        bound = np.full(len(batch), np.inf)
        bound[lengths == self.k] = neighbours["distance"][
            np.cumsum(lengths)[lengths == self.k] - 1
        ]
        queries = unpack(batch["vector"]).reshape(len(batch), -1)
        region_lists = []
        for query_idx in np.array_split(
            np.arange(len(batch)), math.ceil(len(self.regions) / POINT_BLOCK_SIZE)
        ):
            sq_distances = squared_distances(self.regions, queries[query_idx])
            region_radius = np.inf
            if self.reach:
                region_radius = np.sqrt(
                    np.partition(sq_distances, self.reach.regions - 1, axis=0)[
                        self.reach.regions - 1
                    ]
                )
                region_radius[np.isinf(bound[query_idx])] = np.inf
            should_probe = _probe_mask(sq_distances, region_radius, bound[query_idx])
            region_lists.append(
                to_lists(
                    np.nonzero(should_probe.T)[1].astype(np.int32),
                    should_probe.sum(axis=0),
                )
            )
        routing_columns = {
            "vector": batch["vector"],
            "home": batch["region"],
            "regions": pa.concat_arrays(region_lists),
        }
        return routing_columns | {"horizon": probe_radius, "bound": bound}


class _VoteSearch(_Search):
    """A search that encodes each neighbour as a 32-bit vote: 31 bits of float32 distance, then the id's parity bit."""

    merged = "share double"

    def merge(self, shard_results: pa.Array) -> pa.Array:
        """Return the fraction of odd ids among each query's k nearest neighbours."""
        blocks = (
            shard_results.slice(start, QUERY_BLOCK_SIZE)
            for start in range(0, len(shard_results), QUERY_BLOCK_SIZE)
        )
        return _to_struct_array(
            share=np.concatenate([self._shares(block) for block in blocks])
        )

    def _for_merging(self, neighbours: np.ndarray) -> np.ndarray:
        return neighbours["distance"].astype(np.float32).view(np.uint32) << 1 | (
            neighbours["id"] & 1
        ).astype(np.uint32)

    def _shares(self, shard_results: pa.Array) -> np.ndarray:
        packed = shard_results.flatten()
        query_idx = np.repeat(
            _parent_indices(shard_results.value_lengths().to_numpy()),
            pc.binary_length(packed).to_numpy() // 4,
        )
        votes = np.sort(query_idx << 32 | unpack(packed, np.uint32))
        offsets = votes.searchsorted(np.arange(len(shard_results) + 1) << 32)
        odd_cumsum = np.append(0, (votes & 1).cumsum())
        starts = offsets[:-1]
        n_votes = np.minimum(np.diff(offsets), self.k)
        if not n_votes.all():
            raise ValueError("a query has no neighbours; its features must be finite")
        last_vote = votes[starts + n_votes - 1]
        tie_start = votes.searchsorted(last_vote & ~1)
        tie_end = votes.searchsorted(last_vote | 1, "right")
        tied_odd_fraction = (odd_cumsum[tie_end] - odd_cumsum[tie_start]) / (
            tie_end - tie_start
        )
        return (
            odd_cumsum[tie_start]
            - odd_cumsum[starts]
            + np.rint((starts + n_votes - tie_start) * tied_odd_fraction)
        ) / n_votes


def _fit_region_centroids(points: DataFrame, n_points: int) -> np.ndarray:
    if n_points <= ROWS_PER_SHARD:
        return np.array([points.select("features").first()[0]])
    n_regions = max(
        math.ceil(
            min(1.5 * n_points / ROWS_PER_SHARD, math.sqrt(n_points / ROWS_PER_CELL))
        ),
        2,
    )
    sample = points.filter(
        pmod(xxhash64("id"), lit(n_points))
        < max(_SAMPLES_PER_CENTROID * n_regions, 1000)
    )
    vectors = sample.select(array_to_vector("features").alias("features"))
    return np.array(
        KMeans(k=n_regions, initMode="random", maxIter=5, seed=0)
        .fit(vectors)
        .clusterCenters()
    )


def _assign_regions(
    df: DataFrame, key_col: str, region_centroids: np.ndarray
) -> DataFrame:
    """Return ``key_col``, the ``features`` packed as ``vector``, and the index of the nearest ``region``."""

    def assign_region(vectors: np.ndarray) -> pa.Array:
        return _to_struct_array(
            vector=pack_rows(vectors),
            region=nearest.nearest_centroid(vectors, region_centroids),
        )

    assignment = map_vectors(
        assign_region, "features", "vector binary, region int"
    ).alias("placed")
    return df.select(key_col, assignment).select(key_col, "placed.*")


def _cluster_shard(shard: pa.Table, k: int) -> pa.Table:
    """Cluster a shard's points and return one row per non-empty cell."""
    vectors = unpack(shard["vector"]).reshape(len(shard), -1)
    ids = shard["id"].to_numpy()
    retained_idx = nearest.drop_excess_duplicates(vectors, ids, k)
    vectors = vectors[retained_idx]
    ids = ids[retained_idx]
    n_cells = max(len(retained_idx) // ROWS_PER_CELL, 1)
    sample = vectors[
        np.random.default_rng(0).permutation(len(ids))[
            : _SAMPLES_PER_CENTROID * n_cells
        ]
    ]
    centroids = nearest.fit_centroids(np.unique(sample, axis=0), n_cells)
    cell_ids, labels, sizes = np.unique(
        nearest.nearest_centroid(vectors, centroids),
        return_inverse=True,
        return_counts=True,
    )
    order = np.argsort(labels)
    return pa.table(
        {name: pa.repeat(shard[name][0], len(cell_ids)) for name in ("region", "part")}
        | {
            "centre": pack_rows(centroids[cell_ids]),
            "ids": pack_rows(ids[order], sizes),
            "vectors": pack_rows(vectors[order], sizes),
        }
    )


def _probe_mask(
    sq_distances: np.ndarray, probe_radius: np.ndarray | float, bound: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the centroids (rows) that each query (column) must probe."""
    radius = np.minimum(probe_radius, np.sqrt(sq_distances.min(axis=0)) + 2 * bound)
    return sq_distances <= np.square(
        radius * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE
    )


def _parent_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
