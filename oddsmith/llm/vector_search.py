"""Maximum inner product search over embeddings, using one vantage-point tree per shard.

A subtree is pruned once ``factor`` times its gap exceeds the distance to the current k-th best result. A factor of
1 is the plain triangle inequality, which makes the search exact; a larger one trades recall for speed.

A small routing tree, built from a sample, partitions the vectors into regions, and oversized regions are
hash-partitioned into several shards. A query first searches one shard of its home region. The k-th best score
found there prunes the routing tree by the same rule and is passed to the remaining shards as a score threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from oddsmith.functions.vectors import pack_rows
from oddsmith.llm.corpus import to_list_array
from oddsmith.llm.vantage_tree import VantageTree, chord_distance
from oddsmith.llm.vector_shard import SHARD_SCHEMA, Shard, VectorSpace, reach
from oddsmith.operators.picks import top_n_per_key
from oddsmith.operators.tiles import map_tiles
from oddsmith.sources.files import read_json, write_json
from oddsmith.workspace import get_parallelism, materialize

# Approximate cap on the vector components in a task's shard and in its query batch. Larger sizes mean fewer copies
# of both are shuffled, but a small index is still split into several shards for parallelism.
SHARD_VALUES = 2**22
_FEWEST_SHARDS, _FEWEST_ROWS = 8, 1024
_QUERIES_AT_ONCE = 8192

# Cap on the vector components in the sample used to build the routing tree. Every row is still indexed.
SAMPLE_VALUES = 2**22
_SAMPLE_PER_REGION = 32

# By default, the factor is tuned to reach this recall on a sample of this many queries.
TRIAL_QUERIES, RECALL = 256, 0.95
_MAX_FACTOR = 64.0

_FOUND = "query_id long, found array<struct<vec_id: long, score: double>>"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: the routing tree (``regions``), shard counts per region (``parts``) and ``shards``, one per row.

    Input rows need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id or vector is
    null, or the vector is zero or has a null or non-finite component or norm. Shorter vectors are zero-padded.
    Exact duplicates count once. Different vectors with the same id are separate candidates, but as queries they are
    deduplicated to the lexicographically greatest one. Empty inputs produce no results.
    """

    space: VectorSpace
    regions: VantageTree
    parts: np.ndarray
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_shard_values: int = SHARD_VALUES,
        max_sample_values: int = SAMPLE_VALUES,
    ) -> "VectorIndex":
        """Index all valid rows with a single shuffle."""
        valid_df = _filter_valid_vectors(vectors)
        n_rows, width, max_norm = valid_df.agg(
            count("*"), F.max(size("embedding")), F.max("length")
        ).first()
        space = VectorSpace(
            width or 1,
            "f4" if dict(valid_df.dtypes)["embedding"] == "array<float>" else "f8",
            max_norm or 1.0,
        )
        rows_per_shard = min(
            max(max_shard_values // space.width, 1),
            max(n_rows // _FEWEST_SHARDS, _FEWEST_ROWS),
        )

        sample_size = min(
            2 * _SAMPLE_PER_REGION * (n_rows // rows_per_shard + 1) - 1,
            max_sample_values // space.width,
        )
        _, sample = _sample_vectors(valid_df, n_rows, sample_size, space.width)
        regions, _ = VantageTree.grow(
            space.points(sample),
            max(len(sample) // _SAMPLE_PER_REGION, 1).bit_length() - 1,
        )

        @arrow_udf("vector binary, region long")
        def pack_and_assign_region(embeddings: pa.Array) -> pa.Array:
            matrix = _as_matrix(embeddings, space.width)
            fields = [
                pack_rows(matrix.astype(space.dtype)),
                regions.leaf_of(space.points(matrix)),
            ]
            return pa.StructArray.from_arrays(fields, ["vector", "region"])

        def build_shard(key: tuple, group: pa.Table) -> pa.Table:
            shard = Shard.grow(
                space, group["vec_id"].to_numpy(), space.unpack(group["vector"])
            )
            return pa.table(
                {
                    "region": [key[0].as_py()],
                    "part": [key[1].as_py()],
                    **shard.columns(),
                }
            )

        assigned_df = valid_df.select(
            "vec_id", pack_and_assign_region("embedding").alias("placed")
        ).select("vec_id", "placed.*")
        shard_counts = np.ceil(
            _count_by_region(assigned_df, regions) / rows_per_shard
        ).astype(np.int64)
        partitioned_df = assigned_df.withColumn(
            "part", pmod(xxhash64("vec_id", "vector"), _lookup_by_region(shard_counts))
        )
        shards_df = partitioned_df.groupBy("region", "part").applyInArrow(
            build_shard, f"region long, part long, {SHARD_SCHEMA}"
        )
        return cls(space, regions, shard_counts, materialize(shards_df))

    def search(
        self, queries: DataFrame, k: int, factor: float | None = None
    ) -> DataFrame:
        """Return the top ``k`` matches found per query: ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

        Rows with the query's own id are excluded, and ties are broken by the lower id. A query gets all candidates
        if there are fewer than ``k``. ``factor`` defaults to the result of :meth:`factor_for_recall`.
        """
        if k < 1 or factor is not None and not 1 <= factor < math.inf:
            raise ValueError(
                f"k and factor must be finite and at least 1, not {k} and {factor}"
            )
        space = self.space
        regions = self.regions
        queries_df = materialize(_distinct_queries(queries))
        factor = factor or self._tune(queries_df, k, RECALL, TRIAL_QUERIES)

        @arrow_udf("long")
        def find_home_region(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                regions.leaf_of(space.directions(_as_matrix(embeddings, space.width)))
            )

        @arrow_udf("array<long>")
        def find_candidate_regions(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            matrix = _as_matrix(embeddings, space.width)
            max_gaps = reach(min_scores.to_numpy() / space.ceilings(matrix), factor)
            is_candidate = np.zeros((len(matrix), regions.n_leaves), bool)
            for region, rows, _ in regions.walk(
                space.directions(matrix), max_gaps.take
            ):
                is_candidate[rows, region] = True
            return to_list_array(np.nonzero(is_candidate)[1], is_candidate.sum(axis=1))

        # Tied distances can leave a region empty, so route its queries to a neighbouring non-empty region.
        non_empty_regions = (
            np.flatnonzero(self.parts) if self.parts.any() else np.zeros(1, np.int64)
        )
        region_remap = non_empty_regions[
            non_empty_regions[:-1].searchsorted(np.arange(regions.n_leaves))
        ]
        routed_df = queries_df.withColumn(
            "region", find_home_region("embedding")
        ).withColumn("region", _lookup_by_region(region_remap))
        home_probes_df = routed_df.withColumns(
            {"floor": lit(-math.inf), "part": lit(0)}
        )
        home_results_df = materialize(
            self._visit(
                home_probes_df,
                _count_by_region(home_probes_df, regions),
                k,
                factor,
                ["embedding", "region"],
            )
        )

        min_score_expr = f"coalesce(get(found, {k - 1}).score, double('-inf')) as floor"
        thresholds_df = home_results_df.selectExpr(
            "query_id", "embedding", "region as home", min_score_expr
        )
        candidate_regions_df = thresholds_df.withColumn(
            "region", find_candidate_regions("embedding", "floor")
        )
        query_regions_df = candidate_regions_df.withColumn("region", explode("region"))
        remaining_probes_df = (
            query_regions_df.filter(_lookup_by_region(self.parts) > 0)
            .withColumn(
                "part", explode(sequence(lit(0), _lookup_by_region(self.parts) - 1))
            )
            .filter("region <> home or part > 0")
        )
        remaining_results_df = self._visit(
            remaining_probes_df,
            _count_by_region(query_regions_df, regions),
            k,
            factor,
            [],
        )
        matches_df = (
            home_results_df.select("query_id", "found")
            .union(remaining_results_df)
            .select("query_id", inline("found"))
        )
        return top_n_per_key(
            matches_df, ["query_id"], [desc("score"), "vec_id"], k
        ).select("query_id", "rank", "vec_id", "score")

    def factor_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = RECALL,
        sample_size: int = TRIAL_QUERIES,
    ) -> float:
        """Return the largest factor that guarantees ``recall`` on a sample of ``sample_size`` queries.

        Runs one exact search of the sample. A neighbour cannot be missed while the factor times its gap stays
        within the true k-th distance, because a search's own k-th distance is never smaller.
        """
        return self._tune(
            materialize(_distinct_queries(queries)), k, recall, sample_size
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.option("maxRecordsPerFile", 1).parquet(f"{path}/shards")
        arrays = {
            name: values.tolist()
            for name, values in {**vars(self.regions), "parts": self.parts}.items()
        }
        write_json(
            self.shards.sparkSession,
            f"{path}/regions.json",
            {"space": asdict(self.space), **arrays},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/regions.json")
        space = VectorSpace(**metadata["space"])
        regions = VantageTree(
            np.reshape(metadata["vantages"], (-1, space.width + 1)),
            np.array(metadata["radii"]),
        )
        return cls(
            space,
            regions,
            np.array(metadata["parts"]),
            spark.read.parquet(f"{path}/shards"),
        )

    def _tune(
        self, queries_df: DataFrame, k: int, recall: float, sample_size: int
    ) -> float:
        space = self.space
        ids, sample = _sample_vectors(
            queries_df.withColumnRenamed("query_id", "vec_id"),
            queries_df.count(),
            sample_size,
            space.width,
        )
        if not len(ids) or not self.parts.any():
            return 1.0

        def run_exact_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                shard = Shard.of_row(space, row)
                query_idx, vector_idx, score = shard.search(
                    ids, sample, np.full(len(ids), -np.inf), k, factor=1
                )
                region = pa.repeat(row["region"][0], len(query_idx))
                gap = shard.gaps(sample, query_idx, vector_idx)
                yield pa.record_batch(
                    dict(
                        trial=query_idx,
                        vec_id=shard.ids[vector_idx],
                        score=score,
                        region=region,
                        gap=gap,
                    )
                )

        matches_df = self.shards.mapInArrow(
            run_exact_search,
            "trial long, vec_id long, score double, region long, gap double",
        )
        top_k_df = top_n_per_key(
            matches_df, ["trial"], [desc("score"), "vec_id"], k
        ).select("trial", "score", "region", "gap")
        query_idx, score, region, gap = map(np.asarray, top_k_df.toArrow().columns)
        min_scores = np.full(len(ids), np.inf)
        np.minimum.at(min_scores, query_idx, score)
        gaps = np.maximum(
            gap, self.regions.gaps(space.directions(sample))[query_idx, region]
        )
        radii = chord_distance(min_scores / space.ceilings(sample))[query_idx]
        max_factors = np.divide(
            radii,
            gaps,
            out=np.full(len(gaps), _MAX_FACTOR),
            where=gaps * _MAX_FACTOR > radii,
        )
        return (
            max(float(np.quantile(max_factors, 1 - recall, method="lower")), 1.0)
            if len(max_factors)
            else 1.0
        )

    def _visit(
        self,
        probes_df: DataFrame,
        query_counts: np.ndarray,
        k: int,
        factor: float,
        passthrough_cols: list[str],
    ) -> DataFrame:
        """Search the shard for each (query, shard) probe. A shard is replicated once per query batch in its region."""
        space = self.space
        max_batch_size = max(SHARD_VALUES // self.space.width, 1)
        batch_size = np.clip(
            query_counts @ self.parts / get_parallelism(probes_df.sparkSession),
            _FEWEST_ROWS,
            max_batch_size,
        )
        batch_counts = np.ceil(query_counts / batch_size).astype(np.int64)
        tile_counts = batch_counts * self.parts
        first_tile = _lookup_by_region(np.cumsum(tile_counts) - tile_counts) + col(
            "part"
        ) * _lookup_by_region(batch_counts)

        def search_tile(
            query_batch: pa.Table, shard_row: pa.Table
        ) -> Iterator[pa.Table]:
            shard = Shard.of_row(space, shard_row)
            for chunk in query_batch.to_batches(_QUERIES_AT_ONCE):
                ids = chunk["query_id"].to_numpy()
                min_scores = chunk["floor"].to_numpy()
                query_idx, vector_idx, score = shard.search(
                    ids,
                    _as_matrix(chunk["embedding"], space.width),
                    min_scores,
                    k,
                    factor,
                )
                matches = pa.StructArray.from_arrays(
                    [shard.ids[vector_idx], score], ["vec_id", "score"]
                )
                matches_per_query = to_list_array(
                    matches, np.bincount(query_idx, minlength=len(chunk))
                )
                yield pa.table(
                    chunk.select(["query_id", *passthrough_cols])
                ).add_column(1, "found", matches_per_query)

        probed_shards_df = self.shards.filter(_lookup_by_region(batch_counts) > 0)
        return map_tiles(
            probes_df.withColumn(
                "tile",
                first_tile
                + pmod(xxhash64("query_id"), _lookup_by_region(batch_counts)),
            ),
            probed_shards_df.withColumn(
                "tile",
                explode(
                    sequence(
                        first_tile, first_tile + _lookup_by_region(batch_counts) - 1
                    )
                ),
            ),
            int(tile_counts.sum()),
            search_tile,
            ", ".join(
                [
                    _FOUND,
                    *(
                        f"{name} {dict(probes_df.dtypes)[name]}"
                        for name in passthrough_cols
                    ),
                ]
            ),
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid rows with their L2 norm as ``length``. Single precision is preserved, halving the index size."""
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    typed_df = vectors.selectExpr(
        "bigint(vec_id) as vec_id",
        f"cast(embedding as array<{element_type}>) as embedding",
    )
    with_norm_df = typed_df.selectExpr(
        "*",
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) as length",
    )
    return with_norm_df.filter(
        "vec_id is not null and length > 0 and length < double('inf')"
    )


def _distinct_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _sample_vectors(
    rows: DataFrame, n_rows: int, sample_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``sample_size`` ids and vectors, independent of partitioning. Most rows are dropped before the sort."""
    hash_bucket = pmod(xxhash64("vec_id"), max(n_rows, 1))
    sample = (
        rows.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "vec_id", "embedding")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), _as_matrix(
        sample["embedding"].combine_chunks(), width
    )


def _as_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``width``; no indexed vector is wider."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


def _count_by_region(rows: DataFrame, regions: VantageTree) -> np.ndarray:
    """Count the rows in each region. Safe to collect, as the bounded sample limits the number of regions."""
    counts = rows.groupBy("region").count().toArrow()
    return np.bincount(
        counts["region"].to_numpy(), counts["count"].to_numpy(), regions.n_leaves
    )


def _lookup_by_region(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[int(region)]")
