import math

import numpy as np
import pytest

from oddsmith.llm import jobs, vector_search
from oddsmith.llm.vantage_tree import VantageTree, chord_distance, leaf_bounds
from oddsmith.llm.vector_search import VectorIndex
from oddsmith.workspace import create_small_df
from tests.support import load


def make_vectors_df(spark, rows, element_type="double"):
    schema = f"vec_id long, embedding array<{element_type}>, region string, length string, score string, rank string"
    return create_small_df(spark, [(*row, "a", "b", "c", None) for row in rows], schema)


def brute_force_search(rows, queries, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query in sorted(queries):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 2] if ids[idx] != query_id
        ][:k]
        results += [
            (query_id, rank + 1, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_point_clouds():
    rng = np.random.default_rng(1)
    return {
        "clusters": rng.normal(size=(3000, 8))
        + 6 * rng.normal(size=(12, 8))[rng.integers(12, size=3000)],
        "uneven lengths": rng.normal(size=(3000, 5))
        * np.exp(rng.normal(size=(3000, 1))),
        "one giant": np.vstack([rng.normal(size=(1500, 6)), np.full((1, 6), 1e30)]),
        "ties and a hot vector": np.vstack(
            [rng.integers(1, 4, size=(2000, 4)), np.full((1000, 4), 3)]
        ),
        "fewer than k": rng.normal(size=(4, 3)),
    }


def test_leaf_gap_is_lower_bound_on_point_distance():
    points = np.random.default_rng(0).normal(size=(1003, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree, order = VantageTree.grow(points, depth=5)
    leaves = np.repeat(np.arange(32), np.diff(leaf_bounds(1003, 32)))
    assert np.array_equal(tree.leaf_of(points[order]), leaves)
    assert (
        tree.gaps(-points)[:, leaves]
        <= chord_distance(-points @ points[order].T) + 1e-9
    ).all()
    assert (
        sum(len(rows) for _, rows, _ in tree.walk(-points, lambda _: 0.1))
        < 0.2 * 32 * 1003
    )


@pytest.mark.parametrize("shard_values", [vector_search.SHARD_VALUES, 1500])
@pytest.mark.parametrize("name", make_point_clouds())
def test_pruning_factor_of_one_matches_brute_force(
    spark, monkeypatch, name, shard_values
):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", shard_values // 10)
    rows = list(
        enumerate(
            np.random.default_rng(2)
            .permutation(make_point_clouds()[name])
            .astype(float)
            .tolist()
        )
    )
    queries = [*rows[::20], (-1, [-value for value in rows[1][1]])]
    index = VectorIndex.build(make_vectors_df(spark, rows), shard_values)
    assert sorted(
        index.search(make_vectors_df(spark, queries), k=10, factor=1).collect()
    ) == brute_force_search(rows, queries, 10)
    assert (
        index.shards.selectExpr("max(length(vectors))").first()[0]
        < 1.3 * 8 * shard_values
    )


@pytest.mark.parametrize("shard_values", [vector_search.SHARD_VALUES, 16_000])
def test_tuned_factor_prunes_and_meets_recall_target(spark, shard_values):
    rows = list(
        enumerate(
            np.random.default_rng(3)
            .normal(size=(12_000, 32))
            .astype(np.float32)
            .tolist()
        )
    )
    index = VectorIndex.build(make_vectors_df(spark, rows, "float"), shard_values)
    queries_df = make_vectors_df(spark, rows[::20], "float")
    expected = brute_force_search(rows, rows[::20], 20)
    factor = index.factor_for_recall(queries_df, 20)
    actual = index.search(queries_df, 20).collect()
    assert factor > 1 and len(actual) == len(expected)
    assert (
        recall(index.search(queries_df, 20, 4 * factor).collect(), expected)
        < 0.9
        < recall(actual, expected)
        < 1
    )


def test_search_skips_invalid_rows_and_deduplicates(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 1.0]),
        (4, [3.0, 0.5]),
    ]
    valid_rows.append((2**63 - 1, [1.0, 2.0]))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e200, 1e200],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows[:2],
            (3, [-1.0]),
            *valid_rows[3:],
            valid_rows[0],
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    VectorIndex.build(df).save(str(tmp_path))
    result = VectorIndex.load(spark, str(tmp_path)).search(df, k=20)
    assert sorted(result.collect()) == brute_force_search(
        valid_rows, [*valid_rows[:3], *valid_rows[4:]], 20
    )


def test_search_without_queries_or_candidates_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0, 2.0])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert VectorIndex.build(vectors_df).search(queries_df, k=3).collect() == []


def test_nearest_embeddings_job_reaches_90_percent_recall(spark, medium_dir):
    rows = [(row["vec_id"], row["embedding"]) for row in load(medium_dir, "embeddings")]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 20 == 0], 20)
    result = jobs.nearest_embeddings(spark, medium_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result.collect(), expected) >= 0.9
    assert (
        sorted(jobs.nearest_embeddings(spark, medium_dir, factor=1).collect())
        == expected
    )
