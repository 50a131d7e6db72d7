import numpy as np
import pyarrow as pa
import pytest

from oddsmith.functions import nearest
from oddsmith.functions.vectors import pack_rows, squared_distances, unpack
from oddsmith.operators import neighbours

POINTS = np.random.default_rng(0).normal(size=(12_000, 6))
QUERIES = POINTS[:100] + 0.1


def test_estimated_bounds_are_tight_and_rarely_too_small():
    bounds = nearest.guessed_bounds(QUERIES, nearest.augment_points(POINTS), 150)
    neighbour_counts = (
        squared_distances(QUERIES, POINTS) <= np.square(bounds)[:, None]
    ).sum(axis=1)
    assert (neighbour_counts >= 150).mean() > 0.9 and neighbour_counts.mean() < 450


@pytest.mark.parametrize("factor", [1e-9, 0.85, 1, np.inf])
def test_neighbours_are_independent_of_estimated_bounds(monkeypatch, factor):
    estimate_bounds = nearest.guessed_bounds
    zeros = np.zeros(len(POINTS), np.int32)
    monkeypatch.setattr(
        nearest, "guessed_bounds", lambda *args: factor * estimate_bounds(*args)
    )
    shard = pa.table(
        {
            "vector": pack_rows(POINTS),
            "id": np.arange(len(POINTS)),
            "region": zeros,
            "part": zeros,
        }
    )
    query_table = pa.table(
        {"key": np.arange(len(QUERIES)), "vector": pack_rows(QUERIES)}
    )
    (result,) = neighbours._Search(POINTS[:1], 150, None).search(
        query_table, neighbours._cluster_shard(shard, 150), onward=False
    )
    expected = np.argsort(squared_distances(QUERIES, POINTS))[:, :150]
    assert np.array_equal(
        unpack(result["found"], neighbours._NEIGHBOUR_DTYPE)["id"], expected.ravel()
    )
