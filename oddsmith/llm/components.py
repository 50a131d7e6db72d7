"""Connected components for large graphs, alternating small-star and large-star steps with a union-find per task.

Follows Kiveris et al. (2014), made partition-aware as in Park et al. (2016): each node links to the smallest node
of its component within its partition, and only that node links to the global minimum. This avoids skew even when
one component contains most of the graph.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode, pmod

from oddsmith.workspace import get_parallelism, materialize

LINKS_PER_TASK = 500_000

# A node's partition is its id modulo this prime, then modulo the number of partitions.
_PRIME = 2**31 - 1


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with long columns ``node`` and ``link``. Root nodes are omitted from the output.
    Edge direction, duplicate edges and self-loops are ignored.
    """
    oriented_edges = links.filter("node != link").selectExpr(
        "greatest(node, link) as node", "least(node, link) as link"
    )
    edges = materialize(oriented_edges.distinct())
    parts = max(
        get_parallelism(links.sparkSession), math.ceil(edges.count() / LINKS_PER_TASK)
    )
    while True:
        edges = materialize(
            _shuffle_and_rewire(
                _shuffle_and_rewire(edges, ["node"], parts, _small_star),
                ["node", "link"],
                parts,
                _large_star,
            )
        )
        if not edges.filter("not settled").count():
            return edges.filter("root is not null").select("node", "root")


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, ends = np.unique(np.append(left, right), return_inverse=True)
    ends = ends.reshape(2, len(left))
    parent = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        ends = parent[ends]
        ends = ends[:, ends[0] != ends[1]]
    return nodes, nodes[parent]


def _shuffle_and_rewire(
    edges: DataFrame, ends: list[str], parts: int, rewire: Callable
) -> DataFrame:
    """Shuffle each edge to the partitions of the endpoints named in ``ends``, then apply ``rewire`` per partition."""

    def rewire_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            node, link, part = (
                column.to_numpy() for column in pa.concat_batches(batch_list).columns
            )
            yield rewire(node, link, part[0], parts)

    partition_ids = array_distinct(
        array(*(pmod(pmod(endpoint, _PRIME), parts).cast("int") for endpoint in ends))
    )
    partitioned = edges.select(
        "node", "link", explode(partition_ids).alias("part")
    ).repartitionById(parts, "part")
    return partitioned.mapInArrow(
        rewire_partition, "node long, link long, root long, settled boolean"
    )


def _small_star(
    node: np.ndarray, link: np.ndarray, part: int, parts: int
) -> pa.RecordBatch:
    """Connect the smaller neighbours of this partition's nodes to each other."""
    return _relink(*local_components(node, link), part, parts, settled=False)


def _large_star(
    node: np.ndarray, link: np.ndarray, part: int, parts: int
) -> pa.RecordBatch:
    """Propagate the smallest known node to this partition's nodes and their larger neighbours.

    The algorithm has converged once, in all partitions, every cross-partition edge ends at a local root. Those
    roots are then the global roots.
    """
    nodes, roots = local_components(node, link)
    is_cross_partition = _partition_of(node, parts) != _partition_of(link, parts)
    settled = np.array_equal(
        roots[nodes.searchsorted(link[is_cross_partition])], link[is_cross_partition]
    )
    should_relink = _partition_of(nodes, parts) == part
    should_relink[nodes.searchsorted(node)] = True
    return _relink(nodes[should_relink], roots[should_relink], part, parts, settled)


def _relink(
    nodes: np.ndarray, roots: np.ndarray, part: int, parts: int, settled: bool
) -> pa.RecordBatch:
    """Link nodes to their root via their partition's smallest node. ``root`` is null for nodes outside ``part``."""
    nodes, roots = nodes[nodes != roots], roots[nodes != roots]
    order = np.lexsort((nodes, _partition_of(nodes, parts), roots))
    nodes, roots, partition_ids = (
        nodes[order],
        roots[order],
        _partition_of(nodes[order], parts),
    )
    is_local_min = np.ones(len(nodes), bool)
    is_local_min[1:] = (roots[1:] != roots[:-1]) | (
        partition_ids[1:] != partition_ids[:-1]
    )
    links = np.where(
        is_local_min, roots, nodes[is_local_min][np.cumsum(is_local_min) - 1]
    )
    masked_roots = pa.array(roots, mask=partition_ids != part)
    return pa.record_batch(
        {
            "node": nodes,
            "link": links,
            "root": masked_roots,
            "settled": np.full(len(nodes), settled),
        }
    )


def _partition_of(nodes: np.ndarray, parts: int) -> np.ndarray:
    return nodes % _PRIME % parts
