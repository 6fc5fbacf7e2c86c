"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, long chains shrink geometrically, and no neighbourhood is collected into one task.
Each task first computes the components of its local edges, which eliminates most of the passes.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialise

# Maximum Arrow batches a task holds in memory at once: a million edges by default.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted; see :func:`with_root`. Each pass is materialised.
    """
    oriented = (
        edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    # Sorted range partitions co-locate neighbours and make task retries deterministic.
    sorted_edges = oriented.repartitionByRange("root", "node").sortWithinPartitions(
        "root", "node"
    )
    links = materialise(_merge_within_tasks(sorted_edges).distinct())
    while not _is_star_forest(links):
        links = materialise(_small_star(_large_star(links)))
    return links


def with_root(
    df: DataFrame, components: DataFrame, node_column: str, name: str
) -> DataFrame:
    """Add the root of each row's node as column ``name``. An isolated node is its own root."""
    joined = lookup_join(df, components, node_column, "node", "left")
    return with_columns(joined, **{name: f"coalesce(root, {node_column})"}).drop("root")


def _merge_within_tasks(links: DataFrame) -> DataFrame:
    """Replace each bounded chunk of edges with a star forest that has the same components."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_IN_MEMORY):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, node_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
            src, dst = np.split(node_idx, 2)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                lower, upper = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, upper, lower)
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(nodes))
            yield pa.record_batch(
                [nodes[is_leaf], nodes[root[is_leaf]]], schema=chunk[0].schema
            )

    return links.mapInArrow(merge_partition, links.schema)


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return aggregate_by_key(links, ["node"], least="min(root)")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = lookup_join(links, _find_min_neighbours(links), "root", "node", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(links, _find_min_neighbours(links), "node", "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incident edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    nodes = aggregate_by_key(
        endpoints, ["node"], tangled="any(points) AND count(*) > 1"
    )
    return nodes.filter("tangled").isEmpty()
