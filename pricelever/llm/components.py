"""Connected components of a graph too large for a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelever.llm.arrays import rebatch_by_key
from pricelever.llm.frames import broadcast_if_small, map_batches
from pricelever.workspace import materialize

EDGE_SCHEMA = "node BIGINT, parent BIGINT"
LINKS_AT_ONCE = 500_000


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a forest with the same connectivity as these edges, linking each node to the smallest in its component."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = index.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", LINKS_AT_ONCE):
        yield build_spanning_forest(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children, with their smallest parent."""
    as_child = edges.selectExpr("node AS parent", "parent AS grandparent")
    as_parent = edges.selectExpr("parent", "bigint(NULL) AS grandparent")
    return (
        as_child.union(as_parent)
        .groupBy("parent")
        .agg(F.min("grandparent").alias("grandparent"), F.count("*").alias("degree"))
        .filter("grandparent IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node, given edges with `EDGE_SCHEMA`.

    The smallest node itself gets no row. Each iteration contracts edges within each task and then applies pointer
    jumping, until every component is a star. Edges are partitioned by child to avoid skew from high-degree nodes.
    A graph with at most `LINKS_AT_ONCE` edges needs only one pass.
    """
    edges = materialize(edges)
    if edges.count() <= LINKS_AT_ONCE:
        return materialize(
            map_batches(edges.coalesce(1), _contract_edges, EDGE_SCHEMA)
        ).toDF("node", "component")
    while True:
        by_child = edges.distinct().repartition("node").sortWithinPartitions("node")
        edges = materialize(map_batches(by_child, _contract_edges, EDGE_SCHEMA))
        unconverged = materialize(_find_unconverged_nodes(edges))
        if not (count := unconverged.count()):
            return edges.withColumnRenamed("parent", "component")
        with_grandparents = edges.join(
            broadcast_if_small(unconverged, count), "parent", "left"
        )
        edges = with_grandparents.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
