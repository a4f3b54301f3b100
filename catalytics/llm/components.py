"""Distributed connected components for graphs of any size, even with one giant component.

Each task first contracts the edges in its partition into stars. Components that span partitions
are then merged by alternating large-star and small-star steps (Kiveris et al., 2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.llm.frames import join_lookup, stored

EDGE_SCHEMA = "node long, root long"


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to one edge from each non-root node to its component's min id."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    stars = np.stack([nodes, nodes[parent]])
    return stars[:, stars[0] != stars[1]]


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x N edge array to a record batch with ``EDGE_SCHEMA``."""
    return pa.record_batch(list(edges), ["node", "root"])


def find_component_roots(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component.

    ``edges`` has the same two columns, in either direction. Each iteration is materialised, so
    losing an executor only recomputes part of one iteration.
    """
    edges = stored(edges)
    while True:
        num_partitions = math.ceil(edges.count() / links_per_task) or 1
        partitioned_edges = edges.repartitionByRange(num_partitions, "node", "root")
        edges = stored(partitioned_edges.mapInArrow(_contract_partition, EDGE_SCHEMA))
        if _are_disjoint_stars(edges):
            return edges
        edges = stored(_small_star(stored(_large_star(edges))))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        yield edges_to_batch(contract_to_stars(np.hstack(edges)))


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    node_stats = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return node_stats.filter("points = 1 AND degree > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its target node."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_edges = join_lookup(edges, min_neighbours, ["root"], "node")
    return joined_edges.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other targets to that one."""
    return join_lookup(edges, _find_min_neighbours(edges), ["node"], "root").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
