"""Local and distributed connected components for graphs with 64-bit node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed

_EDGES_PER_NODE = 4


def compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def sparsify_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Reduce a ``left`` by ``right`` adjacency matrix to sparse edges with the same connectivity.

    While the matrix is dense, select each node's first edge and drop pairs that are now connected.
    Each step at least halves the number of components with remaining edges (Boruvka's algorithm).
    """
    spanning_edges = np.empty((2, 0), np.int64)
    while np.count_nonzero(adjacency) > _EDGES_PER_NODE * (len(left) + len(right)):
        rows = np.concatenate([np.arange(len(left)), adjacency.argmax(axis=0)])
        columns = np.concatenate([adjacency.argmax(axis=1), np.arange(len(right))])
        first_edges = np.array([left[rows], right[columns]])[
            :, adjacency[rows, columns]
        ]
        spanning_edges = compute_spanning_edges(
            np.hstack([spanning_edges, first_edges])
        )
        root_by_node = dict(zip(*spanning_edges.tolist()))
        roots = (
            [root_by_node.get(node, node) for node in side.tolist()]
            for side in (left, right)
        )
        adjacency = adjacency & np.not_equal.outer(*roots)
    rows, columns = np.divmod(np.flatnonzero(adjacency), len(right))
    return np.concatenate([spanning_edges, [left[rows], right[columns]]], axis=1)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges (``a``, ``b``).

    Roots themselves are omitted. Each iteration attaches a node to the smallest neighbour of its
    smallest neighbour and moves its other edges up the tree, until only stars remain (Liu and
    Tarjan's connect, shortcut and alter). The edge count never grows, long chains converge in few
    iterations, and adjacency lists are never collected. Every iteration is checkpointed.
    """
    edges = _canonicalize_edges(input_edges.select("a", "b", lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        min_parents = LookupTable(
            edges.groupBy("node").agg(F.min("parent").alias("smallest")), ["node"]
        )
        by_parent = min_parents.join_to(edges).select(
            col("node").alias("child"),
            col("smallest").alias("best_parent"),
            col("parent").alias("node"),
        )
        is_min_parent = col("node") == col("best_parent")
        edges = _canonicalize_edges(
            min_parents.join_to(by_parent).select(
                when(is_min_parent, col("child"))
                .otherwise(col("best_parent"))
                .alias("a"),
                coalesce("smallest", "node").alias("b"),
                (~is_min_parent | col("smallest").isNotNull()).alias("moved"),
            )
        )
    return edges.select("node", col("parent").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, oriented from larger ``node`` to smaller ``parent``."""
    return checkpointed(
        edges.filter(col("a") != col("b"))
        .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .agg(bool_or("moved").alias("moved"))
    )
