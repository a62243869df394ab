"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

An edge is a row of ``node`` and a smaller ``parent``. Each step connects a node's neighbours to the smallest of them,
until every component is a star around its smallest node. A node's neighbours are never collected into a single task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.grouping import with_group_minimum
from shelfrank.workspace import materialize


def spanning_forest_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce a task's edges to one per non-root node, preserving connectivity. Return them as a two-row matrix."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = with_group_minimum(
        _symmetrize_edges(edges), "centre", "neighbour", "smallest"
    )
    return edges_with_min.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, smallest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_minimum(edges, "node", "parent", "smallest")
    return edges_with_min.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbourhoods = _symmetrize_edges(edges).groupBy("centre")
    neighbour_bounds = neighbourhoods.agg(
        F.min("neighbour").alias("low"), F.max("neighbour").alias("high")
    )
    return not neighbour_bounds.filter("low < centre AND low < high").count()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the smallest node id in its connected component.

    Returns:
        ``node`` and ``parent`` for every node except the smallest in each component. Self-loops and nulls are ignored.
    """
    valid_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges
