"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes takes about log n steps. Each step is an aggregation and a
join, so no task has to collect the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokecast.operators.frames import summarize
from spokecast.sources.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for each non-root node; a component's root is its smallest node."""
    oriented_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summarize(edges, ["high"], lowest="min(low)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    rewired = edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    rewired = edges.join(_min_neighbours(edges), "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = summarize(
        endpoints, ["node"], unsettled="bool_or(is_high) AND count(*) > 1"
    )
    return nodes.filter("unsettled").isEmpty()
