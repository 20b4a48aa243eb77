"""Connected components of any graph, by alternating small-star and large-star steps (Kiveris et al., 2014).

A node's minimum neighbour is computed with partial aggregation and its edges use a salted join, so even a node with a
third of all edges does not skew one task. The number of steps is logarithmic in a component's size, regardless of its
diameter.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from chargegrid.operators.scaling import Materialized, lookup_join, materialize


def find_connected_components(edge_list: DataFrame) -> Materialized:
    """Return ``node, root`` for each non-root node in a two-column edge list. The root is the component's smallest node."""
    src, dst = (col(name) for name in edge_list.columns)
    edges = _materialise_edges(
        edge_list.select(
            greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
    )
    for step in cycle((_small_star, _large_star)):
        endpoints = edges.rows.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
        # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
        min_neighbours = materialize(
            node_stats.filter("least IS NOT NULL"),
            unfinished=expr("count_if(degree > 1)"),
        )
        if not min_neighbours.facts["unfinished"]:
            return edges
        edges = _materialise_edges(step(edges.rows, min_neighbours))


def _small_star(edges: DataFrame, least: Materialized) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, least.rows.select("node", "least"), ["node"], "inner", least.size
    )
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _large_star(edges: DataFrame, least: Materialized) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges,
        least.rows.selectExpr("node AS root", "least"),
        ["root"],
        "left",
        least.size,
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _materialise_edges(edges: DataFrame) -> Materialized:
    return materialize(edges.filter("node != root").distinct())
