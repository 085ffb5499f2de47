"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.scratch import materialize, materialize_with_totals

_CANONICAL_EDGE_EXPRS = ("greatest(a, b) AS node", "least(a, b) AS lower")


def connected_components(df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable node.

    The root (smallest) node of each component is omitted. In each iteration, a node selects its
    smallest neighbor as its parent and shortcuts to its grandparent, and all other edges are
    redirected to their endpoints' parents (Liu and Tarjan, "Simple concurrent labeling algorithms
    for connected components"). This halves long paths each iteration without increasing the edge
    count. Both sides of each join are materialized so that adaptive query execution (AQE) can
    split partitions skewed by high-degree nodes.
    """
    edges_df = materialize(
        df.toDF("a", "b").filter("a != b").selectExpr(*_CANONICAL_EDGE_EXPRS)
    )
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("lower").alias("component"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("lower", "above"), "lower", "left"
        )
        redirected_df = joined_df.selectExpr(
            "IF(lower = component, node, component) AS a",
            "nvl(above, lower) AS b",
            "lower != component OR above IS NOT NULL AS moved",
        )
        edges_df, totals = materialize_with_totals(
            redirected_df.filter("a != b").selectExpr(*_CANONICAL_EDGE_EXPRS, "moved"),
            moves="count_if(moved)",
        )
        if not totals["moves"]:
            return parents_df
