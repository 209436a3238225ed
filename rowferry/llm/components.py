"""Distributed connected components, computed iteratively over an edge table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.selection import rename_staged_columns
from rowferry.llm.skew import SkewedKey
from rowferry.sources.scratch import StagedResult, stage


def find_connected_components(pairs_df: DataFrame) -> StagedResult:
    """Map each ``node`` of a two-column edge list to the smallest id in its component, as ``root``.

    The root of a component has no row of its own. ``pairs_df`` is scanned twice.

    Edges are directed from the larger id to the smaller. In each iteration, a node's edge to its smallest
    neighbour is redirected to its grandparent, and its other edges are replaced by edges between the
    parents of both endpoints (Liu and Tarjan, 2019). Path lengths halve with each iteration and the edge
    table never grows. Each iteration is staged in shared scratch storage. The joins handle skew by
    spreading the edges of high-degree nodes across many tasks.
    """
    edges_df = _orient_edges(pairs_df.toDF("near", "far"))
    while True:
        parents = stage(edges_df.groupBy("node").agg(F.min("root").alias("root")))
        with_parent_df = SkewedKey(edges_df, "node").join(
            edges_df, rename_staged_columns(parents, "node", "parent")
        )
        next_edges_df = (
            SkewedKey(edges_df, "root")
            .join(
                with_parent_df, rename_staged_columns(parents, "root", "beyond"), "left"
            )
            .selectExpr(
                "IF(root = parent, node, parent) AS near",
                "coalesce(beyond, root) AS far",
                "root != parent OR beyond IS NOT NULL AS moved",
            )
        )
        staged_edges = stage(next_edges_df, moved="count_if(moved AND near != far)")
        if not staged_edges.metrics["moved"]:
            return parents
        edges_df = _orient_edges(staged_edges.rows)


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("near != far").selectExpr(
        "greatest(near, far) AS node", "least(near, far) AS root"
    )
