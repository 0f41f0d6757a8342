"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.skew import Lookup
from pricetide.session import materialized


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    Each iteration picks every node's smallest neighbour as its parent and rewires edges to the parents, halving the
    depth of every tree (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019). The edge count never grows,
    each iteration is materialized to shared storage, and high-degree nodes are only aggregated or looked up.
    """
    edges = _canonicalize_edges(raw_edges)
    while True:
        parents = Lookup.of(edges.groupBy("node").agg(F.min("other").alias("parent")))
        neighbour_parents = parents._replace(rows=parents.rows.toDF("other", "above"))
        edges_with_parents = neighbour_parents.join(
            parents.join(edges, ["node"]), ["other"]
        )
        is_parent_edge = F.col("other") == F.col("parent")
        if (
            edges_with_parents.filter(
                ~is_parent_edge | F.col("above").isNotNull()
            ).count()
            == 0
        ):
            return edges.toDF("node", "root")
        new_source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _canonicalize_edges(
            edges_with_parents.select(
                new_source.alias("node"), F.coalesce("above", "other").alias("other")
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, and drop self-loops and duplicates."""
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return materialized(
        oriented_edges.filter(F.col("node") != F.col("other")).distinct()
    )
