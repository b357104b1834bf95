"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter. Each step is a
min aggregation and a join, so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.operators.relational import skew_join
from manchete.sources.scratch import RollingStage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy(F.col("node").alias("hub")).agg(
        F.min("parent").alias("least")
    )
    joined = skew_join(
        edges.withColumnRenamed("parent", "hub"), min_parents, "hub", "left"
    )
    return joined.select("node", F.coalesce("least", "hub").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        skew_join(edges, min_parents, "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("edges"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_parent"),
        )
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `root`, the smallest id in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    checkpoint = RollingStage("components")
    edges = checkpoint.advance(
        edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
