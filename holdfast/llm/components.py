"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.llm.joins import attach


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edge_list`` has two columns of the same orderable type. The edge count never grows, and a path of n nodes
    converges in about log n steps. Every step is checkpointed, so losing an executor recomputes at most one.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    edges = edge_list.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint, which may be a hot key in a large component."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = attach(edges, root_neighbours, "root", spread_by=F.col("node"), how="left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = attach(edges, _min_neighbours(edges), "node", spread_by=F.col("root"))
    return joined.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has exactly one root, and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, has_root)")
    degrees = endpoints.groupBy("end").agg(
        F.sum("has_root").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("roots") > 0) & (F.col("edges") > 1)).count() == 0
