"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
few iterations are needed even on long chains, and no node's adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from candlewake.operators.joins import skew_join
from candlewake.session import Scratch


def connect(edges: DataFrame) -> DataFrame:
    """Rewrite `child, parent` edges until each parent is its component's minimum node. Requires parent < child."""
    scratch = Scratch(edges.sparkSession)
    edges = scratch.table(edges.select("child", "parent").distinct())
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = Scratch(edges.sparkSession)
        edges = scratch.table(_small_star(_large_star(edges)))
        previous_scratch.free()
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each child to the minimum node in its parent's neighbourhood."""
    min_parents = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = skew_join(edges, min_parents, ["parent"], "left")
    return joined.select(
        "child", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's minimum parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    joined = skew_join(edges, min_parents, ["child"])
    return joined.select(
        new_child.alias("child"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes.where((col("is_child") == 1) & (col("degree") > 1)).isEmpty()
