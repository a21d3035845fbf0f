"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, and no step increases the edge count or collects a node's
neighbours into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.operators.joins import fits_broadcast, skew_safe_join
from quarterclose.workspace import materialize


def link_by_shared_key(memberships: DataFrame) -> DataFrame:
    """Build edges from each ``node`` to the smallest node with the same ``key``, avoiding an all-pairs join."""
    min_nodes = memberships.groupBy("key").agg(F.min("node").alias("parent"))
    return (
        skew_safe_join(memberships, min_nodes, ["key"])
        .filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    Each input edge must point from a ``node`` to a smaller ``parent``.
    """
    edges = materialize(edges.distinct())
    is_small = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, is_small), is_small))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_safe_join(edges, grandparents, ["parent"], "left", is_small)
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    new_child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_safe_join(edges, _get_min_parents(edges), ["node"], "inner", is_small)
    return joined.select(
        new_child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("all"), F.count_if(F.col("role") == "node").alias("up")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("all") > 1)).isEmpty()
