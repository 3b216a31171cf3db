"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tierlake.llm.joins import salted_lookup
from tierlake.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's smallest node.

    `edges` has the columns `low` and `high`, with `low < high`. In each iteration a node takes its
    smallest neighbour as parent, its edge to that parent is redirected to the grandparent, and its
    other edges are redirected to the parents of their endpoints. The edge count never grows, and
    the graph converges to stars in O(log^2 n) iterations (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). Each iteration is materialized to truncate
    the lineage.
    """
    edges = materialize(edges.select("low", "high").distinct(), "links")
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        relinked_edges = materialize(_relink_to_parents(edges, parents), "links")
        if relinked_edges.filter("changed").isEmpty():
            return parents.toDF("node", "root")
        edges = relinked_edges.filter(col("low") < col("high")).drop("changed")


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    edges_with_parents = salted_lookup(
        edges, parents.toDF("low", "above"), "low", "high"
    ).join(parents, "high")
    is_parent_edge = col("low") == col("parent")
    src = coalesce("above", "low")
    dst = when(is_parent_edge, col("high")).otherwise(col("parent"))
    return edges_with_parents.groupBy(
        least(src, dst).alias("low"), greatest(src, dst).alias("high")
    ).agg(bool_or(~is_parent_edge | col("above").isNotNull()).alias("changed"))
