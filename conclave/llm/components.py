"""Connected components of an edge table, computed with joins and aggregations (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from conclave.runtime.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, root`` for each non-root node of a two-column edge table. A root is its component's smallest node.

    In each iteration, a node picks its smallest neighbor as its parent and shortcuts to its grandparent, and its other
    edges are rewired to the parents of their endpoints. The edge count never grows, and the graph converges to stars
    in O(log^2 n) iterations. Minima are partially aggregated before the shuffle, and both sides of each join are
    materialized so that Spark can split the skewed partitions caused by high-degree nodes.
    """

    def orient_edge(src, dst):
        return greatest(src, dst).alias("node"), least(src, dst).alias("root")

    edges = scratch.table(
        edges.select(*orient_edge(*edges.columns)).filter("node != root").distinct()
    )
    while True:
        parents = scratch.table(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        rewired_cols = orient_edge(
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above", "root"),
        )
        changed = (~is_parent_edge | isnotnull("above")).alias("changed")
        next_edges = scratch.table(
            joined.select(*rewired_cols, changed)
            .groupBy("node", "root")
            .agg(F.max("changed").alias("new"))
        )
        if not next_edges.filter("new").count():
            return edges
        edges = next_edges.filter("node != root").drop("new")
