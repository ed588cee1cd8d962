"""Connected components, labeled by minimum node, optimized for mostly star-shaped graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from aeromart.operators.joins import join_counted, join_lookup
from aeromart.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``edge_list`` has two columns of any orderable type. Edge direction, self-loops and duplicate
    edges are ignored.

    In each iteration, a node picks its minimum neighbor as its parent, relinks its other smaller
    neighbors to that parent, and shortcuts to its grandparent (Liu and Tarjan, SOSA 2019). A star
    is flattened in one iteration, and a chain halves in length with each. Neighbors are aggregated
    rather than collected, and the joins are salted, so component size is not limited.
    """
    pairs = edge_list.toDF("a", "b").where(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("target")
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("target").alias("root"), count("*").alias("edges")
            )
        )
        updates = materialize(
            _relink_to_roots(edges, parents).union(_shortcut_edges(parents)).distinct()
        )
        if updates.isEmpty():
            return parents.select("node", "root")
        shortcut_nodes = updates.where("replaces").select("node")
        unchanged_edges = parents.join(shortcut_nodes, "node", "left_anti").select(
            "node", "root"
        )
        edges = updates.select("node", "target").union(unchanged_edges)


def _relink_to_roots(edges: DataFrame, parents: DataFrame) -> DataFrame:
    multi_edge_nodes = parents.where("edges > 1")
    joined = join_counted(
        edges, multi_edge_nodes, "node", "inner", count="edges", spread_by="target"
    )
    return joined.where("target != root").select(
        col("target").alias("node"),
        col("root").alias("target"),
        lit(False).alias("replaces"),
    )


def _shortcut_edges(parents: DataFrame) -> DataFrame:
    grandparents = parents.select(
        col("node").alias("root"), col("root").alias("target")
    )
    shortcuts = join_lookup(parents, grandparents, "root", "inner", spread_by="node")
    return shortcuts.select("node", "target", lit(True).alias("replaces"))
