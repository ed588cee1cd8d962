"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aeromart.operators.joins import join_lookup
from aeromart.sources.scratch import materialize


def with_connected_component(
    rows: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column with the representative node of each row's connected component.

    ``edges`` has columns ``a`` and ``b``. Direction, self-loops and duplicate edges are ignored.

    Each iteration maps every node to the node with the smallest hash among itself and its
    neighbours, then drops the resulting self-loops. This is expected to remove a constant fraction
    of the nodes, so even a long chain converges in a logarithmic number of iterations. Neighbours
    are aggregated rather than collected, so high-degree nodes are also safe.
    """
    mappings = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges))
        if edges.isEmpty():
            break
        mappings.append(materialize(_choose_representatives(edges, seed=iteration)))
        edges = _moved(
            _moved(edges, "a", mappings[-1], spread_by="b"),
            "b",
            mappings[-1],
            spread_by="a",
        )

    rows = rows.withColumn("component", col(node_column))
    if not mappings:
        return rows
    # Later iterations have fewer nodes, so composing the mappings in reverse keeps the joins small.
    components_df = mappings.pop()
    while mappings:
        components_df = _moved(
            mappings.pop(), "representative", components_df, spread_by="node"
        )
    return _moved(rows, "component", components_df, spread_by=node_column)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(
        F.min("offer")["node"].alias("representative")
    )


def _moved(
    rows: DataFrame, column: str, mapping_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("representative").alias("_moved")
    )
    joined_df = join_lookup(rows, lookup_df, column, spread_by=spread_by)
    return joined_df.withColumn(column, coalesce("_moved", column)).drop("_moved")
