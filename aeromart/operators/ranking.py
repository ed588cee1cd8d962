"""Rank rows within groups that may be very large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, xxhash64

from aeromart.operators.joins import join_lookup


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank``.

    Spark applies a window group limit to this pattern, so each task keeps only ``count`` rows per
    group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= count)


def rank_by_count(
    df: DataFrame, group: Sequence[str], count: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``rank`` in its group by descending ``count``; ties share a rank.

    Also adds the group total of each column in ``sums`` as ``group_<column>``. The window only
    processes a group's distinct counts, and counts that sum to n have fewer than sqrt(2n) + 1
    distinct values. ``df`` is read more than once, so it should be materialized.
    """
    group_window = Window.partitionBy(*[f"_tie.{column}" for column in group])
    rank_window = group_window.orderBy(desc(f"_tie.{count}"))
    keyed_df = df.withColumns(
        {"_tie": struct(*group, count), "_row": xxhash64(*df.columns)}
    )
    ties = keyed_df.groupBy("_tie").agg(
        F.count("*").alias("_tied"), *[F.sum(c).alias(c) for c in sums]
    )
    ranks = ties.select(
        "_tie",
        (F.sum("_tied").over(rank_window) - col("_tied") + 1).alias("rank"),
        *[F.sum(column).over(group_window).alias(f"group_{column}") for column in sums],
    )
    return join_lookup(keyed_df, ranks, "_tie", "inner", spread_by="_row").drop(
        "_tie", "_row"
    )
