"""Deduplicate and aggregate to one row per key.

These operators use aggregations instead of window functions. Each task partially aggregates its
rows before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from aeromart.operators.barrier import block_filter_pushdown
from aeromart.schemas import POSITION

RECORD_COUNT = "records"


def first_per_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return the earliest row for each non-null key, with ``aggregates`` over all of its rows.

    Intended for large inputs where every column is needed: each row is shuffled as one struct.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in aggregates
    ]
    if value_columns == [POSITION]:
        # A plain min uses hash aggregation, whereas min_by on a struct requires a sort.
        return _aggregate_per_key(df, key, {POSITION: F.min(POSITION), **aggregates})
    row = min_by(struct(*value_columns), POSITION)
    return _aggregate_per_key(df, key, {"_row": row, **aggregates}).select(
        key, "_row.*", *aggregates
    )


def last_per_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return the latest row for each non-null key, with ``aggregates`` over all of its rows.

    Intended for lookup tables: columns are aggregated separately so Spark can prune unused ones.
    Positions are unique, so all values still come from the same row.
    """
    latest = {
        name: expr(f"max_by(`{name}`, {POSITION})")
        for name in df.columns
        if name != key
    }
    return _aggregate_per_key(df, key, {**latest, **aggregates})


def tally(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and return each group's ``records`` count and earliest position.

    Pre-aggregating raw text lets a job clean each distinct value once instead of once per record.
    If the input already has a ``records`` column, those counts are summed.
    """
    record_count = F.sum(RECORD_COUNT) if RECORD_COUNT in df.columns else count("*")
    counts = df.groupBy(*columns).agg(
        record_count.alias(RECORD_COUNT), F.min(POSITION).alias(POSITION)
    )
    return block_filter_pushdown(counts, *counts.columns[: len(columns)])


def most_frequent(column: str) -> Column:
    """Aggregate ``tally`` output to its non-null mode, breaking ties by earliest position."""
    sort_key = struct(-col(RECORD_COUNT), POSITION)
    return min_by(column, when(col(column).isNotNull(), sort_key))


def _aggregate_per_key(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return df.where(col(key).isNotNull()).groupBy(key).agg(*agg_exprs)
