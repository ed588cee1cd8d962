"""Compare two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from aeromart.operators.sizing import fits_broadcast
from aeromart.operators.stored_joins import store_cobucketed


def count_changes(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row with both snapshots' row counts and the removed, added and changed counts.

    Rows are matched on ``key_columns``, which must form a unique key. All comparisons are null-safe.
    """
    value_columns = [column for column in before.columns if column not in key_columns]
    is_small = fits_broadcast(before) and fits_broadcast(after)
    snapshots = [
        df.select(struct(*key_columns).alias("_key"), *value_columns)
        for df in (before, after)
    ]
    before, after = snapshots if is_small else store_cobucketed(snapshots, "_key")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select("_key", struct(*value_columns).alias(name))

    old, new = col("old"), col("new")
    return (
        pack_values(before, "old")
        .join(pack_values(after, "new"), "_key", "full")
        .agg(
            count(old).alias("rows_before"),
            count(new).alias("rows_after"),
            count_if(new.isNull()).alias("rows_removed"),
            count_if(old.isNull()).alias("rows_added"),
            count_if(old != new).alias("rows_changed"),
        )
    )
