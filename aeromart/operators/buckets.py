"""Shuffle-free joins of co-bucketed tables, with skew handling for hot keys.

Each bucket is read by one task, so a hot key would cause skew. Both tables therefore store hot-key
rows in a separate partition, marked by the ``HOT_FLAG`` column. Those rows are written and read by
many tasks and joined with a broadcast of the few matching lookup rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from aeromart.operators.joins import HotKeys, salt_count_sql
from aeromart.operators.sizing import get_shuffle_partitions

HOT_FLAG = "_hot"

BUCKETED_FORMATS = ("parquet", "orc")


def bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, up to the bucket limit, as buckets replace a shuffle."""
    return min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def partition_into_buckets(
    df: DataFrame, key: str, num_buckets: int, hot_keys: HotKeys, *, spread_by: str
) -> DataFrame:
    """Add ``HOT_FLAG`` and assign one bucket per task, salting hot keys across subsequent tasks."""
    salt_count = expr(salt_count_sql(f"`{key}`", hot_keys)) if hot_keys else lit(1)
    partition_id = pmod(
        F.hash(key) + pmod(xxhash64(spread_by), salt_count), num_buckets
    )
    return df.withColumn(HOT_FLAG, salt_count > 1).repartitionById(
        num_buckets, partition_id.cast("int")
    )


def join_buckets(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join tables bucketed with the same hot keys. ``lookup_df`` must have one row per key.

    There are fewer hot keys than shuffle partitions, which bounds the broadcast size.
    """

    def select_partition(table: DataFrame, condition: Column) -> DataFrame:
        return table.where(condition).drop(HOT_FLAG)

    is_hot = col(HOT_FLAG)
    regular_df = select_partition(df, ~is_hot).join(
        select_partition(lookup_df, ~is_hot), key, how
    )
    hot_df = select_partition(df, is_hot).join(
        broadcast(select_partition(lookup_df, is_hot)), key, how
    )
    return regular_df.union(hot_df)
