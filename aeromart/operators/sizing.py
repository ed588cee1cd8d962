"""Input size estimates for broadcast and repartitioning decisions."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id

MAX_BROADCAST_ROWS = 50_000

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
_SPREAD_BYTES_PER_TASK = 2**19
_SPREAD_MAX_BYTES = 2**29
_UNSPLIT_FILE_BYTES = 2**23


def source_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of ``df``; very large if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate allows for unread columns, but it multiplies the sizes of joined tables. So
    it also suffices that the sources are small, which bounds any plan that only cleans, reduces
    and looks up its inputs.
    """
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return threshold >= 0 and (
        source_bytes(df) <= threshold
        or _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def broadcast_if_bounded(
    df: DataFrame, max_rows: float, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow DataFrame if its known upper bound ``max_rows`` is within ``limit``."""
    return broadcast(df) if max_rows <= limit else df


def is_one_small_file(df: DataFrame) -> bool:
    return source_bytes(df) <= _UNSPLIT_FILE_BYTES and len(df.inputFiles()) == 1


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting, such as ``128m``, into bytes."""
    setting = spark.conf.get(name).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small file scan to increase parallelism before expensive per-row work.

    Each Parquet row group is read by one task, so a small table may leave most cores idle. Large
    tables and inputs that already reach half the target parallelism are returned unchanged.
    """
    size_bytes = source_bytes(df)
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _SPREAD_BYTES_PER_TASK,
    )
    if size_bytes > _SPREAD_MAX_BYTES or target_partitions <= 2:
        return df
    non_empty_partitions = (
        1
        if is_one_small_file(df)
        else df.select(spark_partition_id()).distinct().count()
    )
    return (
        df
        if 2 * non_empty_partitions >= target_partitions
        else df.repartition(target_partitions, unique_column)
    )


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
