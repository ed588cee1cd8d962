"""Many-to-one joins that handle data skew by salting hot keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.sizing import fits_broadcast, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01

MIN_SAMPLED_ROWS = 10
"""Minimum sampled rows for a hot key. Lower counts may be sampling noise."""

MIN_COUNTED_ROWS = 100
"""Minimum rows for a key to be worth salting, regardless of its share of the data."""

SALTS_PER_PARTITION = 4
"""Salt buckets hash to arbitrary partitions, so each must be a fraction of one to balance load."""

HotKeys = Mapping[int, int]
"""Maps the hash of each hot key to its number of salt buckets."""

SALT = "_salt"
"""Column holding the salt bucket of a row within its key."""

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique on ``key``. Null keys never match.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise it is shuffled,
    and keys with more rows than an average partition are salted in proportion to their size: rows
    are distributed by a hash of ``spread_by``, and the lookup row is replicated for each salt
    value. Adaptive query execution can handle any remaining skew.

    Hot keys only affect partitioning, never the join result. They are detected by sampling
    ``rows``, unless a cheaper ``hot_keys`` callback is provided.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    hot = hot_keys() if hot_keys else sample_hot_keys(rows, [key], spread_by)[key]
    if not hot:
        return rows.join(lookup, key, how)
    salted_df = add_salt(rows, key, hot, spread_by)
    return salted_df.join(replicate_for_salts(lookup, key, hot), [key, SALT], how).drop(
        SALT
    )


def add_salt(rows: DataFrame, key: str, hot: HotKeys, spread_by: str) -> DataFrame:
    """Add a ``SALT`` column that distributes the rows of hot keys by a hash of ``spread_by``."""
    return rows.withColumn(
        SALT, pmod(xxhash64(spread_by), _pieces(key, hot)).cast("int")
    )


def replicate_for_salts(lookup: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Replicate each row once per ``SALT`` value that ``add_salt`` can assign to its key."""
    return lookup.withColumn(SALT, explode(sequence(lit(0), _pieces(key, hot) - 1)))


def join_counted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    count: str,
    spread_by: str,
) -> DataFrame:
    """Run ``join_lookup`` using per-key row counts in a materialized lookup's ``count`` column."""

    def get_hot_keys() -> HotKeys:
        return _find_hot_keys(lookup, [key], col(count), MIN_COUNTED_ROWS)[key]

    return join_lookup(
        rows, lookup, key, how, spread_by=spread_by, hot_keys=get_hot_keys
    )


def salt_count_sql(key: str, hot: HotKeys) -> str:
    """Build SQL that returns the number of salt buckets for the expression ``key``."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    salt_counts = (
        f"map_from_arrays(array({hashes}), array({', '.join(map(str, hot.values()))}))"
    )
    return f"if(xxhash64({key}) IN ({hashes}), {salt_counts}[xxhash64({key})], 1)"


def sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str, width: int | None = None
) -> dict[str, HotKeys]:
    """Detect hot keys for each column in ``keys`` by sampling ``rows`` in a single pass.

    A hot key has over 1 / ``width`` of the rows. ``width`` defaults to the shuffle partition count.
    """
    # Hash-based sampling is a filter, so Spark can push it below the joins that produce ``rows``.
    sample = rows.where(
        F.hash(spread_by).between(0, int(HOT_KEY_SAMPLE_FRACTION * 2**32))
    )
    return _find_hot_keys(sample, keys, lit(1), MIN_SAMPLED_ROWS, width)


def anti_join_keys(
    aggregated_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return rows whose ``key`` is not in ``existing_df``. Both sides must be unique on ``key``.

    Spark would push a plain anti join below the aggregation that produced ``aggregated_df``,
    sending all the detail rows of a hot key to a single task.
    """
    return block_filter_pushdown(aggregated_df, key).join(existing_df, key, "left_anti")


def _pieces(key: str, hot: HotKeys) -> Column:
    return expr(salt_count_sql(f"`{key}`", hot)) if hot else lit(1)


def _find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    weight: Column,
    min_weight: int,
    width: int | None = None,
) -> dict[str, HotKeys]:
    """Find hot keys by hash, so null, long and composite keys need no special handling.

    Fewer than ``width`` keys per column can exceed the average partition size, which bounds the
    number of rows collected to the driver.
    """
    width = width or get_shuffle_partitions(rows.sparkSession)
    # The sentinel at index 0 is the same in every row, so its weight is the grand total.
    hashes = array(lit(0).cast("long"), *[xxhash64(key) for key in keys])
    entries = rows.select(
        posexplode(hashes).alias("place", "hash"), weight.alias("weight")
    )
    weights = entries.groupBy("place", "hash").agg(F.sum("weight").alias("weight"))
    top_entries = weights.orderBy(desc("weight")).take(1 + width * len(keys))

    hot = {key: {} for key in keys}
    for entry in top_entries:
        skew_ratio = entry.weight * width / top_entries[0].weight
        if entry.place > 0 and skew_ratio > 1 and entry.weight >= min_weight:
            hot[keys[entry.place - 1]][entry.hash] = math.ceil(
                SALTS_PER_PARTITION * skew_ratio
            )
    return hot
