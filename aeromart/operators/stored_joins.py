"""Joins and row numbering for large tables, using bucketed Parquet files instead of a shuffle.

A shuffle writes row-oriented data and is repeated for every plan that runs the join. Bucketed files
are written once in a much smaller columnar format, and any number of plans can then join or
group them on the bucket key without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from aeromart.operators.joins import (
    SALT,
    HotKeys,
    replicate_for_salts,
    sample_hot_keys,
    add_salt,
)
from aeromart.operators.numbering import number_rows
from aeromart.operators.sizing import fits_broadcast
from aeromart.sources.scratch import materialize_buckets

BUCKET_BYTES = 384 * 2**20
"""Approximate memory per task when writing buckets or reading a single bucket."""

MAX_UNSHUFFLED_BUCKETS = 256
"""Each task writes one file per bucket. Above this limit, repartition first to avoid small files."""

_MIN_BUCKET_BYTES = 2**24
_RANGES_PER_BUCKET = 16
_RANGE = "_range"

Preparation = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class BucketedRows:
    """Materialized ``rows`` bucketed by ``key`` and ``SALT``, with the ``hot`` keys salted."""

    rows: DataFrame
    key: str
    spread_by: str
    hot: HotKeys
    buckets: int

    def join(self, lookup_df: DataFrame, how: str = "left") -> BucketedRows:
        """Co-bucket and join a lookup table that has one row per key."""
        join_keys = [self.key, SALT]
        lookup_df, _ = _prepare_and_size_buckets(lookup_df, self.key)
        bucketed_df = _write_buckets(
            replicate_for_salts(lookup_df, self.key, self.hot), join_keys, self.buckets
        )
        if (
            bucketed_df.count() * _estimate_type_bytes(bucketed_df.schema)
            <= self.buckets * BUCKET_BYTES / 2
        ):
            # A hash join avoids sorting both sides, but its hash table cannot spill to disk.
            bucketed_df = bucketed_df.hint("shuffle_hash")
        return replace(self, rows=self.rows.join(bucketed_df, join_keys, how))

    def where(self, condition: Column) -> BucketedRows:
        return replace(self, rows=self.rows.where(condition))

    def first_rows(self, *columns: str, fixed: Sequence[str] = ()) -> DataFrame:
        """Return the row with the minimum ``spread_by`` per key, or per salt for a hot key.

        The ``fixed`` columns must be constant within each key.
        """
        grouped = self.rows.groupBy(self.key, SALT, *fixed)
        if not columns:
            return grouped.agg(F.min(self.spread_by).alias(self.spread_by)).drop(SALT)
        first_row = min_by(struct(self.spread_by, *columns), self.spread_by)
        return grouped.agg(first_row.alias("_row")).select(self.key, *fixed, "_row.*")


def store_bucketed(
    source_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    prepare: Preparation = _identity,
    keys: DataFrame | None = None,
) -> BucketedRows:
    """Materialize ``source_df`` as a bucketed table. The source should be cheap to rescan.

    ``prepare`` is an expensive row-level transform, applied once during the write. If it derives
    the key, ``keys`` should provide a cheaper source of key values for hot key detection.
    """
    prepared_df, num_buckets = _prepare_and_size_buckets(source_df, spread_by, prepare)
    hot_keys = {}
    if key != spread_by and num_buckets > 1:
        hot_keys = sample_hot_keys(
            prepared_df if keys is None else keys, [key], spread_by, num_buckets
        )[key]
    bucketed_df = _write_buckets(
        add_salt(prepared_df, key, hot_keys, spread_by), [key, SALT], num_buckets
    )
    return BucketedRows(bucketed_df, key, spread_by, hot_keys, num_buckets)


def join_lookup_bucketed(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
) -> DataFrame:
    """Bucketed variant of ``join_lookup``, for plans that need all columns from both sides."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return (
        store_bucketed(rows, key, spread_by=spread_by)
        .join(lookup_df, how)
        .rows.drop(SALT)
    )


def store_cobucketed(source_dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Materialize tables co-bucketed on their unique ``key``, for use with any join type."""
    prepared_dfs, bucket_counts = zip(
        *[_prepare_and_size_buckets(df, key) for df in source_dfs]
    )
    return [_write_buckets(df, [key], max(bucket_counts)) for df in prepared_dfs]


def number_stored_rows(
    source_df: DataFrame, position: str, name: str, after: int = 0
) -> DataFrame:
    """Variant of ``number_rows`` for one integer sort column and a source that is cheap to rescan.

    Positions are split into similarly sized ranges, and the rows are bucketed by range ID.
    A row's number is its row number within the range plus the row count of all preceding ranges.
    """
    if fits_broadcast(source_df):
        return number_rows(source_df, [position], name, after)
    num_ranges = _RANGES_PER_BUCKET * _prepare_and_size_buckets(source_df, position)[1]
    if num_ranges > _RANGES_PER_BUCKET * MAX_UNSHUFFLED_BUCKETS:
        return number_rows(source_df, [position], name, after)

    percentiles_sql = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    (bounds,) = source_df.selectExpr(
        f"percentile_approx(`{position}`, array({percentiles_sql}))"
    ).first()
    ranged_df, num_buckets = _prepare_and_size_buckets(
        source_df, position, lambda df: _with_range_id(df, position, bounds or [0])
    )
    bucketed_df = _write_buckets(ranged_df, [_RANGE], num_buckets)
    range_counts = dict(bucketed_df.groupBy(_RANGE).count().collect())
    offsets = accumulate(
        (range_counts.get(i, 0) for i in range(num_ranges)), initial=after
    )
    local_row_number = row_number().over(Window.partitionBy(_RANGE).orderBy(position))
    return bucketed_df.withColumn(
        name, _long_array_literal(offsets)[col(_RANGE)] + local_row_number
    ).drop(_RANGE)


def _with_range_id(rows: DataFrame, position: str, bounds: Sequence[int]) -> DataFrame:
    """Add a range ID: the number of ascending bounds below the position, found by binary search."""
    rows = rows.withColumn(_RANGE, lit(0))
    range_id = col(_RANGE)
    for bit in reversed(range(len(bounds).bit_length())):
        exceeds_bound = get(
            _long_array_literal(bounds), range_id + (2**bit - 1)
        ) < col(position)
        rows = rows.withColumn(
            _RANGE, when(exceeds_bound, range_id + 2**bit).otherwise(range_id)
        )
    return rows


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _prepare_and_size_buckets(
    source_df: DataFrame, spread_by: str, prepare: Preparation = _identity
) -> tuple[DataFrame, int]:
    """Return the prepared DataFrame and the number of buckets it needs.

    Each task sorts its rows by bucket, and a split of a highly compressed file is too large to sort
    in memory. In that case several tasks read the split, each filtering to its own hash shard.
    """
    prepared_df = prepare(source_df)
    size_bytes = source_df.count() * _estimate_type_bytes(prepared_df.schema)
    num_shards = (
        round(size_bytes / source_df.rdd.getNumPartitions() / BUCKET_BYTES)
        if size_bytes > BUCKET_BYTES
        else 1
    )
    if num_shards > 1:
        shard_id = pmod(xxhash64(spread_by, lit(num_shards)), num_shards)
        prepared_df = prepare(
            reduce(
                DataFrame.union,
                [source_df.where(shard_id == i) for i in range(num_shards)],
            )
        )
    parallelism = min(
        source_df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BUCKET_BYTES,
    )
    return prepared_df, max(1, parallelism, math.ceil(size_bytes / BUCKET_BYTES))


def _write_buckets(rows: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    if num_buckets > MAX_UNSHUFFLED_BUCKETS:
        rows = rows.repartition(num_buckets, *keys)
    return materialize_buckets(rows, keys, num_buckets)


def _estimate_type_bytes(kind: DataType) -> int:
    """Estimate the in-memory size in bytes of a value of the given data type."""
    if isinstance(kind, StructType):
        return 24 + sum(_estimate_type_bytes(field.dataType) for field in kind)
    return 24 if isinstance(kind, StringType) else 8
