"""Consecutive row numbers for tables too large for a global window.

Rows are numbered within each partition, then materialized to keep those local IDs stable.
Adding the row count of all preceding partitions gives the global row number.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    shiftright,
    url_decode,
)

from aeromart.operators.sizing import is_one_small_file
from aeromart.sources.scratch import materialize

_LOCAL_ID = "_local_id"
_FILE_SPLIT = ["_file", "_split_start"]

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add row numbers from ``after + 1`` as column ``name``. ``order_by`` must have no ties.

    The result is backed by materialized files and is cheap to read repeatedly.
    """
    sorted_df = df.orderBy(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(_LOCAL_ID, monotonically_increasing_id())
    )
    partition_id = shiftright(_LOCAL_ID, _ROW_BITS).cast("int")
    row_number = col(_LOCAL_ID).bitwiseAND(2**_ROW_BITS - 1) + (after + 1)
    if not is_one_small_file(indexed_df):
        sizes = dict(indexed_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
        )
        row_number += expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            partition_id
        ]
    return indexed_df.withColumn(name, row_number).drop(_LOCAL_ID)


def with_file_offsets(df: DataFrame) -> DataFrame:
    """Materialize a file scan with source paths and offsets for ``number_in_file_order``."""
    metadata = [col("_metadata.file_path"), col("_metadata.file_block_start")]
    offsets = {
        **dict(zip(_FILE_SPLIT, metadata)),
        _LOCAL_ID: monotonically_increasing_id(),
    }
    return materialize(df.withColumns(offsets))


def known_file_offsets(file: str, number: str) -> list[Column]:
    """Build the ``with_file_offsets`` columns for rows already numbered consecutively per file."""
    metadata = (col(file), lit(0).cast("long"), col(number))
    return [
        column.alias(name) for column, name in zip(metadata, [*_FILE_SPLIT, _LOCAL_ID])
    ]


def number_in_file_order(materialized_df: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 by file path and position within the file, without sorting them."""
    splits = materialized_df.groupBy(*_FILE_SPLIT).agg(
        F.min(_LOCAL_ID).alias("first_id"), count("*").alias("size")
    )
    path = url_decode(replace("_file", lit("+"), lit("%2B")))
    # This global window processes only one row per file split, not the individual records.
    preceding_rows = F.sum("size").over(Window.orderBy(path, "_split_start")) - col(
        "size"
    )
    offsets = splits.select(
        *_FILE_SPLIT, (preceding_rows + 1 - col("first_id")).alias("_shift")
    )
    return (
        materialized_df.join(materialize(offsets), _FILE_SPLIT)
        .withColumn(name, col(_LOCAL_ID) + col("_shift"))
        .drop(*_FILE_SPLIT, _LOCAL_ID, "_shift")
    )
