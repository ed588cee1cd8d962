"""Exact sets of integer keys, stored as bitmaps with one 64-bit word per row.

Surrogate keys are dense and stored roughly in order, so partial aggregation can combine up to 64
keys into one row before the shuffle. Spark's built-in bitmap aggregate uses 4 KB per row, which is
too expensive for sparse keys. One row per word is never worse than one row per key.

Input rows have a ``key`` column and a ``table_name`` column identifying the key's set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from aeromart.operators.sizing import MAX_BROADCAST_ROWS
from aeromart.sources.scratch import checkpoint

WORD_KEY_COLUMNS = ["table_name", "word"]

_WORD_BITS = 64
_WORD_SHIFT = 6


def build_key_bitmaps(
    existing_df: DataFrame, referenced_df: DataFrame | None = None
) -> DataFrame:
    """Build bitmaps of existing (``held``) and referenced (``used``) keys per ``WORD_KEY_COLUMNS``.

    ``rows`` counts the rows from ``existing_df``. Null keys map to bit 0 of a null word index.
    """
    keys_df = existing_df.select("table_name", "key", lit(True).alias("is_held"))
    if referenced_df is not None:
        keys_df = keys_df.union(referenced_df.select("table_name", "key", lit(False)))
    is_existing = col("is_held")
    return keys_df.groupBy("table_name", key_word_index()).agg(
        count_if(is_existing).alias("rows"),
        bit_or(when(is_existing, key_bit_mask()).otherwise(0)).alias("held"),
        bit_or(when(~is_existing, key_bit_mask()).otherwise(0)).alias("used"),
    )


def key_word_index(key: str = "key") -> Column:
    return shiftright(col(key).cast("long"), _WORD_SHIFT).alias("word")


def key_bit_mask(key: str = "key") -> Column:
    return expr(f"shiftleft(1L, int(coalesce(`{key}`, 0) & {_WORD_BITS - 1}))")


def bitmap_difference(bits: str, other: str) -> Column:
    return col(bits).bitwiseAND(bitwise_not(other))


def find_missing_keys(words: DataFrame) -> DataFrame:
    """Return keys that are referenced but do not exist."""
    missing_df = words.select(
        *WORD_KEY_COLUMNS, bitmap_difference("used", "held").alias("bits")
    ).where("bits != 0")
    positions_df = missing_df.withColumn(
        "place", explode(sequence(lit(0), lit(_WORD_BITS - 1)))
    )
    key = shiftleft("word", _WORD_SHIFT) + col("place")
    return positions_df.where(getbit("bits", "place") == 1).select(
        "table_name", key.alias("key")
    )


def find_null_or_duplicate_keys(existing_df: DataFrame, words: DataFrame) -> DataFrame:
    """Return the null or duplicate keys in ``existing_df``, with their ``count``.

    Only words with a null index or more rows than set bits can contain such keys. Usually there are
    none, and ``existing_df`` is not rescanned. If there are few, only their keys are counted.
    """
    has_invalid_keys = (col("rows") > bit_count("held")) | (
        isnull("word") & (col("rows") > 0)
    )
    candidates_df = checkpoint(
        words.where(has_invalid_keys).select(struct(*WORD_KEY_COLUMNS).alias("crowded"))
    )
    if not (count := candidates_df.count()):
        existing_df = existing_df.limit(0)
    elif count <= MAX_BROADCAST_ROWS:
        is_candidate = struct("table_name", key_word_index()) == col("crowded")
        existing_df = existing_df.join(
            broadcast(candidates_df), is_candidate, "left_semi"
        )
    return (
        existing_df.groupBy("table_name", "key")
        .count()
        .where("key IS NULL OR count > 1")
    )
