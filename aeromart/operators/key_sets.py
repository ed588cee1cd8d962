"""Test rows for key membership in a table too large to broadcast, without shuffling the rows.

Keys are encoded as a bitmap (see ``bitmaps``), and only words that differ from a default are
broadcast: non-empty words for sparse keys, or non-full words for dense keys such as surrogate
keys. A contiguous key range therefore needs at most two rows, regardless of its size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    pmod,
    when,
    xxhash64,
)

from aeromart.operators.bitmaps import key_bit_mask, key_word_index
from aeromart.operators.sizing import fits_broadcast
from aeromart.sources.scratch import checkpoint

MAX_LISTED_WORDS = 2_000_000
"""Maximum number of bitmap words to broadcast, at 16 bytes each."""

_WORD, _BITS = "_word", "_bits"
_FULL_WORD = -1
_HASH, _HASH_VALUES = "_hash", 2**26


@dataclass(frozen=True)
class KeySet:
    """An exact integer set. Words not in ``listed`` are all ones within ``span``, else zero."""

    listed: DataFrame
    span: range

    def mark(self, rows: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Flag rows whose ``key`` is in the set, preserving the row count. Nulls never match."""
        word = key_word_index(key)
        default = when(
            (word >= self.span.start) & (word < self.span.stop), _FULL_WORD
        ).otherwise(0)
        is_member = coalesce(_BITS, default).bitwiseAND(key_bit_mask(key)) != 0
        joined_df = rows.join(broadcast(self.listed), word == col(_WORD), "left")
        return joined_df.withColumn(flag_column, is_member).drop(_WORD, _BITS)

    def keep(self, rows: DataFrame, key: str) -> DataFrame:
        """Filter to rows whose ``key`` is in the set, equivalent to a left semi join."""
        return self.mark(rows, key, "_is_held").where("_is_held").drop("_is_held")


def key_set(df: DataFrame, key: str) -> KeySet | None:
    """Build a ``KeySet`` from an integer column, or return None if it is too large to broadcast."""
    grouped = df.where(col(key).isNotNull()).groupBy(key_word_index(key))
    words = checkpoint(grouped.agg(bit_or(key_bit_mask(key))).toDF(_WORD, _BITS))
    is_full = col(_BITS) == _FULL_WORD
    non_empty_count, full_count, first, last = words.agg(
        count("*"), count_if(is_full), F.min(_WORD), F.max(_WORD)
    ).first()
    non_full_count = last - first + 1 - full_count if non_empty_count else 0
    if min(non_empty_count, non_full_count) > MAX_LISTED_WORDS:
        return None
    if non_empty_count <= non_full_count:
        return KeySet(words, range(0))
    dense_words = (
        df.sparkSession.range(first, last + 1).toDF(_WORD).join(words, _WORD, "left")
    )
    return KeySet(
        checkpoint(dense_words.fillna(0).where(~is_full)), range(first, last + 1)
    )


def join_with_bitmap_filter(
    small_df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables, pre-filtering ``large_df`` to reduce the shuffle.

    A bounded-size bitmap of the key hashes in ``small_df`` filters out most non-matching rows.
    The join keys must have the same types in both tables.
    """
    key_hash = pmod(xxhash64(*keys), _HASH_VALUES)
    if not fits_broadcast(large_df) and (
        bitmap := key_set(small_df.select(key_hash.alias(_HASH)), _HASH)
    ):
        large_df = bitmap.keep(large_df.withColumn(_HASH, key_hash), _HASH).drop(_HASH)
    return small_df.join(large_df, list(keys))
