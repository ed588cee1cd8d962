"""Prefix scan that determines whether each segment of CSV text starts inside quotes.

Two flags describe a segment's state transition: ``open_if_outside`` and ``open_if_inside`` indicate
whether it ends inside quotes when it starts outside or inside them, respectively. A transition
preserves, flips or forces the quote state, and consecutive transitions compose into another one.

The scan runs at two levels. Up to 64 segments are packed into a 64-bit *word* and composed in six
doubling steps (Kogge and Stone, 1973). Words, and the byte ranges they form, are stored as rows
and composed with window functions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    last,
    shiftleft,
    when,
)

from aeromart.operators.bitmaps import key_bit_mask

_IF_OUTSIDE = "open_if_outside"
_IF_INSIDE = "open_if_inside"


def bitmask_agg(flag: Column, index_col: str) -> Column:
    """Aggregate a word's segments into a bitmask, setting the bits where ``flag`` is true."""
    return bit_or(when(flag, key_bit_mask(index_col)).otherwise(0))


def quote_state_aggregates(index_col: str) -> list[Column]:
    """Return the aggregates required by ``scan_bits``. Missing segments preserve the state."""
    forces_state = col(_IF_OUTSIDE) == col(_IF_INSIDE)
    return [
        bitmask_agg(col(_IF_OUTSIDE), index_col).alias("open_bits"),
        bitwise_not(bitmask_agg(forces_state, index_col)).alias("unforced_bits"),
    ]


def scan_bits(words_df: DataFrame) -> DataFrame:
    """Run an inclusive prefix scan within each word and add the word's two transition flags."""
    open_bits = col("open_bits")
    unforced_bits = col("unforced_bits")
    for shift in (1, 2, 4, 8, 16, 32):
        prev_unforced_bits = shiftleft(unforced_bits, shift).bitwiseOR(2**shift - 1)
        words_df = words_df.withColumns(
            {
                "open_bits": open_bits.bitwiseXOR(
                    unforced_bits.bitwiseAND(shiftleft(open_bits, shift))
                ),
                "unforced_bits": unforced_bits.bitwiseAND(prev_unforced_bits),
            }
        )
    # The sign bit holds the word's last segment.
    return words_df.withColumns(
        {
            _IF_OUTSIDE: open_bits < 0,
            _IF_INSIDE: open_bits.bitwiseXOR(unforced_bits) < 0,
        }
    )


def bits_ending_open(initial_state: Column) -> Column:
    """Return a bitmask of segments ending inside quotes, given a scanned word's initial state."""
    return col("open_bits").bitwiseXOR(
        when(initial_state, col("unforced_bits")).otherwise(0)
    )


def bits_beginning_open(initial_state: Column) -> Column:
    return shiftleft(bits_ending_open(initial_state), 1).bitwiseOR(
        initial_state.cast("long")
    )


def scan_rows(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the transitions of all preceding rows in the window into ``flipped`` and ``forced``.

    Only the last segment that forces the state and the parity of the flips after it matter.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    if_outside = col(_IF_OUTSIDE)
    if_inside = col(_IF_INSIDE)
    flipped = count_if(if_outside & ~if_inside).over(preceding_rows) % 2 == 1
    forced_state = when(if_outside == if_inside, if_outside != col("flipped"))
    last_forced_state = last(forced_state, ignorenulls=True).over(preceding_rows)
    return segments_df.withColumn("flipped", flipped).withColumn(
        "forced", last_forced_state
    )


def begins_open(initial_state: Column) -> Column:
    """Return whether a scanned row starts inside quotes, given its window's initial state."""
    return coalesce("forced", initial_state) != col("flipped")


def ends_open(initial_state: Column) -> Column:
    return when(begins_open(initial_state), col(_IF_INSIDE)).otherwise(col(_IF_OUTSIDE))
