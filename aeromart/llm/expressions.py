"""Column expression helpers that remain efficient on very long texts."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, which inside the lambda of an array
    function means once per element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)

        def combine_at_offset(x: Column, i: Column) -> Column:
            return when(i < offset, x).otherwise(combine(acc[i - offset], x))

        return transform(acc, combine_at_offset)

    def scan(array: Column) -> Column:
        last_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values, scan)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For pure ASCII input, ``lower`` is equivalent to ``translate`` and much faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
