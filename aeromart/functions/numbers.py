"""Numeric parsing, bucketing and ratios."""

from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

RATE_DECIMALS = 4

# Spark's cast alone would also accept Java literals such as "1d" and "0x1p3".
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_bounded_int(text: Column, min_value: int, max_value: int) -> Column:
    """Parse a decimal and truncate toward zero, returning null if invalid or out of range."""
    truncated = when(
        text.rlike(_DECIMAL_PATTERN), text.try_cast("double").try_cast("int")
    )
    return when(truncated.between(min_value, max_value), truncated)


def bucketize(value: Column, labels: Mapping[int, str]) -> Column:
    """Return the label with the greatest lower bound <= ``value``, or null if there is none."""
    return coalesce(
        *[when(value >= bound, labels[bound]) for bound in sorted(labels, reverse=True)]
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def rounded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a report rate rounded half up to four decimals, or null if ``denominator`` is 0."""
    return F.round(safe_divide(numerator, denominator), RATE_DECIMALS)


def wilson_interval(
    successes: Column, trials: Column, confidence: float
) -> tuple[Column, Column]:
    """Return the two-sided Wilson score interval for a binomial proportion."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    centre = successes + z**2 / 2
    margin = z * sqrt(safe_divide(successes, trials) * (trials - successes) + z**2 / 4)
    return (centre - margin) / (trials + z**2), (centre + margin) / (trials + z**2)


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum the column over rows matching ``where``, returning 0 if there are none."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
