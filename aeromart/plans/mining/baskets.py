"""Encode flights as baskets of ``attribute=value`` items for association rule mining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from aeromart import vocabulary as V
from aeromart.functions.text import fill_null
from aeromart.operators.itemsets import WEIGHT
from aeromart.operators.rules import RuleMiner
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT, COUNTRY, DATE, PASSENGER, STATUS
from aeromart.sources.scratch import checkpoint

TARGET = "flight_status"

# Default settings. Identifiers and names are excluded because they only produce sparse rules.
# The confidence threshold is just above 1/3, the baseline for three equally likely statuses.
STATUS_MINER = RuleMiner(
    attributes=(
        "quarter",
        "continent_name",
        "airport_type",
        "scheduled_service",
        "navaid_count_bucket",
        "age_group",
    ),
    min_support=0.01,
    min_confidence=0.34,
    max_items=3,
    tolerance=0.01,
)
TOP_RULES = 5

# For these attributes, "unknown" means missing data rather than a category, so it produces no item.
SKIP_UNKNOWN = ("continent_name", "airport_type", "scheduled_service", "age_group")

_BASKET_DIMENSIONS = (DATE, COUNTRY, AIRPORT, PASSENGER, STATUS)


def basket_records(star: Star, *columns: str) -> DataFrame:
    """Return the fact rows that qualify as baskets, with their status and the given columns."""
    return star.flatten(
        list(dict.fromkeys([*columns, TARGET])), require=_BASKET_DIMENSIONS
    )


def with_item_values(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Convert attributes to item values: nulls become empty strings, skipped unknowns become null."""

    def to_item_value(attribute: str) -> Column:
        value = fill_null(col(attribute).cast("string"), "")
        if attribute in SKIP_UNKNOWN:
            return when(lower(value) != V.UNKNOWN_FLAG, value)
        return value

    return records.withColumns(
        {attribute: to_item_value(attribute) for attribute in attributes}
    )


def count_patterns(
    records: DataFrame, attributes: Sequence[str], *group_columns: Column | str
) -> DataFrame:
    """Aggregate records into weighted patterns, summing existing weights if present."""
    weight = F.sum(WEIGHT) if WEIGHT in records.columns else count("*")
    grouped = records.groupBy(*group_columns, *attributes, col(TARGET).alias("rhs"))
    return with_item_values(grouped.agg(weight.alias(WEIGHT)), attributes)


def build_star_patterns(
    star: Star, attributes: Sequence[str], *group_columns: str
) -> DataFrame:
    """Build and checkpoint weighted patterns from the fact table, grouped by ``group_columns``."""
    grain = list(dict.fromkeys([*group_columns, *attributes, TARGET]))
    counts = star.partial_sums(grain, [count("*").alias(WEIGHT)], _BASKET_DIMENSIONS)
    return checkpoint(count_patterns(counts, attributes, *group_columns))
