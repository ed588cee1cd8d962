"""Format association rules as plain English."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    translate,
    when,
)

from aeromart.functions.text import map_values
from aeromart.operators.itemsets import sort_in_item_order

# Fixed phrases for specific attribute values. All other values fall back to a template.
PHRASES = {
    "airport_type": {
        "small_airport": "at small airports",
        "medium_airport": "at medium airports",
        "large_airport": "at large airports",
        "heliport": "at heliports",
        "seaplane_base": "at seaplane bases",
    },
    "scheduled_service": {
        "yes": "airports with scheduled service",
        "no": "airports without scheduled service",
    },
    "navaid_count_bucket": {
        "0": "airports with no recorded navaids",
        "1": "airports with 1 recorded navaid",
        "2-3": "airports with 2 to 3 recorded navaids",
        "4+": "airports with 4 or more recorded navaids",
    },
}
TEMPLATES = {
    "quarter": "in %s",
    "continent_name": "in %s",
    "airport_type": "at %s",
    "scheduled_service": "%s",
    "navaid_count_bucket": "%s",
    "age_group": "passengers aged %s",
}


def describe_conditions(attributes: Sequence[str]) -> Column:
    """Format a rule's antecedent as text, such as ``at large airports, in Europe, in Q4``."""
    return concat_ws(", ", *map(_phrase, sort_in_item_order(attributes)))


def describe_rule(attributes: Sequence[str]) -> Column:
    """Format a rule as a sentence, including its confidence and lift."""
    return format_string(
        "Status %s occurs in %.2f%% of the records (%s), %.4f times as often as overall.",
        "rhs",
        col("confidence") * 100,
        describe_conditions(attributes),
        "lift",
    )


def _phrase(attribute: str) -> Column:
    value = (
        translate(attribute, "_", " ")
        if attribute == "airport_type"
        else col(attribute)
    )
    phrase = format_string(TEMPLATES.get(attribute, f"{attribute} = %s"), value)
    if attribute in PHRASES:
        phrase = coalesce(map_values(attribute, PHRASES[attribute]), phrase)
    return when(value.isNotNull(), phrase)
