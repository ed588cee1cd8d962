"""Measure distribution drift between a new delivery and the existing warehouse data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from aeromart.functions.numbers import safe_divide
from aeromart.operators.sizing import broadcast_if_bounded, repartition_small_input
from aeromart.plans.etl import staging
from aeromart.plans.etl.integration import Lookups, place_attributes
from aeromart.plans.star import Star
from aeromart.schemas import POSITION
from aeromart.sources.delivery import Delivery
from aeromart.sources.scratch import checkpoint

COMPARED_ATTRIBUTES = (
    "flight_status",
    "continent_name",
    "country_code",
    "airport_type",
    "scheduled_service",
    "navaid_count_bucket",
    "age_group",
    "gender",
)


def delivery_drift(star: Star, delivery: Delivery) -> DataFrame:
    """Compute ``attribute_drift`` between a star schema's complete facts and a delivery's flights."""
    flights = repartition_small_input(delivery.flights, POSITION)
    matched = Lookups.from_delivery(delivery).match(
        staging.with_stated_airport(flights)
    )
    incoming = staging.with_status(
        staging.clean_passenger_columns(matched)
    ).withColumns(place_attributes())
    return attribute_drift(star.flatten(COMPARED_ATTRIBUTES), incoming)


def attribute_drift(
    existing: DataFrame,
    incoming: DataFrame,
    attributes: Sequence[str] = COMPARED_ATTRIBUTES,
) -> DataFrame:
    """Compare the distribution of each text attribute between two sets of records.

    ``distance`` is the total variation distance: the share of incoming records that would have
    to change value for the distributions to match. It is null if either input is empty. A spike
    in the distance, or in the number of new or missing values, usually indicates a source change.
    """
    tagged_inputs = [
        records.select(lit(is_new).alias("is_new"), *attributes)
        for records, is_new in ((existing, False), (incoming, True))
    ]
    value_counts = checkpoint(
        DataFrame.union(*tagged_inputs)
        .unpivot(["is_new"], list(attributes), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    totals = value_counts.groupBy("attribute").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    )
    share_diff = F.abs(safe_divide("new", "all_new") - safe_divide("old", "all_old"))
    return (
        value_counts.join(broadcast_if_bounded(totals, len(attributes)), "attribute")
        .groupBy("attribute")
        .agg(
            count_if(col("old") == 0).alias("new_values"),
            count_if(col("new") == 0).alias("vanished_values"),
            (F.sum(share_diff) / 2).alias("distance"),
        )
    )
