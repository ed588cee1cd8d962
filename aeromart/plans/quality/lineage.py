"""Reconcile a star schema with the source records it was built from.

A dimension member takes its attributes from its first record, so values in later records are lost.
This is why cubes, which read the star schema, can disagree with rules mined from the records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from aeromart.operators.stored_joins import join_lookup_bucketed, number_stored_rows
from aeromart.plans.star import Star, owner
from aeromart.schemas import DIMENSIONS, FACT, POSITION

TRACED_ATTRIBUTES = (
    *("full_date", "country_name", "continent_name", "region_name"),
    *("airport_name", "airport_type", "scheduled_service"),
    *("navaid_count_bucket", "navaid_type_group"),
    *("age_group", "gender", "nationality", "flight_status"),
)


def find_value_mismatches(star: Star, records: DataFrame) -> DataFrame:
    """Return one row per fact and attribute whose dimension value differs from the source record.

    ``star`` must be newly built, so that fact n corresponds to the n-th integrated record in
    ``records``. Values are compared with exact, null-safe equality.
    """
    numbered = number_stored_rows(
        records.select(POSITION, *TRACED_ATTRIBUTES), POSITION, FACT.key
    )
    source_records = numbered.select(
        FACT.key, POSITION, struct(*TRACED_ATTRIBUTES).alias("record")
    )
    keys = [FACT.key, *[table.key for table in DIMENSIONS]]
    facts = star.flatten([*keys, *TRACED_ATTRIBUTES], in_buckets=True)

    def build_comparison(attribute: str) -> Column:
        return struct(
            lit(attribute).alias("attribute"),
            col(owner(attribute).key).alias("member_key"),
            col("record")[attribute].cast("string").alias("record_value"),
            col(attribute).cast("string").alias("star_value"),
        )

    comparisons = inline(array(*map(build_comparison, TRACED_ATTRIBUTES)))
    joined = join_lookup_bucketed(
        facts, source_records, FACT.key, "inner", spread_by=FACT.key
    )
    compared = joined.select(FACT.key, POSITION, comparisons)
    return compared.where("record_value IS DISTINCT FROM star_value")
