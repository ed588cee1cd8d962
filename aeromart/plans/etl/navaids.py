"""Aggregate navaids into one profile per airport, so that joining them cannot duplicate flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, struct, when

from aeromart import vocabulary as V
from aeromart.functions.numbers import bucketize
from aeromart.functions.text import map_values, fill_null
from aeromart.operators.joins import join_lookup
from aeromart.operators.keyed import RECORD_COUNT, most_frequent
from aeromart.schemas import AIRPORT, POSITION

_FAMILY_OF_TYPE = {
    navaid_type: family
    for family, types in V.NAVAID_FAMILIES.items()
    for navaid_type in types
}


def profile_navaids(navaids: DataFrame) -> DataFrame:
    """Aggregate staged navaids by airport: count, type family, most frequent usage and max power.

    Ties are broken by first occurrence. Every aggregate uses constant-size state regardless of the
    number of navaids: the types belong to a single family if and only if the minimum and maximum
    family names are equal.
    """
    family = when(
        col("navaid_type").isNotNull(),
        fill_null(map_values("navaid_type", _FAMILY_OF_TYPE), V.MIXED_NAVAIDS),
    )
    power_rank = array_position(lit(list(V.POWER_LEVELS)), col("power"))
    by_usage = (
        navaids.where(col("associated_airport").isNotNull())
        .groupBy(col("associated_airport").alias("airport_ident"), "usage_type")
        .agg(
            count("*").alias(RECORD_COUNT),
            F.min(POSITION).alias(POSITION),
            F.min(family).alias("first_family"),
            F.max(family).alias("last_family"),
            F.min(struct(-power_rank, POSITION, "power")).alias("strongest"),
        )
    )
    navaid_count = F.sum(RECORD_COUNT)
    min_family = F.min("first_family")
    type_group = when(min_family != F.max("last_family"), V.MIXED_NAVAIDS).otherwise(
        fill_null(min_family, V.NO_NAVAID)
    )
    return by_usage.groupBy("airport_ident").agg(
        lit("Y").alias("has_navaid"),
        navaid_count.cast("int").alias("navaid_count"),
        bucketize(navaid_count, V.NAVAID_COUNT_BUCKETS).alias("navaid_count_bucket"),
        type_group.alias("navaid_type_group"),
        most_frequent("usage_type").alias("dominant_usage_type"),
        F.min("strongest")["power"].alias("max_power"),
    )


def refresh_navaid_profiles(airports: DataFrame, navaids: DataFrame) -> DataFrame:
    """Recompute the airport dimension's navaid profiles from a full snapshot of staged navaids.

    Airports missing from the snapshot are reset to the empty profile. Airports with an unknown
    ident cannot be matched, so they keep their current profile.
    """
    profile = struct(*V.EMPTY_NAVAID_PROFILE).alias("profile")
    profiles = profile_navaids(navaids).select("airport_ident", profile)
    has_unknown_ident = col("airport_ident") == V.UNKNOWN_CODE
    updated_columns = {
        name: when(has_unknown_ident, col(name)).otherwise(
            fill_null(f"profile.{name}", default)
        )
        for name, default in V.EMPTY_NAVAID_PROFILE.items()
    }
    joined = join_lookup(airports, profiles, "airport_ident", spread_by=AIRPORT.key)
    return joined.withColumns(updated_columns).select(*airports.columns)
