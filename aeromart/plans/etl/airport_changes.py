"""Upserts to the existing airport dimension from newer source records (SCD Type 1)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, lower, struct

from aeromart import vocabulary as V
from aeromart.functions.text import fill_null, clean_text, clean_code
from aeromart.operators.joins import join_lookup, anti_join_keys
from aeromart.operators.keyed import last_per_key
from aeromart.operators.numbering import number_rows
from aeromart.plans.etl.dimensions import AIRPORTS, get_max_key
from aeromart.schemas import AIRPORT, POSITION
from aeromart.sources.scratch import materialize

# Attributes of an existing airport that a newer source record may overwrite.
REFRESHED_COLUMNS = (
    "airport_name",
    "airport_type",
    "municipality",
    "scheduled_service",
)


def build_airport_upserts(
    existing_df: DataFrame, raw_airports_df: DataFrame
) -> DataFrame:
    """Build updates and inserts from the latest raw record per ident, tagged with an ``action``.

    Blank source values never overwrite existing values. A new ident is inserted only if it has an
    IATA code, since no flight could reference it otherwise.
    """
    latest_df = materialize(_latest_by_ident(raw_airports_df))
    return _build_updates(existing_df, latest_df).union(
        _build_inserts(existing_df, latest_df)
    )


def _latest_by_ident(raw_airports_df: DataFrame) -> DataFrame:
    """Return the latest cleaned record per ident, omitting staging defaults that would look like real values."""
    cleaned_df = raw_airports_df.select(
        POSITION,
        clean_code("ident").alias("airport_ident"),
        clean_text("name").alias("airport_name"),
        clean_code("iata_code").alias("departure_airport_code"),
        clean_text("type").alias("airport_type"),
        clean_text("municipality").alias("municipality"),
        lower(clean_text("scheduled_service")).alias("scheduled_service"),
        clean_code("iso_region").alias("region_code"),
        clean_code("iso_country").alias("country_code"),
    )
    return last_per_key(
        cleaned_df.where(col("airport_ident") != V.UNKNOWN_CODE), "airport_ident"
    )


def _build_updates(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    lookup_df = latest_df.select(
        "airport_ident", struct(*REFRESHED_COLUMNS).alias("listed")
    )
    update_exprs = {
        name: coalesce(f"listed.{name}", name) for name in REFRESHED_COLUMNS
    }
    return (
        join_lookup(
            existing_df, lookup_df, "airport_ident", "inner", spread_by=AIRPORT.key
        )
        .where(array(*update_exprs.values()) != array(*REFRESHED_COLUMNS))
        .withColumns(update_exprs)
        .select(*AIRPORT.columns, lit("updated").alias("action"))
    )


def _build_inserts(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    with_code_df = latest_df.where(col("departure_airport_code").isNotNull())
    new_df = anti_join_keys(
        with_code_df, existing_df.select("airport_ident").distinct(), "airport_ident"
    )
    defaults = {
        name: fill_null(name, value) if name in new_df.columns else lit(value)
        for name, value in AIRPORTS.unknown_member.items()
    }
    numbered_df = number_rows(
        new_df, [POSITION], AIRPORT.key, after=get_max_key(existing_df, AIRPORT.key)
    )
    inserts_df = numbered_df.withColumns(defaults)
    return inserts_df.select(*AIRPORT.columns, lit("inserted").alias("action"))
