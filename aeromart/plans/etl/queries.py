"""Standalone queries that run each ETL step on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aeromart.operators.keyed import last_per_key, tally
from aeromart.operators.sizing import repartition_small_input
from aeromart.plans.etl import dimensions, integration, staging
from aeromart.plans.etl.facts import build_fact_table
from aeromart.plans.etl.integration import Lookups
from aeromart.plans.etl.navaids import profile_navaids
from aeromart.schemas import DATE, POSITION
from aeromart.sources.delivery import Delivery


def parse_departure_dates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse departure dates and add calendar parts. Flag invalid dates, or fail if ``strict``."""
    flights = Delivery.from_folder(spark, data_dir).flights
    parsed = staging.with_departure_date(flights, strict=strict)
    return parsed.select(POSITION, "date_state", *DATE.columns[1:])


def band_passenger_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text ages into range-checked whole years and assign age groups."""
    flights = Delivery.from_folder(spark, data_dir).flights
    return staging.clean_passenger_columns(flights).select(POSITION, "age", "age_group")


def conform_status_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize status and gender labels and add the status flags."""
    flights = Delivery.from_folder(spark, data_dir).flights
    conformed = staging.with_measures(
        staging.with_status(staging.clean_passenger_columns(flights))
    )
    return conformed.select(
        POSITION,
        "flight_status",
        "gender",
        "delayed_flag",
        "cancelled_flag",
        "ontime_flag",
    )


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flight records, cleaned and typed."""
    flights = repartition_small_input(
        Delivery.from_folder(spark, data_dir).flights, POSITION
    )
    return staging.staged_flights(staging.clean_flights(flights))


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned airport listings."""
    return staging.staged_airports(Delivery.from_folder(spark, data_dir).airports)


def stage_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned country list with continent names."""
    return staging.staged_countries(Delivery.from_folder(spark, data_dir).countries)


def stage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned region list with continent names."""
    return staging.staged_regions(Delivery.from_folder(spark, data_dir).regions)


def stage_navaids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned navigation aid records."""
    return staging.staged_navaids(Delivery.from_folder(spark, data_dir).navaids)


def airport_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing and the listing count for each airport code."""
    listings = stage_airports(spark, data_dir).select(
        "iata_code",
        POSITION,
        "airport_ident",
        "airport_name_ref",
        "country_code",
        "region_code",
    )
    return last_per_key(listings, "iata_code", listing_count=count("*"))


def navaid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one navaid profile for each airport that has navigation aids."""
    return profile_navaids(stage_navaids(spark, data_dir))


def resolve_flight_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each flight record's airport by code, falling back to the record's own values."""
    delivery = Delivery.from_folder(spark, data_dir)
    joined = integration.join_airport_listing(
        staging.with_stated_airport(delivery.flights),
        integration.latest_listings_by_code(delivery.airports),
    )
    return joined.withColumns(integration.airport_attributes()).select(
        POSITION, "airport_matched", "airport_lookup_key", *integration.AIRPORT_COLUMNS
    )


def resolve_flight_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each flight record's region, country and continent."""
    delivery = Delivery.from_folder(spark, data_dir)
    return _resolve_geography(delivery.flights, delivery)


def integrate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all five sources into one wide, cleaned row per flight record."""
    return integration.integrate(Delivery.from_folder(spark, data_dir))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct departure dates."""
    date_counts = tally(Delivery.from_folder(spark, data_dir).flights, "departure_date")
    return dimensions.DATES.build(staging.with_departure_date(date_counts))


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from the countries that have flights."""
    delivery = Delivery.from_folder(spark, data_dir)
    group_columns = [
        name for name in staging.REPORTED_AIRPORT_COLUMNS if name != "airport_name"
    ]
    return dimensions.COUNTRIES.build(
        _resolve_geography(tally(delivery.flights, *group_columns), delivery)
    )


def build_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from the listed regions that have flights."""
    delivery = Delivery.from_folder(spark, data_dir)
    code_counts = tally(delivery.flights, "arrival_airport", "airport_country_code")
    return dimensions.REGIONS.build(_resolve_geography(code_counts, delivery))


def build_dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension with geography and navaids, including unlisted airports."""
    delivery = Delivery.from_folder(spark, data_dir)
    reported = staging.with_stated_airport(
        tally(delivery.flights, *staging.REPORTED_AIRPORT_COLUMNS)
    )
    joined = Lookups.from_delivery(delivery).match(reported)
    return dimensions.AIRPORTS.build(joined.withColumns(integration.place_attributes()))


def build_dim_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passenger dimension from each passenger's first record."""
    flights = repartition_small_input(
        Delivery.from_folder(spark, data_dir).flights, POSITION
    )
    return dimensions.PASSENGERS.build(staging.clean_passenger_columns(flights))


def build_dim_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flight status dimension from the distinct status labels."""
    status_counts = tally(
        Delivery.from_folder(spark, data_dir).flights, "flight_status"
    )
    return dimensions.STATUSES.build(staging.with_status(status_counts))


def build_fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with six surrogate keys and four measures per flight record."""
    return build_fact_table(Delivery.from_folder(spark, data_dir))


def _resolve_geography(flights: DataFrame, delivery: Delivery) -> DataFrame:
    lookups = Lookups.from_delivery(delivery, with_navaids=False)
    joined = lookups.match(staging.with_stated_airport(flights))
    resolved = joined.withColumns(integration.geography_attributes())
    return resolved.select(POSITION, *integration.GEOGRAPHY_COLUMNS)
