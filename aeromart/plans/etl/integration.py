"""Enrich flight records with their airport, region, country and navaid profile.

Listings, regions and profiles are first joined into a directory, a lookup table with one row per
airport code. Flight records are then joined to it in a single join, so they are shuffled at most
once. Every join is a left join on a unique key, so no record is dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from aeromart import vocabulary as V
from aeromart.functions.text import fill_null
from aeromart.operators.barrier import split_generated_code
from aeromart.operators.joins import SALT, HotKeys, join_lookup, sample_hot_keys
from aeromart.operators.keyed import last_per_key
from aeromart.operators.sizing import repartition_small_input
from aeromart.operators.stored_joins import BucketedRows, store_bucketed
from aeromart.plans.etl import staging
from aeromart.plans.etl.navaids import profile_navaids
from aeromart.schemas import PASSENGER, POSITION
from aeromart.sources.delivery import Delivery

AIRPORT_CODE = "departure_airport_code"
REPORTED_AIRPORT = "stated_airport"
AIRPORT_COLUMNS = (
    "airport_ident",
    AIRPORT_CODE,
    "airport_name",
    "airport_type",
    "municipality",
    "scheduled_service",
)
GEOGRAPHY_COLUMNS = (
    "region_code",
    "region_name",
    "country_code",
    "country_name",
    "continent_name",
)
INTEGRATED_COLUMNS = (
    POSITION,
    *[
        f"{entity}_lookup_key"
        for entity in ("passenger", "airport", "flight_status", "date")
    ],
    *PASSENGER.columns[1:],
    *("full_date", "month", "quarter", "year", "flight_status"),
    *AIRPORT_COLUMNS,
    *GEOGRAPHY_COLUMNS,
    *V.EMPTY_NAVAID_PROFILE,
    "pilot_name",
)


def latest_listings_by_code(airports: DataFrame) -> DataFrame:
    """Clean raw listings and keep the latest per airport code. ``listing_pos`` is never null."""
    return last_per_key(staging.staged_airports(airports), "iata_code").selectExpr(
        f"iata_code AS {AIRPORT_CODE}",
        f"{POSITION} AS listing_pos",
        "airport_ident AS listing_ident",
        "airport_name_ref AS listing_name",
        "airport_type AS listing_type",
        "municipality AS listing_municipality",
        "scheduled_service AS listing_service",
        "region_code AS listing_region",
        "country_code AS listing_country",
        "continent_name AS listing_continent",
    )


def with_navaid_profile(directory: DataFrame, navaids: DataFrame) -> DataFrame:
    """Add each listing's profile, built from raw navaids. Listings without navaids get nulls."""
    profiles = profile_navaids(staging.staged_navaids(navaids))
    profiles = profiles.withColumnRenamed("airport_ident", "listing_ident")
    return join_lookup(directory, profiles, "listing_ident", spread_by="listing_pos")


def with_stated_identity(flights: DataFrame) -> DataFrame:
    """Add the reported airport key to cleaned records: the code, or the name if the code is null."""
    fallback_name = when(col(AIRPORT_CODE).isNull(), col("airport_name")).alias("name")
    return flights.withColumn(REPORTED_AIRPORT, struct(AIRPORT_CODE, fallback_name))


def store_by_airport(
    flights: DataFrame, drop_columns: Sequence[str] = ()
) -> BucketedRows:
    """Clean raw flight records, drop ``drop_columns`` and bucket the result by reported airport."""

    def clean(raw_df: DataFrame) -> DataFrame:
        cleaned = staging.clean_flights(repartition_small_input(raw_df, POSITION))
        return with_stated_identity(cleaned).drop(*drop_columns)

    keys = with_stated_identity(staging.with_stated_airport(flights))
    return store_bucketed(
        flights, REPORTED_AIRPORT, spread_by=POSITION, prepare=clean, keys=keys
    )


def join_airport_listing(
    flights: DataFrame, directory: DataFrame, airport_codes: DataFrame | None = None
) -> DataFrame:
    """Left-join flight records to the directory on airport code or reported airport key.

    Pass ``airport_codes`` for hot key sampling if it is cheaper to compute than ``flights``.
    """
    join_key, airport_codes = AIRPORT_CODE, (
        flights if airport_codes is None else airport_codes
    )
    if REPORTED_AIRPORT in directory.columns:
        join_key, flights, airport_codes = REPORTED_AIRPORT, *map(
            with_stated_identity, (flights, airport_codes)
        )

    def find_hot_keys() -> HotKeys:
        return sample_hot_keys(airport_codes, [join_key], POSITION)[join_key]

    joined = join_lookup(
        flights, directory, join_key, spread_by=POSITION, hot_keys=find_hot_keys
    )
    return joined.drop(REPORTED_AIRPORT)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for enriching flight records: the airport directory and the country list.

    Staged names and continents have defaults, so after the join they are null only where the
    lookup found no match. This lets plain ``coalesce`` chains express the fallbacks.

    If the directory was built for one delivery, ``stored_flights`` may hold its bucketed flights.
    """

    directory: DataFrame
    countries: DataFrame
    stored_flights: BucketedRows | None = None

    @classmethod
    def from_delivery(cls, delivery: Delivery, *, with_navaids: bool = True) -> Lookups:
        regions = last_per_key(
            staging.staged_regions(delivery.regions), "region_code"
        ).selectExpr(
            "region_code AS listing_region",
            "region_name AS found_region_name",
            "continent_name AS region_continent",
        )
        directory = join_lookup(
            latest_listings_by_code(delivery.airports),
            regions,
            "listing_region",
            spread_by="listing_pos",
        )
        if with_navaids:
            directory = with_navaid_profile(directory, delivery.navaids)
        countries = last_per_key(
            staging.staged_countries(delivery.countries), "country_code"
        )
        return cls(
            directory,
            countries.selectExpr(
                "country_code",
                "country_name AS found_country_name",
                "continent_name AS country_continent",
            ),
        )

    def match(
        self, flights: DataFrame, airport_codes: DataFrame | None = None
    ) -> DataFrame:
        """Join all lookup columns onto cleaned records, leaving existing columns unchanged.

        The country comes from the listing, falling back to the one reported in the record.
        """
        return self._with_country(
            join_airport_listing(flights, self.directory, airport_codes)
        )

    def match_stored(self) -> DataFrame:
        """Like ``match``, but join ``stored_flights`` to the directory with a bucketed join."""
        joined = self.stored_flights.join(self.directory).rows
        return self._with_country(joined.drop(REPORTED_AIRPORT, SALT))

    def clean_and_match(self, flights: DataFrame) -> DataFrame:
        """Clean raw flight records and apply ``match``."""
        return self.match(
            staging.clean_flights(flights), staging.with_stated_airport(flights)
        )

    def _with_country(self, joined: DataFrame) -> DataFrame:
        country_code = coalesce("listing_country", "airport_country_code")
        with_country_code = joined.withColumn("country_code", country_code)
        return join_lookup(
            with_country_code, self.countries, "country_code", spread_by=POSITION
        )


def airport_attributes() -> dict[str, Column]:
    """Return airport column expressions: the listing's value, else the record's, else unknown."""
    return {
        "airport_matched": col("listing_pos").isNotNull(),
        "airport_lookup_key": coalesce("listing_ident", AIRPORT_CODE, "airport_name"),
        "airport_ident": fill_null("listing_ident", V.UNKNOWN_CODE),
        "airport_name": coalesce("listing_name", "airport_name"),
        "airport_type": fill_null("listing_type", V.UNKNOWN),
        "municipality": fill_null("listing_municipality", V.UNKNOWN),
        "scheduled_service": fill_null("listing_service", V.UNKNOWN_FLAG),
    }


def geography_attributes() -> dict[str, Column]:
    """Return column expressions for a joined record's region, country name and continent.

    The continent comes from the first source that matched, even if its value is ``Unknown``.
    """
    region_found = col("found_region_name").isNotNull()
    return {
        "region_code": when(region_found, col("listing_region")).otherwise(
            V.UNKNOWN_CODE
        ),
        "region_name": fill_null("found_region_name", V.UNKNOWN_REGION),
        "country_name": coalesce("found_country_name", "country_name"),
        "continent_name": coalesce(
            "region_continent",
            "country_continent",
            "listing_continent",
            "airport_continent_name",
        ),
    }


def place_attributes() -> dict[str, Column]:
    """Return all departure location column expressions: airport, geography and navaid profile."""
    profile = {
        name: fill_null(name, default)
        for name, default in V.EMPTY_NAVAID_PROFILE.items()
    }
    return {**airport_attributes(), **geography_attributes(), **profile}


def select_integrated_columns(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Project joined records onto the wide table that feeds dimensions, facts and mining."""
    business_keys = {
        "flight_status_lookup_key": col("flight_status"),
        "date_lookup_key": fill_null(col("full_date").cast("string"), V.UNKNOWN_CODE),
    }
    resolved = joined.withColumns({**place_attributes(), **business_keys})
    return resolved.selectExpr(*INTEGRATED_COLUMNS, *extra_columns)


def match_delivery(delivery: Delivery, lookups: Lookups | None = None) -> DataFrame:
    """Clean a delivery's flight records and join them to its other four sources."""
    if lookups and lookups.stored_flights:
        return lookups.match_stored()
    flights = repartition_small_input(delivery.flights, POSITION)
    return (lookups or Lookups.from_delivery(delivery)).clean_and_match(flights)


def integrate(delivery: Delivery) -> DataFrame:
    """Return one integrated record per flight record in the delivery."""
    return select_integrated_columns(match_delivery(delivery))


def business_keys(
    delivery: Delivery, lookups: Lookups, *extra_columns: str
) -> DataFrame:
    """Return each flight record's position and six business keys, cleaning only what they need."""
    flights = repartition_small_input(delivery.flights, POSITION)
    record_keys = [POSITION, "passenger_lookup_key", "full_date", "flight_status"]
    cleaned = (
        staging.clean_passenger_columns(flights)
        .transform(staging.with_departure_date)
        .transform(staging.with_status)
        .select(*record_keys, *staging.REPORTED_AIRPORT_COLUMNS)
        .transform(split_generated_code)
        .transform(staging.with_stated_airport)
    )
    joined = lookups.match(cleaned, staging.with_stated_airport(flights))
    resolved = joined.withColumns({**airport_attributes(), **geography_attributes()})
    location_keys = ["airport_lookup_key", "region_code", "country_code"]
    return resolved.select(*record_keys, *location_keys, *extra_columns)
