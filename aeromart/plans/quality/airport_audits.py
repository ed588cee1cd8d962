"""Audits of the airport listings, and of how well flight records match them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lower

from aeromart.functions.labels import normalize_continent_code
from aeromart.functions.numbers import sum_or_zero
from aeromart.functions.text import fill_null, clean_text, clean_code
from aeromart.operators.components import with_connected_component
from aeromart.operators.joins import join_lookup
from aeromart.operators.keyed import RECORD_COUNT, last_per_key, most_frequent, tally
from aeromart.plans.etl import staging
from aeromart.plans.etl.integration import (
    AIRPORT_CODE,
    latest_listings_by_code,
    join_airport_listing,
)
from aeromart.schemas import POSITION
from aeromart.sources.delivery import Delivery
from aeromart.sources.scratch import materialize


def join_fanout(delivery: Delivery) -> DataFrame:
    """Find codes whose flights would fan out if joined to listings and navaids without deduplication.

    The number of extra rows is computed from counts, without running the join itself.
    """
    navaid_counts = (
        staging.staged_navaids(delivery.navaids)
        .groupBy(col("associated_airport").alias("airport_ident"))
        .agg(count("*").alias("navaids"))
    )
    listings = _cleaned_listings(delivery).where(col(AIRPORT_CODE).isNotNull())
    fanout = (
        join_lookup(listings, navaid_counts, "airport_ident", spread_by=POSITION)
        .groupBy(AIRPORT_CODE)
        .agg(
            count("*").alias("listing_rows"),
            F.sum(fill_null("navaids", 1)).alias("copies_per_flight"),
        )
        .where(col("copies_per_flight") > 1)
    )
    surplus_rows = col("flight_rows") * (col("copies_per_flight") - 1)
    return (
        _count_flights_by_code(delivery)
        .join(fanout, AIRPORT_CODE)
        .withColumn("surplus_rows", surplus_rows)
    )


def find_unmatched_codes(delivery: Delivery) -> DataFrame:
    """Find departure codes that have no airport listing.

    An airport is suggested when it is the only match for the code's most frequent airport name.
    """
    listings = _cleaned_listings(delivery)
    raw_counts = tally(delivery.flights, "arrival_airport", "airport_name")
    unmatched = materialize(
        tally(raw_counts, _flight_code(), clean_text("airport_name").alias("name"))
        .groupBy(AIRPORT_CODE)
        .agg(
            F.sum(RECORD_COUNT).alias("flight_rows"),
            count("name").alias("name_count"),
            most_frequent("name").alias("top_name"),
        )
        .join(listings.groupBy(AIRPORT_CODE).count(), AIRPORT_CODE, "left")
        .where(col("count").isNull())
        .drop("count")
    )
    unique_names = (
        listings.groupBy(lower("airport_name_ref").alias("lower_name"))
        .agg(
            F.min("airport_ident").alias("suggested_ident"),
            F.max("airport_ident").alias("last"),
        )
        .where(col("suggested_ident") == col("last"))
    )
    normalized = unmatched.withColumn("lower_name", lower("top_name"))
    suggestions = join_lookup(
        normalized, unique_names, "lower_name", spread_by=AIRPORT_CODE
    )
    return suggestions.select(*unmatched.columns, "suggested_ident")


def audit_arrival_codes(delivery: Delivery) -> DataFrame:
    """Count, per code, how often a flight record's airport matches the listing for that code.

    Matches are evidence that the source's "arrival" column actually holds the departure airport.
    """
    raw_counts = tally(
        delivery.flights, "arrival_airport", "airport_name", "airport_country_code"
    )
    matched = join_airport_listing(
        raw_counts.select("*", _flight_code()),
        latest_listings_by_code(delivery.airports),
    ).withColumns(
        {
            "same_name": lower(clean_text("airport_name")) == lower("listing_name"),
            "same_country": clean_code("airport_country_code")
            == col("listing_country"),
        }
    )
    same_name = col("same_name")
    return (
        matched.where(col("listing_pos").isNotNull())
        .groupBy(AIRPORT_CODE)
        .agg(
            F.sum(RECORD_COUNT).alias("flight_rows"),
            sum_or_zero(RECORD_COUNT, where=same_name).alias("name_agrees"),
            sum_or_zero(RECORD_COUNT, where=~same_name).alias("name_differs"),
            sum_or_zero(RECORD_COUNT, where=same_name.isNull()).alias("name_missing"),
            sum_or_zero(RECORD_COUNT, where=~col("same_country")).alias(
                "country_differs"
            ),
        )
    )


def find_hierarchy_conflicts(delivery: Delivery) -> DataFrame:
    """Find listings with a missing region or country, or conflicting country or continent codes."""
    regions = last_per_key(staging.staged_regions(delivery.regions), "region_code")
    countries = last_per_key(
        staging.staged_countries(delivery.countries), "country_code"
    )
    regions = regions.selectExpr(
        "region_code", "struct(country_code, continent_code) AS region"
    )
    countries = countries.selectExpr(
        "country_code", "struct(continent_code) AS country"
    )
    listings = join_lookup(
        _cleaned_listings(delivery), regions, "region_code", spread_by=POSITION
    )
    listings = join_lookup(listings, countries, "country_code", spread_by=POSITION)

    continents = [
        normalize_continent_code(column)
        for column in (
            "continent_code",
            "region.continent_code",
            "country.continent_code",
        )
    ]
    flags = {
        "region_missing": col("region").isNull(),
        "country_missing": col("country").isNull(),
        "country_conflict": fill_null(
            expr("country_code != region.country_code"), False
        ),
        "continent_conflict": fill_null(
            least(*continents) != greatest(*continents), False
        ),
    }
    flagged = listings.withColumns(flags).select(POSITION, "airport_ident", *flags)
    return flagged.where(" OR ".join(flags))


def find_identity_groups(delivery: Delivery) -> DataFrame:
    """Group airports connected by reused or changed codes, and count each group's flights."""
    ident_codes = (
        _cleaned_listings(delivery).select("airport_ident", AIRPORT_CODE).dropna()
    )
    pairs = materialize(ident_codes.distinct())
    # Linking airports that share a code to one anchor gives the same components as linking all pairs.
    anchors = pairs.groupBy(AIRPORT_CODE).agg(F.min("airport_ident").alias("anchor"))
    pairs_with_anchor = join_lookup(
        pairs, anchors, AIRPORT_CODE, "inner", spread_by="airport_ident"
    )
    edges = pairs_with_anchor.selectExpr("airport_ident AS a", "anchor AS b")

    # Assign each code and its flights to the code's anchor to avoid double counting.
    anchor_counts = anchors.join(
        _count_flights_by_code(delivery), AIRPORT_CODE, "left"
    ).selectExpr("anchor AS airport_ident", "1 AS codes", "flight_rows")
    vertices = (
        anchor_counts.unionByName(
            pairs.select("airport_ident"), allowMissingColumns=True
        )
        .groupBy("airport_ident")
        .agg(
            sum_or_zero("codes").alias("codes"),
            sum_or_zero("flight_rows").alias("flight_rows"),
        )
    )
    members = materialize(with_connected_component(vertices, "airport_ident", edges))
    groups = members.groupBy("component").agg(
        F.min("airport_ident").alias("group_ident"),
        count("*").alias("ident_count"),
        F.sum("codes").alias("code_count"),
        F.sum("flight_rows").alias("group_flight_rows"),
    )
    enriched = join_lookup(
        members, groups, "component", "inner", spread_by="airport_ident"
    )
    return enriched.select("airport_ident", *groups.columns[1:])


def _cleaned_listings(delivery: Delivery) -> DataFrame:
    """Return all cleaned listings, including superseded ones."""
    return staging.staged_airports(delivery.airports).withColumnRenamed(
        "iata_code", AIRPORT_CODE
    )


def _flight_code() -> Column:
    return clean_code("arrival_airport").alias(AIRPORT_CODE)


def _count_flights_by_code(delivery: Delivery) -> DataFrame:
    raw_counts = tally(delivery.flights, "arrival_airport")
    return raw_counts.groupBy(_flight_code()).agg(
        F.sum(RECORD_COUNT).alias("flight_rows")
    )
