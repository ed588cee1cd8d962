"""Summary metrics and the row retention check for an ETL run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from aeromart.errors import DataQualityError
from aeromart.functions.numbers import sum_or_zero
from aeromart.operators.keyed import RECORD_COUNT, tally
from aeromart.plans.etl import staging
from aeromart.plans.etl.integration import Lookups
from aeromart.sources.delivery import Delivery

MAX_ROW_LOSS_RATIO = 0.05


def summarise_run(delivery: Delivery, matched: DataFrame | None = None) -> DataFrame:
    """Return one row of raw counts, row retention, lookup hits and misses, and navaid coverage.

    ``matched`` holds the run's flight records after ``Lookups.match``. If omitted, only the
    distinct airport and country code pairs are matched, each weighted by its record count.
    """
    weight = lit(1)
    if matched is None:
        code_pair_counts = tally(
            delivery.flights, "arrival_airport", "airport_country_code"
        )
        matched = Lookups.from_delivery(delivery).match(
            staging.with_stated_airport(code_pair_counts)
        )
        weight = col(RECORD_COUNT)

    has_listing = col("listing_pos").isNotNull()
    has_country = col("found_country_name").isNotNull()
    match_conditions = {
        "airport_iata_matches": has_listing,
        "airport_iata_unmatched": ~has_listing,
        "region_matches": col("found_region_name").isNotNull(),
        "country_matches": has_country,
        "country_fallback_matches": has_country & col("listing_country").isNull(),
        "rows_with_navaid_profile": col("has_navaid").isNotNull(),
    }
    lookup_counts = matched.agg(
        sum_or_zero(weight).alias("rows_after_cleaning"),
        *[
            sum_or_zero(weight, where=condition).alias(name)
            for name, condition in match_conditions.items()
        ],
    )
    navaid_counts = staging.staged_navaids(delivery.navaids).agg(
        count("associated_airport").alias("navaids_with_airport"),
        count_if(col("associated_airport").isNull()).alias("navaids_without_airport"),
        count_distinct("associated_airport").alias("airport_profiles_created"),
    )
    sources = {
        "raw_flight_rows": delivery.flights,
        "raw_airport_rows": delivery.airports,
        "raw_country_rows": delivery.countries,
        "raw_region_rows": delivery.regions,
        "raw_navaid_rows": delivery.navaids,
    }
    source_counts = [
        source.agg(count("*").alias(name)) for name, source in sources.items()
    ]

    dropped = col("raw_flight_rows") - col("rows_after_cleaning")
    return _merge_single_rows([*source_counts, lookup_counts, navaid_counts]).select(
        *sources,
        "rows_after_cleaning",
        dropped.alias("rows_dropped"),
        *match_conditions,
        *navaid_counts.columns,
    )


def check_retention(raw_count: int, retained_count: int, table: str) -> None:
    """Fail if a table at flight grain has gained rows or lost more than ``MAX_ROW_LOSS_RATIO``."""
    if retained_count > raw_count:
        raise DataQualityError(
            f"{table} has {retained_count} rows for {raw_count} flight records."
        )
    if raw_count - retained_count > MAX_ROW_LOSS_RATIO * raw_count:
        raise DataQualityError(
            f"{table} kept {retained_count} of {raw_count} flight records; "
            f"at most {MAX_ROW_LOSS_RATIO:.0%} may be lost."
        )


def _merge_single_rows(single_row_dfs: list[DataFrame]) -> DataFrame:
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), single_row_dfs
    )
    return unioned.selectExpr(*[f"max({name}) AS {name}" for name in unioned.columns])
