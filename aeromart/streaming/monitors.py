"""Streaming metrics for incoming flight records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from aeromart.functions.numbers import rounded_rate, safe_divide, sum_or_zero
from aeromart.functions.text import clean_code
from aeromart.operators.keyed import RECORD_COUNT, tally
from aeromart.plans.etl import staging
from aeromart.plans.etl.integration import (
    AIRPORT_CODE,
    latest_listings_by_code,
    join_airport_listing,
    with_navaid_profile,
)
from aeromart.schemas import POSITION
from aeromart.sources.scratch import materialize
from aeromart.sources.store import Transaction, TableStore
from aeromart.streaming.batches import merge_with_stored_counts, start_store_stream

MONTHLY_STATUS = "monthly_status"
DAILY_MATCHES = "daily_matches"
LATE_AFTER_DAYS = 7


def count_monthly_status(
    flights_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain status counts, late-record counts and status rates in ``monthly_status``.

    Records are grouped by departure month, which late records update regardless of their age.
    Records without a parseable date are counted under a null month.
    """
    group_keys = ["month_start", "flight_status"]

    def update_counts(txn: Transaction, batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy(*group_keys).agg(
            count("*").alias("status_count"), count_if("is_late").alias("late_count")
        )
        monthly_df = merge_with_stored_counts(
            counts_df, txn, MONTHLY_STATUS, group_keys
        )
        status_rate = rounded_rate(
            "status_count",
            F.sum("status_count").over(Window.partitionBy("month_start")),
        )
        txn.replace(MONTHLY_STATUS, monthly_df.withColumn("status_rate", status_rate))

    statuses_df = staging.with_status(staging.with_departure_date(flights_df)).select(
        trunc("full_date", "month").alias("month_start"),
        "flight_status",
        (datediff(to_date("received_at"), "full_date") > LATE_AFTER_DAYS).alias(
            "is_late"
        ),
    )
    return start_store_stream(
        statuses_df, MONTHLY_STATUS, store, update_counts, interval
    )


def monitor_matches(
    flights_df: DataFrame,
    airports_df: DataFrame,
    navaids_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain airport and navaid match counts per day received in ``daily_matches``.

    Each batch is pre-aggregated by day and airport code before joining the airport lookup.
    """
    lookup_df = with_navaid_profile(latest_listings_by_code(airports_df), navaids_df)
    lookup_df = materialize(lookup_df.select(AIRPORT_CODE, "listing_pos", "has_navaid"))

    def update_counts(txn: Transaction, batch_df: DataFrame) -> None:
        raw_code_counts_df = tally(batch_df, "received_day", "arrival_airport")
        code_counts_df = raw_code_counts_df.withColumn(
            AIRPORT_CODE, clean_code("arrival_airport")
        )
        joined_df = join_airport_listing(code_counts_df, lookup_df)
        counts_df = joined_df.groupBy("received_day").agg(
            F.sum(RECORD_COUNT).alias(RECORD_COUNT),
            sum_or_zero(RECORD_COUNT, where=col("listing_pos").isNotNull()).alias(
                "airport_matches"
            ),
            sum_or_zero(RECORD_COUNT, where=col("has_navaid").isNotNull()).alias(
                "navaid_matches"
            ),
        )
        daily_df = merge_with_stored_counts(
            counts_df, txn, DAILY_MATCHES, ["received_day"]
        )
        unmatched_count = col(RECORD_COUNT) - col("airport_matches")
        txn.replace(
            DAILY_MATCHES,
            daily_df.withColumn(
                "unmatched_rate", safe_divide(unmatched_count, RECORD_COUNT)
            ),
        )

    received_day = to_date("received_at").alias("received_day")
    projected_df = flights_df.select(POSITION, received_day, "arrival_airport")
    return start_store_stream(
        projected_df, DAILY_MATCHES, store, update_counts, interval
    )
