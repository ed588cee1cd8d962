"""Clean and enrich flight records as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from aeromart.concurrency import run_concurrently
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.plans.etl import staging
from aeromart.plans.etl.integration import Lookups, select_integrated_columns
from aeromart.sources.scratch import materialize
from aeromart.sources.store import Transaction, TableStore
from aeromart.streaming.batches import start_store_stream

INTEGRATED_RECORDS = "integrated_flight_records"
UNREADABLE_DATES = "unreadable_dates"

FOLDERS_PER_MERGE = 32
"""Compaction fan-in: the number of folders in one tier merged into one folder in the next."""


def ingest_flights(
    flights_df: DataFrame,
    lookups: Lookups,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each raw record to ``integrated_flight_records`` exactly once.

    Records with unparseable dates are retained and also copied in raw form to ``unreadable_dates``.
    Lookups are materialized once, when the query starts. Tiered compaction keeps the folder count
    logarithmic in the number of batches.
    """
    lookups = Lookups(materialize(lookups.directory), materialize(lookups.countries))

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def append_records() -> None:
            enriched_df = lookups.clean_and_match(batch_df)
            txn.append(
                INTEGRATED_RECORDS,
                select_integrated_columns(enriched_df, "received_at"),
            )

        def append_unparseable_dates() -> None:
            txn.append(UNREADABLE_DATES, _filter_unparseable_dates(batch_df))

        run_concurrently(
            batch_df.sparkSession, append_records, append_unparseable_dates
        )
        if num_folders := _count_folders_to_compact(
            (txn.applied(INTEGRATED_RECORDS) or 0) + 1
        ):
            for table in (INTEGRATED_RECORDS, UNREADABLE_DATES):
                txn.merge_newest(table, num_folders)

    return start_store_stream(
        flights_df, INTEGRATED_RECORDS, store, append_batch, interval
    )


def _count_folders_to_compact(batch_count: int) -> int:
    """Return how many of the latest folders to compact, or 0 if no tier is full.

    Each tier corresponds to a digit of ``batch_count`` in base ``FOLDERS_PER_MERGE`` and is
    compacted when that digit carries.
    """
    full_tiers = 0
    while batch_count % FOLDERS_PER_MERGE ** (full_tiers + 1) == 0:
        full_tiers += 1
    return full_tiers * (FOLDERS_PER_MERGE - 1) + 1 if full_tiers else 0


def _filter_unparseable_dates(flights_df: DataFrame) -> DataFrame:
    parsed_df = staging.with_departure_date(
        flights_df.withColumn("raw", struct(*flights_df.columns))
    )
    is_unparseable = col("date_state") == staging.INVALID_DATE
    return (
        block_filter_pushdown(parsed_df, "date_state")
        .where(is_unparseable)
        .select("raw.*")
    )
