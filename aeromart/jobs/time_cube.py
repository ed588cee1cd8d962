"""Incrementally update the time cube by merging new deliveries, without rescanning old facts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    raise_error,
    to_date,
    trunc,
    when,
)

from aeromart.functions.text import fill_null
from aeromart.jobs.incremental import DELIVERY_ID, checksum, is_pending
from aeromart.operators.keyed import RECORD_COUNT, tally
from aeromart.plans.cubes.definitions import TIME_CUBE
from aeromart.plans.etl import staging
from aeromart.plans.etl.dimensions import DATES
from aeromart.plans.star import MEASURES, Star
from aeromart.sources.scratch import checkpoint
from aeromart.sources.store import TableStore

_CUBE_PER_DELIVERY = replace(TIME_CUBE, within=(*TIME_CUBE.within, DELIVERY_ID))


def initialise_time_cube(store: TableStore, star: Star) -> None:
    """Build and store the time cube from the existing facts, unless it already exists."""
    with store.change() as transaction:
        if not transaction.has_table(TIME_CUBE.name):
            transaction.replace(TIME_CUBE.name, TIME_CUBE.build(star))


def merge_monthly_deliveries(store: TableStore, flights: DataFrame) -> DataFrame:
    """Merge raw flight records into the stored cube and return the updated cube.

    Records received in the same calendar month form one delivery, so pass complete months only.
    Each delivery is committed in its own transaction, at most once. Late-arriving records are
    still counted in their departure month.
    """
    cells = checkpoint(_CUBE_PER_DELIVERY.from_totals(_aggregate_by_delivery(flights)))
    grand_total = when(col(TIME_CUBE.level_column) == "All Time", col("total_records"))
    deliveries = cells.groupBy(DELIVERY_ID).agg(
        F.sum(grand_total), checksum(cells.columns)
    )
    for delivery_id, record_count, content_checksum in sorted(deliveries.collect()):
        with store.change() as transaction:
            if is_pending(transaction, delivery_id, record_count, content_checksum):
                delivery_cells = cells.where(col(DELIVERY_ID) == delivery_id).drop(
                    DELIVERY_ID
                )
                merged = TIME_CUBE.merge(
                    transaction.read(TIME_CUBE.name), delivery_cells
                )
                transaction.replace(TIME_CUBE.name, merged)
                transaction.mark_applied(delivery_id, record_count, content_checksum)
    return store.read(TIME_CUBE.name)


def _aggregate_by_delivery(flights: DataFrame) -> DataFrame:
    """Compute partial sums for all deliveries. Missing departure dates map to the unknown date."""
    month = date_format("received_at", "yyyy-MM")
    missing_month_error = raise_error(
        "Every record needs received_at to belong to a monthly delivery."
    )
    delivery_id = concat(
        lit(f"{TIME_CUBE.name}/"), coalesce(month, missing_month_error)
    )
    raw_counts = tally(
        flights,
        trunc(to_date("received_at"), "month").alias("received_at"),
        "departure_date",
        "flight_status",
    )
    cleaned = staging.with_measures(
        staging.with_status(staging.with_departure_date(raw_counts))
    )
    return cleaned.withColumns(
        {
            DELIVERY_ID: delivery_id,
            **{
                name: fill_null(name, value)
                for name, value in DATES.unknown_member.items()
            },
            **{
                measure: col(flag) * col(RECORD_COUNT)
                for measure, flag in MEASURES.items()
            },
        }
    )
