"""Incrementally load deliveries into an existing warehouse, preserving all existing keys.

The warehouse is backed by a ``TableStore``, so each job updates its tables atomically.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, isnull, lit, to_date, xxhash64

from aeromart.concurrency import map_concurrently
from aeromart.errors import DataQualityError
from aeromart.functions.text import fill_null
from aeromart.operators.sizing import repartition_small_input
from aeromart.plans.etl.airport_changes import build_airport_upserts
from aeromart.plans.etl.dimensions import PASSENGERS, get_max_key
from aeromart.plans.etl.facts import (
    TRACEABLE_FACT_COLUMNS,
    StarRows,
    build_keyed_lookups,
    star_rows,
)
from aeromart.plans.etl.staging import clean_passenger_columns
from aeromart.plans.quality.star_audits import check_foreign_keys
from aeromart.plans.star import Star
from aeromart.schemas import (
    AIRPORT,
    FACT,
    PASSENGER,
    POSITION,
    RAW_TABLES,
    STAR_TABLES,
    Table,
)
from aeromart.sources.delivery import Delivery
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import materialize, scratch_scope
from aeromart.sources.store import Snapshot, TableStore

DELIVERY_ID = "delivery_id"
BATCH = "batch"
UNDATED_BATCH = "undated"
MEMBER_KEY_COLUMNS = ["dimension", "member_key"]

DELIVERED_RECORDS = "delivered_records"
"""Table of the integrated record for each appended fact, keyed by ``delivery_id`` and source position."""

ADDED_MEMBERS = "added_members"
"""Table of the ``MEMBER_KEY_COLUMNS`` of dimension members inserted from delivery records."""


def initialise_store(
    store: TableStore, star: Star, tables: Iterable[Table] = STAR_TABLES
) -> None:
    """Copy star schema tables into the store, skipping any that already exist."""
    with store.change() as txn:
        missing_tables = [table for table in tables if not txn.has_table(table.name)]
        map_concurrently(
            store.spark,
            lambda table: txn.replace(table.name, star.table(table)),
            missing_tables,
        )


def read_stored_star(snapshot: Snapshot) -> Star:
    """Read the star schema from a store snapshot, for use in cubes, reports and audits."""
    return Star(lambda table: snapshot.read(table.name).select(*table.columns))


def checksum(columns: Iterable[str]) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *[expr for name in columns for expr in (col(name), isnull(name))]
    )
    return xxhash64(F.sum(row_hash.cast("decimal(28, 0)")))


def is_pending(
    snapshot: Snapshot, delivery_id: str, records: int, content: int
) -> bool:
    """Return whether a delivery with row count ``records`` and checksum ``content`` is not yet applied.

    Raises:
        DataQualityError: If the delivery was already applied with different records. Skipping it
            would lose data, and reapplying it would create duplicates.
    """
    applied_count = snapshot.applied(delivery_id)
    if applied_count not in (None, records):
        raise DataQualityError(
            f"Delivery {delivery_id} was applied with {applied_count} records and now has {records}."
        )
    if snapshot.checksum(delivery_id) not in (None, content):
        raise DataQualityError(
            f"Delivery {delivery_id} has changed since it was applied."
        )
    return applied_count is None


def merge_passengers(store: TableStore, flights_df: DataFrame) -> DataFrame:
    """Insert new passengers from raw flight records into the dimension and return them.

    The first record per passenger is kept, so existing members are never updated or rewritten.
    """
    with store.change() as txn:
        cleaned_df = clean_passenger_columns(
            repartition_small_input(flights_df, POSITION)
        )
        existing_df = txn.read(PASSENGER.name)
        new_members_df = PASSENGERS.new_members(
            cleaned_df,
            PASSENGERS.standing_keys(existing_df),
            get_max_key(existing_df, PASSENGER.key),
        ).select(*PASSENGER.columns)
        if not new_members_df.isEmpty():
            txn.append(PASSENGER.name, new_members_df)
    return new_members_df


def upsert_airports(store: TableStore, airports: DataFrame) -> DataFrame:
    """Upsert raw airport records into the airport dimension. No member is deleted or rekeyed.

    Returns the changed members with their ``action``: updated or inserted.
    """
    with store.change() as txn:
        existing_df = txn.read(AIRPORT.name)
        upserts_df = materialize(build_airport_upserts(existing_df, airports))
        if not upserts_df.isEmpty():
            unchanged_df = existing_df.join(upserts_df, AIRPORT.key, "left_anti")
            txn.replace(
                AIRPORT.name, unchanged_df.unionByName(upserts_df.drop("action"))
            )
    return upserts_df


def append_delivery(
    store: TableStore, delivery: Delivery, delivery_id: str
) -> DataFrame:
    """Idempotently insert new members into all six dimensions and append the delivery's facts.

    Appended facts include ``delivery_id``, their source position and their ``batch`` (the month
    they were received). Together with the delivered records and added members, this is enough
    to trace their lineage or roll them back. Returns the delivery's facts as stored.
    """
    record_count = delivery.flights.count()
    delivery_checksum = _compute_delivery_checksum(delivery)
    with scratch_scope(store.spark), store.change() as txn:
        if is_pending(txn, delivery_id, record_count, delivery_checksum):
            existing_star = read_stored_star(store.snapshot())
            keyed_lookups = build_keyed_lookups(delivery, existing_star)
            month = date_format(to_date("received_at"), "yyyy-MM")
            lineage_columns = {
                DELIVERY_ID: lit(delivery_id),
                BATCH: fill_null(month, UNDATED_BATCH),
            }
            records_df = keyed_lookups.records(delivery, "received_at").withColumns(
                lineage_columns
            )
            txn.append(DELIVERED_RECORDS, records_df, delivery_id)

            stored_df = txn.read(DELIVERED_RECORDS, delivery_id).select(
                *records_df.columns
            )
            new_rows = star_rows(
                stored_df, keyed_lookups, existing_star, list(lineage_columns)
            )
            rows_by_table = {
                FACT.name: new_rows.facts,
                ADDED_MEMBERS: _union_member_keys(new_rows),
            }
            for dimension, members_df in new_rows.members.items():
                table = dimension.table
                rows_by_table[table.name] = dimension.with_unknown_member(
                    members_df, existing_star.table(table)
                )
            map_concurrently(
                store.spark,
                lambda name: txn.append(name, rows_by_table[name], delivery_id),
                rows_by_table,
            )
            check_foreign_keys(
                read_stored_star(txn).with_facts(txn.read(FACT.name, delivery_id))
            )
            txn.mark_applied(delivery_id, record_count, delivery_checksum)
    return store.snapshot().read(FACT.name, delivery_id).select(*TRACEABLE_FACT_COLUMNS)


def select_member_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Project a dimension's rows to ``MEMBER_KEY_COLUMNS``."""
    return rows.select(lit(table.name), table.key).toDF(*MEMBER_KEY_COLUMNS)


def _union_member_keys(new_rows: StarRows) -> DataFrame:
    empty_df = create_literal_df(
        new_rows.facts.sparkSession, [], "dimension string, member_key bigint"
    )
    key_dfs = [
        select_member_keys(members_df, dimension.table)
        for dimension, members_df in new_rows.members.items()
    ]
    return reduce(DataFrame.union, key_dfs, empty_df)


def _compute_delivery_checksum(delivery: Delivery) -> int:
    checksum_dfs = [
        delivery.table(t).agg(checksum(t.columns).alias("source")) for t in RAW_TABLES
    ]
    return reduce(DataFrame.union, checksum_dfs).agg(checksum(["source"])).first()[0]
