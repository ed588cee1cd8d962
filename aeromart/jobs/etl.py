"""ETL job that loads five raw sources into seven staging tables, a star schema and a run summary."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.concurrency import map_concurrently, run_concurrently
from aeromart.errors import DataQualityError
from aeromart.plans.etl import staging
from aeromart.plans.etl.facts import KeyedLookups, build_keyed_lookups, star_rows
from aeromart.plans.etl.integration import select_integrated_columns, match_delivery
from aeromart.plans.etl.navaids import profile_navaids
from aeromart.plans.quality.run_summary import check_retention, summarise_run
from aeromart.schemas import FACT, POSITION, STAR_TABLES
from aeromart.sources.csv_counts import count_exported_records
from aeromart.sources.csv_files import write_csv
from aeromart.sources.delivery import Delivery
from aeromart.sources.files import exists, join_path, qualify_path
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import scratch_scope
from aeromart.sources.tables import store_json

STAGING = "staging"
WAREHOUSE = "warehouse"
SUMMARY = "summary"
TABLE_COUNTS = "table_counts"
STAGED_FLIGHTS = "stg_airline"
CLEANED_RECORDS = "cleaned_flight_records"

_COUNTS_SCHEMA = "layer string, table_name string, row_count bigint"
_UNUSED_COLUMNS = ("received_at", "day_of_month", "month_name")
_log = logging.getLogger(__name__)


def run_etl(
    delivery: Delivery,
    output: str,
    *,
    strict_dates: bool = False,
    byte_order_mark: bool = False,
    gzip_records: bool = False,
) -> DataFrame:
    """Build a new warehouse as CSV under ``output``, overwriting any previous run.

    Writes ``staging/<table>``, ``warehouse/<table>``, ``unreadable_dates``, ``summary`` and
    ``table_counts``. Returns ``table_counts``: each table's row count as read back from storage.
    ``gzip_records`` compresses the two flight-level staging tables, the bulk of the output.

    Raises:
        DataQualityError: If too many flight records were dropped, if any were duplicated, or if
            ``strict_dates`` is set and a date cannot be parsed. These checks run before any table
            is written, and the row counts are checked again afterwards.
    """
    spark = delivery.flights.sparkSession

    def export_layer(layer: str, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write a layer's tables and return a mapping of table name to layer."""

        def export_table(name: str) -> None:
            folder = join_path(output, layer, name)
            gzip = gzip_records and name in (STAGED_FLIGHTS, CLEANED_RECORDS)
            write_csv(tables[name], folder, byte_order_mark=byte_order_mark, gzip=gzip)

        map_concurrently(spark, export_table, tables)
        return dict.fromkeys(tables, layer)

    with scratch_scope(spark):
        # Clean and join the flights once, then derive every flight-grain table from the result.
        keyed_lookups = build_keyed_lookups(delivery, without=_UNUSED_COLUMNS)
        matched_df, raw_count = run_concurrently(
            spark,
            lambda: keyed_lookups.for_reuse(
                match_delivery(delivery, keyed_lookups.lookups).drop(*_UNUSED_COLUMNS)
            ),
            delivery.flights.count,
        )
        check_retention(raw_count, matched_df.count(), "Cleaning")
        _report_unparseable_dates(matched_df, output, strict_dates, byte_order_mark)
        staging_tables, warehouse_tables, _ = run_concurrently(
            spark,
            lambda: export_layer(STAGING, _build_staging_tables(delivery, matched_df)),
            lambda: export_layer(
                WAREHOUSE, _build_star_tables(matched_df, keyed_lookups)
            ),
            lambda: store_json(
                summarise_run(delivery, matched_df), join_path(output, SUMMARY)
            ),
        )
    table_layers = staging_tables | warehouse_tables
    row_counts = count_exported_records(
        spark,
        {name: join_path(output, table_layers[name], name) for name in table_layers},
    )
    report_rows = [
        {"layer": table_layers[t], "table_name": t, "row_count": n}
        for t, n in row_counts.items()
    ]
    counts_df = store_json(
        create_literal_df(spark, report_rows, _COUNTS_SCHEMA),
        join_path(output, TABLE_COUNTS),
    )
    for table in (STAGED_FLIGHTS, CLEANED_RECORDS, FACT.name):
        check_retention(raw_count, row_counts[table], table)
    return counts_df


def read_table_counts(spark: SparkSession, layer_folder: str) -> dict[str, int]:
    """Return a layer's recorded row counts by table, or an empty dict if no run wrote the folder."""
    output, _, layer = qualify_path(spark, layer_folder).rpartition("/")
    if not exists(spark, join_path(output, TABLE_COUNTS)):
        return {}
    counts = spark.read.json(join_path(output, TABLE_COUNTS), _COUNTS_SCHEMA).collect()
    return {row.table_name: row.row_count for row in counts if row.layer == layer}


def _build_staging_tables(
    delivery: Delivery, matched_df: DataFrame
) -> dict[str, DataFrame]:
    navaids_df = staging.staged_navaids(delivery.navaids)
    return {
        STAGED_FLIGHTS: staging.staged_flights(matched_df),
        "stg_airports": staging.staged_airports(delivery.airports),
        "stg_countries": staging.staged_countries(delivery.countries),
        "stg_regions": staging.staged_regions(delivery.regions),
        "stg_navaids": navaids_df,
        "stg_navaid_profile_by_airport": profile_navaids(navaids_df),
        CLEANED_RECORDS: select_integrated_columns(matched_df),
    }


def _build_star_tables(
    matched_df: DataFrame, keyed_lookups: KeyedLookups
) -> dict[str, DataFrame]:
    star = star_rows(
        select_integrated_columns(matched_df, *keyed_lookups.key_columns), keyed_lookups
    ).as_new_star()
    return {table.name: star.table(table) for table in STAR_TABLES}


def _report_unparseable_dates(
    cleaned_df: DataFrame, output: str, strict: bool, byte_order_mark: bool
) -> None:
    folder = join_path(output, "unreadable_dates")
    invalid_df = cleaned_df.where(col("date_state") == staging.INVALID_DATE)
    report_df = invalid_df.select(POSITION, "departure_date")
    write_csv(report_df, folder, byte_order_mark=byte_order_mark)
    if count := invalid_df.count():
        message = (
            f"{count} departure dates are unreadable; they are listed in {folder}."
        )
        if strict:
            raise DataQualityError(message)
        _log.warning(message)
