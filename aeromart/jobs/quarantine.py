"""Quarantine malformed records while landing a delivery, and apply their corrections later.

A malformed record should neither block a whole delivery nor be loaded with misaligned columns. It is
written verbatim to ``rejected_records``, and its ``record_no`` is reserved. A correction reuses that
number, so logic that picks the first or last record gives the same result as for a clean delivery.
In every published version, each record counted by the sender is either landed or rejected.
"""

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aeromart.concurrency import map_concurrently
from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.jobs import landing
from aeromart.jobs.landing import AUDIT_TABLE, REJECTED_RECORDS
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.plans.quality.run_summary import MAX_ROW_LOSS_RATIO
from aeromart.schemas import RAW_TABLES, Table
from aeromart.sources.catalog import CatalogSchema, StagedVersion
from aeromart.sources.csv_files import (
    PARSE_ERROR_COLUMN,
    cast_columns,
    read_by_header,
    read_with_parse_errors,
)
from aeromart.sources.delivery import RECORD_NO, DeliveryFiles
from aeromart.sources.scratch import materialize, scratch_scope


def land_valid_records(
    folder: str,
    expected_records: Mapping[str, int],
    schema: CatalogSchema,
    *,
    paths: Mapping[str, str] | None = None,
    max_rejected_share: float = MAX_ROW_LOSS_RATIO,
) -> DataFrame:
    """Like ``land_sources``, but quarantine records with invalid quoting or a wrong field count.

    ``rejected_records`` is published along with the five tables. It holds each rejected record's
    ``source``, ``record_no``, ``fault``, ``file`` and ``text``. Returns the ``landing_audit`` table.

    Raises:
        DataQualityError: If more than ``max_rejected_share`` of a source is malformed, or on a
            record count mismatch. The count check also catches an unclosed quote that has consumed
            subsequent records. The previous tables remain readable.
    """
    spark = schema.spark
    sources = DeliveryFiles(folder, "csv", paths or {})
    expected_counts = landing.key_counts_by_table(expected_records)
    landed_counts = {}

    with scratch_scope(spark), schema.new_edition() as version:

        def land_table(table: Table) -> DataFrame:
            records_df = read_with_parse_errors(
                spark, sources.path(table), table.columns[1:], RECORD_NO
            )
            records_df = block_filter_pushdown(records_df, PARSE_ERROR_COLUMN)
            is_valid = col(PARSE_ERROR_COLUMN).isNull()
            valid_df = records_df.where(is_valid).drop(PARSE_ERROR_COLUMN)
            landed_counts[table.file_name] = landing.write_source(
                version, table, valid_df
            )
            return records_df.where(~is_valid).select(
                _source_column(table), RECORD_NO, f"{PARSE_ERROR_COLUMN}.*"
            )

        malformed_df = reduce(
            DataFrame.union, map_concurrently(spark, land_table, RAW_TABLES)
        )
        rejected_counts = _write_rejected(version, malformed_df)
        landing.write_audit(
            schema, version, expected_counts, landed_counts, rejected_counts
        )
        for source, count in sorted(rejected_counts.items()):
            if count / expected_counts[source] > max_rejected_share:
                details = f"{count} of the {expected_counts[source]} records of {source} are damaged"
                raise DataQualityError(f"Nothing was published: {details}.")
    return schema.snapshot()(AUDIT_TABLE)


def apply_corrections(schema: CatalogSchema, paths: Mapping[str, str]) -> DataFrame:
    """Replace rejected records with their corrections, atomically across all sources.

    ``paths`` maps source names such as ``flights`` to CSV files containing ``record_no`` and the
    source's columns. Duplicate or already applied corrections are no-ops, so an interrupted run is
    safe to retry. A corrected source is rewritten, but not shuffled.
    Returns the ``landing_audit`` table.

    Raises:
        DataQualityError: If a record has conflicting corrections, or if a correction targets a
            record that was not rejected. The previous tables remain readable.
    """
    spark = schema.spark
    tables = [table for table in RAW_TABLES if table.name in paths]
    sources = DeliveryFiles("", "csv", paths)
    if not tables or not schema.has(REJECTED_RECORDS):
        raise ConfigurationError(
            "Give corrections, for a schema that has rejected records."
        )
    read_table = schema.snapshot()
    rejected_df = read_table(REJECTED_RECORDS)
    audit_rows = read_table(AUDIT_TABLE).collect()
    expected_counts, landed_counts = (
        {row.source: row[name] for row in audit_rows} for name in ("expected", "landed")
    )

    with scratch_scope(spark), schema.new_edition() as version:

        def correct_table(table: Table) -> DataFrame:
            existing_df = read_table(table.file_name)
            raw_df = read_by_header(
                spark, sources.path(table), existing_df.columns, strict=True
            )
            corrections_df = materialize(
                cast_columns(raw_df, dict(existing_df.dtypes)).distinct()
            )
            rejected_keys_df = rejected_df.where(
                col("source") == table.file_name
            ).select(RECORD_NO)
            _validate_corrections(table, corrections_df, rejected_keys_df, existing_df)
            merged_df = existing_df.union(
                corrections_df.join(rejected_keys_df, RECORD_NO, "left_semi")
            )
            landed_counts[table.file_name] = landing.write_source(
                version, table, merged_df
            )
            return corrections_df.select(_source_column(table), RECORD_NO)

        corrected_keys_df = reduce(
            DataFrame.union, map_concurrently(spark, correct_table, tables)
        )
        rejected_counts = _write_rejected(
            version,
            rejected_df.join(corrected_keys_df, corrected_keys_df.columns, "left_anti"),
        )
        landing.write_audit(
            schema, version, expected_counts, landed_counts, rejected_counts
        )
    return schema.snapshot()(AUDIT_TABLE)


def read_delivered_records(schema: CatalogSchema) -> DataFrame:
    """Return every record in the delivery, with ``fields`` if landed or ``fault`` if rejected."""
    rejected_df = schema.read(REJECTED_RECORDS).select("source", RECORD_NO, "fault")
    return landing.read_landed_records(schema).unionByName(
        rejected_df, allowMissingColumns=True
    )


def _validate_corrections(
    table: Table,
    corrections_df: DataFrame,
    rejected_keys_df: DataFrame,
    existing_df: DataFrame,
) -> None:
    def raise_if_any(invalid_df: DataFrame, reason: str) -> None:
        count, first_record_no = invalid_df.agg(F.count("*"), F.min(RECORD_NO)).first()
        if count:
            raise DataQualityError(
                f"Record {first_record_no} of {table.file_name} {reason}."
            )

    raise_if_any(
        corrections_df.groupBy(RECORD_NO).count().where("count > 1"),
        "is corrected in several ways",
    )
    unmatched_df = corrections_df.join(rejected_keys_df, RECORD_NO, "left_anti")
    if not unmatched_df.isEmpty():
        already_landed_df = existing_df.join(
            unmatched_df.select(RECORD_NO), RECORD_NO, "left_semi"
        )
        raise_if_any(
            unmatched_df.subtract(already_landed_df), "is not among the rejected"
        )


def _source_column(table: Table) -> Column:
    return lit(table.file_name).alias("source")


def _write_rejected(version: StagedVersion, rejected_df: DataFrame) -> Counter[str]:
    stored_df = version.write(REJECTED_RECORDS, rejected_df)
    return Counter(dict(stored_df.groupBy("source").count().collect()))
