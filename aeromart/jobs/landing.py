"""Land a delivery's CSV files as catalog tables, so that they are parsed and counted only once."""

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from aeromart.concurrency import map_concurrently
from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.schemas import RAW_TABLES, Table
from aeromart.sources.catalog import CatalogSchema, StagedVersion
from aeromart.sources.csv_files import read_with_row_numbers
from aeromart.sources.delivery import RECORD_NO, DeliveryFiles
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import scratch_scope

AUDIT_TABLE = "landing_audit"
REJECTED_RECORDS = "rejected_records"


def land_sources(
    folder: str,
    expected_records: Mapping[str, int],
    schema: CatalogSchema,
    *,
    paths: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Atomically overwrite the five raw tables (``raw_flights`` etc.) with the folder's CSV sources.

    Each source is a file or a folder of files. For example, ``flights`` is read from
    ``raw_flights.csv`` unless ``paths`` overrides it. ``expected_records`` holds the sender's
    counts, keyed by the same short names. Each table has ``record_no`` (the record's position in
    its source) followed by the source columns as strings. Records are not cleaned or deduplicated.
    With ``strict``, a malformed record raises an error; use ``quarantine`` to isolate it instead.

    Returns the ``landing_audit`` table: the expected and landed record counts for each source.

    Raises:
        DataQualityError: On a record count mismatch. The previous tables remain readable.
    """
    spark = schema.spark
    sources = DeliveryFiles(folder, "csv", paths or {})
    expected_counts = key_counts_by_table(expected_records)

    with scratch_scope(spark), schema.new_edition() as version:

        def land_table(table: Table) -> tuple[str, int]:
            path = sources.path(table)
            columns = table.columns[1:]
            records_df = read_with_row_numbers(
                spark, path, columns, RECORD_NO, strict=strict
            )
            return table.file_name, write_source(version, table, records_df)

        write_audit(
            schema,
            version,
            expected_counts,
            dict(map_concurrently(spark, land_table, RAW_TABLES)),
            Counter(),
        )
        if schema.has(REJECTED_RECORDS):
            # Clear the previous delivery's rejects, whose record numbers would collide with this one's.
            version.write(REJECTED_RECORDS, schema.read(REJECTED_RECORDS).limit(0))
    return schema.snapshot()(AUDIT_TABLE)


def key_counts_by_table(expected_records: Mapping[str, int]) -> dict[str, int]:
    """Return the expected counts keyed by raw table name. All five sources are required."""
    names = [table.name for table in RAW_TABLES]
    if set(expected_records) != set(names):
        raise ConfigurationError(
            f"Give the expected records of exactly: {', '.join(names)}."
        )
    return {table.file_name: expected_records[table.name] for table in RAW_TABLES}


def write_source(version: StagedVersion, table: Table, records_df: DataFrame) -> int:
    """Write a source's records and return the row count read back from storage."""
    return version.write(
        table.file_name, records_df.sortWithinPartitions(RECORD_NO)
    ).count()


def write_audit(
    schema: CatalogSchema,
    version: StagedVersion,
    expected_counts: Mapping[str, int],
    landed_counts: Mapping[str, int],
    rejected_counts: Counter[str],
) -> None:
    """Check that landed plus rejected counts match the expected counts, then write the audit table."""
    actual_counts = {
        source: landed_counts[source] + rejected_counts[source]
        for source in expected_counts
    }
    if mismatched_sources := [
        source
        for source in expected_counts
        if actual_counts[source] != expected_counts[source]
    ]:
        details = [
            f"{s} has {actual_counts[s]} records instead of {expected_counts[s]}"
            for s in mismatched_sources
        ]
        raise DataQualityError(f"Nothing was published: {'; '.join(details)}.")
    audit_rows = [
        {"source": s, "expected": expected_counts[s], "landed": landed_counts[s]}
        for s in expected_counts
    ]
    audit_df = create_literal_df(
        schema.spark, audit_rows, "source string, expected bigint, landed bigint"
    )
    version.write(AUDIT_TABLE, audit_df)


def read_landed_records(schema: CatalogSchema) -> DataFrame:
    """Union the five raw tables as ``source``, ``record_no`` and a ``fields`` string array."""
    source_dfs = [
        schema.read(table.file_name).select(
            lit(table.file_name).alias("source"),
            RECORD_NO,
            array(*table.text_columns).alias("fields"),
        )
        for table in RAW_TABLES
    ]
    return reduce(DataFrame.union, source_dfs)
