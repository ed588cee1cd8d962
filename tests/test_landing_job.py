"""Tests that the landing job loads all five CSV sources atomically and in file order."""

from itertools import cycle

import pytest

from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.jobs.landing import land_sources, read_landed_records
from aeromart.plans.etl.integration import integrate
from aeromart.schemas import POSITION, RAW_TABLES
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.delivery import Delivery, DeliveryFiles
from tests.support.comparison import rows
from tests.support.stops import Stop, after_each_catalog_statement, stopping_at_commit
from tests.support.tables import read_records


def write_source(folder, table, records):
    """Split the records across two CSV files, cycling through CRLF, LF and CR line endings."""

    def to_csv_line(values):
        return ",".join(
            "" if v is None else '"' + v.replace('"', '""') + '"' for v in values
        )

    source_dir = folder / f"{table.file_name}.csv"
    midpoint = len(records) // 2
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, chunk in {
        "1.csv": records[:midpoint],
        "2.csv": records[midpoint:],
    }.items():
        lines = zip(cycle(["\r\n", "\n", "\r"]), map(to_csv_line, chunk))
        text = ",".join(table.text_columns) + "".join(map("".join, lines))
        (source_dir / name).write_bytes(text.encode("utf-8-sig"))


def test_landing_preserves_records_and_integration_output(spark, awkward_dir, tmp_path):
    counts, expected = {}, []
    for table in RAW_TABLES:
        ordered = sorted(
            read_records(awkward_dir, table), key=lambda record: record[POSITION]
        )
        records = [
            [record[c] or None for c in table.text_columns] for record in ordered
        ]
        write_source(tmp_path, table, records)
        counts[table.name] = len(records)
        expected += [
            (table.file_name, n, fields) for n, fields in enumerate(records, start=1)
        ]

    schema = CatalogSchema(spark, "landed")
    audit_df = land_sources(str(tmp_path), counts, schema, strict=True)
    assert rows(audit_df) == sorted((f"raw_{name}", n, n) for name, n in counts.items())
    assert rows(read_landed_records(schema)) == sorted(expected)
    landed = Delivery.from_schema(schema)
    original = Delivery.from_folder(spark, awkward_dir)
    assert rows(integrate(landed).drop(POSITION)) == rows(
        integrate(original).drop(POSITION)
    )


def test_failed_landing_preserves_all_existing_tables(spark, tmp_path):
    schema = CatalogSchema(spark, "relanded", str(tmp_path / "tables"))
    sources = DeliveryFiles(str(tmp_path / "tables"), landed_schema="relanded")

    def run_landing(num_rows, **overrides):
        for table in RAW_TABLES:
            write_source(tmp_path, table, [["x"] * len(table.text_columns)] * num_rows)
        land_sources(
            str(tmp_path), {t.name: num_rows for t in RAW_TABLES} | overrides, schema
        )

    def get_row_counts():
        subqueries = [
            f"(SELECT count(*) FROM relanded.{table.file_name})" for table in RAW_TABLES
        ]
        return set(spark.sql(f"SELECT {', '.join(subqueries)}").first())

    run_landing(1)
    signature = sources.signature(spark)
    with pytest.raises(
        DataQualityError, match="raw_regions has 2 records instead of 3"
    ):
        run_landing(2, regions=3)
    with stopping_at_commit(), pytest.raises(Stop):
        run_landing(2)
    with pytest.raises(ConfigurationError, match="exactly"):
        run_landing(2, runways=2)
    assert get_row_counts() == {1} and sources.signature(spark) == signature

    observed_counts = []
    with after_each_catalog_statement(lambda: observed_counts.append(get_row_counts())):
        run_landing(0)
    assert observed_counts == [{0}] and sources.signature(spark) != signature
