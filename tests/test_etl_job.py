"""Tests for the ETL job's output and data quality checks."""

import json
import shutil

import pytest

from aeromart import schemas
from aeromart.errors import DataQualityError
from aeromart.jobs import etl
from aeromart.plans.quality.run_summary import check_retention
from aeromart.sources.delivery import Delivery, DeliveryFiles
from aeromart.sql_statements import load_statements
from tests.support.comparison import rows, run_sql
from tests.support.exports import read_csv_folder, write_csv_file
from tests.support.tables import read_records, write_tables

STATEMENTS = load_statements()
ETL_TABLES = {
    "staging/stg_airline": "stage_flights",
    **{f"staging/stg_{t.name}": f"stage_{t.name}" for t in schemas.RAW_TABLES[1:]},
    "staging/stg_navaid_profile_by_airport": "navaid_profiles",
    "staging/cleaned_flight_records": "integrate_flight_records",
    **{
        f"warehouse/{table.name}": f"build_{table.name}" for table in schemas.DIMENSIONS
    },
    "warehouse/fact_passenger_flight": "build_fact_flights",
}


@pytest.fixture(scope="module")
def output(spark, awkward_dir, tmp_path_factory):
    """Run the ETL job on CSV sources, into a directory with partial output from a failed run."""
    source_dir = tmp_path_factory.mktemp("sources")
    output_dir = tmp_path_factory.mktemp("etl")
    for table in schemas.RAW_TABLES:
        header = [column.replace("_", " ").title() for column in table.columns]
        records = [record.values() for record in read_records(awkward_dir, table)]
        write_csv_file(source_dir / f"{table.file_name}.csv", header, records)
    write_csv_file(
        output_dir / "warehouse/dim_date/part-stale.csv", ["date_key"], [[99]]
    )
    delivery = DeliveryFiles(str(source_dir), "csv").open(spark)
    etl.run_etl(delivery, str(output_dir), byte_order_mark=True)
    return output_dir


def test_reports_invalid_dates(output, awkward_dir):
    _, dates = run_sql(STATEMENTS["parse_departure_dates"], awkward_dir)
    _, reported = read_csv_folder(output / "unreadable_dates")
    assert {int(row[0]) for row in reported} == {
        row[0] for row in dates if row[1] == "invalid"
    }


def test_strict_mode_fails_before_writing_tables(spark, awkward_dir, tmp_path):
    with pytest.raises(DataQualityError, match="unreadable"):
        etl.run_etl(
            Delivery.from_folder(spark, awkward_dir), str(tmp_path), strict_dates=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["unreadable_dates"]


def test_record_loss_fails_run_and_preserves_previous_output(
    spark, tmp_path, monkeypatch
):
    def run_job():
        etl.run_etl(Delivery.from_folder(spark, data_dir), str(tmp_path / "out"))

    def read_output():
        return {file: file.read_bytes() for file in (tmp_path / "out").rglob("part-*")}

    data_dir = write_tables(tmp_path / "data", {schemas.RAW_FLIGHTS: [{}] * 10})
    run_job()
    previous_output = read_output()
    match_fn = etl.match_delivery
    monkeypatch.setattr(
        etl, "match_delivery", lambda *args: match_fn(*args).where("src_pos > 1")
    )
    with pytest.raises(DataQualityError, match="kept 9 of 10"):
        run_job()
    assert read_output() == previous_output


def test_check_retention_enforces_thresholds():
    for raw_count, output_count in [(100, 100), (100, 95), (0, 0)]:
        check_retention(raw_count, output_count, "table")
    for raw_count, output_count in [(100, 94), (100, 101)]:
        with pytest.raises(DataQualityError):
            check_retention(raw_count, output_count, "table")
