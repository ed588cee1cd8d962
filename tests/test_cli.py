"""Tests for every CLI subcommand, chained in typical operational workflows."""

import shutil

import pytest

from aeromart.cli import main
from aeromart.queries import QUERIES
from aeromart.schemas import RAW_TABLES
from tests.support.exports import read_csv_folder, write_csv_file


@pytest.fixture
def run(spark, capsys):
    def run(*args, status=0):
        assert main([str(arg) for arg in args], spark.newSession()) == status
        return "".join(capsys.readouterr())

    return run


def test_step_by_step_from_sources_to_exports(run, small_dir, tmp_path):
    schema_args = ["--schema", "cli_steps", "--location", tmp_path / "tables"]
    assert "stg_airline" in run("etl", "--input", small_dir, "--output", tmp_path)
    assert "rows_loaded" in run(
        "load-exports", "--exports", tmp_path / "warehouse", *schema_args
    )
    assert "All Time" in run("refresh-cubes", *schema_args)
    run(
        "questions",
        *schema_args,
        "--output",
        tmp_path,
        "--top-k",
        1,
        "--min-records",
        1,
    )
    assert len(read_csv_folder(tmp_path / "bq1")[1]) == 2
    run(
        "mine-records", "--records", tmp_path / "staging/cleaned*", "--output", tmp_path
    )
    assert len(read_csv_folder(tmp_path / "top_rules")[1]) == 5

    query = "SELECT sum(total_records) FROM cube_time_status WHERE time_level = 'Year'"
    adhoc_schema_args = ["--schema", "cli_adhoc", "--location", tmp_path / "tables"]
    assert "1600" in run("sql", query, *adhoc_schema_args)
    assert "1600" in run(
        "sql", "SELECT count(*) FROM analysis_base", *adhoc_schema_args
    )

    export_args = ["--star-exports", tmp_path / "warehouse"]
    assert "rows_rejected" in run(
        "load-checked", *export_args, "--schema", "cli_checked"
    )
    (tmp_path / "jdbc.properties").write_text("create=true\n")
    jdbc_args = [
        "--url",
        "jdbc:derby:memory:cli",
        "--properties",
        tmp_path / "jdbc.properties",
    ]
    assert "rows_published" in run(
        "publish", "--star-schema", "cli_checked", *jdbc_args
    )


def test_mine_respects_attributes_option(run, small_dir, tmp_path):
    run("mine", "--input", small_dir, "--output", tmp_path, "--attributes", "quarter")
    _, rules = read_csv_folder(tmp_path / "all_rules")
    assert rules and all(rule[1].startswith("quarter=") for rule in rules)


def test_data_quality_failure_prints_error_and_exits_nonzero(run, small_dir, tmp_path):
    args = [
        "--input",
        small_dir,
        "--output",
        tmp_path,
        "--schema",
        "cli_all",
        "--strict-dates",
    ]
    assert "dates are unreadable" in run("run-all", *args, status=1)


def test_invalid_setting_fails_before_writing_output(run, small_dir, tmp_path):
    args = ["--input", small_dir, "--output", tmp_path, "--min-support", 0]
    assert "min_support" in run("mine", *args, status=1)
    assert not list(tmp_path.iterdir())


def test_incremental_commands(run, small_dir, tmp_path):
    args = ["--input", small_dir, "--store", tmp_path]
    run("init-store", "--star", small_dir, "--store", tmp_path)
    assert "passengers_added" in run("merge-passengers", *args)
    assert "inserted" in run("upsert-airports", *args)
    assert "1600" in run("append", *args, "--delivery-id", "2025")
    assert "time_level" in run("update-time-cube", *args)
    assert "dim_airport" in run("list-unused", "--store", tmp_path)


def test_store_repair_and_refresh_commands(run, small_dir, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    schema_args = ["--schema", "cli_store_cubes"]
    run("init-store", "--star", small_dir, *store_args)
    assert "dim_passenger" in run("add-placeholders", *store_args)
    member_args = ["--members", f"{small_dir}/dw_passenger.parquet"]
    assert "members_admitted" in run(
        "admit-members", "dim_passenger", *member_args, *store_args
    )
    assert "1400" in run(
        "refresh-cubes", *schema_args, "--star-store", tmp_path / "store"
    )
    delivery_args = ["--input", small_dir, "--delivery-id", "2025"]
    assert "Export" in run(
        "append-and-refresh",
        *delivery_args,
        *store_args,
        *schema_args,
        "--output",
        tmp_path,
    )
    query = "SELECT sum(total_records) FROM cube_time_status WHERE time_level = 'Year'"
    assert "3000" in run("sql", query, *schema_args)

    assert "records_after" in run(
        "restate-navaids", "--input", small_dir, *schema_args, *store_args
    )
    assert "2025-03" in run("list-batches", *store_args)
    batch_args = ["--delivery-id", "2025", "--batch", "2025-03"]
    assert "rows_removed" in run("withdraw", *store_args, *batch_args, *schema_args)
    assert "2025-03" not in run("list-batches", *store_args)
    assert "3000" not in run("sql", query, *schema_args)
    assert "cube_time_status__000001" in run("list-replaced", *schema_args)


def test_etl_reads_landed_sources(run, tmp_path):
    for table in RAW_TABLES:
        write_csv_file(
            tmp_path / f"{table.file_name}.csv", table.text_columns[:1], [["AA"]] * 2
        )
    land_args = [
        "land",
        "--input",
        tmp_path,
        "--schema",
        "cli_raw",
        "--location",
        tmp_path / "raw",
    ]
    expected_counts = [f"{table.name}=2" for table in RAW_TABLES]
    assert "instead of 3" in run(
        *land_args, "--expect", *expected_counts, "flights=3", status=1
    )
    assert "landed" in run(*land_args, "--expect", *expected_counts)
    run(
        "etl",
        "--input",
        tmp_path / "raw",
        "--landed",
        "cli_raw_again",
        "--output",
        tmp_path,
    )
    assert len(read_csv_folder(tmp_path / "warehouse/fact_passenger_flight")[1]) == 2


def test_sequential_streaming_jobs_share_a_store(run, small_dir, tmp_path):
    for table in ("raw_flights", "dw_fact"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{small_dir}/{table}.parquet", tmp_path / table)
    store_args = ["--store", tmp_path / "store"]
    flight_args = ["--arrivals", tmp_path / "raw_flights", *store_args]
    run("stream-ingest", *flight_args, "--input", small_dir)
    run("stream-matches", *flight_args, "--input", small_dir)
    run("stream-monthly-status", *flight_args)
    run("stream-passengers", *flight_args)
    run(
        "stream-rules",
        "--arrivals",
        tmp_path / "dw_fact",
        *store_args,
        "--star",
        small_dir,
    )
    tables = "integrated_flight_records daily_matches monthly_status live_passengers status_rules"
    for table in tables.split():
        assert "only showing top 1 row" in run("show", table, *store_args, "--show", 1)


def test_query_prints_or_writes_results(run, spark, small_dir, tmp_path):
    assert "On Time" in run("query", "status_baseline", "--data", small_dir)
    run(
        "query",
        "stage_countries",
        "--data",
        small_dir,
        "--output",
        tmp_path / "countries",
    )
    assert spark.read.parquet(str(tmp_path / "countries")).count() > 100


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
