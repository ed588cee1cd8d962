"""Streaming results match batch results despite failures before and after a commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aeromart.errors import ConfigurationError
from aeromart.plans.etl.integration import Lookups
from aeromart.plans.star import Star
from aeromart.schemas import FACT, PASSENGER, RAW_FLIGHTS
from aeromart.sources.delivery import Delivery
from aeromart.sources.store import TableStore
from aeromart.sql_statements import load_statements
from aeromart.streaming import ingest, monitors, rules
from aeromart.streaming.batches import read_parquet_stream
from tests.support.comparison import assert_same_rows, rows, run_sql
from tests.support.stops import stopping_at_commit
from tests.support.tables import arrow_table, read_records

STATEMENTS = load_statements()


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path):
    """Stream a table as three files, failing the second micro-batch before and then after commit."""

    def run(table, start_query, before_last_file=lambda: None):
        folder = tmp_path / "arrivals"
        records = read_records(awkward_dir, table)
        folder.mkdir()

        def write_part(part):
            pq.write_table(
                arrow_table(table, records[part::3]), folder / f"{part}.parquet"
            )

        def process_available_files():
            start_query(
                read_parquet_stream(spark, folder, table, files_per_batch=1)
            ).awaitTermination()

        write_part(0)
        write_part(1)
        for injected_failure in (
            stopping_at_commit(after=1),
            stopping_at_commit(committed=True),
        ):
            with injected_failure, pytest.raises(StreamingQueryException, match="Stop"):
                process_available_files()
        before_last_file()
        write_part(2)
        process_available_files()

    return run


@pytest.fixture(scope="module")
def records(awkward_dir):
    """Return each raw flight merged with its batch SQL results, in source order."""
    merged = {r["src_pos"]: r for r in read_records(awkward_dir, RAW_FLIGHTS)}
    for name in (
        "parse_departure_dates",
        "resolve_flight_airports",
        "integrate_flight_records",
    ):
        columns, results = run_sql(STATEMENTS[name], awkward_dir)
        for result in results:
            merged[result[0]].update(zip(dict(columns), result))
    return [merged[position] for position in sorted(merged)]


def test_streaming_rules_match_batch_rules(spark, awkward_dir, store, run_with_stops):
    star = Star.from_folder(spark, awkward_dir)
    early_rules = []
    run_with_stops(
        FACT,
        lambda facts_df: rules.maintain_status_rules(facts_df, star, store),
        before_last_file=lambda: early_rules.extend(
            rows(store.read(rules.STATUS_RULES))
        ),
    )
    _, ranked_rules = run_sql(STATEMENTS["status_rules"], awkward_dir)
    assert_same_rows(
        store.read(rules.STATUS_RULES).collect(), [rule[1:] for rule in ranked_rules]
    )
    assert early_rules and {rule[1:3] for rule in ranked_rules} - {
        rule[:2] for rule in early_rules
    }


def test_stream_does_not_resume_without_checkpoint(spark, store, tmp_path):
    with store.change() as txn:
        txn.mark_applied(monitors.MONTHLY_STATUS, 3)
    with pytest.raises(ConfigurationError, match="is gone"):
        monitors.count_monthly_status(
            read_parquet_stream(spark, tmp_path, RAW_FLIGHTS), store
        )


def test_ingest_compacts_folders(
    spark, awkward_dir, store, run_with_stops, monkeypatch
):
    monkeypatch.setattr(ingest, "FOLDERS_PER_MERGE", 2)
    assert [ingest._count_folders_to_compact(n) for n in range(1, 9)] == [
        0,
        2,
        0,
        3,
        0,
        2,
        0,
        4,
    ]
    delivery = Delivery.from_folder(spark, awkward_dir)
    lookups = Lookups.from_delivery(delivery)
    run_with_stops(
        RAW_FLIGHTS,
        lambda flights_df: ingest.ingest_flights(flights_df, lookups, store),
    )
    assert len(store.snapshot().folders(ingest.INTEGRATED_RECORDS)) == 2
    integrated_df = store.read(ingest.INTEGRATED_RECORDS)
    assert rows(integrated_df, "src_pos") == rows(delivery.flights, "src_pos")
