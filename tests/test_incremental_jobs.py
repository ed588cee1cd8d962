"""Test that incremental loads preserve existing rows, are idempotent and recover from failures."""

from datetime import datetime

import pytest
from pyspark.sql.functions import month

from aeromart import schemas
from aeromart.errors import DataQualityError
from aeromart.jobs import incremental, time_cube
from aeromart.plans.cubes.definitions import TIME_CUBE
from aeromart.plans.etl.airport_changes import REFRESHED_COLUMNS
from aeromart.plans.star import Star
from aeromart.sources.delivery import Delivery
from aeromart.sources.store import TableStore
from aeromart.sql_statements import load_statements
from tests.support.comparison import assert_matches_sql, rows
from tests.support.stops import Stop, stopping_at_commit
from tests.support.tables import create_table_df

STATEMENTS = load_statements()


@pytest.fixture
def star(spark, awkward_dir):
    return Star.from_folder(spark, awkward_dir)


@pytest.fixture
def delivery(spark, awkward_dir):
    return Delivery.from_folder(spark, awkward_dir)


@pytest.fixture
def store(spark, star, tmp_path):
    store = TableStore(spark, tmp_path)
    incremental.initialise_store(store, star)
    return store


def test_merge_passengers_is_atomic_and_idempotent(store, star, delivery):
    with stopping_at_commit(), pytest.raises(Stop):
        incremental.merge_passengers(store, delivery.flights)
    assert rows(store.read("dim_passenger")) == rows(star.table(schemas.PASSENGER))

    assert not incremental.merge_passengers(store, delivery.flights).isEmpty()
    merged_rows = rows(store.read("dim_passenger"))
    incremental.initialise_store(store, star)
    assert incremental.merge_passengers(store, delivery.flights).isEmpty()
    assert rows(store.read("dim_passenger")) == merged_rows


def test_upsert_airports_is_atomic_and_idempotent(store, star, delivery):
    existing_df = star.table(schemas.AIRPORT)
    with stopping_at_commit(), pytest.raises(Stop):
        incremental.upsert_airports(store, delivery.airports)
    assert rows(store.read("dim_airport")) == rows(existing_df)

    changes_df = incremental.upsert_airports(store, delivery.airports)
    upserted_df = store.read("dim_airport")
    assert set(rows(changes_df, "action")) == {("updated",), ("inserted",)}
    preserved_cols = [c for c in existing_df.columns if c not in REFRESHED_COLUMNS]
    assert set(rows(existing_df, *preserved_cols)) < set(
        rows(upserted_df, *preserved_cols)
    )
    assert not any(
        None in row for row in rows(upserted_df.drop("departure_airport_code"))
    )

    assert incremental.upsert_airports(store, delivery.airports).isEmpty()
    assert rows(store.read("dim_airport")) == rows(upserted_df)


def test_append_rejects_modified_delivery_with_same_row_count(spark, store, tmp_path):
    def append(flights, airports=()):
        tables = {schemas.RAW_FLIGHTS: flights, schemas.RAW_AIRPORTS: airports}
        delivery = Delivery(
            lambda table: create_table_df(spark, table, tables.get(table, []))
        )
        return incremental.append_delivery(store, delivery, "first")

    flight_a = {"src_pos": 1, "first_name": "Ode"}
    flight_b = {"src_pos": 2, "age": "30"}
    assert rows(append([flight_a, flight_b])) == rows(append([flight_b, flight_a]))
    with pytest.raises(DataQualityError, match="first has changed"):
        append([{"src_pos": 1, "last_name": "Ode"}, flight_b])
    with pytest.raises(DataQualityError, match="first has changed"):
        append([flight_a, flight_b], airports=[{"ident": "NEW"}])


def test_second_delivery_reuses_existing_dimension_members(store, delivery):
    first_df = incremental.append_delivery(store, delivery, "first")
    second_df = incremental.append_delivery(store, delivery, "second")
    assert rows(second_df.drop("fact_id")) == rows(first_df.drop("fact_id"))
    assert min(rows(second_df, "fact_id"))[0] == max(rows(first_df, "fact_id"))[0] + 1


def test_orphaned_facts_are_not_committed(store, star, delivery, monkeypatch):
    original_star_rows = incremental.star_rows

    def star_rows_without_dimensions(*args):
        new_rows = original_star_rows(*args)
        return type(new_rows)({}, new_rows.facts)

    monkeypatch.setattr(incremental, "star_rows", star_rows_without_dimensions)
    with pytest.raises(DataQualityError, match="members that do not exist"):
        incremental.append_delivery(store, delivery, "broken")
    assert store.read(schemas.FACT.name).count() == star.fact.count()


def test_time_cube_merges_out_of_order_deliveries(store, star, delivery, awkward_dir):
    time_cube.initialise_time_cube(store, star)
    time_cube.merge_monthly_deliveries(
        store, delivery.flights.where(month("received_at") == 7)
    )
    with stopping_at_commit(after=1), pytest.raises(Stop):
        time_cube.merge_monthly_deliveries(store, delivery.flights)
    for _ in range(2):
        time_cube.initialise_time_cube(store, star)
        cube_df = time_cube.merge_monthly_deliveries(store, delivery.flights).drop(
            "month_name"
        )
        assert_matches_sql(cube_df, STATEMENTS["incremental_time_cube"], awkward_dir)


def test_time_cube_rejects_applied_month_with_added_or_modified_records(
    spark, store, star
):
    def merge(copies, departure_date="2021-01-05"):
        record = {"received_at": datetime(2025, 3, 1), "departure_date": departure_date}
        flights_df = create_table_df(spark, schemas.RAW_FLIGHTS, [record] * copies)
        return time_cube.merge_monthly_deliveries(store, flights_df)

    time_cube.initialise_time_cube(store, star)
    late_arriving_df = TIME_CUBE.level(merge(copies=1), "Month").where("year = 2021")
    assert rows(late_arriving_df, "month_name", "total_records") == [("January", 1)]
    with pytest.raises(
        DataQualityError, match="2025-03 was applied with 1 records and now has 2"
    ):
        merge(copies=2)
    with pytest.raises(DataQualityError, match="2025-03 has changed"):
        merge(copies=1, departure_date="2021-02-05")
