"""Withdrawing a batch idempotently deletes its facts and the dimension members exclusive to it."""

from datetime import datetime

import pytest

from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.jobs import incremental
from aeromart.jobs.cubes import refresh_cubes, read_cubes
from aeromart.jobs.withdrawal import (
    Batch,
    list_batches,
    withdraw_and_refresh,
    withdraw_batch,
)
from aeromart.plans.etl.dimensions import Dimension
from aeromart.plans.star import Star
from aeromart.schemas import FACT, PASSENGER, RAW_FLIGHTS
from aeromart.sources.delivery import Delivery
from aeromart.sources.store import TableStore
from tests.support.comparison import rows
from tests.support.tables import write_tables


def test_withdraws_batches_across_two_deliveries(spark, tmp_path, monkeypatch):
    def append_flights(delivery_id, *records):
        flights = [
            {
                "passenger_id": passenger_id,
                "age": str(age),
                "received_at": month and datetime(2025, month, 9),
            }
            for passenger_id, age, month in records
        ]
        folder = write_tables(tmp_path / delivery_id, {RAW_FLIGHTS: flights})
        incremental.append_delivery(
            store, Delivery.from_folder(spark, folder), delivery_id
        )

    def read_passengers():
        return rows(store.read(PASSENGER.name), "passenger_key", "passenger_id", "age")

    store = TableStore(spark, tmp_path / "store")
    initial_tables = {
        PASSENGER: [{"passenger_key": 5, "passenger_id": "old", "age": 50}]
    }
    incremental.initialise_store(
        store, Star.from_folder(spark, write_tables(tmp_path, initial_tables))
    )
    january_records = [
        (passenger_id, 11, 1)
        for passenger_id in ("old", "once", "again", "later", "UNKNOWN")
    ]
    append_flights(
        "first",
        ("early", 22, 2),
        *january_records,
        ("early", 11, 1),
        ("again", 33, None)
    )
    append_flights("second", ("later", 44, 1), ("again", 44, 1))
    passengers_before = read_passengers()
    unaffected_folders = store.snapshot().folders(FACT.name)[::2]

    with pytest.raises(ConfigurationError, match="no records of delivery third"):
        withdraw_batch(store, Batch("third", "2025-01"))
    described_by = Dimension.described_by
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="3 by passenger"
    ):
        patch.setattr(
            Dimension, "described_by", lambda *args: described_by(*args).limit(0)
        )
        withdraw_batch(store, Batch("first", "2025-01"))
    assert read_passengers() == passengers_before

    assert [withdraw_batch(store, Batch("first", "2025-01")) for _ in range(2)] == [
        6,
        0,
    ]
    retained_passengers = [
        (0, None, None),
        (5, "old", 50),
        (6, "early", 22),
        (8, "again", 33),
    ]
    assert read_passengers() == [*retained_passengers, (9, "later", 44)]
    assert rows(store.read(FACT.name), "fact_id") == [(1,), (8,), (9,), (10,)]
    assert store.snapshot().folders(FACT.name)[::2] == unaffected_folders

    assert (
        withdraw_batch(store, Batch("second", "2025-01")) == 2
        and read_passengers() == retained_passengers
    )
    remaining_batches = rows(list_batches(store.snapshot()))
    assert remaining_batches == [("first", "2025-02", 1), ("first", "undated", 1)]
