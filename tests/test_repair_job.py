"""Placeholders recover orphaned facts and are replaced by late-arriving dimension members."""

import pytest

from aeromart import schemas
from aeromart.errors import DataQualityError
from aeromart.jobs import incremental, repair
from aeromart.plans.star import Star
from aeromart.sources.store import TableStore
from tests.support.comparison import rows
from tests.support.stops import Stop, stopping_at_commit
from tests.support.tables import create_table_df

AIRPORTS = schemas.AIRPORT


def small_store(spark, folder, airports=({"airport_name": "Here"},)):
    """Create a store with key 1 in each dimension and orphaned facts (airports 0, 7; passenger 5)."""
    key_overrides = [
        {},
        {"airport_key": 7},
        {"airport_key": 7, "passenger_key": 5},
        {"airport_key": 0},
    ]
    facts = [
        {**{table.key: 1 for table in schemas.DIMENSIONS}, **override}
        for override in key_overrides
    ]
    tables = {schemas.FACT: facts, AIRPORTS: airports}
    store = TableStore(spark, folder)
    incremental.initialise_store(
        store, Star(lambda t: create_table_df(spark, t, tables.get(t, [{}])))
    )
    return store


def airport_names(store):
    return rows(store.read(AIRPORTS.name), "airport_key", "airport_name")


def test_repair_is_atomic_and_idempotent(spark, tmp_path):
    store = small_store(spark, tmp_path)
    with stopping_at_commit(), pytest.raises(Stop):
        repair.add_placeholders(store)
    assert airport_names(store) == [(1, "Here")]
    for _ in range(2):
        placeholders = rows(repair.add_placeholders(store))
        assert placeholders == [
            ("dim_airport", 0, 1),
            ("dim_airport", 7, 2),
            ("dim_passenger", 5, 1),
        ]
        assert airport_names(store) == [
            (0, "Unknown Airport"),
            (1, "Here"),
            (7, "Unknown Airport"),
        ]
    recovered_df = repair.get_recovered_facts(store.snapshot())
    assert rows(recovered_df, "fact_id", "placeholder_count") == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]


def test_late_arriving_member_replaces_only_its_placeholder(spark, tmp_path):
    def load_late_members(*members):
        records = [{"airport_key": key, "airport_name": name} for key, name in members]
        repair.replace_placeholders(
            store, AIRPORTS, create_table_df(spark, AIRPORTS, records)
        )

    store = small_store(spark, tmp_path)
    repair.add_placeholders(store)
    with pytest.raises(DataQualityError, match="have key 7"):
        load_late_members((7, "Late"), (7, "Other"))
    load_late_members((7, "Late"), (7, "Late"), (1, "Renamed"), (8, "Unused"))
    assert airport_names(store) == [(0, "Unknown Airport"), (1, "Here"), (7, "Late")]
    assert rows(store.read(repair.PLACEHOLDERS)) == [
        ("dim_airport", 0, 1),
        ("dim_passenger", 5, 1),
    ]
    assert rows(
        repair.get_recovered_facts(store.snapshot()), "fact_id", "airport_name"
    ) == [
        (3, "Late"),
        (4, "Unknown Airport"),
    ]


def test_repair_fails_on_duplicate_dimension_key(spark, tmp_path):
    store = small_store(spark, tmp_path, airports=[{"airport_key": 1}] * 2)
    with pytest.raises(DataQualityError, match="5 of 4 facts"):
        repair.add_placeholders(store)
    assert not store.snapshot().has_table(repair.PLACEHOLDERS)
