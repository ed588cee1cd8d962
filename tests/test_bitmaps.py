"""Tests that compare bitmap-based key validation with exact per-key counts."""

import random
from collections import Counter

import pytest

from aeromart.operators import bitmaps
from aeromart.schemas import COUNTRY, FACT
from tests.support.comparison import sort_rows, rows
from tests.support.tables import create_df

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]


def keys(spark, entries):
    return create_df(spark, "table_name string, key bigint", entries).repartition(3)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_finds_null_duplicate_and_missing_keys(
    shuffling_spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bitmaps, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    primary_keys = [(rng.choice("ab"), rng.randrange(-900, 900)) for _ in range(400)]
    primary_keys += [("a", key) for key in BOUNDARY_VALUES] * 2 + [
        ("a", None),
        ("c", 1),
    ]
    foreign_keys = [
        (name, key)
        for name in "ab"
        for key in [*BOUNDARY_VALUES, None, *range(-200, 200, 3)]
    ]
    bitmap_df = bitmaps.build_key_bitmaps(
        keys(shuffling_spark, primary_keys), keys(shuffling_spark, foreign_keys)
    )

    counts = Counter(primary_keys)
    invalid_keys = [
        (*entry, n) for entry, n in counts.items() if n > 1 or entry[1] is None
    ]
    assert rows(
        bitmaps.find_null_or_duplicate_keys(
            keys(shuffling_spark, primary_keys), bitmap_df
        )
    ) == sort_rows(invalid_keys)
    assert rows(bitmaps.find_missing_keys(bitmap_df)) == sort_rows(
        set(foreign_keys) - set(primary_keys)
    )


def test_dense_keys_shuffle_one_row_per_64_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keys_df = session.range(640_000, numPartitions=4).selectExpr(
        "'a' AS table_name", "id AS key"
    )
    bitmap_df = bitmaps.build_key_bitmaps(keys_df)
    assert (
        len(bitmap_df.collect()) == 10_000
        and bitmaps.find_null_or_duplicate_keys(keys_df, bitmap_df).isEmpty()
    )
    node = bitmap_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 10_000
