"""Bucketed joins and row numbering match their unbucketed equivalents without a shuffle."""

import random

import pytest

from aeromart.operators import stored_joins
from aeromart.operators.differences import count_changes
from aeromart.operators.key_sets import join_with_bitmap_filter
from aeromart.operators.stored_joins import (
    join_lookup_bucketed,
    number_stored_rows,
    store_bucketed,
)
from aeromart.sources.scratch import materialize
from tests.support.comparison import rows
from tests.support.shuffles import shuffled_columns
from tests.support.tables import create_df


@pytest.fixture(params=[256, 2], ids=["few buckets", "many buckets"])
def small_buckets(request, monkeypatch):
    monkeypatch.setattr(stored_joins, "BUCKET_BYTES", 60_000)
    monkeypatch.setattr(stored_joins, "MAX_UNSHUFFLED_BUCKETS", request.param)


def test_bucketed_join_handles_skewed_null_and_unmatched_keys(
    shuffling_spark, small_buckets
):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 > 0 THEN id % 500 END AS key"
    skewed_df = shuffling_spark.range(0, 8000, 1, 2).selectExpr("id", key_expr)
    lookup_df = shuffling_spark.range(400).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert store_bucketed(skewed_df, "key", spread_by="id").hot
    for how in ("left", "inner"):
        joined_df = join_lookup_bucketed(
            skewed_df, lookup_df, "key", how, spread_by="id"
        )
        assert not shuffled_columns(joined_df)
        assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    assert not shuffling_spark.catalog.listTables(pattern="aeromart_scratch*")


@pytest.mark.parametrize("count", [0, 1, 9000])
def test_row_numbers_are_ordered_by_position(shuffling_spark, small_buckets, count):
    positions = [
        2**63 - 1,
        -(2**63),
        *range(2**60, 2**60 + 2000),
        *range(-9000, 40000, 7),
    ][:count]
    random.Random(1).shuffle(positions)
    positions_df = create_df(
        shuffling_spark, "position bigint", [(position,) for position in positions]
    )
    numbered_df = number_stored_rows(
        materialize(positions_df), "position", "n", after=2**40
    )
    expected = list(enumerate(sorted(positions), start=2**40 + 1))
    assert sorted(rows(numbered_df, "n", "position")) == expected


def test_changes_are_counted_without_shuffling_rows(shuffling_spark):
    ddl = "level string, id bigint, value string"
    unchanged_rows = [(None, None, None), ("a", 1, "x")]
    before_df = create_df(
        shuffling_spark,
        ddl,
        [*unchanged_rows, ("a", None, None), ("a", 2, "x"), ("b", 2, "x")],
    )
    after_df = create_df(
        shuffling_spark, ddl, [*unchanged_rows, ("a", None, "y"), ("c", 2, None)]
    )
    changes_df = count_changes(before_df, after_df, ["level", "id"])
    assert not shuffled_columns(changes_df) & {"old", "new", "value"}
    assert rows(changes_df) == [(5, 4, 2, 1, 1)]


def test_unmatched_rows_are_filtered_before_shuffle(shuffling_spark):
    large_df = materialize(
        shuffling_spark.range(5000).selectExpr("'a' AS batch", "id", "-id AS wide")
    )
    small_df = create_df(
        shuffling_spark, "batch string, id bigint", [("a", 3), ("b", 4), ("a", None)]
    )
    joined_df = join_with_bitmap_filter(small_df, large_df, ["batch", "id"])
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin"
        in plan[: plan.index("FileScan")].rpartition("Exchange hash")[2]
    )
    assert rows(joined_df) == [("a", 3, -3)]
