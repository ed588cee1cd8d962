"""Tests for broadcast key sets, using Python sets as the reference."""

import random

import pytest

from aeromart.operators import key_sets
from aeromart.operators.key_sets import key_set
from tests.support.comparison import sort_rows, rows
from tests.support.tables import create_df

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1]
KEY_SET_CASES = {
    "none": [],
    "only null": [None],
    "sparse": [
        *BOUNDARY_VALUES,
        *BOUNDARY_VALUES,
        None,
        *random.Random(1).sample(range(-700, 700), 90),
    ],
    "whole words": list(range(-128, 256)),
    "with gaps": [
        key for key in range(-500, 650) if key not in (-1, 63, *range(128, 200))
    ],
    "at the top": list(range(2**63 - 200, 2**63)),
}


def keys(spark, values):
    return create_df(spark, "id bigint", [(value,) for value in values])


@pytest.mark.parametrize("held", KEY_SET_CASES.values(), ids=KEY_SET_CASES)
def test_membership_is_exact(spark, held):
    probe_keys = [*range(-800, 800), *BOUNDARY_VALUES, 2**63 - 201, 2**63 - 200, None]
    flagged_df = key_set(keys(spark, held), "id").mark(
        keys(spark, probe_keys), "id", "found"
    )
    members = set(held) - {None}
    assert rows(flagged_df) == sort_rows((key, key in members) for key in probe_keys)


def test_contiguous_keys_compress_to_two_rows(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "MAX_LISTED_WORDS", 2)
    surrogate_keys = key_set(spark.range(1, 3_000_001), "id")
    assert surrogate_keys.listed.count() == 2
    probe_df = keys(spark, [0, 1, 70_000, 3_000_000, 3_000_001, None])
    assert rows(surrogate_keys.keep(probe_df, "id")) == [(1,), (70_000,), (3_000_000,)]


def test_sparse_keys_over_size_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "MAX_LISTED_WORDS", 10)
    assert key_set(spark.range(0, 11 * 64, 2), "id") is None
