"""Test that each shard gets the global aggregates for its hashes, with or without shard groups."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aeromart.llm import census
from aeromart.llm.census import GlobalAggregate, PartialAggregate
from aeromart.llm.jaccard_join import group_similar_texts
from aeromart.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support.comparison import sort_rows, rows

SHARDS = 60
COMMON_HASHES = np.array([0, 2**63, 2**64 - 1], np.uint64)


def shard_contents():
    """Return (hashes, values) per shard. The last is empty; the rest include ``COMMON_HASHES``."""
    rng = np.random.default_rng(1)
    pool = rng.integers(2**64, size=5000, dtype=np.uint64)
    shard_hashes = [
        np.append(rng.choice(pool, 150), COMMON_HASHES) for _ in range(SHARDS - 1)
    ]
    return [
        (hashes, rng.integers(1, 1000, len(hashes)))
        for hashes in [*shard_hashes, pool[:0]]
    ]


@pytest.mark.parametrize(
    ("combine", "district_shards"), [(np.add, SHARDS), (np.add, 13), (np.minimum, 1)]
)
def test_aggregates_totals_across_all_shards(
    spark, monkeypatch, combine, district_shards
):
    monkeypatch.setattr(census, "DISTRICT_SHARDS", district_shards)
    global_agg = GlobalAggregate(SHARDS, combine)
    contents = shard_contents()
    partials = [
        PartialAggregate(hashes, values, combine) for hashes, values in contents
    ]
    slices = pa.concat_tables(
        global_agg.slices(*entry) for entry in enumerate(partials)
    )
    results = global_agg.replies(spark.createDataFrame(slices)).toArrow()

    values_by_hash = defaultdict(list)
    for hashes, values in contents:
        for hash_key, value in zip(hashes, values):
            values_by_hash[hash_key].append(value)
    for shard, (partial, (hashes, _)) in enumerate(zip(partials, contents)):
        totals = partial.totals(results.filter(results["shard"].to_numpy() == shard))
        assert totals.tolist() == [
            combine.reduce(values_by_hash[hash_key]) for hash_key in hashes
        ]


def test_hot_keys_do_not_cause_bucket_skew(monkeypatch):
    monkeypatch.setattr(census, "DISTRICT_SHARDS", 32)
    counts = GlobalAggregate(1000, np.add)
    partial = PartialAggregate(COMMON_HASHES, np.ones(3), np.add)
    slices = pa.concat_tables(
        counts.slices(shard, partial) for shard in range(counts.shards)
    )
    assert np.bincount(slices["bucket"]).max() == 32


def test_shard_grouping_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(census, "DISTRICT_SHARDS", 9)
    texts = [
        apply_random_edits(
            f"{generate_text(n % 9, 110)} {generate_text(99, 55)}", n, n % 4
        )
        for n in range(70)
    ]
    corpus = list(enumerate([*texts, None, "", "too short"]))
    docs = documents(spark, corpus)

    groups = group_similar_texts(docs, shard_bytes=2000).drop("text_id", "key")
    assert rows(groups) == sort_rows(brute_force.similar_groups(corpus))
    deduplicated = (
        remove_repeated_passages(docs, shard_bytes=2000).drop("removed").collect()
    )
    assert sort_rows((*row[:3], row.text.strip()) for row in deduplicated) == sort_rows(
        brute_force.without_repeats(corpus)
    )
