"""Tests for the generic DataFrame operators against pure Python reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, lit, spark_partition_id

from aeromart.operators import components
from aeromart.operators import joins
from aeromart.operators.joins import join_lookup, sample_hot_keys, anti_join_keys
from aeromart.operators.keyed import first_per_key, last_per_key, most_frequent, tally
from aeromart.operators.kmeans import refine_clusters
from aeromart.operators.numbering import number_rows
from aeromart.operators.ranking import rank_by_count
from aeromart.operators.rollups import cube_levels, rollup_levels, roll_up
from aeromart.operators.sizing import fits_broadcast, repartition_small_input
from aeromart.sources.scratch import materialize
from tests.support.comparison import sort_rows, rows
from tests.support.tables import create_df


def test_first_and_last_per_key_return_entire_rows(spark):
    records = [
        (5, "a", None),
        (1, "a", "early"),
        (3, "a", "middle"),
        (2, None, "x"),
        (4, "b", "b"),
    ]
    df = create_df(spark, "src_pos bigint, code string, name string", records)
    assert rows(first_per_key(df, "code")) == [("a", 1, "early"), ("b", 4, "b")]
    assert rows(last_per_key(df, "code")) == [("a", 5, None), ("b", 4, "b")]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_first_occurrence(spark):
    values = [None, None, None, "LO", "HI", "HI", "LO"]
    counts = tally(
        create_df(spark, "src_pos bigint, usage string", enumerate(values)), "usage"
    )
    assert counts.agg(most_frequent("usage")).first()[0] == "LO"


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_row_numbers_are_consecutive_across_partitions(shuffling_spark, count):
    positions = random.Random(1).sample(range(-(2**61), 2**61), count)
    df = create_df(shuffling_spark, "position bigint", [(p,) for p in positions])
    expected = [(p, n) for n, p in enumerate(sorted(positions), start=2**40 + 1)]
    assert rows(number_rows(df, ["position"], "n", after=2**40)) == expected


def test_row_numbers_are_stable_across_task_retries(shuffling_spark):
    def fail_once(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose.")
        yield from batches

    df = shuffling_spark.range(50_000, numPartitions=2).mapInArrow(
        fail_once, "id bigint"
    )
    numbered_df = number_rows(df, [desc("id")], "n")
    assert rows(numbered_df) == [
        (position, 50_000 - position) for position in range(50_000)
    ]


@pytest.fixture
def skewed(shuffling_spark):
    """Return skewed rows: a third share a hot key, a third have null keys, some are unmatched."""
    return shuffling_spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling_spark, skewed, how):
    lookup_df = shuffling_spark.range(20_000).selectExpr(
        "nullif(id, 0) AS k", "-id AS value"
    )
    # Duplicate these rows so both hot keys clearly exceed the average size of the three partitions.
    skewed = skewed.union(skewed.where("k <=> 7 OR k IS NULL"))
    joined_df = join_lookup(skewed, lookup_df, "k", how, spread_by="id")
    assert len(sample_hot_keys(skewed, ["k"], "id")["k"]) == 2
    assert rows(joined_df) == rows(skewed.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(90_000).selectExpr(
        "id", "array(7, NULL, id)[int(id % 3)] AS k"
    )
    lookup_df = session.range(90_000).selectExpr("id AS k", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "k", spread_by="id")
    sizes = Counter(
        r.task for r in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(sizes.values()) < 90_000 / 8


def test_only_hot_keys_get_salt_buckets_proportional_to_frequency(spark):
    facts = spark.range(400_000).selectExpr(
        "id", "id % 40 AS even", "array(1, 1, 2, id)[int(id % 4)] AS skewed"
    )
    hot_keys = sample_hot_keys(facts, ["even", "skewed"], spread_by="id")
    hash1, hash2 = spark.sql("SELECT xxhash64(1L), xxhash64(2L)").first()
    assert hot_keys["even"] == {}
    assert hot_keys["skewed"] == {
        hash1: pytest.approx(16, abs=1),
        hash2: pytest.approx(8, abs=1),
    }


def test_join_counted_salts_hot_keys_without_sampling(shuffling_spark, monkeypatch):
    monkeypatch.delattr(joins, "sample_hot_keys")
    skewed_df = shuffling_spark.range(3000).selectExpr(
        "id", "if(id % 4 = 0, id, 7) AS k"
    )
    counts_df = skewed_df.groupBy("k").count()
    joined_df = joins.join_counted(
        skewed_df, counts_df, "k", count="count", spread_by="id"
    )
    assert rows(joined_df) == rows(skewed_df.join(counts_df, "k"))
    rows_with_partition_id = joined_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.k == 7}) > 1


def test_anti_join_runs_after_aggregation(shuffling_spark, skewed, capsys):
    existing_keys_df = shuffling_spark.range(8, 30_000).selectExpr("id AS k")
    new_keys_df = anti_join_keys(skewed.groupBy("k").count(), existing_keys_df, "k")
    new_keys_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftAnti") < plan.index("HashAggregate")
    assert rows(new_keys_df) == [(None, 10_000), (2, 1), (5, 1), (7, 10_000)]


def test_fits_broadcast_requires_known_size_within_threshold(spark, shuffling_spark):
    assert fits_broadcast(spark.range(1000).join(spark.range(1000), "id"))
    assert not fits_broadcast(spark.range(10**8).groupBy("id").count())
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    )
    assert not fits_broadcast(shuffling_spark.range(1))


def test_repartitions_only_underpartitioned_medium_inputs(spark):
    for unchanged_df in (spark.range(10), spark.range(10**7), spark.range(10**12)):
        assert repartition_small_input(unchanged_df, "id") is unchanged_df
    single_partition_df = spark.range(10**7, numPartitions=1)
    cores = spark.sparkContext.defaultParallelism
    assert (
        2 * repartition_small_input(single_partition_df, "id").rdd.getNumPartitions()
        >= cores
    )


def test_rollup_levels_distinguish_subtotal_nulls_from_data_nulls(spark):
    df = create_df(
        spark, "year int, quarter string, n int", [(1, None, 2), (1, "Q1", 3)]
    )
    levels = rollup_levels("All", {"Year": ["year"], "Quarter": ["quarter"]})
    assert rows(roll_up(df, levels, "level", [F.sum("n").alias("n")])) == [
        ("All", None, None, 5),
        ("Quarter", 1, None, 2),
        ("Quarter", 1, "Q1", 3),
        ("Year", 1, None, 5),
    ]


def test_cube_levels_are_keyed_by_grouping_id():
    assert cube_levels(["a", "b"]) == {0: ("a", "b"), 1: ("a",), 2: ("b",), 3: ()}


def test_rank_by_count_assigns_same_rank_to_ties(shuffling_spark):
    rng = random.Random(2)
    records = [
        (i, rng.choice(["a", "a", "b", None]), rng.randrange(6)) for i in range(300)
    ]
    df = create_df(shuffling_spark, "id int, parent string, n bigint", records)
    expected = [
        (
            row_id,
            1 + sum(m > n for _, p, m in records if p == parent),
            sum(m for _, p, m in records if p == parent),
        )
        for row_id, parent, n in records
    ]
    assert (
        rows(rank_by_count(df, ["parent"], "n", ["n"]), "id", "rank", "group_n")
        == expected
    )


def test_connected_components_converge_quickly_on_chain_and_hub_graphs(
    spark, monkeypatch
):
    chain = [(n, n + 1) for n in range(499)]
    hub = [(n, 1000) for n in range(1001, 1400)]
    edges = create_df(spark, "a int, b int", [*chain, *hub, *hub[:5], (2000, 2000)])
    expected = [set(range(500)), set(range(1000, 1400)), {2000}, {3000}]
    nodes = create_df(
        spark, "node int", [(n,) for component in expected for n in component]
    )
    calls = []
    monkeypatch.setattr(
        components, "materialize", lambda df: calls.append(df) or materialize(df)
    )

    components_df = components.with_connected_component(nodes, "node", edges)
    members = components_df.groupBy("component").agg(collect_set("node")).collect()
    assert sorted((set(node_ids) for _, node_ids in members), key=min) == expected
    assert len(calls) < 2 * 20


CORNERS = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0), (0.1, 0.1)]


@pytest.mark.parametrize("distinct", range(6))
def test_kmeans_fills_empty_clusters_after_degenerate_init(spark, distinct):
    points = create_df(spark, "x double, y double", CORNERS[:distinct] * 3)
    result = rows(refine_clusters(points, ["x", "y"], lit(0), clusters=4))
    assert {cluster for _, _, cluster, _ in result} == set(range(min(4, distinct)))
    assert len({row[:3] for row in result}) == distinct
    assert sort_rows(row[:2] for row in result) == sort_rows(CORNERS[:distinct] * 3)
    for x, y, cluster, distance in result:
        centroid = np.mean([row[:2] for row in result if row[2] == cluster], axis=0)
        assert distance == pytest.approx(np.linalg.norm((x, y) - centroid), abs=1e-12)
