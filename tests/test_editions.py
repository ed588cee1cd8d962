"""Tests for atomic publishing: SQL readers always see a schema's tables from a single edition."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import count

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from aeromart.jobs.cubes import refresh_cubes
from aeromart.plans.cubes.definitions import CUBES
from aeromart.plans.star import Star
from aeromart.sources.catalog import CatalogSchema
from tests.support.comparison import rows
from tests.support.stops import (
    Stop,
    after_each_catalog_statement,
    drop_catalog_entries,
    stopping_at_catalog_statement,
    stopping_at_commit,
)


def publish(schema, value, tables="ab"):
    with schema.new_edition() as edition:
        for table in tables:
            edition.write(table, schema.spark.range(value, value + 1, numPartitions=1))


def values(spark, schema_name, tables="ab"):
    subqueries = ", ".join(
        f"(SELECT id FROM {schema_name}.{table})" for table in tables
    )
    return tuple(spark.sql(f"SELECT {subqueries}").first())


def test_cubes_stay_consistent_after_crash_at_any_statement(spark, small_dir, tmp_path):
    def get_total_records():
        """Return the record total of the published cubes, failing if they disagree."""
        totals_query = " UNION ALL ".join(
            f"SELECT sum(total_records) / {len(cube.levels)} FROM stopped.{cube.name}"
            for cube in CUBES
        )
        ((total,),) = set(rows(spark.sql(totals_query)))
        return total

    schema = CatalogSchema(spark, "stopped", str(tmp_path))
    star = Star.from_folder(spark, small_dir)
    valid_facts_df = star.split_facts()[0]
    refresh_cubes(schema, star.with_facts(valid_facts_df.limit(10)))
    for committed in (False, True):
        with stopping_at_commit(committed=committed), pytest.raises(Stop):
            refresh_cubes(schema, star.with_facts(valid_facts_df.limit(20)))
        assert get_total_records() == 10

    for statement_count in count():
        previous_total = get_total_records()
        with stopping_at_catalog_statement(statement_count), suppress(Stop):
            refresh_cubes(
                schema, star.with_facts(valid_facts_df.limit(30 + statement_count))
            )
            break
        assert get_total_records() in (previous_total, 30 + statement_count)
    assert (statement_count, get_total_records()) == (1, 31)


def test_concurrent_reader_never_sees_mixed_editions(spark):
    schema = CatalogSchema(spark, "busy")
    reader = spark.newSession()
    seen = set()
    publish(schema, 0)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [publish(schema, value) for value in range(1, 7)]
        )
        while not write_future.done():
            seen.add(values(reader, "busy"))
        write_future.result()
    assert (
        len(seen) > 1
        and all(a == b for a, b in seen)
        and values(reader, "busy") == (6, 6)
    )


def test_new_tables_become_readable_atomically(spark):
    def is_readable(table):
        with suppress(AnalysisException, SparkRuntimeException):
            return spark.table(f"growing.{table}").collect() is not None
        return False

    schema = CatalogSchema(spark, "growing")
    states = []
    publish(schema, 1, "a")
    with after_each_catalog_statement(
        lambda: states.append("".join(filter(is_readable, "abc")))
    ):
        publish(schema, 2, "bc")
    assert states == ["a"] * 3 + ["abc"] and values(spark, "growing", "abc") == (
        1,
        2,
        2,
    )


def test_failed_edition_stays_unpublished_and_is_listed_as_unused(spark, tmp_path):
    schema = CatalogSchema(spark, "audited", str(tmp_path))
    publish(schema, 1)
    read_snapshot = schema.snapshot()
    with pytest.raises(Stop), schema.new_edition() as edition:
        edition.write("a", spark.range(2, 3))
        raise Stop
    publish(schema, 3, "b")
    assert values(spark, "audited") == (1, 3) and rows(read_snapshot("b")) == [(1,)]
    unused = [
        folder.rpartition("_editions/")[2] for folder in schema.unused_tables().values()
    ]
    assert unused == ["000001/b", "000002/a"]

    drop_catalog_entries(spark, "audited")
    CatalogSchema(spark, "audited", str(tmp_path))
    assert values(spark, "audited") == (1, 3)


def test_opening_schema_completes_interrupted_publish(spark):
    schema = CatalogSchema(spark, "due")
    publish(schema, 1)
    with stopping_at_commit(committed=True), pytest.raises(Stop):
        publish(schema, 2)
    assert values(spark, "due") == (1, 1)
    CatalogSchema(spark, "due")
    assert values(spark, "due") == (2, 2)


def test_crash_during_table_registration_loses_no_partitions(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "id % 2 AS level")
    CatalogSchema(spark, "written", str(tmp_path)).save("a", df, ["level"])
    with stopping_at_catalog_statement(0), pytest.raises(Stop):
        CatalogSchema(spark, "refilled", str(tmp_path))
    assert rows(CatalogSchema(spark, "refilled", str(tmp_path)).read("a")) == rows(df)


def test_unversioned_table_stays_readable_until_replaced_by_edition(spark):
    schema = CatalogSchema(spark, "adopting")
    spark.range(7, 8).write.saveAsTable("adopting.a")
    with stopping_at_commit(), pytest.raises(Stop):
        publish(schema, 8)
    assert values(spark, "adopting", "a") == (7,)
    publish(schema, 9)
    schema.save("b", spark.range(10, 11))
    assert values(spark, "adopting") == (9, 10)


def test_published_table_supports_schema_evolution_pruning_and_pushdown(spark):
    schema = CatalogSchema(spark, "pruned")
    publish(schema, 1)
    df = spark.range(4).selectExpr("string(id) AS id", "id AS n", "id % 2 AS level")
    with schema.new_edition() as edition:
        edition.write("a", df, ["level"])
    assert schema.read("a").dtypes == df.dtypes

    result_df = spark.sql("SELECT n FROM pruned.a WHERE level = 1 AND n > 1")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert rows(result_df) == [(3,)] and plan.count("FileScan") == 1
    assert "PartitionFilters: [isnotnull(level" in plan and "GreaterThan(n,1)" in plan
    assert "ReadSchema: struct<n:bigint>" in plan
