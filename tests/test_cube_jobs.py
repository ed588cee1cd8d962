"""Tests for materialized cubes and the business question reports built from them."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from aeromart import schemas
from aeromart.jobs.cubes import (
    create_analysis_view,
    export_answers,
    refresh_cubes,
    read_cubes,
)
from aeromart.plans.cubes.definitions import TIME_CUBE
from aeromart.plans.cubes.reconciliation import level_totals
from aeromart.plans.reports.questions import NAVAID_PERFORMANCE, ReportSettings
from aeromart.plans.star import Star
from aeromart.sources.catalog import CatalogSchema
from aeromart.sql_statements import load_statements
from tests.support.comparison import assert_matches_sql, rows
from tests.support.exports import read_csv_folder
from tests.support.stops import Stop, drop_catalog_entries, stopping_at_commit

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def schema(spark, small_dir, awkward_dir, tmp_path_factory):
    """Return a schema with cubes built from one dataset and then refreshed from another."""
    schema = CatalogSchema(spark, "cubes", str(tmp_path_factory.mktemp("cubes")))
    for data_dir in (small_dir, awkward_dir):
        for table in schemas.STAR_TABLES:
            schema.save(table.name, Star.from_folder(spark, data_dir).table(table))
        refresh_cubes(schema)
    return schema


def test_analysis_view_matches_reference_sql(schema, awkward_dir):
    assert_matches_sql(
        schema.read("analysis_base"), STATEMENTS["analysis_base"], awkward_dir
    )


@pytest.mark.parametrize("managed", [False, True])
def test_refresh_keeps_old_cubes_until_commit(spark, small_dir, tmp_path, managed):
    def open_schema():
        return CatalogSchema(
            spark, f"editions_{managed}", None if managed else str(tmp_path)
        )

    def get_distinct_totals():
        return set(rows(level_totals(read_cubes(open_schema())), "total_records"))

    star = Star.from_folder(spark, small_dir)
    refresh_cubes(open_schema(), star.with_facts(star.fact.where("fact_id % 2 = 0")))
    (old_total,) = get_distinct_totals()
    with stopping_at_commit(), pytest.raises(Stop):
        refresh_cubes(open_schema(), star)
    assert get_distinct_totals() == {old_total}
    if not managed:
        drop_catalog_entries(spark, f"editions_{managed}")
        assert get_distinct_totals() == {old_total}
    refresh_cubes(open_schema(), star)
    (new_total,) = get_distinct_totals()
    assert new_total > old_total


def test_analysis_view_spreads_skewed_airport_key_across_partitions(
    spark, small_dir, tmp_path
):
    """Only the airport dimension is too large to broadcast, so its join sets the partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    star = Star.from_folder(session, small_dir)
    facts_df = star.split_facts()[0].selectExpr("*", "explode(sequence(0, 29)) AS copy")
    facts_df = facts_df.withColumn("fact_id", expr("fact_id * 30 + copy"))
    facts_df = facts_df.withColumn(
        "airport_key", expr("if(copy < 10, 7, fact_id % 5000)")
    ).drop("copy")
    airports_df = session.range(200_000).selectExpr(
        "id AS airport_key", "uuid() AS airport_name"
    )
    airports_df = (
        star.table(schemas.AIRPORT)
        .limit(0)
        .unionByName(airports_df, allowMissingColumns=True)
    )
    overrides = {schemas.FACT: facts_df, schemas.AIRPORT: airports_df}
    schema = CatalogSchema(session, "hot_view", str(tmp_path))
    for table in schemas.STAR_TABLES:
        schema.save(table.name, overrides.get(table, star.table(table)))

    create_analysis_view(schema)
    partition_counts = (
        schema.read("analysis_base").groupBy(spark_partition_id()).count().collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert (
        sum(sizes) == facts_df.count()
        and len(sizes) == 16
        and max(sizes) < sum(sizes) / 5
    )


def test_exports_respect_report_settings_and_sort_order(schema, tmp_path):
    export_answers(read_cubes(schema), str(tmp_path))
    export_answers(
        read_cubes(schema), str(tmp_path), ReportSettings(top_k=2, min_records=1)
    )
    _, top_rows = read_csv_folder(tmp_path / "bq1")
    assert [row[:2] for row in top_rows] == [
        (g, n) for g in ("Country", "Region") for n in "12"
    ]
    _, airport_rows = read_csv_folder(tmp_path / "bq3")
    assert [row[4] for row in airport_rows[:3]] == ["On Time", "Delayed", "Cancelled"]


def test_top_k_does_not_limit_continents(schema):
    cube_df = schema.read(NAVAID_PERFORMANCE.cube.name)
    report_df = NAVAID_PERFORMANCE.from_cube(cube_df, ReportSettings(top_k=1))
    levels = [
        level for level, _ in set(rows(report_df, "hierarchy_level", "hierarchy_name"))
    ]
    assert levels.count("Continent") > levels.count("Airport") == 1
