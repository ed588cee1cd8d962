"""Tests for table storage layouts, shuffle avoidance and data skipping."""

import re

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, lit, nullif

from aeromart.jobs.cubes import create_analysis_view, refresh_cubes
from aeromart.operators import key_sets
from aeromart.plans import star as star_module
from aeromart.plans.cubes.definitions import (
    GEOGRAPHY_CUBE,
    NAVAID_CUBE,
    PASSENGER_CUBE,
    TIME_CUBE,
)
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT, FACT, PASSENGER
from aeromart.sources.catalog import CatalogSchema
from aeromart.sql_statements import load_statements
from tests.support.comparison import assert_matches_sql, rows

PARTITIONS = 16


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with automatic broadcast joins and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    return session


def shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize("keys_are_dense", [True, False])
def test_passenger_lookup_avoids_shuffle_when_keys_are_dense(
    shuffling_spark, awkward_dir, monkeypatch, keys_are_dense
):
    if not keys_are_dense:
        monkeypatch.setattr(key_sets, "MAX_LISTED_WORDS", 0)
    star = Star.from_folder(shuffling_spark, awkward_dir)
    cube_df = TIME_CUBE.build(star)
    for df in (cube_df, star.checked_facts()):
        assert (PASSENGER.key in shuffle_keys(df)) != keys_are_dense
    assert_matches_sql(cube_df, load_statements()[TIME_CUBE.name], awkward_dir)


@pytest.mark.parametrize(
    "cube", [TIME_CUBE, PASSENGER_CUBE], ids=lambda cube: cube.name
)
@pytest.mark.parametrize("few_are_missing", [True, False])
def test_airport_lookup_avoids_shuffle_when_few_keys_are_missing(
    shuffling_spark, awkward_dir, monkeypatch, cube, few_are_missing
):
    if not few_are_missing:
        monkeypatch.setattr(star_module, "MAX_MISSING_AIRPORTS", 1)
    cube_df = cube.build(Star.from_folder(shuffling_spark, awkward_dir))
    assert (AIRPORT.key in shuffle_keys(cube_df)) != few_are_missing
    assert_matches_sql(cube_df, load_statements()[cube.name], awkward_dir)


def test_null_key_matches_no_airport(shuffling_spark, awkward_dir):
    star = Star.from_folder(shuffling_spark, awkward_dir)
    null_key_columns = {AIRPORT.key: nullif(col(AIRPORT.key), lit(3))}
    star = star.with_facts(
        star.fact.where("airport_key = 3").withColumns(null_key_columns)
    )
    star = star.with_table(AIRPORT, star.table(AIRPORT).withColumns(null_key_columns))
    assert star.flatten([FACT.key], require=[AIRPORT]).isEmpty()
    assert all(
        AIRPORT.key in keys for (keys,) in rows(star.checked_facts(), "failed_keys")
    )


def test_country_filter_skips_most_rows_in_level_partition(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "48")
    schema = CatalogSchema(session, "clustered", str(tmp_path))
    refresh_cubes(schema, Star.from_folder(session, sample_dir))

    for cube in (GEOGRAPHY_CUBE, NAVAID_CUBE):
        partition = ds.dataset(
            tmp_path / f"_editions/000001/{cube.name}/geography_level=Airport"
        )
        files, scan_fractions = list(partition.get_fragments()), []
        for country in partition.to_table()["country_name"].unique():
            filtered_files = [
                file.subset(ds.field("country_name") == country) for file in files
            ]
            rows_read = sum(
                group.num_rows for file in filtered_files for group in file.row_groups
            )
            scan_fractions.append(rows_read / partition.count_rows())
        assert len(files) > 16 and sum(scan_fractions) / len(scan_fractions) < 0.1
