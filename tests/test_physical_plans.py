"""Tests for the physical plan properties that keep queries fast at scale."""

import re

import pytest

from aeromart.operators import numbering
from aeromart.plans import star
from aeromart.plans.etl import facts
from aeromart.queries import QUERIES


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


@pytest.fixture
def final_plan(verbose_spark, sample_dir, capsys):
    def get_final_plan(query_name):
        result_df = QUERIES[query_name](verbose_spark, sample_dir)
        result_df.collect()
        result_df.explain()
        plan = capsys.readouterr().out
        return plan[: plan.rfind("== Initial Plan ==")]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "cube_time_status",
        "cube_geo_status",
        "cube_navaid_geo_status",
        "cube_passenger_status",
        "disruption_rate_leaders",
        "status_mix_by_period",
        "busiest_airports_status_mix",
        "navaid_performance_by_level",
        "segment_status_mix",
        "strongest_segments",
    ],
)
def test_facts_are_scanned_once_and_aggregated_before_expand(final_plan, name):
    plan = final_plan(name)
    (scan,) = re.finditer(r"FileScan parquet .*dw_fact", plan)
    above_scan = plan[: scan.start()]
    assert above_scan.rfind("HashAggregate") > above_scan.rfind("Expand")
    assert "first_name" not in plan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "disruption_rate_leaders",
        "navaid_performance_by_level",
        "navaid_upgrade_priorities",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(name))


@pytest.mark.parametrize(
    "name", ["integrate_flight_records", "arrival_code_audit", "join_fanout_audit"]
)
def test_cleaning_expressions_are_not_pushed_into_flight_scan_filters(final_plan, name):
    (scan,) = re.findall(r"FileScan parquet .*raw_flights.*", final_plan(name))
    assert "regexp_replace" not in scan


@pytest.mark.parametrize(
    "name", ["stage_flights", "integrate_flight_records", "repeated_flight_records"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    QUERIES[name](session, sample_dir).explain("codegen")
    code = capsys.readouterr().out
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_materialized_plans(monkeypatch, module):
    """Patch ``module.materialize`` to record each physical plan in the returned list."""
    plans, original = [], module.materialize
    monkeypatch.setattr(
        module, "materialize", lambda df: plans.append(plan_text(df)) or original(df)
    )
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "disruption_rate_leaders",
        "disruption_volume_leaders",
        "disruption_rate_intervals",
        "navaid_adjusted_risk",
        "cube_geo_status",
    ],
)
def test_facts_are_aggregated_before_shuffle_join_with_airports(
    shuffling_spark, small_dir, name
):
    """Facts are the left side of every join, so nodes printed before their scan are ancestors."""
    plan = plan_text(QUERIES[name](shuffling_spark, small_dir))
    above_agg, _, below_agg = plan[: plan.index("FileScan")].rpartition("HashAggregate")
    assert "Join [airport_key" in above_agg
    assert not re.search(r"Join \[airport_key|hashpartitioning\(airport_key", below_agg)


def test_star_schema_samples_hot_keys_once(shuffling_spark, small_dir, monkeypatch):
    calls, original = [], star.sample_hot_keys
    monkeypatch.setattr(
        star, "sample_hot_keys", lambda *args: calls.append(1) or original(*args)
    )
    QUERIES["analysis_base"](shuffling_spark, small_dir)
    assert len(calls) == 1


def test_flights_are_shuffled_by_airport_only_once(
    shuffling_spark, small_dir, monkeypatch
):
    fact_plans = capture_materialized_plans(monkeypatch, facts)
    numbering_plans = capture_materialized_plans(monkeypatch, numbering)
    df = QUERIES["build_fact_flights"](shuffling_spark, small_dir)
    flight_grain_plans = [
        p
        for p in (*fact_plans, *numbering_plans, plan_text(df))
        if "passenger_lookup_key" in p
    ]
    above_scans = "".join(plan[: plan.index("FileScan")] for plan in flight_grain_plans)
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)", above_scans)
    assert [key for key in shuffle_keys if "airport" in key] == ["stated_airport"]
