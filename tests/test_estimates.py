"""Tests for approximate query error bounds and for models against reference baselines."""

import math
from collections import Counter

import numpy as np
import pytest

from aeromart.plans.estimates import models, queries, sketches
from aeromart.plans.mining.baskets import STATUS_MINER
from aeromart.plans.star import Star
from aeromart.queries import QUERIES
from aeromart.sql_statements import load_statements
from tests.support.comparison import rows, run_sql

STATEMENTS = load_statements()
STATUSES = ("On Time", "Delayed", "Cancelled")


@pytest.fixture(params=["small_dir", "sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_passengers_within_tolerance(shuffling_spark, data_dir):
    _, exact = run_sql(STATEMENTS["exact_passengers_by_geography"], data_dir)
    approx_rows = rows(
        queries.approx_passengers_by_geography(shuffling_spark, data_dir)
    )
    estimates = {row[:-1]: row[-1] for row in approx_rows}
    assert len(approx_rows) == len(exact)
    assert all(
        abs(estimates[row[:-1]] - row[-1]) <= max(2, 0.05 * row[-1]) for row in exact
    )


def assert_heavy_hitters_found(estimates, exact):
    total_count = sum(exact.values())
    assert {code for code, n in exact.items() if n >= 0.005 * total_count} <= set(
        estimates
    )
    for code, estimate in estimates.items():
        assert exact[code] >= 0.004 * total_count
        assert abs(estimate - exact[code]) <= math.ceil(0.001 * total_count)


def test_approx_busiest_airports_finds_heavy_hitters(shuffling_spark, data_dir):
    _, exact = run_sql(STATEMENTS["exact_records_by_code"], data_dir)
    estimates = queries.approx_busiest_airports(shuffling_spark, data_dir)
    assert_heavy_hitters_found(dict(rows(estimates)), dict(exact))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    flights = spark.range(400_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 10 = 0 THEN NULL WHEN id % 3 = 0 THEN 'HUB' WHEN id % 131 = 0 THEN 'IN'
        WHEN id % 173 = 0 THEN 'OUT' ELSE string(id) END AS arrival_airport"""
    )
    exact = dict(flights.dropna().groupBy("arrival_airport").count().collect())
    estimates = dict(rows(sketches.busiest_codes(flights)))
    assert set(estimates) == {"HUB", "IN"}
    assert_heavy_hitters_found(estimates, exact)


def assert_rules_close(preview_df, data_dir):
    total = run_sql(STATEMENTS["status_baseline"], data_dir)[1][0][2]
    _, counts = run_sql(STATEMENTS["antecedent_counts"], data_dir)
    exact = {
        (items, rhs): (n / total, n / lhs_count)
        for items, _, rhs, n, lhs_count in counts
    }
    estimates = {(items, rhs): metrics for items, rhs, *metrics in rows(preview_df)}
    assert {rule for rule, (s, c) in exact.items() if s >= 0.012 and c >= 0.37} <= set(
        estimates
    )
    for rule, (support, confidence) in estimates.items():
        assert exact[rule][0] >= 0.008 and exact[rule][1] >= 0.31
        assert (
            abs(support - exact[rule][0]) <= 0.005
            and abs(confidence - exact[rule][1]) <= 0.03
        )


def test_rule_preview_within_tolerance(spark, data_dir):
    assert_rules_close(queries.approx_status_rules(spark, data_dir), data_dir)


def test_rule_preview_within_tolerance_on_large_fact_table(spark, sample_dir):
    """Replicate each fact row 500 times, with an unknown date key on half of the copies."""
    star = Star.from_folder(spark, sample_dir)
    copies = star.fact.repartition(8).selectExpr(
        "*", "explode(sequence(0, 499)) AS copy"
    )
    facts = copies.selectExpr(
        "* EXCEPT (fact_id, date_key, copy)",
        "fact_id * 500 + copy AS fact_id",
        "if(copy < 250, date_key, -1) AS date_key",
    )
    assert_rules_close(sketches.preview_rules(star.with_facts(facts)), sample_dir)


def test_probabilities_match_naive_bayes_trained_on_prior_years(spark, data_dir):
    columns, facts = run_sql(STATEMENTS["basket_facts"], data_dir)
    facts = [dict(zip(dict(columns), fact)) for fact in facts]
    facts = [fact for fact in facts if fact["flight_status"] in STATUSES]
    max_year = max(fact["year"] for fact in facts)
    training = [fact for fact in facts if fact["year"] < max_year]
    features = {
        name: len({fact[name] for fact in facts}) for name in STATUS_MINER.attributes
    }
    class_counts = Counter(fact["flight_status"] for fact in training)
    counts = Counter(
        (f["flight_status"], name, f[name]) for f in training for name in features
    )

    def joint_score(fact, status):
        likelihoods = [
            (counts[status, name, fact[name]] + 1)
            / (class_counts[status] + cardinality)
            for name, cardinality in features.items()
        ]
        return (class_counts[status] + 1) * math.prod(likelihoods)

    holdout = sorted(
        (f for f in facts if f["year"] == max_year), key=lambda fact: fact["fact_id"]
    )
    expected = np.array(
        [[joint_score(fact, status) for status in STATUSES] for fact in holdout]
    )
    result = rows(queries.status_probability_model(spark, data_dir))
    assert [row[:2] for row in result] == [
        (f["fact_id"], f["flight_status"]) for f in holdout
    ]
    np.testing.assert_allclose(
        [r[2:] for r in result], expected / expected.sum(1, keepdims=True)
    )


def test_probabilities_are_uniform_without_training_data(spark, sample_dir):
    star = Star.from_folder(spark, sample_dir)
    single_day_star = star.with_facts(star.fact.where("date_key = 100"))
    result = rows(models.status_probabilities(single_day_star))
    assert result and all(row[2:] == pytest.approx([1 / 3] * 3) for row in result)


def test_clusters_converge_with_cost_at_most_quartile_baseline(spark, data_dir):
    result = rows(queries.airport_status_clusters(spark, data_dir))
    _, airports = run_sql(STATEMENTS["busy_airport_rates"], data_dir)
    assert sorted(row[:5] for row in result) == sorted(airports)

    result.sort(key=lambda row: (row[4], row[0]))
    points = np.array([r[2:5] for r in result])
    labels = np.array([r[5] for r in result])
    assert set(labels) == set(range(4))
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose([row[6] for row in result], assigned_dist, atol=1e-12)
    assert np.mean(assigned_dist <= distances.min(1) + 1e-12) >= 0.98
    assert sum(assigned_dist**2) <= sum(
        ((q - q.mean(0)) ** 2).sum() for q in np.array_split(points, 4)
    )


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if QUERIES[n].__module__ == queries.__name__]
)
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
