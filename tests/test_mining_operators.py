"""Tests for itemset and rule mining against brute-force results on small random baskets."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from aeromart.operators.frequent import frequent_itemsets, with_closed_flag
from aeromart.operators.itemsets import item_list
from aeromart.operators.rules import RuleMiner
from aeromart.plans.mining import queries
from aeromart.plans.mining.wording import describe_conditions
from aeromart.sources.scratch import checkpoint
from tests.support.comparison import assert_same_rows, rows
from tests.support.tables import create_df

ATTRIBUTES = ("a", "a1", "b", "c", "d")
PATTERN_DDL = (
    ", ".join(f"{name} string" for name in (*ATTRIBUTES, "rhs")) + ", baskets bigint"
)
MINER = RuleMiner(
    ATTRIBUTES, min_support=0.01, min_confidence=0.3, max_items=4, tolerance=0.1
)


def random_patterns(seed):
    """Generate patterns that may include duplicates, nulls and values with item delimiters."""
    rng = random.Random(seed)
    values = ["x", "x", "x", "", "y AND b=x", None]
    return [
        (*rng.choices(values, k=len(ATTRIBUTES)), rng.choice("pq"), rng.randint(1, 9))
        for _ in range(250)
    ]


def items_of(values):
    return frozenset((a, v) for a, v in zip(ATTRIBUTES, values) if v is not None)


def count_subsets(patterns, max_items):
    counts = Counter()
    for *values, rhs, weight in patterns:
        for size in range(max_items + 1):
            for subset in combinations(items_of(values), size):
                counts[frozenset(subset), rhs] += weight
                counts[frozenset(subset), None] += weight
    return counts


@pytest.mark.parametrize("max_items", [1, 4, 9])
def test_rules_match_brute_force(spark, max_items):
    patterns = random_patterns(seed=1)
    miner = replace(MINER, max_items=max_items)
    counts = count_subsets(patterns, max_items)
    total = counts[frozenset(), None]
    expected = {
        (items, rhs): (
            count,
            count / counts[items, None] / (counts[frozenset(), rhs] / total),
        )
        for (items, rhs), count in counts.items()
        if items
        and rhs
        and count / total >= 0.01
        and count / counts[items, None] >= 0.3
    }
    rules = (
        miner.mine(create_df(spark, PATTERN_DDL, patterns))
        .select(*ATTRIBUTES, "*")
        .collect()
    )
    assert {(items_of(r), r.rhs): (r.support_count, r.lift) for r in rules} == expected
    assert 0 < len(rules) <= miner.max_rules


@pytest.mark.parametrize("seed", range(3))
def test_pruning_matches_greedy_pass_in_rank_order(spark, seed):
    ranked_df = checkpoint(
        MINER.ranked_rules(create_df(spark, PATTERN_DDL, random_patterns(seed)))
    )
    retained, expected = [], []
    for rule in ranked_df.select(*ATTRIBUTES, "*").sort("rank").collect():
        blockers = [
            other.rank
            for other in retained
            if other.rhs == rule.rhs
            and items_of(other) < items_of(rule)
            and max(
                abs(other.lift - rule.lift), abs(other.confidence - rule.confidence)
            )
            < 0.1
        ]
        retained += [] if blockers else [rule]
        expected.append(
            (
                rule.rank,
                None if blockers else len(retained),
                min(blockers, default=None),
            )
        )
    assert 0 < len(retained) < len(expected)
    assert rows(MINER.prune(ranked_df), "rank", "kept_rank", "blocked_by") == expected


def test_pruned_rule_does_not_prune_other_rules(spark):
    ddl = PATTERN_DDL.replace(
        "baskets bigint", "rank int, lift double, confidence double"
    )
    nested_rules = [
        (*["x"] * n, *[None] * (5 - n), "p", n, 2 - 0.07 * n, 0.5) for n in range(1, 5)
    ]
    result_df = MINER.prune(create_df(spark, ddl, nested_rules))
    assert rows(result_df, "rank", "blocked_by") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, 3),
    ]


@pytest.mark.parametrize("min_support", [0.001, 0.05, 1.0])
def test_frequent_and_closed_itemsets_match_brute_force(spark, min_support):
    patterns = random_patterns(seed=2)
    counts = {
        items: n
        for (items, rhs), n in count_subsets(patterns, 5).items()
        if rhs is None
    }
    expected = {
        items: (
            count,
            not any(items < other and n == count for other, n in counts.items()),
        )
        for items, count in counts.items()
        if items and count / counts[frozenset()] >= min_support
    }
    itemsets = frequent_itemsets(
        create_df(spark, PATTERN_DDL, patterns), ATTRIBUTES, min_support
    )
    result = with_closed_flag(itemsets, ATTRIBUTES).collect()
    assert {
        items_of(row): (row.support_count, row.closed) for row in result
    } == expected
    assert len(result) == len(expected)


def test_item_list_sorts_by_full_item_string(spark):
    basket = create_df(spark, "a string, a1 string", [("z", "a")])
    assert basket.select(item_list(["a", "a1"])).first()[0] == sorted(["a=z", "a1=a"])


def test_status_rules_match_fp_growth(spark, sample_dir):
    baskets = queries.flight_baskets(spark, sample_dir).selectExpr(
        "array_append(items, '>' || flight_status) AS items"
    )
    fp_rules = (
        FPGrowth(minSupport=0.01, minConfidence=0.34)
        .fit(baskets)
        .associationRules.collect()
    )
    expected = [
        (
            " AND ".join(sorted(rule.antecedent)),
            rule.consequent[0][1:],
            rule.confidence,
            rule.lift,
        )
        for rule in fp_rules
        if rule.consequent[0].startswith(">") and len(rule.antecedent) <= 3
    ]
    rules_df = queries.status_rules(spark, sample_dir)
    assert_same_rows(
        rows(rules_df, "antecedent", "rhs", "confidence", "lift"), expected
    )


def test_describe_conditions_falls_back_to_key_value_format(spark):
    rule = create_df(
        spark, "gender string, airport_type string", [("N/A", "balloon_port")]
    )
    description = rule.select(describe_conditions(rule.columns)).first()[0]
    assert description == "at balloon port, gender = N/A"


@pytest.mark.parametrize(
    "setting",
    [
        {"min_support": 0},
        {"min_confidence": 2},
        {"max_items": 0},
        {"attributes": ("a", "a")},
    ],
)
def test_rejects_invalid_miner_settings(setting):
    with pytest.raises(ValueError):
        replace(MINER, **setting)
