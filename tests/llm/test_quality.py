"""Tests for sparse rule ensemble fitting and quality classification of held-out documents."""

import math
import random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import struct

from aeromart.llm.quality import drop_low_quality, fit_quality_model, score_quality
from aeromart.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    RuleFitConfig,
    fit_lasso_logistic,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_other_columns_unchanged, documents, edge_case_rows
from tests.support.comparison import assert_same_rows, rows
from tests.support.tables import create_df


def generate_quality_text(doc_id):
    """Generate clean text for even IDs, and text degraded in one of three ways for odd IDs."""
    rng = random.Random(doc_id)
    words = [
        "".join(rng.choices("aeinrst", k=4)) for _ in range(rng.randrange(10, 200))
    ]
    if doc_id % 2:
        degraded = [
            [w.upper() for w in words],
            [f"{w}#$" for w in words],
            words[:2] * len(words),
        ]
        words = rng.choice(degraded)
    return " ".join(words) + "."


def labels_for(spark, pairs):
    return create_df(spark, "doc_id bigint, quality int", pairs)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, generate_quality_text(doc_id)) for doc_id in range(100, 700)]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_cases = [(None, 0), (100, None), (100, 1), (9999, 0)]
    labels = labels_for(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(100, 500)] + edge_cases
    )
    return fit_quality_model(docs.union(docs), labels, max_training_rows=300)


def test_classifies_held_out_documents(docs, model):
    held_out_df = docs.where("doc_id >= 500")
    filtered_df = drop_low_quality(held_out_df, model)
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(500, 700, 2)]
    assert_other_columns_unchanged(filtered_df, docs)
    assert 0 < len(model.rules) < 15


def test_edge_case_scores_depend_only_on_text(spark, model):
    scores = rows(score_quality(documents(spark, edge_case_rows()), model))
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] and (None, dict(scores)[7]) in scores


def reference_statistics(text):
    words = brute_force.words(text)
    lines = list(filter(None, text.split("\n")))
    per_word, per_line, per_character = (
        1 / max(len(items), 1) for items in (words, lines, text)
    )
    symbols = regex.findall(r"[^\p{L}\p{M}\p{N}\t-\r .,]", text)
    return {
        "words": len(words),
        "characters_per_word": len(text) * per_word,
        "words_per_line": len(words) * per_line,
        "repeated_word_share": (len(words) - len(set(words))) * per_word,
        "echoed_word_share": sum(a == b for a, b in zip(words, words[1:])) * per_word,
        "vocabulary_growth": math.log(len(set(words)) + 2, len(words) + 2),
        "repeated_line_share": (len(lines) - len(set(lines))) * per_line,
        "capital_share": len(regex.findall(r"\p{Lu}", text)) * per_character,
        "digit_share": sum(character in "0123456789" for character in text)
        * per_character,
        "symbols_per_word": len(symbols) * per_word,
        "stops_per_word": sum(word[-1] in ".," for word in words) * per_word,
    }


def test_scores_match_reference_implementation(spark, model):
    """Extend the fitted rules with thresholds on observed values to exercise every statistic."""
    corpus = edge_case_rows() + [
        (n, (generate_quality_text(n) + " a a\n\n" * (n % 3)) * 2) for n in range(40)
    ]
    corpus_stats = [reference_statistics(text or "") for _, text in corpus]
    splits = [
        Condition(name, True, stats[name] + 1e-9)
        for stats in corpus_stats[::6]
        for name in stats
    ]
    ensemble = RuleEnsemble(
        model.intercept, (*model.rules, *[((split,), 0.01) for split in splits])
    )

    def score(stats):
        weights = [
            w
            for rule, w in ensemble.rules
            if all(c.holds(stats[c.statistic]) for c in rule)
        ]
        return 1 / (1 + math.exp(-ensemble.intercept - sum(weights)))

    expected = [
        (doc_id, score(stats)) for (doc_id, _), stats in zip(corpus, corpus_stats)
    ]
    assert_same_rows(
        score_quality(documents(spark, corpus), ensemble).collect(), expected
    )


@pytest.mark.parametrize("labels", [[], [(100, 1)]])
def test_accepts_all_documents_without_negative_labels(spark, docs, labels):
    model = fit_quality_model(docs, labels_for(spark, labels))
    assert set(rows(score_quality(docs, model), "score")) == {(1.0,)}


def test_statistics_are_not_recomputed_per_rule(docs, model):
    plan = drop_low_quality(docs, model)._jdf.queryExecution().optimizedPlan().toJSON()
    assert plan.count('expressions.StringSplit"') <= 2


def test_recovers_and_compiles_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in "abcd"}
    y_true = (features["a"] > 0.5) & (features["b"] <= 0.3)
    model = RuleFitConfig(penalty=3e-3).fit(
        features, (y_true ^ (rng.random(4000) < 0.05)).astype(float)
    )
    top_rule, weight = model.rules[0]
    conditions = [(c.statistic, c.above, round(c.threshold, 1)) for c in top_rule]
    assert conditions == [("a", True, 0.5), ("b", False, 0.3)] and weight > 0

    points = [(0.9, 0.1, 0.5, 0.5), (0.9, 0.9, 0.5, 0.5), (0.1, 0.1, 0.5, 0.5)]
    df = create_df(spark, "a double, b double, c double, d double", points)
    scores = [row[0] for row in df.select(model.probability(struct(*"abcd"))).collect()]
    # Lasso shrinkage shifts each group's probability by the rule penalty over its fraction of rows.
    matched_prob = 0.95 - 2 * 3e-3 / 0.15
    unmatched_prob = 0.05 + 2 * 3e-3 / 0.85
    assert scores == pytest.approx(
        [matched_prob, unmatched_prob, unmatched_prob], abs=0.02
    )


def test_lasso_converges_to_optimum():
    """Check the KKT conditions: |gradient| is at most the penalty, and equal for active terms."""
    rng = np.random.default_rng(2)
    terms = np.vstack([np.ones(3000, bool), rng.random((40, 3000)) < 0.4])
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(terms[1] * 2.0 - terms[2] * 3.0))
    ).astype(float)
    weights = fit_lasso_logistic(terms, labels, penalties=np.array([0] + [0.01] * 40))
    gradient = terms @ (1 / (1 + np.exp(-weights @ terms)) - labels) / 3000
    active = np.flatnonzero(weights[1:]) + 1
    assert {1, 2} <= set(active) and len(active) < 6
    assert gradient[active] == pytest.approx(-0.01 * np.sign(weights[active]), abs=1e-4)
    assert np.abs(gradient).max() < 0.0101 and abs(gradient[0]) < 1e-4
