"""Test PII detection by format and by learned context patterns. All test data is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from aeromart.llm.pii import (
    BootstrapSettings,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_other_columns_unchanged, documents, edge_case_rows
from tests.support.comparison import assert_same_rows, sort_rows, rows
from tests.support.tables import create_df

CARD = "4111 1111-1111 1111"


@pytest.fixture
def no_patterns(spark):
    return create_df(spark, "pattern string", [])


def contact_corpus():
    """Build a corpus that bootstraps seeds -> "me at" -> member IDs -> "member no" -> a new ID."""
    texts = [f"Please reach me at user{n}@example.com soon." for n in range(12)]
    texts += [
        f"You may reach me at MB-7700{n}, or at noon, at home or at work."
        for n in range(6)
    ]
    texts += [f"Member no: MB-7700{n} has paid." for n in range(6)]
    texts += ["Member no. ZX-91234 has left."]
    texts += [
        f"Ask the desk{n}@example.com or ask the guide, or ask the cook."
        for n in range(8)
    ]
    texts += ["She has no time for the 2024-01-05 meeting, no."] * 8
    return list(enumerate(texts))


def test_format_detection_matches_reference_regexes(spark, no_patterns):
    rng = random.Random(1)
    fragments = [
        *"  ..@@+-()_%aZ019\n🛫é",
        "255",
        "256",
        "000",
        ".1.1",
        "a.b",
        CARD,
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 30 + ".1.1.1"]
    corpus = edge_case_rows() + list(enumerate(texts))
    spans_df = find_personal_data(documents(spark, corpus), no_patterns)
    assert rows(spans_df) == sort_rows(
        (doc_id, brute_force.personal_spans(t), []) for doc_id, t in corpus
    )


def test_redaction_handles_long_runs_and_many_spans(spark):
    long_runs = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "1 " * 200_000,
        "x@" + "a." * 200_000 + "b",
    ]
    docs_df = documents(spark, enumerate([*long_runs, "é 10.0.0.1 " * 30_000]))
    redacted_texts = [
        text for _, text in rows(redact_personal_data(docs_df), "doc_id", "text")
    ]
    assert redacted_texts == [*long_runs[:3], "[EMAIL]", "é [IP] " * 30_000]


def test_confidence_propagates_from_seeds_through_new_identifiers(shuffling_spark):
    docs_df = documents(shuffling_spark, contact_corpus())
    texts = dict(contact_corpus())
    patterns_df = learn_patterns(docs_df)
    assert rows(patterns_df, "pattern") == [("me at",), ("member no",)]
    discovered = {
        texts[row.doc_id][span.start : span.end]
        for row in find_personal_data(docs_df, patterns_df).collect()
        for span in row.discovered
    }
    assert discovered == {*(f"MB-7700{n}" for n in range(6)), "ZX-91234"}


def test_first_iteration_counts_only_seeds(spark):
    """Of the 18 instances after "me at", 12 are seeds. Smoothing adds 1 to the denominator."""
    patterns_df = learn_patterns(
        documents(spark, contact_corpus()), BootstrapSettings(max_iterations=1)
    )
    assert rows(patterns_df) == [("me at", 12 / 19, 12)]


def test_context_pattern_matches_any_identifier_at_any_distance(spark):
    cases = {
        "member no A1234": ["A1234"],
        f"member{'-' * 90}no{' ' * 70}AB-12345": ["AB-12345"],
        "member no 1: AB-12345, and 7": ["1", "AB-12345"],
        f"{'re' * 40}member no 5": [],
    }
    texts = list(cases)
    patterns_df = create_df(spark, "pattern string", [("member no",)])
    actual = rows(find_personal_data(documents(spark, enumerate(texts)), patterns_df))
    assert {
        texts[n]: [texts[n][s.start : s.end] for s in spans] for n, _, spans in actual
    } == cases


def reference_patterns(texts, settings):
    """Bootstrap patterns in plain Python, assuming instances are whitespace-delimited."""
    pattern_counts = Counter()
    match_counts = Counter()
    instances_by_pattern = defaultdict(set)
    for text in texts:
        words, has_new_context = [], False
        for token in text.split():
            if re.search("[0-9@]", token):
                for pattern in {
                    " ".join(words[-n:]) for n in (1, 2) if has_new_context
                }:
                    instances_by_pattern[pattern].add(token.rstrip(";"))
                    match_counts[pattern] += 1
                has_new_context = False
            for word in re.findall("[a-z]+", token.lower()):
                words, has_new_context = [*words, word], True
                pattern_counts.update({" ".join(words[-n:]) for n in (1, 2)})

    seed_scores = {
        i: 1.0
        for instances in instances_by_pattern.values()
        for i in instances
        if brute_force.personal_spans(i)
    }
    instance_scores, total_confidence = seed_scores, 0
    for _ in range(settings.max_iterations):
        accepted_patterns = {}
        for pattern, instances in instances_by_pattern.items():
            support_scores = [
                instance_scores[i] for i in instances if i in instance_scores
            ]
            confidence = sum(support_scores) / (
                len(instances) + pattern_counts[pattern] - match_counts[pattern] + 1
            )
            if (
                confidence >= settings.min_confidence
                and len(support_scores) >= settings.min_support
            ):
                accepted_patterns[pattern] = (confidence, len(support_scores))
        previous_total = total_confidence
        total_confidence = sum(
            confidence for confidence, _ in accepted_patterns.values()
        )
        if total_confidence - previous_total < 0.01:
            break
        error_probs = defaultdict(list)
        for pattern, (confidence, _) in accepted_patterns.items():
            for instance in instances_by_pattern[pattern]:
                error_probs[instance].append(1 - confidence)
        instance_scores = {
            i: settings.decay * (1 - math.prod(probs))
            for i, probs in error_probs.items()
        } | seed_scores
    return [(pattern, *metrics) for pattern, metrics in accepted_patterns.items()]


@pytest.mark.parametrize("seed", [1, 2])
def test_bootstrapping_matches_reference_implementation(spark, seed):
    rng = random.Random(seed)
    settings = BootstrapSettings(min_confidence=0.3)

    def generate_phrase():
        n = rng.randrange(12)
        pii_phrases = [
            f"Mail to u{rng.randrange(40)}@example.com",
            f"mail to K-{n}",
            f"badge K-{n}",
        ]
        return rng.choice(
            [*pii_phrases, f"host 10.0.0.{n}; {n};", f"to {n};", "go to sea", "mail"]
        )

    texts = [
        " ".join(generate_phrase() for _ in range(rng.randrange(6))) for _ in range(80)
    ]
    expected = reference_patterns(texts, settings)
    patterns_df = learn_patterns(documents(spark, enumerate(texts)), settings)
    assert_same_rows(patterns_df.collect(), expected)
    assert "badge" in dict(row[:2] for row in expected)


def test_duplicate_documents_do_not_increase_support(spark):
    corpus = [(n, "Write to a@example.com today.") for n in range(50)]
    corpus += [(50, "Write to order-1234 now."), (51, "Write to order-5678 now.")]
    assert learn_patterns(documents(spark, corpus)).isEmpty()


def test_replaces_pii_with_placeholders(spark):
    cases = {
        f"🛫 a@b.cc\ufeff,1.2.3.4 and {CARD}": "🛫 [EMAIL]\ufeff,[IP] and [CARD]",
        "1.2.3.4@b.cc, +1 22.33.44.55 end": "[EMAIL], [PHONE] end",
        "Member no AB-12345. Member no c@d.ee": "Member no [IDENTIFIER]. Member no [EMAIL]",
        "4111 1111 1111 1112 on 1.2.3.400": "4111 1111 1111 1112 on 1.2.3.400",
    }
    docs_df = documents(spark, edge_case_rows() + [(None, text) for text in cases])
    redacted_df = redact_personal_data(
        docs_df, create_df(spark, "pattern string", [("member no",)])
    )
    expected = edge_case_rows() + [(None, text) for text in cases.values()]
    assert rows(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert_other_columns_unchanged(redacted_df, docs_df)
