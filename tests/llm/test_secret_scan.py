"""Tests for pattern- and ownership-based secret detection. All credentials are synthetic."""

import random

import pytest

from aeromart.llm.secret_scan import scan_for_secrets
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows
from tests.support.comparison import sort_rows, rows
from tests.support.tables import create_df

HIGH_ENTROPY_TOKEN = "q7Lm2Xv9Rt4Kp8Zc1Nb6Hw3Yd5"


def test_known_secret_formats_match_reference_patterns(spark):
    rng = random.Random(1)
    keywords = ["Token", "API_KEY", "passwd", "ſecret"]
    fragments = [*"  :=='\"/.x🛫\n", *keywords, "AKIA", "ABCD1234", "0f" * 8]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)]
    corpus = edge_case_rows() + list(enumerate(texts))
    actual = [
        (doc_id, [finding[:3] for finding in findings if finding.kind != "opaque"])
        for doc_id, findings in scan_for_secrets(documents(spark, corpus)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force.secret_spans(t)) for doc_id, t in corpus
    )


def test_verdicts_depend_on_owner_and_repository_counts(shuffling_spark):
    occurrences = {
        "token = k9Qx2Lp7Zt": [("ann", n % 40) for n in range(400)],
        "token = d0cS4mpl3K": [("ann", 1), ("bob", 1), (None, None)],
        "token = t3Am5hAr3d": [("ann", 1), ("bob", 1)],
        "token = f0rK3dOft7": [("ann", n) for n in range(9)] + [("bob", 1)],
        "token = your-token-here": [("ann", 1)],
        "token = aaaaaaaaaa": [("ann", 1)],
    }
    records = [
        (n, text, *r)
        for n, (text, repos) in enumerate(occurrences.items())
        for r in repos
    ]
    docs = create_df(
        shuffling_spark, "doc_id bigint, text string, account string, repo int", records
    )
    findings_df = scan_for_secrets(docs, "account", "repo").selectExpr(
        "doc_id", "inline(findings)"
    )
    assert findings_df.count() == len(records)
    assert sorted(
        set(rows(findings_df, "doc_id", "verdict", "owners", "repositories"))
    ) == [
        (0, "credential", 1, 40),
        (1, "example", 3, 3),
        (2, "uncertain", 2, 2),
        (3, "example", 2, 10),
        (4, "uncertain", 1, 1),
        (5, "uncertain", 1, 1),
    ]


@pytest.mark.parametrize("has_source", [True, False])
def test_distinct_owner_and_repository_counts_match_reference(
    shuffling_spark, has_source
):
    rng = random.Random(2)
    secrets = [f"{rng.getrandbits(128):032x}" for _ in range(30)]
    records = [
        (
            rng.randrange(40),
            " ".join(rng.choices(secrets, k=3)),
            rng.choice([*"abcde", None]),
        )
        for _ in range(90)
    ]
    docs = create_df(
        shuffling_spark, "doc_id bigint, text string, source string", records
    )
    result = scan_for_secrets(docs if has_source else docs.drop("source"))

    def summarize(secret):
        repos = {
            (has_source and source, n) for n, text, source in records if secret in text
        }
        return (
            brute_force.sha256(secret),
            len({owner for owner, _ in repos}),
            len(repos),
        )

    expected = [
        (n, *summarize(secret)) for n, text, _ in records for secret in text.split()
    ]
    findings_df = result.selectExpr("doc_id", "inline(findings)")
    assert rows(
        findings_df, "doc_id", "secret_sha256", "owners", "repositories"
    ) == sorted(expected)


def test_reports_opaque_strings_only_with_single_owner(spark):
    records = [
        (1, f"é Bearer {HIGH_ENTROPY_TOKEN}", "ann"),
        *[
            (2, f"checksum {HIGH_ENTROPY_TOKEN[::-1]}", owner)
            for owner in ("ann", "bob", "cy")
        ],
        (3, f"secret: {HIGH_ENTROPY_TOKEN}x", "ann"),
        (
            4,
            "AbstractSingletonProxyFactoryBean2 my-holiday-pictures-from-2024-01-05",
            "ann",
        ),
        (
            5,
            "123e4567-e89b-12d3-a456-4266f4a7c0d9 my-1st-and-2nd-holiday-pictures",
            "ann",
        ),
        (
            6,
            f"{HIGH_ENTROPY_TOKEN[:13]}/aB3+{HIGH_ENTROPY_TOKEN[13:]}/Qe8+jU0s sk-{HIGH_ENTROPY_TOKEN.lower()}",
            "ann",
        ),
    ]
    result = scan_for_secrets(
        create_df(spark, "doc_id bigint, text string, source string", records)
    )
    assert [
        (doc_id, [f[:4] for f in findings]) for doc_id, findings in rows(result)
    ] == [
        (1, [("opaque", 9, 35, "credential")]),
        *[(2, [])] * 3,
        (3, [("assign", 0, 35, "credential")]),
        (4, []),
        (5, []),
        (6, [("opaque", 0, 40, "credential"), ("opaque", 41, 70, "credential")]),
    ]


def test_handles_long_character_runs_and_many_secrets(spark):
    texts = [
        "0f" * 200_000,
        "token" + " " * 400_000,
        f"é token={HIGH_ENTROPY_TOKEN} " * 10_000,
    ]
    result = scan_for_secrets(documents(spark, enumerate(texts)))
    assert rows(result.selectExpr("doc_id", "size(findings)")) == [
        (0, 1),
        (1, 0),
        (2, 10_000),
    ]
