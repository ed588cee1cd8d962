"""Test exact deduplication by radix partitioning."""

import random

from pyspark.sql.functions import length, trim

from aeromart.llm.exact_dedup import drop_exact_duplicates, group_equal_texts
from tests.llm import brute_force
from tests.llm.corpora import assert_other_columns_unchanged, documents, edge_case_rows
from tests.support.comparison import sort_rows, rows


def test_edge_cases_match_brute_force(spark):
    groups_df = group_equal_texts(documents(spark, edge_case_rows()))
    assert rows(groups_df) == sort_rows(brute_force.equal_groups(edge_case_rows()))


def test_ignores_only_ascii_case_and_keeps_max_id(spark):
    corpus = [
        (1, "Éa"),
        (2, "ÉA"),
        (3, "éa"),
        (4, "Éa "),
        (5, None),
        (6, ""),
        (None, "ÉA"),
    ]
    assert rows(group_equal_texts(documents(spark, corpus))) == [
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]


def test_groups_texts_that_end_or_differ_at_radix_digit_boundaries(shuffling_spark):
    """Digits end at bytes 2, 34 and 546, even mid-character. Half the rows share one text."""
    rng = random.Random(1)
    lengths = [0, 1, 2, 3, 32, 33, 34, 35, 544, 545, 546, 547]
    texts = ["a" * rng.choice(lengths) + rng.choice(["", *"\0éèA"]) for _ in range(300)]
    corpus = list(enumerate(texts + ["b" * 600] * 300))
    groups_df = group_equal_texts(
        documents(shuffling_spark, corpus), first_digit_bytes=2
    )
    assert rows(groups_df) == sort_rows(brute_force.equal_groups(corpus))


def test_supports_custom_dedup_key(spark):
    docs_df = documents(spark, [(1, " a"), (2, "a "), (3, "A"), (4, None)])
    groups_df = group_equal_texts(
        docs_df, trim("text"), carry=[length("text").alias("n")]
    )
    assert rows(groups_df, "doc_id", "keep_id", "n") == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 4, None),
    ]


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    expected_ids = [
        group[:1] for group in brute_force.equal_groups(edge_case_rows()) if group[3]
    ]
    assert rows(deduped_df, "doc_id") == sort_rows(expected_ids)
    assert set(rows(deduped_df, "doc_id", "text")) <= set(edge_case_rows())
    assert_other_columns_unchanged(deduped_df, docs_df)
