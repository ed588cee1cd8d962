"""Tests that substring deduplication with difference-cover anchors finds every duplicate window."""

import random

import numpy as np
import pytest

from aeromart.llm import grams
from aeromart.llm.substring_dedup import AnchorConfig, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.comparison import sort_rows, rows


def assert_matches_brute_force(spark, corpus, anchor_config=AnchorConfig(), **kwargs):
    result = remove_repeated_passages(documents(spark, corpus), anchor_config, **kwargs)
    actual = [
        (*row[:3], " ".join(brute_force.words(row.text))) for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.without_repeats(corpus, anchor_config.window)
    )
    return actual


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, edge_case_rows())


def test_removes_50_word_but_not_49_word_duplicates_at_every_alignment(spark):
    corpus = []
    for case in range(2 * 31 * 31):
        passage = generate_text(case, 49 + case % 2)
        for copy, offset in enumerate(divmod(case // 2, 31)):
            doc_id = 2 * case + copy
            corpus.append(
                (
                    doc_id,
                    f"{f'lead{doc_id} ' * offset}{passage}{f' end{doc_id}' * (case % 3)}",
                )
            )
    actual = assert_matches_brute_force(spark, corpus, shard_bytes=50_000)
    assert sum(n_removed for _, _, n_removed, _ in actual) == 50 * 31 * 31


def test_overlapping_duplicates_with_small_vocabulary(shuffling_spark):
    rng = random.Random(1)
    corpus = [
        (rng.randrange(150), generate_text(seed, rng.randrange(60), 3))
        for seed in range(200)
    ]
    assert_matches_brute_force(
        shuffling_spark, corpus, AnchorConfig(8, 7, (0, 1, 3)), shard_bytes=2000
    )


def test_distinguishes_words_with_colliding_hashes(spark):
    text_a = "abcdefghMMMMMMM " * 50
    text_b = "llpuvfzicuwr:Zc " * 50
    assert len(set(grams.HashedWords([text_a.encode(), text_b.encode()]).grams(1))) == 1
    actual = assert_matches_brute_force(
        spark, [(1, text_a), (2, text_b), (3, text_b), (4, text_a + text_b)]
    )
    assert [row[2] for row in sorted(actual)] == [0, 0, 50, 100]


def test_frequent_hash_collisions_do_not_affect_result(shuffling_spark, monkeypatch):
    def one_bit_hash(buffer, starts, ends):
        return (np.frombuffer(buffer, np.uint8)[ends - 1] & 1).astype(np.uint64)

    monkeypatch.setattr(grams, "_word_hashes", one_bit_hash)
    corpus = [(seed % 150, generate_text(seed, seed % 60, 3)) for seed in range(200)]
    assert_matches_brute_force(
        shuffling_spark, corpus, AnchorConfig(8, 7, (0, 1, 3)), shard_bytes=2000
    )


def test_handles_shard_skew_from_duplicate_rows(spark):
    corpus = [(1, generate_text(1, 60)), *[(2, generate_text(1, 70))] * 300]
    assert_matches_brute_force(spark, corpus, shard_bytes=20_000)


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    passage = generate_text(1, 50)
    corpus = [(1, f"{passage}\n{passage}"), (2, f"Title\n\n{passage}\nThe  end\n")]
    assert rows(remove_repeated_passages(documents(spark, corpus))) == [
        (1, 100, 0, [], corpus[0][1]),
        (2, 53, 50, [(1, 51)], "Title\n\nThe  end\n"),
    ]


def test_passage_extraction_and_removal_reuse_text_shuffle(spark, small_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan[: plan.index("== Initial Plan ==")].count(
            "struct<doc_id:bigint,text:string>"
        )
        == 1
    )


@pytest.mark.parametrize("settings", [(50, 7, (0, 1, 2)), (5, 7, (0, 1, 3))])
def test_rejects_anchor_config_that_could_miss_windows(settings):
    with pytest.raises(ValueError):
        AnchorConfig(*settings)
