"""Test that the prefix-filtered join finds the same components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from aeromart.llm import grams, jaccard_join
from aeromart.llm.components import find_connected_components
from aeromart.llm.jaccard_join import (
    drop_near_duplicates,
    group_similar_texts,
    find_similar_pairs,
)
from aeromart.llm.prefixes import SimilaritySettings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_unchanged,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support.comparison import sort_rows, rows
from tests.support.tables import create_df


def components(spark, corpus, *settings):
    return rows(
        group_similar_texts(documents(spark, corpus), *settings).drop("text_id", "key")
    )


def assign_random_ids(texts, seed=0):
    return list(
        zip(random.Random(seed).sample(range(10 * len(texts)), len(texts)), texts)
    )


def test_edge_cases_match_brute_force(spark):
    assert components(spark, edge_case_rows()) == sort_rows(
        brute_force.similar_groups(edge_case_rows())
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    """Texts 1 to 4 have 15, 16, 20 and 26 shingles, each a subset of the next: 16 / 20 is 0.8."""
    words = generate_text(1, 30).split()
    corpus = [
        (doc_id, " ".join(words[:n]))
        for doc_id, n in {1: 19, 2: 20, 3: 24, 4: 30}.items()
    ]
    corpus += [(5, "One  two"), (6, "one\ntwo"), (7, "one two three"), (8, ""), (9, "")]
    assert components(spark, corpus) == [
        *[(1, 15, 1), (2, 16, 1), (3, 20, 1), (4, 26, 4)],
        *[(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 0, 8), (9, 0, 9)],
    ]


def test_clusters_chains_and_shared_boilerplate_match_brute_force(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 8)
    rng, texts = random.Random(2), []
    for cluster_id in range(12):
        original = generate_text(cluster_id, rng.randrange(8, 200))
        texts += [
            apply_random_edits(original, rng.random(), rng.randrange(9))
            for _ in range(20)
        ]
    chain_words = generate_text(50, 600).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 490, 10)]
    texts += [
        f"{generate_text(60, 80)} {generate_text(100 + n, n % 25)}" for n in range(100)
    ]
    corpus = assign_random_ids(texts + [generate_text(70, 300)] * 200)
    expected = sort_rows(brute_force.similar_groups(corpus))
    assert components(shuffling_spark, corpus, SimilaritySettings(), 20_000) == expected


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(1, 60, 4), SimilaritySettings(2, 35, 1)], ids=str
)
def test_dense_sets_from_small_vocabulary_match_brute_force(spark, similarity):
    """Most texts overlap and no posting list has a clear pivot, so the second pass is needed."""
    vocab_size = 24 if similarity.shingle_words == 1 else 7
    corpus = assign_random_ids(
        [generate_text(seed, 4 + seed % 12, vocab_size) for seed in range(250)]
    )
    expected = brute_force.similar_groups(
        corpus, similarity.shingle_words, similarity.percent
    )
    assert 20 < len({component for *_, component in expected}) < 230
    assert components(spark, corpus, similarity) == sort_rows(expected)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(1, 60, 4)], ids=str
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    texts = [
        apply_random_edits(
            generate_text(n % 10, 5 + n % 10 * 15, vocabulary=40), n, n % 4
        )
        for n in range(200)
    ]
    corpus = assign_random_ids(texts * 2 + ["", None])
    min_id_by_text = {text: doc_id for doc_id, text in sorted(corpus, reverse=True)}
    shingles = {
        doc_id: brute_force.shingles(t, similarity.shingle_words)
        for t, doc_id in min_id_by_text.items()
    }
    expected = [
        (left_id, right_id, overlap / len(shingles[left_id] | shingles[right_id]))
        for left_id, right_id in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[left_id] & shingles[right_id]))
        and 100 * overlap
        >= similarity.percent * len(shingles[left_id] | shingles[right_id])
    ]
    assert (
        rows(find_similar_pairs(documents(spark, corpus), similarity)) == expected != []
    )


@pytest.fixture
def tried(monkeypatch):
    """Record the number of candidate pairs materialized by each search pass."""
    candidate_counts = []
    verify = jaccard_join._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return candidate_counts


def test_candidate_count_is_linear_for_large_cluster(spark, tried):
    corpus = [(n, apply_random_edits(generate_text(1, 300), n, 2)) for n in range(1500)]
    assert {component for *_, component in components(spark, corpus)} == {0}
    assert sum(tried) < 3 * len(corpus)


def test_templated_texts_below_threshold_are_not_materialized_as_pairs(spark, tried):
    rng = random.Random(4)
    sections = [
        [generate_text(4 * position + variant, 30) for variant in range(4)]
        for position in range(10)
    ]
    corpus = [(n, " ".join(map(rng.choice, sections))) for n in range(1000)]
    assert components(spark, corpus) == sort_rows(brute_force.similar_groups(corpus))
    assert sum(tried) < 4 * len(corpus)


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    def hash_by_last_byte(buffer, starts, ends):
        return np.frombuffer(buffer, np.uint8)[ends - 1].astype(np.uint64)

    monkeypatch.setattr(grams, "_word_hashes", hash_by_last_byte)
    corpus = assign_random_ids(
        [generate_text(seed, 4 + seed % 12, 24) for seed in range(150)]
    )
    expected = brute_force.similar_groups(corpus, 1, 60)
    assert components(spark, corpus, SimilaritySettings(1, 60, 4)) == sort_rows(
        expected
    )


def test_prefix_extends_until_next_posting_list_is_too_expensive():
    """Up to 20 of 100 shingles may be missing, so the minimum prefix length is 21."""
    choose_matches = SimilaritySettings().choose_matches
    assert choose_matches(np.array([3] * 100)) == 6
    assert choose_matches(np.array([3] * 23 + [9000] * 77)) == 3
    assert choose_matches(np.array([3] * 21 + [9000] * 79)) == 1
    assert choose_matches(np.array([5])) == 1


def test_finds_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(nodes, nodes[1:]),
        *((2000, n) for n in range(1000, 1300)),
        (5000, 5000),
    ]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1300), 2000]
    ]
    assert (
        rows(
            find_connected_components(create_df(spark, "a bigint, b bigint", edges * 2))
        )
        == expected
    )


def test_dedup_keeps_one_complete_row_per_component(spark):
    docs_df = documents(spark, edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    ids = [doc_id for (doc_id,) in rows(deduped_df, "doc_id")]
    assert ids == [None, None, -(2**62), 1, 2, 3, 4, 7, 8, 8, 9, 2**62]
    assert_other_columns_unchanged(deduped_df, docs_df)
