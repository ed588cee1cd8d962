"""Tests that fingerprints match the standard winnowing algorithm and its detection guarantee."""

import math
from functools import reduce

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from aeromart.llm.winnowing import (
    WinnowingConfig,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.comparison import rows
from tests.support.tables import create_df

SPARK_SEED = 42


def winnow(text, gram, window):
    """Compute a reference fingerprint, hashing each n-gram from scratch and scanning each window."""

    def combine_hashes(acc, word_hash):
        return (acc << math.ceil(64 / gram)) % 2**64 ^ word_hash

    word_hashes = [
        xxh64_intdigest(word.encode(), SPARK_SEED) for word in text.lower().split()
    ]
    word_hashes += [0] * (gram - len(word_hashes)) if word_hashes else []
    unsigned = [
        reduce(combine_hashes, word_hashes[n : n + gram])
        for n in range(len(word_hashes) - gram + 1)
    ]
    hashes = [value - 2**64 * (value >= 2**63) for value in unsigned]
    selected_positions = {
        min(range(len(hashes))[start : start + window], key=lambda n: (hashes[n], -n))
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(3, 6), (1, 1), (5, 4), (2, 11)])
def test_matches_reference_with_many_ties(spark, gram, window):
    texts = [
        generate_text(n, n % 70, vocab_size)
        for vocab_size in (1, 2, 500)
        for n in range(70)
    ]
    result = fingerprint_documents(
        documents(spark, enumerate(texts)), WinnowingConfig(gram, window)
    )
    assert rows(result) == [
        (doc_id, winnow(text, gram, window)) for doc_id, text in enumerate(texts)
    ]


def test_breaks_hash_ties_by_rightmost_position(spark):
    ((_, fingerprint),) = rows(
        fingerprint_documents(documents(spark, [(1, "a " * 10)]))
    )
    assert [position for position, _ in fingerprint] == [5, 6, 7]


def test_locates_shared_passage_at_guarantee_threshold(spark):
    corpus = [
        (
            2 * case + copy,
            f"{generate_text(1000 + 2 * case + copy, offset)} {passage} end{copy}",
        )
        for case in range(100)
        for passage in [generate_text(case, WinnowingConfig().guarantee)]
        for copy, offset in enumerate((case % 13, 20))
    ]
    hash_positions = [
        {value: position for position, value in fingerprint}
        for _, fingerprint in rows(fingerprint_documents(documents(spark, corpus)))
    ]
    for case, (left, right) in enumerate(
        zip(hash_positions[::2], hash_positions[1::2])
    ):
        assert {right[value] - left[value] for value in left.keys() & right} == {
            20 - case % 13
        }


def test_edge_case_rows(spark):
    actual = rows(fingerprint_documents(documents(spark, edge_case_rows())))
    by_id = dict(actual)
    assert len(actual) == len(edge_case_rows())
    assert by_id[1] == by_id[2] == by_id[3] == []
    assert by_id[4] == by_id[5] == winnow(dict(edge_case_rows())[4], 3, 6)
    assert len(by_id[9]) > 100


def test_jaccard_similarity(spark):
    text = generate_text(1, 600)
    cjk_text = "".join(chr(0x4E00 + n) for n in range(600))
    pairs = [("", ""), (text, text.upper()), (text, text[: len(text) // 2])]
    pairs += [(cjk_text, cjk_text[301:]), (text, generate_text(2, 600)), (text, "")]
    pairs_df = create_df(
        spark, "n int, one string, other string", [(n, *p) for n, p in enumerate(pairs)]
    )
    left, right = (
        WinnowingConfig().fingerprint(col(name)).alias(name)
        for name in ("one", "other")
    )
    scores = pairs_df.select("n", left, right).select(
        "n", jaccard_similarity(col("one"), col("other"))
    )
    assert [score for _, score in rows(scores)] == pytest.approx(
        [1, 1, 0.5, 0.5, 0, 0], abs=0.06
    )
