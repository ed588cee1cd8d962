"""Test that byte-level BPE token ids match tiktoken and decode back to the original text."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm import byte_bpe
from aeromart.llm.blocks import resolve_tokenizer_path
from aeromart.llm.byte_bpe import decode_tokens, encode_texts
from aeromart.llm.merge_replay import Vocabulary, encode_words
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.comparison import sort_rows, rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def assert_matches_tiktoken(spark, vocabulary, corpus, **options):
    encoded = encode_texts(
        documents(spark, corpus), vocabulary, decode_again=True, **options
    )
    encode = tiktoken_encoding().encode_ordinary
    expected = sort_rows(
        (key, encode(text or ""), (text or "").encode()) for key, text in corpus
    )
    assert rows(encoded) == expected
    assert rows(decode_tokens(encoded, vocabulary)) == sort_rows(
        row[::2] for row in expected
    )


def test_edge_case_rows_match_tiktoken(spark, vocabulary):
    assert_matches_tiktoken(spark, vocabulary, edge_case_rows())


def test_unicode_character_classes_match_tiktoken(spark, vocabulary):
    """Pre-tokenization splits an apostrophe from a letter or digit, but not from other symbols."""
    code_points = [
        point for point in range(0, 0x40000, 11) if not 0xD800 <= point < 0xE000
    ]
    texts = [
        " ".join(f"{chr(point)}'s" for point in code_points[start::50])
        for start in range(50)
    ]
    assert_matches_tiktoken(spark, vocabulary, list(enumerate(texts)))


def test_special_characters_in_small_blocks(spark, vocabulary):
    rng = random.Random(1)
    spaces = " \t\n\r\x0b\x1c\x1f\x85\xa0" + "".join(map(chr, (0x2028, 0x200B, 0x3000)))
    parts = [
        *spaces,
        *"'.=0²٣aéß漢🛫\N{COMBINING ACUTE ACCENT}",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    runs = [
        part * n for part in ("a", " ", "=", "ab", "é") for n in (2, 3, 7, 64, 1001)
    ]
    assert_matches_tiktoken(
        spark, vocabulary, list(enumerate(texts + runs)), block_bytes=2000
    )


@pytest.mark.parametrize(("district_blocks", "districts"), [(100, 1), (6, 3)])
def test_encodes_each_word_once_per_block_group(
    spark, vocabulary, monkeypatch, district_blocks, districts
):
    encoded_word_count = spark.sparkContext.accumulator(0)

    def encode_words_spy(words, vocabulary):
        encoded_word_count.add(len(words))
        return encode_words(words, vocabulary)

    monkeypatch.setattr(byte_bpe, "DISTRICT_BLOCKS", district_blocks)
    monkeypatch.setattr(byte_bpe, "encode_words", encode_words_spy)
    corpus = [(n, generate_text(n, 100, vocabulary=300)) for n in range(200)]
    encoded = encode_texts(documents(spark, corpus), vocabulary, block_bytes=6000)
    assert rows(encoded) == [
        (n, tiktoken_encoding().encode_ordinary(text)) for n, text in corpus
    ]
    # Distinct pre-tokens: 300 numbers, plus "w" with and without a leading space.
    assert encoded_word_count.value == (300 + 2) * districts


def test_plan_pretokenizes_once_without_redundant_shuffles(
    spark, vocabulary, small_dir
):
    encoded = encode_texts(
        spark.read.parquet(f"{small_dir}/documents.parquet"), vocabulary
    )
    encoded.collect()
    plan = (
        encoded._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("MapInArrow") == 1 and plan.count("- Exchange") == 2


def test_empty_and_null_texts(spark, vocabulary):
    assert_matches_tiktoken(spark, vocabulary, [(1, ""), (None, None)])


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # This text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    encoded = encode_texts(docs, vocabulary, decode_again=True)
    assert encoded.first().decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=8),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, words):
    """Unlike in a trained vocabulary, a merge here may enable another with a lower rank."""
    ranks = SINGLE_BYTES | {token.encode(): 256 + n for n, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoded = encode_words([word.encode() for word in words], Vocabulary(ranks))
    assert encoded.to_pylist() == [reference.encode_ordinary(word) for word in words]


def test_one_megabyte_word_round_trips(vocabulary):
    word = bytes(random.Random(2).choices(b"aaaeht", k=2**20))
    (ids,) = encode_words([word], vocabulary)
    assert b"".join(vocabulary.spellings.take(ids.values).to_pylist()) == word


def test_decodes_unknown_ids_to_null_and_null_list_to_empty_bytes(spark, vocabulary):
    values = "(1, array(64, 65)), (2, array(64, 99999)), (3, array(-1)), (4, array(NULL)), (5, NULL)"
    encoded = spark.sql(f"SELECT * FROM VALUES {values} AS encoded(doc_id, token_ids)")
    decoded = [value for _, value in rows(decode_tokens(encoded, vocabulary))]
    assert decoded == [b"ab", None, None, None, b""]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
