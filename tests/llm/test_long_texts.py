"""Test that texts exceeding the shard and block sizes are processed in full."""

import pytest
from pyspark.sql.functions import crc32, trim

from aeromart.llm import queries
from aeromart.llm.blocks import resolve_tokenizer_path
from aeromart.llm.byte_bpe import encode_texts
from aeromart.llm.jaccard_join import group_similar_texts
from aeromart.llm.merge_replay import Vocabulary
from aeromart.llm.substring_dedup import remove_repeated_passages
from aeromart.llm.token_pieces import tokenize_into_chunks
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support.comparison import rows

BLOCK_BYTES = 2**20


@pytest.fixture(scope="module")
def corpus():
    text = generate_text(1, 400_000, vocabulary=5000)
    return [(1, text), (2, apply_random_edits(text, 2, 30)), (3, "short")]


def test_groups_similar_texts(spark, corpus):
    groups_df = group_similar_texts(documents(spark, corpus)).drop("text_id", "key")
    assert rows(groups_df) == brute_force.similar_groups(corpus)


def test_removes_repeated_passages(spark, corpus):
    deduped_df = remove_repeated_passages(documents(spark, corpus))
    actual_df = deduped_df.select("doc_id", "n_words", "n_removed", trim("text"))
    assert rows(actual_df) == brute_force.without_repeats(corpus)


def test_byte_pair_encoding_matches_tiktoken(spark, corpus):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    encoded_df = encode_texts(
        documents(spark, corpus[::2]), vocabulary, block_bytes=BLOCK_BYTES
    )
    encode = brute_force.tiktoken_encoding().encode_ordinary
    assert rows(encoded_df) == [(doc_id, encode(text)) for doc_id, text in corpus[::2]]


def test_tokenizes_into_chunks(spark, corpus):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = tokenize_into_chunks(
        documents(spark, corpus[::2]), tokenizer_path, 2048, 0, BLOCK_BYTES
    )
    checksums_df = chunks_df.withColumn("token_bytes", crc32("token_bytes"))
    assert rows(checksums_df) == brute_force.pieces(corpus[::2])
