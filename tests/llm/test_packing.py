"""Test that document chunks match the tokenizer's output and are packed without loss or overlap."""

import math
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit

from aeromart.llm import blocks
from aeromart.llm.blocks import resolve_tokenizer_path
from aeromart.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from aeromart.llm.token_pieces import tokenize_into_chunks
from tests.llm import brute_force
from tests.llm.corpora import (
    count_gapless_sequences,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.comparison import sort_rows, rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    characters = "   \t\n\x1c\x85\xa0,.'12²aAéÉßİΣς漢🛫\N{COMBINING ACUTE ACCENT}_"
    fragments = [*characters, "'s", "'LL", "the", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    corpus = edge_case_rows() + list(
        enumerate(texts + ["a " * n for n in (62, 63, 64, 127)])
    )
    docs_df = documents(spark, corpus)
    chunks_df = tokenize_into_chunks(
        docs_df, resolve_tokenizer_path(name), 64, 0, block_bytes=4000
    )
    checksums_df = chunks_df.withColumn("token_bytes", crc32("token_bytes"))
    assert rows(checksums_df) == sort_rows(brute_force.pieces(corpus, name, 64))


def test_full_cache_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "REMEMBERED_BYTES", 20_000)
    corpus = [(n, generate_text(n, 100, vocabulary=3000)) for n in range(200)]
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    chunks_df = tokenize_into_chunks(
        documents(spark, corpus), tokenizer_path, 2048, 0, block_bytes=2000
    )
    checksums_df = chunks_df.withColumn("token_bytes", crc32("token_bytes"))
    assert rows(checksums_df) == brute_force.pieces(corpus)


def test_chunks_round_trip_through_assembled_sequences(shuffling_spark):
    corpus = edge_case_rows() + [(100 + n, f"text {n} " * (n % 17)) for n in range(200)]
    docs_df = documents(shuffling_spark, corpus)
    packed_df = pack_pieces(
        tokenize_into_chunks(
            docs_df, resolve_tokenizer_path("word_bpe_49k.json"), 256, 0
        ),
        256,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        end_offset = 0
        for offset, length, doc_id, chunk_index in sequence.pieces:
            assert offset == end_offset
            end_offset += length
            checksum = zlib.crc32(sequence.token_bytes[4 * offset : 4 * end_offset])
            actual.append((doc_id, chunk_index, 256 * chunk_index, length, checksum))
        assert len(sequence.token_bytes) == 4 * sequence.length == 4 * end_offset
    assert sort_rows(actual) == sort_rows(brute_force.pieces(corpus, capacity=256))
    assert assemble_sequences(packed_df.limit(0)).isEmpty()


def test_swaps_smallest_chunk_for_better_fitting_pair():
    """Greedy packing gives 5 + 4, 4 + 3 + 2 and 2. Swapping a 4 for 3 + 2 saves a sequence."""
    lengths = [5, 4, 4, 3, 2, 2]
    sequences = [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert sequences == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=30))
def test_sequence_length_matches_greedy_packing_with_best_swap(lengths):
    unpacked = dict(enumerate(lengths))
    for indices in best_two_fit(lengths, 30):
        greedy, remaining = [], []
        for length in sorted(unpacked.values(), reverse=True):
            (greedy if sum(greedy) + length <= 30 else remaining).append(length)
        swap_totals = [
            sum(greedy[:-1]) + a + b
            for n, a in enumerate(remaining)
            for b in remaining[:n]
        ]
        valid_totals = [
            sum(greedy),
            *(total for total in swap_totals if total <= 30 and len(greedy) > 1),
        ]
        assert sum(unpacked.pop(index) for index in indices) == max(valid_totals)
    assert not unpacked


def test_pooled_packing_is_near_optimal(shuffling_spark):
    chunks_df = shuffling_spark.range(8000).selectExpr(
        "id", "1 + pmod(xxhash64(id), 900) AS length"
    )
    packed_df = pack_pieces(chunks_df, 2048, pool_pieces=2000)
    assert rows(packed_df, "id", "length") == rows(chunks_df)
    min_sequences = math.ceil(chunks_df.agg(F.sum("length")).first()[0] / 2048)
    assert count_gapless_sequences(packed_df, 2048) <= min_sequences + 4


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    duplicates_df = spark.range(6).selectExpr(
        "'old' AS offset", "bigint(NULL) AS doc_id"
    )
    chunks_df = with_clashing_columns(duplicates_df)
    packed_df = pack_pieces(chunks_df.withColumn("length", lit(5)), 10)
    assert count_gapless_sequences(packed_df, 10) == 3
    assert (
        rows(packed_df, "doc_id", "row", "number", "pool")
        == [(None, "row", "number", "pool")] * 6
    )


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql(f"SELECT {length} AS length"), 10)
