"""Validate token files against the tokenizer and an independent reader of the file format."""

import base64
import hashlib
import json
import shutil
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.llm import queries
from aeromart.llm.blocks import resolve_tokenizer_path
from aeromart.llm.token_files import ShardingConfig, TokenFiles, write_token_files
from aeromart.llm.token_shards import Codec, ShardReader
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.comparison import sort_rows, rows
from tests.support.stops import Stop, stopping_at_commit

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
CORPUS = edge_case_rows() + [
    (1000 - n, f"{generate_text(n % 9, 12)} {generate_text(n, 4)}") for n in range(600)
]


def token_ids(texts, eos_id=1):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encoded]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_documents(corpus, eos_id=1):
    doc_ids, texts = zip(*corpus)
    return sort_rows(zip(doc_ids, map(as_bytes, token_ids(texts, eos_id))))


def shard_files(folder):
    files = [file for file in (folder / "shards").glob("part-*") if file.stat().st_size]
    return sorted(files, key=lambda file: json.loads(file.read_bytes()[:512])["rank"])


@pytest.fixture(scope="module")
def folder(shuffling_spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens")
    sharding = ShardingConfig(dictionary_bytes=4096, shard_bytes=3000)
    write_token_files(
        documents(shuffling_spark, CORPUS), str(folder), TOKENIZER, 1, sharding
    )
    return folder


def test_documents_round_trip_in_order_with_contiguous_offsets(shuffling_spark, folder):
    actual = (
        TokenFiles(shuffling_spark, str(folder)).documents().sort("start").collect()
    )
    assert sort_rows((r.doc_id, r.token_bytes) for r in actual) == expected_documents(
        CORPUS
    )
    assert [(r.doc_id,) for r in actual] == sort_rows((doc_id,) for doc_id, _ in CORPUS)
    assert [r.start for r in actual] == [0, *accumulate(r.n_tokens for r in actual)][
        :-1
    ]
    assert all(4 * r.n_tokens == len(r.token_bytes) for r in actual)


def test_shards_conform_to_file_format(folder):
    dictionary = base64.b64decode(
        json.loads((folder / "manifest.json").read_text())["dictionary"]
    )
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    actual = []
    size_with_dict = 0
    size_without_dict = 0
    for content in map(type(folder).read_bytes, shard_files(folder)):
        header = json.loads(content[:512])
        assert header["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()
        index_end = 512 + 16 * header["documents"]
        start = 0
        entries = struct.iter_unpack("<qII", content[512:index_end])
        for position, (doc_id, end, n_tokens) in enumerate(entries):
            decompressed = decompress(content[index_end + start : index_end + end])
            ids = struct.unpack(f"<{n_tokens}H", decompressed)
            actual.append(
                (None if position < header["without_id"] else doc_id, as_bytes(ids))
            )
            if n_tokens < 200:
                size_with_dict += end - start
                size_without_dict += len(zstandard.compress(decompressed))
            start = end
        assert content[index_end + start :] == b"\n"
    assert (
        sort_rows(actual) == expected_documents(CORPUS) and len(shard_files(folder)) > 6
    )
    assert size_with_dict < 0.6 * size_without_dict


def test_lookup_prunes_shards_by_doc_id(spark, folder):
    dataset = TokenFiles(spark, str(folder))
    doc_ids = [7, 7, 555, 2**62, 300]
    result = dataset.look_up(doc_ids)
    all_docs = dataset.documents()
    assert rows(result) == rows(all_docs.where(all_docs.doc_id.isin(doc_ids)))
    assert (
        result.count() == 5
        and sum("/shards/" in file for file in result.inputFiles()) <= 4
    )
    assert (
        not dataset.look_up([2**62 + 1]).collect() and not dataset.look_up([]).collect()
    )


def test_token_range_matches_slice_of_all_tokens(spark, folder):
    dataset = TokenFiles(spark, str(folder))

    def collect_tokens(df):
        return [
            (
                row.start + offset,
                row.doc_id,
                row.token_bytes[4 * offset : 4 * offset + 4],
            )
            for row in sorted(df.collect(), key=lambda row: row.start)
            for offset in range(max(row.n_tokens, len(row.token_bytes) // 4))
        ]

    all_tokens = collect_tokens(dataset.documents())
    (boundary,) = max(rows(dataset.catalogue(), "first_token"))
    for start, stop in [
        (boundary - 70, boundary + 5),
        (len(all_tokens) - 3, 2**40),
        (0, 0),
    ]:
        result = dataset.token_range(start, stop)
        assert collect_tokens(result) == all_tokens[start:stop]
        assert sum("/shards/" in file for file in result.inputFiles()) <= 3


def test_shard_reader_decodes_documents_independently(spark, folder, tmp_path):
    codec = TokenFiles(spark, str(folder)).codec
    original = shard_files(folder)[-2].read_bytes()
    # Deliberately corrupt the last frame.
    (tmp_path / "damaged").write_bytes(original[:-6] + b"XXXXX\n")
    with (tmp_path / "damaged").open("rb") as stream:
        shard = ShardReader(stream, codec)
        (position,) = shard.places_of(shard.doc_id(1))
        assert [shard.token_ids(position).tolist()] == token_ids(
            [dict(CORPUS)[shard.doc_id(1)]]
        )
        with pytest.raises(zstandard.ZstdError):
            shard.token_ids(len(shard) - 1)

    (tmp_path / "short").write_bytes(original[:-20])
    with (tmp_path / "short").open("rb") as stream, pytest.raises(
        ValueError, match="cut short"
    ):
        ShardReader(stream, codec)
    with shard_files(folder)[0].open("rb") as stream, pytest.raises(
        ValueError, match="dictionary"
    ):
        ShardReader(stream, Codec(2, b"another"))


def test_rejects_corrupt_copy_and_reports_integrity_errors(spark, folder, tmp_path):
    shutil.copytree(folder, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc"))
    renamed, *corrupted = shard_files(tmp_path / "copy")[:5]
    renamed.rename(renamed.with_name("part-stranger"))
    # Corrupt a different part of each shard: frame checksum, file length, token count and header.
    for file, span in zip(
        corrupted, [slice(-5, -1), slice(-20, None), slice(524, 528), slice(4)]
    ):
        content = bytearray(file.read_bytes())
        content[span] = b"XXXX"
        file.write_bytes(content)

    dataset = TokenFiles(spark, str(tmp_path / "copy"))
    rename_errors = [(renamed.name, "missing"), ("part-stranger", "unlisted")]
    assert rows(dataset.faults()) == sorted(
        [*rename_errors, *[(f.name, "damaged") for f in corrupted]]
    )
    with pytest.raises(DataQualityError, match=f"{renamed.name} of .* is missing"):
        dataset.documents()


def test_handles_32_bit_ids_and_too_few_documents_to_train_dictionary(spark, tmp_path):
    corpus = [(2, "two words"), (1, None)]
    dataset = write_token_files(
        documents(spark, corpus), str(tmp_path), TOKENIZER, 70_000
    )
    assert dataset.codec.id_bytes == 4
    assert rows(dataset.documents(), "doc_id", "token_bytes") == expected_documents(
        corpus, 70_000
    )


def test_distributes_duplicate_rows_across_shards(shuffling_spark, tmp_path):
    docs = documents(shuffling_spark, [(5, "the same")] * 3000)
    dataset = write_token_files(docs, str(tmp_path), TOKENIZER, 1)
    assert max(rows(dataset.catalogue(), "documents")) < (1500,)
    assert rows(dataset.documents(), "start") == [(3 * n,) for n in range(3000)]


def test_uncommitted_files_are_not_read_or_overwritten(spark, tmp_path):
    docs = documents(spark, [(1, "text")])
    with stopping_at_commit(), pytest.raises(Stop):
        write_token_files(docs, str(tmp_path), TOKENIZER, 1)
    with pytest.raises(ConfigurationError, match="no finished"):
        TokenFiles(spark, str(tmp_path))
    with pytest.raises(ConfigurationError, match="not empty"):
        write_token_files(docs, str(tmp_path), TOKENIZER, 1)


def test_query_matches_tokenizer_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    encoded = token_ids(table["text"].to_pylist())
    sizes = list(map(len, encoded))
    checksums = [zlib.crc32(as_bytes(ids)) for ids in encoded]
    expected = zip(
        table["doc_id"].to_pylist(), accumulate(sizes, initial=0), sizes, checksums
    )
    assert rows(queries.token_files(spark, sample_dir)) == list(expected)
