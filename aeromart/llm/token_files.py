"""Store a tokenized corpus as binary files, with each document compressed independently.

Short documents compress poorly on their own, so all documents share one zstandard dictionary
trained on serialized token ids. A corpus folder contains:

    shards/        shard files (see ``token_shards``), each covering a range of document ids
    catalogue/     one Parquet row per shard, with its document id range and global token offset
    manifest.json  the dictionary and its hash; written last to mark the corpus as complete

Shards are written through Spark's text sink, which leaves the bytes unchanged and adds a ``.txt``
extension. This works on any file system Spark supports and commits only one attempt per task.
"""

import base64
import io
import json
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    from_json,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    substr,
    substring,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.llm.blocks import (
    BLOCK_BYTES,
    broadcast_tokenizer,
    iter_text_blocks,
    prepare_texts,
)
from aeromart.llm.token_pieces import load_encoder
from aeromart.llm.token_shards import (
    FORMAT,
    HEADER_BYTES,
    Codec,
    ShardReader,
    ShardBuilder,
)
from aeromart.llm.workspace import workspace
from aeromart.sources import files
from aeromart.sources.scratch import materialize

_SHARDS = "shards"
_CATALOGUE = "catalogue"
_MANIFEST = "manifest.json"
_HEADER_FIELDS = (
    "rank long, first_doc_id long, last_doc_id long, documents long, tokens long"
)
_DOCUMENT_SCHEMA = (
    "file string, doc_id long, start long, n_tokens long, token_bytes binary"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Size settings that affect the compression ratio but not the decoded data.

    The dictionary is trained on up to ``sample_documents`` documents, sampled by hash and truncated
    to ``sample_bytes`` each. A new shard starts once the current one reaches ``shard_bytes``.
    """

    dictionary_bytes: int = 2**16
    sample_documents: int = 4096
    sample_bytes: int = 2048
    shard_bytes: int = 2**24

    def __post_init__(self) -> None:
        if self.sample_documents < 1 or not 0 < self.shard_bytes <= 2**30:
            raise ValueError(
                "The sample must not be empty, and a shard holds at most 1 GiB."
            )


class TokenFiles:
    """Reader for a fully written corpus in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        if not files.exists(spark, self._path(_MANIFEST)):
            raise ConfigurationError(f"{folder} holds no finished token files.")
        manifest = json.loads(files.read_text(spark, self._path(_MANIFEST)))
        self.codec = Codec(
            manifest["id_bytes"], base64.b64decode(manifest["dictionary"])
        )
        if self.codec.dictionary_sha256 != manifest["dictionary_sha256"]:
            raise DataQualityError(
                f"The dictionary in {folder} does not match its hash."
            )

    def catalogue(self) -> DataFrame:
        """Return one row per shard with its ``file``, header statistics and ``first_token``."""
        schema = f"file string, {_HEADER_FIELDS}, first_token long"
        return self._spark.read.schema(schema).parquet(self._path(_CATALOGUE))

    def documents(self, content: Column | str = "token_bytes") -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes`` for each document.

        ``start`` is the document's global token offset. ``token_bytes`` holds its token ids as
        little-endian unsigned 32-bit integers. Pass an expression as ``content`` to return a
        derived column instead, so that the raw bytes never leave the task that reads them.

        Raises:
            DataQualityError: If a shard is missing or is not listed in the catalogue.
        """
        if unmatched := self._unmatched_shards().orderBy("file").first():
            raise DataQualityError(
                f"The shard {unmatched.file} of {self._folder} is {unmatched.fault}."
            )
        return self._decode(
            [self._path(_SHARDS)], lambda shard: range(len(shard)), content
        )

    def look_up(self, doc_ids: Collection[int]) -> DataFrame:
        """Return ``documents`` for a few ids, decoding only the matching shards and frames."""
        requested_ids = sorted(set(doc_ids))
        in_range = exists(
            lit(requested_ids).cast("array<long>"),
            lambda doc_id: doc_id.between(col("first_doc_id"), col("last_doc_id")),
        )
        shards = self.catalogue().where(in_range).collect()
        paths = [self._path(_SHARDS, shard.file) for shard in shards]
        return self._decode(
            paths, lambda shard: [p for i in requested_ids for p in shard.places_of(i)]
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``documents`` sliced to the global token range ``[start, stop)``.

        Use this to resume training from an offset or to find the documents in a training batch.
        Only overlapping shards are opened. Offsets beyond the corpus return no rows.
        """
        first_token = col("first_token")
        doc_start = col("start")
        overlaps = (first_token < stop) & (first_token + col("tokens") > start)
        shards = self.catalogue().where(overlaps).select("file").collect()
        paths = [self._path(_SHARDS, shard.file) for shard in shards]
        slice_start = greatest(doc_start, lit(start))
        size = least(doc_start + col("n_tokens"), lit(stop)) - slice_start
        content = substr("token_bytes", 4 * (slice_start - doc_start) + 1, 4 * size)
        overlapping_df = self._decode(paths, lambda shard: range(len(shard))).where(
            size > 0
        )
        return overlapping_df.withColumns(
            {"start": slice_start, "n_tokens": size, "token_bytes": content}
        )

    def faults(self) -> DataFrame:
        """Check corpus integrity, e.g. after a copy, and return one row per invalid ``file``.

        ``fault`` is ``missing``, ``unlisted`` or ``damaged``. Every frame is decompressed and
        validated against its checksum and the index, and every index against the catalogue.
        """
        codec = self.codec

        def read_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stats = [
                    _read_shard_stats(content.as_py(), codec)
                    for content in batch["content"]
                ]
                stats_array = pa.array(stats, pa.list_(pa.int64()))
                yield pa.record_batch({"file": batch["file"], "found": stats_array})

        shards_df = _read_shard_files(self._spark, [self._path(_SHARDS)])
        stats_df = shards_df.mapInArrow(read_stats, "file string, found array<long>")
        expected = array("documents", "tokens", "first_doc_id", "last_doc_id")
        corrupt_df = stats_df.join(self.catalogue(), "file").where(
            ~expected.eqNullSafe(col("found"))
        )
        return self._unmatched_shards().union(corrupt_df.select("file", lit("damaged")))

    def _unmatched_shards(self) -> DataFrame:
        """Find missing and unlisted shards by file name, without opening them."""
        files_df = _read_shard_files(self._spark, [self._path(_SHARDS)]).select("file")
        fault = when(col("rank").isNull(), "unlisted").when(
            isnull("is_present"), "missing"
        )
        joined_df = self.catalogue().join(
            files_df.withColumn("is_present", lit(True)), "file", "full"
        )
        return joined_df.select("file", fault.alias("fault")).dropna()

    def _decode(
        self,
        paths: list[str],
        get_positions: Callable[[ShardReader], Iterable[int]],
        content: Column | str = "token_bytes",
    ) -> DataFrame:
        codec = self.codec

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                    shard = ShardReader(io.BytesIO(content.as_py()), codec)
                    yield from _decode_blocks(file, shard, get_positions(shard))

        decoded_df = _read_shard_files(self._spark, paths).mapInArrow(
            decode, _DOCUMENT_SCHEMA
        )
        return (
            decoded_df.select("file", "doc_id", "start", "n_tokens", content)
            .join(self.catalogue().select("file", "first_token"), "file", "left")
            .withColumn("start", col("first_token") + col("start"))
            .drop("file", "first_token")
        )

    def _path(self, *names: str) -> str:
        return files.join_path(self._folder, *names)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    config: ShardingConfig = ShardingConfig(),
) -> TokenFiles:
    """Tokenize documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Documents are never split, so a task needs memory
    of about 20 times the longest text. Null ids sort first. Rows with duplicate ids are all
    written, ordered by a hash of their tokens. Other columns are ignored, and empty input produces
    a corpus with no shards.

    Raises:
        ConfigurationError: If ``folder`` is not empty. Existing data is never overwritten.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise ConfigurationError(
            f"{folder} is not empty; token files need a new folder."
        )
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 2**16 else 4

    shards_path = files.join_path(folder, _SHARDS)
    with workspace(spark):
        # Materialize once: dictionary sampling, range boundary sampling and the shuffle all read it.
        encoded = materialize(_encode_documents(docs, tokenizer_path, end_id, id_bytes))
        codec = Codec.train(
            id_bytes, _sample_documents(encoded, config), config.dictionary_bytes
        )
        writer = _shard_contents(encoded, codec, config.shard_bytes).write
        writer.option("maxRecordsPerFile", 1).text(
            shards_path, compression="none", lineSep="\n"
        )
    _build_shard_catalog(_read_shard_files(spark, [shards_path])).write.parquet(
        files.join_path(folder, _CATALOGUE)
    )

    manifest = {
        "format": FORMAT,
        "id_bytes": id_bytes,
        "end_id": end_id,
        "dictionary_sha256": codec.dictionary_sha256,
        "dictionary": base64.b64encode(codec.dictionary).decode(),
    }
    files.create_text(spark, files.join_path(folder, _MANIFEST), json.dumps(manifest))
    return TokenFiles(spark, folder)


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_bytes: int
) -> DataFrame:
    broadcast_encoder = broadcast_tokenizer(
        docs.sparkSession, load_encoder(tokenizer_path)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            token_lists = broadcast_encoder.value.encode(block["text"])
            end_offsets = token_lists.offsets.to_numpy()[1:].astype(np.int64)
            ids = np.insert(token_lists.values.to_numpy(), end_offsets, end_id).astype(
                f"<u{id_bytes}"
            )
            documents = np.split(ids, end_offsets[:-1] + np.arange(1, len(end_offsets)))
            serialized = pa.array(
                [document.tobytes() for document in documents], pa.binary()
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": serialized})

    encoded = prepare_texts(docs).mapInArrow(encode, "doc_id long, ids binary")
    # The "copy" tiebreaker lets range partitioning split duplicate rows across partitions.
    return encoded.withColumns(
        {"variant": xxhash64("ids"), "copy": monotonically_increasing_id()}
    )


def _sample_documents(encoded: DataFrame, config: ShardingConfig) -> list[bytes]:
    sample_hash = xxhash64("doc_id", "variant")
    stride = encoded.count() // config.sample_documents + 1
    sample_df = encoded.where(pmod(sample_hash, stride) == 0).select(
        sample_hash.alias("lot"), substring("ids", 1, config.sample_bytes).alias("ids")
    )
    return [
        bytes(row.ids) for row in sample_df.orderBy("lot").take(config.sample_documents)
    ]


def _shard_contents(encoded: DataFrame, codec: Codec, shard_bytes: int) -> DataFrame:
    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardBuilder]:
        shard = ShardBuilder(codec)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                shard.add(doc_id, ids.as_py())
                if shard.size >= shard_bytes:
                    yield shard
                    shard = ShardBuilder(codec)
        if shard.size:
            yield shard

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rank, shard in zip(
            count(TaskContext.get().partitionId() << 32), build_shards(batches)
        ):
            yield pa.record_batch(
                {"content": pa.array([shard.content(rank)], pa.binary())}
            )

    partitioned_df = encoded.repartitionByRange("doc_id", "variant", "copy")
    shards_df = partitioned_df.sortWithinPartitions("doc_id", "variant").mapInArrow(
        serialize_shards, "content binary"
    )
    return shards_df.select(col("content").cast("string"))


def _read_shard_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read shard files, skipping the empty files written by tasks with no documents."""
    files_df = spark.read.format("binaryFile").load(paths).where("length > 0")
    return files_df.select(col("_metadata.file_name").alias("file"), "content")


def _build_shard_catalog(shards_df: DataFrame) -> DataFrame:
    header = from_json(
        substring("content", 1, HEADER_BYTES).cast("string"), _HEADER_FIELDS
    )
    headers_df = shards_df.select("file", inline(array(header)))
    # The unpartitioned window is safe: it processes one row per shard, not per document.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("rank"))
    return headers_df.withColumn("first_token", cumulative_tokens - col("tokens"))


def _read_shard_stats(content: bytes, codec: Codec) -> list[int | None] | None:
    """Return a shard's document count, token count and min and max id, or None if it is corrupt."""
    try:
        shard = ShardReader(io.BytesIO(content), codec)
        token_counts = [
            len(shard.token_ids(position)) for position in range(len(shard))
        ]
    except (ValueError, KeyError, TypeError, zstandard.ZstdError):
        return None
    *offsets, total_tokens = accumulate(token_counts, initial=0)
    doc_ids = [
        doc_id for doc_id in map(shard.doc_id, range(len(shard))) if doc_id is not None
    ]
    if offsets != list(map(shard.start, range(len(shard)))) or doc_ids != sorted(
        doc_ids
    ):
        return None
    return [
        len(shard),
        total_tokens,
        min(doc_ids, default=None),
        max(doc_ids, default=None),
    ]


def _decode_blocks(
    file: str, shard: ShardReader, positions: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    def build_batch(documents: dict[int, np.ndarray]) -> pa.RecordBatch:
        token_bytes = [ids.astype("<u4").tobytes() for ids in documents.values()]
        return pa.record_batch(
            {
                "file": pa.array([file] * len(documents), pa.string()),
                "doc_id": pa.array(map(shard.doc_id, documents), pa.int64()),
                "start": pa.array(map(shard.start, documents), pa.int64()),
                "n_tokens": pa.array(map(len, documents.values()), pa.int64()),
                "token_bytes": pa.array(token_bytes, pa.binary()),
            }
        )

    documents, batch_bytes = {}, 0
    for position in positions:
        documents[position] = shard.token_ids(position)
        batch_bytes += 4 * len(documents[position])
        if batch_bytes >= BLOCK_BYTES:
            yield build_batch(documents)
            documents, batch_bytes = {}, 0
    if documents:
        yield build_batch(documents)
