"""Byte-level BPE encoding and decoding of a corpus, with the same token ids as ``tiktoken``.

BPE merges are applied to the distinct words of the corpus rather than to every text.

1. Tasks split the corpus into blocks of thousands of documents. Each block is dictionary-encoded
   into its distinct words, which are hash-partitioned into buckets, and an *index* that records
   which word occurs at each position.
2. Each bucket deduplicates the words from all blocks and applies the merges once per word
   (``merge_replay``). It returns the token ids to the requesting blocks.
3. Each block uses its index to reassemble its documents.

Only compressed words, token ids and indexes are shuffled, never the texts. A bucket receives a word
at most once per block. To keep this fan-in bounded, a very large corpus is divided into 32 GiB
groups of blocks (*districts*), each with its own buckets.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from xxhash import xxh3_64_intdigest

from aeromart.llm.blocks import (
    BLOCK_BYTES,
    broadcast_tokenizer,
    iter_text_blocks,
    prepare_texts,
)
from aeromart.llm.census import estimate_shard_count, estimate_row_bytes
from aeromart.llm.corpus import document_id, document_text
from aeromart.llm.merge_replay import Vocabulary, encode_words
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.sizing import get_shuffle_partitions

DISTRICT_BLOCKS = 2**12

_BLOCKS_PER_BUCKET = 2

# Messages exchanged by blocks and buckets. Block ids are non-negative and bucket ids are negative.
_PARTS_DDL = "receiver long, sender long, packed binary"
_PART_SCHEMA = pa.schema(
    {"receiver": pa.int64(), "sender": pa.int64(), "packed": pa.binary()}
)

# Pre-tokenization pattern of GPT-2 and its successors. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added to Unicode after version 16.0. Recent ``regex`` releases recognise them
# but tiktoken treats them as unassigned, so they are split as if they were private-use characters.
_RECENT_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_PRIVATE_USE_CHARACTER = "\ue000"


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    split_pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the text's ``token_ids`` for each row, without special tokens.

    ``decode_again`` adds the ``decoded`` column of ``decode_tokens``, which allows a round-trip
    check without sending the ids to Python twice. Null or empty text produces no token ids. Null
    document ids and duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output. A text is never split across blocks, so a task needs about twenty times the size
    of the longest text in memory.
    """
    if regex.compile(split_pattern).groups:
        raise ValueError("The split pattern must not have capturing groups.")
    broadcast_vocab = broadcast_tokenizer(docs.sparkSession, vocabulary)
    num_blocks = estimate_shard_count(
        docs, estimate_row_bytes(document_text()), block_bytes
    )
    num_districts = math.ceil(num_blocks / DISTRICT_BLOCKS)
    num_buckets = math.ceil(num_blocks / num_districts / _BLOCKS_PER_BUCKET)

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for seq_num, block in zip(
            count(partition_id), iter_text_blocks(batches, block_bytes)
        ):
            block_id = partition_id << 32 | seq_num
            first_bucket = -(seq_num % num_districts + 1) * num_buckets
            parts = _partition_block(
                block,
                split_pattern,
                block_id,
                range(first_bucket, first_bucket + num_buckets),
            )
            senders = [block_id] * len(parts)
            yield pa.record_batch(
                [list(parts), senders, list(parts.values())], _PART_SCHEMA
            )

    def encode_bucket(requests: pa.Table) -> pa.Table:
        word_lists = [
            _deserialize_batch(packed)["word"] for packed in requests["packed"]
        ]
        words = pa.concat_arrays(word_lists).dictionary_encode()
        ids = encode_words(
            words.dictionary.to_numpy(zero_copy_only=False), broadcast_vocab.value
        )
        indices_by_block = np.split(
            words.indices.to_numpy(), np.cumsum(list(map(len, word_lists)))[:-1]
        )
        payloads = [_serialize_lists(ids.take(indices)) for indices in indices_by_block]
        return pa.table(
            [requests["sender"], requests["receiver"], payloads], schema=_PART_SCHEMA
        )

    def assemble_block(index_rows: pa.Table, reply_rows: pa.Table) -> pa.Table:
        block_index, *id_batches = map(
            _deserialize_batch,
            [*index_rows["packed"], *reply_rows.sort_by("sender")["packed"]],
        )
        token_ids = _assemble_token_ids(
            block_index, list(map(_restore_lists, id_batches))
        )
        columns = {"doc_id": block_index["doc_ids"].values, "token_ids": token_ids}
        if decode_again:
            columns["decoded"] = _decode_block(token_ids, broadcast_vocab.value)
        return pa.table(columns)

    # Sort so that a retried task produces the same blocks regardless of input row order.
    texts = prepare_texts(docs).sortWithinPartitions("doc_id", "text")
    num_partitions = min(num_blocks, get_shuffle_partitions(docs.sparkSession))
    # Words and indexes (is_script) share one exchange, reused to cogroup indexes with the replies.
    messages = texts.mapInArrow(partition_blocks, _PARTS_DDL).repartition(
        num_partitions, "receiver"
    )
    messages = block_filter_pushdown(
        messages.withColumn("is_script", col("receiver") >= 0), "is_script"
    )
    block_indexes = messages.where("is_script").groupBy("receiver")
    words = messages.where("NOT is_script").groupBy("receiver")
    replies = words.applyInArrow(
        lambda requests: encode_bucket(requests), _PARTS_DDL
    ).repartition(num_partitions, "receiver")
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    cogrouped = block_indexes.cogroup(replies.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda index_rows, reply_rows: assemble_block(index_rows, reply_rows), schema
    )


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    broadcast_vocab = broadcast_tokenizer(encoded.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decode_block(batch["token_ids"], broadcast_vocab.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids = coalesce(col("token_ids").cast("array<int>"), array()).alias(
        "token_ids"
    )
    token_lists = encoded.select(document_id(), token_ids)
    return token_lists.mapInArrow(decode, "doc_id long, decoded binary")


def _pretokenize(texts: pa.Array, pattern: str) -> pa.ListArray:
    splitter = regex.compile(pattern)

    def split_words(text: str, has_recent_unicode: bool) -> list[str]:
        if not has_recent_unicode:
            return splitter.findall(text)
        matches = splitter.finditer(
            regex.sub(_RECENT_UNICODE_PATTERN, _PRIVATE_USE_CHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    has_recent_unicode = pc.match_substring_regex(
        texts, _RECENT_UNICODE_PATTERN
    ).to_pylist()
    word_lists = map(split_words, (text.as_py() for text in texts), has_recent_unicode)
    return pa.concat_arrays(
        [pa.array([words], pa.list_(pa.string())) for words in word_lists]
    )


def _partition_block(
    block: pa.RecordBatch, pattern: str, block_id: int, buckets: range
) -> dict[int, bytes]:
    """Return payloads by receiver: each bucket's distinct words and the block's index into them."""
    texts = _pretokenize(block["text"], pattern)
    words = texts.values.cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    bucket_indices = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64
    ) % np.uint64(len(buckets))
    order = np.argsort(bucket_indices, kind="stable")
    word_indices = np.argsort(order).astype(np.int32)[words.indices.to_numpy()]
    block_index = pa.ListArray.from_arrays(texts.offsets, word_indices)

    used_buckets, starts = np.unique(bucket_indices[order], return_index=True)
    parts = {
        block_id: _serialize_lists(block_index, doc_ids=_to_single_row(block["doc_id"]))
    }
    for bucket_index, indices in zip(
        used_buckets.tolist(), np.split(order, starts[1:])
    ):
        parts[buckets[bucket_index]] = _serialize_columns(
            word=words.dictionary.take(indices)
        )
    return parts


def _assemble_token_ids(
    block_index: pa.RecordBatch, ids_by_word: list[pa.ListArray]
) -> pa.ListArray:
    word_indices = _restore_lists(block_index)
    if not ids_by_word:
        return word_indices
    ordered_ids = pa.concat_arrays(ids_by_word).take(word_indices.values)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(word_indices.offsets), ordered_ids.values
    )


def _serialize_lists(lists: pa.ListArray, **columns: pa.Array) -> bytes:
    """Serialize int32 lists as byte planes (byte shuffle), which compresses small values best."""
    planes = lists.values.to_numpy().view(np.uint8).reshape(-1, 4).T.ravel()
    return _serialize_columns(
        lengths=_to_single_row(lists.value_lengths()),
        planes=_to_single_row(planes),
        **columns
    )


def _restore_lists(unpacked: pa.RecordBatch) -> pa.ListArray:
    values = (
        unpacked["planes"].values.to_numpy().reshape(4, -1).T.ravel().view(np.int32)
    )
    offsets = np.append(0, np.cumsum(unpacked["lengths"].values.to_numpy())).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)


def _to_single_row(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _serialize_columns(**columns: pa.Array) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_next_batch()


def _decode_block(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = token_ids.values.fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    token_bytes = pa.ListArray.from_arrays(
        token_ids.offsets, vocabulary.spellings.take(masked_ids)
    )
    return pc.binary_join(token_bytes, pa.scalar(b""))
