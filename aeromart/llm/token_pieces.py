"""Tokenize documents and split them into chunks that fit in a training sequence."""

import re
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aeromart.llm.blocks import (
    BLOCK_BYTES,
    WordEncodingCache,
    broadcast_tokenizer,
    iter_text_blocks,
    prepare_texts,
)

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_bytes binary"
_ID_TYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.int32())

# Latin letters, which never compose with each other under any Unicode normalization form.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,]?)")
_PROBE_TEXT = (
    f" It's  one,\ttwo.\r\n3 4 \x0b\x0c(Five) . {_LETTERS} {' '.join(_LETTERS)}\n\n"
)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``token_bytes`` for each chunk.

    Each document is encoded with the given ``tokenizers`` file, terminated with ``end_id`` and
    split every ``max_tokens`` tokens. ``piece`` is the zero-based chunk index, ``start`` is the
    chunk's token offset in the document, and ``token_bytes`` holds its token ids as little-endian
    unsigned 32-bit integers.

    Null or empty text produces only ``end_id``. Null ids and duplicate rows are processed normally,
    other columns are ignored, and empty input returns no rows. Each text is tokenized in full, so a
    task needs memory of about 20 times the longest text.
    """
    if max_tokens < 1:
        raise ValueError("A sequence must have room for at least one token.")
    broadcast_encoder = broadcast_tokenizer(
        docs.sparkSession, load_encoder(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield _pieces(
                block["doc_id"],
                broadcast_encoder.value.encode(block["text"]),
                max_tokens,
                end_id,
            )

    return prepare_texts(docs).mapInArrow(tokenize_and_split, _CHUNK_SCHEMA)


def _pieces(
    doc_ids: pa.Array, token_lists: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id).astype(
        _ID_TYPE, copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    token_bytes = [
        chunk.tobytes() for chunk in np.split(ids, np.cumsum(chunk_lengths)[:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": chunk_lengths,
            "token_bytes": pa.array(token_bytes, pa.binary()),
        }
    )


class _TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, path: str):
        self._tokenizer = _load_tokenizer(path)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [_ids(self._tokenizer, text.as_py()) for text in texts], _ID_LIST_TYPE
        )


class _WordEncoder:
    """Encoder with a per-word cache, for tokenizers that discard whitespace.

    The library spends most of its time on normalization and pre-tokenization. For plain words these
    steps reduce to a per-character mapping, so such words go directly to the tokenizer's model.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = _load_tokenizer(path)
        self._spelling = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in _LETTERS
        }
        self._stops = {suffix: _ids(tokenizer, suffix) for suffix in ("", ".", ",")}
        self._memory = WordEncodingCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return self._memory.encode(words, self._tokenize)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if word_match := _PLAIN_WORD.fullmatch(word):
                tokens = tokenize(word_match[1].translate(self._spelling))
                return [token.id for token in tokens] + self._stops[word_match[2]]
            return _ids(self._tokenizer, word)

        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += encode_word(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets, pa.array(ids, _ID_LIST_TYPE.value_type)
        )


def load_encoder(path: str) -> _TextEncoder | _WordEncoder:
    """Load an encoder, using the faster word encoder if it matches the library on a probe text."""
    text_encoder = _TextEncoder(path)
    word_encoder = _WordEncoder(path)
    probe = pa.array([_PROBE_TEXT])
    return (
        word_encoder
        if word_encoder.encode(probe).equals(text_encoder.encode(probe))
        else text_encoder
    )


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
