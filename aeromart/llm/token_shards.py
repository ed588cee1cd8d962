"""Binary file format for a shard of tokenized documents.

    header  512 bytes of space-padded JSON; identifies the dictionary by its SHA-256
    index   16 bytes per document, in ascending id order: the document id (int64), frame end offset
            (uint32) and token count (uint32)
    frames  one zstandard frame per document, containing its token ids
    end     a line feed

Integers are little-endian. Documents with null ids come first, and the header stores their count.
Random access to a document takes one seek and the decompression of a single frame.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np
import zstandard

FORMAT = "aeromart-tokens-1"
HEADER_BYTES = 512

_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("frame_end", "<u4"), ("tokens", "<u4")]
)
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class Codec:
    """Token id width (``id_bytes``) and compression dictionary shared by all shards of a corpus."""

    id_bytes: int
    dictionary: bytes

    @classmethod
    def train(
        cls, id_bytes: int, samples: Sequence[bytes], dictionary_bytes: int
    ) -> "Codec":
        """Train a dictionary, falling back to the raw samples if there are too few to train on."""
        try:
            trained = zstandard.train_dictionary(
                dictionary_bytes, list(samples), k=256, d=6
            )
        except zstandard.ZstdError:
            return cls(id_bytes, b"".join(samples)[:dictionary_bytes])
        return cls(id_bytes, trained.as_bytes())

    @cached_property
    def dictionary_sha256(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    def compressor(self) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


class ShardBuilder:
    """Builds a shard from documents added in id order. ``size`` tracks index and frame bytes."""

    def __init__(self, codec: Codec):
        self._codec = codec
        self._compress = codec.compressor().compress
        self._doc_ids = []
        self._tokens = []
        self._frames = []
        self.size = 0

    def add(self, doc_id: int | None, serialized_ids: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._tokens.append(len(serialized_ids) // self._codec.id_bytes)
        self._frames.append(self._compress(serialized_ids))
        self.size += len(self._frames[-1]) + _INDEX_ENTRY_DTYPE.itemsize

    def content(self, rank: int) -> bytes:
        """Serialize the shard without its trailing line feed. ``rank`` is the shard's sort key."""
        non_null_ids = [doc_id for doc_id in self._doc_ids if doc_id is not None]
        header = {
            "format": FORMAT,
            "dictionary_sha256": self._codec.dictionary_sha256,
            "id_bytes": self._codec.id_bytes,
            "rank": rank,
            "documents": len(self._doc_ids),
            "without_id": len(self._doc_ids) - len(non_null_ids),
            "first_doc_id": min(non_null_ids, default=None),
            "last_doc_id": max(non_null_ids, default=None),
            "tokens": sum(self._tokens),
        }
        index = np.zeros(len(self._doc_ids), _INDEX_ENTRY_DTYPE)
        index["doc_id"][header["without_id"] :] = non_null_ids
        index["frame_end"] = np.cumsum([len(frame) for frame in self._frames])
        index["tokens"] = self._tokens
        padded_header = json.dumps(header).encode().ljust(HEADER_BYTES)
        return b"".join([padded_header, index.tobytes(), *self._frames])


class ShardReader:
    """Reads documents from an open shard file, keeping only the index in memory.

    Raises:
        ValueError: If the file was not written with this codec or is truncated.
    """

    def __init__(self, stream: BinaryIO, codec: Codec):
        header = json.loads(stream.read(HEADER_BYTES))
        signature = (header["format"], header["dictionary_sha256"], header["id_bytes"])
        if signature != (FORMAT, codec.dictionary_sha256, codec.id_bytes):
            raise ValueError("The shard was written with another format or dictionary.")
        index = np.frombuffer(
            stream.read(header["documents"] * _INDEX_ENTRY_DTYPE.itemsize),
            _INDEX_ENTRY_DTYPE,
        )
        self._bounds = stream.tell() + np.append(0, index["frame_end"].astype(np.int64))
        if len(index) < header["documents"] or stream.seek(0, 2) < self._bounds[-1]:
            raise ValueError("The shard has been cut short.")
        self._stream = stream
        self._decompress = codec.decompressor().decompress
        self._id_type = np.dtype(f"<u{codec.id_bytes}")
        self._without_id = header["without_id"]
        self._doc_ids = index["doc_id"][self._without_id :].copy()
        self._starts = np.cumsum(index["tokens"], dtype=np.int64) - index["tokens"]

    def __len__(self) -> int:
        return len(self._starts)

    def places_of(self, doc_id: int) -> range:
        """Return the positions of documents with this id, or an empty range if none match."""
        bounds = (
            self._doc_ids.searchsorted(doc_id, side) for side in ("left", "right")
        )
        return range(*(self._without_id + bound for bound in bounds))

    def doc_id(self, position: int) -> int | None:
        return (
            None
            if position < self._without_id
            else int(self._doc_ids[position - self._without_id])
        )

    def start(self, position: int) -> int:
        """Return the document's token offset within this shard."""
        return int(self._starts[position])

    def token_ids(self, position: int) -> np.ndarray:
        begin, end = self._bounds[position : position + 2].tolist()
        self._stream.seek(begin)
        return np.frombuffer(
            self._decompress(self._stream.read(end - begin)), self._id_type
        )
