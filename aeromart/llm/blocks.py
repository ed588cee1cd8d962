"""Helpers for tasks that tokenize texts in blocks of bounded size."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from aeromart.errors import ConfigurationError
from aeromart.llm.corpus import document_id, document_text

BLOCK_BYTES = 2**23
"""Bytes of text a task processes at once. Tokenizing needs about twenty times as much memory."""

REMEMBERED_BYTES = 2**25
"""Maximum size of a worker's cache of encoded words and their token ids."""


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return docs.select(document_id(), make_valid_utf8(document_text()).alias("text"))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into balanced blocks of at most ``block_bytes`` plus one ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        if len(end_offsets):
            num_blocks = end_offsets[-1] // block_bytes + 1
            starts = np.unique(
                np.searchsorted(
                    end_offsets, np.arange(num_blocks) * end_offsets[-1] // num_blocks
                )
            )
            for start, end in zip(starts, [*starts[1:], len(end_offsets)]):
                yield batch.slice(start, end - start)
                # Release the block's memory so idle workers do not hold it during later stages.
                pa.default_memory_pool().release_unused()


class WordEncodingCache:
    """Cache of token ids per word, so that only uncached words need to be encoded.

    Entries are never evicted, since frequent words tend to be among the first ones seen.
    """

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.ListArray, encode_uncached: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text. Each input text is a list of words."""
        words = texts.values.dictionary_encode()
        ordered_ids = self._look_up(words.dictionary, encode_uncached).take(
            words.indices
        )
        offsets = ordered_ids.offsets.take(texts.offsets)
        return pa.ListArray.from_arrays(offsets, ordered_ids.values)

    def _look_up(
        self,
        distinct_words: pa.Array,
        encode_uncached: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        # This argument order builds the hash table from the smaller side.
        hits = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        indices = np.full(len(distinct_words), -1)
        indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        uncached_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))

        words = pa.concat_arrays([self._words, uncached_words])
        ids = pa.concat_arrays([self._ids, encode_uncached(uncached_words)])
        if words.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        return ids.take(indices)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, tokenizer: object) -> Broadcast:
    """Broadcast a tokenizer once per Python worker. Its size is bounded by its vocabulary file."""
    return spark.sparkContext.broadcast(_PickleByValue(tokenizer))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
