"""Vectorized word n-gram hashing for all texts in a shard.

The hashes are fast but not collision-resistant, so they identify candidate matches only.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_SHORT_WORD_BYTES = 15
"""Longest word that can be packed, along with its length, into two 64-bit integers."""

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_GRAMS_PER_BATCH = 2**13
"""Small enough for all intermediate arrays to fit in the CPU cache."""


class HashedWords:
    """The concatenated words of several texts. A *position* is an index into that sequence.

    Words are split on ASCII whitespace. A text with at least one word but fewer than ``min_words``
    is padded with empty words.
    """

    def __init__(self, texts: Sequence[bytes], min_words: int = 0):
        buffer = b" ".join([b"", *texts, b" " * _SHORT_WORD_BYTES])
        codes = np.frombuffer(buffer, np.uint8)
        is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]

        text_ends = starts.searchsorted(np.cumsum([len(text) + 1 for text in texts]))
        word_counts = np.diff(text_ends, prepend=0)
        pad_counts = np.maximum(min_words - word_counts, 0) * (word_counts > 0)
        self.counts = word_counts + pad_counts
        self.starts = np.cumsum(self.counts) - self.counts
        self._spans = (buffer, starts, ends)
        self._fillers = text_ends.repeat(pad_counts)

    def grams(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each position.

        The caller must exclude n-grams that cross a text boundary.
        """
        batch_starts = range(0, len(self._hashes) + 1, _GRAMS_PER_BATCH)
        batches = (
            self._hashes[start : start + _GRAMS_PER_BATCH + ngram_size - 1]
            for start in batch_starts
        )
        return np.concatenate([_gram_hashes(batch, ngram_size) for batch in batches])

    def grams_at(self, positions: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash only the n-grams at ``positions``, using a different hash function from ``grams``."""
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(ngram_size):
            hashes *= _GOLDEN_RATIO_64
            hashes += self._hashes[offset:].take(positions)
        return _mix_hashes(hashes)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.insert(_word_hashes(*self._spans), self._fillers, 0)


def _word_hashes(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash short words as packed integers in one vectorized pass, and long words individually."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    heads = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    tails = uint64_view[starts + 8] & _BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    hashes = _mix_hashes(
        _mix_hashes(_mix_hashes(heads))
        + (tails << np.uint64(8))
        + lengths.astype(np.uint64)
    )

    is_long = lengths > _SHORT_WORD_BYTES
    long_word_slices = map(slice, starts[is_long].tolist(), ends[is_long].tolist())
    hashes[is_long] = np.fromiter(
        (xxh3_64_intdigest(buffer[s]) for s in long_word_slices), np.uint64
    )
    return hashes


def _gram_hashes(words: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes, current_size = _mix_hashes(words), 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = _mix_hashes(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(31))
