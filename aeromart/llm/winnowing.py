"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for every word k-gram. The minimum hash in each sliding window is kept
with its position, and ties go to the rightmost. Selection depends only on the window's contents,
so two texts that share a full window of k-grams also share a selected hash.

The implementation uses only column expressions, so it needs no shuffle or Python UDF.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    array_union,
    bitwise_not,
    call_function,
    coalesce,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from aeromart.llm.corpus import document_id, document_text
from aeromart.llm.expressions import let

# Thai, Lao, kana and Han are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u9fff"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}+|\S"

_ROLL_LENGTH = 16
"""Restart the rolling hash after this many k-grams, because adding to an array copies it."""

_MAX_GRAM = 8
"""In a longer k-gram, too few bits of the hash would depend on the first word."""

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """K-gram and window sizes for winnowing.

    Shared passages shorter than ``gram`` words never match, and those of at least ``guarantee``
    words always do. Text is lowercased and split on whitespace. Runs of more than 32 characters
    are split into multiple words.
    """

    gram: int = 3
    window: int = 6

    def __post_init__(self):
        if not (0 < self.gram <= _MAX_GRAM and self.window > 0):
            raise ValueError(f"Not a usable winnowing: {self}")

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """Return an array of (``position``, ``hash``) structs, ordered by position.

        ``position`` is the zero-based index of the k-gram's first word. Text shorter than a k-gram
        or window uses a single partial one. Null, empty or blank text has an empty fingerprint.
        """
        words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)

        def build_fingerprint(word_hashes: Column) -> Column:
            selected = let(self._gram_hashes(word_hashes), self._select)
            return when(size(word_hashes) > 0, selected).otherwise(array())

        return let(transform(words, lambda word: xxhash64(word)), build_fingerprint)

    def _gram_hashes(self, word_hashes: Column) -> Column:
        """Compute Gear hashes (Xia et al., 2014): shift left, then XOR with the next word's hash.

        The shift width ensures that a word's bits are shifted out exactly as it leaves the k-gram.
        """
        shift = math.ceil(64 / self.gram)
        last_start = greatest(size(word_hashes) - self.gram, lit(0))

        def update_hash(acc: Column, word_hash: Column) -> Column:
            return (
                shiftleft(acc, shift).bitwiseXOR(word_hash)
                if self.gram > 1
                else word_hash
            )

        def prepend_next_hash(reversed_hashes: Column, word_index: Column) -> Column:
            return array_prepend(
                reversed_hashes,
                update_hash(reversed_hashes[0], word_hashes[word_index]),
            )

        def hash_segment(start: Column) -> Column:
            first_gram = [
                coalesce(get(word_hashes, start + i), lit(0)) for i in range(self.gram)
            ]
            end = least(start + (_ROLL_LENGTH - 1), last_start)
            word_indices = when(
                end > start, sequence(start + self.gram, end + (self.gram - 1))
            )
            initial = array(reduce(update_hash, first_gram))
            return reverse(
                aggregate(word_indices.otherwise(array()), initial, prepend_next_hash)
            )

        segment_starts = sequence(lit(0), last_start, lit(_ROLL_LENGTH))
        return flatten(transform(segment_starts, hash_segment))

    def _select(self, hashes: Column) -> Column:
        """Select the minimum hash in each window, comparing the upper 33 bits.

        The lower bits encode the inverted position, so ties go to the rightmost hash.
        """
        minima = transform(
            hashes, lambda value, i: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(i)
        )
        window_size = 1
        while window_size < self.window:
            step = min(window_size, self.window - window_size)
            minima = _extend_window_minima(minima, step)
            window_size += step

        def decode_minimum(minimum: Column) -> Column:
            position = bitwise_not(minimum).bitwiseAND(_POSITION_MASK).cast("int")
            return struct(position.alias("position"), hashes[position].alias("hash"))

        return transform(array_distinct(minima), decode_minimum)


def fingerprint_documents(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row. Equal texts have equal fingerprints.

    Null ids and duplicate rows are kept, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        document_id(), config.fingerprint(document_text()).alias("fingerprint")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def _extend_window_minima(minima: Column, step: int) -> Column:
    """Return the minima of sliding windows widened by ``step``, capped at the full input length."""

    def combine(values: Column) -> Column:
        shift = least(lit(step), size(values) - 1)
        count = size(values) - shift
        first = F.slice(values, 1, count)
        second = F.slice(values, shift + 1, count)
        return zip_with(first, second, lambda a, b: call_function("if", a < b, a, b))

    return let(minima, combine)
