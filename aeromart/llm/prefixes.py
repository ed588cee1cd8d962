"""Shingling and adaptive prefix filtering for set similarity joins.

A set of n shingles can only reach a Jaccard similarity of t with sets that share ceil(t n) of them.
Under a global shingle ordering, the first m shared shingles are therefore among its first
n - ceil(t n) + m, called its *prefix for m matches*. A longer prefix needs more index lookups but
produces fewer false-positive candidates (Wang, Li and Feng, SIGMOD 2012).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aeromart.llm.census import PartialAggregate
from aeromart.llm.grams import HashedWords

PROFILES_DDL = (
    "digest binary, first_id long, serial long, size long, matches int, shared long, "
    "prefix array<long>, signature array<long>, text binary"
)
_PROFILE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "first_id": pa.int64(),
        "serial": pa.int64(),
        "size": pa.int64(),
        "matches": pa.int32(),
        "shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "text": pa.binary(),
    }
)

SIGNATURE_WORDS = 16
"""Signature length in 64-bit words. Each shingle toggles one bit, so the Hamming distance between
two signatures is a lower bound on the size of the sets' symmetric difference."""

_VERIFICATION_COST = 0.5
"""The per-shingle cost of verifying a candidate, measured in index entries."""


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for shingling and Jaccard similarity.

    Two texts match if the similarity of their ``shingle_words``-word shingle sets is at least
    ``percent``. Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text
    shorter than a shingle has one shingle, and a text with no words has none. ``max_matches`` caps
    prefix extension and never affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.max_matches > 0
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    def words(self, text: bytes) -> list[bytes]:
        """Split into lowercase words, padding a non-empty result to at least one full shingle."""
        words = text.lower().split()
        return words and words + [b""] * (self.shingle_words - len(words))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = self.words(text)
        return set(zip(*(words[offset:] for offset in range(self.shingle_words))))

    def link(self, left_text: bytes, right_text: bytes) -> float | None:
        """Return the exact Jaccard similarity of the unhashed shingles, or ``None`` if no match."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap / union_size
            if overlap and 100 * overlap >= self.percent * union_size
            else None
        )

    def spare(self, size: int) -> int:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return size * (100 - self.percent) // 100

    def choose_matches(self, frequencies: np.ndarray) -> int:
        """Return the lowest-cost match count for a set, given its ascending shingle frequencies.

        The lookup cost of a prefix is the total length of its posting lists. Each candidate
        accounts for ``matches`` of those entries, including at least one from the shortest prefix.
        """
        size = len(frequencies)
        entries = np.cumsum(frequencies - 1)[self.spare(size) :][: self.max_matches]
        candidates = np.minimum(entries // np.arange(1, len(entries) + 1), entries[0])
        return int(np.argmin(entries + _VERIFICATION_COST * size * candidates)) + 1


class ShingledShard:
    """The hashed shingle sets of the distinct texts in one shard."""

    def __init__(self, rows: pa.Table, settings: SimilaritySettings):
        self.number = rows["shard"][0].as_py()
        self._similarity = settings
        # Sort for deterministic serial numbers, then deduplicate by digest, keeping the last row.
        sorted_rows = rows.sort_by(
            [("digest", "ascending"), ("first_id", "descending")]
        )
        self._rows = list(
            {row["digest"]: row for row in sorted_rows.to_pylist()}.values()
        )

        words = HashedWords(
            [row["text"].lower() for row in self._rows], settings.shingle_words
        )
        ngrams = words.grams(settings.shingle_words)
        ends = words.starts + np.maximum(words.counts - settings.shingle_words + 1, 0)
        self._sets = [
            self._distinct(ngrams[start:end], row["text"])
            for row, start, end in zip(self._rows, words.starts, ends)
        ]
        hashes = np.concatenate(self._sets)
        self.tally = PartialAggregate(hashes, np.ones(len(hashes), np.int64), np.add)

    def profiles(self, global_counts: pa.Table) -> pa.Table:
        """Build one ``PROFILES_DDL`` row per text from the global shingle counts.

        Shingles are sorted by ascending frequency. Those unique to the text sort first and are
        excluded from ``prefix``; ``shared`` counts the rest. If the shortest prefix has no shared
        shingles, the text cannot match any other, so its ``prefix`` and ``text`` are null.
        """
        ends = np.cumsum([len(hashes) for hashes in self._sets])
        frequencies = np.split(self.tally.totals(global_counts), ends[:-1])
        profiles = []
        for index, (row, hashes, counts) in enumerate(
            zip(self._rows, self._sets, frequencies)
        ):
            size = len(hashes)
            n_unique = np.count_nonzero(counts == 1)
            profile = {
                "digest": row["digest"],
                "first_id": row["first_id"],
                "serial": self.number << 32 | index,
                "size": size,
            }
            max_missing = self._similarity.spare(size)
            if size and n_unique <= max_missing:
                order = np.argsort(counts, kind="stable")
                matches = self._similarity.choose_matches(counts[order])
                prefix = hashes[order[n_unique : max_missing + matches]].view(np.int64)
                profile.update(matches=matches, shared=size - n_unique, prefix=prefix)
                profile.update(signature=_compute_signature(hashes), text=row["text"])
            profiles.append(profile)
        return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)

    def _distinct(self, hashes: np.ndarray, text: bytes) -> np.ndarray:
        """Return one hash per distinct shingle of a text, in ascending order.

        Duplicate hashes are checked against the words to detect collisions. Colliding shingles get
        consecutive values, so hashed sets keep their true sizes and never underestimate overlap.
        """
        sorted_hashes = np.sort(hashes)
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        if not is_duplicate.any():
            return sorted_hashes
        words = self._similarity.words(text)
        width = self._similarity.shingle_words
        duplicates = sorted_hashes[1:][is_duplicate]
        positions = np.flatnonzero(
            duplicates.take(duplicates.searchsorted(hashes), mode="clip") == hashes
        )
        shingle_to_pos = {
            tuple(words[pos : pos + width]): pos for pos in positions.tolist()
        }
        base_hashes = np.sort(hashes[list(shingle_to_pos.values())])
        offsets = (
            np.arange(len(base_hashes)) - base_hashes.searchsorted(base_hashes)
        ).astype(np.uint64)
        reassigned = (base_hashes + offsets)[offsets > 0]
        return np.sort(
            np.concatenate(
                (sorted_hashes[:1], sorted_hashes[1:][~is_duplicate], reassigned)
            )
        )


def _compute_signature(hashes: np.ndarray) -> np.ndarray:
    n_bits = 64 * SIGNATURE_WORDS
    flip_counts = np.bincount(
        (hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts % 2).view(np.int64)
