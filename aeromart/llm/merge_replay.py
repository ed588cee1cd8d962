"""Vectorized byte-pair encoding (BPE) of a batch of words, replaying merges in rank order.

All words share one token array, organized as a doubly linked list. An inverted index maps each
merge to the positions of its pair. Merges are processed in rank order: each is applied to all its
positions in one vectorized step, and only the adjacent pairs are looked up and reindexed. This
avoids scanning each word for its lowest-ranked pair.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

_SENTINEL = np.iinfo(np.int32).max
"""Marks an empty position or a pair with no merge. Sorts after every rank."""


class Vocabulary:
    """A mapping from byte strings to ranks, which also serve as token ids.

    Two tokens merge if their concatenation is a token. Lower ranks merge first.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.binary()
        )

        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[_SENTINEL << 32 | _SENTINEL] = _SENTINEL
        self._pairs = np.array(sorted(merges), np.int64)
        self._merged = np.array(
            [merges[pair] for pair in self._pairs.tolist()], np.int32
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or ``_SENTINEL`` if it has no merge."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _SENTINEL)


def encode_words(words: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's token ids. A word in the vocabulary maps to its id without merging."""
    word_ids = np.array(
        [vocabulary.ranks.get(word, _SENTINEL) for word in words], np.int32
    )
    is_token = word_ids != _SENTINEL
    word_bytes = [
        word[:1] if in_vocab else word
        for word, in_vocab in zip(words, is_token.tolist())
    ]

    # A sentinel on each side of a word prevents merges across word boundaries.
    boundaries = np.cumsum([0, *(len(word) + 1 for word in word_bytes)])
    tokens = vocabulary.byte_ids[
        np.frombuffer(b" ".join([b"", *word_bytes, b""]), np.uint8)
    ]
    tokens[boundaries] = _SENTINEL
    tokens[boundaries[:-1][is_token] + 1] = word_ids[is_token]

    _MergeReplayer(tokens, boundaries, vocabulary).run()
    present = tokens != _SENTINEL
    return pa.ListArray.from_arrays(
        np.cumsum(present, dtype=np.int32)[boundaries], tokens[present]
    )


class _PairIndex:
    """An inverted index from pending merge ranks to pair positions. Entries may become stale."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _SENTINEL)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked merge and return its rank and positions."""
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


class _MergeReplayer:
    """Merges ``tokens`` in place. A merged token is stored at the position of its left token."""

    def __init__(
        self, tokens: np.ndarray, boundaries: np.ndarray, vocabulary: Vocabulary
    ):
        positions = np.arange(len(tokens), dtype=np.int32)
        self._tokens = tokens
        self._borders = boundaries
        self._vocabulary = vocabulary
        self._previous = positions - 1
        self._next = positions + 1
        self._merges = vocabulary.merged(tokens, np.roll(tokens, -1))
        self._index = _PairIndex()
        self._index.add(positions, self._merges)

    def run(self) -> None:
        while self._index:
            rank, candidates = self._index.pop()
            positions = candidates[self._merges[candidates] == rank]
            if len(positions):
                positions.sort()
                self._apply(rank, positions)

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        lefts = self._without_overlaps(positions)
        rights = self._next[lefts]
        prev_pos = self._previous[lefts]
        next_pos = self._next[rights]
        prev_tokens = self._tokens[prev_pos]
        # Adjacent pairs merge left to right, so the right pair must see the left one as merged.
        adjacent = np.flatnonzero(prev_pos[1:] == rights[:-1])
        prev_pos[adjacent + 1], prev_tokens[adjacent + 1] = lefts[adjacent], rank
        prev_merges = self._vocabulary.merged(prev_tokens, rank)
        next_merges = self._vocabulary.merged(rank, self._tokens[next_pos])

        # A new lower-ranked pair takes priority over this merge's later positions in the same word.
        has_lower_rank = np.minimum(prev_merges, next_merges) < rank
        if has_lower_rank.any():
            mask = self._up_to_first_in_word(lefts, has_lower_rank)
            lefts = lefts[mask]
            rights = rights[mask]
            prev_pos = prev_pos[mask]
            next_pos = next_pos[mask]
            prev_merges = prev_merges[mask]
            next_merges = next_merges[mask]
            self._index.add(positions, np.full(len(positions), rank))

        self._tokens[lefts], self._tokens[rights] = rank, _SENTINEL
        self._next[lefts], self._previous[next_pos] = next_pos, lefts
        self._merges[rights], self._merges[lefts] = _SENTINEL, next_merges
        self._merges[prev_pos] = prev_merges
        self._index.add(
            np.concatenate((lefts, prev_pos)),
            np.concatenate((next_merges, prev_merges)),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps by keeping every other pair, from the left, in a run such as ``aaaa``."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _up_to_first_in_word(
        self, positions: np.ndarray, is_flagged: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions with no earlier flagged position in the same word."""
        word_indices = self._borders.searchsorted(positions)
        last_flagged_word = np.maximum.accumulate(
            np.where(is_flagged, word_indices, -1)
        )
        return np.append(True, last_flagged_word[:-1] != word_indices[1:])
