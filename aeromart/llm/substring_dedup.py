"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences yield every residue. For
any two positions, some common shift smaller than the period moves both onto the cover. It is
therefore enough to hash the *anchors*, the word n-grams starting at cover positions: any two
occurrences of a long window share an anchor at the same offset (Burkhardt and Kärkkäinen,
CPM 2003).

1. Count anchors with a global aggregation. The default cover samples 6 of every 31 positions.
2. Extend each repeated anchor left and right to all windows that contain it.
3. Find the earliest occurrence of each window hash with a second global aggregation. All other
   occurrences are *candidate matches*, grouped into runs of consecutive windows.
4. Verify each candidate word for word against that earliest occurrence. There is no all-pairs
   comparison, so cost is linear in the number of copies. A mismatch indicates a hash collision, and
   the affected windows are regrouped by content, so results never depend on hashes alone.
5. Remove the words covered by windows that also occur in a document with a smaller id.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    struct,
)

from aeromart.llm.census import (
    SHARD_BYTES,
    SLICES_DDL,
    GlobalAggregate,
    MinPairCombiner,
    PartialAggregate,
    estimate_shard_count,
    estimate_row_bytes,
    map_shards,
)
from aeromart.llm.corpus import MAX_DOC_ID, document_id, document_text
from aeromart.llm.grams import HashedWords
from aeromart.llm.workspace import workspace
from aeromart.operators.joins import join_lookup
from aeromart.sources.scratch import materialize

_POSITION_BITS = 32
"""Low bits of a location, holding the word position. The high bits hold the shard number."""

_CANDIDATE_SCHEMA = (
    "shard int, location long, windows long, first_id long, words binary, "
    "holders array<struct<place: long, id: long>>"
)
_OCCURRENCES_TYPE = pa.list_(pa.struct({"place": pa.int64(), "id": pa.int64()}))
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text binary, copies long"
)
_WORD_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class AnchorConfig:
    """Window length in words, and the difference cover used to select anchors."""

    window: int = 50
    period: int = 31
    cover: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        if self.period > self.window:
            raise ValueError("The period must not be longer than the window.")
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}."
            )

    @property
    def anchor(self) -> int:
        """The maximum anchor length that fits in a window at every offset below the period."""
        return self.window - self.period + 1


def remove_repeated_passages(
    docs: DataFrame,
    anchoring: AnchorConfig = AnchorConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and deduplicated ``text`` per row.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if the word
    is in a window that also occurs in a document with a smaller id. Matching uses the original
    input, not the deduplicated text. ``removed`` lists zero-based, end-exclusive word ranges.

    Repeats within a document or between rows with the same id are not removed. A null id is treated
    as the largest id, and null text as empty. Other columns are ignored, and empty input produces
    empty output. Documents are never split, so a task needs memory of about 40x the longest text.
    """
    texts, n_shards = _partition_into_shards(docs, shard_bytes)
    with workspace(docs.sparkSession) as persist:
        candidates = persist(_find_candidate_matches(texts, n_shards, anchoring))

    def fetch_originals(rows: pa.Table, requests: pa.Table) -> pa.Table:
        shard = _Shard(rows, anchoring)
        runs = requests.select(["location", "windows"])
        positions = runs["location"].to_numpy() % 2**_POSITION_BITS
        originals = map(shard.passage, positions.tolist(), runs["windows"].to_pylist())
        return runs.append_column("original", pa.array(originals, pa.binary()))

    def remove_duplicates(rows: pa.Table, duplicate_runs: pa.Table) -> pa.Table:
        positions, n_windows = (
            duplicate_runs[name].to_numpy() for name in ("place", "windows")
        )
        return _Shard(rows, anchoring).without_windows(positions, n_windows)

    source_shard = shiftright("location", _POSITION_BITS).cast("int").alias("shard")
    requests = candidates.select(source_shard, "location", "windows").distinct()
    originals = map_shards(
        texts, fetch_originals, "location long, windows long, original binary", requests
    )
    run_key = struct("location", "windows").alias("run")
    with_originals = join_lookup(
        candidates.select("*", run_key),
        originals.select(run_key, "original"),
        "run",
        spread_by="shard",
    )
    result = map_shards(
        texts,
        remove_duplicates,
        _RESULT_SCHEMA,
        _find_duplicate_runs(with_originals, anchoring.window),
    )
    exploded = result.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
    return exploded.withColumn("text", col("text").cast("string"))


def _partition_into_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign rows to shards by content hash, so the assignment is deterministic across reads.

    If duplicates of a row would skew its shard, identical rows are collapsed into one row with a
    ``copies`` count.
    """
    texts = docs.select(document_id(), document_text().cast("binary").alias("text"))
    texts = texts.selectExpr("*", "xxhash64(doc_id, text) AS lot", "1L AS copies")
    row_bytes = estimate_row_bytes(col("text"))
    sizes_by_hash = materialize(
        texts.groupBy("lot").agg(
            F.sum(row_bytes).alias("weight"), F.max(row_bytes).alias("single")
        )
    )
    if not sizes_by_hash.where(col("weight") - col("single") > shard_bytes).isEmpty():
        texts = texts.groupBy("doc_id", "text", "lot").agg(
            F.sum("copies").alias("copies")
        )
    n_shards = estimate_shard_count(sizes_by_hash, col("weight"), shard_bytes)
    return (
        texts.withColumn("shard", pmod("lot", n_shards).cast("int")).drop("lot"),
        n_shards,
    )


def _find_candidate_matches(
    texts: DataFrame, n_shards: int, anchoring: AnchorConfig
) -> DataFrame:
    anchor_agg = GlobalAggregate(n_shards, np.add)
    window_agg = GlobalAggregate(n_shards, MinPairCombiner, wide=True)

    def emit_anchors(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, anchoring)
        return anchor_agg.slices(shard.number, shard.anchors()[1])

    def emit_windows(rows: pa.Table, anchor_replies: pa.Table) -> pa.Table:
        shard = _Shard(rows, anchoring)
        return window_agg.slices(shard.number, shard.extend_anchors(anchor_replies)[1])

    def emit_candidates(rows: pa.Table, replies: pa.Table) -> pa.Table:
        shard = _Shard(rows, anchoring)
        positions, partial_agg = shard.extend_anchors(
            replies.filter(pc.invert(replies["on_windows"]))
        )
        return shard.claims(
            positions, partial_agg.totals(replies.filter(replies["on_windows"]))
        )

    anchor_counts = anchor_agg.replies(map_shards(texts, emit_anchors, SLICES_DDL))
    earliest_windows = window_agg.replies(
        map_shards(texts, emit_windows, SLICES_DDL, anchor_counts)
    )
    replies = anchor_counts.withColumn("on_windows", lit(False)).union(
        earliest_windows.withColumn("on_windows", lit(True))
    )
    return map_shards(texts, emit_candidates, _CANDIDATE_SCHEMA, replies)


def _find_duplicate_runs(candidates: DataFrame, window_size: int) -> DataFrame:
    """Return ``shard``, starting ``place`` and ``windows`` for runs also found under a smaller id.

    A window that differs from the earliest window with the same hash fails verification wherever it
    occurs. The mismatched candidates and their originals therefore include every occurrence needed
    to resolve hash collisions.
    """

    def extract_window(passage_col: str) -> Column:
        words = split(decode(passage_col, "ISO-8859-1"), " ")
        return F.slice(words, col("offset") + 1, window_size).alias("content")

    is_match = col("words") == col("original")
    confirmed = candidates.where(is_match).select(
        "shard", "windows", "first_id", inline("holders")
    )

    offsets = explode(sequence(lit(0), col("windows").cast("int") - 1))
    original = struct(
        lit(None).cast("long").alias("place"), col("first_id").alias("id")
    )
    window_pair = array(
        struct(extract_window("words"), col("holders")),
        struct(extract_window("original"), array(original).alias("holders")),
    )
    regrouped = (
        candidates.where(~is_match)
        .withColumn("offset", offsets)
        .select("shard", "offset", inline(window_pair))
        .select("shard", "offset", "content", inline("holders"))
        .withColumn("first_id", F.min("id").over(Window.partitionBy("content")))
        .selectExpr(
            "shard", "1L AS windows", "first_id", "place + offset AS place", "id"
        )
    )
    return (
        confirmed.union(regrouped)
        .where("first_id < id")
        .select("shard", "place", "windows")
    )


class _Shard:
    """The tokenized documents of one shard, in a deterministic order."""

    def __init__(self, rows: pa.Table, anchoring: AnchorConfig):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._anchoring = anchoring
        self._texts = self._rows["text"].to_pylist()
        self._split_texts = {}
        self.number = rows["shard"][0].as_py()
        self.words = HashedWords(self._texts)
        self.ids = np.repeat(
            self._rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy(), self.words.counts
        )

    def anchors(self) -> tuple[np.ndarray, PartialAggregate]:
        """Return the anchor positions and the count of each anchor within this shard."""
        period = self._anchoring.period
        length = self._anchoring.anchor
        cover_mask = np.isin(np.arange(period), np.mod(self._anchoring.cover, period))
        positions = np.flatnonzero(
            cover_mask[self._before % period] & (self._ahead >= length)
        )
        hashes = self.words.grams_at(positions, length)
        return positions, PartialAggregate(
            hashes, np.ones(len(hashes), np.int64), np.add
        )

    def extend_anchors(self, replies: pa.Table) -> tuple[np.ndarray, PartialAggregate]:
        """Return the positions and earliest occurrences of windows containing repeated anchors."""
        period = self._anchoring.period
        window_size = self._anchoring.window
        anchors, partial_agg = self.anchors()
        anchors = anchors[partial_agg.totals(replies) > 1]
        leftmost = anchors - np.minimum(self._before[anchors], period - 1)
        positions = np.flatnonzero(
            self._covered(leftmost, anchors + 1) & (self._ahead >= window_size)
        )
        occurrences = np.empty(len(positions), MinPairCombiner.dtype)
        occurrences["first"], occurrences["second"] = self.ids[
            positions
        ], self._located(positions)
        return positions, PartialAggregate(
            self.words.grams_at(positions, window_size), occurrences, MinPairCombiner
        )

    def claims(self, positions: np.ndarray, earliest: np.ndarray) -> pa.Table:
        """Return candidate matches: runs of windows consecutive both here and in the original."""
        is_repeat = earliest["second"] != self._located(positions)
        positions = positions[is_repeat]
        earliest = earliest[is_repeat]
        deltas = np.diff([positions, earliest["second"]], prepend=-2)
        run_starts = np.flatnonzero((deltas != 1).any(axis=0))
        run_positions = positions[run_starts]
        run_lengths = np.diff(run_starts, append=len(positions))

        occurrences = defaultdict(list)
        columns = (
            run_positions,
            self.ids[run_positions],
            run_lengths,
            earliest[run_starts],
        )
        for position, doc_id, n_windows, (first_id, location) in zip(
            *(c.tolist() for c in columns)
        ):
            words = self.passage(position, n_windows)
            occurrences[location, n_windows, first_id, words].append((position, doc_id))
        numeric_fields = np.array([key[:3] for key in occurrences], np.int64).reshape(
            -1, 3
        )
        return pa.table(
            {
                "shard": np.full(len(occurrences), self.number, np.int32),
                **dict(zip(["location", "windows", "first_id"], numeric_fields.T)),
                "words": pa.array([key[3] for key in occurrences], pa.binary()),
                "holders": pa.array(occurrences.values(), _OCCURRENCES_TYPE),
            }
        )

    def passage(self, position: int, n_windows: int) -> bytes:
        """Return the words covered by a run of windows, joined by spaces."""
        row_index = self.words.starts.searchsorted(position, "right") - 1
        if row_index not in self._split_texts:
            self._split_texts[row_index] = self._texts[row_index].split()
        start = position - self.words.starts[row_index]
        return b" ".join(
            self._split_texts[row_index][start : start + self._words_under(n_windows)]
        )

    def without_windows(self, positions: np.ndarray, n_windows: np.ndarray) -> pa.Table:
        """Remove the runs of windows starting at ``positions`` and return the result rows."""
        covered = self._covered(positions, positions + self._words_under(n_windows))
        masks = np.split(covered, self.words.starts[1:])
        deduplicated = [
            _remove_words(text, mask) for text, mask in zip(self._texts, masks)
        ]
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_words": self.words.counts,
                "n_removed": pa.array(
                    [np.count_nonzero(mask) for mask in masks], pa.int64()
                ),
                "removed": pa.array(
                    [ranges for _, ranges in deduplicated], _WORD_RANGES_TYPE
                ),
                "text": pa.array([text for text, _ in deduplicated], pa.binary()),
                "copies": self._rows["copies"],
            }
        )

    @cached_property
    def _before(self) -> np.ndarray:
        """The word offset of each position within its document."""
        return np.arange(len(self.ids)) - np.repeat(
            self.words.starts, self.words.counts
        )

    @cached_property
    def _ahead(self) -> np.ndarray:
        """The number of words from each position to the end of its document, inclusive."""
        return np.repeat(self.words.counts, self.words.counts) - self._before

    def _located(self, positions: np.ndarray) -> np.ndarray:
        return (self.number << _POSITION_BITS) + positions

    def _words_under(self, n_windows: np.ndarray | int) -> np.ndarray | int:
        return n_windows + self._anchoring.window - 1

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions covered by any of the ranges."""
        size = len(self.ids) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0


def _remove_words(
    text: bytes, removal_mask: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    if not removal_mask.any():
        return text, []
    boundaries = np.flatnonzero(
        np.diff(removal_mask, prepend=False, append=False)
    ).tolist()
    remaining_text = b"".join(
        compress(_WORD_AND_SPACE.findall(text), (~removal_mask).tolist())
    )
    return remaining_text, list(zip(boundaries[::2], boundaries[1::2]))
