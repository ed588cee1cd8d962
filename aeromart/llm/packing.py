"""Sequence packing using best-two-fit bin packing (Friesen and Langston, 1991).

Each training sequence is filled greedily with the longest pieces that fit. Its shortest piece is
then swapped for two unpacked pieces if that leaves less unused capacity.

Pieces are hash-partitioned into pools, and each pool is packed by one task, which needs only their
lengths. Each pool has the same length distribution as the corpus, so the overhead compared with
global packing is about one partially filled sequence per pool.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from aeromart.llm.corpus import wrap_in_struct
from aeromart.sources.scratch import materialize

POOL_PIECES = 20_000

_PLACEMENTS_SCHEMA = "number long, sequence_id long, offset long"


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Every row is packed, including duplicates, and ties in length are broken by stored order.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through.
    Empty input returns an empty result. Raises ``ValueError`` for a null or out-of-range length.
    """
    length = col("length").cast("long").alias("length")
    indexed = materialize(
        wrap_in_struct(pieces, length, monotonically_increasing_id().alias("number"))
    )
    n_total, n_valid = indexed.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length between 1 and {capacity}."
        )

    n_pools = max(math.ceil(n_total / pool_pieces), 1)
    pooled = indexed.select(
        "number", "length", pmod(xxhash64("number"), n_pools).alias("pool")
    )
    placements = pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), _PLACEMENTS_SCHEMA
    )
    packed_row = col("row").withField("sequence_id", col("sequence_id"))
    packed_row = packed_row.withField("offset", col("offset"))
    return (
        indexed.join(placements, "number")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with ``token_bytes`` into one row per training sequence.

    Each row has ``sequence_id``, ``length``, the concatenated ``token_bytes`` and an ordered
    ``pieces`` array (``offset``, ``length``, ``doc_id``, ``piece``) that defines the attention mask
    boundaries. No padding is added, and group size is bounded by the sequence capacity. Null ids
    and duplicate documents pass through, other columns are ignored, and empty input returns an
    empty result.
    """
    pieces = collect_list(struct("offset", "length", "doc_id", "piece"))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(token_bytes) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_bytes"
        ),
        sort_array(pieces).alias("pieces"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the contents of each sequence, as indexes into ``lengths``."""
    unpacked = _PieceLengthIndex(lengths, capacity)
    while unpacked.longest_within(capacity):
        sequence, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            sequence.append(unpacked.take(length))
            remaining -= length
        shortest = lengths[sequence[-1]]
        # Never swap out the only piece: it is the longest left and would be no easier to pack later.
        if len(sequence) > 1 and (
            pair := unpacked.tightest_pair(shortest + 1, shortest + remaining)
        ):
            unpacked.put(sequence.pop(), shortest)
            sequence.extend(unpacked.take(length) for length in pair)
        yield sequence


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, using the row id of each sequence's first piece as its sequence id.

    Sorting the input keeps task retries deterministic.
    """
    pool = pool.sort_by("number")
    row_ids = pool["number"].to_numpy()
    lengths = pool["length"].to_pylist()
    sequence_ids = np.empty_like(row_ids)
    offsets = np.empty_like(row_ids)
    for sequence in best_two_fit(lengths, capacity):
        offset = 0
        for piece in sequence:
            sequence_ids[piece], offsets[piece] = row_ids[sequence[0]], offset
            offset += lengths[piece]
    return pa.table({"number": row_ids, "sequence_id": sequence_ids, "offset": offsets})


class _PieceLengthIndex:
    """An index of unpacked pieces by length.

    Available lengths are tracked in two integer bitsets, one of them bit-reversed. A shift and a
    bitwise AND of the two finds all pairs with a given sum at once.
    """

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._capacity = capacity
        self._pieces = [[] for _ in range(capacity + 1)]
        self._present = self._mirrored = 0
        for piece in reversed(range(len(lengths))):
            self.put(piece, lengths[piece])

    def put(self, piece: int, length: int) -> None:
        if not self._pieces[length]:
            self._flip(length)
        self._pieces[length].append(piece)

    def take(self, length: int) -> int:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            self._flip(length)
        return piece

    def longest_within(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return _highest_bit(self._present, limit)

    def tightest_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the lengths of the two pieces with the largest sum in the range, or ``None``.

        Ties go to the most balanced pair, which saves short pieces for small gaps.
        """
        for total in range(max_total, min_total - 1, -1):
            pair_bits = self._present & (self._mirrored >> (self._capacity - total))
            has_equal_pair = len(self._pieces[total // 2]) > 1
            if shorter := _highest_bit(
                pair_bits, total // 2 if has_equal_pair else (total - 1) // 2
            ):
                return total - shorter, shorter
        return None

    def _flip(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _highest_bit(bits: int, limit: int) -> int:
    return max((bits & ((2 << limit) - 1)).bit_length() - 1, 0)
