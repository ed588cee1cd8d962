"""Corpus-wide aggregates over n-gram hashes, joined back to the texts that contain them.

Exploded into rows, the n-grams of a corpus are many times its size, and aggregating and joining
back would shuffle them three times. Instead, the texts are partitioned into small *shards*. Each
shard reduces its hashes to a ``PartialAggregate`` and sends one serialized slice of it to each
*bucket*, a hash range. The bucket merges the slices and replies only with the entries whose global
value differs from the shard's local value.

A bucket receives a hash at most once per shard, however many texts contain it. To bound this fan-in
and keep slices from shrinking to single hashes, a very large corpus is divided into groups of
shards (*districts*) with their own buckets. A second aggregation level then merges these into
global buckets in the same way.

The texts are shuffled once: all passes over the shards within one plan reuse the same exchange.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

SHARD_BYTES = 2**21
"""Bytes of text per shard. A task needs about forty times as much memory to process one."""

ROW_OVERHEAD_BYTES = 32
"""Added to the size of each text, so that short and empty texts count towards the shard size."""

DISTRICT_SHARDS = 2**14
"""Maximum number of shards sending to one bucket: 32 GiB of text. 100 TB is ~3,000 districts."""

_SHARDS_PER_BUCKET = 4

# Multiplying by an odd number is invertible and mixes the lower bits into the upper bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SLICES_DDL = "bucket int, shard int, offset long, labels binary, values binary"
_SLICE_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
_SLICE_SCHEMA = pa.schema(
    zip(["bucket", "shard", "offset", "labels", "values"], _SLICE_TYPES)
)

_REPLIES_DDL = "shard int, entries binary, totals binary"
_REPLY_SCHEMA = pa.schema(
    {"shard": pa.int32(), "entries": pa.binary(), "totals": pa.binary()}
)


def estimate_row_bytes(text: Column) -> Column:
    """Estimate the bytes that a text occupies in a shard, including row overhead."""
    return octet_length(text).cast("long") + ROW_OVERHEAD_BYTES


def estimate_shard_count(texts: DataFrame, row_bytes: Column, shard_bytes: int) -> int:
    """Return a shard count that keeps the mean size within ``shard_bytes`` and uses all cores."""
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def map_shards(
    texts: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``shard``, cogrouped with its ``replies`` if given."""
    shards = texts.groupBy("shard")
    if replies is None:
        return shards.applyInArrow(lambda rows: func(rows), schema)
    cogrouped = shards.cogroup(replies.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda rows, reply_rows: func(rows, reply_rows), schema
    )


class MinPairCombiner:
    """Ufunc-like combiner that reduces integer pairs to their lexicographic minimum."""

    dtype = np.dtype([("first", np.int64), ("second", np.int64)])

    @classmethod
    def reduceat(cls, pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        minima = np.empty(len(starts), cls.dtype)
        minima["first"] = np.minimum.reduceat(pairs["first"], starts)
        is_tied = pairs["first"] == minima["first"].repeat(
            np.diff(starts, append=len(pairs))
        )
        second_values = np.where(is_tied, pairs["second"], np.iinfo(np.int64).max)
        minima["second"] = np.minimum.reduceat(second_values, starts)
        return minima


Combiner = np.ufunc | type[MinPairCombiner]


def _value_dtype(combiner: Combiner) -> np.dtype:
    return getattr(combiner, "dtype", np.dtype(np.int64))


class PartialAggregate:
    """Distinct ``hashes`` in ascending order, with their aggregated ``values``."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, combiner: Combiner):
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        starts = np.flatnonzero(is_group_start)

        self.hashes = sorted_hashes[starts]
        self.values = combiner.reduceat(
            values[order].astype(_value_dtype(combiner)), starts
        )
        self.examples = order[starts]
        self._entries = np.empty(len(order), np.int64)
        self._entries[order] = np.cumsum(is_group_start) - 1

    def totals(self, replies: pa.Table | None = None) -> np.ndarray:
        """Return each input hash's aggregate: corpus-wide with ``replies``, otherwise local."""
        totals = self.values.copy()
        if replies is not None:
            changed_indices = _deserialize_slices(replies["entries"], np.uint32)
            totals[changed_indices] = _deserialize_slices(
                replies["totals"], totals.dtype
            )
        return totals[self._entries]


@dataclass(frozen=True)
class GlobalAggregate:
    """Merges the partial aggregates of all shards into one corpus-wide aggregate.

    The upper bits of a hash select its bucket, where it is identified by a *label*, a fingerprint
    of the hash. Labels are truncated, so up to one hash in 4,000 collides with another, which is
    acceptable where counts may be overestimated. Set ``wide`` to keep all 64 bits.
    """

    shards: int
    combine: Combiner
    wide: bool = False

    def slices(self, shard: int, partial: PartialAggregate) -> pa.Table:
        """Split a shard's partial aggregate by bucket into rows with the ``SLICES_DDL`` schema."""
        labels = (partial.hashes * _HASH_MULTIPLIER).astype(self._label_type)
        first_bucket = shard % self._districts * self._ranges
        return _partition_by_hash_range(
            shard, partial, labels, range(first_bucket, first_bucket + self._ranges)
        )

    def replies(self, slices: DataFrame) -> DataFrame:
        """Merge the slices of all shards into replies for ``PartialAggregate.totals``."""

        def build_replies(slices_df: DataFrame) -> DataFrame:
            return slices_df.groupBy("bucket").applyInArrow(
                lambda rows: self._reply(rows), _REPLIES_DDL
            )

        if self._districts == 1:
            return build_replies(slices)
        buckets = slices.groupBy("bucket")
        global_replies = build_replies(
            buckets.applyInArrow(lambda rows: self._pass_up(rows), SLICES_DDL)
        )
        cogrouped = buckets.cogroup(global_replies.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, reply_rows: self._reply(rows, reply_rows), _REPLIES_DDL
        )

    @property
    def _districts(self) -> int:
        return math.ceil(self.shards / DISTRICT_SHARDS)

    @property
    def _ranges(self) -> int:
        """The number of buckets per district."""
        return math.ceil(self.shards / self._districts / _SHARDS_PER_BUCKET)

    @property
    def _label_type(self) -> type:
        return np.uint64 if self.wide or self._districts > 1 else np.uint32

    def _values(self, slices: pa.Table) -> np.ndarray:
        return _deserialize_slices(slices["values"], _value_dtype(self.combine))

    def _pass_up(self, slices: pa.Table) -> pa.Table:
        """Merge a district bucket and split it by label, as a shard of the global level."""
        bucket = slices["bucket"][0].as_py()
        values = self._values(slices)
        partial = PartialAggregate(
            _deserialize_slices(slices["labels"], self._label_type),
            values,
            self.combine,
        )
        first_bucket = bucket % self._ranges * self._districts
        return _partition_by_hash_range(
            bucket,
            partial,
            partial.hashes,
            range(first_bucket, first_bucket + self._districts),
        )

    def _reply(
        self, slices: pa.Table, global_replies: pa.Table | None = None
    ) -> pa.Table:
        values = self._values(slices)
        partial = PartialAggregate(
            _deserialize_slices(slices["labels"], self._label_type),
            values,
            self.combine,
        )
        totals = partial.totals(global_replies)
        changed_indices = np.flatnonzero(totals != values)

        sizes = pc.binary_length(slices["values"]).to_numpy() // values.itemsize
        slice_starts = np.cumsum(sizes) - sizes
        slice_indices = slice_starts.searchsorted(changed_indices, "right") - 1
        entries = (
            changed_indices
            + (slices["offset"].to_numpy() - slice_starts)[slice_indices]
        )
        changed_slices, starts = np.unique(slice_indices, return_index=True)
        columns = [
            slices["shard"].to_numpy()[changed_slices],
            _serialize_slices(entries.astype(np.uint32), starts),
            _serialize_slices(totals[changed_indices], starts),
        ]
        return pa.table(columns, schema=_REPLY_SCHEMA)


def _partition_by_hash_range(
    sender: int, partial: PartialAggregate, labels: np.ndarray, buckets: range
) -> pa.Table:
    """Partition a partial aggregate into equal-width hash ranges, one per bucket."""
    shift = np.uint64(32)
    bucket_indices = (partial.hashes >> shift) * np.uint64(len(buckets)) >> shift
    used_buckets, starts = np.unique(bucket_indices.astype(np.int64), return_index=True)
    columns = [
        buckets.start + used_buckets,
        np.full(len(starts), sender),
        starts,
        _serialize_slices(labels, starts),
        _serialize_slices(partial.values, starts),
    ]
    return pa.table(columns, schema=_SLICE_SCHEMA)


def _serialize_slices(items: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``items`` at ``starts`` and serialize each slice as one binary value."""
    offsets = pa.array(np.append(starts, len(items)) * items.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _deserialize_slices(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
