"""Read incoming files as a stream and apply each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart.errors import ConfigurationError
from aeromart.schemas import Table
from aeromart.sources import files
from aeromart.sources.scratch import scratch_scope
from aeromart.sources.store import Transaction, Snapshot, TableStore


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start_store_stream(
    stream_df: DataFrame,
    stream_name: str,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given.

    Each micro-batch is committed in one transaction together with the running batch count.
    On restart, Spark may replay the last batch, which is skipped if it was already committed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.change() as txn:
            if batch_id >= (txn.applied(stream_name) or 0):
                apply_batch(txn, batch_df)
                txn.mark_applied(stream_name, batch_id + 1)

    checkpoint = files.join_path(store.root, "_checkpoints", stream_name)
    if store.snapshot().applied(stream_name) and not files.exists(
        store.spark, checkpoint
    ):
        raise ConfigurationError(
            f"{checkpoint} is gone, so it is unknown which files were read."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
    return writer.foreachBatch(write_batch).start()


def merge_with_stored_counts(
    counts_df: DataFrame, snapshot: Snapshot, table: str, keys: Sequence[str]
) -> DataFrame:
    """Return the per-key sum of a batch's counts and those already stored in ``table``."""
    if snapshot.has_table(table):
        counts_df = counts_df.unionByName(
            snapshot.read(table).select(*counts_df.columns)
        )
    sums = [
        F.sum(column).alias(column)
        for column in counts_df.columns
        if column not in keys
    ]
    return counts_df.groupBy(*keys).agg(*sums)
