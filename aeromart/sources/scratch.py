"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from aeromart.errors import ConfigurationError
from aeromart.session import is_local
from aeromart.sources.files import TemporaryFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch tables are scanned in full, so column statistics would only slow writes by about 20%.
_NO_STATISTICS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}
# Parquet v2 delta-encodes ascending IDs and positions.
_COMPACT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise ConfigurationError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder.

    Data written there is deleted when the enclosing ``scratch_scope`` exits or, if there is
    none, when Spark exits.
    """
    parent = _scoped_folder.get() or _application_folder(
        spark.sparkContext, shared_folder(spark)
    )
    return join_path(parent.path, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Plans built inside it must not run afterwards."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, folder: str | None = None, *, compact: bool = False
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using a new scratch folder by default.

    Intended for potentially large results: downstream plans get accurate size statistics and
    column pruning. ``compact`` trades time for smaller files.
    """
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "table")
    df.write.options(**_NO_STATISTICS, **(_COMPACT if compact else {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_buckets(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize ``df`` bucketed by ``keys``, so joins and aggregations on them avoid a shuffle.

    Spark supports bucketing only for catalog tables. The table is external, so it can be dropped
    immediately, while its files have the same lifetime as other scratch data.
    """
    spark = df.sparkSession
    table_name = f"aeromart_scratch_{uuid.uuid4().hex}"
    writer = df.write.options(
        **_NO_STATISTICS, **_COMPACT, path=scratch_folder(spark, "buckets")
    )
    try:
        writer.bucketBy(num_buckets, *keys).saveAsTable(table_name, "parquet")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Cheaper than Parquet for aggregates."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            _application_folder(context, shared_folder(df.sparkSession)).path
        )
    return df.checkpoint()


@lru_cache(maxsize=4)
def _application_folder(context: SparkContext, parent: str) -> TemporaryFolder:
    return TemporaryFolder(context, parent)
