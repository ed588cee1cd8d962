"""Scratch storage for operators that materialize intermediate results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from aeromart.sources.scratch import materialize, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open_workspaces: Counter[SparkSession] = Counter()
_open_workspaces_lock = Lock()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves the block's single result. Delete intermediate tables on exit.

    Each step is materialized to shared storage, so its shuffle files are no longer needed, even to
    recover from executor loss. Spark is configured to delete them immediately instead of waiting
    for garbage collection.
    """
    save_result = partial(materialize, folder=scratch_folder(spark, "result"))
    with _eager_shuffle_cleanup(spark), scratch_scope(spark):
        yield save_result


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup until the session's last open workspace exits.

    The setting is session-wide but does not affect query results. Sessions that already set it
    explicitly are left unchanged.
    """
    with _open_workspaces_lock:
        manages_conf = (
            spark in _open_workspaces
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _open_workspaces[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _open_workspaces_lock:
            if manages_conf:
                _open_workspaces[spark] -= 1
                if not _open_workspaces[spark]:
                    del _open_workspaces[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
