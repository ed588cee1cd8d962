"""Corpus table readers and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from aeromart.operators.sizing import broadcast_if_bounded, repartition_small_input
from aeromart.sources.files import join_path
from aeromart.sources.scratch import materialize

MAX_DOC_ID = 2**63 - 1
"""Sentinel for a null id when selecting the minimum id."""

MAX_BROADCAST_KEYS = 500_000
"""Maximum number of keys to broadcast. Each ``document_key`` is 16 bytes."""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(read_corpus_table(spark, folder, "pages"), "page_id")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct(document_id(), xxhash64(document_text()).alias("variant")).alias(
        "key"
    )


def wrap_in_struct(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def keep_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document_key`` flagged as kept.

    ``keep_flags`` has a ``key`` and a ``kept`` flag for each row. Most rows are kept and unique, so
    only dropped or duplicated keys are joined. If there are few enough to broadcast, no text is
    shuffled.
    """
    key_stats = keep_flags.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = materialize(key_stats.where("NOT kept OR n > 1"))
    num_affected, num_duplicated = affected_keys.agg(
        count("*"), count_if("kept")
    ).first()

    def filter_by_keys(keys: DataFrame, num_keys: int, how: str) -> DataFrame:
        keyed_docs = wrap_in_struct(docs, document_key())
        return keyed_docs.join(
            broadcast_if_bounded(keys, num_keys, MAX_BROADCAST_KEYS), "key", how
        )

    retained = filter_by_keys(affected_keys, num_affected, "left_anti")
    if num_duplicated:
        duplicates = filter_by_keys(
            affected_keys.where("kept"), num_duplicated, "left_semi"
        )
        retained = retained.unionByName(duplicates.dropDuplicates(["key"]))
    return retained.select("row.*")
