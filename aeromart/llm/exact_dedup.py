"""Exact deduplication by distributed most-significant-digit radix partitioning.

All documents start in one bucket. Each level splits every open bucket by the next digit (a chunk of
bytes) and strips that digit from the texts. A bucket is closed when it holds a single document, or
when all its texts are fully consumed and therefore byte-identical. Equality never relies on a hash.

Most documents are in singleton buckets after the first level, so only that level shuffles the full
corpus. Digit width grows geometrically, so the number of levels is logarithmic in the length of the
longest duplicated text. Buckets are counted with partial aggregation, and large ones are salted
when joined back to their documents. No bucket is ever collected into a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    substring,
    when,
)

from aeromart.llm.corpus import document_id, document_key, document_text, keep_documents
from aeromart.llm.expressions import ascii_lower
from aeromart.llm.workspace import workspace
from aeromart.operators.joins import join_counted
from aeromart.sources.scratch import materialize

INITIAL_DIGIT_BYTES = 256
"""Long enough to extend past the boilerplate first line that many unrelated documents share."""

_DIGIT_GROWTH = 16
_MAX_DIGIT_BYTES = 2**24


def normalised_text() -> Column:
    """Return the default deduplication key: the text with ASCII letters lowercased."""
    return ascii_lower(document_text())


def group_equal_texts(
    docs: DataFrame,
    compared: Column | None = None,
    carry: Sequence[Column] = (),
    first_digit_bytes: int = INITIAL_DIGIT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Rows with equal ``compared`` values form a group, with null treated as an empty string. Exactly
    one row per group is marked as kept: the one with the largest id, or a single copy if that row
    is duplicated. Null ids sort lowest. Other columns are ignored, and empty input gives empty
    output.
    """
    compared = normalised_text() if compared is None else coalesce(compared, lit(""))
    pending_rows = docs.select(
        document_id(),
        struct(*carry or [lit(True)]).alias("carried"),
        lit(None).cast("long").alias("row_number"),
        lit(0).cast("long").alias("bucket"),
        compared.cast("binary").alias("rest"),
    )
    with workspace(docs.sparkSession) as persist_result:
        levels = [_split_buckets(pending_rows, first_digit_bytes, spread_by="doc_id")]
        while not (pending_rows := levels[-1].where("NOT closed")).isEmpty():
            digit_bytes = min(
                first_digit_bytes * _DIGIT_GROWTH ** len(levels), _MAX_DIGIT_BYTES
            )
            levels.append(
                _split_buckets(pending_rows, digit_bytes, spread_by="row_number")
            )
        output_columns = ["doc_id", "keep_id", "group_size", "kept"]
        resolved = persist_result(
            reduce(DataFrame.union, levels)
            .where("closed")
            .select(*output_columns, "carried")
        )
    return (
        resolved.select(*output_columns, "carried.*")
        if carry
        else resolved.select(output_columns)
    )


def drop_exact_duplicates(docs: DataFrame, compared: Column | None = None) -> DataFrame:
    """Return the rows that ``group_equal_texts`` marks as kept, with all columns unchanged."""
    return keep_documents(
        docs, group_equal_texts(docs, compared, carry=[document_key()])
    )


def _split_buckets(rows: DataFrame, digit_bytes: int, spread_by: str) -> DataFrame:
    """Run one radix level: split buckets on the next ``digit_bytes`` bytes and materialize."""
    keyed_rows = rows.select(
        "doc_id",
        "carried",
        "row_number",
        struct("bucket", substring("rest", 1, digit_bytes).alias("digit")).alias(
            "branch"
        ),
        substr("rest", lit(digit_bytes + 1)).alias("rest"),
    )
    multi_row_buckets = materialize(
        keyed_rows.groupBy("branch")
        .agg(
            count("*").alias("size"),
            F.max(struct("doc_id", "row_number")).alias("winner"),
            bool_and(length("rest") == 0).alias("ended"),
        )
        .where("size > 1")
        .withColumn("bucket", monotonically_increasing_id())
    )
    joined = join_counted(
        keyed_rows, multi_row_buckets, "branch", count="size", spread_by=spread_by
    )

    is_unique = col("size").isNull()
    # Only materialized rows have the stable row numbers needed to break ties between duplicates.
    is_resolved = col("ended") & col("row_number").isNotNull()
    return materialize(
        joined.select(
            "doc_id",
            "carried",
            monotonically_increasing_id().alias("row_number"),
            "bucket",
            when(~is_unique, col("rest")).alias("rest"),
            (is_unique | is_resolved).alias("closed"),
            when(is_unique, col("doc_id"))
            .otherwise(col("winner.doc_id"))
            .alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("row_number") == col("winner.row_number"))).alias("kept"),
        )
    )
