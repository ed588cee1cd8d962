"""Audits of a delivery's records before they are loaded."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    lower,
    sha2,
    struct,
    unhex,
)

from aeromart import vocabulary as V
from aeromart.functions.numbers import sum_or_zero
from aeromart.functions.text import fill_null, clean_text
from aeromart.operators.joins import join_lookup
from aeromart.operators.keyed import RECORD_COUNT, first_per_key, tally
from aeromart.operators.sizing import repartition_small_input
from aeromart.schemas import POSITION, RAW_FLIGHTS, RAW_TABLES
from aeromart.sources.delivery import Delivery
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import materialize

_PROFILE_KEY_COLUMNS = ("table_name", "column_name")


def profile_columns(delivery: Delivery) -> DataFrame:
    """Profile each text column for blanks, extra whitespace, exact cardinality and maximum length."""
    unpivoted_tables = [
        repartition_small_input(delivery.table(table), POSITION)
        .unpivot([], table.text_columns, "column_name", "raw")
        .withColumn("table_name", lit(table.file_name))
        for table in RAW_TABLES
    ]
    raw_counts = (
        reduce(DataFrame.unionByName, unpivoted_tables)
        .groupBy(*_PROFILE_KEY_COLUMNS, "raw")
        .count()
    )
    value_counts = (
        raw_counts.withColumn("value", clean_text("raw"))
        .groupBy(*_PROFILE_KEY_COLUMNS, "value")
        .agg(
            F.sum("count").alias("rows"),
            sum_or_zero("count", where=col("raw") != col("value")).alias("untidy"),
        )
    )
    all_columns_df = create_literal_df(
        value_counts.sparkSession,
        [
            dict(zip(_PROFILE_KEY_COLUMNS, (t.file_name, name)))
            for t in RAW_TABLES
            for name in t.text_columns
        ],
        "table_name string, column_name string",
    )
    return (
        value_counts.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(*_PROFILE_KEY_COLUMNS)
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("rows", where=col("value").isNull()).alias("blank_count"),
            sum_or_zero("untidy").alias("untidy_count"),
            count("value").alias("distinct_values"),
            fill_null(F.max(length("value")), 0).alias("max_length"),
        )
    )


def find_duplicate_records(flights: DataFrame) -> DataFrame:
    """Find groups of flight records whose text columns are all equal after cleaning.

    Records are compared by SHA-256 digest, so 32 bytes are shuffled instead of fifteen strings.
    Cleaned text is never empty and contains no tabs, so the hash input is unambiguous.
    """
    hash_input = concat_ws(
        "\t", *[clean_text(column, default="") for column in RAW_FLIGHTS.text_columns]
    )
    digest = unhex(sha2(hash_input, 256))
    return (
        repartition_small_input(flights, POSITION)
        .withColumns({"digest": digest, "passenger_id": clean_text("passenger_id")})
        .groupBy("digest", "passenger_id")
        .agg(
            F.min(POSITION).alias("first_pos"),
            F.max(POSITION).alias("last_pos"),
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(col("copies") > 1)
        .select(
            "first_pos",
            "last_pos",
            "copies",
            "passenger_id",
            "first_received",
            "last_received",
        )
    )


def find_passenger_conflicts(flights: DataFrame) -> DataFrame:
    """Find passengers whose later records conflict with the first, the only one the dimension keeps."""
    attributes = ("first_name", "last_name", "gender", "nationality")
    normalized = repartition_small_input(flights, POSITION).withColumns(
        {
            "passenger_id": clean_text("passenger_id"),
            **{c: lower(clean_text(c)) for c in attributes},
        }
    )
    variants = materialize(tally(normalized, "passenger_id", *attributes))
    variants = variants.where(col("passenger_id") != V.UNKNOWN_CODE)
    first_records = (
        first_per_key(variants, "passenger_id", variants=count("*"))
        .where(col("variants") > 1)
        .select("passenger_id", struct(*attributes).alias("first"))
    )

    def has_conflict(column: str) -> Column:
        return col(column) != col(f"first.{column}")

    name_conflict = has_conflict("first_name") | has_conflict("last_name")
    conflicts = {
        "conflicting_records": name_conflict
        | has_conflict("gender")
        | has_conflict("nationality"),
        "name_conflicts": name_conflict,
        "gender_conflicts": has_conflict("gender"),
        "nationality_conflicts": has_conflict("nationality"),
    }
    return (
        join_lookup(
            variants, first_records, "passenger_id", "inner", spread_by=POSITION
        )
        .groupBy("passenger_id")
        .agg(
            F.min(POSITION).alias("first_pos"),
            F.sum(RECORD_COUNT).alias("record_count"),
            *[
                sum_or_zero(RECORD_COUNT, where=condition).alias(name)
                for name, condition in conflicts.items()
            ],
        )
        .where(col("conflicting_records") > 0)
    )
