"""Count the records in this project's CSV exports in parallel, without parsing them.

``write_csv`` quotes every value that contains a quote, so only a line with an odd number of quotes
toggles the quote state, and every line that ends outside quotes ends a record. Toggle lines are
rare, and the shuffle is limited to one row per toggle plus one row per input split.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    when,
)

from aeromart.sources.csv_syntax import QUOTE

_FILE_KEYS = ["table_name", "file"]
_SPLIT_KEYS = [*_FILE_KEYS, "range_start"]


def count_exported_records(
    spark: SparkSession, folders: Mapping[str, str]
) -> dict[str, int]:
    """Count records per ``write_csv`` output folder, excluding any truncated inside quotes."""
    lines_df = reduce(
        DataFrame.union, [_read_lines(spark, *item) for item in folders.items()]
    )
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("range_start")
    starts_in_quotes = (F.sum("toggles").over(file_window) - col("toggles")) % 2 == 1
    record_count = when(starts_in_quotes, col("toggled")).otherwise(
        col("lines") - col("toggled")
    )
    header_count = (col("range_start") == 0).cast("int")
    counts_df = _ranges(lines_df).select(
        "table_name", (record_count - header_count).alias("records")
    )
    return dict.fromkeys(folders, 0) | dict(
        counts_df.groupBy("table_name").sum("records").collect()
    )


def _read_lines(spark: SparkSession, table_name: str, folder: str) -> DataFrame:
    quote_count = octet_length("value") - octet_length(replace("value", lit(QUOTE)))
    return spark.read.text(folder, lineSep="\n").select(
        lit(table_name).alias("table_name"),
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("place"),
        (quote_count % 2 == 1).alias("is_toggle"),
    )


def _ranges(lines_df: DataFrame) -> DataFrame:
    """Count the ``lines`` and quote ``toggles`` in each split.

    ``toggled`` counts the lines whose final quote state differs from the split's initial state.
    """
    toggle_position = when(col("is_toggle"), col("place")).alias("toggle")
    grouped_df = lines_df.groupBy(*_SPLIT_KEYS, toggle_position).agg(
        count("*").alias("lines"), F.max("place").alias("place")
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS)
    # A toggle flips the quote state from its line to the end of the split; the next one reverts it.
    remaining_lines = F.max("place").over(split_window) - col("toggle") + 1
    is_even_toggle = (
        row_number().over(split_window.orderBy(asc_nulls_last("toggle"))) % 2 == 0
    )
    delta = coalesce(
        when(is_even_toggle, -remaining_lines).otherwise(remaining_lines), lit(0)
    )
    return (
        grouped_df.withColumn("change", delta)
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.sum("lines").alias("lines"),
            count("toggle").alias("toggles"),
            F.sum("change").alias("toggled"),
        )
    )
