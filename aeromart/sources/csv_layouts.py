"""Detect the layout of each file in a CSV source, on the executors, before parsing.

Spark parses all files in a scan the same way, but source files may have different headers, and not
all have one record per line. A single text scan detects both for any number of files. It treats
CR, LF and CRLF as line endings, so it is always splittable.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from aeromart.errors import DataQualityError
from aeromart.operators.sizing import get_conf_bytes
from aeromart.sources import csv_syntax

MAX_HEADER_CHARACTERS = 2**17
"""Limits the data collected to the driver per file. A longer first record is an error."""

MAX_SHORT_FILE_BYTES = 2**23
"""Maximum uncompressed size of a file that a task may load whole."""

Header = tuple[str, ...]


@dataclass(frozen=True)
class Layouts:
    """Source file URIs grouped by layout, excluding files with no content besides line endings.

    Attributes:
        plain: Files with one well-formed record per line, grouped by header.
        short: Other files that are too small to be worth splitting.
        irregular: The remaining files, mapped to their byte counts excluding CR and LF.
    """

    plain: dict[Header, list[str]]
    short: list[str]
    irregular: dict[str, int]


def find_layouts(spark: SparkSession, path: str, *, multiline: bool = True) -> Layouts:
    """Detect layouts for a file, folder or glob. Without ``multiline``, all files count as plain."""
    file_stats_df = _describe_files(spark, path)
    is_plain = col("is_plain") | lit(not multiline)
    header_line = when(is_plain, col("first_line")).alias("text")
    max_split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    is_short = (col("most_bytes") <= min(MAX_SHORT_FILE_BYTES, max_split_bytes)).alias(
        "is_short"
    )
    first_lines_df = file_stats_df.select("file", "content", is_short, header_line)
    layouts = Layouts({}, [], {})
    for header, file_rows in files_by_header(first_lines_df):
        if header is None:
            layouts.short.extend(row.file for row in file_rows if row.is_short)
            layouts.irregular.update(
                (row.file, row.content) for row in file_rows if not row.is_short
            )
        else:
            layouts.plain[header] = [row.file for row in file_rows]
    return layouts


def files_by_header(headers_df: DataFrame) -> Iterator[tuple[Header | None, list[Row]]]:
    """Group rows by the header parsed from ``text``. ``file`` must be the first other column."""
    text = col("text")
    other_columns = [name for name in headers_df.columns if name != "text"]
    is_too_long = length(text) > MAX_HEADER_CHARACTERS
    grouped = headers_df.groupBy(
        is_too_long, when(~is_too_long, csv_syntax.parse_fields(text))
    )
    groups_df = grouped.agg(sort_array(collect_list(struct(*other_columns))))
    for too_long, column_names, file_rows in groups_df.collect():
        if too_long:
            raise DataQualityError(
                f"The first record of {file_rows[0].file} is too long for a header."
            )
        yield None if column_names is None else tuple(column_names), file_rows


def _describe_files(spark: SparkSession, path: str) -> DataFrame:
    line = col("value")
    split_start = col("_metadata.file_block_start")
    # Spark's parser skips whitespace-only lines. The comparison avoids the regex for most lines.
    is_non_blank = (line >= "!") | line.rlike(r"[^\x00-\x20]")
    is_non_empty = line != ""
    lines_df = spark.read.text(path).select(
        "value",
        col("_metadata.file_path").alias("file"),
        when(is_non_empty, struct(split_start, monotonically_increasing_id())).alias(
            "place"
        ),
        when(
            is_non_empty & ~(is_non_blank & csv_syntax.is_well_formed(line)), True
        ).alias("is_odd"),
    )
    # Including collect_set makes Spark find the first line by hash instead of sort aggregation.
    all_lines_valid = size(collect_set("is_odd")) == 0
    return (
        lines_df.groupBy("file")
        .agg(
            min_by(line, "place").alias("first_line"),
            F.sum(octet_length(line)).alias("content"),
            F.sum(octet_length(line) + len("\r\n")).alias("most_bytes"),
            # Spark looks for the header only in the first split.
            (all_lines_valid & (F.min("place.file_block_start") == 0)).alias(
                "is_plain"
            ),
        )
        .where("content > 0")
    )
