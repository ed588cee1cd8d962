"""Find record boundaries in parallel (framing) for CSV files with multiline values.

Whether a line ending terminates a record depends on all preceding quotes, which makes framing a
prefix scan (see ``quote_scan``).

1. Tasks divide their input splits into *fragments*: a line ending and the text up to the next one.
2. They pack the quote state transitions of every 64 fragments into one row, a bitmap *word*. Only
   words are scanned.
3. Each split composes its words and counts its records for both possible initial states: outside
   quotes and inside quotes.
4. A scan over a file's splits gives each its initial state and the number of preceding records.
5. That is enough to number the records of *regular* splits, where every fragment is a record. Other
   fragments are joined to their word, and only multi-fragment records are shuffled and reassembled.

Spark's text source does not report which line ending it matched, so it is given an explicit
single-byte delimiter (``cut``). This is LF, falling back to CR and then the comma if a file has
too long a run of text without one.

A small file is a single split that starts outside quotes, so it needs no prefix scan.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bitwise_not,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lead,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from aeromart.errors import DataQualityError
from aeromart.operators.bitmaps import key_bit_mask, key_word_index
from aeromart.operators.sizing import get_conf_bytes
from aeromart.sources import csv_syntax, quote_scan
from aeromart.sources.files import exact_path
from aeromart.sources.scratch import materialize

MAX_PIECE_BYTES = 2**23
"""Maximum size of a chunk between two delimiters, while a fallback delimiter is still available."""

MAX_RECORD_BYTES = 2**26
"""A record spanning whole splits that total more than this is assumed to have an unclosed quote."""

MAX_BROADCAST_WORDS = 500_000
"""Broadcast threshold for bitmap words (56 bytes each). Above it, a shuffle join is used."""

_CUTS = "\n\r,"
_BOM_BYTES = 3
_SPLIT_KEYS = ["file", "range_start"]
_UNCLOSED_QUOTE_MESSAGE = "{} has a quote that is never closed."
_MAX_LINE_LENGTH_OPTION = "mapreduce.input.linerecordreader.line.maxlength"


class FramedRecords(NamedTuple):
    """Raw ``records`` (``file``, 1-based ``record_no``, ``text``) and per-file ``headers``."""

    records: DataFrame
    headers: DataFrame


def frame_short_files(
    spark: SparkSession, uris: Sequence[str], *, strict: bool = False
) -> FramedRecords:
    """Read each file whole and split it into records, without shuffling or materializing.

    Raises:
        DataQualityError: With ``strict``, if a file ends with an unclosed quote.
    """
    files_df = spark.read.text(list(map(exact_path, uris)), wholetext=True)
    file = col("_metadata.file_path").alias("file")
    text = make_valid_utf8("value")
    if strict:
        is_unclosed = csv_syntax.leaves_quote_open(
            element_at(csv_syntax.records(text), -1)
        )
        if (
            malformed_file := files_df.where(is_unclosed)
            .select(file)
            .agg(F.min("file"))
            .first()[0]
        ):
            raise DataQualityError(_UNCLOSED_QUOTE_MESSAGE.format(malformed_file))
    exploded_df = files_df.select(file, posexplode_outer(csv_syntax.records(text)))
    return FramedRecords(
        exploded_df.selectExpr("file", "pos + 1L AS record_no", "col AS text"),
        files_df.select(file, csv_syntax.first_record(text).alias("text")),
    )


def frame_records(
    spark: SparkSession, contents: Mapping[str, int], *, strict: bool = False
) -> FramedRecords:
    """Split files of any size into records using the prefix scan, and materialize them.

    ``contents`` maps each file's URI to its byte count excluding CR and LF. A delimiter is accepted
    for a file only if the read returns all of those bytes. Empty lines are skipped.

    Raises:
        DataQualityError: If an oversized record suggests an unclosed quote or, with ``strict``,
            if a file ends with an unclosed quote.
    """
    max_chunk_bytes = min(
        MAX_PIECE_BYTES, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    attempts = [*[(cut, max_chunk_bytes) for cut in _CUTS], ("\n", 2**31 - 1)]
    pending = dict(contents)
    record_dfs = []
    max_header_offset = 0
    for cut, limit in attempts:
        # Materialize, because a second scan could produce different split boundaries.
        fragments_df = materialize(_fragments(spark, list(pending), cut, limit))
        words = _words(fragments_df)
        splits_df = materialize(_ranges(words))
        completed = [
            summary
            for summary in _collect_file_summaries(splits_df)
            if summary.content >= pending[summary.file] and summary.unread < limit - 1
        ]
        for summary in completed:
            _check_quotes(summary, strict)
            del pending[summary.file]
            max_header_offset = max(max_header_offset, summary.header_range)
        if completed:
            record_dfs += _records(
                fragments_df, words, splits_df.where(~col("file").isin(*pending)), cut
            )
        if not pending:
            records_df = reduce(DataFrame.union, record_dfs)
            headers_df = records_df.where(
                f"record_no = 1 AND range_start <= {max_header_offset}"
            )
            return FramedRecords(
                records_df.drop("range_start"), headers_df.select("file", "text")
            )
    raise DataQualityError(f"{min(pending)} has changed while it was being read.")


def _fragments(spark: SparkSession, uris: list[str], cut: str, limit: int) -> DataFrame:
    """Read files as fragments, each with its preceding byte at the start of ``text``.

    The reader skips chunks longer than ``limit``.
    """
    reader = spark.read.option(_MAX_LINE_LENGTH_OPTION, limit)
    chunk = col("value")
    without_newlines = replace(replace(chunk, lit("\r")), lit("\n"))
    with_delimiter = concat(lit(cut), make_valid_utf8(chunk))
    # Line endings stay with the preceding text, except for the last one before text or a comma.
    boundary_pattern = r"(?=[\r\n](?![\r\n]))" if cut == "," else r"(?=[\r\n][^\r\n])"
    # The CR of a CRLF is not a boundary. Ignore it to avoid running the regex on every line.
    without_last_byte = substr(chunk.cast("binary"), lit(1), octet_length(chunk) - 1)
    search_text = chunk if cut == "," else without_last_byte.cast("string")
    has_newline = search_text.contains("\r") | search_text.contains("\n")
    exploded_df = reader.text(list(map(exact_path, uris)), lineSep=cut).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("range_start"),
        "_metadata.file_size",
        (octet_length(chunk) + 1).alias("bytes"),
        (octet_length(without_newlines) + int(cut == ",")).alias("content"),
        posexplode(
            when(has_newline, split(with_delimiter, boundary_pattern)).otherwise(
                array(with_delimiter)
            )
        ),
    )

    text = col("col")
    is_chunk_start = col("pos") == 0
    body = _strip_leading_byte(text)
    has_quote = text.contains(csv_syntax.QUOTE)
    has_text = ~substring(text, 2, 1).isin("", "\r", "\n")
    precedes_comma = (body == "") & lit(cut == ",")
    with_opening_quote = concat(lit(csv_syntax.QUOTE), text)
    return exploded_df.select(
        *_SPLIT_KEYS,
        "file_size",
        monotonically_increasing_id().alias("place"),
        text.alias("text"),
        *[
            when(is_chunk_start, col(size_col)).alias(size_col)
            for size_col in ("bytes", "content")
        ],
        (~is_chunk_start | lit(cut != ",")).alias("begins_line"),
        (has_text | precedes_comma).alias("is_filled"),
        (has_quote & csv_syntax.leaves_quote_open(body)).alias("open_if_outside"),
        (~has_quote | csv_syntax.leaves_quote_open(with_opening_quote)).alias(
            "open_if_inside"
        ),
    )


def _strip_leading_byte(text: Column) -> Column:
    """Drop the first byte as binary, since string ``substring`` and ``trim`` scan by character."""
    return substr(text.cast("binary"), lit(2)).cast("string")


def _trim_fragment(text: Column) -> Column:
    """Strip a fragment's leading delimiter byte and trailing line endings."""
    return substring_index(substring_index(_strip_leading_byte(text), "\r", 1), "\n", 1)


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEYS).orderBy("word")


def _words(fragments_df: DataFrame) -> DataFrame:
    """Prefix-scan each split's bitmap words, built by partial aggregation before the shuffle."""
    words = fragments_df.groupBy(
        *_SPLIT_KEYS, "file_size", key_word_index("place")
    ).agg(
        *quote_scan.quote_state_aggregates("place"),
        quote_scan.bitmask_agg(col("begins_line"), "place").alias("line_bits"),
        quote_scan.bitmask_agg(col("is_filled"), "place").alias("filled_bits"),
        *[F.sum(size_col).alias(size_col) for size_col in ("bytes", "content")],
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    is_file_start = (col("range_start") == 0) & (
        row_number().over(_split_window()) == 1
    )
    first_line_mask = when(is_file_start, key_bit_mask("first_place")).otherwise(0)
    scanned_df = quote_scan.scan_rows(quote_scan.scan_bits(words), _split_window())
    return scanned_df.withColumn(
        "line_bits", col("line_bits").bitwiseOR(first_line_mask)
    )


def _record_start_bits(split_starts_in_quotes: Column) -> Column:
    """Return a bitmask of the fragments in a word that start a record."""
    in_quotes_bits = quote_scan.bits_beginning_open(
        quote_scan.begins_open(split_starts_in_quotes)
    )
    return (
        col("line_bits")
        .bitwiseAND(col("filled_bits"))
        .bitwiseAND(bitwise_not(in_quotes_bits))
    )


def _ranges(words: DataFrame) -> DataFrame:
    """Aggregate words to one row per split, so that file-level windows process only those rows."""
    initial_states = {"outside": lit(False), "inside": lit(True)}
    end_states = {
        name: max_by(quote_scan.ends_open(state), "word")
        for name, state in initial_states.items()
    }
    summaries_df = words.groupBy(*_SPLIT_KEYS, "file_size").agg(
        *[end_state.alias(f"open_if_{name}") for name, end_state in end_states.items()],
        *[
            F.sum(bit_count(_record_start_bits(s))).alias(f"records_if_{n}")
            for n, s in initial_states.items()
        ],
        *[F.sum(size_col).alias(size_col) for size_col in ("bytes", "content")],
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
    )
    file_window = Window.partitionBy("file")
    outside_quotes = initial_states["outside"]
    ordered_window = file_window.orderBy("range_start")
    starts_in_quotes = quote_scan.begins_open(outside_quotes)
    ends_in_quotes = quote_scan.ends_open(outside_quotes)
    record_count = when(starts_in_quotes, col("records_if_inside")).otherwise(
        col("records_if_outside")
    )
    is_last_split = lead("range_start").over(ordered_window).isNull()
    # Each chunk's size includes one delimiter, and the reader has dropped any byte-order mark.
    unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
    ends_with_delimiter = unread_bytes.isin(0, _BOM_BYTES)
    all_start_records = record_count == col("last_place") - col("first_place") + 1
    return quote_scan.scan_rows(summaries_df, ordered_window).select(
        *_SPLIT_KEYS,
        "first_place",
        (all_start_records & ~ends_in_quotes).alias("is_regular"),
        "content",
        unread_bytes.alias("unread"),
        starts_in_quotes.alias("begins_open"),
        (F.sum(record_count).over(ordered_window) - record_count).alias(
            "records_before"
        ),
        when(record_count == 0, col("bytes")).alias("covered_bytes"),
        (is_last_split & ends_in_quotes).alias("is_unclosed"),
        when(is_last_split & ends_with_delimiter, col("last_place")).alias(
            "place_before_final_cut"
        ),
    )


def _collect_file_summaries(splits_df: DataFrame) -> list[Row]:
    spanned_bytes = F.sum("covered_bytes").over(
        Window.partitionBy("file", "records_before")
    )
    spans_df = splits_df.repartition("file").withColumn("covered", spanned_bytes)
    return (
        spans_df.groupBy("file")
        .agg(
            F.sum("content").alias("content"),
            F.max("unread").alias("unread"),
            bool_or("is_unclosed").alias("is_unclosed"),
            (F.max("covered") > MAX_RECORD_BYTES).alias("runs_away"),
            F.max(when(col("records_before") == 0, col("range_start"))).alias(
                "header_range"
            ),
        )
        .collect()
    )


def _check_quotes(summary: Row, strict: bool) -> None:
    if summary.runs_away:
        raise DataQualityError(
            f"{summary.file} has a record of over {MAX_RECORD_BYTES} bytes; is a quote left open?"
        )
    if strict and summary.is_unclosed:
        raise DataQualityError(_UNCLOSED_QUOTE_MESSAGE.format(summary.file))


def _records(
    fragments_df: DataFrame, words: DataFrame, splits_df: DataFrame, cut: str
) -> list[DataFrame]:
    """Return records from regular splits, then single- and multi-fragment records from the rest."""
    is_regular = col("is_regular") & lit(cut != ",")
    regular_df = fragments_df.join(splits_df.where(is_regular), _SPLIT_KEYS).select(
        *_SPLIT_KEYS,
        expr("records_before + place - first_place + 1 AS record_no"),
        _trim_fragment(col("text")).alias("text"),
    )
    numbered_df = _assign_record_numbers(
        fragments_df,
        materialize(_resolve_quote_states(words, splits_df.where(~is_regular))),
        cut,
    )
    sorted_texts = sort_array(collect_list(struct("range_start", "place", "text")))[
        "text"
    ]
    reassembled_df = materialize(
        numbered_df.where("NOT is_whole AND text IS NOT NULL")
        .groupBy("file", "record_no")
        .agg(
            F.min("range_start").alias("range_start"),
            array_join(sorted_texts, "").alias("text"),
        )
        .where("text != ''")
    )
    return [
        df.select(*regular_df.columns)
        for df in (regular_df, numbered_df.where("is_whole"), reassembled_df)
    ]


def _resolve_quote_states(words: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Resolve each word's record starts and quote states from its split's initial state."""
    split_states_df = splits_df.select(
        *_SPLIT_KEYS, "begins_open", "records_before", "place_before_final_cut"
    )
    initial_state = col("begins_open")
    record_count = bit_count("start_bits")
    preceding_in_split = F.sum(record_count).over(_split_window()) - record_count
    return (
        words.join(split_states_df, _SPLIT_KEYS)
        .withColumn("start_bits", _record_start_bits(initial_state))
        .select(
            *(
                "word",
                "first_place",
                "last_place",
                "place_before_final_cut",
                "start_bits",
            ),
            quote_scan.bits_ending_open(quote_scan.begins_open(initial_state)).alias(
                "open_bits"
            ),
            (col("records_before") + preceding_in_split).alias("records_before"),
        )
    )


def _assign_record_numbers(
    fragments_df: DataFrame, resolved_words_df: DataFrame, cut: str
) -> DataFrame:
    """Join fragments to resolved words to get each one's ``record_no`` and part of the text."""
    text = col("text")
    position = col("place")
    is_line_delimited = lit(cut != ",")
    is_record_start, ends_in_quotes = (
        col(bits).bitwiseAND(key_bit_mask("place")) != 0
        for bits in ("start_bits", "open_bits")
    )
    running_record_count = bit_count(
        expr("shiftleft(start_bits, int(63 - (place & 63)))")
    )
    trailing_delimiter = when(position == col("place_before_final_cut"), cut).otherwise(
        ""
    )
    fragment_text = concat(
        when(is_record_start, "").otherwise(substring(text, 1, 1)),
        when(ends_in_quotes, _strip_leading_byte(text)).otherwise(_trim_fragment(text)),
        when(ends_in_quotes | ~is_line_delimited, trailing_delimiter).otherwise(""),
    )
    is_empty_line = col("begins_line") & ~col("is_filled") & ~ends_in_quotes

    can_broadcast = resolved_words_df.count() <= MAX_BROADCAST_WORDS
    # Also match on position: two words can share an index when a task reads multiple splits.
    join_condition = (key_word_index("place") == col("word")) & position.between(
        col("first_place"), col("last_place")
    )
    numbered_df = fragments_df.join(
        broadcast(resolved_words_df) if can_broadcast else resolved_words_df,
        join_condition,
    ).select(
        *_SPLIT_KEYS,
        "place",
        (col("records_before") + running_record_count).alias("record_no"),
        when(~is_empty_line, fragment_text).alias("text"),
        (is_record_start & ~ends_in_quotes & is_line_delimited).alias("is_whole"),
    )
    return numbered_df if can_broadcast else materialize(numbered_df)
