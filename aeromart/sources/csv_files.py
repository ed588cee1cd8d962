"""Read and write RFC 4180 CSV with headers: quotes are doubled, and null is an empty field."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, lit, struct, when

from aeromart.errors import DataQualityError
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.numbering import (
    known_file_offsets,
    number_in_file_order,
    with_file_offsets,
)
from aeromart.schemas import to_ddl
from aeromart.sources import csv_syntax, files
from aeromart.sources.csv_framing import FramedRecords, frame_records, frame_short_files
from aeromart.sources.csv_layouts import Header, files_by_header, find_layouts
from aeromart.sources.literals import create_literal_df

BYTE_ORDER_MARK = "\ufeff"
PARSE_ERROR_COLUMN = "damage"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable column pruning, which stops the parser from validating a record's field count.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}
_PERMISSIVE_OPTIONS = {"columnNameOfCorruptRecord": "text", "columnPruning": False}
_PARSE_ERROR_TYPE = "struct<fault: string, file: string, text: string>"


def write_csv(
    df: DataFrame, folder: str, *, byte_order_mark: bool = False, gzip: bool = False
) -> None:
    """Write one file per partition, overwriting existing output.

    Spreadsheet programs need the byte-order mark to recognise UTF-8. With ``gzip`` the files end
    in ``.csv.gz`` and are not splittable, so each is read back by a single task.
    """
    files.check_safe_to_overwrite(df.sparkSession, folder)
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    writer = df.write.options(**_DIALECT, emptyValue="")
    writer.csv(folder, mode="overwrite", compression="gzip" if gzip else None)


def write_report(
    report_df: DataFrame,
    folder: str,
    order_by: Sequence[Column | str],
    *,
    byte_order_mark: bool = False,
) -> None:
    """Write a small, pre-aggregated report as a single sorted file."""
    sorted_df = report_df.repartition(1).sortWithinPartitions(*order_by)
    write_csv(sorted_df, folder, byte_order_mark=byte_order_mark)


def read_export(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read ``write_csv`` output with the given schema, failing on malformed records."""
    reader = spark.read.schema(to_ddl(column_types))
    return reader.options(**_DIALECT, multiLine=True, mode="FAILFAST").csv(folder)


def read_by_header(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    position: str | None = None,
    multiline: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Read the given columns as strings from a file, folder or glob of external CSV files.

    Columns are matched against each file's header, ignoring case and punctuation, so
    ``Passenger ID`` maps to ``passenger_id``. Missing columns are null and extra ones are ignored.
    Undecodable bytes become U+FFFD. Values are otherwise unchanged, including embedded line breaks.

    Any unquoted CR, LF or CRLF ends a record, and a file may mix them. Empty lines are skipped.
    Large files are split even if they contain multiline values. ``multiline=False`` declares that
    there are none, so a stray quote corrupts only its own line. With ``strict``, a stray quote
    or a record with too few or too many fields is an error.

    ``position`` names the ordering column. If the files do not have it, records are numbered as
    in ``read_with_row_numbers``.
    """
    groups = _file_groups(spark, path, multiline, strict)
    needs_row_numbers = position is not None and not _check_column_presence(
        groups, position
    )
    return _read_groups(spark, groups, columns, position if needs_row_numbers else None)


def read_with_row_numbers(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    number: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read like ``read_by_header``, prepending a row number column named by ``number``.

    Rows are numbered from 1, ordered by file name and position within the file.
    """
    records_df = _read_groups(
        spark, _file_groups(spark, path, True, strict), columns, number
    )
    return records_df.select(number, *columns)


def read_with_parse_errors(
    spark: SparkSession, path: str, columns: Sequence[str], number: str
) -> DataFrame:
    """Read like ``read_with_row_numbers``, reporting parse errors in a ``damage`` column.

    The column is null for valid records. For records that ``strict`` would reject, it contains the
    error type (``fault``), the source ``file`` and the record's full raw ``text``.
    """
    groups = _file_groups(spark, path, multiline=True, strict=False, judged=True)
    parse_error = (
        col(PARSE_ERROR_COLUMN)
        if groups
        else lit(None).cast(_PARSE_ERROR_TYPE).alias(PARSE_ERROR_COLUMN)
    )
    return _read_groups(spark, groups, columns, number).select(
        number, *columns, parse_error
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types. An invalid value fails the job."""
    cast_exprs = []
    for name, data_type in column_types.items():
        expr = f"`{name}`"
        if data_type != "string":
            error_expr = f"raise_error('{name} is not a valid {data_type}: ' || {expr})"
            expr = f"coalesce(try_cast({expr} AS {data_type}), if({expr} IS NULL, NULL, {error_expr}))"
        cast_exprs.append(f"{expr} AS `{name}`")
    return df.selectExpr(*cast_exprs)


@dataclass(frozen=True)
class _FileGroup:
    """Files that share a header. ``records`` has positional columns ``_c0``, ``_c1`` and so on."""

    header: Header
    uris: list[str]
    records: DataFrame
    is_framed: bool

    def pick(self, columns: Sequence[str], with_offsets: bool) -> DataFrame:
        column_indexes = {
            column: _find_column_index(column, self.header) for column in columns
        }
        if set(column_indexes.values()) == {None}:
            names = ", ".join(columns)
            raise DataQualityError(
                f"The header of {self.uris[0]} names none of: {names}."
            )
        exprs = [
            (
                f"string(NULL) AS `{column}`"
                if index is None
                else f"_c{index} AS `{column}`"
            )
            for column, index in column_indexes.items()
        ]
        exprs += (
            [PARSE_ERROR_COLUMN] if PARSE_ERROR_COLUMN in self.records.columns else []
        )
        if not with_offsets:
            return self.records.selectExpr(*exprs)
        if not self.is_framed:
            return with_file_offsets(self.records.selectExpr(*exprs))
        return self.records.select(
            *map(F.expr, exprs), *known_file_offsets("file", "record_no")
        )


def _file_groups(
    spark: SparkSession, path: str, multiline: bool, strict: bool, judged: bool = False
) -> list[_FileGroup]:
    """Group files by layout and header.

    Plain files use Spark's built-in CSV parser; all others go through record framing first.
    ``judged`` adds the parse error column.
    """
    layouts = find_layouts(spark, path, multiline=multiline)
    groups = []
    is_uniform = len(layouts.plain) == 1 and not (layouts.short or layouts.irregular)
    options = (
        _DIALECT
        | (_STRICT_OPTIONS if strict else {})
        | (_PERMISSIVE_OPTIONS if judged else {})
    )
    for header, uris in layouts.plain.items():
        names = [f"_c{n}" for n in range(len(header))] + (["text"] if judged else [])
        reader = spark.read.options(**options).schema(
            to_ddl(dict.fromkeys(names, "string"))
        )
        records_df = reader.csv(
            path if is_uniform else list(map(files.exact_path, uris))
        )
        if judged:
            file = col("_metadata.file_path")
            fields = csv_syntax.parse_fields(col("text"))
            records_df = records_df.select(
                "*", _describe_parse_error(file, fields, len(header))
            )
        groups.append(_FileGroup(header, uris, records_df, is_framed=False))

    for frame_fn, input_files in (
        (frame_short_files, layouts.short),
        (frame_records, layouts.irregular),
    ):
        if input_files:
            groups += _framed_groups(
                frame_fn(spark, input_files, strict=strict), strict, judged
            )
    return groups


def _framed_groups(
    framed: FramedRecords, strict: bool, judged: bool
) -> Iterator[_FileGroup]:
    headers = dict(files_by_header(framed.headers))
    data_df = framed.records.where("record_no > 1")
    for header, file_rows in headers.items():
        uris = [row.file for row in file_rows]
        group_df = (
            data_df if len(headers) == 1 else data_df.where(col("file").isin(uris))
        )
        records_df = _split_fields(group_df, len(header), strict, judged)
        yield _FileGroup(header, uris, records_df, is_framed=True)


def _split_fields(
    framed_df: DataFrame, num_columns: int, strict: bool, judged: bool
) -> DataFrame:
    text, fields = col("text"), col("fields")
    records_df = framed_df.withColumn("fields", csv_syntax.parse_fields(text))
    exprs = [
        F.expr(f"nullif(get(fields, {n}), '') AS _c{n}") for n in range(num_columns)
    ]
    if strict:
        is_valid = csv_syntax.fault(text, fields, num_columns).isNull()
        error_message = format_string(
            "Record %d of %s is damaged.", col("record_no") - 1, "file"
        )
        records_df = block_filter_pushdown(records_df, "fields").where(
            assert_true(is_valid, error_message).isNull()
        )
    if judged:
        exprs.append(_describe_parse_error(col("file"), fields, num_columns))
    return records_df.select("file", "record_no", *exprs)


def _describe_parse_error(file: Column, fields: Column, num_columns: int) -> Column:
    error_type = csv_syntax.fault(col("text"), fields, num_columns)
    error_details = struct(error_type.alias("fault"), file.alias("file"), "text")
    return when(error_type.isNotNull(), error_details).alias(PARSE_ERROR_COLUMN)


def _read_groups(
    spark: SparkSession,
    groups: Sequence[_FileGroup],
    columns: Sequence[str],
    number: str | None,
) -> DataFrame:
    if not groups:
        column_types = dict.fromkeys(columns, "string") | (
            {number: "bigint"} if number else {}
        )
        return create_literal_df(spark, [], to_ddl(column_types))
    records_df = reduce(
        DataFrame.union, [group.pick(columns, bool(number)) for group in groups]
    )
    return number_in_file_order(records_df, number) if number else records_df


def _check_column_presence(groups: Sequence[_FileGroup], column: str) -> bool:
    """Return whether every file has the column. Raise an error if only some do."""
    files_missing_column = [
        group.uris[0]
        for group in groups
        if _find_column_index(column, group.header) is None
    ]
    if 0 < len(files_missing_column) < len(groups):
        raise DataQualityError(
            f"{files_missing_column[0]} lacks {column}, which other files have."
        )
    return not files_missing_column


def _find_column_index(column: str, header: Header) -> int | None:
    """Return the index of the column's last occurrence in the header, or None if it is missing."""
    return {
        _normalize_column_name(name): index for index, name in enumerate(header)
    }.get(_normalize_column_name(column))


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()
