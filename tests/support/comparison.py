"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet files in ``data_dir`` with DuckDB and return Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(statement)
        columns = [
            (c[0], _SPARK_TYPES.get(str(c[1]), str(c[1]))) for c in result.description
        ]
        return columns, result.fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing doubles last because their rounding may differ."""

    def sort_key(record: tuple) -> list[tuple]:
        exact = [
            (v is not None, 0 if v is None or isinstance(v, float) else v)
            for v in record
        ]
        return exact + [(True, v) for v in record if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
