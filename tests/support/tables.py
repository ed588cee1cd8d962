"""Helpers to build Parquet tables and DataFrames from hand-written test records."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aeromart.schemas import RAW_TABLES, STAR_TABLES, Table
from aeromart.sources.tables import table_path

Record = Mapping[str, object]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table: Table, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table. The key defaults to 1, 2, 3...; other omitted columns are null."""
    keyed_records = [
        {table.key: i, **record} for i, record in enumerate(records, start=1)
    ]
    assert all(set(record) <= set(table.columns) for record in keyed_records)
    return pa.Table.from_pylist(keyed_records, _arrow_schema(table.types))


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Record]]) -> str:
    """Write all raw and star schema tables to ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*RAW_TABLES, *STAR_TABLES):
        pq.write_table(
            arrow_table(table, tables.get(table, [])), table_path(str(folder), table)
        )
    return str(folder)


def read_records(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def create_table_df(
    spark: SparkSession, table: Table, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, records), table.ddl)


def create_df(
    spark: SparkSession, ddl: str, records: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema of the form ``name type, name type``."""
    types = dict(column.split() for column in ddl.split(","))
    row_dicts = [dict(zip(types, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, _arrow_schema(types)), ddl
    )


def _arrow_schema(types: Mapping[str, str]) -> pa.Schema:
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
