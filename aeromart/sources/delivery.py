"""Readers for the five raw source tables in a data delivery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from aeromart import schemas
from aeromart.errors import ConfigurationError
from aeromart.schemas import POSITION, Table
from aeromart.sources import files
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.csv_files import cast_columns, read_by_header
from aeromart.sources.tables import table_path

SOURCE_FORMATS = ("parquet", "csv")

RECORD_NO = "record_no"
"""Landing table column that holds a record's position in its source files."""


def read_source_csv(
    spark: SparkSession, path: str, table: Table, *, multiline: bool = True
) -> DataFrame:
    """Read a raw CSV source and cast it to its declared schema, without cleaning the data."""
    raw_df = read_by_header(
        spark, path, table.columns, position=POSITION, multiline=multiline
    )
    return cast_columns(raw_df, table.types)


class Delivery:
    """Lazily loaded flights, airports, countries, regions and navaids source tables."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self.table = cache(load_table)

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> Delivery:
        """Open ``raw_flights.parquet`` and the other source files in a folder."""
        return DeliveryFiles(folder).open(spark)

    @staticmethod
    def from_schema(schema: CatalogSchema) -> Delivery:
        """Open the latest snapshot of the landing tables in a catalog schema."""
        read_snapshot = schema.snapshot()

        def load_table(table: Table) -> DataFrame:
            raw_df = read_snapshot(table.file_name).withColumnRenamed(
                RECORD_NO, POSITION
            )
            return cast_columns(raw_df, table.types)

        return Delivery(load_table)

    @property
    def flights(self) -> DataFrame:
        return self.table(schemas.RAW_FLIGHTS)

    @property
    def airports(self) -> DataFrame:
        return self.table(schemas.RAW_AIRPORTS)

    @property
    def countries(self) -> DataFrame:
        return self.table(schemas.RAW_COUNTRIES)

    @property
    def regions(self) -> DataFrame:
        return self.table(schemas.RAW_REGIONS)

    @property
    def navaids(self) -> DataFrame:
        return self.table(schemas.RAW_NAVAIDS)


@dataclass(frozen=True)
class DeliveryFiles:
    """Location and read options for a delivery.

    Attributes:
        folder: Folder containing ``raw_flights.<format>`` and the other source files.
        file_format: ``parquet`` or ``csv``.
        paths: Path overrides, keyed by source name such as ``flights``.
        multiline: Whether CSV values may contain line breaks.
        landed_schema: Read this schema's landing tables instead; ``folder`` is its location.
    """

    folder: str
    file_format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = True
    landed_schema: str | None = None

    def __post_init__(self) -> None:
        if self.file_format not in SOURCE_FORMATS:
            raise ConfigurationError(f"file_format must be one of {SOURCE_FORMATS}.")
        if unknown_sources := set(self.paths) - {
            table.name for table in schemas.RAW_TABLES
        }:
            raise ConfigurationError(
                f"No such source: {', '.join(sorted(unknown_sources))}."
            )

    def path(self, table: Table) -> str:
        return self.paths.get(table.name) or table_path(
            self.folder, table, self.file_format
        )

    def signature(self, spark: SparkSession) -> dict[str, int]:
        """Fingerprint source files by path, size and modification time, without opening them."""
        if self.landed_schema:
            source_dfs = map(self.open(spark).table, schemas.RAW_TABLES)
            uris = [uri for df in source_dfs for uri in df.inputFiles()]
            return files.signature(spark, list(map(files.exact_path, uris)))
        return files.signature(
            spark, [self.path(table) for table in schemas.RAW_TABLES]
        )

    def open(self, spark: SparkSession) -> Delivery:
        if self.landed_schema:
            return Delivery.from_schema(
                CatalogSchema(spark, self.landed_schema, self.folder)
            )

        def load_table(table: Table) -> DataFrame:
            path = self.path(table)
            if self.file_format == "csv":
                return read_source_csv(spark, path, table, multiline=self.multiline)
            return spark.read.schema(table.ddl).parquet(path)

        # Adding row numbers materializes a CSV source. Capture the context so that the copy lives
        # as long as the delivery, rather than the scratch scope of the first job to read it.
        context = copy_context()
        return Delivery(lambda table: context.copy().run(load_table, table))
