"""A Spark catalog schema for publishing versioned warehouse tables and cubes.

Related tables are replaced together using write-audit-publish: they are written under versioned
names, audited, and then published by a single catalog statement (see ``edition_views``). A marker
file, written just before, lists the published tables. Opening a schema syncs the catalog with it.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeromart.concurrency import map_concurrently
from aeromart.functions.text import quote_name, quote_text
from aeromart.schemas import to_ddl
from aeromart.sources import edition_views, files
from aeromart.sources.edition_views import CURRENT_VERSION_VIEW
from aeromart.sources.scratch import scratch_folder

_VERSIONS_DIR = "_editions"
_PUBLISH_MARKER = "_published.json"
_LEGACY_VERSION = "000000"

BucketSpec = tuple[int, str]
"""The number of buckets and the column to bucket and sort by."""


@dataclass(frozen=True)
class _VersionedTable:
    """Metadata for one version of a table."""

    edition: str
    table_format: str
    types: Mapping[str, str]
    partition_by: Sequence[str]
    buckets: BucketSpec | None


class CatalogSchema:
    """A catalog schema, created if it does not exist. Supports only one writer at a time.

    If ``location`` is set, tables are stored there and can be recovered even if the catalog is
    session-scoped. Otherwise, they use the schema's default location. ``table_format`` is any
    format available on the cluster, such as parquet, orc or delta.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.table_format = table_format
        self._name = ".".join(map(quote_name, name.split(".")))
        location = location and files.qualify_path(spark, location)
        location_clause = f"LOCATION {quote_text(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._name} {location_clause}")
        base_path = location or spark.catalog.getDatabase(self._name).locationUri
        self._editions = files.join_path(base_path, _VERSIONS_DIR)

        if (published := self._published()) and not self._is_shown(published):
            for table, metadata in published.items():
                self._attach(table, metadata)
            self._show(self._sources(published))

    @contextmanager
    def new_edition(self) -> Iterator[StagedVersion]:
        """Atomically publish all tables written in the block, or none of them if it raises.

        Other tables are unchanged. SQL readers see a consistent version no matter when the job
        stops. Nothing is deleted, since earlier versions may still have readers.
        """
        versions = [
            int(n) for n in files.list_names(self.spark, self._editions) if n.isdigit()
        ]
        version = f"{max(versions, default=0) + 1:06d}"
        staged = StagedVersion(self, version, self._folder(version))
        yield staged

        previous = self._published()
        tables = previous | staged.written
        queries = self._sources(tables)
        if placeholders := {
            t: self._stand_in(t, queries[t]) for t in tables if t not in previous
        }:
            self._show(self._sources(previous) | placeholders)
        marker_json = json.dumps(
            {table: asdict(metadata) for table, metadata in tables.items()}
        )
        files.create_text(
            self.spark, self._folder(version, _PUBLISH_MARKER), marker_json
        )
        self._show(queries)

    def snapshot(self) -> Callable[[str], DataFrame]:
        """Return a function that reads tables by name, pinned to the current published version."""
        published = self._published()

        def read_table(table: str) -> DataFrame:
            if table not in published:
                return self.read(table)
            return self.spark.table(self._attached(table, published[table]))

        return read_table

    def unused_tables(self) -> dict[str, str]:
        """Map the identifier of each superseded or unpublished table to its directory.

        These tables are safe to remove while no job is running.
        """
        current = {
            (metadata.edition, table) for table, metadata in self._published().items()
        }
        list_names = partial(files.list_names, self.spark)
        return {
            self.identifier(_versioned_table_name(table, version)): self._folder(
                version, table
            )
            for version in list_names(self._editions)
            for table in list_names(self._folder(version))
            if (version, table) not in current and not table.startswith("_")
        }

    def save(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create or fully overwrite a table, including partitions not present in ``df``."""
        with self.new_edition() as staged:
            staged.write(table, df, partition_by)

    def attach(self, table: str, path: str, ddl: str) -> None:
        """Register existing files as an unversioned external table, without copying them."""
        location = files.qualify_path(self.spark, path)
        table_schema = StructType.fromDDL(ddl)
        self.spark.catalog.createTable(
            self.identifier(table), location, self.table_format, table_schema
        )

    def identifier(self, table: str) -> str:
        """Return the table's quoted, schema-qualified SQL identifier."""
        return f"{self._name}.{quote_name(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier(table))

    def use(self) -> None:
        """Make this the session's current schema."""
        self.spark.sql(f"USE {self._name}")

    def create_view(self, view: str, query: str) -> None:
        """Create or alter a view. Avoids CREATE OR REPLACE, which briefly drops the view."""
        command = "ALTER" if self.has(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.identifier(view)} AS {query}")

    def _is_shown(self, tables: Mapping[str, _VersionedTable]) -> bool:
        """Return whether the catalog is up to date with these table versions.

        False for a new catalog, or if a job stopped between the marker write and the view switch.
        """
        names = [
            CURRENT_VERSION_VIEW,
            *tables,
            *[_versioned_table_name(t, m.edition) for t, m in tables.items()],
        ]
        if not all(map(self.has, names)):
            return False
        (view_ddl,) = self.spark.sql(
            f"SHOW CREATE TABLE {self.identifier(CURRENT_VERSION_VIEW)}"
        ).first()
        view_version = max(re.findall(r"__(\d+)`", view_ddl))
        return view_version >= max(metadata.edition for metadata in tables.values())

    def _show(self, queries: Mapping[str, str]) -> None:
        """Point the current-version view at these queries, then create any missing table views."""
        self.create_view(
            CURRENT_VERSION_VIEW, edition_views.build_version_query(queries)
        )

        def create_table_view(table: str) -> None:
            query = edition_views.build_table_query(
                self.identifier(CURRENT_VERSION_VIEW), table
            )
            self.spark.sql(
                f"CREATE VIEW {self.identifier(table)} WITH SCHEMA EVOLUTION AS {query}"
            )

        map_concurrently(
            self.spark,
            create_table_view,
            [table for table in queries if not self.has(table)],
        )

    def _sources(self, tables: Mapping[str, _VersionedTable]) -> dict[str, str]:
        def build_query(table: str, metadata: _VersionedTable) -> str:
            public_columns = [
                quote_name(column)
                for column in metadata.types
                if not column.startswith("_")
            ]
            return f"SELECT {', '.join(public_columns)} FROM {self._attached(table, metadata)}"

        return {
            table: build_query(table, metadata) for table, metadata in tables.items()
        }

    def _stand_in(self, table: str, source_query: str) -> str:
        """Return the placeholder query to use until a table's first version is published.

        An existing unversioned table is renamed to free its name for the view, and the placeholder
        selects from it. This one-time migration is the only time a table name is unavailable.
        """
        name = self.identifier(table)
        legacy_table = _versioned_table_name(table, _LEGACY_VERSION)
        if self.has(table) and self.spark.catalog.getTable(name).tableType != "VIEW":
            self.spark.sql(
                f"ALTER TABLE {name} RENAME TO {self.identifier(legacy_table)}"
            )
        if self.has(legacy_table):
            return f"SELECT * FROM {self.identifier(legacy_table)}"
        return edition_views.build_unpublished_query(source_query, table)

    def _attached(self, table: str, metadata: _VersionedTable) -> str:
        """Return a versioned table's identifier, re-registering the table if necessary."""
        versioned_name = _versioned_table_name(table, metadata.edition)
        if not self.has(versioned_name):
            self._attach(table, metadata)
        return self.identifier(versioned_name)

    def _attach(self, table: str, metadata: _VersionedTable) -> None:
        name = self.identifier(_versioned_table_name(table, metadata.edition))
        clauses = [f"({to_ddl(metadata.types)}) USING {metadata.table_format}"]
        if metadata.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(metadata.partition_by)})")
        if metadata.buckets:
            num_buckets, column = metadata.buckets
            clauses.append(
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
            )
        clauses.append(f"LOCATION {quote_text(self._folder(metadata.edition, table))}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {' '.join(clauses)}")
        if metadata.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _published(self) -> dict[str, _VersionedTable]:
        for version in reversed(files.list_names(self.spark, self._editions)):
            if files.exists(
                self.spark, marker_path := self._folder(version, _PUBLISH_MARKER)
            ):
                tables = json.loads(files.read_text(self.spark, marker_path))
                return {
                    table: _VersionedTable(**metadata)
                    for table, metadata in tables.items()
                }
        return {}

    def _folder(self, *parts: str) -> str:
        return files.join_path(self._editions, *parts)


class StagedVersion:
    """Tables staged for publishing, not yet visible under their public names."""

    def __init__(self, schema: CatalogSchema, number: str, folder: str):
        self._schema = schema
        self._number = number
        self._folder = folder
        self.written: dict[str, _VersionedTable] = {}

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write the next version of a table and read it back for auditing.

        Columns prefixed with an underscore are for storage layout, and the public view omits them.
        """
        schema = self._schema
        name = schema.identifier(_versioned_table_name(table, self._number))
        writer = df.write.option("path", files.join_path(self._folder, table))
        if buckets:
            writer = writer.bucketBy(*buckets).sortBy(buckets[1])
        writer.saveAsTable(
            name, schema.table_format, "overwrite", list(partition_by) or None
        )
        staged_df = schema.spark.table(name)
        layout = (dict(staged_df.dtypes), list(partition_by), buckets)
        self.written[table] = _VersionedTable(
            self._number, schema.table_format, *layout
        )
        return staged_df


def generate_schema_name() -> str:
    return f"aeromart_trial_{uuid.uuid4().hex[:12]}"


def scratch_schema(spark: SparkSession) -> CatalogSchema:
    """Create a schema for a trial run, with its tables stored in scratch space."""
    return CatalogSchema(spark, generate_schema_name(), scratch_folder(spark, "tables"))


def _versioned_table_name(table: str, version: str) -> str:
    return f"{table}__{version}"
