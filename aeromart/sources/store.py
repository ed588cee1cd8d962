"""Parquet table store with atomic multi-table commits for idempotent incremental jobs.

Each transaction writes to new folders, then commits by creating a small JSON manifest that lists
every table's folders and the inputs already applied. A job that fails before the commit has no
visible effect, and a rerun can detect that its input was already applied. A store supports only
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split

from aeromart.errors import ConfigurationError
from aeromart.schemas import to_ddl
from aeromart.sources import files

_MANIFESTS = "_manifests"

# Replaced folders are retained for readers of older snapshots, so storage usage accumulates.
_COMPRESSION = "zstd"


class Snapshot:
    """Read-only view of a store's tables at a single version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self._spark = spark
        self._root = root
        self._manifest = manifest

    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def has_table(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def applied(self, source: str) -> int | None:
        """Return the number of delivery records or stream batches applied from a source."""
        return self._manifest["applied"].get(source)

    def checksum(self, source: str) -> int | None:
        """Return the checksum recorded when the source was applied, if any."""
        return self._manifest.get("checksums", {}).get(source)

    def folders(self, table: str, source: str | None = None) -> list[str]:
        """Return a table's Parquet folders, optionally only those appended from ``source``."""
        if not self.has_table(table):
            raise ConfigurationError(f"The store at {self._root} has no table {table}.")
        parts = self._manifest["tables"][table]["parts"]
        selected = [
            part for part, part_source in parts.items() if source in (None, part_source)
        ]
        return [files.join_path(self._root, table, part) for part in selected]

    def read(self, table: str, source: str | None = None) -> DataFrame:
        folders = self.folders(table, source)
        ddl = to_ddl(self._manifest["tables"][table]["types"])
        return self._spark.read.schema(ddl).parquet(*folders)


class Transaction(Snapshot):
    """A pending store version whose writes are visible only to itself until it commits."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        part = self._write(table, rows)
        self._manifest["tables"][table] = {
            "types": dict(rows.dtypes),
            "parts": {part: None},
        }

    def append(self, table: str, rows: DataFrame, source: str | None = None) -> None:
        """Append rows without rewriting existing data. New columns are null in existing rows."""
        part = self._write(table, rows)
        entry = self._manifest["tables"].setdefault(table, {"types": {}, "parts": {}})
        for column, dtype in rows.dtypes:
            if entry["types"].setdefault(column, dtype) != dtype:
                raise TypeError(
                    f"{table}.{column} is {entry['types'][column]}, not {dtype}."
                )
        entry["parts"][part] = source

    def delete(self, table: str, keys_df: DataFrame) -> bool:
        """Delete rows that match ``keys_df`` on all its columns, and return whether any matched.

        Only folders containing matching rows are rewritten, and each retains its source.
        """
        entry = self._manifest["tables"][table]
        part_name = element_at(split("_metadata.file_path", "/"), -2).alias("_part")
        stored_keys_df = self.read(table).select(*keys_df.columns, part_name)
        matched_df = stored_keys_df.join(keys_df, keys_df.columns, "left_semi")
        affected_parts = {
            part for (part,) in matched_df.select("_part").distinct().collect()
        }

        def rewrite_part(part: str) -> str:
            reader = self._spark.read.schema(to_ddl(entry["types"]))
            part_df = reader.parquet(files.join_path(self._root, table, part))
            return self._write(
                table, part_df.join(keys_df, keys_df.columns, "left_anti")
            )

        entry["parts"] = {
            rewrite_part(part) if part in affected_parts else part: source
            for part, source in entry["parts"].items()
        }
        return bool(affected_parts)

    def merge_newest(self, table: str, count: int) -> None:
        """Compact a table's latest ``count`` folders into one with no associated source."""
        entry = self._manifest["tables"][table]
        reader = self._spark.read.schema(to_ddl(entry["types"]))
        compacted_part = self._write(
            table, reader.parquet(*self.folders(table)[-count:])
        )
        entry["parts"] = dict(
            [*list(entry["parts"].items())[:-count], (compacted_part, None)]
        )

    def mark_applied(
        self, source: str, applied_count: int, checksum: int | None = None
    ) -> None:
        self._manifest["applied"][source] = applied_count
        if checksum is not None:
            self._manifest.setdefault("checksums", {})[source] = checksum

    def _write(self, table: str, rows: DataFrame) -> str:
        part = f"{self._manifest['version']:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(
            files.join_path(self._root, table, part), compression=_COMPRESSION
        )
        return part


class TableStore:
    """A folder of tables that are updated transactionally using ``with store.change() as txn``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._version = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits all the block's writes, or none if the block raises."""
        manifest = self._latest_manifest()
        manifest["version"] += 1
        initial_json = json.dumps(manifest)
        yield Transaction(self.spark, self.root, manifest)
        if (updated_json := json.dumps(manifest)) != initial_json:
            files.create_text(
                self.spark, self._manifest_path(manifest["version"]), updated_json
            )

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by table rewrites and failed transactions.

        The store never deletes them because readers may still be using older snapshots. An
        operator can remove them while no job is running.
        """
        snapshot = self.snapshot()
        orphaned_folders = []
        for table in snapshot.tables():
            folder = files.join_path(self.root, table)
            parts = files.list_names(self.spark, folder)
            existing_folders = {files.join_path(folder, part) for part in parts}
            orphaned_folders += sorted(existing_folders - set(snapshot.folders(table)))
        return orphaned_folders

    def _latest_manifest(self) -> dict:
        # List the manifests only once; a long-running stream then just probes for newer versions.
        if not self._version:
            names = files.list_names(self.spark, files.join_path(self.root, _MANIFESTS))
            versions = [
                name.removesuffix(".json") for name in names if name.endswith(".json")
            ]
            self._version = max(map(int, versions), default=0)
        while files.exists(self.spark, self._manifest_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return {"version": 0, "tables": {}, "applied": {}}
        return json.loads(
            files.read_text(self.spark, self._manifest_path(self._version))
        )

    def _manifest_path(self, version: int) -> str:
        return files.join_path(self.root, _MANIFESTS, f"{version:010d}.json")
