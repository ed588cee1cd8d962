"""Tests for scratch space, the table store and catalog schemas."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from aeromart.concurrency import run_concurrently
from aeromart.errors import ConfigurationError
from aeromart.sources import scratch
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.files import exists, list_names, qualify_path
from aeromart.sources.store import TableStore
from tests.support.comparison import rows
from tests.support.stops import drop_catalog_entries
from tests.support.tables import create_df


def test_list_names_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = ["100%", "[x]", "file, other", "é ü"]
    assert list_names(spark, str(tmp_path)) == list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).mkdir(parents=True)
    assert list_names(spark, str(folder)) == names


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_path = qualify_path(spark, scratch.shared_folder(spark))
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        qualify_path(spark, file).startswith(shared_path)
        for file in materialized_df.inputFiles()
    )
    assert (
        rows(materialized_df)
        == rows(scratch.checkpoint(spark.range(3)))
        == [(0,), (1,), (2,)]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).inputFiles()
        )
        assert all(exists(spark, file) for file in scoped_files)
    assert not any(exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.change() as txn:
        txn.replace("numbers", spark.range(2))
    return store


def test_failed_transaction_is_rolled_back(spark, store):
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.append("numbers", spark.range(2, 4))
        txn.replace("others", spark.range(1))
        txn.mark_applied("delivery", 2)
        assert txn.read("numbers").count() == 4
        raise KeyboardInterrupt
    snapshot = store.snapshot()
    assert rows(snapshot.read("numbers")) == [(0,), (1,)]
    assert not snapshot.has_table("others") and snapshot.applied("delivery") is None


def test_snapshot_is_isolated_from_later_commits(spark, store):
    old_snapshot = store.snapshot()
    with store.change() as txn:
        txn.replace("numbers", txn.read("numbers").selectExpr("id + 10 AS id"))
    assert rows(old_snapshot.read("numbers")) == [(0,), (1,)]
    assert rows(store.read("numbers")) == [(10,), (11,)]
    assert store.unused_folders() == old_snapshot.folders("numbers")


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.change() as txn:
        txn.append("numbers", create_df(spark, "id bigint, note string", [(5, "new")]))
    assert rows(store.read("numbers")) == [(0, None), (1, None), (5, "new")]
    with pytest.raises(TypeError), store.change() as txn:
        txn.append("numbers", create_df(spark, "id string", [("6",)]))


def test_second_commit_fails_on_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.append("numbers", spark.range(7, 8))
        with store.change() as fast_txn:
            fast_txn.append("numbers", spark.range(8, 9))
    assert rows(store.read("numbers")) == [(0,), (1,), (8,)]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_tables_are_readable_after_catalog_entries_are_dropped(
    spark, tmp_path, table_format
):
    location = str(tmp_path / "o'clock tables")
    name = f"outlived_{table_format}"
    cells_df = create_df(spark, "n int, level string", [(1, "All Time"), (2, "Year")])
    CatalogSchema(spark, name, location, table_format).save(
        "cells", cells_df, partition_by=["level"]
    )
    drop_catalog_entries(spark, name)
    assert rows(
        CatalogSchema(spark, name, location, table_format).read("cells")
    ) == rows(cells_df)


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    schema = CatalogSchema(session, "resaved", str(tmp_path))
    for level in ("old", "new"):
        schema.save(
            "cells", create_df(session, "n int, level string", [(1, level)]), ["level"]
        )
    assert rows(schema.read("cells")) == [(1, "new")]
    assert {Path(file).parent.name for file in schema.read("cells").inputFiles()} == {
        "level=new"
    }
