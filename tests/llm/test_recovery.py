"""Tests for task failure recovery and cleanup in operators that materialize intermediate data."""

from contextlib import ExitStack

import pytest
from pyspark import TaskContext

from aeromart.llm import token_files, workspace
from aeromart.llm.blocks import resolve_tokenizer_path
from aeromart.llm.exact_dedup import group_equal_texts
from aeromart.llm.jaccard_join import group_similar_texts
from aeromart.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support.comparison import sort_rows

CORPUS = [
    (n, apply_random_edits(generate_text(n % 7, 120), n, n % 3)) for n in range(60)
]


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    ("operator", "plain_version"),
    [
        (group_equal_texts, brute_force.equal_groups),
        (group_similar_texts, brute_force.similar_groups),
        (remove_repeated_passages, brute_force.without_repeats),
    ],
)
def test_recovers_when_tasks_fail_after_emitting_rows(spark, operator, plain_version):
    result = operator(
        inject_task_failure(documents(spark, CORPUS).select("doc_id", "text"))
    ).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        r[:3] for r in plain_version(CORPUS)
    )


def test_intermediate_data_uses_shared_folder_and_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "aeromart.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    original_conf = spark.conf.getAll
    group_equal_texts(documents(spark, CORPUS))
    assert {file.parent.name.split("-")[0] for file in tmp_path.rglob("*.parquet")} == {
        "result"
    }
    assert original_conf.items() <= spark.conf.getAll.items()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_overlapping_workspaces_restore_conf_and_respect_explicit_setting(spark):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        with workspace._eager_shuffle_cleanup(session):
            stack.enter_context(workspace._eager_shuffle_cleanup(session))
        assert session.conf.get(conf_key) == "true"
    assert session.conf.get(conf_key, None) is None

    session.conf.set(conf_key, "false")
    with workspace.workspace(session):
        assert session.conf.get(conf_key) == "false"


def test_token_files_have_no_duplicates_after_write_retries(
    shuffling_spark, tmp_path, monkeypatch
):
    def failing_shard_contents(*args):
        contents_df = original_shard_contents(*args).selectExpr(
            "binary(content) AS content"
        )
        return inject_task_failure(contents_df).selectExpr("string(content)")

    original_shard_contents = token_files._shard_contents
    monkeypatch.setattr(token_files, "_shard_contents", failing_shard_contents)
    docs = documents(shuffling_spark, CORPUS)
    tokenizer = resolve_tokenizer_path("word_bpe_49k.json")
    sharding = token_files.ShardingConfig(shard_bytes=2000)
    dataset = token_files.write_token_files(docs, str(tmp_path), tokenizer, 1, sharding)
    assert [row.doc_id for row in dataset.documents().sort("start").collect()] == list(
        range(60)
    )
