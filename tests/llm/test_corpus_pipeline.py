"""Test that each pipeline stage consumes the previous stage's output. Injected texts are fake."""

import shutil

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from aeromart.errors import ConfigurationError
from aeromart.sources.scratch import materialize
from aeromart.sources.store import TableStore
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_unchanged,
    count_gapless_sequences,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support.comparison import sort_rows, rows


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """Return the input (sample, edge-case and injected documents) and each stage's output."""
    sample_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    high_quality_df = sample_df.join(labels_df.where("quality = 1"), "doc_id")
    text = high_quality_df.where("n_chars > 2000").sort("doc_id").first().text
    sensitive_text = text[:900] + " token=k9Qx2Lp7Zt ann@example.com"
    injected_rows = [(9001, text), (9002, text + " Fin."), (9003, sensitive_text)]
    extra_df = documents(
        spark,
        [(doc_id and doc_id + 5000, text) for doc_id, text in edge_case_rows()]
        + injected_rows,
    )
    docs_df = sample_df.unionByName(
        extra_df.select("doc_id", "text"), allowMissingColumns=True
    )
    tables = {"input": materialize(with_clashing_columns(docs_df))}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = materialize(stage(spark, list(tables.values())[-1], small_dir))
    return tables


def corpus(tables, stage_name):
    return rows(tables[stage_name], "doc_id", "text")


def ids(tables, stage_name):
    return [doc_id for doc_id, _ in corpus(tables, stage_name)]


def test_all_stages_except_last_preserve_columns(tables):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert_other_columns_unchanged(tables[name], tables["input"])


def test_quality_classifier_filters_low_quality_documents(spark, small_dir, tables):
    labels = rows(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id", "quality"
    )
    retained_ids = set(ids(tables, "quality_classifier"))
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.95 * len(labels)


def test_removes_exact_duplicates(tables):
    groups = brute_force.equal_groups(corpus(tables, "quality_classifier"))
    assert rows(tables["exact_dedup"], "doc_id") == sort_rows(
        g[:1] for g in groups if g[3]
    )
    assert {9001, 9002} <= set(ids(tables, "exact_dedup"))


def test_removes_near_duplicates(tables):
    groups = brute_force.similar_groups(corpus(tables, "exact_dedup"))
    assert rows(tables["jaccard_join"], "doc_id") == sort_rows(
        g[:1] for g in groups if g[0] == g[2]
    )
    assert 9002 not in ids(tables, "jaccard_join")


def test_redacts_only_pii_and_secrets(tables):
    def find_sensitive_spans(text):
        return brute_force.personal_spans(text) + brute_force.secret_spans(text)

    before = corpus(tables, "jaccard_join")
    after = corpus(tables, "pii")
    assert ids(tables, "pii") == ids(tables, "jaccard_join")
    assert set(before) & set(after) == {
        r for r in before if not find_sensitive_spans(r[1])
    }
    assert not any(find_sensitive_spans(text) for _, text in after)
    assert dict(after)[9003].endswith(" [ASSIGN] [EMAIL]")
    assert tables["pii"].where(col("n_chars") != length("text")).isEmpty()


def test_packs_redacted_texts(tables):
    packed_df = tables["best_fit_packing"]
    assert rows(packed_df, *packed_df.columns[:5]) == sort_rows(
        brute_force.pieces(corpus(tables, "pii"))
    )
    assert count_gapless_sequences(packed_df, 2048) > 0


def test_empty_corpus_returns_empty_result_with_same_schema(
    spark, small_dir, tmp_path, tables
):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{small_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.dtypes == tables["best_fit_packing"].dtypes and result_df.isEmpty()


def test_run_cleans_up_intermediate_tables(spark, small_dir, tmp_path, monkeypatch):
    table_counts = []

    def copy_documents(spark, docs_df, data_dir):
        table_counts.append(len(list(tmp_path.rglob("_SUCCESS"))))
        return materialize(docs_df)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, copy_documents) for name in "abc"]
    )
    for module in ("corpus_pipeline", "aeromart.sources.scratch"):
        monkeypatch.setattr(f"{module}.shared_folder", lambda _: str(tmp_path))
    result_df = corpus_pipeline.run(spark, small_dir)
    assert rows(result_df) == rows(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert table_counts == [0, 1, 1]
    assert [marker.parent.name for marker in tmp_path.rglob("_SUCCESS")] == ["c"]


def test_failed_run_resumes_unless_sources_changed(
    spark, small_dir, tmp_path, monkeypatch
):
    calls = []

    def pass_through(spark, docs_df, data_dir):
        calls.append("keep")
        return docs_df

    def fail_once_then_pack(spark, docs_df, data_dir):
        calls.append("pack")
        if calls.count("pack") == 1:
            raise OSError("This failure is made up for the test.")
        return corpus_pipeline.pack_sequences(spark, docs_df, data_dir)

    stages = [("kept", pass_through), ("packed", fail_once_then_pack)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    for name in corpus_pipeline.SOURCE_FILES:
        shutil.copyfile(f"{small_dir}/{name}", tmp_path / name)
    store = TableStore(spark, tmp_path / "work")
    output_path = str(tmp_path / "out")
    argv = [str(tmp_path), output_path, "--work", store.root, "--sequences"]

    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["keep", "pack", "pack"]
    assert spark.read.parquet(output_path).count() == count_gapless_sequences(
        store.read("packed"), 2048
    )

    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    (tmp_path / "labels.parquet").touch()
    with pytest.raises(ConfigurationError, match="other sources"):
        corpus_pipeline.run_resumably(store, str(tmp_path))
