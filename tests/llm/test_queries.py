"""Tests for the corpus queries on sample and empty tables."""

import html
import math
import re
import zlib

import pyarrow.parquet as pq
import pytest

from aeromart.llm import queries
from aeromart.llm.__main__ import main
from aeromart.sql_statements import load_statements
from tests.llm import brute_force
from tests.llm.corpora import count_gapless_sequences
from tests.support.comparison import assert_matches_sql, rows

COLUMNS = {
    "exact_dedup": "doc_id keep_id group_size kept text_sha256",
    "jaccard_join": "doc_id n_shingles component_id",
    "byte_bpe": "doc_id n_tokens ids_sha256 decoded_sha256",
    "fingerprints": "doc_id fingerprint",
    "personal_data": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    "html_main_text": "page_id url text n_chars",
    "sequence_packing": "doc_id piece start length ids_crc32 sequence_id offset",
    "substring_dedup": "doc_id n_words n_removed kept_sha256",
    "quality_scores": "doc_id held_out score predicted",
    "secret_scan": "doc_id n_assign n_access n_hex base_sha256 spans verdicts",
    "token_files": "doc_id start n_tokens ids_crc32",
    "centroid_clustering": "vec_id cluster distance cluster_inertia inertia centroid_sha256",
    "conversation_reports": """conv_id gaps blank duplicate truncated illegal cost audit
        repaired_sha256""",
}


def read(folder, table, *columns):
    records = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(record.values()) for record in records)


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", queries.QUERIES)
def test_empty_input_returns_empty_result(spark, small_dir, tmp_path, name):
    for table in ("documents", "labels", "pages", "embeddings", "conversations"):
        empty_table = pq.read_table(f"{small_dir}/{table}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    result = getattr(queries, name)(spark, str(tmp_path))
    assert result.columns == COLUMNS[name].split() and not result.collect()


@pytest.mark.parametrize(
    "name", ["exact_dedup", "jaccard_join", "substring_dedup", "centroid_clustering"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result, load_statements()[name], sample_dir)


def test_byte_bpe(spark, sample_dir, corpus):
    def summarize(text):
        ids = brute_force.tiktoken_encoding().encode_ordinary(text)
        return (
            len(ids),
            brute_force.sha256(",".join(map(str, ids))),
            brute_force.sha256(text),
        )

    assert rows(queries.byte_bpe(spark, sample_dir)) == [
        (k, *summarize(t)) for k, t in corpus
    ]


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.personal_data,
            brute_force.personal_spans,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_scan, brute_force.secret_spans, ["assign", "access", "hex"]),
    ],
)
def test_span_queries_do_not_flag_clean_documents(
    spark, sample_dir, corpus, query, find, kinds
):
    result = query(spark, sample_dir).sort("doc_id").collect()
    expected = [
        (doc_id, *brute_force.span_summary(find(text), kinds))
        for doc_id, text in corpus
    ]
    assert [row[: len(kinds) + 2] for row in result] == expected
    assert [bool(row.spans) for row in result] == [
        bool(find(text)) for _, text in corpus
    ]


def test_html_main_text(spark, sample_dir):
    def extract_article(page):
        body = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", body)
        ]
        text = "\n".join(filter(None, blocks))
        return text, len(text)

    pages = read(sample_dir, "pages", "page_id", "url", "html")
    expected = [(page_id, url, *extract_article(page)) for page_id, url, page in pages]
    assert rows(queries.html_main_text(spark, sample_dir)) == expected


def test_sequence_packing_is_near_optimal(spark, sample_dir, corpus):
    packed_df = queries.sequence_packing(spark, sample_dir)
    pieces = brute_force.pieces(corpus)
    assert rows(packed_df.drop("sequence_id", "offset")) == pieces
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 2048)
    assert count_gapless_sequences(packed_df, 2048) <= min_sequences + 2


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    models = [
        queries.standard_quality_model(docs, str(path))
        for path in (sample_dir, tmp_path)
    ]
    assert models[0] == models[1]


@pytest.mark.parametrize(
    "name", ["fingerprints", "personal_data", "secret_scan", "quality_scores"]
)
def test_column_operators_do_not_run_python_on_executors(
    spark, small_dir, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    queries.QUERIES[name](spark, small_dir).write.format("noop").mode("append").save()
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(plans))


def test_cli_writes_result(spark, small_dir, tmp_path):
    main(
        ["fingerprints", "--data", small_dir, "--output", str(tmp_path / "out.parquet")]
    )
    assert read(tmp_path, "out", "doc_id") == read(small_dir, "documents", "doc_id")
