"""Queries that run each corpus operator on a data directory with default settings.

Results summarize texts, spans and tokens as counts and digests, which keeps them small enough to
store with every run and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from aeromart.llm import spans
from aeromart.llm.blocks import resolve_tokenizer_path
from aeromart.llm.byte_bpe import encode_texts
from aeromart.llm.clustering import cluster_embeddings
from aeromart.llm.conversation_repair import repair_conversations
from aeromart.llm.corpus import read_corpus_table, read_documents, read_pages
from aeromart.llm.exact_dedup import group_equal_texts, normalised_text
from aeromart.llm.html_extraction import extract_main_text
from aeromart.llm.jaccard_join import group_similar_texts
from aeromart.llm.merge_replay import Vocabulary
from aeromart.llm.packing import pack_pieces
from aeromart.llm.pii import find_personal_data
from aeromart.llm.pii_formats import FORMATS
from aeromart.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from aeromart.llm.rule_ensemble import RuleEnsemble
from aeromart.llm.secret_scan import KNOWN_FORMAT_DETECTORS, scan_for_secrets
from aeromart.llm.substring_dedup import remove_repeated_passages
from aeromart.llm.token_files import write_token_files
from aeromart.llm.token_pieces import tokenize_into_chunks
from aeromart.llm.winnowing import fingerprint_documents
from aeromart.sources.scratch import scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
END_OF_STORED_DOCUMENT = 1


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    digest = sha2(normalised_text(), 256).alias("text_sha256")
    return group_equal_texts(read_documents(spark, data_dir), carry=[digest])


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.8 on five-word shingles."""
    groups = group_similar_texts(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_VOCABULARY))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_texts(
        read_documents(spark, data_dir), vocabulary, decode_again=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return fingerprint_documents(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by format and all detected spans."""
    formatted = col("formatted")
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *spans.count_by_kind(formatted, [detector.kind for detector in FORMATS]),
        sha2(spans.format_spans(formatted), 256).alias("base_sha256"),
        spans.format_spans(concat(formatted, "discovered")).alias("spans"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_pages(spark, data_dir))
    return articles.withColumn("n_chars", length("text").cast("long"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_and_chunk(read_documents(spark, data_dir))
    pieces = pieces.withColumn("ids_crc32", crc32("token_bytes")).drop("token_bytes")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word passages duplicated from an earlier one."""
    single_spaced = trim(regexp_replace("text", r"\s{2,}+|[\t-\r]", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, standard_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known format, all spans and their verdicts."""
    kinds = [detector.kind for detector in KNOWN_FORMAT_DETECTORS]
    findings = col("findings")
    known_format_findings = F.filter(
        findings, lambda finding: finding["kind"].isin(kinds)
    )
    return scan_for_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *spans.count_by_kind(findings, kinds),
        sha2(spans.format_spans(known_format_findings), 256).alias("base_sha256"),
        spans.format_spans(findings).alias("spans"),
        array_join(findings["verdict"], ",").alias("verdicts"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's global token offset and checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    output_dir = scratch_folder(spark, "tokens")
    token_store = write_token_files(
        docs, output_dir, tokenizer_path, END_OF_STORED_DOCUMENT
    )
    return token_store.documents(crc32("token_bytes").alias("ids_crc32"))


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster assignment after three iterations of k-means (k=16)."""
    clustering = cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    clusters = (
        clustering.clusters().withColumn("centroid_sha256", digest).drop("centroid")
    )
    return clustering.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def conversation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's validation errors and the minimum-cost edits that repair it."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).reports()


QUERIES = {
    query.__name__: query
    for query in (
        exact_dedup,
        jaccard_join,
        byte_bpe,
        fingerprints,
        personal_data,
        html_main_text,
        sequence_packing,
        substring_dedup,
        quality_scores,
        secret_scan,
        token_files,
        centroid_clustering,
        conversation_reports,
    )
}


def tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that fit the default sequence length."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return tokenize_into_chunks(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def standard_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit the quality model on the labels in ``data_dir``, holding out 25% for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
