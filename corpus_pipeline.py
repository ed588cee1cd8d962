"""Transform raw documents into packed training sequences.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work FOLDER] [--sequences]

The data folder contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the
session, the previous stage's output, and that folder. Its result is materialized as Parquet, so
losing an executor only requires recomputing part of one stage.

All stages except the last preserve their input columns, regardless of name. Every stage loads
each text in full, so a task needs memory of up to 40 times the size of the longest text. Empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from aeromart.errors import ConfigurationError
from aeromart.llm.corpus import read_documents
from aeromart.llm.exact_dedup import drop_exact_duplicates
from aeromart.llm.jaccard_join import drop_near_duplicates
from aeromart.llm.packing import assemble_sequences, pack_pieces
from aeromart.llm.pii import redact_personal_data
from aeromart.llm.quality import drop_low_quality
from aeromart.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_and_chunk,
    standard_quality_model,
)
from aeromart.llm.secret_scan import known_secret_spans
from aeromart.session import build_session
from aeromart.sources import files
from aeromart.sources.scratch import materialize, scratch_scope, shared_folder
from aeromart.sources.store import TableStore

SOURCE_FILES = ("documents.parquet", "labels.parquet")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, standard_quality_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Null text is treated as an empty string. Identical rows are reduced to one copy.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Text with no words never matches other documents. Identical rows are reduced to one copy.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped. Text with no matches, including null and empty text, is unchanged.
    """
    masked_df = redact_personal_data(docs, further_spans=known_secret_spans)
    if "n_chars" not in masked_df.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens, sequence id and offset.

    Null or empty text yields one chunk with only the EOS token. Long text is split, not truncated.
    """
    chunks = tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("token_bytes"))
    return pack_pieces(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_bytes",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = files.TemporaryFolder(spark, shared_folder(spark))
        with scratch_scope(spark):
            docs = materialize(
                stage(spark, docs, sf_dir), files.join_path(folder.path, name)
            )
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def run_resumably(store: TableStore, sf_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``store`` under the stage's name.

    After an interruption, the same call resumes from the first stage without a stored table.

    Raises:
        ConfigurationError: If the source files differ from those the store was initialized with.
    """
    spark = store.spark
    signature = files.signature(
        spark, [files.join_path(sf_dir, name) for name in SOURCE_FILES]
    )
    with store.change() as txn:
        if txn.checksum("corpus") not in (None, signature["digest"]):
            raise ConfigurationError(
                f"{store.root} belongs to a run with other sources."
            )
        txn.mark_applied("corpus", signature["bytes"], signature["digest"])

    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark), store.change() as txn:
            if not txn.has_table(name):
                txn.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--work", help="keep every stage's table here, and resume from them"
    )
    parser.add_argument(
        "--sequences", action="store_true", help="join the pieces of a sequence"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    if args.work:
        chunks = run_resumably(TableStore(spark, args.work), args.data)
    else:
        chunks = run(spark, args.data)
    (assemble_sequences(chunks) if args.sequences else chunks).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
