"""Helpers for building and checking small synthetic corpora."""

import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.comparison import rows

Row = tuple[int | None, str | None]

# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    "row key bucket rest shard size digest length number kept keep_id component_id score "
    "statistics words lines formatted marked masked candidates owner host page pool _salt a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"x{rng.random()}"] * rng.randrange(
            2
        )
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blank and very long texts, duplicate ids and duplicate rows."""
    long_text = generate_text(1, 30_000)
    passage = generate_text(2, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, "a text without an id"),
        (None, passage),
        (4, long_text),
        (5, long_text.upper()),
        (6, long_text + " and more"),
        *[(7, passage)] * 3,
        (8, generate_text(3, 60)),
        (8, generate_text(4, 60)),
        (-(2**62), "Ünï\0codé \ufeff 🛫 İ K 漢字 x \x1c y"),
        (2**62, "ünï\0codé \ufeff 🛫 İ K 漢字 x \x1c y"),
        (9, "z" * 5000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``rows``, adding all ``CLASHING_NAMES`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": key, "text": text} for key, text in rows], schema
    )
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return with_clashing_columns(docs.withColumn("source", lit(None).cast("string")))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_other_columns_unchanged(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert {tuple(row)[-len(CLASHING_NAMES) :] for row in result.collect()} <= {
        (*CLASHING_NAMES,)
    }


def count_gapless_sequences(packed_df: DataFrame, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)
