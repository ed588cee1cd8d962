"""Document quality classifier: a sparse rule ensemble over language-agnostic text statistics.

The statistics and the fitted rules are column expressions, so scoring is one pass over the corpus
with no shuffle and no Python UDFs. ``print(model)`` shows why documents are rejected.
"""

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    xxhash64,
    zip_with,
)

from aeromart.llm.corpus import wrap_in_struct, document_id, document_text
from aeromart.llm.rule_ensemble import RuleEnsemble, RuleFitConfig
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.sizing import broadcast_if_bounded

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.7


def compute_text_statistics(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    """Return the text features available to the rules. Ratios with a zero denominator are 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    n_chars = length(text)
    n_words = size(words)
    n_lines = size(lines)
    n_distinct_words = size(array_distinct(words))
    next_words = F.slice(words, 2, greatest(n_words, lit(1)))
    equals_next = zip_with(
        words, next_words, lambda word, next_word: word.eqNullSafe(next_word)
    )
    n_adjacent_repeats = size(array_remove(equals_next, False))
    return {
        "words": n_words.cast("double"),
        "characters_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "repeated_word_share": safe_divide(n_words - n_distinct_words, n_words),
        "echoed_word_share": safe_divide(n_adjacent_repeats, n_words),
        # Unlike the distinct-word ratio, this barely decreases as ordinary prose gets longer.
        "vocabulary_growth": log(n_distinct_words + 2) / log(n_words + 2),
        "repeated_line_share": safe_divide(
            n_lines - size(array_distinct(lines)), n_lines
        ),
        "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(count_matches("[0-9]"), n_chars),
        "symbols_per_word": safe_divide(
            count_matches(r"[^\p{L}\p{M}\p{N}\s.,]"), n_words
        ),
        "stops_per_word": safe_divide(count_matches(r"[.,](?!\S)"), n_words),
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: RuleFitConfig = RuleFitConfig(),
) -> RuleEnsemble:
    """Fit the classifier on ``labels``, which has ``doc_id`` and a ``quality`` of 1 or 0.

    At most ``max_training_rows`` labelled documents are sampled by id hash, and their statistics,
    not their texts, are collected to the driver. Labels with nulls or no matching document are
    ignored, multiple labels for one id are averaged, and rows are deduplicated. If there are no
    negative examples, the model accepts every document.
    """
    hash_order = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = (
        labels.select(document_id(), col("quality").cast("double").alias("label"))
        .where(col("doc_id").isNotNull() & col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(hash_order)
        .limit(max_training_rows)
    )
    texts = docs.select(document_id(), document_text().alias("text"))
    labelled = texts.join(
        broadcast_if_bounded(sampled_labels, max_training_rows), "doc_id"
    )
    examples = _with_statistics(labelled).drop("text").distinct()
    examples = examples.orderBy(*hash_order, "statistics").limit(max_training_rows)
    examples = examples.select("label", "statistics.*")

    columns = np.array(examples.collect(), float).reshape(-1, len(examples.columns)).T
    return config.fit(dict(zip(examples.columns[1:], columns[1:])), columns[0])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row. The score depends only on the text.

    Null text is scored as empty text. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input returns an empty result.
    """
    texts = docs.select(document_id(), document_text().alias("text"))
    features = _with_statistics(texts, model.statistics)
    return features.select(
        "doc_id", model.probability(col("statistics")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    features = _with_statistics(
        wrap_in_struct(docs, document_text().alias("text")), model.statistics
    )
    return features.where(model.probability(col("statistics")) >= min_score).select(
        "row.*"
    )


def _with_statistics(df: DataFrame, names: Collection[str] | None = None) -> DataFrame:
    """Add the ``statistics`` struct column, computed once regardless of how many rules use it."""
    tokenized = df.withColumns(
        {
            "words": regexp_extract_all("text", lit(r"\S++"), 0),
            "lines": array_remove(split("text", "\n"), ""),
        }
    )
    statistics = compute_text_statistics(col("text"), col("words"), col("lines"))
    fields = [
        statistics[name].alias(name)
        for name in (statistics if names is None else names)
    ]
    return block_filter_pushdown(
        tokenized.select(*df.columns, struct(*fields).alias("statistics")), "statistics"
    )
