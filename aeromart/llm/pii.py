"""PII detection using known formats and context patterns bootstrapped from the corpus.

An *instance* is a string of any length containing a digit or an @. Its *patterns* are the last one
or two words before it, at any distance. Instances in a known format (``pii_formats``) are the
seeds. Scores are then propagated iteratively over the bipartite pattern-instance graph, as in
Snowball (Agichtein and Gravano, 2000):

- A pattern's confidence is the total trust of its distinct instances, as a fraction of everything
  that follows the pattern in the corpus. So ``passport no`` can score high but ``the`` cannot, and
  duplicate documents add no evidence.
- An instance's trust is the probability that at least one of its confident patterns is correct.

Confident patterns detect identifiers with no known format, which in turn support new patterns.
All steps are joins and aggregations over the whole corpus, with no Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    octet_length,
    product,
    regexp_extract_all,
    right,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from aeromart.llm.corpus import wrap_in_struct, document_id, document_key, document_text
from aeromart.llm.expressions import let, prefix_scan
from aeromart.llm.pii_formats import EMAIL, find_formatted_spans, may_contain_identifier
from aeromart.llm.spans import (
    SPAN_ARRAY_TYPE,
    drop_overlapping_spans,
    mask_spans,
    find_matches,
    span,
)
from aeromart.llm.workspace import workspace
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.joins import join_lookup
from aeromart.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

MAX_BROADCAST_PATTERN_BYTES = 2**22

_CONVERGENCE_TOLERANCE = 0.01
_TAIL_CHARACTERS = 64

# Matches an email address, a number with separators, or a word containing a digit or an @.
_INSTANCE_PATTERN = (
    r"(?<![\w.%+@-])(?=[A-Za-z_.%+-]*+[0-9@]|\([0-9])"
    rf"(?:{EMAIL}|[+(]?[0-9][ ()./0-9-]*[0-9](?![\w@])|[\w.%+@-]*\w)"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping.

    A confident pattern needs at least ``min_confidence`` and ``min_support`` trusted instances.
    Trust is multiplied by ``decay`` at each hop from the seeds, which limits semantic drift.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    decay: float = 0.9
    max_iterations: int = 5


def learn_patterns(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return the confident patterns of a corpus as ``pattern``, ``confidence`` and ``support``.

    Texts are never truncated. Null and empty texts add no evidence, duplicate rows add no
    instances, and empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as persist_result:
        graph = materialize(_build_pattern_graph(docs, settings))
        seeds = (
            graph.where("is_seed")
            .select("instance", lit(1.0).alias("trust"))
            .distinct()
        )
        patterns, total = _select_confident_patterns(graph, seeds, settings), 0.0
        for _ in range(settings.max_iterations - 1):
            # Confidence never decreases, so the sum converges only once every pattern has.
            prev_total, total = (
                total,
                patterns.agg(F.sum("confidence")).first()[0] or 0.0,
            )
            if total - prev_total < _CONVERGENCE_TOLERANCE:
                break
            trusted = seeds.union(_score_instances(graph, patterns, settings))
            patterns = _select_confident_patterns(graph, trusted, settings)
        return persist_result(patterns)


def find_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id`` and two arrays of PII spans per row, ``formatted`` and ``discovered``.

    ``formatted`` is sorted by kind, then start. ``discovered`` holds the remaining instances that
    follow one of ``patterns``, sorted by start. If omitted, patterns are learned from ``docs``.

    Null and empty texts have no spans. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input returns an empty result.
    """
    df = docs.select(document_id(), document_key(), document_text().alias("text"))
    return _with_spans(df, docs, patterns).select("doc_id", "formatted", "discovered")


def redact_personal_data(
    docs: DataFrame,
    patterns: DataFrame | None = None,
    further_spans: Callable[[Column], Column] = lambda text: array(),
) -> DataFrame:
    """Replace the spans from ``find_personal_data`` with ``[KIND]``, keeping all rows and columns.

    Spans returned by ``further_spans`` are also redacted. Texts with no spans, including null
    texts, are unchanged.
    """
    df = _with_spans(
        wrap_in_struct(docs, document_key(), document_text().alias("text")),
        docs,
        patterns,
    )
    all_spans = concat("formatted", "discovered", further_spans(col("text")))
    masked = mask_spans(col("row.text").cast("string"), all_spans)
    return df.select(col("row").withField("text", masked).alias("row")).select("row.*")


def _with_spans(
    df: DataFrame, docs: DataFrame, patterns: DataFrame | None
) -> DataFrame:
    patterns = learn_patterns(docs) if patterns is None else patterns
    if patterns.isEmpty():
        df = df.withColumn("marked", lit(None).cast(SPAN_ARRAY_TYPE))
    else:
        df = df.join(materialize(_find_pattern_spans(docs, patterns)), "key", "left")
    df = block_filter_pushdown(
        df.withColumn("formatted", find_formatted_spans(col("text"))), "formatted"
    )
    pattern_spans = col("marked")
    discovered = when(
        pattern_spans.isNotNull(),
        drop_overlapping_spans(pattern_spans, col("formatted")),
    )
    return df.withColumn("discovered", discovered.otherwise(array()))


def _find_pattern_spans(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    pattern_keys = patterns.select("pattern")
    matches = join_lookup(
        _extract_mentions(docs), pattern_keys, "pattern", "left_semi", spread_by="key"
    )
    match_span = span(lit(DISCOVERED_KIND), col("start"), col("end"))
    return matches.groupBy("key").agg(collect_set(match_span).alias("marked"))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)


def _last_two(words: Column) -> Column:
    return let(words, lambda arr: F.slice(arr, greatest(size(arr) - 1, lit(1)), 2))


def _last_two_words(text: Column) -> Column:
    """Return the last two words, scanning only the tail of the text when possible.

    The tail is sufficient if it has at least three words, since only the first can be truncated.
    """
    tail_words = _words(right(text, lit(_TAIL_CHARACTERS)))
    words = let(
        tail_words, lambda tail: when(size(tail) > 2, tail).otherwise(_words(text))
    )
    return _last_two(words)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per instance occurrence and pattern, with the instance in ``value``.

    ``is_first`` is false if the occurrence inherits all its context words from an earlier one.
    """

    def attach_context(matches: Column) -> Column:
        def get_preceding_words(match: Column, i: Column) -> Column:
            return _last_two_words(
                concat_ws("", get(matches, i - 1)["value"], match["gap"])
            )

        def build_mentions(preceding_words: Column) -> Column:
            def build_mention(words: Column, i: Column) -> Column:
                fields = [
                    matches[i][name].alias(name) for name in ("start", "end", "value")
                ]
                is_first = (size(preceding_words[i]) > 0).alias("is_first")
                return struct(*fields, is_first, words.alias("words"))

            contexts = prefix_scan(
                preceding_words, lambda acc, x: _last_two(concat(acc, x))
            )
            return transform(contexts, build_mention)

        return let(transform(matches, get_preceding_words), build_mentions)

    keyed = docs.select(document_key(), document_text().alias("text"))
    instances = keyed.where(may_contain_identifier(col("text"))).select(
        "key", inline(let(find_matches(col("text"), _INSTANCE_PATTERN), attach_context))
    )
    last_word, prev_word = (try_element_at("words", lit(index)) for index in (-1, -2))
    patterns = array_compact(array(last_word, concat(prev_word, lit(" "), last_word)))
    return instances.withColumn("pattern", explode(patterns)).drop("words")


def _build_pattern_graph(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return the edges of patterns that could become confident, with each pattern's ``trials``.

    ``trials`` is the number of distinct instances, plus occurrences with no instance, plus one as
    smoothing so that a few chance matches cannot give full confidence. Only the first instance in a
    list is evidence, so no occurrence is counted twice. Instances are stored as digests.
    """
    edges = materialize(
        _extract_mentions(docs)
        .where("is_first")
        .groupBy("pattern", "value")
        .agg(count("*").alias("mentions"))
        .select(
            "pattern",
            unhex(sha2("value", 256)).alias("instance"),
            (size(find_formatted_spans(col("value"))) > 0).alias("is_seed"),
            "mentions",
        )
    )
    supported = materialize(
        edges.groupBy("pattern")
        .agg(count("*").alias("instances"), F.sum("mentions").alias("mentions"))
        .where(col("instances") >= settings.min_support)
    )
    uses_without_instance = greatest(col("uses") - col("mentions"), lit(0))
    candidates = materialize(
        supported.join(
            _count_pattern_occurrences(docs, supported.select("pattern")),
            "pattern",
            "left",
        )
        .withColumn("trials", col("instances") + uses_without_instance + 1)
        .where(col("instances") >= settings.min_confidence * col("trials"))
        .select("pattern", "trials")
    )
    return join_lookup(
        edges.drop("mentions"), candidates, "pattern", "inner", spread_by="instance"
    )


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus unigrams and bigrams, limited to ``patterns`` if small enough to broadcast."""
    words = docs.select(_words(document_text()).alias("word"))
    shifted = words.withColumn(
        "before", concat(array(lit(None).cast("string")), "word")
    )
    bigram = concat("before", lit(" "), "word")
    ngrams = shifted.select(inline_outer(arrays_zip("before", "word"))).select(
        explode(array("word", bigram)).alias("pattern")
    )
    (size_bytes,) = patterns.agg(F.sum(octet_length("pattern"))).first()
    if (size_bytes or 0) <= MAX_BROADCAST_PATTERN_BYTES:
        ngrams = ngrams.join(broadcast(patterns), "pattern", "left_semi")
    return ngrams.groupBy("pattern").agg(count("*").alias("uses"))


def _select_confident_patterns(
    graph: DataFrame, trusted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    trusted_edges = join_lookup(
        graph, trusted, "instance", "inner", spread_by="pattern"
    )
    return materialize(
        trusted_edges.groupBy("pattern")
        .agg(
            (F.sum("trust") / F.max("trials")).alias("confidence"),
            count("*").alias("support"),
        )
        .where(col("confidence") >= settings.min_confidence)
        .where(col("support") >= settings.min_support)
    )


def _score_instances(
    graph: DataFrame, patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    non_seed_edges = graph.where("NOT is_seed")
    confident_edges = join_lookup(
        non_seed_edges, patterns, "pattern", "inner", spread_by="instance"
    )
    trust = settings.decay * (1 - product(1 - col("confidence")))
    return confident_edges.groupBy("instance").agg(trust.alias("trust"))
