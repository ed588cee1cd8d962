"""Main-text extraction by inferring each site's template (Arasu and Garcia-Molina, SIGMOD 2003).

Tokens generated by the same template fragment occur equally often on any given page of the site.

1. Each page is tokenized (``html_tokens``). Aggregating by host and role gives each token's
   *occurrence vector* (its count on each page) as a single order-independent hash.
2. Frequent tokens with the same vector form an *equivalence class*.
3. A class is valid if its tokens appear in a consistent order and it nests in a slot of another
   class. Each page is checked for this, and votes for the slots that enclose most of its
   page-specific text (``html_regions``).
4. The valid classes form the host's template. The text left in the selected slots is the article.

A host's pages are only aggregated, never collected into one task. Its classes are collected, but a
token must appear on a minimum fraction of the pages, which limits them to a few pages' worth of
tokens.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aeromart.llm.corpus import document_text
from aeromart.llm.html_template import CandidateClasses, main_text
from aeromart.llm.html_tokens import Page, tokenize
from aeromart.llm.workspace import workspace
from aeromart.operators.joins import join_counted
from aeromart.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"

_OUTLINES_DDL = "host string, roles array<long>, codes array<long>, counts array<long>"
_REVIEWS_DDL = "host string, role long, misplaced long, voters long, votes long"
_REVIEW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(["role", "misplaced", "voters", "votes"], pa.int64()),
    }
)
_PAGES_PER_BATCH = 500


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for including a token in a template.

    A token must appear on at least ``min_pages`` distinct pages and ``min_share`` of the host's
    pages, and may violate ordering or nesting on at most ``max_misplaced_share`` of the pages that
    contain it.
    """

    min_pages: int = 4
    min_share: float = 0.1
    max_misplaced_share: float = 0.1


def infer_templates(
    pages: DataFrame, deduction: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer the ``template`` and ``article_slots`` roles for each ``host`` with enough pages.

    ``host_rows`` is the host's input row count. Duplicate rows and pages with identical content
    count only once for inference. Null HTML is treated as an empty page, rows without a host are
    skipped, and empty input gives empty output. Each page is loaded in full, so a task needs tens
    of times the page size in memory.
    """
    pages_with_host = _with_host(pages).where("host != ''").select("host", "html")
    with workspace(pages.sparkSession) as persist_result:
        outlines = pages_with_host.mapInArrow(_build_outlines, _OUTLINES_DDL)
        outlines = materialize(
            outlines.groupBy(outlines.columns)
            .agg(count("*").alias("copies"))
            .withColumn("page", xxhash64("roles", "codes"))
        )
        hosts = materialize(
            outlines.groupBy("host")
            .agg(count("*").alias("host_pages"), F.sum("copies").alias("host_rows"))
            .where(col("host_pages") >= deduction.min_pages)
        )
        classes = materialize(_find_equivalence_classes(outlines, hosts, deduction))
        review_input = _join_by_host(
            outlines.select("host", "roles", "codes", "page"), classes, "page"
        )
        return persist_result(
            _valid_templates(
                classes,
                review_input.mapInArrow(_review_candidate_classes, _REVIEWS_DDL),
                deduction,
            )
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. ``templates`` are inferred from ``pages`` if not provided. For
    a page with no template (its URL is null or its host has too few pages), extraction uses only
    the page itself.

    Null, empty or contentless HTML gives an empty string. Null ids and duplicate rows pass through,
    other columns are ignored, and empty input gives empty output.
    """
    templates = infer_templates(pages) if templates is None else templates
    rows = _with_host(pages).withColumn("page", xxhash64("page_id", "url"))
    rows = _join_by_host(rows, templates, "page", "left")
    return rows.mapInArrow(_extract_articles, "page_id long, url string, text string")


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        lower(regexp_extract(document_text("url"), _HOST_PATTERN, 1)).alias("host"),
        make_valid_utf8(document_text("html")).alias("html"),
    )


def _join_by_host(
    rows: DataFrame, hosts: DataFrame, spread_by: str, how: str = "inner"
) -> DataFrame:
    return join_counted(
        rows, hosts, "host", how, count="host_rows", spread_by=spread_by
    )


def _find_equivalence_classes(
    outlines: DataFrame, hosts: DataFrame, deduction: TemplateSettings
) -> DataFrame:
    """Return the equivalence ``classes`` for each host.

    Text-only classes are excluded because they are commonly repeated passages, not template.
    """
    zipped = arrays_zip("roles", "codes", "counts")
    tokens = outlines.select("host", "page", posexplode(zipped).alias("place", "token"))
    vectors = (
        tokens.where("token.counts > 0")
        .groupBy("host", col("token.roles").alias("role"))
        .agg(
            bit_xor(xxhash64("page", "token.counts")).alias("vector"),
            count("*").alias("pages"),
            (F.max("token.counts") > 1).alias("repeats"),
            avg("place").alias("usual_place"),
            (F.min("token.codes") < 0).alias("is_tag"),
        )
        .where(col("pages") >= deduction.min_pages)
    )
    roles_by_avg_position = sort_array(collect_list(struct("usual_place", "role")))[
        "role"
    ]
    return (
        _join_by_host(vectors, hosts, "role")
        .where(col("pages") >= deduction.min_share * col("host_pages"))
        .groupBy("host", "host_rows", "vector", "pages", "repeats")
        .agg(roles_by_avg_position.alias("roles"), bool_or("is_tag").alias("has_tag"))
        .where("has_tag")
        .groupBy("host", "host_rows")
        .agg(collect_list(struct("roles", "pages", "repeats")).alias("classes"))
    )


def _valid_templates(
    classes: DataFrame, reviews: DataFrame, deduction: TemplateSettings
) -> DataFrame:
    """Build each host's template from its valid roles and select its article slots.

    A slot is selected by strict majority vote among the pages that have text in it.
    """
    class_roles = classes.select("host", "host_rows", inline("classes")).select(
        "host", "host_rows", "pages", explode("roles").alias("role")
    )
    review_totals = reviews.groupBy("host", "role").agg(
        *[F.sum(name).alias(name) for name in ("misplaced", "voters", "votes")]
    )
    selected_slots = collect_list(when(2 * col("votes") > col("voters"), col("role")))
    return (
        class_roles.join(review_totals, ["host", "role"], "left")
        .where(
            coalesce("misplaced", lit(0))
            <= deduction.max_misplaced_share * col("pages")
        )
        .groupBy("host", "host_rows")
        .agg(
            collect_list("role").alias("template"),
            selected_slots.alias("article_slots"),
        )
    )


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each page to its token structure, dropping the text.

    ``counts`` holds a role's total count at its first occurrence and 0 elsewhere.
    """
    for batch in _split_batches(batches):
        columns = {"roles": [], "codes": [], "counts": []}
        for html in batch["html"]:
            page = tokenize(html.as_py())
            role_counts = Counter(page.roles)
            columns["roles"].append(page.roles)
            columns["codes"].append(page.codes)
            columns["counts"].append([role_counts.pop(role, 0) for role in page.roles])
        arrays = {
            name: pa.array(values, pa.list_(pa.int64()))
            for name, values in columns.items()
        }
        yield pa.record_batch({"host": batch["host"], **arrays})


def _review_candidate_classes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counters = misplaced, voters, _ = Counter(), Counter(), Counter()
        candidates_per_row = _convert_per_host(batch, "classes", CandidateClasses)
        for host, candidates, roles, codes in zip(
            batch["host"].to_pylist(),
            candidates_per_row,
            batch["roles"],
            batch["codes"],
        ):
            page = Page(
                roles.values.to_numpy().tolist(), codes.values.to_numpy().tolist()
            )
            for counter, reported_roles in zip(counters, candidates.review(page)):
                counter.update((host, role) for role in reported_roles)
        records = [
            (*key, *(counter[key] for counter in counters))
            for key in misplaced | voters
        ]
        rows = [dict(zip(_REVIEW_SCHEMA.names, record)) for record in records]
        yield pa.RecordBatch.from_pylist(rows, _REVIEW_SCHEMA)


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        templates = _convert_per_host(batch, "template", frozenset)
        slots = _convert_per_host(batch, "article_slots", tuple)
        pages = (tokenize(html.as_py()) for html in batch["html"])
        texts = pa.array(list(map(main_text, pages, templates, slots)), pa.string())
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield batch.slice(start, _PAGES_PER_BATCH)


def _convert_per_host(
    batch: pa.RecordBatch, column: str, convert: Callable[[list], object]
) -> list:
    """Apply ``convert`` to ``column`` once per host and return the result for each row.

    Null is treated as an empty list.
    """
    hosts = batch["host"].to_pylist()
    index_by_host = {host: i for i, host in enumerate(hosts)}
    converted = {
        host: convert(batch[column][i].as_py() or [])
        for host, i in index_by_host.items()
    }
    return [converted[host] for host in hosts]
