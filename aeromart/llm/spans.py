"""Column expressions for finding, formatting and masking text spans.

A span is a struct of ``kind``, ``start`` and ``end``, with zero-based code point offsets and an
exclusive end. All functions are subquadratic in both text length and span count.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from aeromart.llm.expressions import let, prefix_scan

SPAN_ARRAY_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping regex matches and filters them with ``accepts``.

    ``clue`` is a substring of every match, used as a prefilter to skip the regex for most texts.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    clue: str = ""

    def spans(self, text: Column, **field_fns: Callable[[Column], Column]) -> Column:
        """Return the spans in order. Each of ``field_fns`` derives a field from the matched text."""

        def to_span(match: Column) -> Column:
            extra_fields = [
                fn(match["value"]).alias(name) for name, fn in field_fns.items()
            ]
            return span(lit(self.kind), match["start"], match["end"], *extra_fields)

        accepted = F.filter(
            find_matches(text, self.pattern), lambda m: self.accepts(m["value"])
        )
        matched_spans = transform(accepted, to_span)
        return when(text.contains(self.clue), matched_spans).otherwise(array())


def span(kind: Column, start: Column, end: Column, *extra_fields: Column) -> Column:
    return struct(
        kind.alias("kind"), start.alias("start"), end.alias("end"), *extra_fields
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value`` and ``gap`` (text since the last match).

    Spark returns the matches and the gaps between them but not their offsets, so offsets are
    computed as a cumulative sum of their lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            start = (end - length(values[i])).alias("start")
            return struct(
                start, end.alias("end"), values[i].alias("value"), gaps[i].alias("gap")
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(lengths, operator.add), build_match)

    def add_offsets_if_any(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets_if_any)


def drop_overlapping_spans(extra: Column, base: Column) -> Column:
    """Return the ``extra`` spans that overlap no ``base`` span. ``extra`` spans must be disjoint."""

    def tag_spans(spans: Column, is_extra: bool) -> Column:
        tag = lit(is_extra).alias("is_extra")
        return transform(
            spans, lambda s: struct(s["start"].alias("start"), tag, s.alias("span"))
        )

    def filter_overlaps(sorted_spans: Column, max_ends: Column) -> Column:
        def is_disjoint_extra(item: Column, i: Column) -> Column:
            end = item["span"]["end"]
            no_overlap_before = coalesce(get(max_ends, i - 1), lit(0)) <= item["start"]
            no_overlap_after = coalesce(get(sorted_spans, i + 1)["start"], end) >= end
            return item["is_extra"] & no_overlap_before & no_overlap_after

        return F.filter(sorted_spans, is_disjoint_extra)["span"]

    def filter_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["span"]["end"], greatest)
        return let(max_ends, lambda ends: filter_overlaps(sorted_spans, ends))

    return let(
        sort_array(concat(tag_spans(base, False), tag_spans(extra, True))),
        filter_sorted_spans,
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    keyed = transform(
        spans, lambda s, i: struct(s["start"], i.alias("i"), s.alias("span"))
    )
    return sort_array(keyed)["span"]


def count_by_kind(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return an ``n_<kind>`` span count column for each kind."""

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [count_kind(kind) for kind in kinds]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlaps merge under the first label."""

    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(item: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            label = concat(lit("["), upper(item["kind"]), lit("]"))
            return when(
                item["start"] >= prev_end,
                concat(_slice_utf32(utf32, prev_end, item["start"]), label),
            )

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def mask_sorted_spans(utf32: Column, sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda ends: build_masked_text(utf32, sorted_spans, ends),
        )

    def mask_if_any(sorted_spans: Column) -> Column:
        masked = let(
            encode(text, "UTF-32"), lambda utf32: mask_sorted_spans(utf32, sorted_spans)
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return let(sort_by_start(spans), mask_if_any)


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, which, unlike UTF-8, allow constant-time indexing."""
    # Prepend a space so that a leading U+FEFF is not interpreted as a byte-order mark.
    padded = concat(lit(b"\0\0\0 "), substring(utf32, 4 * start + 1, 4 * (end - start)))
    return substr(decode(padded, "UTF-32"), lit(2))
