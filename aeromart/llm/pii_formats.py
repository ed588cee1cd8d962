"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

The regexes avoid backtracking and never restart inside a run that has already failed to match, so
they take linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from aeromart.llm.expressions import let
from aeromart.llm.spans import Detector

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return coalesce(octet.try_cast("int") <= 255, lit(False))

    return forall(split(value, r"\."), is_valid_octet)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), compute_luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)

    return let(_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


FORMATS = (
    Detector("email", rf"(?:(?<![A-Za-z0-9._%+-])|\G){EMAIL}", clue="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, clue="+"),
)


def may_contain_identifier(text: Column) -> Column:
    """Check for a digit or an @, as a cheap prefilter that lets most texts skip the regexes."""
    return text.rlike("[0-9@]")


def find_formatted_spans(text: Column) -> Column:
    """Return the spans of all formats, sorted by kind, then start. Different kinds may overlap."""
    spans = concat(*[detector.spans(text) for detector in FORMATS])
    return when(may_contain_identifier(text), spans).otherwise(array())
