"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, struct

from aeromart.functions import labels
from aeromart.functions.dates import calendar_parts, parse_date
from aeromart.functions.numbers import parse_bounded_int, rounded_rate
from aeromart.functions.text import map_values, clean_text, clean_code, title_case
from aeromart.plans.etl.staging import with_departure_date
from tests.support.tables import create_df


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected value."""

    def assert_expression(expression, expected, data_type="string"):
        df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert dict(df.select("x", expression).collect()) == expected

    return assert_expression


def test_clean_text_collapses_unicode_whitespace(check):
    spaces = "\t\n\x0b\x0c\r \x85\xa0       \u3000"
    check(clean_text("x"), {f"{s}a{s}{s}b{s}": "a b" for s in spaces})
    check(
        clean_text("x"),
        {None: None, "": None, spaces: None, "NA": "NA", "a\u200bb": "a\u200bb"},
    )


def test_defaults_replace_only_blanks(check):
    check(
        clean_text("x", "it's none"), {None: "it's none", " ": "it's none", " a": "a"}
    )
    check(clean_code("x", "none"), {None: "none", " é-1\n": "É-1"})


def test_title_case_matches_python(check):
    texts = [
        "non-binary",
        "N/A",
        "WON'T SAY",
        "x2y",
        "ÉLAN vital",
        "男x",
        "ßa",
        "ǆep",
        "ΟΔΟΣ",
        "$0",
    ]
    check(title_case("x"), {text: text.title() for text in texts})


def test_map_values_handles_special_characters(check):
    mapping = {"it's": "a\\b", "${spark.app.name}": "${env:HOME}", "two\nlines": "%s"}
    check(map_values("x", mapping), {**mapping, "other": None, None: None})


def test_parse_bounded_int(check):
    valid = {
        "17.9": 17,
        "-0.5": 0,
        "+42": 42,
        "1e2": 100,
        "120.7": 120,
        ".5": 0,
        "5.": 5,
    }
    invalid = [
        "-1",
        "121",
        "1e999",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "41,5",
        ".",
        "e5",
        "٣",
        None,
    ]
    check(parse_bounded_int(col("x"), 0, 120), valid | dict.fromkeys(invalid))


def test_age_groups_include_both_bounds(check):
    bands = [(0, 17), (18, 25), (26, 35), (36, 45), (46, 60)]
    expected = {age: f"{low}-{high}" for low, high in bands for age in (low, high)}
    check(labels.age_group(col("x")), expected | {61: "60+", None: "Unknown"}, "int")


def test_parse_date(check):
    valid = dict.fromkeys(
        ["2025-06-28", "6/28/2025", "28-6-2025", "28/06/2025"], date(2025, 6, 28)
    )
    edge_cases = {
        "03/04/2025": date(2025, 3, 4),
        "2/29/2024": date(2024, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = [
        "2/30/2025",
        "13/13/2025",
        "0/5/2025",
        "5/0/2025",
        "0000-01-01",
        "2025-13-01",
    ]
    unsupported = [
        "6/28-2025",
        "6/28/25",
        "2025-6-28",
        "2025-06-28 10:00",
        "2025/06/28",
        None,
    ]
    check(
        parse_date(col("x")), valid | edge_cases | dict.fromkeys(invalid + unsupported)
    )


@pytest.mark.parametrize("form", ["{a}/{b}/{year}", "{a:02}-{b:02}-{year}"])
def test_parses_day_first_only_when_first_field_exceeds_twelve(check, form):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    expected = {
        form.format(a=a, b=b, year=year): date_or_none(
            year, *((b, a) if a > 12 else (a, b))
        )
        for a, b, year in product(range(33), range(33), (1900, 2000, 2024, 2025))
    }
    check(parse_date(col("x")), expected)


def test_calendar_parts(check):
    expected = {date(2024, 12, 31): (31, 12, "December", "Q4", 2024), None: (None,) * 5}
    check(struct(*calendar_parts("x").values()), expected, "date")


def test_strict_dates_fail_on_invalid_but_not_on_missing(spark):
    def get_date_state(text):
        flights = create_df(spark, "src_pos bigint, departure_date string", [(2, text)])
        return with_departure_date(flights, strict=True).first().date_state

    assert (get_date_state(" "), get_date_state("2/28/2025")) == ("missing", "ok")
    with pytest.raises(SparkRuntimeException, match="'2/30/2025' at position 2"):
        get_date_state("2/30/2025")


def test_continent_names(check):
    names = {
        "NA": "North America",
        "NAM": "North America",
        "OCE": "Oceania",
        "AN": "Antarctica",
    }
    check(labels.continent_name("x"), names | {"ZZ": "Unknown", None: "Unknown"})


def test_normalize_status_preserves_case_of_unmapped_values(check):
    standard = {"ONTIME": "On Time", "canceled": "Cancelled", None: "Unknown"}
    check(
        labels.normalize_status("x"),
        standard | {"diverted": "diverted", "On-Time": "On-Time"},
    )


def test_rounded_rate_rounds_half_up(spark):
    ties = spark.range(1, 20_000, 2).select("id", rounded_rate("id", lit(20_000)))
    assert all(
        rate == (numerator + 1) // 2 / 10_000 for numerator, rate in ties.collect()
    )


def test_rounded_rate_is_null_for_zero_denominator(check):
    check(rounded_rate(lit(1), "x"), {3: 0.3333, 0: None}, "bigint")
