"""Mixed-format date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    lit,
    month,
    quarter,
    regexp_replace,
    when,
    year,
)

from aeromart.functions.text import map_values
from aeromart.vocabulary import MONTH_NAMES

# Accepted formats: YYYY-MM-DD, and A/B/YYYY or A-B-YYYY. Year 0000 is not a valid calendar year.
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_LAST_PATTERN = r"\A([0-9]{1,2})([-/])([0-9]{1,2})\2(?!0000)([0-9]{4})\z"


def parse_date(cleaned: Column) -> Column:
    """Parse a cleaned string as a date, returning null for unsupported formats or invalid dates.

    Year-last dates are parsed month first. Day first is the fallback, which can only
    succeed when the first number is too large for a month.
    """
    month_first = regexp_replace(cleaned, _YEAR_LAST_PATTERN, "$4-$1-$3").try_cast(
        "date"
    )
    day_first = regexp_replace(cleaned, _YEAR_LAST_PATTERN, "$4-$3-$1").try_cast("date")
    year_last = when(
        cleaned.rlike(_YEAR_LAST_PATTERN), coalesce(month_first, day_first)
    )
    return year_last.when(cleaned.rlike(_YEAR_FIRST_PATTERN), cleaned.try_cast("date"))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the date dimension's attributes by column name. All are null for a null date."""
    return {
        "day_of_month": dayofmonth(date),
        "month": month(date),
        "month_name": map_values(month(date), dict(enumerate(MONTH_NAMES, start=1))),
        "quarter": concat(lit("Q"), quarter(date)),
        "year": year(date),
    }
