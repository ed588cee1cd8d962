"""Standard labels for continents, statuses, genders and ages. Inputs must already be cleaned."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower

from aeromart import vocabulary as V
from aeromart.functions.numbers import bucketize
from aeromart.functions.text import map_values, fill_null, title_case


def normalize_continent_code(code: Column | str) -> Column:
    """Map a three-letter continent code to its two-letter form, leaving other codes unchanged."""
    return coalesce(map_values(code, V.CONTINENT_ALIASES), code)


def continent_name(code: Column | str) -> Column:
    """Return the continent name for an upper-case code, or ``Unknown`` if it is unmapped."""
    return fill_null(map_values(code, V.CONTINENT_NAMES), V.UNKNOWN)


def normalize_status(status: Column | str) -> Column:
    """Map known spellings to standard labels and null to ``Unknown``; leave others unchanged."""
    return coalesce(
        map_values(lower(status), V.STATUS_SPELLINGS), status, lit(V.UNKNOWN)
    )


def normalize_gender(gender: Column | str) -> Column:
    """Title-case a free-text gender value, defaulting to ``Unknown`` when it is null."""
    standard_label = map_values(lower(gender), V.GENDER_SPELLINGS)
    return coalesce(standard_label, title_case(gender), lit(V.UNKNOWN))


def age_group(age: Column) -> Column:
    """Bucket an age in whole years, returning ``Unknown`` for a null age."""
    return fill_null(bucketize(age, V.AGE_GROUPS), V.UNKNOWN)


def status_measures(status: Column) -> dict[str, Column]:
    """Return the fact table's four measures. All three flags are 0 for a non-standard status."""
    return {
        "flight_record_count": lit(1),
        "delayed_flag": status.eqNullSafe(V.DELAYED).cast("int"),
        "cancelled_flag": status.eqNullSafe(V.CANCELLED).cast("int"),
        "ontime_flag": status.eqNullSafe(V.ON_TIME).cast("int"),
    }


def passenger_business_key() -> Column:
    """Return the business key: the passenger ID, falling back to ``first name|last name``."""
    name_key = concat_ws("|", fill_null("first_name", ""), fill_null("last_name", ""))
    return coalesce("passenger_id", name_key)
