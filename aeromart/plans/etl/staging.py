"""Row-level cleaning of the five sources. No record is dropped or merged here.

Flight cleaning is split into four independent transforms, so a plan that needs only one of them
can aggregate the raw values first and clean each distinct value once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    lower,
    raise_error,
    when,
)

from aeromart import vocabulary as V
from aeromart.functions import labels
from aeromart.functions.dates import calendar_parts, parse_date
from aeromart.functions.numbers import parse_bounded_int
from aeromart.functions.text import clean_text, clean_code
from aeromart.operators.barrier import split_generated_code
from aeromart.schemas import POSITION

INVALID_DATE = "invalid"

REPORTED_AIRPORT_COLUMNS = (
    "arrival_airport",
    "airport_name",
    "airport_country_code",
    "country_name",
    "airport_continent",
)
"""The raw flight columns that describe the departure airport."""


def clean_passenger_columns(flights: DataFrame) -> DataFrame:
    """Clean the passenger columns and add ``age_group`` and ``passenger_lookup_key``."""
    cleaned_columns = {
        c: clean_text(c)
        for c in ("passenger_id", "first_name", "last_name", "gender", "age")
    }
    conformed_columns = {
        "gender": labels.normalize_gender("gender"),
        "age": parse_bounded_int(col("age"), V.MIN_AGE, V.MAX_AGE),
        "nationality": clean_text("nationality", V.UNKNOWN),
        "passenger_lookup_key": labels.passenger_business_key(),
    }
    passengers = flights.withColumns(cleaned_columns).withColumns(conformed_columns)
    return passengers.withColumn("age_group", labels.age_group(col("age")))


def with_departure_date(flights: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``full_date``, its calendar parts and ``date_state`` (ok, missing or invalid).

    Invalid dates produce nulls, or fail the job in ``strict`` mode. Missing dates never fail it.
    """
    date_text = col("departure_date")
    parsed_date = parse_date(date_text)
    if strict:
        message = format_string(
            "Unreadable departure date '%s' at position %d", date_text, POSITION
        )
        parsed_date = when(
            date_text.isNotNull(), coalesce(parsed_date, raise_error(message))
        )
    date_state = (
        when(date_text.isNull(), "missing")
        .when(col("full_date").isNull(), INVALID_DATE)
        .otherwise("ok")
    )
    return (
        flights.withColumn("departure_date", clean_text("departure_date"))
        .withColumn("full_date", parsed_date)
        .withColumns({"date_state": date_state, **calendar_parts("full_date")})
    )


def with_stated_airport(flights: DataFrame) -> DataFrame:
    """Clean the airport columns reported in the flight record.

    The source's ``arrival_airport`` is mislabelled: it holds the code of the airport that the
    other columns describe, so it becomes ``departure_airport_code``. Callers may omit columns
    they do not need, which are treated as null.
    """
    if missing_columns := [
        name for name in REPORTED_AIRPORT_COLUMNS if name not in flights.columns
    ]:
        flights = flights.withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("string"))
        )
    cleaned_columns = {
        "departure_airport_code": clean_code("arrival_airport"),
        "airport_name": clean_text("airport_name", V.UNKNOWN_AIRPORT),
        "airport_country_code": clean_code("airport_country_code", V.UNKNOWN_CODE),
        "country_name": clean_text("country_name", V.UNKNOWN_COUNTRY),
        "airport_continent_code": clean_code("airport_continent", V.UNKNOWN_CODE),
    }
    return (
        flights.withColumns(cleaned_columns)
        .withColumn(
            "airport_continent_name", labels.continent_name("airport_continent_code")
        )
        .drop("arrival_airport", "airport_continent")
    )


def with_status(flights: DataFrame) -> DataFrame:
    """Normalize ``flight_status`` to its standard label."""
    return flights.withColumn("flight_status", clean_text("flight_status")).withColumn(
        "flight_status", labels.normalize_status("flight_status")
    )


def with_measures(flights: DataFrame) -> DataFrame:
    """Add the record count and the three status flags. Expects a normalized ``flight_status``."""
    return flights.withColumns(labels.status_measures(col("flight_status")))


def clean_flights(flights: DataFrame) -> DataFrame:
    """Apply all cleaning transforms to raw flight records."""
    return (
        clean_passenger_columns(flights)
        .transform(split_generated_code)
        .withColumns({name: clean_text(name) for name in ("continents", "pilot_name")})
        .transform(with_departure_date)
        .transform(with_status)
        .transform(split_generated_code)
        .transform(with_stated_airport)
    )


def staged_flights(cleaned_flights: DataFrame) -> DataFrame:
    """Project cleaned flight records onto the staging table schema."""
    return cleaned_flights.selectExpr(
        POSITION,
        "passenger_id",
        "first_name",
        "last_name",
        "gender",
        "age",
        "age_group",
        "nationality",
        "airport_name",
        "airport_country_code",
        "country_name",
        "airport_continent_code",
        "airport_continent_name",
        "continents",
        "full_date AS departure_date",
        "month",
        "quarter",
        "year",
        "departure_airport_code",
        "pilot_name",
        "flight_status",
    )


def staged_airports(airports: DataFrame) -> DataFrame:
    """Clean the airport listings. Neither the ident nor the IATA code is a unique key."""
    continent_code = clean_code("continent")
    return airports.select(
        POSITION,
        clean_code("ident").alias("airport_ident"),
        clean_text("type", V.UNKNOWN).alias("airport_type"),
        clean_text("name").alias("airport_name_ref"),
        continent_code.alias("continent_code"),
        labels.continent_name(continent_code).alias("continent_name"),
        clean_code("iso_country").alias("country_code"),
        clean_code("iso_region").alias("region_code"),
        clean_text("municipality", V.UNKNOWN).alias("municipality"),
        lower(clean_text("scheduled_service", V.UNKNOWN_FLAG)).alias(
            "scheduled_service"
        ),
        clean_code("iata_code").alias("iata_code"),
    )


def staged_countries(countries: DataFrame) -> DataFrame:
    """Clean the country list. ``NA`` is a valid code here, never a missing value."""
    return countries.select(
        POSITION,
        clean_code("code").alias("country_code"),
        clean_text("name", V.UNKNOWN_COUNTRY).alias("country_name"),
        clean_code("continent").alias("continent_code"),
    ).withColumn("continent_name", labels.continent_name("continent_code"))


def staged_regions(regions: DataFrame) -> DataFrame:
    """Clean the region list."""
    return regions.select(
        POSITION,
        clean_code("code").alias("region_code"),
        clean_text("name", V.UNKNOWN_REGION).alias("region_name"),
        clean_code("iso_country").alias("country_code"),
        clean_code("continent").alias("continent_code"),
    ).withColumn("continent_name", labels.continent_name("continent_code"))


def staged_navaids(navaids: DataFrame) -> DataFrame:
    """Clean the navigation aid records, including those with no associated airport."""
    return navaids.select(
        POSITION,
        clean_text("id").alias("navaid_id"),
        clean_text("filename").alias("filename"),
        clean_code("ident").alias("ident"),
        clean_text("name").alias("navaid_name"),
        clean_code("type").alias("navaid_type"),
        clean_code("iso_country").alias("iso_country"),
        clean_code("usage_type", V.UNKNOWN_CODE).alias("usage_type"),
        clean_code("power", V.UNKNOWN_CODE).alias("power"),
        clean_code("associated_airport").alias("associated_airport"),
    )
