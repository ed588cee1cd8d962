"""Schema definitions for the five raw sources and the seven star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass

POSITION = "src_pos"
"""A record's unique position in its source, used as the ordering for all first/last selection."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, file name within a data folder, and ordered column types."""

    name: str
    file_name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def text_columns(self) -> list[str]:
        return [column for column, dtype in self.types.items() if dtype == "string"]

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return to_ddl(self.types)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in column_types.items())


def _define_table(name: str, file_name: str, column_specs: str) -> Table:
    """Define a table from whitespace-separated ``column[:type]`` specs, defaulting to string."""
    parsed_specs = (spec.partition(":") for spec in column_specs.split())
    return Table(
        name,
        file_name,
        {column: dtype or "string" for column, _, dtype in parsed_specs},
    )


RAW_FLIGHTS = _define_table(
    "flights",
    "raw_flights",
    """src_pos:bigint passenger_id first_name last_name gender age nationality airport_name
    airport_country_code country_name airport_continent continents departure_date
    arrival_airport pilot_name flight_status received_at:timestamp_ntz""",
)
RAW_AIRPORTS = _define_table(
    "airports",
    "raw_airports",
    """src_pos:bigint ident type name continent iso_country iso_region municipality
    scheduled_service iata_code""",
)
RAW_COUNTRIES = _define_table(
    "countries", "raw_countries", "src_pos:bigint code name continent"
)
RAW_REGIONS = _define_table(
    "regions", "raw_regions", "src_pos:bigint code name iso_country continent"
)
RAW_NAVAIDS = _define_table(
    "navaids",
    "raw_navaids",
    "src_pos:bigint id filename ident name type iso_country usage_type power associated_airport",
)
RAW_TABLES = (RAW_FLIGHTS, RAW_AIRPORTS, RAW_COUNTRIES, RAW_REGIONS, RAW_NAVAIDS)

DATE = _define_table(
    "dim_date",
    "dw_date",
    "date_key:bigint full_date:date day_of_month:int month:int month_name quarter year:int",
)
COUNTRY = _define_table(
    "dim_country",
    "dw_country",
    "country_key:bigint country_code country_name continent_name",
)
REGION = _define_table(
    "dim_region",
    "dw_region",
    "region_key:bigint region_code region_name country_code continent_name",
)
AIRPORT = _define_table(
    "dim_airport",
    "dw_airport",
    """airport_key:bigint airport_ident airport_name departure_airport_code airport_type
    municipality scheduled_service region_code country_code has_navaid navaid_count:int
    navaid_count_bucket navaid_type_group dominant_usage_type max_power""",
)
PASSENGER = _define_table(
    "dim_passenger",
    "dw_passenger",
    "passenger_key:bigint passenger_id first_name last_name gender age:int age_group nationality",
)
STATUS = _define_table(
    "dim_flight_status", "dw_flight_status", "flight_status_key:bigint flight_status"
)
FACT = _define_table(
    "fact_passenger_flight",
    "dw_fact",
    """fact_id:bigint date_key:bigint airport_key:bigint region_key:bigint country_key:bigint
    passenger_key:bigint flight_status_key:bigint flight_record_count:int delayed_flag:int
    cancelled_flag:int ontime_flag:int""",
)
DIMENSIONS = (DATE, COUNTRY, REGION, AIRPORT, PASSENGER, STATUS)
STAR_TABLES = (*DIMENSIONS, FACT)
