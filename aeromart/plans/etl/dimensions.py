"""Dimension tables built from the first record per business key, with surrogate keys in source order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from aeromart import schemas
from aeromart import vocabulary as V
from aeromart.functions.dates import calendar_parts
from aeromart.functions.labels import passenger_business_key
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.joins import anti_join_keys
from aeromart.operators.keyed import first_per_key
from aeromart.operators.numbering import number_rows
from aeromart.schemas import POSITION, Table
from aeromart.sources.literals import create_literal_df

UNKNOWN_KEY = 0


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, after which new keys are assigned, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


@dataclass(frozen=True, eq=False)
class Dimension:
    """Defines how a dimension table is built from integrated flight records.

    Attributes:
        table: The dimension's table schema.
        business_key: The source column that identifies a member. Null and ``UNKNOWN`` map to the
            unknown member.
        unknown_member: The non-null attributes of the member with key 0.
        stored_business_key: Reconstructs the business key from an existing dimension row when the
            table does not store it as a column.
        derived: Attributes computed from the business key rather than copied from the source.
    """

    table: Table
    business_key: str
    unknown_member: Mapping[str, object]
    stored_business_key: Callable[[], Column] | None = None
    derived: Callable[[], dict[str, Column]] = dict

    def build(self, records_df: DataFrame) -> DataFrame:
        """Build the full dimension for an initial load."""
        return self.with_unknown_member(self.new_members(records_df))

    def new_members(
        self,
        records_df: DataFrame,
        existing_df: DataFrame | None = None,
        max_key: int = UNKNOWN_KEY,
    ) -> DataFrame:
        """Build members for business keys not in ``existing_df``, assigning keys after ``max_key``.

        The result is materialized. It contains the business key, the surrogate key, and any
        dimension attributes present in the source records.
        """
        derived_columns = self.derived()
        required_columns = {self.business_key, POSITION, *self.table.columns[1:]} - set(
            derived_columns
        )
        projected_df = records_df.selectExpr(
            *[name for name in records_df.columns if name in required_columns]
        )
        known_df = block_filter_pushdown(projected_df, self.business_key).where(
            _is_known(col(self.business_key))
        )
        members_df = first_per_key(known_df, self.business_key)
        if existing_df is not None:
            members_df = anti_join_keys(members_df, existing_df, self.business_key)
        numbered_df = number_rows(members_df, [POSITION], self.table.key, after=max_key)
        return (
            numbered_df.withColumns(derived_columns) if derived_columns else numbered_df
        )

    def described_by(self, records_df: DataFrame) -> DataFrame:
        """Project records to the table schema. Expects one record per member, with its surrogate key."""
        derived_columns = self.derived()
        return records_df.select(
            [derived_columns.get(c, col(c)).alias(c) for c in self.table.columns]
        )

    def standing_keys(self, existing_df: DataFrame) -> DataFrame:
        """Map each business key in an existing dimension to its minimum surrogate key."""
        business_key_fn = self.stored_business_key
        business_key = business_key_fn() if business_key_fn else col(self.business_key)
        return (
            existing_df.where(_is_known(business_key))
            .groupBy(business_key.alias(self.business_key))
            .agg(F.min(self.table.key).alias(self.table.key))
        )

    def with_unknown_member(
        self, members_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Project to the table schema and add the unknown member unless ``existing_df`` has it."""
        key = self.table.key
        unknown_row = {key: UNKNOWN_KEY, **self.unknown_member}
        unknown_df = create_literal_df(
            members_df.sparkSession, [unknown_row], self.table.ddl
        )
        if existing_df is not None:
            unknown_df = unknown_df.join(
                existing_df.where(col(key) == UNKNOWN_KEY), key, "left_anti"
            )
        return unknown_df.unionByName(members_df.selectExpr(*self.table.columns))

    def placeholders(self, keys_df: DataFrame) -> DataFrame:
        """Build placeholder members for the given surrogate keys, using unknown member defaults."""
        table, defaults = self.table, self.unknown_member
        attributes = [
            lit(defaults.get(c)).cast(table.types[c]).alias(c)
            for c in table.columns[1:]
        ]
        return keys_df.select(table.key, *attributes)


def _is_known(business_key: Column) -> Column:
    return business_key.cast("string") != V.UNKNOWN_CODE


def _stored_airport_key() -> Column:
    ident = nullif(col("airport_ident"), lit(V.UNKNOWN_CODE))
    return coalesce(ident, "departure_airport_code", "airport_name")


DATES = Dimension(
    schemas.DATE,
    business_key="full_date",
    unknown_member={"day_of_month": 0, "month": 0, "month_name": V.UNKNOWN, "year": 0},
    derived=lambda: calendar_parts("full_date"),
)
COUNTRIES = Dimension(
    schemas.COUNTRY,
    business_key="country_code",
    unknown_member={
        "country_code": V.UNKNOWN_CODE,
        "country_name": V.UNKNOWN_COUNTRY,
        "continent_name": V.UNKNOWN,
    },
)
REGIONS = Dimension(
    schemas.REGION,
    business_key="region_code",
    unknown_member={
        "region_code": V.UNKNOWN_CODE,
        "region_name": V.UNKNOWN_REGION,
        "country_code": V.UNKNOWN_CODE,
        "continent_name": V.UNKNOWN,
    },
)
AIRPORTS = Dimension(
    schemas.AIRPORT,
    business_key="airport_lookup_key",
    unknown_member={
        "airport_ident": V.UNKNOWN_CODE,
        "airport_name": V.UNKNOWN_AIRPORT,
        "airport_type": V.UNKNOWN,
        "municipality": V.UNKNOWN,
        "scheduled_service": V.UNKNOWN_FLAG,
        "region_code": V.UNKNOWN_CODE,
        "country_code": V.UNKNOWN_CODE,
        **V.EMPTY_NAVAID_PROFILE,
    },
    stored_business_key=_stored_airport_key,
)
PASSENGERS = Dimension(
    schemas.PASSENGER,
    business_key="passenger_lookup_key",
    unknown_member={
        "gender": V.UNKNOWN,
        "age_group": V.UNKNOWN,
        "nationality": V.UNKNOWN,
    },
    stored_business_key=passenger_business_key,
)
STATUSES = Dimension(
    schemas.STATUS,
    business_key="flight_status",
    unknown_member={"flight_status": V.UNKNOWN},
)

# Small dimensions come first, so their business keys are replaced with integer surrogate keys
# before the facts are shuffled to join the two large dimensions.
ALL_DIMENSIONS = (DATES, COUNTRIES, REGIONS, STATUSES, AIRPORTS, PASSENGERS)
