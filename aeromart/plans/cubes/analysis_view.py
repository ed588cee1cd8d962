"""A denormalized view of the star schema for ad-hoc SQL."""

from collections.abc import Callable

from pyspark.sql.functions import xxhash64

from aeromart.operators.joins import salt_count_sql
from aeromart.plans.star import JOIN_ORDER, MEASURES, Star, owner
from aeromart.schemas import FACT, PASSENGER, Table

VIEW_NAME = "analysis_base"
VIEW_COLUMNS = (
    "fact_id",
    *("date_key", "full_date", "year", "quarter", "month", "month_name"),
    *("country_key", "country_code", "country_name", "continent_name"),
    *("region_key", "region_code", "region_name"),
    *("airport_key", "airport_ident", "airport_name", "departure_airport_code"),
    *("navaid_count_bucket", "navaid_type_group", "has_navaid"),
    *("passenger_key", "age_group", "gender", "nationality"),
    *("flight_status_key", "flight_status"),
    *MEASURES.values(),
)


def build_view_sql(qualify_table: Callable[[str], str], star: Star) -> str:
    """Build the view's Spark SQL. ``qualify_table`` maps a table name to its catalog identifier.

    The view salts the current hot keys, so it avoids skew regardless of the reader's Spark config.
    If other keys become hot later, it is slower but still correct.
    """

    def build_join_clause(dimension: Table) -> str:
        dim_relation = qualify_table(dimension.name)
        foreign_key = f"{FACT.name}.{dimension.key}"
        condition = f"{foreign_key} = {dimension.name}.{dimension.key}"
        if hot_keys := star.hot_keys.get(dimension.key):
            dim_salts = (
                f"explode(sequence(0, {salt_count_sql(dimension.key, hot_keys)} - 1))"
            )
            dim_relation = f"(SELECT *, {dim_salts} AS salt FROM {dim_relation})"
            fact_salt = (
                f"pmod(xxhash64({FACT.key}), {salt_count_sql(foreign_key, hot_keys)})"
            )
            condition += f" AND {fact_salt} = {dimension.name}.salt"
        return f"JOIN {dim_relation} AS {dimension.name} ON {condition}"

    def get_source_table(column: str) -> Table:
        return FACT if owner(column) is PASSENGER else owner(column)

    columns = ", ".join(
        f"{get_source_table(column).name}.{column}" for column in VIEW_COLUMNS
    )
    joins = " ".join(
        build_join_clause(dimension)
        for dimension in JOIN_ORDER
        if dimension is not PASSENGER
    )
    return f"SELECT {columns} FROM ({_passenger_join_sql(qualify_table, star)}) AS {FACT.name} {joins}"


def _passenger_join_sql(qualify_table: Callable[[str], str], star: Star) -> str:
    """Build the SQL that joins facts to passengers, without a shuffle if they are co-bucketed.

    Salting would prevent a bucketed join. Instead, the hot passengers (fewer than the number of shuffle
    partitions) are broadcast in a separate union branch, and the other branch skips their files.
    """
    key = PASSENGER.key
    fact_table = qualify_table(FACT.name)
    passenger_table = qualify_table(PASSENGER.name)
    join_sql = f"* FROM {fact_table} JOIN {passenger_table} AS passengers USING ({key})"
    if not (hot_keys := _find_hot_passenger_keys(star)):
        return f"SELECT {join_sql}"
    non_hot_filter = " AND ".join(f"{key} != {value}" for value in hot_keys)
    return (
        f"SELECT {join_sql} WHERE {non_hot_filter} UNION ALL "
        f"SELECT /*+ BROADCAST(passengers) */ {join_sql} WHERE {key} IN ({', '.join(map(str, hot_keys))})"
    )


def _find_hot_passenger_keys(star: Star) -> list[int]:
    if not (hashes := list(star.hot_keys.get(PASSENGER.key, ()))):
        return []
    hot_keys_df = (
        star.fact.select(PASSENGER.key)
        .dropna()
        .where(xxhash64(PASSENGER.key).isin(hashes))
    )
    return sorted(key for (key,) in hot_keys_df.distinct().collect())
