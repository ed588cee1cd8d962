"""Manage placeholders for late-arriving dimension members.

Analyses only count facts that join to all six dimensions, so a missing member drops its facts from
every cube. A placeholder has the missing key and the unknown member's attributes, and is used until
the real member arrives. Each job here runs as a single atomic store transaction.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from aeromart.concurrency import map_concurrently
from aeromart.errors import DataQualityError
from aeromart.jobs.incremental import (
    MEMBER_KEY_COLUMNS,
    select_member_keys,
    read_stored_star,
)
from aeromart.operators.joins import join_lookup
from aeromart.plans.etl.dimensions import ALL_DIMENSIONS, Dimension
from aeromart.schemas import DIMENSIONS, FACT, Table
from aeromart.sources.scratch import materialize, scratch_scope
from aeromart.sources.store import Snapshot, TableStore

PLACEHOLDERS = "placeholder_members"
"""Table that tracks placeholders: ``dimension``, ``member_key`` and their ``facts`` count."""

RECOVERED_COLUMNS = (
    *("full_date", "country_name", "region_name"),
    *("airport_key", "airport_name", "navaid_count_bucket"),
    *("passenger_key", "age_group", "gender", "flight_status"),
)


def add_placeholders(store: TableStore) -> DataFrame:
    """Insert a placeholder for each orphaned foreign key in the facts and return all placeholders.

    Facts and existing members are never modified, and the repair is idempotent.

    Raises:
        DataQualityError: If the analysis view would still not contain every fact exactly once,
            which indicates a duplicate dimension key. Nothing is committed.
    """
    with scratch_scope(store.spark), store.change() as txn:
        missing_df = materialize(_find_missing_members(txn))

        def append_placeholders(dimension: Dimension) -> None:
            keys_df = _select_dimension_keys(
                missing_df.where("is_new"), dimension.table
            )
            if not keys_df.isEmpty():
                txn.append(dimension.table.name, dimension.placeholders(keys_df))

        map_concurrently(store.spark, append_placeholders, ALL_DIMENSIONS)
        txn.replace(PLACEHOLDERS, missing_df.drop("is_new"))

        repaired_star = read_stored_star(txn)
        fact_count = repaired_star.fact.count()
        joined_count = repaired_star.flatten(RECOVERED_COLUMNS).count()
        if joined_count != fact_count:
            raise DataQualityError(
                f"The analysis view would have {joined_count} of {fact_count} facts."
            )
    return store.read(PLACEHOLDERS)


def replace_placeholders(
    store: TableStore, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Replace placeholders with late-arriving members and return the members that matched one.

    Raises:
        DataQualityError: If conflicting members match the same placeholder. Nothing is committed.
    """
    with store.change() as txn:
        placeholders_df = txn.read(PLACEHOLDERS)
        typed_df = incoming_df.select(
            [col(name).cast(dtype) for name, dtype in table.types.items()]
        )
        matched_df = materialize(
            typed_df.distinct().join(
                _select_dimension_keys(placeholders_df, table), table.key
            )
        )
        if (
            duplicate_keys := matched_df.groupBy(table.key)
            .count()
            .where("count > 1")
            .take(1)
        ):
            raise DataQualityError(
                f"Different members of {table.name} have key {duplicate_keys[0][0]}."
            )
        if not matched_df.isEmpty():
            unchanged_df = txn.read(table.name).join(matched_df, table.key, "left_anti")
            txn.replace(table.name, unchanged_df.unionByName(matched_df))
            unresolved_df = placeholders_df.join(
                select_member_keys(matched_df, table), MEMBER_KEY_COLUMNS, "left_anti"
            )
            txn.replace(PLACEHOLDERS, unresolved_df)
    return matched_df


def get_recovered_facts(snapshot: Snapshot) -> DataFrame:
    """Return the analysis view of facts that reference placeholders, with ``placeholder_count``."""
    star = read_stored_star(snapshot)
    placeholders_df = snapshot.read(PLACEHOLDERS)
    facts_df, placeholder_count = star.fact, lit(0)
    for table in DIMENSIONS:
        flags_df = _select_dimension_keys(placeholders_df, table).withColumn(
            table.name, lit(1)
        )
        facts_df = join_lookup(
            facts_df,
            flags_df,
            table.key,
            spread_by=FACT.key,
            hot_keys=star.probe(table),
        )
        placeholder_count += coalesce(table.name, lit(0))
    counted_df = facts_df.select(
        *FACT.columns, placeholder_count.alias("placeholder_count")
    )
    recovered_df = materialize(counted_df.where("placeholder_count > 0"))
    flattened_df = star.with_facts(recovered_df).flatten([FACT.key, *RECOVERED_COLUMNS])
    return recovered_df.select(FACT.key, "placeholder_count").join(
        flattened_df, FACT.key
    )


def _find_missing_members(snapshot: Snapshot) -> DataFrame:
    """Return foreign keys with no real member. ``is_new`` flags those that also lack a placeholder."""
    star = read_stored_star(snapshot)
    foreign_keys = [col(table.key).alias(table.name) for table in DIMENSIONS]
    fact_counts_df = (
        star.fact.unpivot([], foreign_keys, *MEMBER_KEY_COLUMNS)
        .groupBy(MEMBER_KEY_COLUMNS)
        .agg(count("*").alias("facts"))
    )
    members_df = reduce(
        DataFrame.union, [select_member_keys(star.table(t), t) for t in DIMENSIONS]
    )
    placeholders_df = (
        snapshot.read(PLACEHOLDERS)
        if snapshot.has_table(PLACEHOLDERS)
        else members_df.limit(0)
    )
    return (
        fact_counts_df.join(
            members_df.withColumn("is_member", lit(True)), MEMBER_KEY_COLUMNS, "left"
        )
        .join(
            placeholders_df.select(*MEMBER_KEY_COLUMNS, lit(True).alias("is_listed")),
            MEMBER_KEY_COLUMNS,
            "left",
        )
        .where("is_member IS NULL OR is_listed")
        .select(*MEMBER_KEY_COLUMNS, "facts", col("is_member").isNull().alias("is_new"))
    )


def _select_dimension_keys(members_df: DataFrame, table: Table) -> DataFrame:
    filtered_df = members_df.where(col("dimension") == table.name)
    return filtered_df.select(col("member_key").alias(table.key))
