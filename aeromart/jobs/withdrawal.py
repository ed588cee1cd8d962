"""Remove a faulty batch of flight records from an existing warehouse."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from aeromart.concurrency import map_concurrently
from aeromart.errors import ConfigurationError
from aeromart.jobs.cubes import refresh_cubes, read_cubes
from aeromart.jobs.incremental import (
    ADDED_MEMBERS,
    BATCH,
    DELIVERED_RECORDS,
    DELIVERY_ID,
    MEMBER_KEY_COLUMNS,
    read_stored_star,
)
from aeromart.operators.differences import count_changes
from aeromart.operators.key_sets import join_with_bitmap_filter
from aeromart.plans.cubes.definitions import CUBES
from aeromart.plans.etl.dimensions import ALL_DIMENSIONS, Dimension
from aeromart.plans.quality.star_audits import check_foreign_keys
from aeromart.schemas import DIMENSIONS, FACT, POSITION, STAR_TABLES
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import materialize, scratch_scope
from aeromart.sources.store import Transaction, Snapshot, TableStore

_RECORD_KEY_COLUMNS = [DELIVERY_ID, POSITION]


@dataclass(frozen=True)
class Batch:
    """The records of one delivery that were received in one month, such as ``2025-01``.

    A corrected batch arrives with a new delivery id, so rerunning a withdrawal cannot remove it.
    """

    delivery_id: str
    month: str

    def holds(self) -> Column:
        return (col(DELIVERY_ID) == self.delivery_id) & (col(BATCH) == self.month)


def list_batches(snapshot: Snapshot) -> DataFrame:
    """Return ``delivery_id``, ``batch`` and the ``records`` count of each withdrawable batch."""
    records = snapshot.read(DELIVERED_RECORDS)
    return records.groupBy(DELIVERY_ID, BATCH).agg(count("*").alias("records"))


def withdraw_batch(store: TableStore, batch: Batch) -> int:
    """Delete a batch's facts and the dimension members this orphans. Return the fact count.

    A member added by a delivery is deleted once no appended fact references it. If only its first
    record is withdrawn, it keeps its key and takes its attributes from the earliest remaining one.
    Other facts, members from the initial load and unknown members never change. The withdrawal
    runs in a single transaction and is a no-op if the batch was already withdrawn.

    Raises:
        ConfigurationError: If the store has no records for the delivery.
        DataQualityError: If a remaining appended fact would lack a member. Nothing is committed.
    """
    spark = store.spark
    with scratch_scope(spark), store.change() as transaction:
        if not transaction.folders(DELIVERED_RECORDS, batch.delivery_id):
            raise ConfigurationError(
                f"The store has no records of delivery {batch.delivery_id}."
            )
        withdrawn_count = (
            transaction.read(FACT.name, batch.delivery_id).where(batch.holds()).count()
        )
        if withdrawn_count:
            affected = materialize(_find_affected_members(transaction, batch))
            map_concurrently(
                spark,
                lambda dimension: _update_affected_members(
                    transaction, dimension, affected
                ),
                ALL_DIMENSIONS,
            )

            batch_key = {DELIVERY_ID: batch.delivery_id, BATCH: batch.month}
            batch_key_df = broadcast(
                create_literal_df(
                    spark, [batch_key], f"{DELIVERY_ID} string, {BATCH} string"
                )
            )
            orphaned_keys = affected.where(col(FACT.key).isNull()).select(
                *MEMBER_KEY_COLUMNS
            )
            delete_keys = {
                FACT.name: batch_key_df,
                DELIVERED_RECORDS: batch_key_df,
                ADDED_MEMBERS: orphaned_keys,
            }
            map_concurrently(
                spark,
                lambda table: transaction.delete(table, delete_keys[table]),
                delete_keys,
            )
            check_foreign_keys(
                read_stored_star(transaction).with_facts(
                    _read_appended_facts(transaction)
                )
            )
    return withdrawn_count


def withdraw_and_refresh(
    store: TableStore, batch: Batch, cube_schema: CatalogSchema
) -> DataFrame:
    """Withdraw a batch and rebuild the four cubes from the updated star schema.

    The job is safe to rerun after an interruption. Returns the number of rows this run removed,
    added and changed in each of the seven tables and four cubes, computed from the stored data.
    """
    old_star = read_stored_star(store.snapshot())
    old_cubes = read_cubes(cube_schema)
    withdraw_batch(store, batch)
    star = read_stored_star(store.snapshot())
    # Rebuild rather than subtract sums: an updated member also regroups the remaining facts.
    with scratch_scope(store.spark):
        cubes = refresh_cubes(cube_schema, star)

    comparisons = {
        t.name: (old_star.table(t), star.table(t), [t.key]) for t in STAR_TABLES
    }
    comparisons |= {
        cube.name: (old_cubes[cube], cubes[cube], cube.key) for cube in CUBES
    }

    def count_table_changes(name: str) -> DataFrame:
        return count_changes(*comparisons[name]).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union, map_concurrently(store.spark, count_table_changes, comparisons)
    )


def _read_appended_facts(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(FACT.name).where(col(DELIVERY_ID).isNotNull())


def _find_affected_members(snapshot: Snapshot, batch: Batch) -> DataFrame:
    """Find added members whose first fact is in the batch, with any replacement fact and record.

    Fact ids follow record order. References are aggregated before any join, and a fact can be the
    replacement for at most six members, so hot member keys cannot skew the joins.
    """
    facts = _read_appended_facts(snapshot)
    fact_id = col(FACT.key)
    foreign_keys = [col(table.key).alias(table.name) for table in DIMENSIONS]
    references = facts.unpivot(
        [FACT.key, batch.holds().alias("goes")], foreign_keys, *MEMBER_KEY_COLUMNS
    )
    first_facts = references.groupBy(*MEMBER_KEY_COLUMNS).agg(
        F.min(fact_id).alias("first_fact"),
        F.min(when(~col("goes"), fact_id)).alias(FACT.key),
    )
    affected = first_facts.where(~fact_id.eqNullSafe(col("first_fact"))).drop(
        "first_fact"
    )
    affected = materialize(
        affected.join(snapshot.read(ADDED_MEMBERS), MEMBER_KEY_COLUMNS)
    )
    replacements = materialize(
        join_with_bitmap_filter(
            affected, facts.select(FACT.key, *_RECORD_KEY_COLUMNS), [FACT.key]
        )
    )
    with_records = join_with_bitmap_filter(
        replacements, snapshot.read(DELIVERED_RECORDS), _RECORD_KEY_COLUMNS
    )
    return with_records.unionByName(
        affected.where(fact_id.isNull()), allowMissingColumns=True
    )


def _update_affected_members(
    transaction: Transaction, dimension: Dimension, affected: DataFrame
) -> None:
    table = dimension.table
    members = affected.where(col("dimension") == table.name).withColumn(
        table.key, col("member_key")
    )
    if transaction.delete(table.name, members.select(table.key)):
        transaction.append(
            table.name, dimension.described_by(members.where(col(FACT.key).isNotNull()))
        )
