"""Star schema access layer that joins facts to only the dimension attributes a plan needs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr, isnull, lit, when

from aeromart.operators.bitmaps import find_missing_keys, build_key_bitmaps
from aeromart.operators.buckets import HOT_FLAG, join_buckets
from aeromart.operators.joins import HotKeys, join_lookup, sample_hot_keys
from aeromart.operators.key_sets import KeySet, key_set
from aeromart.operators.rollups import level_columns, roll_up
from aeromart.operators.sizing import fits_broadcast
from aeromart.operators.stored_joins import join_lookup_bucketed
from aeromart.schemas import (
    AIRPORT,
    COUNTRY,
    DATE,
    DIMENSIONS,
    FACT,
    PASSENGER,
    REGION,
    STATUS,
    Table,
)
from aeromart.sources.scratch import checkpoint, materialize
from aeromart.sources.tables import read_table

MEASURES = {
    "total_records": "flight_record_count",
    "delayed_count": "delayed_flag",
    "cancelled_count": "cancelled_flag",
    "ontime_count": "ontime_flag",
}
"""Maps each additive measure used in cubes and reports to the fact column it sums."""

MAX_MISSING_AIRPORTS = 2_000_000
"""Maximum number of missing airport keys to broadcast, at eight bytes each."""

# Join the two dimensions that grow with the data first: they may need a shuffle, which is cheaper
# while the rows are still narrow.
JOIN_ORDER = (PASSENGER, AIRPORT, DATE, COUNTRY, REGION, STATUS)

# Dimensions and columns with few distinct values per airport.
_LOW_CARDINALITY_DIMENSIONS = (AIRPORT, COUNTRY, REGION, STATUS)
_LOW_CARDINALITY_COLUMNS = {
    "year",
    "quarter",
    *(name for t in _LOW_CARDINALITY_DIMENSIONS for name in t.columns),
}


def fact_measures() -> list[Column]:
    """Return aggregate expressions that compute the measures from fact rows."""
    return [expr(f"sum({column}) AS {measure}") for measure, column in MEASURES.items()]


def summed_measures() -> list[Column]:
    """Return aggregate expressions that combine partial sums of the measures."""
    return [expr(f"sum({measure}) AS {measure}") for measure in MEASURES]


def disruption_count() -> Column:
    """Return the number of delayed or cancelled flights in an aggregated row."""
    return col("delayed_count") + col("cancelled_count")


def owner(column: str) -> Table:
    """Resolve a column to its source table, e.g. ``continent_name`` to the country dimension."""
    for table in (FACT, *DIMENSIONS):
        if column in table.types:
            return table
    raise ValueError(f"The star schema has no column {column!r}.")


class Star:
    """The fact table and its six dimensions, each loaded lazily on first use."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Star:
        """Load ``dw_fact.parquet`` and the dimension tables from a folder."""
        return cls(partial(read_table, spark, folder))

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    @cached_property
    def hot_keys(self) -> dict[str, HotKeys]:
        """The hot join keys for each dimension too large to broadcast, from one sample of the facts."""
        join_keys = [
            table.key for table in DIMENSIONS if not fits_broadcast(self.table(table))
        ]
        return sample_hot_keys(self.fact, join_keys, FACT.key) if join_keys else {}

    @cached_property
    def missing_airports(self) -> DataFrame | None:
        """Airport keys in the facts but not in the dimension, or None if not worth broadcasting.

        Most plans join the airport dimension only to filter out orphan facts. Finding the few
        missing keys takes a single-column scan and avoids a fact shuffle in each of those plans.
        """
        if fits_broadcast(self._members(AIRPORT, ())):
            return None
        dimension_keys, fact_keys = (
            df.selectExpr(f"'{AIRPORT.name}' AS table_name", f"{AIRPORT.key} AS key")
            for df in (self.table(AIRPORT), self.fact)
        )
        missing_keys = checkpoint(
            find_missing_keys(build_key_bitmaps(dimension_keys, fact_keys)).selectExpr(
                f"key AS {AIRPORT.key}"
            )
        )
        return (
            broadcast(missing_keys)
            if missing_keys.count() <= MAX_MISSING_AIRPORTS
            else None
        )

    @cached_property
    def passenger_keys(self) -> KeySet | None:
        """A bitmap of passenger keys, or None if it would not avoid a fact shuffle.

        Unlike airport keys, passenger keys are nearly unique in the fact table, so finding the
        missing ones would itself require a comparable shuffle.
        """
        keys = self._members(PASSENGER, ())
        return None if fits_broadcast(keys) else key_set(keys, PASSENGER.key)

    def probe(self, dimension: Table) -> Callable[[], HotKeys]:
        """Return a callback that lazily looks up the hot keys for a fact-to-dimension join."""
        return lambda: self.hot_keys.get(dimension.key, {})

    def with_table(self, target_table: Table, rows: DataFrame) -> Star:
        return Star(lambda table: rows if table is target_table else self.table(table))

    def with_facts(self, facts: DataFrame) -> Star:
        """Return a star schema with the same dimensions and new facts, e.g. a streaming micro-batch."""
        return self.with_table(FACT, facts)

    def flatten(
        self,
        columns: Sequence[str],
        require: Collection[Table] = DIMENSIONS,
        *,
        in_buckets: bool = False,
    ) -> DataFrame:
        """Denormalize to one row per fact with the given fact and dimension columns.

        A fact is dropped if it has no match in a dimension that is required or supplies one of the
        columns. With ``in_buckets``, facts are written to buckets for joins with large dimensions
        instead of being shuffled, which is worthwhile when most fact columns are needed.
        """
        facts = self.fact
        for dimension in JOIN_ORDER:
            if dimension in map(owner, columns):
                attributes = _columns_from_dimension(dimension, columns)
                facts = self._join(
                    facts, dimension, attributes, "inner", in_buckets=in_buckets
                )
            elif dimension in require:
                facts = self._having_member(facts, dimension)
        return facts.selectExpr(*columns)

    def for_reuse(self, flattened: DataFrame) -> DataFrame:
        """Materialize flattened facts if recomputing them would repeat a shuffle."""
        if all(
            fits_broadcast(self.table(dimension)) for dimension in (PASSENGER, AIRPORT)
        ):
            return flattened
        return materialize(flattened)

    def totals(self, grain: Sequence[str]) -> DataFrame:
        """Return partial sums of the measures with the ``grain`` columns, excluding orphan facts."""
        return self.partial_sums(grain, fact_measures())

    def partial_sums(
        self,
        grain: Sequence[str],
        sums: Sequence[Column],
        require: Collection[Table] = DIMENSIONS,
    ) -> DataFrame:
        """Compute additive aggregates by ``grain`` over the facts that ``flatten`` would return.

        Rows may not be unique on ``grain``, so callers must re-aggregate. This makes it possible
        to pre-aggregate by airport key before joining the airport dimension.
        """
        deferred_dims = self._joined_afterwards(grain, require)
        keys = _grouping_columns(grain, deferred_dims)
        facts = self.flatten(
            [*dict.fromkeys([*keys, *MEASURES.values()])],
            set(require) - {*deferred_dims},
        )
        return self._named(facts.groupBy(*keys).agg(*sums), grain, deferred_dims)

    def shared_totals(self, grains: Sequence[Sequence[str]]) -> list[DataFrame]:
        """Return ``totals`` at several grains, materialized in a single pass over the facts."""
        deferred_dims = [self._joined_afterwards(grain, DIMENSIONS) for grain in grains]
        grouping_sets = list(
            dict.fromkeys(map(_grouping_columns, grains, deferred_dims))
        )
        levels = dict(enumerate(grouping_sets))
        required_dims = [
            d for d in DIMENSIONS if any(d not in tables for tables in deferred_dims)
        ]
        columns = [*level_columns(levels), *MEASURES.values()]
        facts = self.flatten(columns, required_dims, in_buckets=True)
        sums = materialize(roll_up(facts, levels, "key_set", fact_measures()))

        def get_grain_totals(
            grain: Sequence[str], tables: Sequence[Table]
        ) -> DataFrame:
            keys = _grouping_columns(grain, tables)
            grain_sums = sums.where(col("key_set") == grouping_sets.index(keys))
            return self._named(grain_sums.selectExpr(*keys, *MEASURES), grain, tables)

        return list(map(get_grain_totals, grains, deferred_dims))

    def checked_facts(self) -> DataFrame:
        """Return all facts, with ``failed_keys`` listing the foreign key columns that have no match."""
        facts, failures = self.fact, []
        for dimension in JOIN_ORDER:
            key = dimension.key
            flag_column = f"_listed_{dimension.key}"
            if dimension is AIRPORT and self.missing_airports is not None:
                facts = facts.join(
                    self.missing_airports.withColumn(flag_column, lit(True)),
                    key,
                    "left",
                )
                failures.append(when(col(flag_column) | isnull(key), key))
            elif dimension is PASSENGER and self.passenger_keys is not None:
                facts = self.passenger_keys.mark(facts, key, flag_column)
                failures.append(when(~col(flag_column), key))
            else:
                facts = self._join(facts, dimension, [f"true AS {flag_column}"], "left")
                failures.append(when(isnull(flag_column), key))
        return facts.select(
            *FACT.columns, concat_ws(",", *failures).alias("failed_keys")
        )

    def orphan_facts(self) -> DataFrame:
        """Return the facts that fail at least one foreign key check."""
        return self.checked_facts().where("failed_keys != ''")

    def split_facts(self) -> tuple[DataFrame, DataFrame]:
        """Split facts into valid and orphan rows using one materialized foreign key check."""
        checked = materialize(self.checked_facts())
        valid_facts = checked.where("failed_keys = ''").drop("failed_keys")
        return valid_facts, checked.where("failed_keys != ''")

    def _having_member(self, facts: DataFrame, dimension: Table) -> DataFrame:
        if dimension is AIRPORT and self.missing_airports is not None:
            facts_with_key = facts.where(col(AIRPORT.key).isNotNull())
            return facts_with_key.join(self.missing_airports, AIRPORT.key, "left_anti")
        if dimension is PASSENGER and self.passenger_keys is not None:
            return self.passenger_keys.keep(facts, PASSENGER.key)
        return self._join(facts, dimension, (), "left_semi")

    def _join(
        self,
        rows: DataFrame,
        dimension: Table,
        attributes: Sequence[str],
        how: str,
        spread_by: str = FACT.key,
        in_buckets: bool = False,
    ) -> DataFrame:
        join_key = dimension.key
        get_hot_keys = self.probe(dimension)
        lookup_df = self.table(dimension).selectExpr(join_key, *attributes)
        if in_buckets and dimension in (PASSENGER, AIRPORT):
            return join_lookup_bucketed(
                rows, lookup_df, join_key, how, spread_by=spread_by
            )
        return join_lookup(
            rows, lookup_df, join_key, how, spread_by=spread_by, hot_keys=get_hot_keys
        )

    def _joined_afterwards(
        self, grain: Sequence[str], require: Collection[Table]
    ) -> list[Table]:
        """Return the dimensions whose joins are deferred until after aggregating by their keys.

        At airport grain, all geography dimensions in the grain are deferred. Otherwise only the
        airport dimension is, provided that joining it first would shuffle the facts and the grain
        has low cardinality. Grouping by month or passenger segment yields nearly as many groups
        per airport as facts, so pre-aggregation costs more than it saves.
        """
        source_tables = set(map(owner, grain))
        if "airport_name" in grain:
            return [
                dimension
                for dimension in (AIRPORT, COUNTRY, REGION)
                if dimension in source_tables
            ]
        if AIRPORT not in {
            *require,
            *source_tables,
        } or not _LOW_CARDINALITY_COLUMNS.issuperset(grain):
            return []
        return [] if fits_broadcast(self._members(AIRPORT, grain)) else [AIRPORT]

    def _members(self, dimension: Table, columns: Sequence[str]) -> DataFrame:
        """Select a dimension's key and the requested columns that it supplies."""
        return self.table(dimension).selectExpr(
            dimension.key, *_columns_from_dimension(dimension, columns)
        )

    def _named(
        self, sums: DataFrame, grain: Sequence[str], tables: Sequence[Table]
    ) -> DataFrame:
        """Join the deferred dimensions to replace their keys with the ``grain`` attributes."""
        measure_columns = sums.columns[len(_grouping_columns(grain, tables)) :]
        for dimension in tables:
            if dimension is AIRPORT:
                # No skew handling needed: after aggregation, each airport has one row per group.
                how = "inner" if AIRPORT in map(owner, grain) else "left_semi"
                sums = sums.join(self._members(AIRPORT, grain), AIRPORT.key, how)
            else:
                attributes = _columns_from_dimension(dimension, grain)
                sums = self._join(
                    sums, dimension, attributes, "inner", spread_by=AIRPORT.key
                )
        return sums.selectExpr(*grain, *measure_columns)


class BucketedStarSchema(Star):
    """A persisted star schema that joins co-bucketed facts and passengers without a shuffle."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._stored = cache(load_table)
        super().__init__(lambda table: self._stored(table).drop(HOT_FLAG))

    def with_table(self, target_table: Table, rows: DataFrame) -> Star:
        return BucketedStarSchema(
            lambda t: rows.drop(HOT_FLAG) if t is target_table else self._stored(t)
        )

    def _join(
        self,
        rows: DataFrame,
        dimension: Table,
        attributes: Sequence[str],
        how: str,
        spread_by: str = FACT.key,
        in_buckets: bool = False,
    ) -> DataFrame:
        if dimension is PASSENGER and rows is self.fact:
            facts = self._stored(FACT)
            passengers = self._stored(PASSENGER)
            if HOT_FLAG in facts.columns and HOT_FLAG in passengers.columns:
                lookup_df = passengers.selectExpr(PASSENGER.key, HOT_FLAG, *attributes)
                return join_buckets(facts, lookup_df, PASSENGER.key, how)
        return super()._join(rows, dimension, attributes, how, spread_by, in_buckets)


def _columns_from_dimension(dimension: Table, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if owner(column) is dimension]


def _grouping_columns(grain: Sequence[str], by_key: Sequence[Table]) -> tuple[str, ...]:
    attributes = {column for column in grain if owner(column) not in by_key}
    return tuple(sorted(attributes | {table.key for table in by_key}))
