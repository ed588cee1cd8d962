"""Build fact rows and their dimension members for an initial or incremental warehouse load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aeromart.concurrency import run_concurrently
from aeromart.functions.text import fill_null
from aeromart.operators.joins import HotKeys, join_lookup, sample_hot_keys
from aeromart.operators.keyed import first_per_key, tally
from aeromart.operators.sizing import fits_broadcast
from aeromart.operators.stored_joins import number_stored_rows, store_bucketed
from aeromart.plans.etl import dimensions, integration, staging
from aeromart.plans.etl.dimensions import (
    ALL_DIMENSIONS,
    UNKNOWN_KEY,
    Dimension,
    get_max_key,
)
from aeromart.plans.etl.integration import AIRPORT_CODE, REPORTED_AIRPORT, Lookups
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT, FACT, PASSENGER, POSITION
from aeromart.sources.delivery import Delivery
from aeromart.sources.scratch import materialize

TRACEABLE_FACT_COLUMNS = (FACT.key, POSITION, *FACT.columns[1:])
"""The fact table's columns plus the source record position, for lineage."""

_KEY_COLUMNS = (POSITION, *[dimension.business_key for dimension in ALL_DIMENSIONS])
_REPORTED_COLUMNS = (
    *(AIRPORT_CODE, "airport_name", "airport_country_code"),
    *("country_name", "airport_continent_name"),
)
_LOCATION_DIMENSIONS = (dimensions.COUNTRIES, dimensions.REGIONS, dimensions.AIRPORTS)
_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class StarRows:
    """The new dimension members and fact rows (with source positions) from one delivery."""

    members: Mapping[Dimension, DataFrame]
    facts: DataFrame

    def as_new_star(self) -> Star:
        """Build a standalone star schema from these rows, adding the unknown members."""
        tables = {d.table: d.with_unknown_member(df) for d, df in self.members.items()}
        tables[FACT] = self.facts.drop(POSITION)
        return Star(tables.__getitem__)


@dataclass(frozen=True)
class KeyedLookups:
    """Lookups that may include airport surrogate keys. If so, ``airports`` holds the new members."""

    lookups: Lookups
    airports: DataFrame | None = None

    @property
    def key_columns(self) -> list[str]:
        """The surrogate key columns that the lookups add to joined records."""
        return [] if self.airports is None else [AIRPORT.key]

    def records(self, delivery: Delivery, *extra_columns: str) -> DataFrame:
        """Return a delivery's integrated records, to be materialized and passed to ``star_rows``."""
        joined = integration.match_delivery(delivery, self.lookups)
        return integration.select_integrated_columns(
            joined, *self.key_columns, *extra_columns
        )

    def for_reuse(self, joined: DataFrame) -> DataFrame:
        """Materialize joined records, unless recomputing them needs no cleaning or shuffle."""
        is_cheap = self.lookups.stored_flights and fits_broadcast(
            self.lookups.countries
        )
        return joined if is_cheap else materialize(joined)


def build_keyed_lookups(
    delivery: Delivery,
    standing: Star | None = None,
    *,
    keys_only: bool = False,
    without: Sequence[str] = (),
) -> KeyedLookups:
    """Build the lookups needed to derive fact rows from a delivery.

    If the airport directory is too large to broadcast, joining it shuffles all records by airport,
    and the surrogate key lookup would shuffle them again. In that case, airport keys are assigned
    up front from each airport's first record and added to the directory, so one join does both.

    Full records are too wide to shuffle, so they are bucketed by airport, dropping the columns
    listed in ``without``. With ``keys_only``, the lookups only need to resolve business keys.
    """
    lookups = Lookups.from_delivery(delivery, with_navaids=not keys_only)
    if fits_broadcast(lookups.directory):
        return KeyedLookups(lookups)

    if keys_only:
        flights = None
        raw_counts = tally(delivery.flights, *staging.REPORTED_AIRPORT_COLUMNS)
        reported = integration.with_stated_identity(
            staging.with_stated_airport(raw_counts)
        )
    else:
        flights = integration.store_by_airport(delivery.flights, without)
        reported = flights.first_rows(*_REPORTED_COLUMNS)
    reported = reported.select(REPORTED_AIRPORT, POSITION, *_REPORTED_COLUMNS)
    first_records = materialize(
        first_per_key(reported, REPORTED_AIRPORT).drop(REPORTED_AIRPORT)
    )
    joined = integration.with_stated_identity(lookups.match(first_records))
    get_attributes = (
        integration.airport_attributes if keys_only else integration.place_attributes
    )
    locations = materialize(joined.withColumns(get_attributes()))
    new_airports, key_map = _extend_dimension(dimensions.AIRPORTS, locations, standing)

    business_key = dimensions.AIRPORTS.business_key
    listing_columns = [
        column for column in lookups.directory.columns if column != AIRPORT_CODE
    ]
    entries = locations.select(REPORTED_AIRPORT, business_key, *listing_columns)
    directory = join_lookup(entries, key_map, business_key, spread_by=REPORTED_AIRPORT)
    return KeyedLookups(
        Lookups(directory.drop(business_key), lookups.countries, flights), new_airports
    )


def star_rows(
    records: DataFrame,
    keyed: KeyedLookups,
    standing: Star | None = None,
    carry: Sequence[str] = (),
) -> StarRows:
    """Derive new dimension members and facts from integrated records with ``keyed.key_columns``.

    The records should be materialized. Fact ids and new surrogate keys continue from those in the
    existing warehouse, ``standing``, without gaps and in source order. Existing business keys keep
    their surrogate keys. Columns listed in ``carry`` are passed through to the fact rows.
    """
    candidates = {
        dimension: _first_record_candidates(records, dimension)
        for dimension in ALL_DIMENSIONS
    }
    keys = records.select(
        *_KEY_COLUMNS, *keyed.key_columns, *carry, *PASSENGER.columns[1:]
    )
    return _assign_keys(keys, candidates, keyed, standing, carry)


def build_fact_table(delivery: Delivery) -> DataFrame:
    """Build only the fact table for an initial load, using just the records' business keys."""
    keyed = build_keyed_lookups(delivery, keys_only=True)
    keys = materialize(
        integration.business_keys(delivery, keyed.lookups, *keyed.key_columns)
    )
    candidates = {d: keys.select(POSITION, d.business_key) for d in ALL_DIMENSIONS}
    return _assign_keys(keys, candidates, keyed, standing=None).facts.drop(POSITION)


def _first_record_candidates(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the candidates for each dimension member's first record.

    Selecting first records requires a sort. Locations have few distinct attribute combinations, so
    it is much cheaper to hash-aggregate them first. Passengers repeat too rarely to benefit.
    """
    if dimension not in _LOCATION_DIMENSIONS:
        return records
    return tally(
        records, *dict.fromkeys([dimension.business_key, *dimension.table.columns[1:]])
    )


def _assign_keys(
    records: DataFrame,
    candidates: Mapping[Dimension, DataFrame],
    keyed: KeyedLookups,
    standing: Star | None,
    carry: Sequence[str] = (),
) -> StarRows:
    members = {} if keyed.airports is None else {dimensions.AIRPORTS: keyed.airports}
    records = records.drop(*[dimension.business_key for dimension in members])
    if not fits_broadcast(records):
        members[dimensions.PASSENGERS], records = _assign_passenger_keys(
            records, standing
        )
    records = records.drop(*PASSENGER.columns[1:])
    pending = [dimension for dimension in candidates if dimension not in members]

    def assign_fact_ids() -> DataFrame:
        max_id = get_max_key(standing.fact, FACT.key) if standing else 0
        return staging.with_measures(
            number_stored_rows(records, POSITION, FACT.key, after=max_id)
        )

    def find_hot_keys(business_key: str) -> HotKeys:
        return sample_hot_keys(records, [business_key], POSITION)[business_key]

    facts, *dimension_results = run_concurrently(
        records.sparkSession,
        assign_fact_ids,
        *[
            partial(_extend_dimension, dimension, candidates[dimension], standing)
            for dimension in pending
        ],
    )
    for dimension, (new_members, key_map) in zip(pending, dimension_results):
        members[dimension], join_key = new_members, dimension.business_key
        facts = join_lookup(
            facts,
            key_map,
            join_key,
            spread_by=POSITION,
            hot_keys=partial(find_hot_keys, join_key),
        )
    defaults = {d.table.key: fill_null(d.table.key, UNKNOWN_KEY) for d in members}
    facts = facts.withColumns(defaults).selectExpr(*TRACEABLE_FACT_COLUMNS, *carry)
    return StarRows(members, facts)


def _assign_passenger_keys(
    records: DataFrame, standing: Star | None
) -> tuple[DataFrame, DataFrame]:
    """Return the new passengers, and the records with the surrogate key replacing the business key.

    There are nearly as many passengers as records, so names and other attributes stay bucketed by
    passenger. Only each passenger's business key and first position are shuffled to assign keys.
    """
    business_key = dimensions.PASSENGERS.business_key
    first_position_col = "_first_position"
    attributes = [name for name in PASSENGER.columns if name in records.columns]
    bucketed = store_bucketed(records, business_key, spread_by=POSITION)
    position = fill_null(POSITION, _MAX_POSITION)
    _, key_map = _extend_dimension(
        dimensions.PASSENGERS,
        bucketed.first_rows(),
        standing,
        position.alias(first_position_col),
    )
    joined = bucketed.join(key_map)
    # No record precedes the first, so <= acts as ==, which would become a join key and force a shuffle.
    new_members = joined.where(position <= col(first_position_col)).first_rows(
        *attributes, fixed=[PASSENGER.key]
    )
    return new_members, joined.rows.select(*records.columns, PASSENGER.key).drop(
        business_key
    )


def _extend_dimension(
    dimension: Dimension, records: DataFrame, standing: Star | None, *if_new: Column
) -> tuple[DataFrame, DataFrame]:
    """Return a dimension's new members and a business-to-surrogate key mapping for the records.

    The mapping includes the ``if_new`` columns, which are null for existing members.
    """
    business_key = dimension.business_key
    surrogate_key = dimension.table.key
    if standing is None:
        new_members = dimension.new_members(records)
        return new_members, new_members.select(business_key, surrogate_key, *if_new)

    existing_members = standing.table(dimension.table)
    existing_keys = dimension.standing_keys(existing_members)
    if not fits_broadcast(existing_keys):
        # A delivery references few existing members, so filter to those before the downstream joins.
        incoming_keys = records.select(business_key).distinct()
        existing_keys = materialize(existing_keys.join(incoming_keys, business_key))
    new_members = dimension.new_members(
        records, existing_keys, get_max_key(existing_members, surrogate_key)
    )
    new_keys = new_members.select(business_key, surrogate_key, *if_new)
    return new_members, new_keys.unionByName(existing_keys, allowMissingColumns=True)
