"""Streaming passenger dimension with stable surrogate keys.

The dimension is much larger than a batch, so it uses merge-on-read to avoid a full rewrite per
batch. Each batch appends one row per passenger with that passenger's surrogate key. Reads merge
each passenger's rows into one, and periodic compaction rewrites the table with the merged rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from aeromart import vocabulary as V
from aeromart.operators.barrier import block_filter_pushdown
from aeromart.operators.keyed import first_per_key
from aeromart.operators.numbering import number_rows
from aeromart.plans.etl.dimensions import PASSENGERS, get_max_key
from aeromart.plans.etl.staging import clean_passenger_columns
from aeromart.schemas import PASSENGER, POSITION
from aeromart.sources.scratch import materialize
from aeromart.sources.store import Transaction, TableStore
from aeromart.streaming.batches import start_store_stream

LIVE_PASSENGERS = "live_passengers"

_BUSINESS_KEY = PASSENGERS.business_key


def upsert_passenger_dimension(
    flights_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
    max_folders: int = 16,
) -> StreamingQuery:
    """Upsert each batch's passengers. Use ``read_passengers`` to read the current dimension.

    A passenger's attributes come from the earliest record, even if it arrives late.
    """

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = _merge_passenger_records(batch_df)
        if txn.has_table(LIVE_PASSENGERS):
            keyed_df = _assign_surrogate_keys(
                materialize(incoming_df), txn.read(LIVE_PASSENGERS)
            )
        else:
            keyed_df = number_rows(incoming_df, [POSITION], PASSENGER.key)
        txn.append(LIVE_PASSENGERS, keyed_df)
        if len(txn.folders(LIVE_PASSENGERS)) > max_folders:
            txn.replace(
                LIVE_PASSENGERS, _merge_passenger_records(txn.read(LIVE_PASSENGERS))
            )

    passengers_df = (
        block_filter_pushdown(clean_passenger_columns(flights_df), _BUSINESS_KEY)
        .where(col(_BUSINESS_KEY) != V.UNKNOWN_CODE)
        .selectExpr(
            _BUSINESS_KEY,
            POSITION,
            *PASSENGER.columns[1:],
            "1L AS record_count",
            "received_at AS last_received",
        )
    )
    return start_store_stream(
        passengers_df, LIVE_PASSENGERS, store, upsert_batch, interval
    )


def read_passengers(store: TableStore) -> DataFrame:
    """Return one row per passenger, with ``first_pos``, ``record_count`` and ``last_received``."""
    return _merge_passenger_records(store.read(LIVE_PASSENGERS)).withColumnRenamed(
        POSITION, "first_pos"
    )


def _merge_passenger_records(df: DataFrame) -> DataFrame:
    aggregates = {
        "record_count": F.sum("record_count"),
        "last_received": F.max("last_received"),
    }
    return first_per_key(df, _BUSINESS_KEY, **aggregates)


def _assign_surrogate_keys(
    incoming_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    # Filter the dimension to this batch's keys first to avoid shuffling it when the batch is small.
    existing_keys_df = dimension_df.join(
        incoming_df, _BUSINESS_KEY, "left_semi"
    ).select(_BUSINESS_KEY, PASSENGER.key)
    new_passengers_first = [col(PASSENGER.key).isNotNull(), POSITION]
    numbered_df = number_rows(
        incoming_df.join(existing_keys_df.distinct(), _BUSINESS_KEY, "left"),
        new_passengers_first,
        "next_key",
        after=get_max_key(dimension_df, PASSENGER.key),
    )
    surrogate_key = coalesce(PASSENGER.key, "next_key")
    return numbered_df.withColumn(PASSENGER.key, surrogate_key).drop("next_key")
