"""Flight status prediction and airport clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from aeromart import vocabulary as V
from aeromart.functions.numbers import safe_divide, sum_or_zero
from aeromart.operators.joins import join_lookup
from aeromart.operators.kmeans import refine_clusters
from aeromart.operators.naive_bayes import class_probabilities
from aeromart.operators.numbering import number_rows
from aeromart.plans.mining.baskets import STATUS_MINER, TARGET, basket_records
from aeromart.plans.star import Star, fact_measures
from aeromart.sources.scratch import checkpoint, materialize

_PROBABILITIES = {
    "p_on_time": V.ON_TIME,
    "p_delayed": V.DELAYED,
    "p_cancelled": V.CANCELLED,
}
_RATES = {
    "delayed_rate": "delayed_count",
    "cancelled_rate": "cancelled_count",
    "ontime_rate": "ontime_count",
}


def status_probabilities(
    star: Star, feature_columns: Sequence[str] = STATUS_MINER.attributes
) -> DataFrame:
    """Predict standard status probabilities for the latest year's flights, training on prior years.

    The first pass aggregates the facts to counts, which naive Bayes uses to score each distinct
    feature combination. The second pass joins those scores to the latest year's flights.
    """
    records_df = basket_records(star, "fact_id", "year", *feature_columns)
    records_df = star.for_reuse(
        records_df.where(col(TARGET).isin(*V.STANDARD_STATUSES))
    )
    yearly_counts_df = checkpoint(
        records_df.groupBy("year", *feature_columns, TARGET).count()
    )
    is_latest_year = col("year") == yearly_counts_df.agg(F.max("year")).first()[0]

    training_counts = [
        sum_or_zero("count", where=~is_latest_year & (col(TARGET) == status)).alias(
            name
        )
        for name, status in _PROBABILITIES.items()
    ]
    counts_df = materialize(
        yearly_counts_df.groupBy(*feature_columns).agg(*training_counts)
    )
    scores_df = materialize(
        class_probabilities(counts_df, feature_columns, list(_PROBABILITIES))
    )
    flights_df = records_df.where(is_latest_year).withColumn(
        "features", struct(*feature_columns)
    )
    predictions_df = join_lookup(
        flights_df, scores_df, "features", "inner", spread_by="fact_id"
    )
    return predictions_df.select("fact_id", TARGET, *_PROBABILITIES)


def airport_clusters(
    fact_df: DataFrame, num_clusters: int = 4, min_records: int = 30
) -> DataFrame:
    """Cluster airports with at least ``min_records`` records by their three standard status rates.

    K-means is initialized with equal-sized buckets ordered by on-time rate, so the result is
    deterministic and its within-cluster variance never exceeds that baseline's.
    """
    airport_rates_df = (
        fact_df.groupBy("airport_key")
        .agg(*fact_measures())
        .where(col("total_records") >= min_records)
        .withColumns(
            {
                name: safe_divide(count_column, "total_records")
                for name, count_column in _RATES.items()
            }
        )
        .select("airport_key", "total_records", *_RATES)
    )
    ranked_df = number_rows(airport_rates_df, ["ontime_rate", "airport_key"], "place")
    initial_cluster = _ntile_bucket(col("place"), ranked_df.count(), num_clusters)
    return refine_clusters(ranked_df, list(_RATES), initial_cluster, num_clusters).drop(
        "place"
    )


def _ntile_bucket(row_number: Column, num_rows: int, num_buckets: int) -> Column:
    """Map 1-based row numbers to 0-based buckets. As with NTILE, larger buckets come first."""
    bucket_size, remainder = divmod(num_rows, num_buckets)
    upper_bounds = [i * bucket_size + min(i, remainder) for i in range(1, num_buckets)]
    return sum(((row_number > bound).cast("int") for bound in upper_bounds), lit(0))
