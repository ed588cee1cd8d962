"""Low-cost estimates of non-additive metrics that cannot be derived from the cubes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    pmod,
    spark_partition_id,
    when,
)

from aeromart.functions.text import clean_code
from aeromart.operators.rollups import rollup_levels, level_columns, roll_up
from aeromart.operators.rules import RuleMiner
from aeromart.plans.mining.baskets import STATUS_MINER, build_star_patterns
from aeromart.plans.star import Star
from aeromart.sources.scratch import checkpoint

# 2^13 registers give distinct counts a standard error of about 1.2%.
HLL_PRECISION = 13

# With this many counters, the frequent-items sketch error is below 0.04% of the record count.
TRACKED_CODES = 10_000
SKETCH_MERGE_GROUPS = 256

AGE_QUANTILES = {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75}

_KEY_GEOGRAPHY = rollup_levels(
    "All Geography",
    {
        "Continent": ["continent_name"],
        "Country": ["country_key"],
        "Region": ["region_key"],
        "Airport": ["airport_key"],
    },
)


def passengers_by_geography(star: Star) -> DataFrame:
    """Estimate distinct passenger counts at every geography level using HyperLogLog sketches.

    Each fact is added only to its airport's sketch. Higher levels merge those sketches, so a
    passenger seen at several airports is counted once in each rollup.
    """
    geo_columns = level_columns(_KEY_GEOGRAPHY)
    fact_df = star.flatten(
        [*geo_columns, "passenger_key", "flight_record_count"], require=()
    )
    airport_sketches_df = fact_df.groupBy(*geo_columns).agg(
        F.sum("flight_record_count").alias("records"),
        hll_sketch_agg("passenger_key", HLL_PRECISION).alias("sketch"),
    )
    aggregates = [
        F.sum("records").alias("total_records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("passengers_estimate"),
    ]
    return roll_up(airport_sketches_df, _KEY_GEOGRAPHY, "geography_level", aggregates)


def busiest_codes(flights_df: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return departure codes found in roughly ``min_share`` or more of the raw records with a code.

    Each task builds one fixed-size frequent-items sketch, so the long tail of codes is never
    shuffled. Sketches are merged in groups so that no single task receives them all, and the
    counters are then summed across groups.
    """
    codes_df = flights_df.select(
        clean_code("arrival_airport").alias("code"),
        pmod(spark_partition_id(), SKETCH_MERGE_GROUPS).alias("merge_group"),
    )
    sketches_df = checkpoint(
        codes_df.groupBy("merge_group").agg(
            count("code").alias("records"),
            expr(f"approx_top_k(code, {TRACKED_CODES}, {TRACKED_CODES})").alias(
                "counters"
            ),
        )
    )
    min_count = sketches_df.agg(F.sum("records") * min_share).scalar()
    return (
        sketches_df.select(inline("counters"))
        .where(col("item").isNotNull())
        .groupBy(col("item").alias("departure_airport_code"))
        .agg(F.sum("count").alias("records_estimate"))
        .where(col("records_estimate") >= min_count)
    )


def age_quantiles(star: Star) -> DataFrame:
    """Compute age quartiles per country and status.

    Ages are integers, so a histogram is more compact than a general-purpose quantile sketch and
    gives exact results.
    """
    group_columns = ["country_code", "flight_status"]
    fact_df = star.flatten([*group_columns, "age"], require=()).where(
        col("age").isNotNull()
    )
    window = Window.partitionBy(*group_columns)
    histogram_df = (
        fact_df.groupBy(*group_columns, "age")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(window.orderBy("age")) / F.sum("count").over(window),
        )
    )
    quantile_exprs = [
        F.min(when(col("reached") >= quantile, col("age"))).alias(name)
        for name, quantile in AGE_QUANTILES.items()
    ]
    return histogram_df.groupBy(*group_columns).agg(
        F.sum("count").alias("aged_records"), *quantile_exprs
    )


def preview_rules(star: Star, miner: RuleMiner = STATUS_MINER) -> DataFrame:
    """Return association rules with their support and confidence, without ranking or pruning.

    All baskets are counted, so results are exact at any scale. Sampling would still require a full
    fact table scan, and all later steps operate on a bounded number of patterns.
    """
    return miner.mine(build_star_patterns(star, miner.attributes)).select(
        miner.antecedent(),
        "rhs",
        col("support").alias("support_estimate"),
        col("confidence").alias("confidence_estimate"),
    )
