"""Compare disruption risk at airports with and without navaids, adjusting for confounders.

Airports with navaids differ from those without in country, size and season, which alone could
explain a difference in disruption rates. The Mantel-Haenszel risk ratio compares the two groups
only within strata that share those attributes, then pools the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from aeromart import vocabulary as V
from aeromart.functions.numbers import safe_divide, sum_or_zero
from aeromart.operators.rollups import rollup_levels, roll_up
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT

STRATUM_COLUMNS = (
    "continent_name",
    "country_key",
    "airport_type",
    "scheduled_service",
    "quarter",
)

_BUCKET = "navaid_count_bucket"
_NO_NAVAIDS = V.EMPTY_NAVAID_PROFILE[_BUCKET]
_GEOGRAPHY_LEVELS = rollup_levels("All Geography", {"Continent": ["continent_name"]})


def navaid_adjusted_risk(star: Star) -> DataFrame:
    """Compute crude and adjusted disruption risk ratios for each navaid bucket versus no navaids.

    Airports that matched no listing are excluded because their navaids are unknown.
    ``compared_flights`` counts the flights whose stratum also has flights without navaids.
    """

    def sum_baseline(column: str, *partition_by: str) -> Column:
        baseline_value = when(col(_BUCKET) == _NO_NAVAIDS, col(column))
        return F.sum(baseline_value).over(Window.partitionBy(*partition_by))

    matched_airports = star.table(AIRPORT).where(col("airport_ident") != V.UNKNOWN_CODE)
    is_disrupted = expr("delayed_flag = 1 OR cancelled_flag = 1")
    counts = [count("*").alias("n"), count_if(is_disrupted).alias("d")]
    strata = (
        star.with_table(AIRPORT, matched_airports)
        .partial_sums([*STRATUM_COLUMNS, _BUCKET], counts, require=())
        .groupBy(*STRATUM_COLUMNS, _BUCKET)
        .agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
        .withColumns(
            {
                "n0": sum_baseline("n", *STRATUM_COLUMNS),
                "d0": sum_baseline("d", *STRATUM_COLUMNS),
            }
        )
    )
    observed = sum_or_zero(expr("d * (n0 / (n + n0))"))
    expected = sum_or_zero(expr("d0 * (n / (n + n0))"))
    aggregations = [
        sum_or_zero("n").alias("flights"),
        sum_or_zero("d").alias("disrupted"),
        sum_or_zero("n", where=col("n0") > 0).alias("compared_flights"),
        safe_divide(observed, expected).alias("adjusted_ratio"),
    ]
    geography_rollup = roll_up(
        strata, _GEOGRAPHY_LEVELS, "geography_level", aggregations, within=[_BUCKET]
    )
    geography_keys = ["geography_level", "continent_name"]
    return (
        geography_rollup.withColumn("risk", safe_divide("disrupted", "flights"))
        .withColumn(
            "crude_ratio", safe_divide("risk", sum_baseline("risk", *geography_keys))
        )
        .where(col(_BUCKET) != _NO_NAVAIDS)
        .select(
            *geography_keys,
            _BUCKET,
            "flights",
            "compared_flights",
            "crude_ratio",
            "adjusted_ratio"
        )
    )
