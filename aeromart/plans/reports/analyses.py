"""Follow-up analyses that help prioritize action on flight disruptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    desc,
    lag,
    struct,
    trunc,
    when,
)

from aeromart import vocabulary as V
from aeromart.functions.numbers import safe_divide, wilson_interval
from aeromart.operators.ranking import rank_by_count, top_n_per_group
from aeromart.operators.rollups import level_columns, roll_up
from aeromart.plans.cubes.definitions import (
    GEOGRAPHY_CUBE,
    PASSENGER_CUBE,
    SEGMENT_COLUMNS,
)
from aeromart.plans.reports.questions import (
    ReportSettings,
    is_known_place,
    totals_by_place,
)
from aeromart.plans.star import MEASURES, Star, disruption_count, fact_measures
from aeromart.schemas import AIRPORT
from aeromart.sources.scratch import materialize

# Airports that have some navaids, but few enough for an upgrade to matter.
UPGRADE_BUCKETS = ("1", "2-3")


def disruption_volume_leaders(
    star: Star, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the top countries and regions by disruption count, with their share of the total."""
    level_window = Window.partitionBy("geography_level")
    count_column = "combined_disruption_count"
    places = (
        totals_by_place(
            star.totals(["country_name", "region_name"]), ["Country", "Region"]
        )
        .withColumn(count_column, disruption_count())
        .withColumn("all_disruptions", F.sum(count_column).over(level_window))
        .where(is_known_place())
    )
    order_by = [desc(count_column), "geography_name"]
    running_total = F.sum(count_column).over(level_window.orderBy("rank"))
    return top_n_per_group(
        places, ["geography_level"], order_by, settings.top_k
    ).select(
        "geography_level",
        "rank",
        "geography_name",
        "total_records",
        count_column,
        safe_divide(count_column, "all_disruptions").alias("disruption_share"),
        safe_divide(running_total, "all_disruptions").alias("cumulative_share"),
    )


def disruption_rate_intervals(star: Star, confidence_level: float = 0.95) -> DataFrame:
    """Return the disruption rate and its Wilson confidence interval for each country and region.

    Ranking by rate favours low-traffic places, which have the highest sampling variance.
    ``verdict`` says whether the whole interval is above or below the overall rate, or is
    inconclusive.
    """
    level_window = Window.partitionBy("geography_level")
    overall_rate = safe_divide(
        F.sum(disruption_count()).over(level_window),
        F.sum("total_records").over(level_window),
    )
    lower_bound, upper_bound = wilson_interval(
        disruption_count(), col("total_records"), confidence_level
    )
    places = (
        totals_by_place(
            star.totals(["country_name", "region_name"]), ["Country", "Region"]
        )
        .withColumn("overall_rate", overall_rate)
        .where(
            is_known_place()
            & safe_divide(disruption_count(), "total_records").between(0, 1)
        )
        .select(
            "geography_level",
            "geography_name",
            "total_records",
            safe_divide(disruption_count(), "total_records").alias("disruption_rate"),
            lower_bound.alias("rate_low"),
            upper_bound.alias("rate_high"),
            "overall_rate",
        )
    )
    verdict = (
        when(col("rate_low") > col("overall_rate"), "above")
        .when(col("rate_high") < col("overall_rate"), "below")
        .otherwise("inconclusive")
    )
    return places.withColumn("verdict", verdict)


def geography_drilldown(star: Star) -> DataFrame:
    """Compare each place with its parent: traffic share, traffic rank and both disruption rates.

    One region may contain a large share of all airports, so ranking avoids a window partitioned
    by parent, which would be skewed.
    """
    levels = {label: path for label, path in GEOGRAPHY_CUBE.levels.items() if path}
    hierarchy_columns = level_columns(levels)
    aggregates = [
        F.sum("total_records").alias("total_records"),
        F.sum(disruption_count()).alias("disrupted"),
    ]
    places = materialize(
        roll_up(star.totals(hierarchy_columns), levels, "geography_level", aggregates)
    )

    parent_paths = zip(levels, GEOGRAPHY_CUBE.levels.values())
    parent = coalesce(
        *[
            when(col("geography_level") == level, array(*path))
            for level, path in parent_paths
        ]
    )
    ranked = rank_by_count(
        places.withColumn("parent", parent),
        group=["parent"],
        count="total_records",
        sums=["total_records", "disrupted"],
    )
    return ranked.select(
        "geography_level",
        *hierarchy_columns,
        "total_records",
        safe_divide("total_records", "group_total_records").alias("share_of_parent"),
        safe_divide("disrupted", "total_records").alias("disruption_rate"),
        safe_divide("group_disrupted", "group_total_records").alias(
            "parent_disruption_rate"
        ),
        col("rank").cast("int").alias("traffic_rank"),
    )


def strongest_segments(
    star: Star, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the segments with the highest lift for each standard status, across all cube levels."""
    levels = PASSENGER_CUBE.levels
    status_count = F.sum("total_records").alias("status_count")
    totals = star.totals(PASSENGER_CUBE.grain)
    cells = roll_up(totals, levels, "rolled_up", [status_count], ["flight_status"])

    segment_window = Window.partitionBy("rolled_up", *SEGMENT_COLUMNS)
    num_grouping_columns = len(SEGMENT_COLUMNS) - bit_count("rolled_up")
    num_known_values = sum(
        when(col(c) != V.UNKNOWN, 1).otherwise(0) for c in SEGMENT_COLUMNS
    )
    overall_rate = F.max(when(num_grouping_columns == 0, col("status_rate")))
    baseline_rate = overall_rate.over(Window.partitionBy("flight_status"))
    candidates = (
        cells.withColumn("total_records", F.sum("status_count").over(segment_window))
        .withColumn("status_rate", safe_divide("status_count", "total_records"))
        .where(col("flight_status").isin(*V.STANDARD_STATUSES))
        .where(
            (col("total_records") >= settings.min_records) & (col("status_count") > 0)
        )
        .withColumn("lift", safe_divide("status_rate", baseline_rate))
        .where((num_grouping_columns > 0) & (num_known_values == num_grouping_columns))
    )
    tie_breakers = [asc_nulls_last(column) for column in SEGMENT_COLUMNS]
    order_by = [desc("status_rate"), desc("total_records"), *tie_breakers]
    measure_columns = ["total_records", "status_count", "status_rate", "lift"]
    top_segments = top_n_per_group(
        candidates, ["flight_status"], order_by, settings.top_k
    )
    return top_segments.select(
        "flight_status", "rank", *SEGMENT_COLUMNS, *measure_columns
    )


def status_change_by_month(star: Star) -> DataFrame:
    """Return monthly delay and cancellation rates by country, with month-over-month changes.

    A change is null if the previous calendar month has no data.
    """
    rates = {"delayed_rate": "delayed_count", "cancelled_rate": "cancelled_count"}
    monthly_rates = (
        star.flatten(["country_code", "full_date", *MEASURES.values()], require=())
        .where(col("full_date").isNotNull())
        .groupBy("country_code", trunc("full_date", "month").alias("month_start"))
        .agg(*fact_measures())
        .withColumns(
            {
                name: safe_divide(count_column, "total_records")
                for name, count_column in rates.items()
            }
        )
    )
    country_window = Window.partitionBy("country_code").orderBy("month_start")
    is_consecutive_month = add_months(
        lag("month_start").over(country_window), 1
    ) == col("month_start")
    changes = [
        when(is_consecutive_month, col(name) - lag(name).over(country_window)).alias(
            f"{name}_change"
        )
        for name in rates
    ]
    return monthly_rates.select(
        "country_code", "month_start", "total_records", *rates, *changes
    )


def navaid_upgrade_priorities(
    star: Star, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Rank airports with few navaids by excess disruptions within each country.

    The excess is the observed count minus the count expected at the overall disruption rate.
    """
    airport_columns = ["airport_key", "airport_name", "navaid_count_bucket"]
    measure_columns = ["total_records", "disruption_count"]
    airports = materialize(
        star.fact.groupBy("airport_key")
        .agg(*fact_measures())
        .withColumn("disruption_count", disruption_count())
        .join(star.table(AIRPORT), "airport_key")
        .select("country_code", *airport_columns, *measure_columns)
    )
    baseline_rate = airports.agg(
        safe_divide(F.sum("disruption_count"), F.sum("total_records"))
    ).scalar()
    excess = col("disruption_count") - col("expected_disruptions")
    candidates = (
        airports.where(col("navaid_count_bucket").isin(*UPGRADE_BUCKETS))
        .withColumn("expected_disruptions", col("total_records") * baseline_rate)
        .where(excess > 0)
    )
    order_by = [excess.desc(), "airport_key"]
    ranked = top_n_per_group(candidates, ["country_code"], order_by, settings.top_k)
    return ranked.select(
        "country_code",
        "rank",
        *airport_columns,
        *measure_columns,
        "expected_disruptions",
    )


def airport_peak_quarter(
    star: Star, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the quarter with the highest disruption rate for each airport.

    Only airports with scheduled service and at least ``settings.min_records`` records are included.
    """
    quarterly_rates = (
        star.flatten(["airport_key", "quarter", *MEASURES.values()], require=())
        .where(col("quarter").isNotNull())
        .groupBy("airport_key", "quarter")
        .agg(*fact_measures())
        .withColumn("rate", safe_divide(disruption_count(), "total_records"))
    )
    peak_sort_key = struct(-col("rate"), "quarter", "total_records", "rate")
    airports = quarterly_rates.groupBy("airport_key").agg(
        F.sum("total_records").alias("total_records"),
        safe_divide(F.sum(disruption_count()), F.sum("total_records")).alias(
            "overall_rate"
        ),
        F.min(when(col("total_records") > 0, peak_sort_key)).alias("peak"),
    )
    scheduled_airports = star.table(AIRPORT).where(col("scheduled_service") == "yes")
    return (
        airports.where(col("total_records") >= settings.min_records)
        .join(scheduled_airports, "airport_key")
        .selectExpr(
            "airport_key",
            "airport_name",
            "total_records",
            "overall_rate",
            "peak.quarter AS peak_quarter",
            "peak.total_records AS peak_records",
            "peak.rate AS peak_rate",
        )
    )
