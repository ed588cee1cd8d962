"""Named report queries that read from a folder of star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.reports import adjusted_risk, analyses, questions
from aeromart.plans.star import Star


def disruption_rate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: return the top ten countries and regions by disruption rate."""
    return questions.DISRUPTION_RATES.from_star(Star.from_folder(spark, data_dir))


def status_mix_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: return the count and share of each status by month and quarter."""
    return questions.PERIODS.from_star(Star.from_folder(spark, data_dir))


def busiest_airports_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: return the status distribution of the ten busiest airports."""
    return questions.BUSIEST_AIRPORTS.from_star(Star.from_folder(spark, data_dir))


def navaid_performance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: return status rates by navaid count for continents and the busiest places."""
    return questions.NAVAID_PERFORMANCE.from_star(Star.from_folder(spark, data_dir))


def segment_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: return the count and share of each status by quarter, continent and age group."""
    return questions.SEGMENTS.from_star(Star.from_folder(spark, data_dir))


def disruption_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries and regions by disruption count."""
    return analyses.disruption_volume_leaders(Star.from_folder(spark, data_dir))


def disruption_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country and region disruption rates to the overall rate using confidence intervals."""
    return analyses.disruption_rate_intervals(Star.from_folder(spark, data_dir))


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's traffic and disruption rate to its parent's, from continent to airport."""
    return analyses.geography_drilldown(Star.from_folder(spark, data_dir))


def strongest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten segments with the highest lift for each standard status."""
    return analyses.strongest_segments(Star.from_folder(spark, data_dir))


def status_change_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month changes in delay and cancellation rates by country."""
    return analyses.status_change_by_month(Star.from_folder(spark, data_dir))


def navaid_upgrade_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten airports by excess disruptions, among those with few navaids."""
    return analyses.navaid_upgrade_priorities(Star.from_folder(spark, data_dir))


def airport_peak_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak quarter by disruption rate for each busy airport with scheduled service."""
    return analyses.airport_peak_quarter(Star.from_folder(spark, data_dir))


def navaid_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare disruption risk with and without navaids across similar countries, airports and seasons."""
    return adjusted_risk.navaid_adjusted_risk(Star.from_folder(spark, data_dir))
