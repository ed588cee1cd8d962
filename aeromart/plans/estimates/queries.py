"""Queries that run the estimates and models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.estimates import models, sketches
from aeromart.plans.star import Star
from aeromart.sources.delivery import Delivery


def approx_passengers_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct passenger counts at every geography level, typically within 2%."""
    return sketches.passengers_by_geography(Star.from_folder(spark, data_dir))


def approx_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport codes that account for roughly 0.5% or more of a raw delivery's records."""
    return sketches.busiest_codes(Delivery.from_folder(spark, data_dir).flights)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger age quartiles per country and flight status."""
    return sketches.age_quantiles(Star.from_folder(spark, data_dir))


def approx_status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the unranked status association rules with their support and confidence."""
    return sketches.preview_rules(Star.from_folder(spark, data_dir))


def status_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict status probabilities for the latest year's flights, training on prior years."""
    return models.status_probabilities(Star.from_folder(spark, data_dir))


def airport_status_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by flight status distribution."""
    return models.airport_clusters(Star.from_folder(spark, data_dir).fact)
