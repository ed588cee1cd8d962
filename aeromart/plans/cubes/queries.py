"""Queries that build the analysis view and cubes from a directory of star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.cubes import definitions
from aeromart.plans.cubes.analysis_view import VIEW_COLUMNS, VIEW_NAME
from aeromart.plans.cubes.reconciliation import reconcile
from aeromart.plans.star import Star


def analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize facts that match every dimension and register the ``analysis_base`` temp view."""
    base_df = Star.from_folder(spark, data_dir).flatten(VIEW_COLUMNS)
    base_df.createOrReplaceTempView(VIEW_NAME)
    return base_df


def cube_time_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates per status by month, quarter, year and over all time."""
    return definitions.TIME_CUBE.build(Star.from_folder(spark, data_dir))


def cube_geo_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates per status by airport, region, country, continent and worldwide."""
    return definitions.GEOGRAPHY_CUBE.build(Star.from_folder(spark, data_dir))


def cube_navaid_geo_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates per status and navaid equipment at every geography level."""
    return definitions.NAVAID_CUBE.build(Star.from_folder(spark, data_dir))


def cube_passenger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates per status, cubed by quarter, continent, age group and gender."""
    return definitions.PASSENGER_CUBE.build(Star.from_folder(spark, data_dir))


def cube_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every level of the four cubes against the fact table."""
    star = Star.from_folder(spark, data_dir)
    return reconcile(definitions.build_all_cubes(star), star)
