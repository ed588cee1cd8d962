"""Data quality audit queries that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.etl.facts import build_keyed_lookups, star_rows
from aeromart.plans.quality import airport_audits, drift, lineage, record_audits
from aeromart.plans.quality.run_summary import summarise_run
from aeromart.plans.star import Star
from aeromart.sources.delivery import Delivery
from aeromart.sources.files import join_path
from aeromart.sources.scratch import materialize, scratch_folder
from aeromart.sources.tables import store_json


def etl_run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a delivery's row retention, lookup hits and navaid coverage, and write them as JSON."""
    summary = summarise_run(Delivery.from_folder(spark, data_dir))
    return store_json(
        summary, join_path(output or scratch_folder(spark, "etl"), "summary")
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source text column for blanks, extra whitespace, cardinality and length."""
    return record_audits.profile_columns(Delivery.from_folder(spark, data_dir))


def repeated_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight records that would be double counted."""
    return record_audits.find_duplicate_records(
        Delivery.from_folder(spark, data_dir).flights
    )


def passenger_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passengers whose later records conflict with their first record."""
    return record_audits.find_passenger_conflicts(
        Delivery.from_folder(spark, data_dir).flights
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose flights would fan out if joined to listings and navaids without deduplication."""
    return airport_audits.join_fanout(Delivery.from_folder(spark, data_dir))


def unmatched_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted departure codes, with flight counts and a suggested airport matched by name."""
    return airport_audits.find_unmatched_codes(Delivery.from_folder(spark, data_dir))


def arrival_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per code, whether the mislabelled arrival column holds the departure airport."""
    return airport_audits.audit_arrival_codes(Delivery.from_folder(spark, data_dir))


def geography_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport listings that violate the region, country and continent hierarchy."""
    return airport_audits.find_hierarchy_conflicts(
        Delivery.from_folder(spark, data_dir)
    )


def airport_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports connected by reused or changed codes, and count each group's flights."""
    return airport_audits.find_identity_groups(Delivery.from_folder(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attribute's distribution between a new delivery and the existing star schema."""
    star = Star.from_folder(spark, data_dir)
    delivery = Delivery.from_folder(spark, data_dir)
    return drift.delivery_drift(star, delivery)


def star_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from a delivery and find values that differ from the cleaned records."""
    delivery = Delivery.from_folder(spark, data_dir)
    lookups = build_keyed_lookups(delivery)
    records = lookups.for_reuse(lookups.records(delivery))
    star = star_rows(records, lookups).as_new_star()
    return lineage.find_value_mismatches(
        star.with_facts(materialize(star.fact, compact=True)), records
    )
