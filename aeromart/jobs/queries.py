"""Trial runs of the jobs on a data folder: each writes to scratch space and returns its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aeromart.functions.text import fill_null
from aeromart.jobs import incremental, repair, time_cube
from aeromart.jobs.cubes import export_answers, refresh_cubes
from aeromart.jobs.end_to_end import RawToReportsPipeline, RunSettings
from aeromart.jobs.etl import run_etl
from aeromart.jobs.mining import export_rules, write_cleaned_records
from aeromart.jobs.refresh import compute_cube_sizes, refresh_with_delivery
from aeromart.jobs.restatement import restate_navaids
from aeromart.jobs.withdrawal import Batch, list_batches, withdraw_and_refresh
from aeromart.plans.cubes.reconciliation import level_totals
from aeromart.plans.etl.airport_changes import REFRESHED_COLUMNS
from aeromart.plans.star import Star
from aeromart.schemas import AIRPORT, PASSENGER, STAR_TABLES, Table
from aeromart.sources.catalog import CatalogSchema, scratch_schema, generate_schema_name
from aeromart.sources.delivery import Delivery, DeliveryFiles
from aeromart.sources.scratch import scratch_folder
from aeromart.sources.sql_database import trial_database
from aeromart.sources.store import TableStore
from aeromart.sources.tables import table_path


def warehouse_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL and return the row counts of its fourteen tables."""
    return run_etl(Delivery.from_folder(spark, data_dir), scratch_folder(spark, "etl"))


def cube_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four cubes and return the cell counts and totals of each stored level."""
    return level_totals(refresh_cubes(_create_scratch_schema(spark, data_dir)))


def business_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cubes, export the five business reports and return the size of each export."""
    cubes = refresh_cubes(_create_scratch_schema(spark, data_dir))
    return export_answers(cubes, scratch_folder(spark, "questions"))


def rule_mining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a delivery's cleaned records, export their association rules and return the top five."""
    output = scratch_folder(spark, "rules")
    records_df = write_cleaned_records(Delivery.from_folder(spark, data_dir), output)
    return export_rules(records_df, output)


def raw_to_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw sources to reports and return the first business report."""
    settings = RunSettings(DeliveryFiles(str(data_dir)), generate_schema_name())
    return RawToReportsPipeline(spark, settings, scratch_folder(spark, "run")).run()


def merge_passenger_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge passengers into a copy of the dimension and return all members, flagging new ones."""
    store = _copy_star_to_store(spark, data_dir, PASSENGER)
    new_members_df = incremental.merge_passengers(
        store, Delivery.from_folder(spark, data_dir).flights
    )
    is_new = col(PASSENGER.key) >= new_members_df.agg(F.min(PASSENGER.key)).scalar()
    return store.read(PASSENGER.name).withColumn("is_new", fill_null(is_new, False))


def upsert_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert airports into a copy of the dimension and return each member with its ``action``."""
    store = _copy_star_to_store(spark, data_dir, AIRPORT)
    upserts_df = incremental.upsert_airports(
        store, Delivery.from_folder(spark, data_dir).airports
    )
    actions_df = upserts_df.select(AIRPORT.key, "action")
    members_df = store.read(AIRPORT.name).join(actions_df, AIRPORT.key, "left")
    action = fill_null("action", "unchanged").alias("action")
    return members_df.select(AIRPORT.key, "airport_ident", *REFRESHED_COLUMNS, action)


def append_flights_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery into a copy of the existing star schema and return the appended facts."""
    store = _copy_star_to_store(spark, data_dir, *STAR_TABLES)
    return incremental.append_delivery(
        store, Delivery.from_folder(spark, data_dir), "trial"
    )


def delivery_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery to a copy of the star schema and refresh the cubes and reports.

    Returns the output sizes before and after the refresh.
    """
    store = _copy_star_to_store(spark, data_dir, *STAR_TABLES)
    schema = scratch_schema(spark)
    before_df = compute_cube_sizes(
        refresh_cubes(schema, incremental.read_stored_star(store.snapshot()))
    )
    delivery = Delivery.from_folder(spark, data_dir)
    output = scratch_folder(spark, "questions")
    after_df = refresh_with_delivery(store, delivery, "trial", schema, output)
    return before_df.selectExpr("'before' AS stage", "*").union(
        after_df.selectExpr("'after'", "*")
    )


def withdraw_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery to a star schema copy, roll back its earliest batch and return the changes."""
    store = _copy_star_to_store(spark, data_dir, *STAR_TABLES)
    schema = scratch_schema(spark)
    incremental.append_delivery(store, Delivery.from_folder(spark, data_dir), "trial")
    refresh_cubes(schema, incremental.read_stored_star(store.snapshot()))
    (earliest_batch,) = (
        list_batches(store.snapshot()).agg(F.min(incremental.BATCH)).first()
    )
    return withdraw_and_refresh(store, Batch("trial", earliest_batch or ""), schema)


def late_member_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholders for missing members to a star schema copy and return the recovered facts."""
    store = _copy_star_to_store(spark, data_dir, *STAR_TABLES)
    repair.add_placeholders(store)
    return repair.get_recovered_facts(store.snapshot())


def incremental_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge flight records into the existing time cube month by month and return the updated cube."""
    store = TableStore(spark, scratch_folder(spark, "time_cube"))
    time_cube.initialise_time_cube(store, Star.from_folder(spark, data_dir))
    flights_df = Delivery.from_folder(spark, data_dir).flights
    return time_cube.merge_monthly_deliveries(store, flights_df).drop("month_name")


def _create_scratch_schema(spark: SparkSession, data_dir: str) -> CatalogSchema:
    """Create a scratch schema with star tables backed by the files in ``data_dir``."""
    schema = scratch_schema(spark)
    for table in STAR_TABLES:
        schema.attach(table.name, table_path(data_dir, table), table.ddl)
    return schema


def _copy_star_to_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    store = TableStore(spark, scratch_folder(spark, "warehouse"))
    incremental.initialise_store(store, Star.from_folder(spark, data_dir), tables)
    return store
