"""CLI subcommands. Each function's docstring is used as its help text."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromart.cli import options
from aeromart.cli.options import Options, option
from aeromart.jobs import (
    cubes,
    incremental,
    load,
    mining,
    quarantine,
    repair,
    restatement,
    time_cube,
    withdrawal,
)
from aeromart.jobs.end_to_end import RawToReportsPipeline, RunSettings
from aeromart.jobs.etl import run_etl
from aeromart.jobs.landing import land_sources
from aeromart.jobs.publish import publish_star
from aeromart.jobs.refresh import refresh_with_delivery
from aeromart.plans.cubes.analysis_view import VIEW_NAME
from aeromart.plans.cubes.reconciliation import level_totals
from aeromart.plans.etl.integration import Lookups
from aeromart.queries import QUERIES
from aeromart.schemas import DIMENSIONS, FACT, RAW_FLIGHTS, Table
from aeromart.sources import files
from aeromart.sources.sql_database import SqlDatabase
from aeromart.sources.store import TableStore
from aeromart.streaming import ingest, monitors, passengers, rules
from aeromart.streaming.batches import read_parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_COMMANDS: dict[Command, tuple[Options, ...]] = {}
_RULE_EXPORT_OPTION_GROUPS = (
    options.output,
    options.mining,
    options.top_rules,
    options.byte_order_mark,
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "aeromart", description="Build and analyse a flight warehouse."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_groups in _COMMANDS.items():
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
            allow_abbrev=False,
        )
        for add_options in (*option_groups, options.session):
            add_options(subparser)
        subparser.set_defaults(run=command)
    return parser


def _register_command(*option_groups: Options) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = option_groups
        return command

    return register


@_register_command(
    options.delivery,
    options.output,
    options.schema_name,
    options.strict_dates,
    options.reports,
    options.mining,
    options.top_rules,
    options.byte_order_mark,
)
def run_all(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run ETL, load, checks, cubes, questions and mining, or resume an interrupted run."""
    settings = RunSettings(
        options.build_delivery_files(arguments),
        arguments.schema,
        arguments.table_format,
        arguments.strict_dates,
        options.build_report_settings(arguments),
        options.build_rule_miner(arguments),
        arguments.top_rules,
        arguments.byte_order_mark,
    )
    return (
        RawToReportsPipeline(spark, settings, arguments.output)
        .run()
        .orderBy("geography_level", "rank")
    )


@_register_command(
    option("--input", required=True, help="folder with raw_flights.csv and so on"),
    options.source_paths,
    option(
        "--expect",
        required=True,
        nargs="+",
        type=options.name_and_count,
        metavar="NAME=COUNT",
        help="the records of each of the five sources, such as flights=1000",
    ),
    options.damaged_records,
    options.schema,
)
def land(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Land five CSV sources as catalog tables, if all have the expected number of records."""
    schema = options.open_schema(spark, arguments)
    paths = dict(arguments.source)
    landing_args = (arguments.input, dict(arguments.expect), schema)
    if (threshold := arguments.reject_up_to) is not None:
        return quarantine.land_valid_records(
            *landing_args, paths=paths, max_rejected_share=threshold
        )
    return land_sources(*landing_args, paths=paths, strict=arguments.strict)


@_register_command(
    options.key_value_option(
        "--corrections", "NAME=PATH", "CSV with record_no and one source's columns"
    ),
    options.schema,
)
def admit_corrections(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Replace records quarantined during landing with their corrected versions."""
    schema = options.open_schema(spark, arguments)
    return quarantine.apply_corrections(schema, dict(arguments.corrections))


@_register_command(
    options.delivery, options.output, options.strict_dates, options.byte_order_mark
)
def etl(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Transform five raw sources into staging tables and a star schema, written as CSV."""
    return run_etl(
        options.build_delivery_files(arguments).open(spark),
        arguments.output,
        strict_dates=arguments.strict_dates,
        byte_order_mark=arguments.byte_order_mark,
    )


@_register_command(
    option("--exports", required=True, help="folder with the CSV tables"),
    options.single_line,
    options.schema,
)
def load_exports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load the seven CSV exports of a star schema into typed catalog tables."""
    schema = options.open_schema(spark, arguments)
    return load.load_exports(
        arguments.exports, schema, multiline=not arguments.single_line
    )


@_register_command(options.star, options.schema)
def load_checked(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a star schema into catalog tables, quarantining facts that violate a foreign key."""
    star = options.load_star(spark, arguments)
    return load.load_with_constraints(star, options.open_schema(spark, arguments))


@_register_command(
    options.star,
    option("--url", required=True, help="JDBC URL of the database"),
    option(
        "--properties", help="file with name=value lines, such as user and password"
    ),
    option("--max-connections", type=int, default=8),
)
def publish(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish a star schema to a SQL database with key constraints and foreign key indexes."""
    text = files.read_text(spark, arguments.properties) if arguments.properties else ""
    properties = dict(line.split("=", 1) for line in text.splitlines() if "=" in line)
    database = SqlDatabase(spark, arguments.url, properties, arguments.max_connections)
    return publish_star(options.load_star(spark, arguments), database)


@_register_command(options.schema, partial(options.star, required=False))
def refresh_cubes(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Rebuild a catalog schema's four cubes from its own tables or another star schema."""
    schema = options.open_schema(spark, arguments)
    star = options.load_star(spark, arguments)
    return level_totals(cubes.refresh_cubes(schema, star))


@_register_command(options.schema, options.output, options.reports)
def questions(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export reports for the five business questions from the stored cubes."""
    stored_cubes = cubes.read_cubes(options.open_schema(spark, arguments))
    return cubes.export_answers(
        stored_cubes, arguments.output, options.build_report_settings(arguments)
    )


@_register_command(option("statement", help="a Spark SQL query"), options.schema)
def sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run an ad-hoc SQL query against the star schema, cubes and analysis view."""
    schema = options.open_schema(spark, arguments)
    schema.use()
    if schema.has(FACT.name) and not schema.has(VIEW_NAME):
        cubes.create_analysis_view(schema)
    return spark.sql(arguments.statement)


@_register_command(options.delivery, *_RULE_EXPORT_OPTION_GROUPS)
def mine(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Mine flight-status rules from a raw delivery."""
    export = _build_rule_exporter(arguments)
    delivery = options.build_delivery_files(arguments).open(spark)
    return export(mining.write_cleaned_records(delivery, arguments.output))


@_register_command(
    option("--records", required=True, help="cleaned records as CSV"),
    options.single_line,
    *_RULE_EXPORT_OPTION_GROUPS,
)
def mine_records(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Mine flight-status rules from the cleaned flight records of an earlier ETL run."""
    export = _build_rule_exporter(arguments)
    multiline = not arguments.single_line
    return export(
        mining.read_exported_records(spark, arguments.records, multiline=multiline)
    )


@_register_command(options.star, options.store)
def init_store(spark: SparkSession, arguments: Namespace) -> None:
    """Initialise a store with a star schema and its time cube for incremental loads."""
    store = TableStore(spark, arguments.store)
    star = options.load_star(spark, arguments)
    incremental.initialise_store(store, star)
    time_cube.initialise_time_cube(store, star)


@_register_command(options.delivery, options.store, options.delivery_id)
def append(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Append a delivery's dimension members and facts to the warehouse in a store."""
    delivery = options.build_delivery_files(arguments).open(spark)
    store = TableStore(spark, arguments.store)
    facts = incremental.append_delivery(store, delivery, arguments.delivery_id)
    return facts.selectExpr("count(*) AS facts", "max(fact_id) AS last_fact_id")


@_register_command(
    options.delivery,
    options.store,
    options.delivery_id,
    options.schema,
    options.output,
    options.reports,
    options.byte_order_mark,
)
def append_and_refresh(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Append a delivery to a store, rebuild the cubes and export the five business reports."""
    return refresh_with_delivery(
        TableStore(spark, arguments.store),
        options.build_delivery_files(arguments).open(spark),
        arguments.delivery_id,
        options.open_schema(spark, arguments),
        arguments.output,
        options.build_report_settings(arguments),
        byte_order_mark=arguments.byte_order_mark,
    )


@_register_command(options.store)
def list_batches(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """List the batches of flight records that can be withdrawn from a store."""
    batches = withdrawal.list_batches(TableStore(spark, arguments.store).snapshot())
    return batches.orderBy(*batches.columns)


@_register_command(
    options.store,
    option("--delivery-id", required=True, help="the delivery that brought the batch"),
    option(
        "--batch",
        required=True,
        help="the month in which it was received, such as 2025-01",
    ),
    options.schema,
)
def withdraw(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Remove a batch's facts and dimension members from a store and refresh the cubes."""
    store = TableStore(spark, arguments.store)
    schema = options.open_schema(spark, arguments)
    batch = withdrawal.Batch(arguments.delivery_id, arguments.batch)
    return withdrawal.withdraw_and_refresh(store, batch, schema)


@_register_command(
    options.delivery,
    options.schema,
    option(
        "--store",
        help="the store that holds the star, if the schema has only its cubes",
    ),
)
def restate_navaids(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Restate airport navaids from a delivery and show the changes in flight coverage."""
    navaids = options.build_delivery_files(arguments).open(spark).navaids
    schema = options.open_schema(spark, arguments)
    if arguments.store:
        store = TableStore(spark, arguments.store)
        changes = restatement.restate_stored_navaids(store, schema, navaids)
    else:
        changes = restatement.restate_navaids(schema, navaids)
    return changes.where("geography_level = 'All Geography'").orderBy(*changes.columns)


@_register_command(options.store)
def add_placeholders(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Add placeholder dimension members to a store so that orphaned facts are counted."""
    placeholders = repair.add_placeholders(TableStore(spark, arguments.store))
    return placeholders.groupBy("dimension").count()


@_register_command(
    option("dimension", choices=[table.name for table in DIMENSIONS]),
    option("--members", required=True, help="the arriving members, as Parquet"),
    options.store,
)
def admit_members(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Replace placeholders in a store with late-arriving dimension members."""
    (table,) = [table for table in DIMENSIONS if table.name == arguments.dimension]
    late_members = spark.read.parquet(arguments.members)
    replaced = repair.replace_placeholders(
        TableStore(spark, arguments.store), table, late_members
    )
    return replaced.selectExpr("count(*) AS members_admitted")


@_register_command(options.delivery, options.store)
def merge_passengers(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Add a delivery's new passengers to the dimension in a store."""
    flights = options.build_delivery_files(arguments).open(spark).flights
    new_passengers = incremental.merge_passengers(
        TableStore(spark, arguments.store), flights
    )
    return new_passengers.selectExpr("count(*) AS passengers_added")


@_register_command(options.delivery, options.store)
def upsert_airports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Upsert the latest airport records into a store's airport dimension."""
    airports = options.build_delivery_files(arguments).open(spark).airports
    changes = incremental.upsert_airports(TableStore(spark, arguments.store), airports)
    return changes.groupBy("action").count()


@_register_command(options.delivery, options.store)
def update_time_cube(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Merge complete monthly deliveries of flight records into a store's time cube."""
    flights = options.build_delivery_files(arguments).open(spark).flights
    return time_cube.merge_monthly_deliveries(
        TableStore(spark, arguments.store), flights
    )


@_register_command(options.stream, options.delivery)
def stream_ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Clean and enrich streaming flight records; --input provides the other four sources."""
    flights, store = _open_stream(spark, arguments, RAW_FLIGHTS)
    lookups = Lookups.from_delivery(options.build_delivery_files(arguments).open(spark))
    ingest.ingest_flights(
        flights, lookups, store, arguments.interval
    ).awaitTermination()


@_register_command(options.stream)
def stream_monthly_status(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain running status counts per departure month."""
    flights, store = _open_stream(spark, arguments, RAW_FLIGHTS)
    monitors.count_monthly_status(flights, store, arguments.interval).awaitTermination()


@_register_command(options.stream, options.delivery)
def stream_matches(spark: SparkSession, arguments: Namespace) -> None:
    """Monitor daily lookup match rates; --input provides the airports and navaids."""
    flights, store = _open_stream(spark, arguments, RAW_FLIGHTS)
    delivery = options.build_delivery_files(arguments).open(spark)
    monitors.monitor_matches(
        flights, delivery.airports, delivery.navaids, store, arguments.interval
    ).awaitTermination()


@_register_command(options.stream)
def stream_passengers(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert passengers from streaming flight records into a passenger dimension."""
    flights, store = _open_stream(spark, arguments, RAW_FLIGHTS)
    passengers.upsert_passenger_dimension(
        flights, store, arguments.interval
    ).awaitTermination()


@_register_command(options.stream, options.star, options.mining)
def stream_rules(spark: SparkSession, arguments: Namespace) -> None:
    """Update status rules from streaming facts, using the star schema's dimensions."""
    facts, store = _open_stream(spark, arguments, FACT)
    star = options.load_star(spark, arguments)
    miner = options.build_rule_miner(arguments)
    rules.maintain_status_rules(
        facts, star, store, miner, arguments.interval
    ).awaitTermination()


@_register_command(option("table", help="a table of the store"), options.store)
def show(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the current rows of a table in a store."""
    store = TableStore(spark, arguments.store)
    if arguments.table == passengers.LIVE_PASSENGERS:
        return passengers.read_passengers(store)
    return store.read(arguments.table)


@_register_command(options.store)
def list_unused(spark: SparkSession, arguments: Namespace) -> None:
    """List the folders in a store that its current tables no longer reference."""
    for folder in TableStore(spark, arguments.store).unused_folders():
        print(folder)


@_register_command(options.schema)
def list_replaced(spark: SparkSession, arguments: Namespace) -> None:
    """List a schema's superseded and uncommitted table versions, with their locations."""
    for name, folder in options.open_schema(spark, arguments).unused_tables().items():
        print(name, folder)


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with raw_*.parquet and dw_*.parquet"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(fn)}" for name, fn in QUERIES.items()
    )


@_register_command(_query_options)
def query(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run one named report, audit or other query on a data folder."""
    result = QUERIES[arguments.name](spark, arguments.data)
    if not arguments.output:
        return result
    result.write.parquet(arguments.output)
    return None


def _build_rule_exporter(arguments: Namespace) -> Callable[[DataFrame], DataFrame]:
    return partial(
        mining.export_rules,
        output=arguments.output,
        miner=options.build_rule_miner(arguments),
        top_k=arguments.top_rules,
        byte_order_mark=arguments.byte_order_mark,
    )


def _open_stream(
    spark: SparkSession, arguments: Namespace, table: Table
) -> tuple[DataFrame, TableStore]:
    stream = read_parquet_stream(
        spark, arguments.arrivals, table, arguments.files_per_batch
    )
    return stream, TableStore(spark, arguments.store)
