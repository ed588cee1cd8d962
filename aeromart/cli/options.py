"""Shared CLI option groups, and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from aeromart.jobs.incremental import read_stored_star
from aeromart.jobs.load import catalog_star, exported_star
from aeromart.operators.rules import RuleMiner
from aeromart.plans.mining.baskets import STATUS_MINER, TOP_RULES
from aeromart.plans.reports.questions import ReportSettings
from aeromart.plans.star import Star
from aeromart.sources.catalog import CatalogSchema
from aeromart.sources.delivery import SOURCE_FORMATS, DeliveryFiles
from aeromart.sources.store import TableStore

Options = Callable[[ArgumentParser], object]


def option(*flags: str, **kwargs: object) -> Options:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def name_and_count(text: str) -> tuple[str, int]:
    name, count = key_value(text)
    return name, int(count)


def key_value_option(flag: str, metavar: str, description: str) -> Options:
    return option(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=description,
    )


output = option("--output", required=True, help="folder to write to")
store = option(
    "--store", required=True, help="folder of the incrementally maintained tables"
)
delivery_id = option(
    "--delivery-id", required=True, help="a name under which it loads only once"
)
strict_dates = option(
    "--strict-dates", action="store_true", help="stop on an unreadable date"
)
byte_order_mark = option(
    "--byte-order-mark", action="store_true", help="mark CSV files as UTF-8"
)
single_line = option(
    "--single-line", action="store_true", help="CSV values hold no line breaks"
)
source_paths = key_value_option(
    "--source", "NAME=PATH", "another place for one source, such as flights"
)
top_rules = option(
    "--top-rules", type=int, default=TOP_RULES, help="non-redundant rules to report"
)


def session(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("Spark")
    group.add_argument("--master", help="master URL; leave out under spark-submit")
    key_value_option("--conf", "KEY=VALUE", "a Spark setting")(group)
    group.add_argument("--show", type=int, default=50, help="result rows to print")


def delivery(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("raw sources")
    group.add_argument(
        "--input", required=True, help="folder with raw_flights.<format> and so on"
    )
    group.add_argument("--input-format", choices=SOURCE_FORMATS, default="parquet")
    source_paths(group)
    single_line(group)
    group.add_argument(
        "--landed", metavar="SCHEMA", help="--input locates these landed tables"
    )


def damaged_records(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("damaged records").add_mutually_exclusive_group()
    group.add_argument("--strict", action="store_true", help="stop on the first")
    description = "set them aside, unless they are more than this share of a source"
    group.add_argument("--reject-up-to", type=float, metavar="SHARE", help=description)


def build_delivery_files(arguments: Namespace) -> DeliveryFiles:
    return DeliveryFiles(
        arguments.input,
        arguments.input_format,
        dict(arguments.source),
        not arguments.single_line,
        arguments.landed,
    )


def star(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("star schema").add_mutually_exclusive_group(
        required=required
    )
    group.add_argument("--star", help="folder with dw_fact.parquet and so on")
    group.add_argument(
        "--star-exports", help="folder with the CSV tables that the ETL job wrote"
    )
    group.add_argument("--star-schema", help="catalog schema with the star's tables")
    group.add_argument(
        "--star-store", help="folder of an incrementally maintained warehouse"
    )


def load_star(spark: SparkSession, arguments: Namespace) -> Star | None:
    if arguments.star_exports:
        return exported_star(spark, arguments.star_exports)
    if arguments.star_schema:
        return catalog_star(CatalogSchema(spark, arguments.star_schema))
    if arguments.star_store:
        return read_stored_star(TableStore(spark, arguments.star_store).snapshot())
    return Star.from_folder(spark, arguments.star) if arguments.star else None


def schema_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema", required=True, help="catalog schema, created if absent"
    )
    parser.add_argument(
        "--table-format", default="parquet", help="parquet, orc, delta and so on"
    )


def schema(parser: ArgumentParser) -> None:
    schema_name(parser)
    parser.add_argument(
        "--location", help="folder of the tables; else the catalog chooses"
    )


def open_schema(spark: SparkSession, arguments: Namespace) -> CatalogSchema:
    return CatalogSchema(
        spark, arguments.schema, arguments.location, arguments.table_format
    )


def reports(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("reports")
    defaults = ReportSettings()
    group.add_argument(
        "--top-k", type=int, default=defaults.top_k, help="places in a ranking"
    )
    group.add_argument(
        "--min-records",
        type=int,
        default=defaults.min_records,
        help="floor for ranking by rate",
    )


def build_report_settings(arguments: Namespace) -> ReportSettings:
    return ReportSettings(arguments.top_k, arguments.min_records)


def mining(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rule mining")
    group.add_argument(
        "--attributes", nargs="+", default=STATUS_MINER.attributes, metavar="COLUMN"
    )
    group.add_argument("--min-support", type=float, default=STATUS_MINER.min_support)
    group.add_argument(
        "--min-confidence", type=float, default=STATUS_MINER.min_confidence
    )
    group.add_argument("--max-items", type=int, default=STATUS_MINER.max_items)
    group.add_argument("--tolerance", type=float, default=STATUS_MINER.tolerance)


def build_rule_miner(arguments: Namespace) -> RuleMiner:
    return RuleMiner(
        tuple(arguments.attributes),
        arguments.min_support,
        arguments.min_confidence,
        arguments.max_items,
        arguments.tolerance,
    )


def stream(parser: ArgumentParser) -> None:
    store(parser)
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    group.add_argument("--files-per-batch", type=int)
    group.add_argument(
        "--interval", help='keep running, as in "1 minute"; else end when caught up'
    )
