"""Command-line interface with one subcommand per job."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from aeromart.cli.commands import build_parser
from aeromart.errors import ConfigurationError, DataQualityError
from aeromart.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, print the first rows of its result, and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aeromart").setLevel(logging.INFO)
    spark = spark or build_session(arguments.master, dict(arguments.conf))
    try:
        result = arguments.run(spark, arguments)
    except (ConfigurationError, DataQualityError) as error:
        print(f"aeromart: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(arguments.show, truncate=100)
    return 0
