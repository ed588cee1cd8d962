"""Run one corpus query from the command line: ``python -m aeromart.llm --help``."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from aeromart.cli import options
from aeromart.llm.queries import QUERIES
from aeromart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "python -m aeromart.llm",
        description="Run one corpus query on a data folder.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and so on"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    options.session(parser)
    args = parser.parse_args(argv)

    spark = build_session(args.master, dict(args.conf))
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
