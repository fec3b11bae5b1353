"""CLI for the corpus operators: ``python -m lapforge.llm QUERY --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from lapforge.llm import queries
from lapforge.runtime import build_session, scratch_space
from lapforge.sources.tables import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m lapforge.llm", description="Corpus operators on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--input", required=True, help="the folder that holds the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="where to save the rows"
            )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        write_parquet(args.query(spark, args.input), args.output)


if __name__ == "__main__":
    main()
