"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.cli import datasets, models, plans, streams, tables
from feedloom.cli.options import Command, Invocation
from feedloom.session import build_session
from feedloom.sources.files import write_parquet
from feedloom.storage.workspace import MissingTableError, OutputExistsError

COMMANDS = [
    member
    for module in (streams, datasets, models, tables, plans)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse a command and its options from ``argv``, defaulting to the process arguments."""
    parser = argparse.ArgumentParser(
        "feedloom", description="Turn tweet and news feeds into tables and models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for add_option in command.options:
            add_option(subparser)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result (default: 20)",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to a new Parquet folder instead",
        )
        subparser.set_defaults(command=command)
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command in the given Spark session and return its result, if any."""
    return options.command.run(Invocation(spark, options))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and status 1 if the output already exists or a table or model is missing."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"feedloom {options.command.name}"
    )
    try:
        result = execute(spark, options)
        if result is not None and options.output:
            write_parquet(result, options.output)
        elif result is not None and options.show:
            result.show(options.show, truncate=80)
    except (OutputExistsError, MissingTableError, FileNotFoundError) as error:
        sys.exit(f"feedloom: {error}")
