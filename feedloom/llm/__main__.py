"""Run a corpus report from the command line: ``python -m feedloom.llm NAME DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.llm import queries
from feedloom.session import build_session
from feedloom.sources.files import ensure_paths_absent, write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report on a directory of tables and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        "python -m feedloom.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for report in queries.REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="a folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"feedloom {args.report.__name__}"
    )
    ensure_paths_absent(spark, args.output)
    write_parquet(args.report(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
