"""The command decorator, shared CLI options and the context that resolves them to job inputs."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.default_keywords import default_term_lists
from feedloom.sources.feeds import (
    AI_TOPIC,
    MIXED_TOPIC,
    json_lines_stream,
    kafka_feed,
    parquet_stream,
)
from feedloom.sources.jdbc import Database
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.workspace import Workspace
from feedloom.streaming.ingest import BRONZE_TWEETS
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger

Option = Callable[[ArgumentParser], object]

KAFKA_SCHEME = "kafka://"
JSON_PREFIX = "json:"


class Invocation:
    """A command's execution context: the Spark session, parsed ``options`` and the inputs they refer to."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace set by ``--workspace`` and ``--database``; streaming jobs can mirror to ``--jdbc-url``."""
        mirror_db = (
            self.jdbc
            if "is_mirrored" in self.options and self.options.jdbc_url
            else None
        )
        return Workspace(
            self.spark, self.options.workspace, self.options.database, mirror_db
        )

    @property
    def trigger(self) -> Trigger:
        """The streaming trigger set by ``--interval``, ``--drain`` and ``--time-limit``."""
        return Trigger(
            None if self.options.drain else self.options.interval,
            self.options.time_limit,
        )

    @property
    def jdbc(self) -> Database:
        """The JDBC database set by ``--jdbc-url`` and ``--jdbc-properties``."""
        props_path = self.options.jdbc_properties
        return Database(
            self.options.jdbc_url,
            json.loads(props_path.read_text()) if props_path else {},
        )

    def table(self, option_name: str) -> DataFrame:
        """Read the path given by an option as Parquet, or as CSV with a header if it ends in ``.csv``."""
        path = getattr(self.options, option_name)
        if path.endswith(".csv"):
            return self.spark.read.csv(path, header=True, inferSchema=True, escape='"')
        return self.spark.read.parquet(path)

    def keywords(self) -> DataFrame:
        """Read the keyword lists from ``--keywords``, defaulting to the built-in lists."""
        return (
            self.table("keywords")
            if self.options.keywords
            else default_term_lists(self.spark)
        )

    def feed(
        self, default_topics: Sequence[str] = (AI_TOPIC, MIXED_TOPIC)
    ) -> DataFrame:
        """Return a streaming DataFrame of messages from ``--feed``."""
        source = self.options.feed
        batch_limit = self.options.batch_limit
        if source.startswith(JSON_PREFIX):
            return json_lines_stream(
                self.spark, source.removeprefix(JSON_PREFIX), batch_limit
            )
        if not source.startswith(KAFKA_SCHEME):
            return parquet_stream(self.spark, source, files_per_batch=batch_limit)
        brokers, _, topics_csv = source.removeprefix(KAFKA_SCHEME).partition("/")
        topics = topics_csv.split(",") if topics_csv else default_topics
        options = self.options
        return kafka_feed(
            self.spark,
            brokers,
            topics,
            options.starting_offsets,
            batch_limit,
            not options.allow_data_loss,
        )

    def ordered_feed(self, key: str, job_name: str) -> tuple[DataFrame, Trigger]:
        """Return the feed and its trigger. With ``--replay``, stream an archive in ascending ranges of ``key``."""
        if not self.options.replay:
            return self.feed(), self.trigger
        replay = Replay(
            self.table("feed"),
            key,
            self.workspace.path("replays", job_name),
            max_rows=self.options.batch_limit,
        )
        return replay.stream(), replace(
            replay.trigger, time_limit=self.options.time_limit
        )

    def tweets(self) -> DataFrame:
        """Return a streaming DataFrame of flattened tweets from ``--feed`` or ``--bronze``."""
        if self.options.feed:
            return flatten_tweets(self.feed(), "received_at")
        bronze_dir = self.options.bronze or self.workspace.path(BRONZE_TWEETS)
        return parquet_stream(
            self.spark, bronze_dir, files_per_batch=self.options.batch_limit
        )


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that runs a job."""

    name: str
    summary: str
    options: Sequence[Option]
    run: Callable[[Invocation], DataFrame | None]


def command(*options: Option) -> Callable[[Callable], Command]:
    """Decorate a function as a command with these options; its name and docstring set the command name and help."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def option(flag: str, description: str, **kwargs) -> Option:
    """Define an option, forwarding ``kwargs`` to ``ArgumentParser.add_argument``."""
    if "default" in kwargs:
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def table_option(flag: str, description: str) -> Option:
    """Define a required table path option, read by ``Invocation.table``."""
    return option(flag, f"table of {description}", required=True, metavar="PATH")


def in_workspace(parser: ArgumentParser) -> None:
    """Add the options used by ``Invocation.workspace``."""
    parser.add_argument(
        "--workspace",
        required=True,
        metavar="FOLDER",
        help="holds the lake, tables and models",
    )
    parser.add_argument(
        "--database",
        default="feedloom",
        help="its database in the catalog (default: %(default)s)",
    )


def trigger_options(default: Trigger = LIVE_TRIGGER) -> Option:
    """Define the options used by ``Invocation.trigger``."""

    def add_arguments(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--interval",
            default=default.interval,
            help="time between batches (default: %(default)s)",
        )
        parser.add_argument(
            "--drain", action="store_true", help="work off the waiting input, then stop"
        )
        parser.add_argument(
            "--time-limit", type=float, metavar="SECONDS", help="stop after this time"
        )

    return add_arguments


def feed_options(required: bool = True, or_bronze: bool = False) -> Option:
    """Define the options used by ``Invocation.feed`` and, with ``or_bronze``, ``Invocation.tweets``."""

    def add_arguments(parser: ArgumentParser) -> None:
        source_group = parser.add_mutually_exclusive_group(required=required)
        source_group.add_argument(
            "--feed",
            help="kafka://HOST:PORT[/TOPIC,...], json:FOLDER or a Parquet folder",
        )
        if or_bronze:
            source_group.add_argument(
                "--bronze",
                nargs="?",
                const="",
                metavar="FOLDER",
                help="follow the bronze lake",
            )
        parser.add_argument(
            "--starting-offsets",
            default="latest",
            help="where a new job starts in Kafka",
        )
        parser.add_argument(
            "--allow-data-loss",
            action="store_true",
            help="go on if Kafka has dropped unread messages",
        )
        parser.add_argument(
            "--batch-limit",
            type=int,
            metavar="N",
            help="most Kafka messages, or files, per batch",
        )

    return add_arguments


def jdbc_options(description: str, required: bool = False) -> Option:
    """Define the options used by ``Invocation.jdbc``."""

    def add_arguments(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--jdbc-url", required=required, metavar="URL", help=description
        )
        parser.add_argument(
            "--jdbc-properties",
            type=Path,
            metavar="FILE",
            help="JSON with user, password and so on",
        )

    return add_arguments


def mirrored(parser: ArgumentParser) -> None:
    """Add the options for mirroring each micro-batch of a streaming job to a JDBC database."""
    jdbc_options("also write each batch to this database, for a dashboard")(parser)
    parser.set_defaults(is_mirrored=True)


REPLAY = option(
    "--replay",
    "the feed is a finished Parquet archive: read it in order, then stop",
    action="store_true",
)
KEYWORDS = option(
    "--keywords",
    "table of term and list_name, instead of the built-in lists",
    metavar="PATH",
)
NAMES = table_option(
    "--names", "term and list_name, with the lists PERSON, ORG, GPE and DATE"
)
LEXICON = table_option("--lexicon", "word, lemma and is_stop")
EDITS = table_option("--edits", "edit_id, row_id, choice and edited_at")
VERSION = option(
    "--version", "the number of the dataset and its model", type=int, default=0
)
OVERWRITE = option(
    "--overwrite", "replace existing outputs instead of refusing", action="store_true"
)
PAGE = option("--page", "the page, from 1", type=int, default=1)
KAFKA = option(
    "--kafka",
    "publish to these brokers instead of a folder in the workspace",
    metavar="HOST:PORT",
)
