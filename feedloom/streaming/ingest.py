"""Ingest raw feeds into the bronze layer, and audit or preview their contents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from feedloom.sources.json_records import is_json_object, parse_payloads
from feedloom.sources.news import flatten_news
from feedloom.sources.tweets import TWEET_SCHEMA, flatten_tweets
from feedloom.storage.batches import BatchFolder, BatchTable
from feedloom.storage.upserts import UpsertTable
from feedloom.storage.workspace import Workspace
from feedloom.streaming.collection import get_earliest_tweets
from feedloom.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    append_batches,
    append_to_lake,
    for_each_new_batch,
    create_lake_writer,
    run_all,
)

BRONZE_TWEETS = "lake/bronze/tweets"
BRONZE_NEWS = "lake/bronze/news"
UNIQUE_TWEETS = "lake/bronze/unique_tweets"
REJECTED_TWEETS = "rejected/tweets"
RECENT_IDS_TABLE = "recent_tweet_ids"

REDELIVERY_WINDOW = "10 minutes"

_REJECTED_SCHEMA = "message_id bigint, payload string, reason string"


def dump_tweets(
    feed: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    folder: str | None = None,
    set_aside: bool = False,
) -> DataFrame:
    """Append flattened tweets, with ``received_at``, to the bronze layer and return all stored tweets.

    Writing to a custom ``folder`` runs as a separate job with its checkpoint in that folder. With ``set_aside``,
    a second query on the feed quarantines unparseable payloads; see ``read_rejected_payloads``.
    """
    tweets = flatten_tweets(feed, "received_at")
    output_path = folder or workspace.path(BRONZE_TWEETS)
    outputs = {
        f"{folder}/_checkpoint" if folder else workspace.checkpoint("bronze_tweets"): (
            tweets,
            output_path,
        )
    }
    if set_aside:
        outputs[workspace.checkpoint("rejected_tweets")] = _select_unparsed_payloads(
            feed
        ), workspace.path(REJECTED_TWEETS)
    run_all(
        {
            checkpoint: create_lake_writer(*output, checkpoint)
            for checkpoint, output in outputs.items()
        },
        trigger,
    )
    return workspace.spark.read.schema(tweets.schema).parquet(output_path)


def read_rejected_payloads(workspace: Workspace) -> DataFrame:
    """Return the quarantined raw payloads with their ``reason``: ``broken``, or valid but ``oversized``."""
    return workspace.spark.read.schema(_REJECTED_SCHEMA).parquet(
        workspace.path(REJECTED_TWEETS)
    )


def _select_unparsed_payloads(feed: DataFrame) -> DataFrame:
    failed = parse_payloads(feed.dropna(subset="payload"), TWEET_SCHEMA, "tweet").where(
        col("tweet").isNull()
    )
    reason = when(is_json_object(col("payload")), "oversized").otherwise("broken")
    return failed.select("message_id", "payload", reason.alias("reason"))


def dump_news(
    feed: DataFrame, workspace: Workspace, trigger: Trigger = LIVE_TRIGGER
) -> DataFrame:
    """Append one row per news message to the bronze layer and return all stored news."""
    return append_to_lake(
        flatten_news(feed),
        workspace.path(BRONZE_NEWS),
        workspace.checkpoint("bronze_news"),
        trigger,
    )


def dump_unique_tweets(
    feed: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    dedup_window: str = REDELIVERY_WINDOW,
) -> DataFrame:
    """Ingest tweets like ``dump_tweets``, but deduplicate on ``id_str`` and write to a separate folder.

    Each batch is reduced to the earliest message per ID before the shuffle, then anti-joined with
    ``recent_tweet_ids``. An ID is evicted from that table once it is more than ``dedup_window`` older than
    every new tweet in a batch, based on the broker timestamp ``received_at``. Eviction therefore follows the
    feed's slowest partition and, unlike with a watermark, new tweets are never dropped for arriving late.
    """
    tweets = flatten_tweets(feed, "received_at")
    sink = BatchFolder(workspace.spark, workspace.path(UNIQUE_TWEETS), tweets.schema)
    recent_ids = UpsertTable(
        workspace,
        RECENT_IDS_TABLE,
        "id_str",
        tweets.select("id_str", "received_at").schema,
    )
    earliest = min_by(
        struct(*tweets.columns), struct("received_at", "message_id")
    ).alias("first")

    def write_deduplicated_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy("id_str").agg(earliest).select("first.*")
        sink.append(deduplicated.join(recent_ids.read(), "id_str", "anti"), batch_id)
        new_ids = sink.batch(batch_id).select("id_str", "received_at")
        cutoff = new_ids.agg(F.min("received_at")).scalar() - expr(
            f"INTERVAL {dedup_window}"
        )
        retained_ids = recent_ids.read().where(
            coalesce(col("received_at") >= cutoff, lit(True))
        )
        recent_ids.replace(retained_ids.unionByName(new_ids), batch_id)

    for_each_new_batch(
        tweets,
        recent_ids,
        workspace.checkpoint("unique_tweets"),
        trigger,
        write_deduplicated_batch,
    )
    return sink.read()


def audit_payloads(
    payloads: DataFrame, workspace: Workspace, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> DataFrame:
    """Classify every payload and return one row with counts of all records, broken records, tweets and notices."""
    is_object = col("tweet").isNotNull()
    has_id = col("tweet.id_str").isNotNull()
    conditions = {
        "n_records": lit(True),
        "n_broken": ~is_object,
        "n_tweets": has_id,
        "n_notices": is_object & ~has_id,
    }

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.agg(*[zeroifnull(F.sum(name)).alias(name) for name in conditions])

    parsed = parse_payloads(payloads, TWEET_SCHEMA, "tweet")
    flags = parsed.select(
        *[
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ]
    )
    table = BatchTable(workspace, "payload_audit", flags.schema)
    append_batches(
        flags, table, workspace.checkpoint("payload_audit"), trigger, sum_counts
    )
    return sum_counts(table.read())


def preview_tweets(
    feed: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    n_rows: int = 50,
    show: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Append the first ``n_rows`` flattened tweets of each batch to ``tweet_preview`` and pass them to ``show``."""
    table = BatchTable(workspace, "tweet_preview", flatten_tweets(feed).schema)

    def preview_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(get_earliest_tweets(batch, n_rows), batch_id)
        if show:
            show(table.batch(batch_id).orderBy("message_id"))

    messages = feed.select("message_id", "payload")
    for_each_new_batch(
        messages, table, workspace.checkpoint("tweet_preview"), trigger, preview_batch
    )
    return table.read()
