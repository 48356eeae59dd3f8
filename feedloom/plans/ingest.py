"""Ingestion plans for the raw tweet feed."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from feedloom.operators.frames import run_concurrently
from feedloom.plans import sql
from feedloom.sources.feeds import stream_table, throttled_stream
from feedloom.sources.files import read_dumps, read_table, write_parquet
from feedloom.sources.tweets import FLAT_COLUMNS, flatten_tweets
from feedloom.storage.batches import BatchFolder
from feedloom.storage.workspace import Workspace
from feedloom.streaming.collection import DEFAULT_TWEET_LIMIT, collect_tweets
from feedloom.streaming.ingest import dump_tweets, dump_unique_tweets, preview_tweets
from feedloom.streaming.progress import ingest_with_progress, summarize_progress
from feedloom.streaming.replay import Replay
from feedloom.streaming.routing import route_feed
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER


def tweet_bronze_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw tweet JSON into the bronze layer and return the flattened, cleaned and hashed rows."""
    feed = stream_table(spark, data_dir, "tweet_messages")
    return dump_tweets(feed, Workspace.scratch(spark), AVAILABLE_NOW_TRIGGER).select(
        "message_id", *FLAT_COLUMNS
    )


_FULL_TEXT_SQL = """regexp_replace(coalesce(
    nullif(body ->> '$.extended_tweet.full_text', ''),
    nullif(body ->> '$.retweeted_status.extended_tweet.full_text', ''),
    body ->> '$.text', ''), '[\\r\\n]', '', 'g')"""

FLAT_MESSAGES_SQL = f"""
SELECT *, body ->> '$.id_str' AS id_str, body ->> '$.created_at' AS created_at,
       regexp_replace(body ->> '$.source', '<[^>]*>', '', 'g') AS source, {sql.strip_whitespace(_FULL_TEXT_SQL)} AS text,
       [link ->> 'expanded_url' FOR link IN (body -> '$.entities.urls')::JSON[]] AS expanded_url,
       [link ->> 'media_url_https' FOR link IN (body -> '$.entities.media')::JSON[]] AS media_url_https
FROM {sql.json_objects("tweet_messages")} WHERE (body ->> '$.id_str') IS NOT NULL"""

BRONZE_TWEETS_SQL = f"""
SELECT message_id, id_str, created_at, source, text, expanded_url, media_url_https, sha256(text) AS hash
FROM ({FLAT_MESSAGES_SQL})"""


def tweet_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route English tweets from the feed to the AI and mixed topics by keyword."""
    workspace = Workspace.scratch(spark)
    feed = stream_table(spark, data_dir, "tweet_messages")
    topic_sink = BatchFolder(
        spark, workspace.path("topics", "tweets"), feed.schema, partition_by=("topic",)
    )
    route_feed(
        feed,
        read_table(spark, data_dir, "term_lists"),
        workspace,
        topic_sink,
        AVAILABLE_NOW_TRIGGER,
    )
    return topic_sink.read().select("message_id", "topic", "payload")


ROUTED_MESSAGES_SQL = f"""
WITH english AS (FROM ({FLAT_MESSAGES_SQL}) WHERE (body ->> '$.lang') = 'en')
SELECT message_id, 'ai_tweets_topic' AS topic, payload FROM english WHERE {sql.matches_list("text", "ai")}
UNION ALL
SELECT message_id, 'mix_tweets_topic', payload FROM english
WHERE {sql.matches_list("text", "ai", "lookalike", "general")}"""


def tweet_budgeted_table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect two raw datasets from the feed: run 0 limited to 50,000 tweets and trial run 1 limited to 100."""
    workspace = Workspace.scratch(spark)
    messages = read_table(spark, data_dir, "tweet_messages")

    def collect_dataset(run_id: int, tweet_limit: int) -> DataFrame:
        replay = Replay(
            messages,
            "message_id",
            workspace.path("replays", str(run_id)),
            first_rows=2 * tweet_limit,
        )
        collected_df = collect_tweets(
            replay.stream(), workspace, run_id, tweet_limit, replay.trigger
        )
        return collected_df.withColumn("run_id", lit(run_id))

    full_df, trial_df = run_concurrently(
        spark,
        [
            partial(collect_dataset, 0, DEFAULT_TWEET_LIMIT),
            partial(collect_dataset, 1, 100),
        ],
    )
    return full_df.union(trial_df).select(
        "run_id", "message_id", "topic", "id_str", "text"
    )


BUDGETED_TWEETS_SQL = f"""
WITH queued AS (
    SELECT message_id, topic, id_str, text, row_number() OVER (PARTITION BY topic ORDER BY message_id) AS place,
           count(*) FILTER (topic = 'mix_tweets_topic') OVER () AS n_mixed
    FROM ({FLAT_MESSAGES_SQL})
), runs AS (SELECT *, unnest([0, 1]) AS run_id, unnest([50000, 100]) AS budget FROM queued)
SELECT run_id, message_id, topic, id_str, text FROM runs
WHERE place <= CASE topic WHEN 'mix_tweets_topic' THEN budget // 2
                          WHEN 'ai_tweets_topic' THEN budget - least(n_mixed, budget // 2) END"""


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 flattened tweets of each micro-batch, with the batch ID."""
    return preview_tweets(
        stream_table(spark, data_dir, "tweet_messages"),
        Workspace.scratch(spark),
        AVAILABLE_NOW_TRIGGER,
    )


def stream_dedup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered tweets using bounded state and return the output row count per tweet ID."""
    workspace = Workspace.scratch(spark)
    replay = Replay(
        read_table(spark, data_dir, "tweet_messages"),
        "received_at",
        workspace.path("replay"),
    )
    deduplicated_df = dump_unique_tweets(replay.stream(), workspace, replay.trigger)
    return deduplicated_df.groupBy("id_str").agg(count("*").alias("times_kept"))


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed backlog, at most a third per micro-batch, and return totals from the progress log."""
    workspace = Workspace.scratch(spark)
    backlog = read_table(spark, data_dir, "tweet_messages")
    feed = throttled_stream(
        backlog, workspace.path("backlog"), max(math.ceil(backlog.count() / 3), 1)
    )
    return summarize_progress(
        ingest_with_progress(feed, workspace, AVAILABLE_NOW_TRIGGER)
    )


def lake_folder_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored and feed tweets to Parquet, then read both as one dataset, merging their schemas."""
    workspace = Workspace.scratch(spark)
    older_path = workspace.path("dumps", "older")
    newer_path = workspace.path("dumps", "newer")
    write_parquet(read_table(spark, data_dir, "tweets"), older_path)
    write_parquet(
        flatten_tweets(
            read_table(spark, data_dir, "tweet_messages", use_all_cores=True)
        ),
        newer_path,
    )
    return read_dumps(spark, older_path, newer_path).select(
        "row_id", "message_id", *FLAT_COLUMNS
    )


DUMPS_UNION_SQL = f"""
SELECT row_id, message_id, id_str, created_at, source, text, expanded_url, media_url_https, hash
FROM (FROM tweets UNION ALL BY NAME {BRONZE_TWEETS_SQL})"""
