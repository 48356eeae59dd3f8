"""Ingest tweets with a durable per-batch progress log."""

import logging
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull
from pyspark.sql.types import StructType

from feedloom.operators.frames import create_small_dataframe
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.batches import BatchTable
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger, for_each_new_batch

log = logging.getLogger(__name__)

TWEETS_TABLE = "ingested_tweets"
LOG_TABLE = "ingest_progress"
LOG_SCHEMA = "rows_read bigint, rows_written bigint, rows_per_second double"


def ingest_with_progress(
    feed: DataFrame, workspace: Workspace, trigger: Trigger = LIVE_TRIGGER
) -> DataFrame:
    """Append flattened tweets to ``ingested_tweets`` and return ``ingest_progress``, with one row per batch.

    The log entry is written as the last step of each batch. Unlike listener events, entries
    cannot be lost or duplicated if the job is interrupted.
    """
    tweets = BatchTable(workspace, TWEETS_TABLE, flatten_tweets(feed).schema)
    progress = BatchTable(workspace, LOG_TABLE, StructType.fromDDL(LOG_SCHEMA))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        observation = Observation()
        already_written = tweets.holds(batch_id)
        rows_written = tweets.append(
            flatten_tweets(batch.observe(observation, count("*").alias("rows"))),
            batch_id,
        )
        rows_read = batch.count() if already_written else observation.get["rows"]
        entry = (rows_read, rows_written, rows_read / (time.monotonic() - start_time))
        log.info(
            "batch %d: read %d messages, wrote %d tweets, %.0f messages per second",
            batch_id,
            *entry
        )
        progress.append(
            create_small_dataframe(workspace.spark, [entry], LOG_SCHEMA), batch_id
        )

    for_each_new_batch(
        feed.select("message_id", "payload"),
        progress,
        workspace.checkpoint(LOG_TABLE),
        trigger,
        ingest_batch,
    )
    return progress.read()


def summarize_progress(progress: DataFrame) -> DataFrame:
    """Return one row with total messages read, tweets written, non-empty batches and the largest batch size."""
    return progress.agg(
        zeroifnull(F.sum("rows_read")).alias("input_rows"),
        zeroifnull(F.sum("rows_written")).alias("tweet_rows"),
        count_if(col("rows_read") > 0).alias("n_batches"),
        zeroifnull(F.max("rows_read")).alias("largest_batch"),
    )
