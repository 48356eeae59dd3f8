"""Collect a fixed-size raw dataset from the two tweet topics."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedloom.jobs.raw_tables import raw_table_name
from feedloom.operators.ranking import KeyOrder
from feedloom.sources.feeds import AI_TOPIC, MIXED_TOPIC
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.batches import BatchTable
from feedloom.storage.folders import materialize
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger, run

DEFAULT_TWEET_LIMIT = 50_000


def collect_tweets(
    feed: DataFrame,
    workspace: Workspace,
    run_id: int,
    limit: int = DEFAULT_TWEET_LIMIT,
    trigger: Trigger = LIVE_TRIGGER,
) -> DataFrame:
    """Ingest up to ``limit`` of the earliest tweets into ``raw_tweet_dataset_<run_id>`` and return the table.

    The mixed topic supplies half of the rows and the AI topic the rest, so both classes are
    well represented. A phase ends early if its topic is exhausted. The remaining capacity is
    computed from the table's row count, so restarts never exceed the limit.
    Batches are processed in arrival order; use ``Replay`` to stream an archive in ID order.
    """
    table = BatchTable(
        workspace, raw_table_name(run_id), flatten_tweets(feed, "topic").schema
    )
    phase_targets = {MIXED_TOPIC: limit // 2, AI_TOPIC: limit}
    for phase, (topic, target_rows) in enumerate(phase_targets.items()):
        messages = feed.where(col("topic") == topic).select(
            "message_id", "topic", "payload"
        )
        checkpoint = workspace.checkpoint(f"{raw_table_name(run_id)}_{topic}")
        _ingest_until_target(
            table, messages, target_rows, phase, len(phase_targets), checkpoint, trigger
        )
    return table.read()


def get_earliest_tweets(
    messages: DataFrame, limit: int, *extra_columns: str
) -> DataFrame:
    """Return up to ``limit`` flattened tweets with the lowest ``message_id``.

    Parses only roughly as many messages as needed, regardless of the batch size.
    """
    # Every scan of a micro-batch reads all of its columns, so materialize the IDs first.
    ids = materialize(messages.select("message_id"))
    if ids.count() <= limit:
        return flatten_tweets(messages, *extra_columns)
    ordered_ids = KeyOrder(ids, "message_id")
    scan_limit = 2 * limit
    while True:
        candidates = messages.where(ordered_ids.covering(1, scan_limit))
        tweets = KeyOrder(
            materialize(flatten_tweets(candidates, *extra_columns)), "message_id"
        )
        if tweets.total >= limit or scan_limit >= ordered_ids.total:
            return tweets.first(limit)
        scan_limit *= 4


def _ingest_until_target(
    table: BatchTable,
    messages: DataFrame,
    target_rows: int,
    phase: int,
    n_phases: int,
    checkpoint: str,
    trigger: Trigger,
) -> None:
    remaining_rows, target_reached = (
        target_rows - table.read().count(),
        threading.Event(),
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal remaining_rows
        # Batch IDs start at 0 in every phase, so interleave them to keep them unique in the table.
        table_batch_id = batch_id * n_phases + phase
        if remaining_rows > 0 and not table.holds(table_batch_id):
            remaining_rows -= table.append(
                get_earliest_tweets(batch, remaining_rows, "topic"), table_batch_id
            )
        if remaining_rows <= 0:
            target_reached.set()

    if remaining_rows > 0:
        run(
            messages.writeStream.foreachBatch(ingest_batch),
            checkpoint,
            trigger,
            until=target_reached.is_set,
        )
