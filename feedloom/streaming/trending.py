"""Track trending hashtags in a tweet stream using exact running counts or a fixed-size sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, explode_outer, expr, inline

from feedloom.functions.text import NO_TAGS, hashtags
from feedloom.operators.ranking import top_ranked
from feedloom.storage.upserts import UpsertTable, read_current_table
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger, sync_aggregate_to_table

COUNTS_TABLE = "trending_hashtags"
TOP_TABLE = "top_hashtags"
SKETCH_TABLE = "dominant_hashtags"


def count_hashtags(tweets: DataFrame) -> DataFrame:
    """Count occurrences per hashtag in a table or stream. Tweets without hashtags are counted under ``no tags``."""
    tags = tweets.select(explode_outer(hashtags(col("text"))).alias("hashtag"))
    return tags.fillna(NO_TAGS).groupBy("hashtag").count()


def track_hashtags(
    tweets: DataFrame, workspace: Workspace, trigger: Trigger = LIVE_TRIGGER
) -> DataFrame:
    """Maintain exact counts for all hashtags in ``trending_hashtags`` and return the table.

    Each batch writes only the counts it changed. State grows with the number of distinct
    hashtags; use ``track_dominant_hashtags`` if it would grow too large. If the workspace
    has a ``mirror``, each batch overwrites the mirror's ``top_hashtags`` table.
    """

    def publish_top_hashtags() -> None:
        if workspace.mirror:
            workspace.mirror.write(top_hashtags(workspace), TOP_TABLE, "replace")

    counts = count_hashtags(tweets)
    table = UpsertTable(workspace, COUNTS_TABLE, "hashtag", counts.schema)
    sync_aggregate_to_table(
        counts,
        table,
        workspace.checkpoint(COUNTS_TABLE),
        trigger,
        after_batch=publish_top_hashtags,
    )
    return table.read()


def top_hashtags(workspace: Workspace, k: int = 20) -> DataFrame:
    """Return the top ``k`` hashtags for the dashboard from the stored counts."""
    counts = read_current_table(workspace, COUNTS_TABLE)
    return top_ranked(
        counts.where(col("hashtag") != NO_TAGS), [desc("count"), "hashtag"], k
    )


def track_dominant_hashtags(
    tweets: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    min_share: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Track hashtags with at least ``min_share`` of all occurrences (heavy hitters) in ``dominant_hashtags``.

    State consists of one frequent-items sketch and the exact ``total``. Each ``estimate`` is
    off by at most ``error`` times the total, and the threshold is lowered by that margin
    to avoid false negatives.
    """
    threshold = min_share - error
    # The sketch's error is below 3.5 divided by the number of items that it tracks.
    top_items = expr(
        f"approx_top_k(hashtag, {math.ceil(1 / (threshold - error))}, {math.ceil(3.5 / error)})"
    )
    heavy_hitters = (
        tweets.select(explode(hashtags(col("text"))).alias("hashtag"))
        .agg(top_items.alias("leaders"), count("*").alias("total"))
        .select(inline("leaders").alias("hashtag", "estimate"), "total")
        .where(col("estimate") >= col("total") * threshold)
    )
    table = UpsertTable(workspace, SKETCH_TABLE, "hashtag", heavy_hitters.schema)
    sync_aggregate_to_table(
        heavy_hitters,
        table,
        workspace.checkpoint(SKETCH_TABLE),
        trigger,
        mode="complete",
    )
    return table.read()
