"""Maintain a table of links shared in AI tweets, each with the first tweet that shared it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, size, struct

from feedloom.operators.dictionary import INLINE_LIMIT
from feedloom.operators.keywords import AI, KeywordLists
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.folders import materialize
from feedloom.storage.upserts import UpsertTable
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import (
    LIVE_TRIGGER,
    Trigger,
    for_each_new_batch,
    sync_aggregate_to_table,
)

LINKS_TABLE = "ai_tweet_links"


def upsert_ai_links(
    feed: DataFrame,
    term_lists: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Upsert links from AI tweets into ``ai_tweet_links`` and return the table.

    Totals are a streaming aggregate, so each batch writes only its own links without reading the table.
    If the keyword list is too large to inline in the streaming query, it is joined with each batch instead,
    and the batch totals are merged with the stored rows.
    """
    keywords = KeywordLists(term_lists, [AI], inline_limit)
    tweets = flatten_tweets(feed, "received_at").where(size("expanded_url") > 0)
    tweets = tweets.select(
        "message_id", "received_at", "id_str", "text", "expanded_url"
    )
    table = UpsertTable(
        workspace, LINKS_TABLE, "url", _extract_link_occurrences(tweets).schema
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        links = _aggregate_links(
            _extract_link_occurrences(keywords.matching(batch, AI))
        )
        if table.holds(0):
            links = materialize(links)
            links = _aggregate_links(
                table.read().join(links, "url", "semi").unionByName(links)
            )
        table.upsert(links, batch_id)

    if keywords.suits_streams:
        totals = _aggregate_links(
            _extract_link_occurrences(keywords.matching(tweets, AI))
        )
        sync_aggregate_to_table(
            totals, table, workspace.checkpoint(LINKS_TABLE), trigger
        )
    else:
        for_each_new_batch(
            tweets,
            table,
            workspace.checkpoint(f"{LINKS_TABLE}_by_batch"),
            trigger,
            upsert_batch,
        )
    return table.read()


def _extract_link_occurrences(tweets: DataFrame) -> DataFrame:
    """Return one row per distinct link in each message, using the links table schema."""
    return tweets.select(
        explode(array_distinct("expanded_url")).alias("url"),
        lit(1).cast("bigint").alias("n_messages"),
        col("received_at").alias("first_seen"),
        col("received_at").alias("last_seen"),
        col("message_id").alias("first_message_id"),
        col("id_str").alias("first_id_str"),
    ).where(col("url") != "")


def _aggregate_links(occurrences: DataFrame) -> DataFrame:
    """Aggregate to one row per URL. The aggregation is commutative and associative."""
    earliest = F.min(struct("first_seen", "first_message_id", "first_id_str"))
    return occurrences.groupBy("url").agg(
        F.sum("n_messages").alias("n_messages"),
        earliest["first_seen"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        earliest["first_message_id"].alias("first_message_id"),
        earliest["first_id_str"].alias("first_id_str"),
    )
