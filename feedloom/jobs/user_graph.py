"""Build a graph of mentions and shared links for users who tweet about AI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count_distinct,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from feedloom.operators.keywords import AI, KeywordLists
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.workspace import Workspace

EDGES_TABLE = "ai_graph_edges"
NODES_TABLE = "ai_graph_nodes"
MENTIONS, SHARES = "mentions", "shares"


def build_graph_edges(messages: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Return one row per edge (``person``, ``kind``, ``target``) with its distinct tweet count."""

    def to_edges(kind: str, targets: Column) -> Column:
        targets_or_empty = coalesce(targets, array())
        return transform(
            targets_or_empty,
            lambda target: struct(lit(kind).alias("kind"), target.alias("target")),
        )

    author = lower("tweet.user.screen_name").alias("person")
    mentions = transform("tweet.entities.user_mentions.screen_name", lower).alias(
        "mentioned"
    )
    tweets = flatten_tweets(messages, author, mentions).where(col("person").isNotNull())
    non_self_mentions = array_remove("mentioned", col("person"))
    outgoing_edges = concat(
        to_edges(MENTIONS, non_self_mentions), to_edges(SHARES, col("expanded_url"))
    )
    return (
        KeywordLists(term_lists, [AI])
        .matching(tweets, AI)
        .select("person", "id_str", inline(outgoing_edges))
        .where(col("target").isNotNull())
        .groupBy("person", "kind", "target")
        .agg(count_distinct("id_str").alias("n_tweets"))
    )


def build_graph_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node_type`` (person or link) and ``name``."""
    target_type = when(col("kind") == MENTIONS, "person").otherwise("link")
    endpoints = array(
        struct(lit("person").alias("node_type"), col("person").alias("name")),
        struct(target_type.alias("node_type"), col("target").alias("name")),
    )
    return edges.select(inline(endpoints)).distinct()


def build_user_graph(
    messages: DataFrame, term_lists: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the ``ai_graph_edges`` and ``ai_graph_nodes`` tables and return the edges."""
    workspace.save_table(
        build_graph_edges(messages, term_lists), EDGES_TABLE, "replace"
    )
    workspace.save_table(
        build_graph_nodes(workspace.table(EDGES_TABLE)), NODES_TABLE, "replace"
    )
    return workspace.table(EDGES_TABLE)
