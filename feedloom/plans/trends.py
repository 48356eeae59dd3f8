"""Trend analysis of hashtags, links and user mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, posexplode

from feedloom.functions.text import hashtags
from feedloom.functions.urls import query_parameters
from feedloom.jobs.user_graph import build_user_graph
from feedloom.operators.ranking import most_frequent
from feedloom.plans import sql
from feedloom.plans.ingest import FLAT_MESSAGES_SQL
from feedloom.sources.feeds import stream_table
from feedloom.sources.files import read_table
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.workspace import Workspace
from feedloom.streaming.links import upsert_ai_links
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.trending import (
    top_hashtags,
    track_dominant_hashtags,
    track_hashtags,
)


def feed_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 hashtags in an archived raw feed in a single batch pass, without streaming state."""
    tweets = flatten_tweets(
        read_table(spark, data_dir, "tweet_messages", use_all_cores=True)
    )
    return most_frequent(
        tweets.select(explode(hashtags(col("text"))).alias("hashtag")), ["hashtag"], 20
    )


_HASHTAGS_SQL = "[piece FOR piece IN string_split(translate(text, chr(10) || chr(13), ' '), ' ') IF contains(piece, '#')]"
_HASHTAG_COUNTS_TEMPLATE = f"SELECT hashtag, count(*) AS count FROM (SELECT unnest({_HASHTAGS_SQL}) AS hashtag FROM {{}}) GROUP BY ALL"

TOP_FEED_HASHTAGS_SQL = sql.top(
    _HASHTAG_COUNTS_TEMPLATE.format(f"({FLAT_MESSAGES_SQL})"), "count DESC, hashtag", 20
)


def trending_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of running hashtag counts for the feed and return the final counts."""
    tweets = flatten_tweets(stream_table(spark, data_dir, "tweet_messages"))
    return track_hashtags(tweets, Workspace.scratch(spark), AVAILABLE_NOW_TRIGGER)


HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count
FROM (SELECT unnest(if(contains(text, '#'), {_HASHTAGS_SQL}, ['no tags'])) AS hashtag FROM ({FLAT_MESSAGES_SQL}))
GROUP BY ALL"""


def trending_top_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored tweets and return the top 20 hashtags from the persisted counts."""
    workspace = Workspace.scratch(spark)
    track_hashtags(
        stream_table(spark, data_dir, "tweets"), workspace, AVAILABLE_NOW_TRIGGER
    )
    return top_hashtags(workspace, 20)


TOP_LAKE_HASHTAGS_SQL = sql.top(
    _HASHTAG_COUNTS_TEMPLATE.format("tweets"), "count DESC, hashtag", 20
)


def trending_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter hashtags (at least 1% of all occurrences) using fixed-size state."""
    return track_dominant_hashtags(
        stream_table(spark, data_dir, "tweets"),
        Workspace.scratch(spark),
        AVAILABLE_NOW_TRIGGER,
    )


def ai_tweet_links_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert links from the feed's AI tweets into a table, recording the first tweet to share each link."""
    feed = stream_table(spark, data_dir, "tweet_messages")
    term_lists = read_table(spark, data_dir, "term_lists")
    return upsert_ai_links(
        feed, term_lists, Workspace.scratch(spark), AVAILABLE_NOW_TRIGGER
    ).drop("first_message_id")


_AI_MESSAGES_SQL = (
    f"(FROM ({FLAT_MESSAGES_SQL}) WHERE {sql.matches_list('text', 'ai')})"
)

AI_LINKS_SQL = f"""
SELECT url, count(DISTINCT message_id) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
       first(id_str ORDER BY received_at, message_id) AS first_id_str
FROM (SELECT *, unnest(expanded_url) AS url FROM {_AI_MESSAGES_SQL}) WHERE url <> '' GROUP BY ALL"""


def ai_user_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph of users who tweet about AI, and return its mention and shared-link edges."""
    messages = read_table(spark, data_dir, "tweet_messages", use_all_cores=True)
    return build_user_graph(
        messages, read_table(spark, data_dir, "term_lists"), Workspace.scratch(spark)
    )


GRAPH_EDGES_SQL = f"""
WITH sent AS (SELECT *, lower(body ->> '$.user.screen_name') AS person FROM {_AI_MESSAGES_SQL}), edges AS (
    SELECT person, id_str, 'mentions' AS kind,
           lower(unnest(body ->> '$.entities.user_mentions[*].screen_name')) AS target FROM sent
    UNION ALL SELECT person, id_str, 'shares', unnest(expanded_url) FROM sent
)
SELECT person, kind, target, count(DISTINCT id_str) AS n_tweets FROM edges
WHERE person IS NOT NULL AND target IS NOT NULL AND (kind = 'shares' OR target <> person) GROUP BY ALL"""


def tweet_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored tweets' expanded and media URLs into one row per URL with its array position."""
    urls_by_kind = create_map(
        lit("expanded"), "expanded_url", lit("media"), "media_url_https"
    )
    return (
        read_table(spark, data_dir, "tweets")
        .select("row_id", "id_str", explode(urls_by_kind).alias("kind", "urls"))
        .select("*", posexplode("urls").alias("position", "url"))
        .where(col("url").isNotNull())
        .select("row_id", "kind", "position", "id_str", "url")
    )


TWEET_LINKS_SQL = """
WITH lists AS (
    SELECT row_id, id_str, 'expanded' AS kind, expanded_url AS urls FROM tweets
    UNION ALL SELECT row_id, id_str, 'media', media_url_https FROM tweets
)
FROM (SELECT row_id, kind, (generate_subscripts(urls, 1) - 1)::INT AS position, id_str, unnest(urls) AS url FROM lists)
WHERE url IS NOT NULL"""


def url_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each query parameter in the stored tweets' expanded URLs."""
    links = read_table(spark, data_dir, "tweets").select(
        explode("expanded_url").alias("url")
    )
    return (
        links.select(explode(query_parameters(col("url"))).alias("parameter"))
        .groupBy("parameter")
        .count()
    )


PARAMETER_COUNTS_SQL = """
WITH links AS (SELECT split_part(unnest(expanded_url), '#', 1) AS url FROM tweets),
pieces AS (SELECT unnest(string_split(url[strpos(url, '?') + 1:], '&')) AS piece FROM links WHERE contains(url, '?'))
SELECT split_part(piece, '=', 1) AS parameter, count(*) AS count
FROM pieces WHERE strpos(piece, '=') > 1 GROUP BY ALL"""
