"""Parse and flatten raw tweet JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from feedloom.functions.markup import strip_tags
from feedloom.functions.text import content_hash, delete, first_non_empty, strip
from feedloom.sources.json_records import parse_payloads


def _build_struct_type(*string_fields: str, **nested_fields: DataType) -> StructType:
    field_types = dict.fromkeys(string_fields, StringType()) | nested_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# retweet_count is a string because the feed sends "100+" as well as numbers.
TWEET_SCHEMA = _build_struct_type(
    "id_str",
    "created_at",
    "source",
    "text",
    "lang",
    "geo",
    "retweet_count",
    user=_build_struct_type("screen_name"),
    extended_tweet=_build_struct_type("full_text"),
    entities=_build_struct_type(
        urls=ArrayType(_build_struct_type("expanded_url")),
        user_mentions=ArrayType(_build_struct_type("screen_name")),
        media=ArrayType(_build_struct_type("media_url", "media_url_https")),
    ),
    retweeted_status=_build_struct_type(
        extended_tweet=_build_struct_type("full_text"),
        user=_build_struct_type("description"),
    ),
)

FLAT_COLUMNS = (
    "id_str",
    "created_at",
    "source",
    "text",
    "expanded_url",
    "media_url_https",
    "hash",
)


def parse_tweets(messages_df: DataFrame) -> DataFrame:
    """Parse messages into a ``tweet`` column, filtering out notices and malformed payloads."""
    return parse_payloads(messages_df, TWEET_SCHEMA, "tweet").where(
        col("tweet.id_str").isNotNull()
    )


def full_text(tweet: Column) -> Column:
    """Return the extended text on one line, falling back to the retweeted extended text, then the short text."""
    text = first_non_empty(
        tweet["extended_tweet"]["full_text"],
        tweet["retweeted_status"]["extended_tweet"]["full_text"],
        tweet["text"],
    )
    return strip(delete(text, "\r", "\n"))


def flatten_tweets(messages_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return one flat, cleaned row per tweet with ``message_id``, ``extra_columns`` and ``FLAT_COLUMNS``.

    ``extra_columns`` may reference message columns and fields of the parsed ``tweet``.
    """
    tweet = col("tweet")
    flattened_df = parse_tweets(messages_df).select(
        "message_id",
        *extra_columns,
        "tweet.id_str",
        "tweet.created_at",
        strip_tags(tweet["source"]).alias("source"),
        full_text(tweet).alias("text"),
        "tweet.entities.urls.expanded_url",
        "tweet.entities.media.media_url_https",
    )
    return flattened_df.withColumn("hash", content_hash(col("text")))
