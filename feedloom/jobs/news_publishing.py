"""Publish articles from scraped pages as messages and JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.functions.dates import normalize_date
from feedloom.operators.pages import extract_articles
from feedloom.sources.feeds import NEWS_TOPIC, KafkaSink
from feedloom.sources.json_records import to_payload
from feedloom.sources.news import NEWS_FIELDS, NEWS_SCHEMA
from feedloom.storage.folders import materialize
from feedloom.storage.workspace import Workspace

NEWS_FILES = "exports/news"
RECORD_SCHEMA = StructType([StructField("spider", StringType()), *NEWS_SCHEMA])


def publish_news(
    pages: DataFrame,
    site_rules: DataFrame,
    workspace: Workspace,
    kafka: KafkaSink | None = None,
) -> DataFrame:
    """Extract articles, normalize their dates, then publish and save them; return the saved records.

    Each article is serialized once, so messages and files have identical payloads. Without ``kafka``,
    messages are appended to the folder ``topics/news_data``, which the news jobs read as a feed.
    The files are partitioned by spider and overwrite the output of any previous run.
    """
    articles = extract_articles(pages, site_rules).withColumns(
        {
            "published_date": normalize_date(col("published_date")),
            "spider": substring_index("domain", ".", 1),
        }
    )
    messages = materialize(
        articles.select(
            col("page_id").alias("message_id"),
            lit(NEWS_TOPIC).alias("topic"),
            current_timestamp().alias("received_at"),
            to_payload("spider", *NEWS_FIELDS).alias("payload"),
            "spider",
        )
    )
    if kafka:
        kafka.send(messages)
    else:
        messages.drop("spider").write.parquet(
            workspace.path("topics", NEWS_TOPIC), mode="append"
        )
    writer = (
        messages.select("spider", "payload")
        .write.partitionBy("spider")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static").text(workspace.path(NEWS_FILES))
    return workspace.spark.read.json(
        workspace.path(NEWS_FILES), RECORD_SCHEMA, recursiveFileLookup=True
    )
