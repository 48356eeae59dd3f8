"""Topic modelling for news headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedloom.jobs.topic_training import train_topics
from feedloom.models.topics import N_TOPICS
from feedloom.operators.lexicon import Lexicon
from feedloom.plans import sql
from feedloom.plans.news import BRONZE_NEWS_SQL
from feedloom.sources.feeds import stream_table
from feedloom.sources.files import read_table
from feedloom.sources.news import flatten_news
from feedloom.storage.workspace import Workspace
from feedloom.streaming.ingest import dump_news
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.scoring import assign_topics


def headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lemmas and bigrams from each headline as input for the topic model.

    ``doc_index`` is the offset from the minimum ``message_id``. It is unique and non-negative like a
    generated ID, but deterministic across task retries.
    """
    messages = read_table(spark, data_dir, "news_messages")
    doc_index = col("message_id") - lit(messages.agg(F.min("message_id")).first()[0])
    headlines = (
        flatten_news(messages)
        .select("message_id", doc_index.alias("doc_index"), "headline")
        .dropna()
    )
    return (
        Lexicon(read_table(spark, data_dir, "lexicon"))
        .topic_terms(headlines, "headline")
        .drop("headline")
    )


HEADLINE_TERMS_SQL = rf"""
WITH headlines AS (
    SELECT message_id, {sql.pieces("headline")} AS pieces FROM ({BRONZE_NEWS_SQL}) WHERE headline IS NOT NULL
), words AS (
    SELECT message_id, generate_subscripts(pieces, 1) AS place,
           regexp_replace(lower(unnest(pieces)), '\PL', '', 'g') AS word
    FROM headlines
), kept AS (
    SELECT message_id, list(coalesce(lemma, word) ORDER BY place) AS bases FROM words LEFT JOIN lexicon USING (word)
    WHERE word <> '' AND coalesce(lemma, word) NOT IN (SELECT word FROM lexicon WHERE is_stop) GROUP BY ALL
)
SELECT message_id, message_id - (SELECT min(message_id) FROM news_messages) AS doc_index,
       coalesce(bases || {sql.neighbours("bases")}, []) AS terms
FROM headlines LEFT JOIN kept USING (message_id)"""


def _train_topic_model(workspace: Workspace, data_dir: str) -> DataFrame:
    dump_news(
        stream_table(workspace.spark, data_dir, "news_messages"),
        workspace,
        AVAILABLE_NOW_TRIGGER,
    )
    return train_topics(workspace, read_table(workspace.spark, data_dir, "lexicon"))


def topic_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ten-topic model on the headlines in the data lake and return the top ten terms per topic."""
    return _train_topic_model(Workspace.scratch(spark), data_dir)


def topic_assign_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the topic model, then assign the most probable topic to each article in the news feed."""
    workspace = Workspace.scratch(spark)
    if _train_topic_model(workspace, data_dir).isEmpty():
        # The vocabulary is empty, so no model was trained and all topic weights are zero.
        articles = flatten_news(read_table(spark, data_dir, "news_messages")).dropna(
            subset="headline"
        )
        predictions = articles.withColumns(
            {"mixture": lit([0.0] * N_TOPICS), "topic_predict": lit(0)}
        )
    else:
        feed = stream_table(spark, data_dir, "news_messages")
        lexicon = read_table(spark, data_dir, "lexicon")
        predictions = assign_topics(feed, lexicon, workspace, AVAILABLE_NOW_TRIGGER)
    return predictions.select(
        "message_id", "link", "headline", "mixture", "topic_predict"
    )
