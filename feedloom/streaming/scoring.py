"""Score streams with saved models. Each model is loaded once and never refitted on the stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedloom.jobs.ai_classifier import load_ai_classifier
from feedloom.jobs.sentiment import load_sentiment_model, predict_sentiment
from feedloom.jobs.topic_training import load_topic_model
from feedloom.models.text_classifier import SENTIMENT_NGRAMS, ClassifierConfig
from feedloom.operators.lexicon import Lexicon
from feedloom.sources.news import flatten_news
from feedloom.storage.batches import BatchTable
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger, append_batches

AI_TABLE = "ai_tweets"
SENTIMENT_TABLE = "tweet_sentiment"
TOPIC_TABLE = "model_result"

EVERY_MINUTE = Trigger("60 seconds")


def score_ai_tweets(
    tweets: DataFrame,
    workspace: Workspace,
    version: int,
    trigger: Trigger = LIVE_TRIGGER,
) -> DataFrame:
    """Append tweets to ``ai_tweets`` with ``ai_prob``, the probability that they are about AI."""
    probability = load_ai_classifier(workspace, version).probability(col("text"))
    return _append_scored_rows(
        tweets.withColumn("ai_prob", probability.cast("float")),
        workspace,
        AI_TABLE,
        trigger,
    )


def score_sentiment(
    tweets: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    config: ClassifierConfig = SENTIMENT_NGRAMS,
) -> DataFrame:
    """Append tweets to ``tweet_sentiment`` with their sentiment ``prediction`` ('0' or '4')."""
    prediction = predict_sentiment(load_sentiment_model(workspace, config), col("text"))
    return _append_scored_rows(
        tweets.withColumn("prediction", prediction), workspace, SENTIMENT_TABLE, trigger
    )


def assign_topics(
    feed: DataFrame,
    lexicon_df: DataFrame,
    workspace: Workspace,
    trigger: Trigger = EVERY_MINUTE,
) -> DataFrame:
    """Append articles that have a headline to ``model_result`` with their topic ``mixture`` and ``topic_predict``."""
    model = load_topic_model(workspace)
    lexicon = Lexicon(lexicon_df)
    articles = flatten_news(feed).where(col("headline").isNotNull())
    schema = StructType(
        [
            *articles.schema,
            *StructType.fromDDL("mixture array<double>, topic_predict int"),
        ]
    )
    table = BatchTable(workspace, TOPIC_TABLE, schema)

    def score_batch(batch: DataFrame) -> DataFrame:
        return model.assign(lexicon.topic_terms(batch, "headline"))

    append_batches(
        articles, table, workspace.checkpoint(TOPIC_TABLE), trigger, score_batch
    )
    return table.read()


def _append_scored_rows(
    scored: DataFrame, workspace: Workspace, table_name: str, trigger: Trigger
) -> DataFrame:
    table = BatchTable(workspace, table_name, scored.schema)
    append_batches(scored, table, workspace.checkpoint(table_name), trigger)
    return table.read()
