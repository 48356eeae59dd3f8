"""Train a topic model on headlines from the news data lake and publish its topics."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from feedloom.models.topics import TopicModel
from feedloom.operators.frames import create_small_dataframe
from feedloom.operators.lexicon import Lexicon
from feedloom.storage import folders
from feedloom.storage.workspace import Workspace
from feedloom.streaming.ingest import BRONZE_NEWS

log = logging.getLogger(__name__)


def topic_model_path(workspace: Workspace) -> str:
    """Return the storage path of the topic model."""
    return workspace.path("models", "topics")


def load_topic_model(workspace: Workspace) -> TopicModel:
    """Load the saved topic model."""
    if not folders.exists(workspace.spark, topic_model_path(workspace)):
        raise FileNotFoundError(
            f"there is no topic model in {workspace.root}; train it first"
        )
    return TopicModel.load(topic_model_path(workspace))


def train_topics(workspace: Workspace, lexicon: DataFrame, **options) -> DataFrame:
    """Fit and save the model, overwrite the ``topics`` and ``model_info`` tables, and return the top terms.

    If no headline contains a term, existing outputs are left unchanged. See ``TopicModel.fit`` for the options.
    """
    spark = workspace.spark
    headlines = (
        spark.read.parquet(workspace.path(BRONZE_NEWS))
        .select("message_id", "headline")
        .dropna()
    )
    model = TopicModel.fit(
        Lexicon(lexicon).topic_terms(headlines, "headline"), "message_id", **options
    )
    if model is None:
        log.warning(
            "the news lake holds no headline with a term; no topic model was trained"
        )
        return create_small_dataframe(
            spark, [], "topic int, position int, term string, weight double"
        )
    model.save(topic_model_path(workspace))
    top_terms = model.top_terms()
    words = sort_array(collect_list(struct("position", "term")))["term"]
    workspace.save_table(
        top_terms.groupBy("topic").agg(words.alias("words")), "topics", "replace"
    )
    run_info = [(str(time.time_ns() // 1_000_000), topic_model_path(workspace))]
    workspace.save_table(
        create_small_dataframe(spark, run_info, "run_id string, model_path string"),
        "model_info",
        "replace",
    )
    return top_terms
