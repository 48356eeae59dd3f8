"""Training, scoring and dashboard plans for the AI tweet classifier."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.jobs.ai_classifier import (
    load_or_train_ai_classifier,
    evaluate_ai_classifier,
    build_weak_labels,
)
from feedloom.jobs.cycle import run_model_pipeline
from feedloom.models.text_classifier import TextClassifier
from feedloom.operators.labelling import with_majority_vote, with_votes
from feedloom.operators.listings import dashboard_page
from feedloom.plans.labels import gold_tweets
from feedloom.sources.feeds import stream_table
from feedloom.sources.files import read_table
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.folders import stage
from feedloom.storage.workspace import Workspace
from feedloom.streaming.collection import DEFAULT_TWEET_LIMIT
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.scoring import score_ai_tweets

VERSION = 0


def _ensure_classifier(
    workspace: Workspace, data_dir: str, holdout_df: DataFrame
) -> TextClassifier:
    tweets, term_lists = (
        read_table(workspace.spark, data_dir, table)
        for table in ("tweets", "term_lists")
    )
    return load_or_train_ai_classifier(
        workspace, VERSION, lambda: build_weak_labels(tweets, term_lists, holdout_df)
    )


def ai_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on weak labels, save it and return its metrics on the gold-labelled tweets."""
    workspace = Workspace.scratch(spark)
    gold_df = stage(gold_tweets(spark, data_dir))
    return evaluate_ai_classifier(
        _ensure_classifier(workspace, data_dir, gold_df), gold_df, workspace, VERSION
    )


def ai_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, apply it to the tweet stream and return the scored tweets."""
    workspace = Workspace.scratch(spark)
    _ensure_classifier(workspace, data_dir, gold_tweets(spark, data_dir))
    tweets = flatten_tweets(stream_table(spark, data_dir, "tweet_messages"))
    return score_ai_tweets(tweets, workspace, VERSION, AVAILABLE_NOW_TRIGGER).select(
        "message_id", "id_str", "text", "ai_prob"
    )


def ai_tweets_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard page 2 for all tweets and for AI tweets, with majority-vote scores and clickable links."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True)
    votes_df = with_votes(tweets, read_table(spark, data_dir, "term_lists"))
    return dashboard_page(
        with_majority_vote(votes_df).withColumnRenamed("prob_ai", "ai_prob"),
        "row_id",
        page=2,
    )


def full_model_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, split, label, correct, train, score and serve one model version, and return per-step metrics."""
    workspace = Workspace.scratch(spark)
    messages = read_table(spark, data_dir, "tweet_messages")
    return run_model_pipeline(
        feed=stream_table(spark, data_dir, "tweet_messages"),
        term_lists=read_table(spark, data_dir, "term_lists"),
        edits=read_table(spark, data_dir, "label_edits"),
        workspace=workspace,
        version=VERSION,
        archive=read_table(spark, data_dir, "tweets"),
        replay=Replay(
            messages,
            "message_id",
            workspace.path("replay"),
            first_rows=2 * DEFAULT_TWEET_LIMIT,
        ),
    )
