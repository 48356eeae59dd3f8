"""End-to-end model pipeline: collect, build datasets, apply corrections, train, score and serve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat, lit, when

from feedloom.jobs.ai_classifier import train_on_exports
from feedloom.jobs.datasets import export_annotated, prepare_datasets, read_annotated
from feedloom.operators.listings import dashboard_page, tagger_pages
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.workspace import Workspace
from feedloom.streaming.collection import DEFAULT_TWEET_LIMIT, collect_tweets
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from feedloom.streaming.scoring import score_ai_tweets


def run_model_pipeline(
    feed: DataFrame,
    term_lists: DataFrame,
    edits: DataFrame,
    workspace: Workspace,
    version: int,
    archive: DataFrame | None = None,
    tweet_limit: int = DEFAULT_TWEET_LIMIT,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    overwrite: bool = False,
    replay: Replay | None = None,
) -> DataFrame:
    """Run the pipeline for one version and return its metrics as ``step``, ``measure`` and ``value``.

    Each step reads the previous step's saved output. The classifier is trained on the train split's
    weak labels and evaluated on the annotator-corrected test split. The first pages of the
    dashboard and the annotation tool are saved as ``dashboard_page`` and ``tagger_page``.
    To resume after a failure, rerun with ``overwrite``. If the feed is an archive, pass its
    ``replay`` to collect the earliest tweets regardless of file layout.
    """
    source, collection_trigger = (
        (replay.stream(), replay.trigger) if replay else (feed, trigger)
    )
    collected = collect_tweets(
        source, workspace, version, tweet_limit, collection_trigger
    )
    prepare_datasets(workspace, term_lists, version, overwrite, archive)
    exported = export_annotated(workspace, edits, version, overwrite)
    test_predictions = train_on_exports(workspace, version)
    scored = score_ai_tweets(
        flatten_tweets(feed, "received_at"), workspace, version, trigger
    )
    workspace.save_table(
        dashboard_page(scored, "message_id", 1), "dashboard_page", "replace"
    )
    workspace.save_table(
        tagger_pages(read_annotated(workspace, "test", version), [1]),
        "tagger_page",
        "replace",
    )

    def count_rows_by(step: str, df: DataFrame, group_key: Column) -> DataFrame:
        counts = df.groupBy(concat(group_key, lit(" rows")).alias("measure")).count()
        return counts.select(
            lit(step).alias("step"),
            "measure",
            col("count").cast("double").alias("value"),
        )

    accuracy = avg((col("gold") == col("prediction")).cast("double"))
    return (
        count_rows_by("collect", collected, col("topic"))
        .union(count_rows_by("split", exported, col("split")))
        .union(test_predictions.agg(lit("train"), lit("test accuracy"), accuracy))
        .union(
            count_rows_by(
                "score", scored, when(col("ai_prob") > 0.5, "ai").otherwise("other")
            )
        )
        .union(
            count_rows_by(
                "serve",
                workspace.table("dashboard_page"),
                concat(lit("dashboard "), "listing"),
            )
        )
        .union(count_rows_by("serve", workspace.table("tagger_page"), lit("tagger")))
    )
