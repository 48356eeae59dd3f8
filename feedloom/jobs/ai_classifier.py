"""Versioned AI tweet classifier, trained on weak labels and evaluated on gold labels."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedloom.functions.text import strip
from feedloom.jobs.datasets import read_annotated
from feedloom.models.label_model import LabelModel
from feedloom.models.text_classifier import AI_TWEETS, TextClassifier
from feedloom.operators.dedup import deduplicate_by_text
from feedloom.operators.labelling import ABSTAIN, probability_to_label, with_votes
from feedloom.operators.metrics import classification_report
from feedloom.operators.splits import TRAIN
from feedloom.storage import folders
from feedloom.storage.workspace import Workspace

log = logging.getLogger(__name__)


def build_weak_labels(
    tweets: DataFrame, term_lists: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Return deduplicated texts with the label model's prediction as ``label``, excluding texts in ``held_out``."""
    texts = tweets.groupBy("text").agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    votes = folders.stage(with_votes(texts, term_lists))
    predictions = LabelModel.fit(votes, copies="copies").transform(votes)
    labelled = predictions.select("row_id", "text", col("slabel").alias("label"))
    held_out_texts = held_out.select(strip(col("text")).alias("text")).distinct()
    return (
        deduplicate_by_text(labelled)
        .join(held_out_texts, "text", "anti")
        .select("text", "label")
    )


def load_or_train_ai_classifier(
    workspace: Workspace, version: int, get_train_df: Callable[[], DataFrame]
) -> TextClassifier:
    """Load the model for a version, calling ``get_train_df`` and training only if none has been saved."""
    if folders.has_commit_marker(workspace.spark, _model_folder(workspace, version)):
        log.info("reusing version %d of the AI classifier", version)
    else:
        TextClassifier.fit(get_train_df(), AI_TWEETS).save(
            workspace.spark, _model_folder(workspace, version)
        )
    return load_ai_classifier(workspace, version)


def load_ai_classifier(workspace: Workspace, version: int) -> TextClassifier:
    """Load the saved model for a version."""
    return TextClassifier.load(
        workspace.spark, _model_folder(workspace, version), AI_TWEETS
    )


def evaluate_ai_classifier(
    model: TextClassifier, gold_df: DataFrame, workspace: Workspace, version: int
) -> DataFrame:
    """Score rows with a ``gold`` label into ``ai_classifier_test_<version>``, log metrics and return the table."""
    scored = gold_df.select(
        "row_id", "gold", model.probability(col("text")).alias("ai_prob")
    )
    table = f"ai_classifier_test_{version}"
    workspace.save_table(
        scored.withColumn("prediction", probability_to_label(col("ai_prob"))),
        table,
        "replace",
    )
    for metrics in classification_report(
        workspace.table(table), "gold", "prediction"
    ).collect():
        log.info(
            "AI classifier, %s: precision %.1f, recall %.1f, F1 %.1f, support %d",
            *metrics,
        )
    return workspace.table(table)


def train_on_exports(workspace: Workspace, version: int) -> DataFrame:
    """Train on the weak labels of a version's exported train split; return predictions for its corrected test split."""
    train_df, test_df = (
        read_annotated(workspace, split, version) for split in (TRAIN, "test")
    )
    model = load_or_train_ai_classifier(
        workspace,
        version,
        lambda: train_df.select("text", col("slabel").alias("label")),
    )
    gold_df = test_df.where(col("label") != ABSTAIN).withColumnRenamed("label", "gold")
    return evaluate_ai_classifier(model, gold_df, workspace, version)


def _model_folder(workspace: Workspace, version: int) -> str:
    return workspace.path("models", AI_TWEETS.name, str(version))
