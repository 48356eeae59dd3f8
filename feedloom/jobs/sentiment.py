"""Train and save the tweet sentiment models."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from feedloom.models.text_classifier import ClassifierConfig, TextClassifier
from feedloom.operators.metrics import accuracy_by_group
from feedloom.operators.splits import TRAIN, with_ratio_split
from feedloom.sources.csv_lines import SENTIMENT_COLUMNS, parse_csv_lines
from feedloom.storage.folders import materialize
from feedloom.storage.workspace import Workspace

log = logging.getLogger(__name__)

NEGATIVE, POSITIVE = "0", "4"


def train_sentiment_model(
    lines: DataFrame, workspace: Workspace, config: ClassifierConfig
) -> DataFrame:
    """Train on about 80% of the labelled CSV lines, save the model, and evaluate the saved model.

    Returns the table ``<config.name>_predictions`` with each record's ``target``, ``split`` and ``prediction``.
    """
    records = parse_csv_lines(lines, SENTIMENT_COLUMNS)
    valid_df = records.where(
        col("target").isin(NEGATIVE, POSITIVE) & col("text").isNotNull()
    )
    dataset = materialize(
        with_ratio_split(valid_df.select("line_id", "target", "text"), "line_id")
    )
    train_df = dataset.where(col("split") == TRAIN).withColumn(
        "label", (col("target") == POSITIVE).cast("int")
    )
    TextClassifier.fit(train_df, config).save(
        workspace.spark, workspace.path("models", config.name)
    )

    prediction = predict_sentiment(load_sentiment_model(workspace, config), col("text"))
    table = f"{config.name}_predictions"
    workspace.save_table(
        dataset.select("line_id", "target", "split", prediction.alias("prediction")),
        table,
        "replace",
    )
    for split, n_rows, accuracy in accuracy_by_group(
        workspace.table(table), "split", "target", "prediction"
    ).collect():
        log.info(
            "%s, %s: %d records, accuracy %.4f", config.name, split, n_rows, accuracy
        )
    return workspace.table(table)


def load_sentiment_model(
    workspace: Workspace, config: ClassifierConfig
) -> TextClassifier:
    """Load the saved model for a classifier config."""
    return TextClassifier.load(
        workspace.spark, workspace.path("models", config.name), config
    )


def predict_sentiment(model: TextClassifier, text: Column) -> Column:
    """Return '4' for positive text and '0' for negative text, matching the labels in the training file."""
    return when(model.probability(text) > 0.5, POSITIVE).otherwise(NEGATIVE)
