"""Evaluate weak labelling methods against gold labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedloom.models.label_model import LabelModel
from feedloom.operators.annotations import get_gold_labels
from feedloom.operators.labelling import (
    POSITIVE,
    VOTE_COLUMNS,
    with_majority_vote,
    with_votes,
)
from feedloom.operators.metrics import accuracy_by_method
from feedloom.storage.folders import materialize


def compare_labellers(
    tweets: DataFrame, term_lists: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute the accuracy of the keyword rule, majority vote and label model against gold labels.

    The label model is fitted only on rows without a gold label.
    """
    votes = with_votes(tweets, term_lists).select("row_id", *VOTE_COLUMNS)
    votes_with_gold = materialize(
        votes.join(get_gold_labels(edits), "row_id", "left").drop("row_id")
    )
    model = LabelModel.fit(votes_with_gold.where(col("gold").isNull()))
    predictions = model.transform(
        with_majority_vote(votes_with_gold.where(col("gold").isNotNull()))
    )
    predictions = predictions.withColumn(
        "keyword", (col("is_ai") == POSITIVE).cast("int")
    )
    return accuracy_by_method(
        predictions,
        "gold",
        {"keyword": "keyword", "majority": "label", "label_model": "slabel"},
    )
