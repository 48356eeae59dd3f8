"""Train, save and evaluate the statistical named entity tagger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count_if,
    explode,
    try_divide,
)

from feedloom.models.name_tagger import NameTagger, extract_annotated_names, fit_weights
from feedloom.operators.frames import with_column_once
from feedloom.storage import folders
from feedloom.storage.workspace import Workspace

_MODEL_FOLDER = "models/name_tagger"


def train_name_tagger(annotated: DataFrame, workspace: Workspace) -> None:
    """Train on texts with annotated ``entities`` and save the model, overwriting any existing one."""
    folders.write_parquet_with_marker(
        fit_weights(annotated), workspace.path(_MODEL_FOLDER)
    )


def load_name_tagger(workspace: Workspace) -> NameTagger:
    """Load the saved tagger."""
    if not folders.has_commit_marker(workspace.spark, workspace.path(_MODEL_FOLDER)):
        raise FileNotFoundError(
            f"there is no name tagger in {workspace.root}; train it first"
        )
    return NameTagger(workspace.spark.read.parquet(workspace.path(_MODEL_FOLDER)))


def evaluate_name_tagger(tagger: NameTagger, annotated: DataFrame) -> DataFrame:
    """Return gold, predicted and exact-match counts, with precision and recall, for each entity type."""
    gold_names = extract_annotated_names(col("text"), col("entities")).alias("marked")
    tagged = tagger.with_names(
        annotated.dropna(subset="entities").select("text", gold_names)
    )
    eval_df = with_column_once(tagged, "names", col("names"))
    is_gold, is_predicted = (
        array_contains(column, col("name")) for column in ("marked", "names")
    )
    count_conditions = {
        "n_marked": is_gold,
        "n_found": is_predicted,
        "n_agreed": is_gold & is_predicted,
    }
    return (
        eval_df.withColumn("name", explode(array_union("marked", "names")))
        .groupBy("name.ner")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumns(
            {
                "precision": try_divide("n_agreed", "n_found"),
                "recall": try_divide("n_agreed", "n_marked"),
            }
        )
    )
