"""Manual labels derived from the annotators' edit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from feedloom.functions.arrays import typed_literal
from feedloom.operators.labelling import ABSTAIN, NEGATIVE, POSITIVE

CHOICES = {"AI": POSITIVE, "OTHER": NEGATIVE, "ABSTAIN": ABSTAIN}


def choice_to_label(choice: Column) -> Column:
    """Map an annotator's choice to its label, or null if the choice is unknown."""
    return typed_literal(CHOICES, "map<string,int>")[choice]


def label_name(label: Column) -> Column:
    """Map a label to the name shown to annotators."""
    return coalesce(*[when(label == value, name) for name, value in CHOICES.items()])


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit and its ``label`` per ``row_id``, by ``edited_at`` with ``edit_id`` as tiebreaker."""
    latest_df = edits.groupBy("row_id").agg(
        F.max(struct("edited_at", "edit_id", "choice")).alias("edit")
    )
    return latest_df.select(
        "row_id",
        "edit.edited_at",
        "edit.edit_id",
        choice_to_label(col("edit.choice")).alias("label"),
    )


def get_gold_labels(edits: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``gold`` for rows whose latest edit has a positive or negative label."""
    gold_df = get_latest_edits(edits).where(col("label").isin(POSITIVE, NEGATIVE))
    return gold_df.select("row_id", col("label").alias("gold"))


def get_latest_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per ``row_id``, ignoring edits with an unknown choice."""
    return get_latest_edits(edits.where(col("choice").isin(*CHOICES)))


def with_corrections(labelled_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite ``label`` from each row's latest valid edit, if it has one."""
    corrections = get_latest_valid_edits(edits).select(
        "row_id", col("label").alias("_correction")
    )
    joined_df = labelled_df.join(corrections, "row_id", "left")
    return joined_df.withColumn("label", coalesce("_correction", "label")).drop(
        "_correction"
    )


def get_updated_rows(labelled_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Return only the labelled rows that the edits update, with their new values.

    Each row stores the ``edited_at`` and ``edit_id`` of the edit that set its label, and only a
    newer edit overwrites it. Duplicate and out-of-order edits are therefore safe.
    """
    latest_edits = get_latest_valid_edits(edits).alias("new")

    def get_version(table_alias: str) -> Column:
        return struct(f"{table_alias}.edited_at", f"{table_alias}.edit_id")

    is_newer = col("old.edit_id").isNull() | (get_version("new") > get_version("old"))
    columns = [
        f"new.{name}" if name in ("label", "edited_at", "edit_id") else name
        for name in labelled_df.columns
    ]
    return (
        labelled_df.alias("old")
        .join(latest_edits, "row_id")
        .where(is_newer)
        .select(*columns)
    )
