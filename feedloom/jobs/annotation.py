"""Persistent table of labels with annotator corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedloom.operators.annotations import get_updated_rows
from feedloom.storage.upserts import UpsertTable
from feedloom.storage.workspace import OutputExistsError, Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger, run


class LabelledTable:
    """A table keyed by ``row_id`` whose ``label`` is set by the latest edit to each row.

    Merging a batch of edits writes only the changed rows. An interrupted merge leaves
    the table consistent, and batches may arrive more than once or out of order.
    """

    def __init__(self, workspace: Workspace, name: str = "labelled_tweets"):
        self._workspace = workspace
        self._table = UpsertTable(workspace, name, "row_id")

    def create(self, labelled: DataFrame) -> None:
        """Create the table with its initial labels. Fails if it exists, to avoid overwriting annotations."""
        if self._table.holds(0):
            raise OutputExistsError(
                f"table {self._table.table} already exists in {self._workspace.root}"
            )
        null_edit_columns = {
            "edited_at": lit(None).cast("timestamp"),
            "edit_id": lit(None).cast("bigint"),
        }
        self._table.replace(labelled.withColumns(null_edit_columns), 0)

    def merge(self, edits: DataFrame) -> None:
        """Upsert the rows changed by a batch of edits."""
        self._table.upsert(
            get_updated_rows(self._table.read(), edits), self._table.last_number + 1
        )

    def follow(self, edits: DataFrame, trigger: Trigger = LIVE_TRIGGER) -> None:
        """Merge each micro-batch of an edit stream into the table."""
        writer = edits.writeStream.foreachBatch(lambda batch, _: self.merge(batch))
        run(writer, self._workspace.checkpoint(self._table.table), trigger)

    def read(self) -> DataFrame:
        """Return the current rows, with an ``edited`` flag for labels set by an edit."""
        return (
            self._table.read()
            .withColumn("edited", col("edit_id").isNotNull())
            .drop("edited_at", "edit_id")
        )
