"""Idempotent, append-only directory and table sinks for micro-batches."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StructField, StructType

from feedloom.storage import folders
from feedloom.storage.workspace import Workspace

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"


class BatchFolder:
    """A Parquet directory with one ``batch_id=<n>`` partition per micro-batch.

    Spark replays the last batch after a failure. Each partition is committed atomically and never
    rewritten, so every row is stored, and seen by streaming readers, exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path
        self.columns = schema.fieldNames()
        self.partition_by = partition_by
        fields = {field.name: field for field in schema.toNullable()} | {
            BATCH_ID: StructField(BATCH_ID, LongType())
        }
        data_columns = [name for name in self.columns if name not in partition_by]
        self.stored_schema = StructType(
            [fields[name] for name in (*data_columns, BATCH_ID, *partition_by)]
        )
        folders.create(spark, path)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return folders.has_commit_marker(self.spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch unless it is already committed, and return its row count."""
        if self.holds(batch_id):
            return self.batch(batch_id).count()
        observation = Observation()
        observed_df = df.select(*self.columns).observe(
            observation, count("*").alias("rows")
        )
        folders.write_parquet_atomically(
            observed_df, self._folder(batch_id), self.partition_by
        )
        log.info(
            "batch %d: %d rows written to %s",
            batch_id,
            observation.get["rows"],
            self.path,
        )
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all stored rows, including the ``batch_id`` column."""
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without listing the other partitions."""
        return (
            self.spark.read.schema(self.stored_schema)
            .parquet(self._folder(batch_id))
            .select(*self.columns)
        )

    def follow(self) -> DataFrame:
        """Read existing and future rows as a streaming DataFrame."""
        return self.spark.readStream.schema(self.stored_schema).parquet(self.path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


class BatchTable(BatchFolder):
    """A ``BatchFolder`` registered as a catalog table. Each batch becomes visible to SQL queries atomically.

    If the workspace has a ``mirror``, each batch is also replicated to the table of the same name there.
    """

    def __init__(self, workspace: Workspace, table: str, schema: StructType):
        super().__init__(workspace.spark, workspace.path("tables", table), schema)
        self.name = workspace.full_name(table)
        self._table = table
        self._mirror = workspace.mirror
        workspace.ensure_table(table, self.stored_schema, partition_by=BATCH_ID)
        existing_columns = self.read().columns
        if existing_columns != self.stored_schema.fieldNames():
            raise ValueError(
                f"table {table} already exists with other columns: {', '.join(existing_columns)}"
            )
        # The previous run may have stopped after writing a batch but before registering or mirroring it.
        last_batch_id = max(self._begun_batches(), default=0)
        if self.holds(last_batch_id):
            self._announce(last_batch_id)

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch unless it is already committed, and return its row count."""
        n_rows = super().append(df, batch_id)
        self._announce(batch_id)
        return n_rows

    def read(self) -> DataFrame:
        """Read all stored rows, including the ``batch_id`` column."""
        return self.spark.table(self.name)

    def _announce(self, batch_id: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({BATCH_ID} = {batch_id})"
        )
        if self._mirror:
            self._mirror.append_batch(self.batch(batch_id), self._table, batch_id)

    def _begun_batches(self) -> list[int]:
        names = folders.list_subfolders(self.spark, self.path)
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH_ID}=")
        ]
