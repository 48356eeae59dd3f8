"""Workspace management: one root directory for a project's data lake, tables, models and checkpoints."""

import re
from typing import Protocol
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedloom.storage import folders

SAVE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


class OutputExistsError(RuntimeError):
    """Raised when an output table or directory already exists and overwriting was not requested."""


class MissingTableError(LookupError):
    """Raised when a required table does not exist yet."""


class ServingDatabase(Protocol):
    """An external database that streaming jobs keep in sync to serve dashboards."""

    def write(self, df: DataFrame, table: str, if_exists: str) -> None:
        """Write rows using one of the ``SAVE_MODES``."""

    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append a batch idempotently, inserting only the rows missing from the table."""


def quote_name(name: str) -> str:
    """Quote a table, column or path name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Workspace:
    """A root directory on shared storage paired with a database in the Spark catalog.

    Tables are external Parquet tables in ``<root>/tables/<name>``. Opening a workspace
    registers any table directories missing from the catalog, so jobs can share tables
    with or without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "feedloom",
        mirror: ServingDatabase | None = None,
    ):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.database = database
        self.mirror = mirror
        location = quote_sql_string(self.path("tables"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {location}"
        )
        registered_location = folders.qualify_path(
            spark, unquote(spark.catalog.getDatabase(quote_name(database)).locationUri)
        )
        if registered_location != self.path("tables"):
            raise OutputExistsError(
                f"database {database} already belongs to the workspace that holds {registered_location}"
            )
        self._register_stored_tables()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory, deleted when the application exits."""
        folder = folders.create_scratch_folder(spark, "feedloom")
        return cls(spark, folder, folder.rpartition("/")[2])

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join((self.root, *parts))

    def checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint directory, which must not be shared between jobs."""
        return self.path("checkpoints", job_name)

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_name(self.database)}.{quote_name(table)}"

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def table_names(self, pattern: str = ".*") -> list[str]:
        """Return the sorted table names that fully match a regular expression."""
        tables = self.spark.sql(f"SHOW TABLES IN {quote_name(self.database)}").collect()
        return sorted(
            row.tableName
            for row in tables
            if not row.isTemporary and re.fullmatch(pattern, row.tableName)
        )

    def table(self, table: str) -> DataFrame:
        """Read a table, raising ``MissingTableError`` if it does not exist."""
        if not self.has_table(table):
            raise MissingTableError(f"there is no table {table} in {self.root}")
        return self.spark.table(self.full_name(table))

    def save_table(self, df: DataFrame, table: str, if_exists: str = "fail") -> None:
        """Save a DataFrame as a table in ``fail``, ``replace`` or ``append`` mode."""
        self.write_table(df.write, table, if_exists)

    def write_table(
        self, writer: DataFrameWriter, table: str, if_exists: str = "fail"
    ) -> None:
        """Like ``save_table``, but for a writer whose file layout is already configured."""
        if if_exists not in SAVE_MODES:
            raise ValueError(
                f"if_exists must be one of {', '.join(SAVE_MODES)}, not {if_exists!r}"
            )
        if if_exists == "fail" and self.has_table(table):
            raise OutputExistsError(f"table {table} already exists in {self.root}")
        writer.saveAsTable(
            self.full_name(table),
            "parquet",
            SAVE_MODES[if_exists],
            path=self.path("tables", table),
        )

    def ensure_table(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        partition_clause = (
            f"PARTITIONED BY ({quote_name(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {quote_sql_string(self.path('tables', table))}"
        )

    def _register_stored_tables(self) -> None:
        catalog = self.spark.catalog
        for table in folders.list_subfolders(self.spark, self.path("tables")):
            if self.has_table(table):
                continue
            full_name = self.full_name(table)
            try:
                catalog.createTable(full_name, self.path("tables", table), "parquet")
            except AnalysisException as error:
                # A table that was never written to has no files to infer a schema from.
                if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    continue
                raise
            if any(column.isPartition for column in catalog.listColumns(full_name)):
                catalog.recoverPartitions(full_name)
