"""JDBC access to relational tables, for dashboards and annotation tools that cannot read the data lake."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType

from feedloom.storage.workspace import SAVE_MODES

_NESTED_TYPES = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, connection properties and per-job connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and fetch the result over a single connection."""
        return self._reader(spark).option("query", sql).load()

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer ``partition_column``."""
        lower, upper = self.query(
            spark,
            f'SELECT MIN("{partition_column}") lo, MAX("{partition_column}") hi FROM {table}',
        ).first()
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower or 0,
            "upperBound": upper or 0,
        }
        return (
            self._reader(spark)
            .options(dbtable=table, numPartitions=self.connections, **partition_options)
            .load()
        )

    def write(self, df: DataFrame, table: str, if_exists: str = "fail") -> None:
        """Write rows in ``fail``, ``replace`` or ``append`` mode, serializing nested columns as JSON."""
        nested_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, _NESTED_TYPES)
        ]
        (
            df.withColumns({name: to_json(name) for name in nested_columns})
            .write.option("numPartitions", self.connections)
            .jdbc(self.url, table, SAVE_MODES[if_exists], dict(self.properties))
        )

    def append_missing(self, df: DataFrame, table: str, key: str) -> None:
        """Append rows whose unique integer ``key`` is not yet in the table, so a retry completes a failed write."""
        self.write(df.limit(0), table, "append")
        existing_keys_df = self.read(df.sparkSession, table, key).select(key)
        self.write(df.join(existing_keys_df, key, "anti"), table, "append")

    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append a micro-batch with ``batch_id`` and ``row_hash`` columns; a replay inserts only missing rows.

        Identical rows share a connection and therefore a transaction. Index ``batch_id`` to keep the lookup cheap.
        """
        batch_df = df.withColumns(
            {
                "row_hash": xxhash64(*df.columns),
                "batch_id": lit(batch_id).cast("bigint"),
            }
        )
        self.write(batch_df.limit(0), table, "append")
        existing_df = (
            self._reader(df.sparkSession)
            .option("dbtable", table)
            .load()
            .where(col("batch_id") == batch_id)
        )
        missing_df = batch_df.join(
            existing_df.select("row_hash"), "row_hash", "anti"
        ).select(*batch_df.columns)
        self.write(
            missing_df.repartition(self.connections, "row_hash"), table, "append"
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.properties)
        )
