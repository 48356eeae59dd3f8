"""File readers and writers for Parquet and text data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from feedloom.storage import folders
from feedloom.storage.workspace import OutputExistsError


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, use_all_cores: bool = False
) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    Set ``use_all_cores`` for expensive per-row work: a table with too few partitions to use
    every core is repartitioned to the default parallelism. Larger tables are never shuffled for this.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    if use_all_cores and is_underpartitioned(df):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a stored table has fewer input partitions than the cluster has cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions == n_cores:
        # Spark splits a small file into one partition per core, but only those with a row group contain rows.
        n_partitions = df.select(spark_partition_id()).distinct().count()
    return n_partitions < n_cores


def read_dumps(spark: SparkSession, *dump_folders: str) -> DataFrame:
    """Read Parquet directories and union them by column name, filling missing columns with null."""
    dump_dfs = [spark.read.parquet(folder) for folder in dump_folders]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dump_dfs
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line`` columns, splitting on CR, LF or CRLF."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")


def ensure_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``OutputExistsError`` if any of the paths already exists."""
    for path in paths:
        if folders.exists(spark, path):
            raise OutputExistsError(f"{path} already exists")


def write_parquet(df: DataFrame, folder: str, overwrite: bool = False) -> None:
    """Write a Parquet directory, failing if it exists unless ``overwrite`` is set."""
    if not overwrite:
        ensure_paths_absent(df.sparkSession, folder)
    df.write.parquet(folder, mode="overwrite" if overwrite else "errorifexists")
