"""Compaction, bucketing and catalog statistics that speed up downstream queries."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, when, xxhash64

from feedloom.operators.frames import with_column_once
from feedloom.operators.joins import lookup_join
from feedloom.session import task_count
from feedloom.storage.folders import materialize
from feedloom.storage.workspace import Workspace, quote_name

_MAX_SKEW_RATIO = 2


def write_compacted(
    df: DataFrame,
    folder: str,
    partition_column: str,
    unique_key: str,
    max_file_rows: int,
    files_per_task: int = 4,
) -> None:
    """Overwrite a directory with compacted Parquet files, partitioned by the non-null ``partition_column``.

    Each partition is salted in proportion to its row count, so a large partition is written by many
    tasks and a small one still produces a single file. Each writer leaves at most one partially
    filled file, so no partition has more than twice the minimum number of files.
    """
    writer_counts_df = df.groupBy(partition_column).agg(
        ceil(count("*") / (max_file_rows * files_per_task)).alias("_writers")
    )
    salt = pmod(xxhash64(unique_key), col("_writers"))
    (
        lookup_join(
            df, materialize(writer_counts_df), partition_column, spread_by=[unique_key]
        )
        .repartition(task_count(df.sparkSession), partition_column, salt)
        .drop("_writers")
        .write.partitionBy(partition_column)
        .options(maxRecordsPerFile=max_file_rows, partitionOverwriteMode="static")
        .parquet(folder, mode="overwrite")
    )


def compute_partition_file_stats(
    spark: SparkSession, folder: str, partition_column: str
) -> DataFrame:
    """Compute each partition's row count, file count and maximum rows per file from the stored files."""
    file_row_counts_df = (
        spark.read.schema(f"{quote_name(partition_column)} string")
        .parquet(folder)
        .groupBy(partition_column, "_metadata.file_path")
        .count()
    )
    return file_row_counts_df.groupBy(partition_column).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_files"),
        F.max("count").alias("largest_file_rows"),
    )


def save_bucketed(
    workspace: Workspace, df: DataFrame, table: str, key: str, n_buckets: int
) -> None:
    """Overwrite a table, bucketed and sorted by ``key`` so that joins on it avoid a shuffle.

    Rebalancing on the bucketing hash produces one file per bucket, and lets Spark split the
    write of a bucket skewed by a hot key across tasks.
    """
    writer = (
        df.hint("rebalance", n_buckets, col(key))
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
    )
    workspace.write_table(writer, table, "replace")


def group_bucketed(df: DataFrame, key: str, n_buckets: int) -> GroupedData:
    """Group a bucketed table by its key, avoiding a shuffle unless a hot key has skewed a bucket.

    A single task would have to read the entire skewed bucket, so in that case the table is read
    in evenly sized splits, each partially aggregated before the shuffle.
    """
    bucket_sizes_df = df.groupBy(pmod(F.hash(key), lit(n_buckets))).count()
    is_skewed = bucket_sizes_df.agg(
        F.max("count") > _MAX_SKEW_RATIO * F.sum("count") / n_buckets
    ).first()[0]
    # Spark does not recognize a generated copy of the key as the bucketing column.
    return (with_column_once(df, key, col(key)) if is_skewed else df).groupBy(key)


def analyze_table(workspace: Workspace, table: str, columns: Sequence[str]) -> None:
    """Compute table and column statistics in one scan and store them in the catalog."""
    columns_sql = ", ".join(map(quote_name, columns))
    workspace.spark.sql(
        f"ANALYZE TABLE {workspace.full_name(table)} COMPUTE STATISTICS FOR COLUMNS {columns_sql}"
    )


def get_catalog_statistics(
    workspace: Workspace, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return catalog statistics for integer columns, one row per column, without scanning the table."""
    spark = workspace.spark
    full_name = workspace.full_name(table)
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {full_name} AS JSON").first()[0]
    )
    n_rows = lit(metadata["statistics"]["num_rows"]).cast("bigint")
    column_info_df = reduce(
        DataFrame.unionByName,
        [
            spark.sql(
                f"DESCRIBE TABLE EXTENDED {full_name} {quote_name(column)}"
            ).withColumn("column_name", lit(column))
            for column in columns
        ],
    )
    stat_names = {
        "n_nulls": "num_nulls",
        "min_value": "min",
        "max_value": "max",
        "n_distinct": "distinct_count",
    }
    value = col("info_value").try_cast("bigint")
    return column_info_df.groupBy("column_name").agg(
        n_rows.alias("n_rows"),
        *[
            F.max(when(col("info_name") == stat_name, value)).alias(alias)
            for alias, stat_name in stat_names.items()
        ],
    )
