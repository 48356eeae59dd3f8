"""List, load and export the versioned raw tweet tables."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    count,
    from_json,
    length,
    lit,
    size,
    when,
)

from feedloom.sources.files import write_parquet
from feedloom.sources.jdbc import Database
from feedloom.storage.workspace import MissingTableError, Workspace

RAW_PREFIX = "raw_tweet_dataset_"

# Maximum column lengths in the raw table, in characters. Text columns are required; array columns are nullable.
TEXT_LIMITS = {"id_str": 100, "created_at": 100, "source": 50, "text": 2048}
LIST_LIMITS = {"expanded_url": 1024, "media_url_https": 1024}


def raw_table_name(version: int) -> str:
    """Return the raw table name for a version."""
    return f"{RAW_PREFIX}{version}"


def list_versions(workspace: Workspace) -> dict[int, str]:
    """Return the catalog's raw table names keyed by version, in ascending order. Fails if there are none."""
    names = workspace.table_names(re.escape(RAW_PREFIX) + "[0-9]+")
    if not names:
        raise MissingTableError(f"there is no raw tweet table in {workspace.root}")
    return dict(sorted((int(name.removeprefix(RAW_PREFIX)), name) for name in names))


def read_version(workspace: Workspace, version: int | None = None) -> DataFrame:
    """Read the raw table for a version, defaulting to the latest."""
    versions = list_versions(workspace)
    if version is not None and version not in versions:
        raise MissingTableError(
            f"there is no raw tweet table of version {version}, only of {list(versions)}"
        )
    return workspace.table(versions[max(versions) if version is None else version])


def describe_versions(workspace: Workspace) -> DataFrame:
    """Return one row per raw table with ``version``, ``table_name``, ``n_rows`` and ``is_latest``."""
    versions = list_versions(workspace)
    summaries = [
        workspace.table(name).agg(
            lit(version).alias("version"),
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(version == max(versions)).alias("is_latest"),
        )
        for version, name in versions.items()
    ]
    return reduce(DataFrame.union, summaries)


def upload(
    workspace: Workspace, path: str, version: int, if_exists: str = "fail"
) -> None:
    """Load Parquet files into a raw table. ``if_exists`` is ``fail``, ``replace`` or ``append``."""
    workspace.save_table(
        workspace.spark.read.parquet(path), raw_table_name(version), if_exists
    )


def download(
    workspace: Workspace, path: str, version: int, overwrite: bool = False
) -> DataFrame:
    """Export a raw table to Parquet and return the exported rows."""
    write_parquet(read_version(workspace, version), path, overwrite)
    return workspace.spark.read.parquet(path)


def upload_to_database(
    spark: SparkSession, database: Database, path: str, version: int, if_exists: str
) -> None:
    """Like ``upload``, but write to a relational database. URL arrays are stored as JSON."""
    database.write(spark.read.parquet(path), raw_table_name(version), if_exists)


def download_from_database(
    spark: SparkSession,
    database: Database,
    path: str,
    version: int,
    overwrite: bool = False,
    partition_column: str = "row_id",
) -> DataFrame:
    """Like ``download``, but read from a relational database in parallel, partitioned by ``partition_column``."""
    source_df = database.read(spark, raw_table_name(version), partition_column)
    array_columns = {name: from_json(name, "array<string>") for name in LIST_LIMITS}
    write_parquet(source_df.withColumns(array_columns), path, overwrite)
    return spark.read.parquet(path)


def find_limit_violations() -> Column:
    """Return the names of the columns in which a flattened tweet violates the raw table's constraints."""
    violations = {
        name: coalesce(length(name) > limit, lit(True))
        for name, limit in TEXT_LIMITS.items()
    }
    violations |= {
        name: length(array_join(name, ",")) > limit
        for name, limit in LIST_LIMITS.items()
    }
    return array_remove(
        array(
            *[
                when(is_invalid, name).otherwise("")
                for name, is_invalid in violations.items()
            ]
        ),
        "",
    )


def load_checked(
    workspace: Workspace, tweets: DataFrame, version: int
) -> tuple[DataFrame, DataFrame]:
    """Append valid tweets to the raw table without truncation, and quarantine the rest.

    Returns the raw table and ``refused_<raw table>``, where ``failed`` lists each row's invalid columns.
    """
    raw_table = raw_table_name(version)
    quarantine_table = f"refused_{raw_table_name(version)}"
    checked = tweets.withColumn("failed", find_limit_violations())
    workspace.ensure_table(raw_table, tweets.schema)
    workspace.save_table(
        checked.where(size("failed") == 0).drop("failed"), raw_table, "append"
    )
    workspace.save_table(checked.where(size("failed") > 0), quarantine_table, "append")
    return workspace.table(raw_table), workspace.table(quarantine_table)
