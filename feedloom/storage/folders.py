"""Directory utilities for Hadoop-compatible file systems and the cluster's shared scratch directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SUCCESS_MARKER = "_SUCCESS"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named subdirectory of the shared directory, deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but as Parquet, enabling column and partition pruning and accurate size statistics."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``stage``, but also return the row count, observed during the write to avoid a second scan."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, count("*").alias("rows")))
    return staged_df, observation.get["rows"]


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_parquet_with_marker(
    rows: DataFrame,
    folder: str,
    partition_by: tuple[str, ...] = (),
    max_file_rows: int = 0,
) -> None:
    """Write a Parquet directory, adding a ``_SUCCESS`` marker only after all rows are written."""
    (
        rows.write.partitionBy(*partition_by)
        .options(partitionOverwriteMode="static", maxRecordsPerFile=max_file_rows)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(folder, mode="overwrite")
    )


def write_parquet_atomically(
    rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Like ``write_parquet_with_marker``, but for a new directory, hidden from streaming readers until complete."""
    spark = rows.sparkSession
    parent_dir = folder.rpartition("/")[0]
    staging_dir = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    write_parquet_with_marker(rows, staging_dir, partition_by)
    fs, target_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_dir)[1], target_path
    ):
        raise OSError(f"{staging_dir} is complete, but could not become {folder}")


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def has_commit_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker from ``write_parquet_with_marker``."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist, so it can be read before the first write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subdirectories, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


class TempParquetFolder:
    """A uniquely named Parquet directory that the current run wrote and can therefore delete."""

    def __init__(self, rows: DataFrame, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._file_system, self._location = _get_filesystem_and_path(
            rows.sparkSession, f"{parent_dir}/{self.name}"
        )
        write_parquet_with_marker(rows, f"{parent_dir}/{self.name}")

    def discard(self) -> None:
        """Delete the directory."""
        self._file_system.delete(self._location, True)


class ChunkedStagingArea:
    """Like ``stage``, but in numbered partitions that can each be deleted once processed."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "spool")
        self._schema = None

    def add(self, rows: DataFrame, partition_id: Column) -> None:
        """Append rows, partitioned by ``partition_id``. Every call must use the same schema."""
        partitioned_df = rows.withColumn("part", partition_id.cast("int"))
        partitioned_df.write.partitionBy("part").parquet(
            self._folder, mode="append", compression="zstd"
        )
        self._schema = partitioned_df.schema

    def read(self) -> DataFrame:
        """Read all remaining staged rows, including the ``part`` column."""
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def discard(self, partition_id: int) -> None:
        """Delete a partition if it exists."""
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, f"{self._folder}/part={partition_id:d}"
        )
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
