"""Small-file compaction for streaming output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from feedloom.functions.dates import tweet_time, to_utc_date
from feedloom.storage import folders
from feedloom.storage.layout import compute_partition_file_stats, write_compacted

UNKNOWN_DAY = "unknown"
MAX_FILE_ROWS = 100_000


def compact_by_day(
    spark: SparkSession,
    source: str,
    folder: str,
    unique_key: str,
    max_file_rows: int = MAX_FILE_ROWS,
) -> DataFrame:
    """Overwrite ``folder`` with the tweets in ``source``, partitioned by UTC day, and return file statistics.

    Tweets with an unparseable creation date go to the ``unknown`` partition.
    """
    if f"{folders.qualify_path(spark, source)}/".startswith(
        f"{folders.qualify_path(spark, folder)}/"
    ):
        raise ValueError(
            f"replacing {folder} would destroy the tweets that are to be compacted"
        )
    day = coalesce(
        to_utc_date(tweet_time(col("created_at"))).cast("string"), lit(UNKNOWN_DAY)
    )
    write_compacted(
        spark.read.parquet(source).withColumn("day", day),
        folder,
        "day",
        unique_key,
        max_file_rows,
    )
    return compute_partition_file_stats(spark, folder, "day")
