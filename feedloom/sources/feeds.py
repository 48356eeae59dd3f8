"""Streaming sources and the Kafka sink.

A *feed* is a streaming DataFrame of messages with ``message_id``, ``topic``, ``received_at``
and ``payload`` columns. Jobs consume a feed the same way whether it is backed by Kafka or by files.

Micro-batch size is capped so that little work is lost if a query stops during a large backlog. The default is
about one full task's worth of data per shuffle partition. ``BATCH_BYTES_SETTING`` overrides it for file sources.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, trim, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from feedloom.session import task_count
from feedloom.sources.files import is_underpartitioned, table_path
from feedloom.storage import folders

AI_TOPIC = "ai_tweets_topic"
MIXED_TOPIC = "mix_tweets_topic"
NEWS_TOPIC = "news_data"

MESSAGE_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("topic", StringType())
    .add("received_at", TimestampType())
    .add("payload", StringType())
)

MAX_KAFKA_PARTITIONS = 10_000

BATCH_BYTES_SETTING = "feedloom.stream.maxBytesPerBatch"

_MIN_ROWS_PER_TASK = 5_000
_BATCH_BYTES_PER_TASK = 2**27
_BATCH_MESSAGES_PER_TASK = 250_000


def default_batch_rows(spark: SparkSession) -> int:
    """Return the default maximum number of messages per micro-batch."""
    return _BATCH_MESSAGES_PER_TASK * task_count(spark)


def kafka_feed(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    messages_per_batch: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to Kafka topics. Spark's Kafka connector must be on the classpath."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader.options(
        subscribe=",".join(topics),
        startingOffsets=starting_offsets,
        failOnDataLoss=fail_on_data_loss,
    )
    reader.option(
        "maxOffsetsPerTrigger", messages_per_batch or default_batch_rows(spark)
    )
    return from_kafka_records(reader.load(), topics)


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase with the offset and are stable on replay."""
    topic_index = array_position(lit(sorted(topics)), col("topic")) - 1
    message_id = (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")) * len(
        topics
    ) + topic_index
    return records.select(
        message_id.alias("message_id"),
        "topic",
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by ``message_id`` so that consumers can deduplicate them."""
    return messages.select(
        "topic",
        col("message_id").cast("string").alias("key"),
        col("payload").alias("value"),
    )


class KafkaSink:
    """Publishes batches of messages to their Kafka topics with at-least-once delivery."""

    def __init__(self, servers: str):
        self.servers = servers

    def send(self, messages: DataFrame) -> int:
        """Publish the messages and return the number sent."""
        observation = Observation()
        records = to_kafka_records(messages).observe(
            observation, count("*").alias("rows")
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()
        return observation.get["rows"]

    def holds(self, batch_id: int) -> bool:
        """Always return False, because Kafka does not track which batches have been written."""
        return False

    def append(self, batch_df: DataFrame, batch_id: int) -> int:
        """Publish one micro-batch and return its row count."""
        return self.send(batch_df)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory as a stream. If ``schema`` is omitted, infer it from the existing files."""
    return (
        _file_reader(spark, files_per_batch)
        .schema(schema or spark.read.parquet(folder).schema)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in ``data_dir`` as a stream, repartitioning across all cores if it has too few partitions."""
    static_df = spark.read.parquet(table_path(data_dir, table))
    # The file source requires a directory, but also accepts a glob pattern that matches a single file.
    stream = parquet_stream(
        spark, table_path(data_dir, f"{{{table}}}"), static_df.schema
    )
    return (
        stream.repartition(spark.sparkContext.defaultParallelism)
        if is_underpartitioned(static_df)
        else stream
    )


def json_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of JSON Lines files as a feed on ``MIXED_TOPIC``, with one message per non-blank line.

    ``received_at`` is the file modification time. ``message_id`` is a hash of the file name and line
    content, so IDs are unordered.
    """
    lines = _file_reader(spark, files_per_batch).text(folder)
    return lines.where(trim("value") != "").select(
        xxhash64("_metadata.file_name", "value").alias("message_id"),
        lit(MIXED_TOPIC).alias("topic"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    )


def throttled_stream(
    backlog: DataFrame, folder: str, rows_per_batch: int, rows_per_file: int = 250_000
) -> DataFrame:
    """Stream a stored backlog with at most ``rows_per_batch`` rows per micro-batch.

    The file source can limit batches by file count but not by row count, so the backlog is first staged
    in ``folder`` as files with a bounded number of rows. A restarted query reuses the staged files.
    """
    spark = backlog.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_TASK
    )
    files_per_batch = max(math.ceil(rows_per_batch / rows_per_file), parallelism)
    if not folders.has_commit_marker(spark, folder):
        folders.write_parquet_with_marker(
            backlog, folder, max_file_rows=rows_per_batch // files_per_batch
        )
    return parquet_stream(spark, folder, backlog.schema, files_per_batch)


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = spark.conf.get(
        BATCH_BYTES_SETTING, None
    ) or _BATCH_BYTES_PER_TASK * task_count(spark)
    return reader.option("maxBytesPerTrigger", max_bytes)
