"""Build the silver and gold layers. Each streams from the previous layer with its own checkpoint.

Bronze (see ``ingest``) stores flattened tweets, silver their entities, and gold the daily counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from feedloom.functions.dates import to_utc_date
from feedloom.operators.entities import Gazetteer
from feedloom.sources.feeds import parquet_stream
from feedloom.storage.batches import BatchFolder
from feedloom.storage.upserts import UpsertTable
from feedloom.storage.workspace import Workspace
from feedloom.streaming.ingest import BRONZE_TWEETS
from feedloom.streaming.runner import Trigger, append_batches, sync_aggregate_to_table

SILVER = "lake/silver/entities"
GOLD_TABLE = "gold_daily_entities"

_BRONZE_SCHEMA = "message_id bigint, id_str string, received_at timestamp, text string"
_SILVER_SCHEMA = "message_id bigint, id_str string, ner string, word string, day date"
_GOLD_KEY = ("day", "ner", "word")

EVERY_FIVE_MINUTES = Trigger("5 minutes")


def build_silver(
    term_lists: DataFrame, workspace: Workspace, trigger: Trigger = EVERY_FIVE_MINUTES
) -> DataFrame:
    """Append entities from new bronze tweets to silver, partitioned by UTC arrival date, and return silver."""
    bronze = parquet_stream(
        workspace.spark,
        workspace.path(BRONZE_TWEETS),
        StructType.fromDDL(_BRONZE_SCHEMA),
    )
    silver = _get_silver_folder(workspace)
    dated_tweets = bronze.withColumn("day", to_utc_date(col("received_at")))
    append_batches(
        dated_tweets,
        silver,
        workspace.checkpoint("silver"),
        trigger,
        Gazetteer(term_lists).tag,
    )
    return silver.read()


def build_gold(
    workspace: Workspace, trigger: Trigger = EVERY_FIVE_MINUTES
) -> DataFrame:
    """Update message and distinct tweet counts per day and entity from new silver rows, and return gold.

    Each batch reads only its own rows and writes only changed counts. To count arbitrarily late messages exactly,
    the state store retains every tweet's entities by day, so it should be disk-backed (see ``session``).
    """
    entities = _get_silver_folder(workspace).follow().select(*_GOLD_KEY, "id_str")
    deduplicated = entities.dropDuplicates().withColumn("is_tweet", lit(True))
    counts = (
        deduplicated.unionByName(entities.withColumn("is_tweet", lit(False)))
        .groupBy(*_GOLD_KEY)
        .agg(
            count_if(~col("is_tweet")).alias("n_messages"),
            count_if("is_tweet").alias("n_tweets"),
        )
    )
    gold = UpsertTable(workspace, GOLD_TABLE, ",".join(_GOLD_KEY), counts.schema)
    sync_aggregate_to_table(counts, gold, workspace.checkpoint(GOLD_TABLE), trigger)
    return gold.read()


def _get_silver_folder(workspace: Workspace) -> BatchFolder:
    return BatchFolder(
        workspace.spark,
        workspace.path(SILVER),
        StructType.fromDDL(_SILVER_SCHEMA),
        ("day",),
    )
