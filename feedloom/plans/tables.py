"""Table loading, storage layout and statistics."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, size, zeroifnull

from feedloom.jobs import raw_tables
from feedloom.jobs.compaction import compact_by_day
from feedloom.operators.frames import run_concurrently
from feedloom.session import task_count
from feedloom.sources.files import read_table, table_path
from feedloom.storage import layout
from feedloom.storage.workspace import OutputExistsError, Workspace

log = logging.getLogger(__name__)


def raw_table_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the tweets with each ``if_exists`` mode, then download the table, which contains every row twice."""
    workspace = Workspace.scratch(spark)
    for mode in ("fail", "replace", "append", "fail"):
        try:
            raw_tables.upload(
                workspace, table_path(data_dir, "tweets"), version=0, if_exists=mode
            )
        except OutputExistsError as exc:
            log.warning("upload refused: %s", exc)
    return raw_tables.download(
        workspace, workspace.path("downloads", "raw_tweets"), version=0
    )


DUPLICATED_TWEETS_SQL = "SELECT * FROM tweets UNION ALL SELECT * FROM tweets"


def raw_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tweets that satisfy the raw table's constraints and report the violations for every tweet."""
    tweets = read_table(spark, data_dir, "tweets")
    accepted, rejected = raw_tables.load_checked(
        Workspace.scratch(spark), tweets, version=0
    )
    results = accepted.select("row_id", array().alias("failed")).union(
        rejected.select("row_id", "failed")
    )
    return results.select("row_id", (size("failed") == 0).alias("accepted"), "failed")


CONSTRAINT_CHECKS_SQL = """
SELECT row_id, failed = [] AS accepted, failed FROM (
    SELECT row_id, [name FOR name IN [
        if(length(id_str) <= 100, NULL, 'id_str'), if(length(created_at) <= 100, NULL, 'created_at'),
        if(length(source) <= 50, NULL, 'source'), if(length(text) <= 2048, NULL, 'text'),
        if(length(array_to_string(expanded_url, ',')) > 1024, 'expanded_url', NULL),
        if(length(array_to_string(media_url_https, ',')) > 1024, 'media_url_https', NULL)
    ] IF name IS NOT NULL] AS failed FROM tweets)"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tweets into a few size-limited files per daily partition and return file statistics."""
    output_path = Workspace.scratch(spark).path("lake", "tweets_by_day")
    return compact_by_day(spark, table_path(data_dir, "tweets"), output_path, "row_id")


def bucketed_tables_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders and line items by order key, then compute per-order totals without a shuffle."""
    workspace = Workspace.scratch(spark)
    bucket_keys = {"orders": "o_orderkey", "lineitem": "l_orderkey"}
    num_buckets = task_count(spark)

    def write_bucketed_table(table: str) -> None:
        layout.save_bucketed(
            workspace,
            read_table(spark, data_dir, table),
            table,
            bucket_keys[table],
            num_buckets,
        )

    run_concurrently(
        spark, [partial(write_bucketed_table, table) for table in bucket_keys]
    )
    by_order = layout.group_bucketed(
        workspace.table("lineitem"), "l_orderkey", num_buckets
    )
    totals = by_order.agg(
        count("*").alias("n_lines"), F.sum("l_quantity").alias("quantity")
    )
    joined = workspace.table("orders").join(
        totals.hint("merge"), col("o_orderkey") == col("l_orderkey"), "left"
    )
    return joined.select(
        "o_orderkey", "o_custkey", zeroifnull("n_lines").alias("n_lines"), "quantity"
    )


ORDER_TOTALS_SQL = """
SELECT o_orderkey, o_custkey, count(l_orderkey) AS n_lines, sum(l_quantity) AS quantity
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL"""


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and analyze the posts table, then return the catalog statistics for the numeric columns."""
    columns = (
        "post_id",
        "post_type_id",
        "parent_id",
        "owner_user_id",
        "last_editor_user_id",
        "score",
        "view_count",
    )
    workspace = Workspace.scratch(spark)
    workspace.save_table(read_table(spark, data_dir, "qa_posts"), "qa_posts")
    layout.analyze_table(workspace, "qa_posts", columns)
    return layout.get_catalog_statistics(workspace, "qa_posts", columns)
