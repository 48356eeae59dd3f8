"""Text deduplication and duplicate statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lower,
    min_by,
    posexplode,
    struct,
    unhex,
    when,
)

from feedloom.functions.text import content_hash, strip


def deduplicate_by_text(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Keep the first row for each stripped, non-null ``text`` and add its occurrence count as ``n_copies``.

    Uses an aggregation rather than a window: partial aggregation reduces each task's duplicates to one
    row before the shuffle, so even a text that makes up a third of the table causes no skew.
    """
    other_cols = [name for name in df.columns if name not in (order_col, "text")]
    aggregates = [F.min(order_col).alias(order_col), count("*").alias("n_copies")]
    if other_cols:
        aggregates.append(min_by(struct(*other_cols), order_col).alias("_first"))
    grouped_df = (
        df.where(col("text").isNotNull())
        .groupBy(strip(col("text")).alias("text"))
        .agg(*aggregates)
    )
    columns = [
        col("_first")[name].alias(name) if name in other_cols else name
        for name in df.columns
    ]
    return grouped_df.select(*columns, "n_copies")


def get_distinct_texts(tweets: DataFrame) -> DataFrame:
    """Return each distinct stripped ``text`` with the ``row_id`` of its first occurrence."""
    return deduplicate_by_text(tweets.select("row_id", "text")).drop("n_copies")


def compute_duplicate_stats(tweets: DataFrame) -> DataFrame:
    """Return the row count, distinct tweet and source counts, and first and last ``row_id`` per text ``hash``.

    Aggregates in two stages to avoid skew. The first groups by (hash, tweet) or (hash, source), which spreads
    a viral text across all tasks. The second merges one partial row per task. The source groups cover every row,
    so a tweet group is shuffled again only if it has surplus rows: duplicates, or rows with a null id.
    """
    is_source = col("kind") == 1
    has_value = col("value").isNotNull()
    row_id = when(is_source, col("row_id"))
    n_rows = F.sum(when(is_source, col("count")))
    return (
        tweets.where(col("text").isNotNull())
        .withColumn("digest", unhex(content_hash(col("text"))))
        .select(
            "digest",
            "row_id",
            posexplode(array("id_str", "source")).alias("kind", "value"),
        )
        .groupBy("digest", "kind", "value")
        .agg(
            count("*").alias("count"),
            F.min(row_id).alias("first"),
            F.max(row_id).alias("last"),
        )
        .withColumn(
            "surplus",
            when(is_source, 0).otherwise(col("count") - has_value.cast("int")),
        )
        .where(is_source | (col("surplus") > 0))
        .groupBy("digest")
        .agg(
            lower(F.hex("digest")).alias("hash"),
            n_rows.alias("n_rows"),
            (n_rows - F.sum("surplus")).alias("n_tweets"),
            count_if(is_source & has_value).alias("n_sources"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
        )
        .drop("digest")
    )
