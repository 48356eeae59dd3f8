"""Distributed prefix sums over groups of any size.

Input rows need four columns: ``group``, ``amount``, and the sort keys ``block`` and ``rank``. Each task computes
a running total within a block and adds the total of the preceding blocks, so even a heavily skewed group is
distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
    zeroifnull,
)

from feedloom.session import task_count

_BLOCKS_PER_TASK = 4


def shuffled_order(spark: SparkSession, *key_cols: Column | str) -> list[Column]:
    """Return ``block`` and ``rank`` columns for a pseudorandom order determined only by the values of ``key_cols``."""
    rank = xxhash64(*key_cols)
    n_bits = (_BLOCKS_PER_TASK * task_count(spark)).bit_length()
    return [shiftright(rank, 64 - n_bits).alias("block"), rank.alias("rank")]


def stored_order() -> list[Column]:
    """Return ``block`` and ``rank`` columns for one directory's storage order: by file, then position in the file.

    Files are sorted by part number and then by name, since ``part-100000`` precedes ``part-99999`` lexicographically.
    """
    file_path = input_file_name()
    block_start = input_file_block_start().alias("start")
    file_name = substring_index(file_path, "/", -1)
    part = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("bigint")
    block = struct(
        zeroifnull(part).alias("part"),
        file_path.alias("file"),
        block_start,
        spark_partition_id().alias("task"),
    )
    return [block.alias("block"), monotonically_increasing_id().alias("rank")]


def sum_by_block(df: DataFrame) -> DataFrame:
    """Sum ``amount`` by ``group`` and ``block``."""
    return df.groupBy("group", "block").agg(F.sum("amount").alias("amount"))


def with_prefix_sum(df: DataFrame, block_totals: DataFrame | None = None) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group. Groups and blocks must not be null.

    Ties in rank are ordered arbitrarily. Pass a precomputed ``sum_by_block`` result as ``block_totals`` to save a scan.
    """

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - col("amount")

    block_totals = sum_by_block(df) if block_totals is None else block_totals
    offsets = block_totals.select(
        "group", "block", exclusive_prefix_sum("block", "group").alias("before")
    )
    prefix_sum = col("before") + exclusive_prefix_sum("rank", "group", "block")
    return df.join(offsets, ["group", "block"]).withColumn("before", prefix_sum)
