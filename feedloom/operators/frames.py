"""Small helpers for working with DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from feedloom.functions.arrays import typed_literal
from feedloom.session import task_count

SMALL_ROW_BYTES = 1024


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown copies a projected expression into the filter. Spark does not do this through
    a generator, so the value is wrapped in one that yields exactly one row per input row.
    """
    return df.withColumn(name, explode(array(value)))


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``. Fetches at most ``limit + 1`` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Like ``collect_at_most``, but also return None if the total JSON size exceeds ``limit * SMALL_ROW_BYTES``.

    Sizes are computed on the executors, and large rows are collected only once the total is known to fit.
    """
    row_struct = struct("*")
    row_bytes = octet_length(to_json(row_struct))
    sized_rows = collect_at_most(
        df.select(row_bytes, when(row_bytes <= SMALL_ROW_BYTES, row_struct)), limit
    )
    if (
        sized_rows is None
        or sum(size for size, _ in sized_rows) > limit * SMALL_ROW_BYTES
    ):
        return None
    small_rows = [row for _, row in sized_rows]
    return df.collect() if None in small_rows else small_rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of numbers and strings, such as a log entry.

    The result is written as one file.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = typed_literal(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        f"array<{schema.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def repartition_deterministically(
    df: DataFrame, key: str, rows_worth_a_task: int
) -> DataFrame:
    """Repartition and sort by a unique key, so that a seeded model does not depend on the input layout.

    Small inputs get few partitions, because every task sends a model-sized result in every iteration.
    """
    n_partitions = min(task_count(df.sparkSession), df.count() // rows_worth_a_task + 1)
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
