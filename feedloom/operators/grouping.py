"""Skew-tolerant grouping and key skew diagnostics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from feedloom.functions.arrays import let

PAGE_SPAN = 2**20

# Maps each aggregate to its partial (per-salt) function and its final merge function.
_TWO_PHASE_AGGREGATES = {
    "count": (F.count, F.sum),
    "count_distinct": (count_distinct, F.sum),
    "sum": (F.sum, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


def skew_report(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Return the null count, distinct count, largest group size and ``skew`` of each candidate key.

    ``skew`` is the row count of the most frequent value divided by the mean row count per value.
    """

    def profile_key(key: str) -> DataFrame:
        count = col("count")
        is_not_null = col("key").isNotNull()
        return (
            df.groupBy(col(key).alias("key"))
            .count()
            .agg(
                lit(f"{table_name}.{key}").alias("key_name"),
                zeroifnull(F.sum(count)).alias("n_rows"),
                zeroifnull(F.sum(when(~is_not_null, count))).alias("n_nulls"),
                F.count("key").alias("n_keys"),
                zeroifnull(F.max(when(is_not_null, count))).alias("max_rows"),
            )
        )

    mean_rows = try_divide(col("n_rows") - col("n_nulls"), "n_keys")
    return reduce(DataFrame.unionByName, map(profile_key, keys)).select(
        "key_name",
        "n_rows",
        "n_nulls",
        try_divide("n_nulls", "n_rows").alias("null_share"),
        "n_keys",
        "max_rows",
        try_divide("max_rows", mean_rows).alias("skew"),
    )


def shuffle_balance(
    df: DataFrame, table_name: str, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Report how evenly each candidate key would hash into ``n_partitions``, without repartitioning the data.

    ``imbalance`` is the row count of the largest partition divided by the mean partition size.
    """
    key_partitions = [
        struct(lit(f"{table_name}.{key}"), pmod(F.hash(key), lit(n_partitions)))
        for key in keys
    ]
    assignments_df = df.select(
        inline(array(*key_partitions)).alias("key_name", "partition")
    )
    partition_sizes_df = assignments_df.groupBy("key_name", "partition").count()
    return partition_sizes_df.groupBy("key_name").agg(
        (n_partitions - F.count("*")).alias("n_empty"),
        F.max("count").alias("max_rows"),
        (F.max("count") * n_partitions / F.sum("count")).alias("imbalance"),
    )


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    aggregates: Mapping[str, tuple[str, str]],
    n_salts: int = 64,
) -> DataFrame:
    """Aggregate by key and salt, then by key; ``aggregates`` maps output names to (function, column).

    A plain ``groupBy`` merges all partial aggregates for a key in a single task. Salting spreads
    that merge over ``n_salts`` tasks. Equal values of ``spread_by`` get the same salt, so
    ``count_distinct`` is exact for that column only.
    """
    if any(
        func == "count_distinct" and column != spread_by
        for func, column in aggregates.values()
    ):
        raise ValueError(
            f"only the distinct values of {spread_by} add up over the salts"
        )
    partial_aggs = [
        _TWO_PHASE_AGGREGATES[func][0](column).alias(name)
        for name, (func, column) in aggregates.items()
    ]
    final_aggs = [
        _TWO_PHASE_AGGREGATES[func][1](name).alias(name)
        for name, (func, _) in aggregates.items()
    ]
    return (
        df.groupBy(*keys, pmod(xxhash64(spread_by), lit(n_salts)))
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def cogroup_pages(
    df: DataFrame,
    item_col: str,
    roles: Mapping[str, str],
    key: str,
    page_span: int = PAGE_SPAN,
) -> DataFrame:
    """Collect each id's items into one sorted array per role, split into pages.

    ``roles`` maps each output array name to its id column. A ``page`` covers ``page_span``
    consecutive values of the unique integer column ``item_col``, which bounds the number of
    items per group and output row, even for a hot key.
    """
    role_keys = array(
        *[
            struct(col(column).alias(key), lit(role).alias("role"))
            for role, column in roles.items()
        ]
    )
    item_aggs = [
        sort_array(collect_list(when(col("role") == role, col(item_col)))).alias(role)
        for role in roles
    ]
    return (
        df.select(inline(role_keys), item_col)
        .where(col(key).isNotNull())
        .groupBy(key, floor(col(item_col) / page_span).alias("page"))
        .agg(*item_aggs)
    )


def merge_pages(pages_df: DataFrame, key: str) -> DataFrame:
    """Concatenate the pages from ``cogroup_pages`` for consumers that need one row per id.

    The items are already collected and sorted, but the output row size is unbounded for hot keys.
    """
    array_cols = [name for name in pages_df.columns if name not in (key, "page")]
    grouped_df = pages_df.groupBy(key).agg(
        sort_array(collect_list(struct("page", *array_cols))).alias("pages")
    )
    return grouped_df.select(
        key, *[flatten(col("pages")[name]).alias(name) for name in array_cols]
    )


def group_words_by_length(words: Column) -> Column:
    """Return one struct per word length, with ``word_length``, ``n_words`` and the sorted, ``joined`` words.

    Grouping happens within each row, so no shuffle is needed.
    """

    def build_groups(sorted_entries: Column) -> Column:
        def build_group(start: Column, stop: Column) -> Column:
            group_entries = F.slice(
                sorted_entries, start + 1, coalesce(stop, size(sorted_entries)) - start
            )
            return struct(
                sorted_entries[start]["length"].alias("word_length"),
                (coalesce(stop, size(sorted_entries)) - start)
                .cast("bigint")
                .alias("n_words"),
                array_join(group_entries["word"], "").alias("joined"),
            )

        def get_group_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["length"].eqNullSafe(get(sorted_entries, index - 1)["length"]),
                index,
            )

        group_starts = array_compact(transform(sorted_entries, get_group_start))
        return let(
            group_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), build_group
            ),
        )

    entries = transform(
        words, lambda word: struct(length(word).alias("length"), word.alias("word"))
    )
    return let(sort_array(entries), build_groups)
