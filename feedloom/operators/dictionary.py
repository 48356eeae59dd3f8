"""Element-wise lookup of token arrays in a lookup table of any size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    transform,
)

from feedloom.functions.arrays import constant_lookup
from feedloom.operators.frames import collect_if_small
from feedloom.operators.joins import lookup_join
from feedloom.operators.ranking import with_unique_ids

INLINE_LIMIT = 20_000


class LookupTable:
    """A two-column table of unique, non-null string keys and their non-null values.

    Up to ``inline_limit`` small entries are inlined in the query plan as a literal, so lookups need
    no shuffle and also work on streaming DataFrames. A larger table falls back to a join, which gives
    the same result but requires a batch DataFrame, such as a micro-batch from ``append_batches``.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = entries.toDF("key", "value")
        value_type = self._entries.schema["value"].dataType.simpleString()
        inline_entries = collect_if_small(self._entries, inline_limit)
        self._find = (
            None
            if inline_entries is None
            else constant_lookup(dict(inline_entries), value_type)
        )

    def look_up(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Set ``output_col`` to the value for each element of the array ``keys``, with null for missing keys."""
        return self._apply(df, keys, output_col, transform, lambda _, value: value)

    def replace(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Like ``look_up``, but leave unmatched elements unchanged."""
        return self._apply(
            df, keys, output_col, transform, lambda key, value: coalesce(value, key)
        )

    def remove(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Set ``output_col`` to the elements of the array ``keys`` that are not in the lookup table."""
        return self._apply(
            df, keys, output_col, F.filter, lambda _, value: value.isNull()
        )

    def _apply(
        self,
        df: DataFrame,
        keys: Column,
        output_col: str,
        array_fn: Callable,
        element_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply the higher-order function ``array_fn`` to ``keys``, calling ``element_fn`` with each key and its value."""
        if self._find:
            return df.withColumn(
                output_col, array_fn(keys, lambda key: element_fn(key, self._find(key)))
            )
        if df.isStreaming:
            raise ValueError(
                "this word list is too large to travel with a stream; apply it to each batch instead"
            )
        indexed_df = with_unique_ids(df.withColumn("_keys", keys), "_row")
        exploded_df = indexed_df.select(
            "_row", posexplode("_keys").alias("position", "key")
        )
        ordered_values = sort_array(collect_list(struct("position", "value")))[
            "value"
        ].alias("_values")
        values_df = (
            lookup_join(exploded_df, self._entries, "key", spread_by=["_row"])
            .groupBy("_row")
            .agg(ordered_values)
        )
        result = array_fn(
            "_keys", lambda key, position: element_fn(key, col("_values")[position])
        )
        return (
            indexed_df.join(values_df, "_row", "left")
            .withColumn(output_col, result)
            .drop("_row", "_keys", "_values")
        )
