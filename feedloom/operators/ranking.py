"""Top-k ranking, consecutive row numbering and pagination without sorting a whole table in a single task."""

import copy
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from feedloom.functions.arrays import typed_literal
from feedloom.operators.frames import collect_at_most, with_column_once
from feedloom.session import task_count
from feedloom.storage.folders import materialize

PAGE_SIZE = 50
MAX_GROUPS = 100

_RANGES_PER_TASK = 4
_SAMPLE_PER_RANGE = 20


def top_ranked(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``position`` column. ``order_by`` must not produce ties.

    Each task keeps only its local top ``k``, so the window processes at most ``k`` rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def most_frequent(
    rows: DataFrame, columns: Sequence[str], k: int, count: str = "count"
) -> DataFrame:
    """Return the ``k`` most frequent values of ``columns`` with their counts, breaking ties by ascending value."""
    counts = (
        rows.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias(count))
    )
    return top_ranked(counts, [desc(count), *columns], k)


def with_unique_ids(rows: DataFrame, output_col: str) -> DataFrame:
    """Add increasing, non-consecutive ids without a shuffle. The result is materialized to keep the ids stable."""
    return materialize(rows.withColumn(output_col, monotonically_increasing_id()))


def range_sample_size(spark: SparkSession) -> int:
    """Return the target sample size for ``KeyOrder``. It scales with the task count, not the row count."""
    return _SAMPLE_PER_RANGE * _RANGES_PER_TASK * task_count(spark)


def _compute_range_boundaries(rows: DataFrame, key: str, n_rows: int) -> list[int]:
    """Return boundary keys that split the rows into a few ranges per task."""
    sample_size = range_sample_size(rows.sparkSession)
    sampled_keys = rows.select(key).sample(
        sample_size / max(n_rows, sample_size), seed=0
    )
    return [
        row[key]
        for row in sampled_keys.orderBy(key).take(2 * sample_size)[
            _SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE
        ]
    ]


class KeyOrder:
    """Distributed row numbering in ascending order of a unique integer key.

    The key is sampled to define ranges of similar size, then the rows in each range are counted;
    these passes read only the key. A row's position is the number of rows in earlier ranges
    plus its rank within its own range. The range depends only on the key, so positions are
    stable across task retries.

    If ``within`` names a low-cardinality string column, numbering restarts for each of its values.
    Passing an existing random ``sample`` as (DataFrame, row count) saves two passes and does not affect positions.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        within: str | None = None,
        sample: tuple[DataFrame, int] | None = None,
    ):
        self.rows = rows
        self.key = key
        sample_df, n_sampled = sample or (rows, rows.count())
        self._borders = _compute_range_boundaries(sample_df, key, n_sampled)
        self._group = col(within) if within else lit("")
        self._rows_before = self._count_ranges()

    @property
    def total(self) -> int:
        """The total row count."""
        return sum(offsets[-1] for offsets in self._rows_before.values())

    def where(self, condition: Column) -> "KeyOrder":
        """Return a ``KeyOrder`` for the rows matching ``condition``. It reuses the ranges, so it needs only one pass."""
        subset = copy.copy(self)
        # This lets a page query filter by key range first and evaluate the condition only on the remaining rows.
        subset.rows = (
            with_column_once(self.rows, "_meets", condition)
            .where("_meets")
            .drop("_meets")
        )
        subset._rows_before = subset._count_ranges()
        return subset

    def numbered(self, output_col: str, overall: str | None = None) -> DataFrame:
        """Return all rows with their 1-based position in ``output_col``.

        ``overall`` names an extra column for the global position, ignoring ``within``, computed in the same shuffle.
        """
        return self._number(self.rows, output_col, overall)

    def covering(self, first: int, last: int) -> Column:
        """Build a key predicate that selects the complete ranges containing positions ``first`` to ``last``."""
        overlapping_ranges = [
            index
            for offsets in self._rows_before.values()
            for index in range(len(self._borders) + 1)
            if offsets[index] < last and offsets[index + 1] >= first
        ]
        predicate = lit(bool(overlapping_ranges))
        if overlapping_ranges and min(overlapping_ranges) > 0:
            predicate &= col(self.key) >= self._borders[min(overlapping_ranges) - 1]
        if overlapping_ranges and max(overlapping_ranges) < len(self._borders):
            predicate &= col(self.key) < self._borders[max(overlapping_ranges)]
        return predicate

    def between(self, first: int, last: int, output_col: str) -> DataFrame:
        """Return the rows at positions ``first`` to ``last`` inclusive, reading only the key ranges that contain them."""
        candidates = self.rows.where(self.covering(first, last))
        return self._number(candidates, output_col).where(
            col(output_col).between(first, last)
        )

    def first(self, count: int) -> DataFrame:
        """Return the ``count`` rows with the lowest keys. Unlike ``limit``, this preserves partitioning."""
        if count >= self.total:
            return self.rows
        cutoff_key = (
            self.between(count + 1, count + 1, "_position").select(self.key).first()[0]
        )
        return self.rows.where(col(self.key) < cutoff_key)

    def page(
        self, page_number: int, output_col: str, page_size: int = PAGE_SIZE
    ) -> DataFrame:
        """Return a page by its 1-based number. The last page costs no more to read than the first."""
        return self.between(
            (page_number - 1) * page_size + 1, page_number * page_size, output_col
        )

    def last_page(self, page_size: int = PAGE_SIZE) -> int:
        """Return the number of the last non-empty page."""
        return -(-self.total // page_size)

    def _range(self) -> Column:
        """Compute the range index (the number of boundaries at or below the key) by binary search."""
        boundaries = typed_literal(self._borders, "array<bigint>")
        strides = [
            2**power for power in reversed(range(len(self._borders).bit_length()))
        ]

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= col(self.key), index + stride
            ).otherwise(index)

        return aggregate(typed_literal(strides, "array<int>"), lit(0), advance)

    def _count_ranges(self) -> dict[str, list[int]]:
        n_ranges = len(self._borders) + 1
        ranges = self.rows.select(
            self._group.alias("group"), self._range().alias("range")
        )
        range_counts = collect_at_most(
            ranges.groupBy("group", "range").count(), MAX_GROUPS * n_ranges
        )
        if range_counts is None:
            raise ValueError(
                f"positions can be counted within at most {MAX_GROUPS} groups"
            )
        counts_by_group: dict[str, list[int]] = {}
        for group, index, count in range_counts:
            counts_by_group.setdefault(group, [0] * n_ranges)[index] = count
        return {
            group: [0, *accumulate(counts)] for group, counts in counts_by_group.items()
        }

    def _number(
        self, rows: DataFrame, output_col: str, overall: str | None = None
    ) -> DataFrame:
        def compute_position(offsets: Column, *group_cols: str) -> Column:
            rank = row_number().over(
                Window.partitionBy("_range", *group_cols).orderBy(self.key)
            )
            return offsets[col("_range")] + rank

        with_ranges = rows.withColumns({"_group": self._group, "_range": self._range()})
        if overall:
            global_offsets = [
                sum(counts) for counts in zip(*self._rows_before.values())
            ]
            with_ranges = with_ranges.withColumn(
                overall,
                compute_position(typed_literal(global_offsets, "array<bigint>")),
            )
        group_offsets = typed_literal(self._rows_before, "map<string,array<bigint>>")[
            col("_group")
        ]
        return with_ranges.withColumn(
            output_col, compute_position(group_offsets, "_group")
        ).drop("_group", "_range")
