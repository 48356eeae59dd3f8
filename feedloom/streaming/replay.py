"""Replay an archive as a stream ordered by a key column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from feedloom.sources.feeds import default_batch_rows
from feedloom.storage import folders
from feedloom.streaming.runner import Trigger

_PREFIX = "up_to_"
_GROWTH_FACTOR = 4


class Replay:
    """Stream a static table in ascending ranges of a non-null integer or timestamp key.

    Spark's file source orders files by modification time, not content. To preserve key order, the stream reads
    ``folder``, and each range is copied there only after a job using this ``trigger`` has consumed the previous
    one. A job that stops early reads little of the archive beyond the key column. Range sizes grow from about
    ``first_rows`` to about ``max_rows``, and a restart resumes after the ranges already in the folder.
    """

    def __init__(
        self,
        archive: DataFrame,
        key: str,
        folder: str,
        first_rows: int = 2_000,
        max_rows: int | None = None,
    ):
        self._archive = archive
        self._key = col(key)
        self._folder = folder
        self._spark = archive.sparkSession
        self._key_type = archive.schema[key].dataType
        self._is_time = isinstance(self._key_type, TimestampType | TimestampNTZType)
        folders.create(self._spark, folder)
        names = folders.list_subfolders(self._spark, folder)
        self._done = max(
            (
                int(name.removeprefix(_PREFIX))
                for name in names
                if name.startswith(_PREFIX)
            ),
            default=None,
        )
        upper_bounds = self._range_ends(
            max(first_rows, 1), max_rows or default_batch_rows(self._spark)
        )
        self._ends = [
            bound for bound in upper_bounds if self._done is None or bound > self._done
        ]
        if self._done is None:
            self.release()

    @property
    def trigger(self) -> Trigger:
        """A trigger that processes one range at a time until the job finishes or the archive is exhausted."""
        return Trigger(refill=self.release)

    def stream(self) -> DataFrame:
        """Return a stream of all published and future ranges. A range is never split across batches."""
        reader = self._spark.readStream.schema(self._archive.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._folder)

    def release(self) -> bool:
        """Publish the next range to the stream. Return False if no ranges were left."""
        if not self._ends:
            return False
        upper_bound = self._ends.pop(0)
        range_df = self._archive.where(self._is_up_to(upper_bound))
        if self._done is not None:
            range_df = range_df.where(~self._is_up_to(self._done))
        folders.write_parquet_atomically(
            range_df, f"{self._folder}/{_PREFIX}{upper_bound}"
        )
        self._done = upper_bound
        return True

    def _is_up_to(self, bound: int) -> Column:
        return self._key <= (
            timestamp_micros(lit(bound)) if self._is_time else lit(bound)
        ).cast(self._key_type)

    def _range_ends(self, first_rows: int, max_rows: int) -> list[int]:
        total_rows = self._archive.count()
        range_size = min(first_rows, max_rows)
        quantiles = []
        cumulative_rows = range_size
        while cumulative_rows < total_rows:
            quantiles.append(cumulative_rows / total_rows)
            range_size = min(_GROWTH_FACTOR * range_size, max_rows)
            cumulative_rows += range_size
        numeric_key = (
            unix_micros(self._key.cast("timestamp")) if self._is_time else self._key
        )
        bounds, max_key = self._archive.agg(
            percentile_approx(numeric_key, [*quantiles, 1.0]), F.max(numeric_key)
        ).first()
        return sorted({*bounds[:-1], max_key}) if total_rows else []
