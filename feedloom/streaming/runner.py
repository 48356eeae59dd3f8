"""Streaming query lifecycle management, triggers and sinks."""

import math
import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedloom.storage import folders
from feedloom.storage.upserts import UpsertTable

_POLL_SECONDS = 0.25


@dataclass(frozen=True)
class Trigger:
    """Settings that control when a streaming job processes input.

    With an ``interval``, the job keeps running and starts a batch at that interval; without one, it
    processes the available input and stops. ``time_limit`` is the maximum run time in seconds.
    ``refill`` is called whenever the input is exhausted and returns whether it added more.
    """

    interval: str | None = None
    time_limit: float | None = None
    refill: Callable[[], bool] | None = None


LIVE_TRIGGER = Trigger("5 seconds")
AVAILABLE_NOW_TRIGGER = Trigger()


class BatchSink(Protocol):
    """Sink interface used by ``append_batches``."""

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is known to be committed."""

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch and return its row count."""


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Run a query until its input is exhausted, its time limit expires, or ``until`` returns True."""
    run_all({checkpoint: writer}, trigger, until)


def run_all(
    writers: Mapping[str, DataStreamWriter],
    trigger: Trigger,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Like ``run``, but for concurrent queries keyed by checkpoint path. If one fails, all are stopped."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    deadline = time.monotonic() + (
        math.inf if trigger.time_limit is None else trigger.time_limit
    )

    def should_stop() -> bool:
        return until() or time.monotonic() >= deadline

    while True:
        with ExitStack() as stack:
            active_queries = []
            for checkpoint, writer in writers.items():
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger_options)
                    .start()
                )
                stack.callback(active_queries[-1].stop)
            while active_queries and not should_stop():
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        if should_stop() or not (trigger.refill and trigger.refill()):
            return


def create_lake_writer(
    stream: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Create a writer that appends to a Parquet folder, with exactly-once semantics when run with ``checkpoint``."""
    _require_checkpoint(
        stream,
        checkpoint,
        has_output=folders.exists(stream.sparkSession, f"{folder}/_spark_metadata"),
    )
    return stream.writeStream.format("parquet").option("path", folder)


def append_to_lake(
    stream: DataFrame, folder: str, checkpoint: str, trigger: Trigger
) -> DataFrame:
    """Append a stream to a Parquet folder exactly once and return the folder's contents."""
    run(create_lake_writer(stream, folder, checkpoint), checkpoint, trigger)
    return stream.sparkSession.read.schema(stream.schema).parquet(folder)


def for_each_new_batch(
    stream: DataFrame,
    sink: BatchSink | UpsertTable,
    checkpoint: str,
    trigger: Trigger,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` for each batch of a stateless stream, skipping those already committed to ``sink``."""

    def process_if_new(batch: DataFrame, batch_id: int) -> None:
        if not sink.holds(batch_id):
            process_batch(batch, batch_id)

    _require_checkpoint(stream, checkpoint, has_output=sink.holds(0))
    run(stream.writeStream.foreachBatch(process_if_new), checkpoint, trigger)


def append_batches(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Append each batch to a sink. ``transform`` may use any batch DataFrame operation."""
    for_each_new_batch(
        stream,
        sink,
        checkpoint,
        trigger,
        lambda batch, batch_id: sink.append(transform(batch), batch_id),
    )


def sync_aggregate_to_table(
    aggregate: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: Trigger,
    mode: str = "update",
    after_batch: Callable[[], object] = lambda: None,
) -> None:
    """Keep a table in sync with a streaming aggregate.

    ``update`` mode upserts only the groups that a batch changed. ``complete`` mode overwrites the table
    on each batch, which suits small aggregates. ``after_batch`` may run more than once per batch.
    """
    write_to_table = {"update": table.upsert, "complete": table.replace}[mode]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # A replayed batch must still be evaluated, or its updates would be missing from the aggregation state.
            batch.write.format("noop").mode("append").save()
        else:
            write_to_table(batch, batch_id)
        after_batch()

    _require_checkpoint(aggregate, checkpoint, has_output=table.holds(0))
    run(
        aggregate.writeStream.outputMode(mode).foreachBatch(write_batch),
        checkpoint,
        trigger,
    )


def _require_checkpoint(stream: DataFrame, checkpoint: str, has_output: bool) -> None:
    """Raise if output exists without a checkpoint: batch IDs would restart at 0 and be mistaken for replays."""
    if has_output and not folders.exists(stream.sparkSession, checkpoint):
        raise RuntimeError(
            f"the job has output from an earlier run, but its checkpoint {checkpoint} is gone"
        )
