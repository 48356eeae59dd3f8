"""Tests for Kafka and file-based feed sources."""

import pytest

from feedloom.sources.feeds import (
    from_kafka_records,
    throttled_stream,
    to_kafka_records,
)
from feedloom.sources.files import read_dumps, read_table, write_parquet
from feedloom.storage.workspace import OutputExistsError
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, run
from tests.helpers import (
    MESSAGES_SCHEMA,
    NOON,
    assert_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
)

KAFKA_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 10**12)
        for topic in "ab"
        for partition in (0, 1, 9_999)
    ]
    records_df = create_df(
        spark,
        KAFKA_SCHEMA,
        [(*position, NOON, str(position[2]).encode()) for position in positions],
    )
    offsets_by_id = collect_by_key(
        from_kafka_records(records_df, ["b", "a"]), "message_id", "payload"
    )
    assert [int(offsets_by_id[message_id]) for message_id in sorted(offsets_by_id)] == [
        offset for _, _, offset in positions
    ]


def test_converts_messages_to_keyed_kafka_records(spark):
    assert_rows(
        to_kafka_records(create_df(spark, MESSAGES_SCHEMA, [(7, "news", NOON, "{}")])),
        [("news", "7", "{}")],
    )


def test_throttled_stream_delivers_all_rows_within_batch_limit(spark, workspace):
    batch_sizes = []
    stream_df = throttled_stream(
        spark.range(25, numPartitions=2), workspace.path("backlog"), 10, rows_per_file=4
    )
    run(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        workspace.path("done"),
        AVAILABLE_NOW_TRIGGER,
    )
    assert sum(batch_sizes) == 25 and max(batch_sizes) <= 10


def test_replay_emits_growing_batches_in_key_order_and_resumes(spark, workspace):
    archive_df = spark.range(100).repartition(5)
    batches = []

    def run_replay(max_batches):
        replay = Replay(
            archive_df, "id", workspace.path("replay"), first_rows=10, max_rows=35
        )
        writer = replay.stream().writeStream.foreachBatch(
            lambda batch_df, _: batches.append(sorted(batch_df.collect()))
        )
        run(
            writer,
            workspace.checkpoint("play"),
            Trigger(refill=lambda: len(batches) < max_batches and replay.release()),
        )

    run_replay(2)
    assert [len(batch) for batch in batches] == [10, 35]
    run_replay(9)
    assert [row.id for batch in batches for row in batch] == list(range(100)) and max(
        map(len, batches)
    ) == 35


def test_read_table_repartitions_only_tables_with_too_few_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for table, n_files in {"one": 1, "many": 2 * n_cores}.items():
        spark.range(1_000, numPartitions=n_files).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert (
        read_table(
            spark, str(tmp_path), "one", use_all_cores=True
        ).rdd.getNumPartitions()
        == n_cores
    )
    assert "Exchange" not in get_physical_plan(
        read_table(spark, str(tmp_path), "many", use_all_cores=True)
    )


def test_read_dumps_merges_schemas_by_column_name(spark, tmp_path):
    write_parquet(create_df(spark, "a int, b string", [(1, "x")]), f"{tmp_path}/older")
    write_parquet(create_df(spark, "c int, a int", [(3, 2)]), f"{tmp_path}/newer")
    assert_rows(
        read_dumps(spark, f"{tmp_path}/older", f"{tmp_path}/newer"),
        [(1, "x", None), (2, None, 3)],
    )


def test_write_parquet_requires_overwrite_to_replace_existing_output(spark, tmp_path):
    output_dir = f"{tmp_path}/rows"
    write_parquet(spark.range(3), output_dir)
    with pytest.raises(OutputExistsError):
        write_parquet(spark.range(1), output_dir)
    write_parquet(spark.range(2), output_dir, overwrite=True)
    assert spark.read.parquet(output_dir).count() == 2
