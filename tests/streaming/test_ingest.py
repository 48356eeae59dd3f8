"""Tests for streaming ingestion across stops, crashes and restarts. All messages are synthetic."""

import os

import pytest

from feedloom.sources.feeds import (
    AI_TOPIC,
    MESSAGE_SCHEMA,
    MIXED_TOPIC,
    json_lines_stream,
)
from feedloom.storage.batches import BatchFolder
from feedloom.streaming import ingest
from feedloom.streaming.collection import collect_tweets
from feedloom.streaming.progress import (
    LOG_TABLE,
    TWEETS_TABLE,
    ingest_with_progress,
    summarize_progress,
)
from feedloom.streaming.replay import Replay
from feedloom.streaming.routing import route_feed
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, append_to_lake
from tests.helpers import (
    NOON,
    assert_rows,
    collect_by_key,
    delete_last_commit,
    term_lists,
    tweet,
)


def tweets(*ids):
    return [tweet(str(tweet_id)) for tweet_id in ids]


def test_bronze_ingestion_recovers_from_crash_before_commit(inbox, workspace):
    assert (
        ingest.dump_tweets(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER).count()
        == 0
    )
    inbox.send(*tweets(1, 1), "broken")
    ingest.dump_tweets(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER)
    delete_last_commit(workspace.checkpoint("bronze_tweets"))
    inbox.send(*tweets(2))
    bronze_df = ingest.dump_tweets(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER)
    assert collect_by_key(bronze_df, "message_id", "id_str") == {0: "1", 1: "1", 3: "2"}


def test_existing_output_without_checkpoint_raises(inbox, workspace):
    inbox.send(*tweets(1))
    append_to_lake(
        inbox.stream(),
        workspace.path("lake"),
        workspace.checkpoint("first"),
        AVAILABLE_NOW_TRIGGER,
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_to_lake(
            inbox.stream(),
            workspace.path("lake"),
            workspace.checkpoint("second"),
            AVAILABLE_NOW_TRIGGER,
        )


def test_streaming_query_stops_at_time_limit(spark, inbox, workspace):
    ingest.dump_news(inbox.stream(), workspace, Trigger("1 second", time_limit=1))
    assert not spark.streams.active


def test_dedup_state_survives_restart_and_then_expires(inbox, workspace):
    def send_and_ingest(ids, minute):
        inbox.send(*tweets(*ids), minute=minute)
        return sorted(
            row.id_str
            for row in ingest.dump_unique_tweets(
                inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER
            ).collect()
        )

    assert send_and_ingest([1] * 100 + [2], minute=0) == ["1", "2"]
    assert send_and_ingest([1, 3], minute=9) == ["1", "2", "3"]
    send_and_ingest([4], minute=120)
    assert send_and_ingest([1, 4], minute=121) == ["1", "1", "2", "3", "4"]


def test_dedup_keeps_earliest_record_and_evicts_expired_ids(inbox, workspace):
    def run_ingest():
        deduplicated_df = ingest.dump_unique_tweets(
            inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER
        )
        state_rows = workspace.table(ingest.RECENT_IDS_TABLE).collect()
        return collect_by_key(deduplicated_df, "id_str", "text"), {
            row.id_str for row in state_rows
        }

    inbox.send(*[tweet("1", "again")] * 50, minute=65)
    inbox.send(tweet("1", "first"), tweet("1", "tied"), minute=60)
    assert run_ingest() == ({"1": "first"}, {"1"})
    delete_last_commit(workspace.checkpoint("unique_tweets"))
    inbox.send(tweet("2", "an hour late"))
    assert run_ingest() == ({"1": "first", "2": "an hour late"}, {"1", "2"})
    inbox.send(tweet("3", "new"), minute=71)
    assert run_ingest()[1] == {"3"}


def test_ingests_json_files_to_bronze_and_quarantines_unparseable_lines(
    spark, workspace, tmp_path
):
    def run_ingest():
        return ingest.dump_tweets(
            json_lines_stream(spark, str(tmp_path)),
            workspace,
            AVAILABLE_NOW_TRIGGER,
            set_aside=True,
        )

    oversized_payload = tweet("3", **{"n" * 60_000: 1})
    (tmp_path / "first.json").write_text(
        "\n".join([*tweets(1, 1), '{"limit": 3}', " ", "cut {"])
    )
    run_ingest()
    delete_last_commit(workspace.checkpoint("rejected_tweets"))
    (tmp_path / "old.json").write_text(
        "\n".join([tweet("2"), oversized_payload, tweet("4", geo=10**1_100)])
    )
    os.utime(tmp_path / "old.json", (1e9, 1e9))
    assert_rows(run_ingest().select("id_str"), [("1",), ("1",), ("2",), ("4",)])
    assert_rows(
        ingest.read_rejected_payloads(workspace).drop("message_id"),
        [("cut {", "broken"), (oversized_payload, "oversized")],
    )


def test_small_budget_collects_lowest_ids_without_replaying_full_archive(
    spark, inbox, workspace
):
    for start_id in (600, 300, 0):
        message_ids = range(start_id, start_id + 300)
        inbox.add(
            [
                (
                    message_id,
                    (MIXED_TOPIC, AI_TOPIC)[message_id % 10 == 9],
                    NOON,
                    tweet("1"),
                )
                for message_id in message_ids
            ]
        )
    replay = Replay(
        spark.read.parquet(str(inbox.folder)),
        "message_id",
        workspace.path("replay"),
        first_rows=8,
    )
    collected_df = collect_tweets(replay.stream(), workspace, 0, 4, replay.trigger)
    assert sorted(row.message_id for row in collected_df.collect()) == [0, 1, 9, 19]
    assert spark.read.parquet(workspace.path("replay", "*")).count() == 40


def test_audit_reads_only_new_files(spark, workspace, tmp_path):
    def run_audit():
        return ingest.audit_payloads(json_lines_stream(spark, str(tmp_path)), workspace)

    (tmp_path / "first.json").write_text(
        "\n".join([*tweets(1, 1), '{"limit": 3}', "  ", '{"id_str": "cut'])
    )
    assert_rows(run_audit(), [(4, 1, 2, 1)])
    (tmp_path / "second.json").write_text(tweet("2"))
    assert_rows(run_audit(), [(5, 1, 3, 1)])


def test_preview_shows_first_tweets_of_each_batch(inbox, workspace):
    inbox.send("broken", *tweets(1, 2, 3))
    inbox.send(*tweets(4))
    previews = []
    ingest.preview_tweets(
        inbox.stream(1),
        workspace,
        AVAILABLE_NOW_TRIGGER,
        2,
        lambda batch_df: previews.append(batch_df.collect()),
    )
    assert sorted([row.id_str for row in batch] for batch in previews) == [
        ["1", "2"],
        ["4"],
    ]


def test_replayed_batch_is_logged_once(inbox, workspace):
    inbox.send(*tweets(1, 2), None)
    ingest_with_progress(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER)
    delete_last_commit(workspace.checkpoint(LOG_TABLE))
    inbox.send(*tweets(3))
    assert_rows(
        summarize_progress(
            ingest_with_progress(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER)
        ),
        [(4, 3, 2, 3)],
    )
    assert workspace.table(TWEETS_TABLE).count() == 3


@pytest.mark.parametrize(
    "topics", [[AI_TOPIC], [AI_TOPIC, MIXED_TOPIC]], ids=["one", "both"]
)
def test_routes_messages_to_selected_topics(spark, inbox, workspace, topics):
    terms_df = term_lists(
        spark, ai=["ai", "ml"], lookalike=["machine"], general=["news"]
    )
    sink = BatchFolder(spark, workspace.path("topics"), MESSAGE_SCHEMA, ("topic",))
    for payloads in (
        [tweet("1", "ai and ml"), tweet("2", "ai", lang="fr")],
        [tweet("3", "news"), tweet("4", "hi")],
    ):
        inbox.send(*payloads)
        route_feed(
            inbox.stream(), terms_df, workspace, sink, AVAILABLE_NOW_TRIGGER, topics
        )
    expected_routes = [(0, AI_TOPIC), (0, MIXED_TOPIC), (2, MIXED_TOPIC)]
    assert_rows(
        sink.read().select("message_id", "topic"),
        [row for row in expected_routes if row[1] in topics],
    )


def test_streaming_collection_stops_at_budget_and_keeps_earliest_tweets(
    inbox, workspace
):
    inbox.send(*["broken"] * 200, *tweets(*range(200)))
    inbox.send(*tweets(*range(1_000, 1_050)), topic=AI_TOPIC)
    collected_df = collect_tweets(inbox.stream(), workspace, 0, 5, Trigger("1 second"))
    assert_rows(
        collected_df.select("id_str"), [("0",), ("1",), ("1000",), ("1001",), ("1002",)]
    )


def test_second_topic_fills_shortfall_within_budget_across_restarts(inbox, workspace):
    inbox.send(*tweets(1))
    inbox.send(*tweets(2, 3), topic=AI_TOPIC)
    assert (
        collect_tweets(inbox.stream(), workspace, 3, 4, AVAILABLE_NOW_TRIGGER).count()
        == 3
    )
    delete_last_commit(workspace.checkpoint(f"raw_tweet_dataset_3_{AI_TOPIC}"))
    inbox.send(*tweets(4, 5), topic=AI_TOPIC)
    collect_tweets(inbox.stream(), workspace, 3, 4, AVAILABLE_NOW_TRIGGER)
    assert_rows(
        workspace.table("raw_tweet_dataset_3").select("id_str"),
        [("1",), ("2",), ("3",), ("4",)],
    )
