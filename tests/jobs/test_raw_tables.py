"""Tests for discovering, loading and downloading raw tweet tables."""

import pytest

from feedloom.jobs import raw_tables
from feedloom.sources.jdbc import Database
from feedloom.storage.workspace import MissingTableError, OutputExistsError
from tests.helpers import assert_rows, collect_by_key, create_df

TWEETS_SCHEMA = (
    "row_id bigint, id_str string, created_at string, source string, text string, "
    "expanded_url array<string>, media_url_https array<string>"
)
TWEETS = [
    (1, "1", "", "😀" * 50, " a\n" * 682, ["b", None, 'a,"é"'], []),
    (2, "2", None, "s" * 51, "", None, ["m" * 1_000, None, "m" * 23]),
    (90, "3", "today", "web", None, ["u" * 1_000, "u" * 24], None),
]


@pytest.fixture
def dump(spark, workspace):
    create_df(spark, TWEETS_SCHEMA, TWEETS).write.parquet(workspace.path("dump"))
    return workspace.path("dump")


def test_upload_respects_write_mode(workspace, dump):
    for write_mode in ("fail", "append", "replace", "append"):
        raw_tables.upload(workspace, dump, 0, write_mode)
    with pytest.raises(OutputExistsError):
        raw_tables.upload(workspace, dump, 0, "fail")
    assert_rows(raw_tables.download(workspace, workspace.path("copy"), 0), TWEETS * 2)


def test_jdbc_round_trip_preserves_rows(spark, workspace, dump, jdbc_url):
    database = Database(jdbc_url, connections=2)
    raw_tables.upload_to_database(spark, database, dump, 0, "fail")
    assert_rows(
        raw_tables.download_from_database(spark, database, workspace.path("copy"), 0),
        TWEETS,
    )


def test_versions_are_compared_numerically(spark, workspace):
    with pytest.raises(MissingTableError, match="no raw tweet table"):
        raw_tables.read_version(workspace)
    for table in (
        "raw_tweet_dataset_9",
        "raw_tweet_dataset_10",
        "refused_raw_tweet_dataset_11",
    ):
        workspace.save_table(spark.range(len(table)), table)
    assert collect_by_key(
        raw_tables.describe_versions(workspace), "version", "is_latest"
    ) == {9: False, 10: True}
    assert raw_tables.read_version(workspace).count() == len("raw_tweet_dataset_10")
    with pytest.raises(MissingTableError, match="version 1,"):
        raw_tables.read_version(workspace, 1)


def test_tweets_violating_constraints_are_rejected(spark, workspace):
    valid_df, rejected_df = raw_tables.load_checked(
        workspace, create_df(spark, TWEETS_SCHEMA, TWEETS), 0
    )
    assert_rows(valid_df, TWEETS[:1])
    assert collect_by_key(rejected_df, "row_id", "failed") == {
        2: ["created_at", "source"],
        90: ["text", "expanded_url"],
    }
