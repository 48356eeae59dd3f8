"""Tests for the workspace outputs of the news, dump and graph jobs. All input data is synthetic."""

import json

from feedloom.jobs.news_publishing import NEWS_FILES, publish_news
from feedloom.jobs.qa_dump import convert_dump
from feedloom.jobs.topic_training import topic_model_path, train_topics
from feedloom.jobs.user_graph import NODES_TABLE, build_user_graph
from feedloom.storage import folders
from feedloom.streaming.ingest import dump_news
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.scoring import TOPIC_TABLE, assign_topics
from tests.helpers import (
    assert_rows,
    collect_by_key,
    create_df,
    local_path,
    term_lists,
    tweet,
)

RULES_SCHEMA = "domain string, field string, open_mark string, close_mark string"
NULL_RULE_COLUMNS = [
    f"string(null) AS {name}" for name in ("keep_before", "keep_after", "erase")
]


def test_news_messages_and_files_contain_same_records(spark, workspace):
    rule_rows = [
        ("daily.example", "headline", "<h1>", "</h1>"),
        ("daily.example", "published_date", "<i>", "</i>"),
    ]
    rules_df = create_df(spark, RULES_SCHEMA, rule_rows).selectExpr(
        "*", *NULL_RULE_COLUMNS
    )
    page = (1, "http://daily.example/a", 200, '<h1>"é" \\ 😀</h1><i>6 APR 2024</i>')
    pages_df = create_df(
        spark, "page_id bigint, url string, status int, html string", [page]
    )
    publish_news(pages_df, rules_df, workspace)
    (message,) = spark.read.parquet(workspace.path("topics", "news_data")).collect()
    published_df = publish_news(pages_df, rules_df, workspace)
    assert collect_by_key(published_df, "headline", "spider", "published_date") == {
        '"é" \\ 😀': ("daily", "2024-04-06 00:00:00")
    }
    (part_file,) = local_path(workspace.path(NEWS_FILES)).glob("spider=daily/part-*")
    assert part_file.read_text(encoding="utf-8") == message.payload + "\n"
    assert None not in json.loads(message.payload).values()


def test_convert_dump_overwrites_existing_tables(spark, workspace):
    for dump in (['<row Id="1" Old="x" />'], ['<row Id="2" />', '<row id="3" />']):
        lines_df = create_df(
            spark,
            "file_name string, line string",
            [("PostLinks.xml", line) for line in dump],
        )
        assert convert_dump(lines_df, workspace) == ["postlinks"]
    assert_rows(
        spark.sql(f"SELECT * FROM {workspace.full_name('postlinks')}"),
        [(2, None), (None, 3)],
    )


def test_topics_are_published_only_with_nonempty_vocabulary(spark, inbox, workspace):
    lexicon_df = create_df(
        spark, "word string, lemma string, is_stop boolean", [("the", None, True)]
    )
    inbox.send('{"headline": "The 42"}', "broken")
    dump_news(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER)
    assert_rows(train_topics(workspace, lexicon_df), [])
    assert not workspace.table_names() and not folders.exists(
        spark, topic_model_path(workspace)
    )

    inbox.send('{"headline": "Rain"}')
    dump_news(inbox.stream(), workspace, AVAILABLE_NOW_TRIGGER)
    train_topics(workspace, lexicon_df, n_topics=2, iterations=2)
    assert_rows(workspace.table("topics"), [(0, ["rain"]), (1, ["rain"])])
    assert_rows(
        workspace.table("model_info").select("model_path"),
        [(topic_model_path(workspace),)],
    )
    assign_topics(inbox.stream(), lexicon_df, workspace, AVAILABLE_NOW_TRIGGER)
    assert collect_by_key(workspace.table(TOPIC_TABLE), "message_id", "headline") == {
        0: "The 42",
        2: "Rain",
    }


def test_user_graph_deduplicates_nodes_and_edges(spark, workspace):
    entities = {
        "urls": [{"expanded_url": "U"}],
        "user_mentions": [{"screen_name": name} for name in ("BO", "al")],
    }
    payloads = [
        tweet("1", "ai", user={"screen_name": name}, entities=entities)
        for name in ("Al", "AL", None)
    ]
    messages_df = create_df(
        spark, "message_id bigint, payload string", enumerate(payloads)
    )
    edges_df = build_user_graph(messages_df, term_lists(spark, ai=["ai"]), workspace)
    assert_rows(edges_df, [("al", "mentions", "bo", 1), ("al", "shares", "U", 1)])
    assert_rows(
        workspace.table(NODES_TABLE),
        [("person", "al"), ("person", "bo"), ("link", "U")],
    )
