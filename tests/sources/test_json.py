"""Tests for flattening tweet and news payloads. All payloads, including malformed ones, are synthetic."""

import hashlib
import json

import pytest

from feedloom.sources.json_records import is_json_object
from feedloom.sources.tweets import flatten_tweets
from tests.helpers import (
    assert_maps,
    collect_by_key,
    create_df,
    get_physical_plan,
    tweet,
)

NON_OBJECT_PAYLOADS = [
    *[
        None,
        "",
        "plain text",
        "null",
        "5",
        '[{"id_str": "1"}]',
        '{"id_str": "1", "text": "cut',
        '{"id_str": "1"} x',
    ],
    *[
        '{"id_str":"1"},"x":1',
        '{"id_str":"2"},"complete":true} junk',
        '1,"record":{"id_str":"5"}',
    ],
    *[
        '{"id_str":"1"},{"id_str":"2"}',
        '{"id_str":"1"},{"_seal":0}]} x',
        '{}],"items":[{"_seal":0},{"id_str":"1"}',
    ],
    *[
        '{"id_str":"1","user":{"screen_name":"a\n"}}',
        '{"id_str":"1","user":{"screen_name":"\\q"}}',
        '{"id_str":"1",}',
    ],
    *[
        '{"id_str":"1","user":{"x":tru}}',
        '{"id_str":"1","user":[1],"x":007}',
        '{"id_str":"1"},0] x',
        '{"id_str":"1"}"',
    ],
]


def messages(spark, *payloads):
    return create_df(spark, "message_id bigint, payload string", enumerate(payloads))


def test_flatten_keeps_only_json_objects_with_an_id(spark):
    non_tweet_payloads = [
        '{"delete": {"status": {"id_str": "1"}}}',
        '{"id_str": null}',
        "{}",
        "{'id_str': '1'}",
    ]
    flattened_df = flatten_tweets(
        messages(spark, tweet("7") + "\r\n", *non_tweet_payloads, *NON_OBJECT_PAYLOADS)
    )
    assert collect_by_key(flattened_df, "message_id", "id_str") == {0: "7"}


def test_json_validation_is_independent_of_value_length(spark):
    valid_payloads = [
        "{}",
        ' {"a": [1.50e+10, -0, null, {"": "\\"\\u00e9"}], "a": true}\r\n',
        f'{{"n": {"9" * 1_100}}}',
    ]
    assert_maps(
        spark,
        is_json_object,
        dict.fromkeys(valid_payloads, True) | dict.fromkeys(NON_OBJECT_PAYLOADS, False),
    )


@pytest.mark.parametrize(
    "field",
    [
        f'"geo": {"9" * 1_100}',
        f'"other": 0.{"9" * 1_100}',
        f'"other": {"[" * 1_100}{"]" * 1_100}',
    ],
    ids=["declared number", "undeclared number", "nesting"],
)
def test_flatten_keeps_tweets_with_long_numbers_or_deep_nesting(spark, field):
    flattened_df = flatten_tweets(
        messages(spark, f'{{{field}, "id_str": "7", "text": "kept"}}')
    )
    assert collect_by_key(flattened_df, "id_str", "text") == {"7": "kept"}


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped_fields = {
        "retweet_count": "100+",
        "geo": {"type": "Point"},
        "user": [1],
        "entities": {"urls": 5},
    }
    flattened_df = flatten_tweets(
        messages(spark, json.dumps(mistyped_fields | {"id_str": "7", "text": "kept"}))
    )
    assert collect_by_key(flattened_df, "id_str", "text", "expanded_url") == {
        "7": ("kept", None)
    }


def test_flatten_prefers_extended_text(spark):
    retweeted_status = {"extended_tweet": {"full_text": "retweeted"}}
    payloads = [
        tweet(
            "1",
            "short",
            extended_tweet={"full_text": "own"},
            retweeted_status=retweeted_status,
        ),
        tweet(
            "2",
            "short",
            extended_tweet={"full_text": ""},
            retweeted_status=retweeted_status,
        ),
        tweet("3", "\xa0a\nb\r "),
        tweet("4", None),
    ]
    texts = {"1": "own", "2": "retweeted", "3": "ab", "4": ""}
    expected = {
        tweet_id: (text, hashlib.sha256(text.encode()).hexdigest())
        for tweet_id, text in texts.items()
    }
    assert (
        collect_by_key(
            flatten_tweets(messages(spark, *payloads)), "id_str", "text", "hash"
        )
        == expected
    )


def test_flatten_preserves_url_order_and_nulls(spark):
    payloads = [
        tweet("1", urls=["b", None, "a"], source="<a href='x'>A &amp; B</a>"),
        tweet("2", urls=[]),
        tweet("3"),
    ]
    actual = collect_by_key(
        flatten_tweets(messages(spark, *payloads)), "id_str", "expanded_url", "source"
    )
    assert actual == {
        "1": (["b", None, "a"], "A &amp; B"),
        "2": ([], None),
        "3": (None, None),
    }


def test_payload_is_parsed_once(spark):
    assert (
        get_physical_plan(flatten_tweets(messages(spark, tweet("1")))).count(
            "from_json("
        )
        == 1
    )
