"""Tests for HTML stripping, entity decoding and URL linkification."""

from feedloom.functions import markup
from tests import brute_force
from tests.helpers import assert_maps, evaluate_column_function

TEXT_FRAGMENTS = [
    "http://",
    "HTTPS://",
    "é.org/a?b=1",
    " ",
    '<a href="',
    "<A HREF=x",
    '"',
    ">",
    "</a>",
    "<b>",
    ",",
    "\n",
]


def test_plain_text_drops_closed_tags_and_line_breaks(spark):
    examples = {
        "<p\nclass=x> a\tb &amp; c</p>\xa0": "ab &amp; c",
        "1 < 2": "1 < 2",
        "<br><br>": "",
        None: None,
    }
    assert_maps(spark, markup.plain_text, examples)


def test_only_closed_comments_are_removed(spark):
    assert_maps(
        spark, markup.strip_comments, {"a<!-- x\n-->b<!---->c<!-- open": "abc<!-- open"}
    )


def test_entities_are_decoded_once(spark):
    assert_maps(
        spark,
        markup.decode_entities,
        {"&amp;lt; &lt;&#39;&quot;&gt; &nbsp;": "&lt; <'\"> &nbsp;"},
    )


def test_strip_tags_preserves_long_run_of_unclosed_tags(spark):
    assert evaluate_column_function(spark, markup.strip_tags, ["<" * 500_000]) == [
        "<" * 500_000
    ]


def test_linkify_matches_brute_force(spark):
    values = brute_force.random_texts(TEXT_FRAGMENTS, count=2_000)
    assert evaluate_column_function(spark, markup.linkify, [*values, None]) == [
        *map(brute_force.linkify, values),
        None,
    ]


def test_linkify_is_idempotent(spark):
    (linkified,) = evaluate_column_function(
        spark, markup.linkify, ["see http://a.example/x, https://b.example"]
    )
    assert linkified.count("<a href=") == 2
    assert evaluate_column_function(spark, markup.linkify, [linkified]) == [linkified]
