"""Tests for lookup tables and lexicon-based stop word removal, lemmatization and sentiment scoring."""

import pytest
from pyspark.sql.functions import col

from feedloom.operators.dictionary import LookupTable
from feedloom.operators.frames import collect_if_small
from feedloom.operators.lexicon import Lexicon
from tests.helpers import assert_rows, collect_by_key, create_df, create_text_df

ENTRIES = [
    ("the", None, True, None),
    ("be", None, True, None),
    ("is", "be", False, None),
    ("cats", "cat", False, None),
    ("cat", "feline", False, None),
    ("good", None, False, 0.05),
    ("bad", None, False, -0.05),
]


@pytest.fixture
def lexicon(spark, inline_limit):
    return Lexicon(
        create_df(
            spark,
            "word string, lemma string, is_stop boolean, polarity double",
            ENTRIES,
        ),
        inline_limit,
    )


def test_lookup_preserves_order_repeated_words_and_duplicate_rows(spark, inline_limit):
    lookup_table = LookupTable(
        create_df(spark, "word string, number int", [("a", 1), ("b", 2)]), inline_limit
    )
    df = create_df(
        spark,
        "words array<string>",
        [(["b", "x", None, "a", "b"],), ([],), ([],), (None,)],
    )
    result_df = lookup_table.look_up(df, col("words"), "words")
    assert_rows(result_df, [([2, None, None, 1, 2],), ([],), ([],), (None,)])


def test_collect_if_small_enforces_row_and_size_limits(spark):
    assert len(collect_if_small(create_text_df(spark, ["a", "b"]), 2)) == 2
    assert collect_if_small(create_text_df(spark, ["a", "b", "c"]), 2) is None
    assert collect_if_small(create_text_df(spark, ["a" * 100_000]), 2) is None


def test_clean_words_matches_stop_words_case_sensitively(spark, lexicon):
    df = create_text_df(
        spark, ["The CATS, the @cats is a re-run http://t.co/x", "42", None]
    )
    expected = {0: ["the", "cat", "be", "a", "rerun"], 1: [], 2: None}
    assert collect_by_key(lexicon.clean_words(df), "row_id", "words") == expected
    assert collect_by_key(lexicon.content_words(df), "row_id", "words") == expected | {
        0: ["cat", "rerun"]
    }


def test_topic_terms_builds_bigrams_after_filtering(spark, lexicon):
    terms_df = lexicon.topic_terms(
        create_text_df(spark, ["Cats: is THE 7 good?", "the"]), "text"
    )
    assert collect_by_key(terms_df, "row_id", "terms") == {
        0: ["cat", "good", "cat good"],
        1: [],
    }


def test_sentiment_thresholds_are_inclusive(spark, lexicon):
    sentiment_df = lexicon.rate_sentiment(
        create_text_df(spark, ["GOOD, good cats", "bad", "good bad", None])
    )
    assert_rows(
        sentiment_df.drop("text"),
        [(0, 2, 0.05, 1), (1, 1, -0.05, -1), (2, 2, 0.0, 0), (3, 0, 0.0, 0)],
    )
