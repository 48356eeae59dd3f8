"""Tests for keyword lists and keyword-based labelling rules."""

from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import col

from feedloom.operators.keywords import KeywordLists
from feedloom.operators.labelling import (
    has_bigram_without_partner,
    summarize_votes,
    with_keyword_label,
    with_majority_vote,
    with_votes,
)
from feedloom.sources.default_keywords import default_term_lists
from tests.brute_force import random_texts
from tests.helpers import (
    assert_rows,
    collect_by_key,
    evaluate_column_function,
    create_df,
    term_lists,
    create_text_df,
)

TERMS = ["#AI", "ai", "ai", "deep", "Deep Net", "net  ai", "c++", "É"]
SAMPLES = [
    None,
    *random_texts(
        ["ai", "#AI", "@", "deep", "NET", "c++", "é", ",", "\t", " ", " ", " "]
    ),
]


def matches(text, term):
    padded_text, padded_term = (
        f" {value} ".replace("#", "").replace("@", "").lower() for value in (text, term)
    )
    return text is not None and padded_term in padded_text


def test_keyword_matching_agrees_with_brute_force_search(spark, inline_limit):
    keyword_lists = KeywordLists(
        term_lists(spark, ai=TERMS, other=["net"]), ["ai", "empty"], inline_limit
    )
    actual = collect_by_key(
        keyword_lists.mark(create_text_df(spark, SAMPLES), col("text")),
        "row_id",
        "matches.ai",
        "matches.empty",
    )
    assert actual == {
        row_id: (any(matches(text, term) for term in TERMS), False)
        for row_id, text in enumerate(SAMPLES)
    }


def test_usage_grid_counts_overlapping_terms_and_keeps_zero_counts(spark, inline_limit):
    rows = [
        ("silent", None),
        (None, "ai"),
        *[(f"client {i % 2}", text) for i, text in enumerate(SAMPLES)],
    ]
    expected_counts = Counter(
        (term, source)
        for term in set(TERMS)
        for source, text in rows
        if matches(text, term)
    )
    keyword_lists = KeywordLists(term_lists(spark, ai=TERMS), ["ai"], inline_limit)
    grid_df = keyword_lists.usage_grid(
        create_df(spark, "source string, text string", rows), "source", "n_tweets"
    )
    sources = ("silent", "client 0", "client 1")
    assert_rows(
        grid_df,
        [
            (term, source, expected_counts[term, source])
            for term in set(TERMS)
            for source in sources
        ],
    )


def test_only_spaces_delimit_keywords(spark):
    df = create_text_df(
        spark, ["ai is here", "love #AI", "ai, yes", "ai\nyes", "said", None]
    )
    labelled_df = with_keyword_label(df, term_lists(spark, ai=["#AI"]))
    assert collect_by_key(labelled_df, "row_id", "label") == dict(
        enumerate([1, 1, 0, 0, 0, 0])
    )


def test_has_bigram_without_partner_checks_every_bigram(spark):
    texts = random_texts(
        ["data", "science", "base", "Data", " ", " ", "\xa0", "\n"], count=1_000
    )
    bigrams_per_text = [
        [" ".join(pair) for pair in pairwise(text.split())] for text in texts
    ]
    expected = [
        any("data" in bigram and "science" not in bigram for bigram in bigrams)
        for bigrams in bigrams_per_text
    ]
    assert (
        evaluate_column_function(
            spark,
            lambda text: has_bigram_without_partner(text, "data", "science"),
            texts,
        )
        == expected
    )


def test_majority_vote_combines_rule_votes(spark):
    df = create_text_df(
        spark,
        ["machine learning", "machine shop", "machine learning on my database", None],
    )
    votes_df = with_majority_vote(
        with_votes(
            df, term_lists(spark, ai=["machine learning"], lookalike=["machine"])
        )
    )
    assert collect_by_key(
        votes_df, "row_id", "is_ai", "is_not_ai", "not_data_science", "prob_ai", "label"
    ) == {
        0: (1, -1, -1, 1.0, 1),
        1: (-1, 0, -1, 0.0, 0),
        2: (1, -1, 0, 0.5, 0),
        3: (-1, -1, -1, 0.5, 0),
    }


def test_default_term_lists_distinguish_ai_from_lookalikes(spark):
    df = create_text_df(
        spark,
        [
            "I love #DataScience",
            "deep learning book",
            "machine shop",
            "Tensorflow, rocks",
        ],
    )
    votes = collect_by_key(
        with_votes(df, default_term_lists(spark)), "row_id", "is_ai", "is_not_ai"
    )
    assert votes == {0: (1, -1), 1: (1, -1), 2: (-1, 0), 3: (-1, -1)}


def test_vote_summary_handles_abstaining_rules_and_empty_input(spark):
    votes_df = create_df(
        spark,
        "a int, b int, c int",
        [(1, 0, -1), (0, 0, -1), (1, -1, -1), (-1, -1, -1)],
    )
    expected = [
        ("a", [0, 1], 0.75, 0.5, 0.25),
        ("b", [0], 0.5, 0.5, 0.25),
        ("c", [], 0.0, 0.0, 0.0),
    ]
    assert_rows(summarize_votes(votes_df, votes_df.columns), expected)
    assert_rows(
        summarize_votes(votes_df.limit(0), votes_df.columns),
        [(name, [], 0.0, 0.0, 0.0) for name in "abc"],
    )
