"""Tests for array expressions, large constant lookups and literal regex patterns."""

from pyspark.sql.functions import lit, regexp_substr

from feedloom.functions import arrays
from feedloom.functions.patterns import build_trie_pattern, escape_regex
from feedloom.functions.text import find_all
from tests.helpers import assert_maps, evaluate_column_function


def test_ngrams_are_grouped_by_length(spark):
    actual = evaluate_column_function(
        spark,
        lambda words: arrays.ngrams(words, (1, 2, 3)),
        [list("abc"), ["a"], []],
        "array<string>",
    )
    assert actual == [["a", "b", "c", "a b", "b c", "a b c"], ["a"], []]


def test_sequences_are_left_truncated_and_right_padded(spark):
    def truncate_and_pad(ids):
        return arrays.pad_right(arrays.last_items(ids, 3), 3, lit(0))

    assert evaluate_column_function(
        spark, truncate_and_pad, [[2, 3, 4, 5], [2], []], "array<int>"
    ) == [[3, 4, 5], [2, 0, 0], [0, 0, 0]]


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate_column_function(
        spark, arrays.argmax, [[0.2, 0.4, 0.4], [0.0, 0.0]], "array<double>"
    ) == [1, 0]


def test_constant_lookup_finds_every_key(spark):
    mapping = {f"key {i}": i for i in range(3_000)} | {"": -1, "é😀": -2, '"\\\n': -3}
    assert_maps(
        spark,
        arrays.constant_lookup(mapping, "int"),
        mapping | {"unknown": None, None: None},
    )
    assert_maps(spark, arrays.constant_lookup({}, "int"), {"any": None})


def test_trie_pattern_matches_literally_and_prefers_longest_term(spark):
    pattern = build_trie_pattern(["c", "c++", "a.b", "😀", "😁"])
    assert_maps(
        spark,
        lambda text: find_all(text, pattern),
        {"c++ c+ axb a.b 😁": ["c++", "c", "a.b", "😁"]},
    )
    assert_maps(
        spark, lambda text: text.rlike(build_trie_pattern([])), {"": False, "a": False}
    )


def test_escaped_regex_matches_original_text(spark):
    assert_maps(
        spark,
        lambda text: regexp_substr(text, escape_regex(text)),
        {r"[a+\E(%$": r"[a+\E(%$"},
    )
