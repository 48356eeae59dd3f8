"""Tests for text cleaning and tokenization."""

import hashlib
import re

import pytest

from feedloom.functions import text
from tests.brute_force import random_texts
from tests.helpers import assert_maps, evaluate_column_function

EXAMPLES = {
    text.strip: {
        " \xa0a b\u3000\n": "a b",
        "\u200ba": "\u200ba",
        " \t": "",
        None: None,
    },
    text.content_hash: {"é": hashlib.sha256("é".encode()).hexdigest(), None: None},
    text.hashtags: {
        "a #b\n#c d": ["#b", "#c"],
        "foo#bar, #X! #X!": ["foo#bar,", "#X!", "#X!"],
        "#a\r#b\t#c": ["#a#b\t#c"],
        "none": [],
        None: [],
    },
    text.verbatim_words: {" A\tb  c,\r\nd ": ["A\tb", "c,", "d"], "": [], None: None},
    text.lowercase_words: {
        "Good,\tBAD\x0bÉ\xa0x ": ["good,", "bad", "é\xa0x"],
        " ": [],
    },
    text.letter_words: {"It's Café42x": ["it", "s", "caf", "x"], "42": []},
    text.unpunctuated_words: {
        "Don't_stop-NOW\r é…": ["don't", "stop", "now\r", "é…"],
        "[\\]^": [],
    },
    text.normalized_words: {"Don't! 42 É-té\xa0x": ["dont", "été", "x"]},
    text.display_words: {"'Tis a o'clock'' x2yz": ["tis", "o'clock", "yz"]},
    text.prose_words: {
        "RT @bob: (Deep-nets) 42 2nd seehttp://t.co/x \u2066@amy #AI!": [
            "RT",
            "Deep-nets",
            "2nd",
            "see",
            "AI",
        ],
        "HTTP://loud.example": ["HTTP://loud.example"],
        "日本 …": [],
    },
    text.sentences: {
        "It works. Dr. Lee and J. Doe agree! Do they?\r\n\r\n yes": [
            "It works.",
            "Dr. Lee and J. Doe agree!",
            "Do they?",
            "yes",
        ],
        'She said "stop." Pi is 3.14, approx. three': [
            'She said "stop."',
            "Pi is 3.14, approx. three",
        ],
        "雨。晴れ": ["雨。", "晴れ"],
        " \xa0\n": [],
        None: [],
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_text_function_returns_expected_output(spark, function):
    assert_maps(spark, function, EXAMPLES[function])


def test_strip_url_noise_matches_backtracking_regex(spark):
    values = random_texts(
        ["a", "bc", "Z", ":", ".", " ", "\xa0", "1", "&amp", "&", "amp", ";", "\n"]
    )
    expected = [
        re.sub(r"[a-z]*[:.]+\S+", "", value).replace("&amp", "") for value in values
    ]
    assert evaluate_column_function(spark, text.strip_url_noise, values) == expected


def test_sentence_splitting_drops_only_whitespace(spark):
    values = random_texts(
        ["words", "Mr", "A", ".", "!", '"', " ", "\n", "\u2028", "。", "7"]
    )
    for value, sentences in zip(
        values, evaluate_column_function(spark, text.sentences, values)
    ):
        assert "".join("".join(sentences).split()) == "".join(value.split())
        assert all(
            sentence and sentence == sentence.strip() and sentence in value
            for sentence in sentences
        )


@pytest.mark.parametrize(
    "function", [text.hashtags, text.prose_words, text.display_words, text.sentences]
)
def test_very_long_text_is_not_truncated(spark, function):
    (tokens,) = evaluate_column_function(
        spark, function, ["a'" * 200_000 + " " * 200_000 + "!" * 200_000 + "\n#end"]
    )
    assert tokens[-1].endswith("end")
