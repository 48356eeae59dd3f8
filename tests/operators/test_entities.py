"""Tests for named entity extraction and masking. All names are fictional."""

import pytest

from feedloom.operators.entities import Gazetteer
from feedloom.operators.phrases import noun_phrases
from feedloom.operators.spans import ENTITY_PATTERNS, find_spans
from tests import brute_force
from tests.helpers import (
    assert_maps,
    assert_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
    term_lists,
    create_text_df,
)

NAMES = {
    "PERSON": ["Al", "Al", "Al Bo", "Bo Al", "Bo", "É", "Al.", ""],
    "ORG": ["Bo", "Bo Bo", "+Co", ". Al", "😀"],
}
SAMPLES = brute_force.random_texts(
    ["Al", "Bo", "É", "+Co", "al", "1", ".", " ", " ", " ", "\n", "😀"], count=1_000
)


def test_tags_last_mention_per_entity_type(spark, inline_limit):
    tagged_df = Gazetteer(term_lists(spark, **NAMES), inline_limit=inline_limit).tag(
        create_text_df(spark, [*SAMPLES, None])
    )
    last_mentions = [
        (row_id, ner, brute_force.find_last_mention(text, NAMES[ner]))
        for row_id, text in enumerate(SAMPLES)
        for ner in NAMES
    ]
    assert_rows(tagged_df.drop("text"), [row for row in last_mentions if row[2]])


def test_tags_money_without_term_list(spark):
    tagged_df = Gazetteer(term_lists(spark)).tag(
        create_text_df(spark, ["$5 or US$12.50x", "$7. Or $ 8", "$"])
    )
    assert_rows(tagged_df.drop("text"), [(0, "MONEY", "$12.50"), (1, "MONEY", "$7")])


def test_masks_names_left_to_right(spark, inline_limit):
    gazetteer = Gazetteer(term_lists(spark, **NAMES), ["PERSON"], inline_limit)
    texts = [*SAMPLES, "[MASKED] already"]
    expected = [brute_force.mask(text, NAMES["PERSON"]) for text in texts]
    masked_df = gazetteer.mask(create_text_df(spark, [*texts, None]))
    assert collect_by_key(masked_df, "row_id", "masked", "n_masked") == dict(
        enumerate([*expected, (None, 0)])
    )


def test_find_spans_selects_leftmost_longest_matches(spark, inline_limit):
    terms_by_type = {
        "PERSON": ["Al", "Al Bo", "first"],
        "ORG": ["Al", "Bo 3", "3.", "😀"],
        "DATE": ["May", "2", "3 May", ""],
    }
    fragments = [
        *"23.:%$😀x",
        "Al",
        "Bo",
        "May",
        " night",
        "first",
        "rd",
        "15",
        *" " * 5,
    ]
    texts = brute_force.random_texts(fragments, count=2_000)
    spans_df = find_spans(
        create_text_df(spark, [*texts, None]),
        term_lists(spark, **terms_by_type),
        inline_limit=inline_limit,
    )
    expected = [
        (row_id, *span)
        for row_id, text in enumerate(texts)
        for span in brute_force.spans(text, terms_by_type)
    ]
    assert_rows(spans_df.drop("text"), expected)


def test_find_spans_avoids_per_row_regex_compilation_and_prefilters_by_first_char(
    spark,
):
    plan = get_physical_plan(
        find_spans(
            spark.range(2).selectExpr("string(id) AS text"),
            term_lists(spark, ORG=["Al"]),
        )
    )
    assert "split(" not in plan
    assert "(?=[Afst])(?=(" in plan and r"(?=[\$0123456789])(?=(" in plan


def test_find_spans_handles_null_empty_and_duplicate_rows(spark, inline_limit):
    rows = [
        (1, "Al 5"),
        (1, "Al 5"),
        (None, "😀\r\n^]\u2028$3"),
        (2, None),
        (3, ""),
        (4, "x\n" * 5_000 + "Al"),
    ]
    terms_df = term_lists(
        spark, PERSON=["Al", "Al", None, ""], ORG=["^]", "\\", "-", "&"]
    )
    spans_df = find_spans(
        create_df(spark, "row_id bigint, text string", rows),
        terms_df,
        inline_limit=inline_limit,
    )
    duplicate_spans = [(1, 0, 2, "PERSON", "Al"), (1, 3, 4, "CARDINAL", "5")] * 2
    edge_case_spans = [
        (None, 3, 5, "ORG", "^]"),
        (None, 6, 8, "MONEY", "$3"),
        (4, 10_000, 10_002, "PERSON", "Al"),
    ]
    assert_rows(spans_df.drop("text"), duplicate_spans + edge_case_spans)


def test_custom_patterns_can_start_with_any_character(spark):
    spans_df = find_spans(
        create_text_df(spark, ["#ai 7 😀! 8"]),
        term_lists(spark),
        ENTITY_PATTERNS | {"TAG": r"#\w+", "CRY": r"\S+!"},
    )
    expected = [
        (0, 3, "TAG", "#ai"),
        (4, 5, "CARDINAL", "7"),
        (6, 8, "CRY", "😀!"),
        (9, 10, "CARDINAL", "8"),
    ]
    assert_rows(spans_df.drop("row_id", "text"), expected)


def test_stream_tagging_accepts_long_term_and_rejects_list_over_inline_limit(
    spark, inbox
):
    stream_df = inbox.stream().selectExpr("payload AS text")
    terms_df = term_lists(spark, ORG=["Al", "Bo" * 1_000])
    assert Gazetteer(terms_df).tag(stream_df).isStreaming
    with pytest.raises(ValueError, match="each batch"):
        Gazetteer(terms_df, inline_limit=1).tag(stream_df)


def test_noun_phrases_end_at_function_words_and_punctuation(spark):
    phrases = {
        "The neural network failed in New York, says a report": [
            "the neural network",
            "new york",
            "a report",
        ],
        "this is it http://a.example/the thing": [],
        "the big red old fast new shiny sports car": [
            "the big red old fast new shiny sports car"
        ],
        "The family, the speed": ["the family", "the speed"],
        "this works: the dog runs fast": ["the dog"],
        "my work really helps and this model tries": ["my work", "this model"],
        None: None,
    }
    assert_maps(spark, noun_phrases, phrases)
