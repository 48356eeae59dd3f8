"""Tests for term statistics, vocabularies and word sequences."""

import math

from feedloom.operators.sequences import build_vocabulary, with_word_ids
from feedloom.operators.terms import TermCounts, Vocabulary
from tests.helpers import assert_rows, documents, create_text_df


def test_rare_terms_have_zero_idf_and_ties_break_lexicographically(spark):
    counts = TermCounts(
        documents(spark, [*[["a"]] * 4, ["a", "c", "a", "b", "b c"], []])
    )
    common_term = (1, "a", 6, 5, math.log(7 / 6), True)
    rare_terms = [
        (1, "b", 1, 1, 0.0, True),
        (1, "c", 1, 1, 0.0, False),
        (2, "b c", 1, 1, 0.0, True),
    ]
    assert_rows(counts.report(2, (1, 2, 3)), [common_term, *rare_terms])


def test_tfidf_vectors_have_unit_length(spark):
    df = documents(spark, [["b", "a", "b"], ["b", "z"], ["y"], []])
    vocabulary = Vocabulary(df, 2)
    a = 1 + math.log(5 / 2)
    b = 2 * (1 + math.log(5 / 3))
    expected = [
        (0, "a", 0, a / math.hypot(a, b)),
        (0, "b", 1, b / math.hypot(a, b)),
        (1, "b", 1, 1.0),
    ]
    assert_rows(vocabulary.entries(vocabulary.tfidf_vectors(df)), expected)


def test_documents_without_terms_have_no_entries(spark):
    df = documents(spark, [[], []])
    vocabulary = Vocabulary(df, 10)
    assert_rows(vocabulary.entries(vocabulary.count_vectors(df)), [])


def test_sequences_truncate_from_left_and_mark_out_of_vocabulary_words(spark):
    df = create_text_df(spark, ["b B a, c a b", "c", None])
    vocabulary_df = build_vocabulary(df, size=4)
    assert_rows(vocabulary_df, [("b", 2, 3), ("a", 3, 2)])
    encoded_df = with_word_ids(df, vocabulary_df, length=3).drop("text")
    assert_rows(encoded_df, [(0, 6, [1, 3, 2]), (1, 1, [1, 0, 0]), (2, 0, [0, 0, 0])])
