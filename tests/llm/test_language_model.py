"""Tests comparing lattice likelihoods with exhaustive segmentation, and the unigram baseline with reference counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import queries
from feedloom.llm.language_model import LanguageModel
from feedloom.llm.lattice import END_TOKEN_ID, SubwordModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    generate_prose,
    with_conflicting_columns,
    create_documents_df,
    split_words,
)

SCORES = {
    b" ": -1.0,
    b"a": -2.0,
    b"b": -2.5,
    b" a": -1.5,
    b"ab": -2.0,
    b"aba": -3.0,
    b"baba": -2.2,
    "é".encode(): -6.0,
}
WEIGHTS = {b"": -6.0, **{bytes([byte]): -6.0 for byte in range(256)}, **SCORES}
TOKEN_PROBABILITIES = {
    subword: math.exp(score) / sum(map(math.exp, WEIGHTS.values()))
    for subword, score in WEIGHTS.items()
}
VOCABULARY = SubwordModel.from_scores(SCORES)


def enumerate_segmentations(data):
    """Yield every subword segmentation of a byte string with its probability."""
    if not data:
        yield [], 1.0
    for subword in (
        data[:end]
        for end in range(1, len(data) + 1)
        if data[:end] in TOKEN_PROBABILITIES
    ):
        yield from (
            ([subword, *rest], TOKEN_PROBABILITIES[subword] * prob)
            for rest, prob in enumerate_segmentations(data[len(subword) :])
        )


def tokens(text):
    return [*split_words(ascii_lower(text)), None]


def reference_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        )
        for doc_tokens in map(tokens, texts)
    ]


def test_likelihood_sums_over_all_segmentations(spark):
    texts = ["ABABA  ab\nbaba", "éa 😀", "bab", "", None]
    docs_df = corpus(spark, texts)
    for row in LanguageModel.fit(docs_df, VOCABULARY, 0).score(docs_df).collect():
        data = "".join(
            f" {word}" for word in split_words(ascii_lower(texts[row.doc_id]))
        ).encode()
        assert row.score == pytest.approx(
            math.log10(
                TOKEN_PROBABILITIES[b""]
                * sum(prob for _, prob in enumerate_segmentations(data))
            )
        )


def test_expected_counts_weight_segmentations_by_probability():
    word_counts = {"ababa": 3, "éb": 2, "a": 1}
    expected = Counter()
    for word, count in word_counts.items():
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for subword, prob in (
            (subword, prob) for subwords, prob in segmentations for subword in subwords
        ):
            expected[subword] += count * prob / sum(prob for _, prob in segmentations)
    actual = VOCABULARY.expected_uses(
        pa.array(list(word_counts)), np.array(list(word_counts.values()))
    )
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


def test_each_training_pass_increases_corpus_likelihood(spark):
    docs_df = corpus(spark, ["abab abab baba", "b b ab"] * 20)
    models = [
        LanguageModel.fit(docs_df, VOCABULARY, passes, prior_strength=1.0)
        for passes in (0, 1, 2)
    ]
    log_likelihoods = [
        sum(row.score for row in model.score(docs_df).collect()) for model in models
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2] < 0
    assert np.exp(models[2].subwords.log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("common_words", [0, 20, 10_000])
def test_unigram_baseline_is_exact_for_any_broadcast_vocabulary_size(
    spark, common_words
):
    training_texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100,
        *[generate_prose(seed, 40, 80) for seed in range(10)],
    ]
    texts = [*training_texts, "unseen ONE one", "a " * 1_200_000]
    model = LanguageModel.fit(corpus(spark, training_texts), VOCABULARY, 0)
    rows = sorted(
        model.score(
            with_conflicting_columns(corpus(spark, texts)), common_words
        ).collect()
    )
    np.testing.assert_allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        reference_unigram_scores(texts, training_texts),
    )


def test_very_long_word_is_scored_without_truncation_or_underflow():
    # Each character is either one subword or two byte tokens, and one character spans a window boundary.
    words = pa.array(["é" * 150_000, "a"])
    char_prob = TOKEN_PROBABILITIES["é".encode()] + TOKEN_PROBABILITIES[b"z"] ** 2
    expected = [
        math.log(TOKEN_PROBABILITIES[b" "]) + 150_000 * math.log(char_prob),
        *VOCABULARY.log_likelihoods(words[1:]),
    ]
    assert VOCABULARY.log_likelihoods(words) == pytest.approx(expected, rel=1e-9)
    expected_subword_count = 150_000 * TOKEN_PROBABILITIES["é".encode()] / char_prob
    assert VOCABULARY.expected_uses(words, np.ones(2)).max() == pytest.approx(
        expected_subword_count, rel=1e-4
    )


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    untrained_model = LanguageModel.fit(docs_df.limit(0), VOCABULARY, 1)
    assert untrained_model.subwords.log_probs[END_TOKEN_ID] == pytest.approx(
        VOCABULARY.log_probs[END_TOKEN_ID]
    )
    assert [row[1:4] for row in untrained_model.score(docs_df).collect()] == [
        (3, 0, 0.0)
    ] * 3
    assert untrained_model.score(docs_df.limit(0)).collect() == []


def test_default_vocabulary_scores_english_above_noise():
    english_score, noise_score = SubwordModel.load().log_likelihoods(
        pa.array(["language", "gqzlxnva"])
    )
    assert noise_score < english_score < 0


def test_sample_corpus_is_scored_by_model_fit_on_training_split(
    spark, data_dir, sample_texts
):
    rows = queries.lattice_scores(spark, data_dir).collect()
    training_texts = {
        doc_id: text
        for doc_id, text in sample_texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert {
        row.doc_id for row in rows if not row.held_out
    } == training_texts.keys() and len(rows) == len(sample_texts)
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in training_texts.values())
    }
    expected = reference_unigram_scores(
        [sample_texts[row.doc_id] for row in rows], training_texts.values()
    )
    np.testing.assert_allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows], expected
    )
    held_out_words = [
        word
        for row in rows
        if row.held_out
        for word in tokens(sample_texts[row.doc_id])[:-1]
    ]
    unadapted_score = SubwordModel.load().log_likelihoods(
        pa.array(held_out_words)
    ).sum() / math.log(10)
    assert 0.8 * unadapted_score < sum(row.score for row in rows if row.held_out) < 0
