"""Lexicon-based stop word removal, lemmatization and sentiment scoring."""

import string
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from feedloom.functions.arrays import ngrams, total
from feedloom.functions.text import letter_words, normalized_words, prose_words
from feedloom.operators.dictionary import INLINE_LIMIT, LookupTable

NEUTRAL_MARGIN = 0.05

_NON_ALPHANUMERIC_PATTERN = f"[^{string.ascii_lowercase}{string.digits}]"


def sentiment_class(polarity: Column) -> Column:
    """Return 1 if polarity is at least 0.05, -1 if it is at most -0.05, and 0 otherwise."""
    return (
        when(polarity >= NEUTRAL_MARGIN, 1)
        .when(polarity <= -NEUTRAL_MARGIN, -1)
        .otherwise(0)
    )


class Lexicon:
    """A table with one row per lowercase ``word`` and its ``lemma``, ``is_stop`` and ``polarity``."""

    def __init__(self, entries_df: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = entries_df
        self._inline_limit = inline_limit

    def clean_words(self, tweets_df: DataFrame) -> DataFrame:
        """Add ``words``: the lemmatized tokens of ``text``, without links, mentions, stop words or punctuation.

        Stop word matching is case-sensitive, so ``the`` is removed but ``The`` is not.
        """
        tokens_df = self._stop_words.remove(
            tweets_df, prose_words(col("text")), "words"
        )
        tokens_df = self._lemmas.replace(tokens_df, transform("words", lower), "words")
        alphanumeric_words = transform(
            "words", lambda word: regexp_replace(word, _NON_ALPHANUMERIC_PATTERN, "")
        )
        return tokens_df.withColumn("words", array_remove(alphanumeric_words, ""))

    def content_words(self, tweets_df: DataFrame) -> DataFrame:
        """Add ``words`` for use as features: the cleaned tokens, excluding single characters and stop words."""
        multi_char_words = F.filter("words", lambda word: length(word) > 1)
        return self._stop_words.remove(
            self.clean_words(tweets_df), multi_char_words, "words"
        )

    def topic_terms(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``terms``: the text's unigrams, then its bigrams, after lemmatization and stop word removal."""
        lemmatized_df = self._lemmas.replace(
            df, normalized_words(col(text_col)), "terms"
        )
        filtered_df = self._stop_words.remove(lemmatized_df, col("terms"), "terms")
        return filtered_df.withColumn("terms", ngrams(col("terms"), (1, 2)))

    def rate_sentiment(self, df: DataFrame) -> DataFrame:
        """Add the count of scored words in ``text`` (``n_scored``), their mean ``polarity`` and the ``sentiment``."""
        raw_scores_df = self._polarities.look_up(
            df, letter_words(coalesce("text", lit(""))), "_scores"
        )
        # Sort before summing so the floating-point result does not depend on word order.
        sorted_scores_df = raw_scores_df.withColumn(
            "_scores", sort_array(array_compact("_scores"))
        )
        polarity = zeroifnull(try_divide(total(col("_scores")), size("_scores")))
        polarity_df = sorted_scores_df.withColumns(
            {"n_scored": size("_scores"), "polarity": polarity}
        ).drop("_scores")
        return polarity_df.withColumn("sentiment", sentiment_class(col("polarity")))

    @cached_property
    def _stop_words(self) -> LookupTable:
        return self._dictionary(nullif("is_stop", lit(False)))

    @cached_property
    def _lemmas(self) -> LookupTable:
        return self._dictionary(col("lemma"))

    @cached_property
    def _polarities(self) -> LookupTable:
        return self._dictionary(col("polarity"))

    def _dictionary(self, value: Column) -> LookupTable:
        return LookupTable(
            self._entries.where(value.isNotNull()).select("word", value),
            self._inline_limit,
        )
