"""Word and text similarity based on pretrained word embeddings."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from feedloom.functions.text import LOWERCASE_WORD_PATTERN, letter_words
from feedloom.functions.vectors import (
    cosine_similarity_to,
    is_valid_vector,
    mean_vector,
)
from feedloom.operators import kernels
from feedloom.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    fits_broadcast,
    salted_join,
)
from feedloom.operators.ranking import top_ranked


class WordVectors:
    """An embedding lookup table with one ``vector`` per ``word``. Invalid vectors are treated as missing."""

    def __init__(
        self,
        lexicon: DataFrame,
        dimensions: int,
        max_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self._dimensions = dimensions
        self._max_bytes = max_bytes
        is_valid = is_valid_vector("vector", dimensions)
        self._all = lexicon.select(
            "word", when(is_valid, col("vector")).alias("vector")
        )
        self._usable = lexicon.where(is_valid).select("word", "vector")

    def similarities(self, anchors: Sequence[str]) -> DataFrame:
        """Return the cosine ``similarity`` of every ``word`` to each ``anchor`` in a short list."""
        vectors = self._fetch(anchors)
        scores = [
            struct(
                lit(anchor).alias("anchor"),
                cosine_similarity_to("vector", vectors.get(anchor)).alias("similarity"),
            )
            for anchor in anchors
        ]
        return self._all.select("word", inline(array(*scores)))

    def analogy(self, word: str, minus: str, plus: str, k: int = 10) -> DataFrame:
        """Return the ``k`` words nearest to ``word - minus + plus``, or no rows if any input word is missing."""
        vectors = self._fetch([word, minus, plus])
        query_vector = None
        if vectors.keys() == {word, minus, plus}:
            query_vector = (
                np.array(vectors[word]) - vectors[minus] + vectors[plus]
            ).tolist()
        scored_df = self._usable.select(
            "word", cosine_similarity_to("vector", query_vector).alias("similarity")
        )
        return top_ranked(scored_df, [desc("similarity"), "word"], k).dropna()

    def text_vectors(self, df: DataFrame, key: str) -> DataFrame:
        """Return the mean word ``vector`` and in-vocabulary word count (``n_known``) of each row's ``text``.

        ``key`` must be unique. Embedding tables up to ``max_bytes`` are broadcast to avoid shuffling
        the texts. Larger tables are joined to the exploded words and aggregated by ``key``.
        """
        words = letter_words(col("text"))
        if not fits_broadcast(self._usable, self._max_bytes):
            tokens_df = df.select(key, explode_outer(words).alias("word"))
            joined_df = salted_join(tokens_df, self._usable, "word", [key], "left")
            n_known = count("vector").cast("int")
            mean = mean_vector("vector", self._dimensions)
            return joined_df.groupBy(key).agg(
                n_known.alias("n_known"), mean.alias("vector")
            )
        broadcast_vectors = df.sparkSession.sparkContext.broadcast(
            self._usable.toArrow()
        )
        dimensions = self._dimensions

        @arrow_udf("n_known int, vector array<double>")
        def average_word_vectors(tokenized_texts: pa.Array) -> pa.Array:
            return kernels.mean_word_vectors(
                tokenized_texts, broadcast_vectors.value, dimensions
            )

        return df.select(key, inline(array(average_word_vectors(words))))

    def text_similarity(self, df: DataFrame, key: str, target: str) -> DataFrame:
        """Return ``n_known`` and the cosine ``similarity`` of ``text`` to ``target`` per unique ``key``."""
        words = re.findall(LOWERCASE_WORD_PATTERN, target.lower())
        vectors = self._fetch(words)
        target_vectors = [vectors[word] for word in words if word in vectors]
        similarity = cosine_similarity_to(
            "vector",
            np.mean(target_vectors, axis=0).tolist() if target_vectors else None,
        )
        return self.text_vectors(df, key).select(
            key, "n_known", similarity.alias("similarity")
        )

    def _fetch(self, words: Sequence[str]) -> dict[str, list[float]]:
        return dict(self._usable.where(col("word").isin(list(words))).collect())
