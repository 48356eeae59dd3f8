"""Term statistics, vocabularies, and the feature vectors built on them.

*Documents* are rows with a non-null array column ``terms``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    ln,
    log2,
    sort_array,
    split,
    struct,
    unwrap_udt,
    when,
    zip_with,
)

from feedloom.functions.arrays import typed_literal, total
from feedloom.operators.frames import create_small_dataframe
from feedloom.storage.folders import materialize

MIN_DOCUMENTS = 5


def _length_in_words(term: Column) -> Column:
    return F.size(split(term, " "))


class TermCounts:
    """Term frequencies (``tf``), document frequencies (``df``) and ``n_documents``, computed in a single pass."""

    def __init__(self, documents: DataFrame):
        # After sorting, a term's first occurrence in a document is the one that differs from the previous term.
        # The zip ends with one null term per document, so the count of nulls is the number of documents.
        sorted_terms = documents.select(sort_array("terms").alias("term"))
        previous_terms = concat(array(lit(None)), "term").alias("before")
        occurrences = sorted_terms.select(inline(arrays_zip("term", previous_terms)))
        is_first = ~col("term").eqNullSafe(col("before"))
        counts = materialize(
            occurrences.groupBy("term").agg(
                count("*").alias("tf"), count_if(is_first).alias("df")
            )
        )
        self.counts = counts.where(col("term").isNotNull())
        # Build a histogram of term frequencies for each n-gram length, using power-of-two buckets.
        buckets = counts.groupBy(
            _length_in_words(col("term")).alias("n"), floor(log2("tf"))
        )
        histogram = buckets.agg(
            F.min("tf").alias("min_tf"), count("term").alias("n_terms")
        ).collect()
        self._bands = sorted(histogram, key=lambda bucket: bucket.min_tf, reverse=True)
        self.n_documents = sum(
            bucket.min_tf for bucket in self._bands if not bucket.n_terms
        )

    def most_frequent(self, size: int, lengths: Sequence[int]) -> DataFrame:
        """Return the ``size`` most frequent terms for each n-gram length, breaking ties by ascending term.

        The long tail of terms too rare to qualify is filtered out before ranking.
        """
        groups = [
            self.counts.where(
                (col("tf") >= self._entry_frequency(size, n))
                & (_length_in_words(col("term")) == n)
            )
            for n in lengths
        ]
        return reduce(
            DataFrame.union,
            [group.orderBy(desc("tf"), "term").limit(size) for group in groups],
        )

    def report(self, size: int, lengths: Sequence[int]) -> DataFrame:
        """Return every term with its length ``n``, counts and ``idf``, flagging the most frequent as ``in_vocabulary``.

        Each term is compared with the lowest-ranked vocabulary term of its length, which avoids a full sort.
        """
        sort_key = struct((-col("tf")).alias("rarity"), "term")
        n = _length_in_words(col("term"))
        cutoff_rows = (
            self.most_frequent(size, lengths).groupBy(n).agg(F.max(sort_key)).collect()
        )
        cutoffs = {length: row.asDict() for length, row in cutoff_rows}
        cutoff = typed_literal(
            cutoffs, "map<string,struct<rarity:bigint,term:string>>"
        )[n.cast("string")]
        idf = when(
            col("df") >= MIN_DOCUMENTS, ln((self.n_documents + 1) / (col("df") + 1))
        ).otherwise(0.0)
        return self.counts.select(
            n.alias("n"),
            "*",
            idf.alias("idf"),
            (sort_key <= cutoff).alias("in_vocabulary"),
        )

    def _entry_frequency(self, size: int, n: int) -> int:
        """Return a lower bound on the frequency of the ``size`` most frequent terms of length ``n``."""
        buckets = [bucket for bucket in self._bands if bucket.n == n]
        cumulative_counts = accumulate(bucket.n_terms for bucket in buckets)
        return next(
            (
                bucket.min_tf
                for bucket, n_terms in zip(buckets, cumulative_counts)
                if n_terms >= size
            ),
            0,
        )


class Vocabulary:
    """The most frequent terms in a corpus. The caller bounds its size, so it does not grow with the data."""

    def __init__(self, documents: DataFrame, size: int, lengths: Sequence[int] = (1,)):
        counts = TermCounts(documents)
        doc_frequencies = dict(
            counts.most_frequent(size, lengths).select("term", "df").collect()
        )
        # Spark ML needs at least one feature, so fall back to the empty term, which no document contains. Fitting
        # on a single row sends all terms to the JVM at once, whereas ``from_vocabulary`` sends them one by one.
        selected_terms = sorted(doc_frequencies) or [""]
        terms_df = create_small_dataframe(
            documents.sparkSession, [(selected_terms,)], "terms array<string>"
        )
        self._counter = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=len(selected_terms)
        ).fit(terms_df)
        self.terms: list[str] = self._counter.vocabulary
        self._frequencies = np.array(
            [doc_frequencies.get(term, 0) for term in self.terms]
        )
        self.n_documents = counts.n_documents

    def idf(self, min_documents: int = 0) -> np.ndarray:
        """Return ``ln((N + 1) / (df + 1))`` for each term, or 0 if its ``df`` is below ``min_documents``."""
        return np.log((self.n_documents + 1) / (self._frequencies + 1)) * (
            self._frequencies >= min_documents
        )

    def count_vectors(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``features``, a sparse vector of term counts."""
        return self._counter.transform(documents).drop("terms")

    def weighted_vectors(self, documents: DataFrame, weights: np.ndarray) -> DataFrame:
        """Like ``count_vectors``, with each count multiplied by its term's weight."""
        counts = self.count_vectors(documents).withColumnRenamed("features", "_counts")
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(weights), inputCol="_counts", outputCol="features"
        )
        return scaler.transform(counts).drop("_counts")

    def tfidf_vectors(self, documents: DataFrame) -> DataFrame:
        """Like ``count_vectors``, weighted by ``1 + idf`` and L2-normalized."""
        weighted = self.weighted_vectors(documents, 1 + self.idf()).withColumnRenamed(
            "features", "_weights"
        )
        return (
            Normalizer(inputCol="_weights", outputCol="features")
            .transform(weighted)
            .drop("_weights")
        )

    def entries(self, vectors: DataFrame) -> DataFrame:
        """Explode ``features`` into rows of ``term``, its alphabetical ``feature_index``, and ``value``."""
        alphabetical_index = {
            term: index for index, term in enumerate(sorted(self.terms))
        }
        index = col("indices")
        return vectors.select(
            "*", inline(arrays_zip(*sparse_parts(col("features"))))
        ).select(
            *vectors.drop("features").columns,
            typed_literal(self.terms, "array<string>")[index].alias("term"),
            typed_literal(
                [alphabetical_index[term] for term in self.terms], "array<int>"
            )[index].alias("feature_index"),
            col("values").alias("value"),
        )


def sparse_parts(vector: Column) -> tuple[Column, Column]:
    """Return the ``indices`` and ``values`` arrays of a sparse ML vector."""
    unwrapped = unwrap_udt(vector)
    return unwrapped["indices"].alias("indices"), unwrapped["values"].alias("values")


def sparse_dot(dense: Column) -> Column:
    """Compute the dot product of a row's sparse vector (``indices`` and ``values``) with a dense array."""
    return total(
        zip_with("indices", "values", lambda index, value: dense[index] * value)
    )


def mean_features(
    vectors: DataFrame, group: Column, shape: tuple[int, int]
) -> np.ndarray:
    """Average the sparse vectors (``indices`` and ``values``) by group index into a dense matrix of ``shape``."""
    # Append a constant feature of 1 to count each group's rows in the same pass.
    indices = array_append("indices", shape[1])
    values = array_append("values", 1.0)
    entries = vectors.select(
        group.alias("group"),
        inline(arrays_zip(indices, values)).alias("index", "value"),
    )
    sums = np.zeros((shape[0], shape[1] + 1))
    for group_index, feature_index, value in (
        entries.groupBy("group", "index").sum("value").collect()
    ):
        sums[group_index, feature_index] = value
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)
