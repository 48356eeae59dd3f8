"""Binary text classifiers: logistic regression on TF-IDF features."""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    exp,
    lit,
    sort_array,
    transform,
)

from feedloom.functions.arrays import constant_lookup, last_items, ngrams, total
from feedloom.functions.text import lowercase_words, unpunctuated_words
from feedloom.operators.sequences import FIRST_WORD_ID, SEQUENCE_LENGTH, VOCABULARY_SIZE
from feedloom.operators.terms import MIN_DOCUMENTS, Vocabulary
from feedloom.storage import folders
from feedloom.storage.workspace import OutputExistsError

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Every task sends a model-sized gradient in each iteration, regardless of how few examples it has.
_MIN_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ClassifierConfig:
    """Classifier settings: tokenizer, n-gram lengths, vocabulary size per length and regularization."""

    name: str
    words: Callable[[Column], Column]
    ngram_lengths: tuple[int, ...]
    terms_per_length: int
    regularization: float

    def terms(self, text: Column) -> Column:
        """Extract the n-grams of a text, treating null as empty."""
        return ngrams(self.words(coalesce(text, lit(""))), self.ngram_lengths)


def _sequence_words(text: Column) -> Column:
    return last_items(unpunctuated_words(text), SEQUENCE_LENGTH)


SENTIMENT_WORDS = ClassifierConfig(
    "sentiment_words", lowercase_words, (1,), 65_536, regularization=0.3
)
SENTIMENT_NGRAMS = ClassifierConfig(
    "sentiment_ngrams", lowercase_words, (1, 2, 3), 5_460, regularization=0.3
)
AI_TWEETS = ClassifierConfig(
    "ai_classifier",
    _sequence_words,
    (1,),
    VOCABULARY_SIZE - FIRST_WORD_ID,
    regularization=0.05,
)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: an intercept and a log-odds weight per term, added for each occurrence.

    The model is stored as a small table and applied as a column expression, so scoring needs
    no model server or shuffle and works the same on batch and streaming DataFrames.
    """

    recipe: ClassifierConfig
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, config: ClassifierConfig) -> "TextClassifier":
        """Fit the vocabulary and weights on rows of ``text`` and ``label`` (0 or 1)."""
        documents = folders.materialize(
            examples.select("label", config.terms(col("text")).alias("terms"))
        )
        vocabulary = Vocabulary(
            documents, config.terms_per_length, config.ngram_lengths
        )
        if not vocabulary.n_documents:
            log.warning(
                "there are no examples to train %s on; it gives every text one half",
                config.name,
            )
            return cls(config, 0.0, {})
        idf = vocabulary.idf(MIN_DOCUMENTS)
        estimator = LogisticRegression(
            family="binomial", maxIter=MAX_ITERATIONS, regParam=config.regularization
        )
        n_partitions = math.ceil(vocabulary.n_documents / _MIN_EXAMPLES_PER_TASK)
        vectors = (
            vocabulary.weighted_vectors(documents, idf).coalesce(n_partitions).persist()
        )
        try:
            model = estimator.fit(vectors)
        finally:
            vectors.unpersist()
        weights = idf * model.coefficients.toArray()
        return cls(
            config, model.intercept, dict(zip(vocabulary.terms, weights.tolist()))
        )

    def probability(self, text: Column) -> Column:
        """Return the probability that a text belongs to class 1."""
        weights = transform(
            self.recipe.terms(text), constant_lookup(self.weights, "double")
        )
        # Sort the weights so that the floating-point sum does not depend on term order.
        return 1 / (
            1 + exp(-(total(sort_array(array_compact(weights))) + self.intercept))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save ``term`` and ``weight`` rows, overwriting any existing model. The intercept has a null term."""
        if not self.weights and folders.has_commit_marker(spark, folder):
            raise OutputExistsError(
                f"a model that has learned nothing must not replace the one in {folder}"
            )
        terms = pa.array([None, *self.weights], pa.string())
        table = pa.table(
            {"term": terms, "weight": [self.intercept, *self.weights.values()]}
        )
        folders.write_parquet_with_marker(spark.createDataFrame(table), folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, config: ClassifierConfig
    ) -> "TextClassifier":
        """Load a saved model onto the driver. Its size is bounded by its config."""
        if not folders.has_commit_marker(spark, folder):
            raise FileNotFoundError(
                f"there is no {config.name} model in {folder}; train it first"
            )
        weights = dict(
            spark.read.schema("term string, weight double").parquet(folder).collect()
        )
        return cls(config, weights.pop(None), weights)
