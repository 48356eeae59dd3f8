"""Topic modelling with latent Dirichlet allocation (LDA)."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode, size

from feedloom.functions.arrays import argmax, typed_literal
from feedloom.operators.frames import repartition_deterministically
from feedloom.storage.folders import materialize

N_TOPICS = 10
ITERATIONS = 20
MAX_VOCABULARY_TERMS = 2**18
N_HASH_BUCKETS = 2**15


@dataclass(frozen=True)
class TopicModel:
    """An LDA model bundled with its training vocabulary, so that term indices stay consistent."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        key: str,
        n_topics: int = N_TOPICS,
        iterations: int = ITERATIONS,
        seed: int = 1,
        named_terms: int = MAX_VOCABULARY_TERMS,
    ) -> "TopicModel | None":
        """Fit on the ``terms`` of documents with a unique ``key``. Return None if there are no terms.

        Each iteration samples as many documents as the corpus has, whatever its size. Spark samples with
        replacement, so 20 iterations miss about two documents in a billion. No term is dropped: the
        ``named_terms`` most frequent form the vocabulary, and the rest are hashed into a fixed number of buckets.
        """
        partitioned_df = materialize(
            repartition_deterministically(
                documents.select(key, "terms"), key, rows_worth_a_task=400
            )
        )
        non_empty_df = partitioned_df.where(size("terms") > 0)
        if non_empty_df.isEmpty():
            return None
        vectorizers = _fit_vectorizers(non_empty_df, named_terms)
        lda = LDA(
            k=n_topics,
            maxIter=iterations,
            seed=seed,
            subsamplingRate=1.0,
            learningOffset=1.0,
        )
        return cls(
            PipelineModel(
                [
                    *vectorizers,
                    lda.fit(PipelineModel(vectorizers).transform(non_empty_df)),
                ]
            )
        )

    def top_terms(self, n_terms: int = 10) -> DataFrame:
        """Return each topic's top vocabulary terms as ``topic``, ``position``, ``term`` and ``weight`` (probability)."""
        vocabulary = self.stages.stages[0].vocabulary
        lda_model = self.stages.stages[-1]
        vocab_entries = F.filter(
            arrays_zip("termIndices", "termWeights"),
            lambda entry: entry.termIndices < len(vocabulary),
        )
        topics_df = lda_model.describeTopics(
            n_terms + lda_model.vocabSize() - len(vocabulary)
        )
        return topics_df.select(
            "topic", posexplode(F.slice(vocab_entries, 1, n_terms))
        ).select(
            "topic",
            (col("pos") + 1).alias("position"),
            typed_literal(vocabulary, "array<string>")[col("col.termIndices")].alias(
                "term"
            ),
            col("col.termWeights").alias("weight"),
        )

    def assign(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with the topic distribution ``mixture`` and the most likely topic ``topic_predict``."""
        mixture_df = self.stages.transform(documents).withColumn(
            "mixture", vector_to_array(col("topicDistribution"))
        )
        predictions_df = mixture_df.withColumn("topic_predict", argmax(col("mixture")))
        return predictions_df.select(
            *documents.drop("terms").columns, "mixture", "topic_predict"
        )

    def save(self, folder: str) -> None:
        """Save the model, overwriting any existing one."""
        self.stages.write().overwrite().save(folder)

    @classmethod
    def load(cls, folder: str) -> "TopicModel":
        """Load a saved model."""
        return cls(PipelineModel.load(folder))


def _fit_vectorizers(documents: DataFrame, named_terms: int) -> list[Transformer]:
    """Fit the stages that turn ``terms`` into count ``features``. Hashing is added only if the vocabulary is full."""
    # Sort the vocabulary: Spark orders equally frequent terms nondeterministically, which would defeat the seed.
    vocabulary = sorted(
        CountVectorizer(inputCol="terms", vocabSize=named_terms)
        .fit(documents)
        .vocabulary
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    if len(vocabulary) < named_terms:
        return [vectorizer]
    return [
        vectorizer.setOutputCol("_named"),
        StopWordsRemover(
            inputCol="terms",
            outputCol="_others",
            stopWords=vocabulary,
            caseSensitive=True,
        ),
        HashingTF(inputCol="_others", outputCol="_shared", numFeatures=N_HASH_BUCKETS),
        VectorAssembler(inputCols=["_named", "_shared"], outputCol="features"),
    ]
