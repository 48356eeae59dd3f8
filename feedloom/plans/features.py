"""Feature extraction plans for tweets: word IDs, count and TF-IDF vectors, clustering and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.functions.arrays import ngrams
from feedloom.models.clusters import cluster_documents
from feedloom.models.components import principal_components
from feedloom.operators.dedup import get_distinct_texts
from feedloom.operators.lexicon import Lexicon
from feedloom.operators.sequences import build_vocabulary, with_word_ids
from feedloom.operators.terms import Vocabulary
from feedloom.plans import sql
from feedloom.plans.datasets import DEDUPLICATED_TWEETS_SQL
from feedloom.plans.text import CLEAN_TEXTS_SQL
from feedloom.sources.files import read_table
from feedloom.storage.folders import materialize
from feedloom.storage.workspace import Workspace

N_FEATURES = 4_096


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return a tweet vocabulary of up to 8000 IDs, assigned by descending word frequency."""
    workspace = Workspace.scratch(spark)
    workspace.save_table(
        build_vocabulary(read_table(spark, data_dir, "tweets", use_all_cores=True)),
        "vocabulary",
    )
    return workspace.table("vocabulary")


_SEQUENCE_WORDS_SQL = r"""(
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(lower(text), '(?:[^[:punct:] \t\n]|'')+') AS words FROM tweets))"""

VOCABULARY_SQL = f"""
SELECT word, (1 + row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_id, count(*) AS count
FROM {_SEQUENCE_WORDS_SQL} GROUP BY word QUALIFY word_id < 8000"""


def sequence_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary from the tweets and encode each as word IDs, padded or truncated to length 128."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "row_id", "text"
    )
    return with_word_ids(tweets, build_vocabulary(tweets)).drop("text")


WORD_SEQUENCES_SQL = f"""
WITH encoded AS (
    SELECT row_id, list(coalesce(word_id, 1) ORDER BY place) AS ids
    FROM {_SEQUENCE_WORDS_SQL} LEFT JOIN ({VOCABULARY_SQL}) USING (word) GROUP BY row_id
)
SELECT row_id, coalesce(len(ids), 0)::INT AS n_words,
       list_resize(coalesce(ids[greatest(len(ids) - 127, 1):], []), 128, 0) AS word_ids
FROM tweets LEFT JOIN encoded USING (row_id)"""


def bigram_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tweet counts of the 4096 most frequent bigrams, one row per nonzero count."""
    tweets = (
        read_table(spark, data_dir, "tweets", use_all_cores=True)
        .select("row_id", "text")
        .dropna()
    )
    tokenized_df = Lexicon(read_table(spark, data_dir, "lexicon")).content_words(tweets)
    documents = materialize(
        tokenized_df.select("row_id", ngrams(col("words"), [2]).alias("terms"))
    )
    vocabulary = Vocabulary(documents, N_FEATURES, lengths=[2])
    entries = vocabulary.entries(vocabulary.count_vectors(documents))
    return entries.selectExpr(
        "row_id", "term AS bigram", "feature_index", "int(value) AS count"
    )


_CONTENT_WORDS_SQL = f"""(
    SELECT row_id,
           [w FOR w IN string_split(cleaned, ' ') IF length(w) > 1 AND NOT list_contains(stop_words, w)] AS words
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM lexicon WHERE is_stop) AS stop_words
          FROM ({CLEAN_TEXTS_SQL})))"""

BIGRAM_COUNTS_SQL = f"""
WITH pairs AS (SELECT row_id, unnest({sql.neighbours("words")}) AS bigram FROM {_CONTENT_WORDS_SQL}), vocabulary AS (
    SELECT bigram, (row_number() OVER (ORDER BY bigram) - 1)::INT AS feature_index
    FROM (SELECT bigram FROM pairs GROUP BY bigram ORDER BY count(*) DESC, bigram LIMIT 4096)
)
SELECT row_id, bigram, feature_index, count(*)::INT AS count FROM pairs JOIN vocabulary USING (bigram) GROUP BY ALL"""


def _tfidf_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Vocabulary]:
    texts = get_distinct_texts(read_table(spark, data_dir, "tweets"))
    tokenized_df = Lexicon(read_table(spark, data_dir, "lexicon")).content_words(texts)
    documents = materialize(tokenized_df.select("row_id", col("words").alias("terms")))
    vocabulary = Vocabulary(documents, N_FEATURES)
    return vocabulary.tfidf_vectors(documents), vocabulary


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized TF-IDF vectors over 4096 terms for the deduplicated tweets, one row per weight."""
    vectors, vocabulary = _tfidf_vectors(spark, data_dir)
    return vocabulary.entries(vectors).select(
        "row_id", "term", col("value").alias("weight")
    )


TFIDF_WEIGHTS_SQL = f"""
WITH texts AS (FROM {_CONTENT_WORDS_SQL} SEMI JOIN ({DEDUPLICATED_TWEETS_SQL}) USING (row_id)),
counts AS (SELECT row_id, term, count(*) AS n FROM (SELECT row_id, unnest(words) AS term FROM texts) GROUP BY ALL),
vocabulary AS (
    SELECT term, 1 + ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 4096
)
SELECT row_id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM counts JOIN vocabulary USING (term)"""


def tweet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the deduplicated tweets into two clusters by TF-IDF, with each cluster's top ten terms by weight."""
    vectors, vocabulary = _tfidf_vectors(spark, data_dir)
    return cluster_documents(vectors, "row_id", vocabulary.terms)


def tweet_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the deduplicated tweets' TF-IDF vectors onto the first two principal components for plotting."""
    vectors, vocabulary = _tfidf_vectors(spark, data_dir)
    return principal_components(vectors, "row_id", len(vocabulary.terms))
