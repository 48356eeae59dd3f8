"""Semantic similarity queries over words, tweets and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.functions.vectors import is_valid_vector, mean_vector
from feedloom.operators.dedup import get_distinct_texts
from feedloom.operators.neighbours import approximate_neighbours, exact_neighbours
from feedloom.operators.word_vectors import WordVectors
from feedloom.plans import sql
from feedloom.sources.files import read_table

WORD_DIMENSIONS = 32
EMBEDDING_DIMENSIONS = 64


def _load_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    return WordVectors(read_table(spark, data_dir, "lexicon"), WORD_DIMENSIONS)


def _valid_vectors_sql(table: str, column: str, dimensions: int) -> str:
    """Build a subquery that selects rows with a valid vector and exposes it as the double array ``v``."""
    return f"""(
        SELECT *, {column}::DOUBLE[] AS v FROM {table}
        WHERE len([x FOR x IN {column} IF isfinite(x)]) = len({column}) AND len({column}) = {dimensions}
          AND len([x FOR x IN {column} IF x <> 0]) > 0)"""


_WORD_VECTORS_SQL = _valid_vectors_sql("lexicon", "vector", WORD_DIMENSIONS)


def word_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each lexicon word to 'animal' and to 'fruit'."""
    return _load_word_vectors(spark, data_dir).similarities(["animal", "fruit"])


ANCHOR_SIMILARITIES_SQL = f"""
SELECT pairs.word, anchor, list_cosine_similarity(own.v, other.v) AS similarity
FROM (SELECT word, unnest(['animal', 'fruit']) AS anchor FROM lexicon) pairs
LEFT JOIN {_WORD_VECTORS_SQL} own ON own.word = pairs.word LEFT JOIN {_WORD_VECTORS_SQL} other ON other.word = anchor"""


def word_analogy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words most similar to the vector king - man + woman."""
    return _load_word_vectors(spark, data_dir).analogy(
        "king", minus="man", plus="woman"
    )


ANALOGY_SQL = sql.top(
    f"""WITH parts AS (PIVOT (SELECT word, v FROM {_WORD_VECTORS_SQL}) ON word IN ('king', 'man', 'woman') USING first(v)),
        query AS (SELECT [king[i] - man[i] + woman[i] FOR i IN range(1, 33)] FROM parts)
        SELECT word, list_cosine_similarity(v, (FROM query)) AS similarity FROM {_WORD_VECTORS_SQL}""",
    "similarity DESC, word",
    10,
)


def text_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tweet's similarity to 'Cats are beautiful animals.' using mean word vectors."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True)
    return _load_word_vectors(spark, data_dir).text_similarity(
        tweets, "row_id", "Cats are beautiful animals."
    )


TEXT_SIMILARITIES_SQL = f"""
WITH texts AS (SELECT row_id, text FROM tweets UNION ALL SELECT NULL, 'Cats are beautiful animals.'), elements AS (
    SELECT row_id, generate_subscripts(v, 1) AS i, unnest(v) AS x
    FROM (SELECT row_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM texts)
    JOIN {_WORD_VECTORS_SQL} USING (word)
), means AS (
    SELECT row_id, max(n) AS n, list(x ORDER BY i) AS v
    FROM (SELECT row_id, i, count(*) AS n, avg(x) AS x FROM elements GROUP BY ALL) GROUP BY row_id
)
SELECT row_id, coalesce(n, 0)::INT AS n_known,
       list_cosine_similarity(v, (SELECT v FROM means WHERE row_id IS NULL)) AS similarity
FROM tweets LEFT JOIN means USING (row_id)"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten embeddings most similar to each label's centroid."""
    embeddings = read_table(spark, data_dir, "embeddings").where(
        is_valid_vector("embedding", EMBEDDING_DIMENSIONS)
    )
    centroid = mean_vector("embedding", EMBEDDING_DIMENSIONS)
    centroids = (
        embeddings.dropna(subset="label")
        .groupBy(col("label").alias("id"))
        .agg(centroid.alias("vector"))
    )
    queries = centroids.where(is_valid_vector("vector", EMBEDDING_DIMENSIONS))
    neighbours = exact_neighbours(
        queries, embeddings.selectExpr("vec_id AS id", "embedding AS vector")
    )
    return neighbours.selectExpr(
        "int(id) AS label", "position", "neighbour_id AS vec_id", "similarity"
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH usable AS {_valid_vectors_sql("embeddings", "embedding", EMBEDDING_DIMENSIONS)}, means AS (
    SELECT label, list(x ORDER BY i) AS mean FROM (
        SELECT label, i, avg(x) AS x FROM (SELECT label, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM usable)
        WHERE label IS NOT NULL GROUP BY ALL
    ) GROUP BY label
), ranked AS (
    SELECT label, (
        SELECT min({{distance: -list_cosine_similarity(v, mean), vec_id: vec_id}}, 10) FROM usable
    ) AS best FROM means
)
SELECT label, generate_subscripts(best, 1)::INT AS position, unnest(best).vec_id AS vec_id,
       -unnest(best).distance AS similarity FROM ranked"""


def similar_tweets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each distinct tweet, avoiding an all-pairs comparison."""
    texts = get_distinct_texts(read_table(spark, data_dir, "tweets"))
    vectors = _load_word_vectors(spark, data_dir).text_vectors(texts, "row_id")
    valid_vectors = vectors.where(
        is_valid_vector("vector", WORD_DIMENSIONS)
    ).withColumnRenamed("row_id", "id")
    return approximate_neighbours(valid_vectors).withColumnRenamed("id", "row_id")
