"""Text cleaning and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, explode, inline

from feedloom.functions import text
from feedloom.functions.dates import tweet_time, to_utc_date
from feedloom.functions.markup import linkify
from feedloom.operators.grouping import group_words_by_length
from feedloom.operators.lexicon import Lexicon
from feedloom.operators.ranking import top_ranked
from feedloom.plans import sql
from feedloom.sources.files import read_table

# Maximum text length accepted by common NLP libraries.
MAX_ANALYSIS_LENGTH = 999_999


def clean_tweet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and lemmatize each tweet, removing URLs, mentions, stop words and punctuation."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "row_id", "text"
    )
    cleaned = Lexicon(read_table(spark, data_dir, "lexicon")).clean_words(tweets)
    return cleaned.select("row_id", array_join("words", " ").alias("cleaned"))


_TEXT_WITHOUT_URLS_SQL = f"regexp_replace(text, 'https?://[^{sql.SPACE}]*', '', 'g')"

CLEAN_TEXTS_SQL = rf"""
WITH split AS (SELECT row_id, {sql.pieces(_TEXT_WITHOUT_URLS_SQL)} AS pieces FROM tweets), trimmed AS (
    SELECT *, regexp_replace(piece, '^[^A-Za-z0-9]+|[^A-Za-z0-9]+$', '', 'g') AS token
    FROM (SELECT row_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split)
), based AS (
    SELECT row_id, place, nullif(regexp_replace(coalesce(lemma, lower(token)), '[^a-z0-9]', '', 'g'), '') AS base
    FROM trimmed LEFT JOIN lexicon ON word = lower(token)
    WHERE NOT regexp_matches(piece, '^\x{{2066}}?@') AND regexp_matches(token, '[A-Za-z]')
      AND token NOT IN (SELECT word FROM lexicon WHERE is_stop)
)
SELECT row_id, if(text IS NULL, NULL, coalesce(string_agg(base, ' ' ORDER BY place), '')) AS cleaned
FROM tweets LEFT JOIN based USING (row_id) GROUP BY row_id, text"""


def strip_url_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each tweet to ``MAX_ANALYSIS_LENGTH`` and remove URL-like tokens and escaped ampersands."""
    cleaned = text.strip_url_noise(col("text"), MAX_ANALYSIS_LENGTH)
    return read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "row_id", cleaned.alias("cleaned")
    )


TEXTS_WITHOUT_NOISE_SQL = f"""
SELECT row_id, replace(regexp_replace(text[:999999], '[a-z]*[:.]+[^{sql.SPACE}]+', '', 'g'), '&amp', '') AS cleaned
FROM tweets"""


def linkify_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each tweet as HTML with clickable links, preserving existing anchor tags."""
    return read_table(spark, data_dir, "tweets").select(
        "row_id", linkify(col("text")).alias("html")
    )


def tweet_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tweet's ``created_at`` into a timestamp and a UTC date; both are null if parsing fails."""
    parsed = read_table(spark, data_dir, "tweets").select(
        "row_id", tweet_time(col("created_at")).alias("event_time")
    )
    return parsed.withColumn("day", to_utc_date(col("event_time")))


EVENT_TIMES_SQL = """
SELECT row_id, try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS event_time,
       make_timestamp(epoch_us(event_time))::DATE AS day FROM tweets"""


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into an array of sentences."""
    documents = read_table(spark, data_dir, "documents", use_all_cores=True)
    return documents.select("doc_id", text.sentences(col("text")).alias("sentences"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word, exactly as written, occurs in the documents."""
    documents = read_table(spark, data_dir, "documents", use_all_cores=True)
    return (
        documents.select(explode(text.verbatim_words(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


_DOCUMENT_WORDS_SQL = r"(SELECT doc_id, unnest(regexp_split_to_array(text, '[ \r\n]')) AS word FROM documents)"

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM {_DOCUMENT_WORDS_SQL} WHERE word <> '' GROUP BY ALL"


def words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each document's words by length, then sort and concatenate each group."""
    documents = read_table(spark, data_dir, "documents", use_all_cores=True)
    return documents.select(
        "doc_id", inline(group_words_by_length(text.verbatim_words(col("text"))))
    )


WORDS_BY_LENGTH_SQL = f"""
SELECT doc_id, length(word)::INT AS word_length, count(*) AS n_words, string_agg(word, '' ORDER BY word) AS joined
FROM {_DOCUMENT_WORDS_SQL} WHERE word <> '' GROUP BY ALL"""


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent words in the tweets, excluding stop words, as input for a word cloud."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True)
    counts = (
        tweets.select(explode(text.display_words(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    stop_words = read_table(spark, data_dir, "lexicon").where("is_stop")
    return top_ranked(
        counts.join(stop_words, "word", "anti"), [desc("count"), "word"], 500
    )


CLOUD_WORDS_SQL = sql.top(
    r"""SELECT word, count(*) AS count
        FROM (SELECT trim(unnest(regexp_extract_all(lower(text), '[\pL'']+')), '''') AS word FROM tweets)
        WHERE length(word) > 1 AND word NOT IN (SELECT word FROM lexicon WHERE is_stop) GROUP BY ALL""",
    "count DESC, word",
    500,
)
