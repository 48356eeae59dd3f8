"""Model-based and lexicon-based sentiment analysis plans for tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.jobs.sentiment import train_sentiment_model
from feedloom.models.text_classifier import SENTIMENT_NGRAMS, SENTIMENT_WORDS
from feedloom.operators.lexicon import Lexicon
from feedloom.operators.terms import TermCounts
from feedloom.plans import sql
from feedloom.sources.csv_lines import SENTIMENT_COLUMNS, parse_csv_lines
from feedloom.sources.feeds import stream_table
from feedloom.sources.files import read_table
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.scoring import score_sentiment


def _read_sentiment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lines", use_all_cores=True)


def sentiment_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labelled CSV lines into six fields, dropping malformed lines."""
    return parse_csv_lines(_read_sentiment_lines(spark, data_dir), SENTIMENT_COLUMNS)


_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(SENTIMENT_COLUMNS))

SENTIMENT_RECORDS_SQL = f"""
WITH quoted AS (
    SELECT line_id, unnest(regexp_extract(line, '^{_CSV_RECORD_PATTERN}$', {list(SENTIMENT_COLUMNS)}))
    FROM sentiment_lines WHERE regexp_full_match(line, '{_CSV_RECORD_PATTERN}')
)
SELECT line_id, nullif(replace(regexp_replace(COLUMNS(* EXCLUDE line_id), '^"|"$', '', 'g'), '""', '"'), '')
FROM quoted"""


def ngram_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequencies, IDF and vocabulary membership for all 1- to 3-grams in the labelled texts."""
    model_config = SENTIMENT_NGRAMS
    records = parse_csv_lines(
        _read_sentiment_lines(spark, data_dir), SENTIMENT_COLUMNS
    ).where(col("text").isNotNull())
    counts = TermCounts(records.select(model_config.terms(col("text")).alias("terms")))
    return counts.report(model_config.terms_per_length, model_config.ngram_lengths)


NGRAM_STATISTICS_SQL = rf"""
WITH texts AS (
    SELECT line_id, regexp_extract_all(lower(text), '[^\t-\r ]+') AS words
    FROM ({SENTIMENT_RECORDS_SQL}) WHERE text IS NOT NULL
), terms AS (
    SELECT line_id, n, unnest({sql.neighbours("words", "n")}) AS term FROM (SELECT *, unnest([1, 2, 3]) AS n FROM texts)
)
SELECT n, term, count(*) AS tf, count(DISTINCT line_id) AS df,
       if(df < 5, 0, ln(((SELECT count(*) FROM texts) + 1) / (df + 1))) AS idf,
       row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, term) <= 5460 AS in_vocabulary
FROM terms GROUP BY n, term"""


def sentiment_ngram_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model on 1- to 3-grams, save it and return its predictions by split."""
    return train_sentiment_model(
        _read_sentiment_lines(spark, data_dir),
        Workspace.scratch(spark),
        SENTIMENT_NGRAMS,
    )


def sentiment_unigram_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline sentiment model on unigrams, save it and return its predictions by split."""
    return train_sentiment_model(
        _read_sentiment_lines(spark, data_dir),
        Workspace.scratch(spark),
        SENTIMENT_WORDS,
    )


def sentiment_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sentiment model, then use it to classify the tweet stream."""
    workspace = Workspace.scratch(spark)
    train_sentiment_model(
        _read_sentiment_lines(spark, data_dir), workspace, SENTIMENT_NGRAMS
    )
    tweets = flatten_tweets(stream_table(spark, data_dir, "tweet_messages")).select(
        "message_id", "text"
    )
    return score_sentiment(tweets, workspace, AVAILABLE_NOW_TRIGGER).select(
        "message_id", "text", "prediction"
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tweet as positive, neutral or negative by the mean polarity of its words."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "row_id", "text"
    )
    return (
        Lexicon(read_table(spark, data_dir, "lexicon"))
        .rate_sentiment(tweets)
        .drop("text")
    )


LEXICON_SENTIMENT_SQL = """
WITH words AS (SELECT row_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM tweets), rated AS (
    SELECT row_id, count(polarity)::INT AS n_scored, coalesce(avg(polarity), 0) AS polarity
    FROM tweets LEFT JOIN words USING (row_id) LEFT JOIN lexicon USING (word) GROUP BY row_id
)
SELECT *, CASE WHEN polarity >= 0.05 THEN 1 WHEN polarity <= -0.05 THEN -1 ELSE 0 END AS sentiment FROM rated"""
