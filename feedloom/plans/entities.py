"""Named entity recognition (NER) plans for names, places, dates and amounts in tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from feedloom.jobs.name_tagging import (
    evaluate_name_tagger,
    load_name_tagger,
    train_name_tagger,
)
from feedloom.operators.dedup import get_distinct_texts
from feedloom.operators.entities import PERSON, Gazetteer
from feedloom.operators.phrases import noun_phrases
from feedloom.operators.ranking import most_frequent
from feedloom.operators.spans import find_spans
from feedloom.plans import sql
from feedloom.plans.ingest import FLAT_MESSAGES_SQL
from feedloom.sources.feeds import stream_table
from feedloom.sources.files import read_table
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.workspace import Workspace
from feedloom.streaming.ingest import dump_tweets
from feedloom.streaming.layers import build_gold, build_silver
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.tagging import tag_names, tag_with_gazetteer


def _last_mentions_sql(relation: str) -> str:
    """Build SQL that scans every offset to find the last mention per distinct text and entity type."""
    return rf"""
    WITH texts AS (SELECT DISTINCT text FROM {relation}), mentions AS (
        SELECT text, list_name, term, length(term) + unnest([
            i FOR i IN range(1, length(text) + 1) IF substr(text, i, length(term)) = term
            AND NOT regexp_matches(substr(' ' || text, i, 1) || substr(text, i + length(term), 1), '[A-Za-z0-9]')
        ]) AS stop
        FROM texts JOIN term_lists ON contains(text, term)
        WHERE list_name IN ('PERSON', 'ORG', 'GPE', 'DATE') AND term <> ''
    )
    SELECT text, list_name AS ner, first(term ORDER BY stop DESC, length(term) DESC) AS word FROM mentions GROUP BY ALL
    UNION ALL
    SELECT text, 'MONEY', regexp_extract_all(text, '\$\d+(\.\d+)?')[-1] FROM texts WHERE regexp_matches(text, '\$\d')"""


def entity_tagging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored tweets and tag each with its last mention of each entity type."""
    tweets = stream_table(spark, data_dir, "tweets").select("row_id", "id_str", "text")
    tagged_df = tag_with_gazetteer(
        tweets,
        read_table(spark, data_dir, "term_lists"),
        Workspace.scratch(spark),
        AVAILABLE_NOW_TRIGGER,
    )
    return tagged_df.select("row_id", "ner", "word")


TWEET_ENTITIES_SQL = f"SELECT row_id, ner, word FROM tweets JOIN ({_last_mentions_sql('tweets')}) USING (text)"


def lake_bronze_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed through the bronze, silver and gold layers and return daily counts per entity."""
    workspace = Workspace.scratch(spark)
    dump_tweets(
        stream_table(spark, data_dir, "tweet_messages"),
        workspace,
        AVAILABLE_NOW_TRIGGER,
    )
    build_silver(
        read_table(spark, data_dir, "term_lists"), workspace, AVAILABLE_NOW_TRIGGER
    )
    return build_gold(workspace, AVAILABLE_NOW_TRIGGER)


DAILY_ENTITY_COUNTS_SQL = f"""
WITH bronze AS ({FLAT_MESSAGES_SQL})
SELECT make_timestamp(epoch_us(received_at))::DATE AS day, ner, word,
       count(*) AS n_messages, count(DISTINCT id_str) AS n_tweets
FROM bronze JOIN ({_last_mentions_sql("bronze")}) USING (text) GROUP BY ALL"""


def top_mentioned_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 45 entities by distinct text count, as input for a word cloud."""
    texts = get_distinct_texts(read_table(spark, data_dir, "tweets"))
    tagged_df = Gazetteer(read_table(spark, data_dir, "term_lists")).tag(texts)
    return most_frequent(tagged_df, ["ner", "word"], 45, count="n_texts")


_STRIPPED_TEXTS_SQL = f"(SELECT {sql.strip_whitespace('text')} AS text FROM tweets)"

TOP_ENTITIES_SQL = sql.top(
    f"SELECT ner, word, count(*) AS n_texts FROM ({_last_mentions_sql(_STRIPPED_TEXTS_SQL)}) GROUP BY ALL",
    "n_texts DESC, ner, word",
    45,
)


def mask_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace person names in each tweet with ``[MASKED]`` for publication."""
    person_gazetteer = Gazetteer(read_table(spark, data_dir, "term_lists"), [PERSON])
    return person_gazetteer.mask(
        read_table(spark, data_dir, "tweets", use_all_cores=True)
    ).select("row_id", "masked", "n_masked")


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tweet's entity spans with offsets, including times, percentages, ordinals and numbers."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "row_id", "text"
    )
    return find_spans(tweets, read_table(spark, data_dir, "term_lists")).drop("text")


def model_entity_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a statistical NER model on the annotated tweets, save it and use it to tag the feed.

    Returns one row per tweet and distinct entity. The model is stored as a table, so the job
    does not depend on the availability of an external service.
    """
    workspace = Workspace.scratch(spark)
    train_name_tagger(read_table(spark, data_dir, "tagged_tweets"), workspace)
    tweets = flatten_tweets(stream_table(spark, data_dir, "tweet_messages"))
    return tag_names(tweets, workspace, AVAILABLE_NOW_TRIGGER).select(
        "message_id", "ner", "word"
    )


def name_tagger_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NER model's precision and recall by entity type on a 20% holdout of the annotated texts."""
    workspace = Workspace.scratch(spark)
    annotated_df = read_table(spark, data_dir, "tagged_tweets")
    is_holdout = pmod(xxhash64("text"), lit(5)) == 0
    train_name_tagger(annotated_df.where(~is_holdout), workspace)
    return evaluate_name_tagger(
        load_name_tagger(workspace), annotated_df.where(is_holdout)
    )


def top_noun_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent noun phrases in the stored tweets."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True)
    return most_frequent(
        tweets.select(explode(noun_phrases(col("text"))).alias("phrase")),
        ["phrase"],
        10,
    )
