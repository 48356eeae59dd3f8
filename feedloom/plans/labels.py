"""Weak supervision plans that label tweets as AI-related or not and evaluate against gold labels."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.jobs.label_evaluation import compare_labellers
from feedloom.models.label_model import LabelModel
from feedloom.operators.annotations import get_gold_labels
from feedloom.operators.keywords import AI, KeywordLists
from feedloom.operators.labelling import (
    PHRASE_RULES,
    VOTE_COLUMNS,
    summarize_votes,
    with_keyword_label,
    with_majority_vote,
    with_votes,
)
from feedloom.operators.metrics import classification_report, confusion_matrix
from feedloom.plans import sql
from feedloom.sources.files import read_table
from feedloom.storage.folders import stage


def _load_tweets_with_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True)
    return with_votes(tweets, read_table(spark, data_dir, "term_lists"))


def gold_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweets that have a human-annotated ``gold`` label, for model evaluation."""
    gold_labels = get_gold_labels(read_table(spark, data_dir, "label_edits"))
    return (
        read_table(spark, data_dir, "tweets")
        .select("row_id", "text")
        .join(gold_labels, "row_id")
    )


GOLD_LABELS_SQL = """
SELECT row_id, (choice = 'AI')::INT AS gold
FROM (SELECT row_id, last(choice ORDER BY edited_at, edit_id) AS choice FROM label_edits GROUP BY ALL)
WHERE choice IN ('AI', 'OTHER')"""

GOLD_TWEETS_SQL = (
    f"SELECT row_id, text, gold FROM tweets JOIN ({GOLD_LABELS_SQL}) USING (row_id)"
)


def keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tweet 1 if it contains an AI keyword, otherwise 0."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True)
    return with_keyword_label(tweets, read_table(spark, data_dir, "term_lists")).select(
        "row_id", "label"
    )


KEYWORD_LABELS_SQL = (
    f"SELECT row_id, {sql.matches_list('text', 'ai')}::INT AS label FROM tweets"
)


def labelling_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's votes from the eight labelling functions: 1 (AI), 0 (not AI) or -1 (abstain)."""
    return _load_tweets_with_votes(spark, data_dir).select("row_id", *VOTE_COLUMNS)


_PHRASE_VOTES_SQL = ", ".join(
    f"if(len([p FOR p IN pairs IF contains(p, '{word}') AND NOT contains(p, '{context_word}')]) > 0, 0, -1) AS {name}"
    for name, (word, context_word) in PHRASE_RULES.items()
)

VOTES_SQL = f"""
WITH seen AS (
    SELECT row_id, {sql.pieces("text")} AS words,
           {sql.matches_list("text", "ai")} AS ai, {sql.matches_list("text", "lookalike")} AS lookalike FROM tweets
)
SELECT row_id, if(ai, 1, -1) AS is_ai, if(lookalike AND NOT ai, 0, -1) AS is_not_ai, {_PHRASE_VOTES_SQL}
FROM (SELECT *, {sql.neighbours("words")} AS pairs FROM seen)"""


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tweet by majority vote, as a baseline for the label model."""
    labelled_df = with_majority_vote(_load_tweets_with_votes(spark, data_dir))
    return labelled_df.select("row_id", "n_positive", "n_negative", "prob_ai", "label")


_ALL_VOTES_SQL = f"[{', '.join(VOTE_COLUMNS)}]"

MAJORITY_LABELS_SQL = f"""
SELECT row_id, len([v FOR v IN {_ALL_VOTES_SQL} IF v = 1])::INT AS n_positive,
       len([v FOR v IN {_ALL_VOTES_SQL} IF v = 0])::INT AS n_negative,
       coalesce(n_positive / nullif(n_positive + n_negative, 0), 0.5) AS prob_ai, (prob_ai > 0.5)::INT AS label
FROM ({VOTES_SQL})"""


def labelling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity, coverage, overlaps and conflicts of each labelling function."""
    return summarize_votes(_load_tweets_with_votes(spark, data_dir))


VOTE_SUMMARY_SQL = f"""
WITH ballots AS (
    SELECT unnest({list(VOTE_COLUMNS)}) AS function_name, unnest({_ALL_VOTES_SQL}) AS vote,
           [v FOR v IN {_ALL_VOTES_SQL} IF v >= 0] AS given FROM ({VOTES_SQL})
)
SELECT function_name, coalesce(list(DISTINCT vote ORDER BY vote) FILTER (vote >= 0), []) AS polarity,
       coalesce(avg((vote >= 0)::INT), 0) AS coverage,
       coalesce(avg((vote >= 0 AND len(given) > 1)::INT), 0) AS "overlaps",
       coalesce(avg((vote >= 0 AND list_contains(given, 1 - vote))::INT), 0) AS conflicts
FROM unnest({list(VOTE_COLUMNS)}) rules(function_name) LEFT JOIN ballots USING (function_name) GROUP BY ALL"""


def label_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each labelling function's reliability from votes alone and predict each tweet's AI probability."""
    votes_df = stage(labelling_votes(spark, data_dir))
    return (
        LabelModel.fit(votes_df)
        .transform(votes_df)
        .select("row_id", "prob_ai", "slabel")
    )


def label_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the keyword rule, majority vote and label model on held-out gold labels."""
    term_lists = read_table(spark, data_dir, "term_lists")
    edits = read_table(spark, data_dir, "label_edits")
    return compare_labellers(
        read_table(spark, data_dir, "tweets", use_all_cores=True), term_lists, edits
    )


def label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 confusion matrix of majority-vote labels against gold labels."""
    votes_df = with_votes(
        gold_tweets(spark, data_dir), read_table(spark, data_dir, "term_lists")
    )
    return confusion_matrix(with_majority_vote(votes_df), "gold", "label")


CONFUSION_MATRIX_SQL = f"""
WITH judged AS (
    SELECT row_id, gold, label AS prediction FROM ({GOLD_LABELS_SQL}) JOIN ({MAJORITY_LABELS_SQL}) USING (row_id)
)
SELECT gold, prediction, count(row_id) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(gold, prediction) LEFT JOIN judged USING (gold, prediction)
GROUP BY ALL"""


def label_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and averaged precision, recall and F1 of keyword labels against gold labels."""
    labelled_df = with_keyword_label(
        gold_tweets(spark, data_dir), read_table(spark, data_dir, "term_lists")
    )
    return classification_report(labelled_df, "gold", "label")


CLASSIFICATION_REPORT_SQL = f"""
WITH judged AS (FROM ({GOLD_LABELS_SQL}) JOIN ({KEYWORD_LABELS_SQL}) USING (row_id)), classes AS (
    SELECT class::VARCHAR AS scope,
           coalesce(100 * avg((gold = label)::INT) FILTER (label = class), 0) AS "precision",
           coalesce(100 * avg((gold = label)::INT) FILTER (gold = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (gold = class) AS support
    FROM unnest([0, 1]) both_classes(class) LEFT JOIN judged ON class IN (gold, label) GROUP BY class
)
FROM classes
UNION ALL SELECT 'micro', coalesce(100 * avg((gold = label)::INT), 0) AS hits, hits, hits, count(*) FROM judged
UNION ALL SELECT 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted', coalesce(weighted_avg("precision", nullif(support, 0)), 0),
                 coalesce(weighted_avg(recall, nullif(support, 0)), 0),
                 coalesce(weighted_avg(f1, nullif(support, 0)), 0), sum(support)::BIGINT FROM classes"""


def keyword_source_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets by AI keyword and source client, including combinations with a zero count."""
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "source", "text"
    )
    return KeywordLists(read_table(spark, data_dir, "term_lists"), [AI]).usage_grid(
        tweets, "source", "n_tweets"
    )


KEYWORD_GRID_SQL = f"""
WITH tried AS (
    SELECT source, text, unnest((SELECT list(DISTINCT term) FROM term_lists WHERE list_name = 'ai')) AS term FROM tweets
)
SELECT term, source, count(*) FILTER ({sql.matches_term("text")}) AS n_tweets
FROM tried WHERE source IS NOT NULL GROUP BY ALL"""
