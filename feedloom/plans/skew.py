"""Joins and aggregations on skewed keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedloom.operators.dedup import compute_duplicate_stats
from feedloom.operators.grouping import (
    PAGE_SPAN,
    cogroup_pages,
    merge_pages,
    salted_aggregate,
    shuffle_balance,
    skew_report,
)
from feedloom.operators.joins import left_join_around_nulls, lookup_join
from feedloom.operators.ranking import most_frequent
from feedloom.plans import sql
from feedloom.sources.files import read_table

CANDIDATE_KEYS = {
    "tweets": ("id_str", "source", "text"),
    "qa_posts": ("owner_user_id", "last_editor_user_id", "parent_id"),
}


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew and null rate of each candidate join or grouping key."""
    reports = [
        skew_report(read_table(spark, data_dir, table), table, keys)
        for table, keys in CANDIDATE_KEYS.items()
    ]
    return reduce(DataFrame.union, reports)


KEY_SKEW_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{key}' AS key_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
               coalesce(sum(n) FILTER ({key} IS NULL), 0)::BIGINT AS n_nulls,
               n_nulls / nullif(n_rows, 0) AS null_share,
               count({key}) AS n_keys, coalesce(max(n) FILTER ({key} IS NOT NULL), 0) AS max_rows,
               max_rows / avg(n) FILTER ({key} IS NOT NULL) AS skew
        FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, keys in CANDIDATE_KEYS.items()
    for key in keys
)


def shuffle_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly each candidate key would distribute rows across the default 200 shuffle partitions."""
    reports = [
        shuffle_balance(read_table(spark, data_dir, table), table, keys, 200)
        for table, keys in CANDIDATE_KEYS.items()
    ]
    return reduce(DataFrame.union, reports)


def source_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten source clients by tweet count."""
    return most_frequent(read_table(spark, data_dir, "tweets"), ["source"], 10)


TOP_SOURCES_SQL = sql.top(
    "SELECT source, count(*) AS count FROM tweets WHERE source IS NOT NULL GROUP BY ALL",
    "count DESC, source",
    10,
)


def text_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplicate statistics per text: row count, distinct tweets and sources, and first and last row ID."""
    return compute_duplicate_stats(read_table(spark, data_dir, "tweets"))


TEXT_SPREAD_SQL = """
SELECT sha256(text) AS hash, count(*) AS n_rows, count(DISTINCT id_str) AS n_tweets,
       count(DISTINCT source) AS n_sources, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM tweets WHERE text IS NOT NULL GROUP BY text"""


def owner_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count, total score and mean score per user.

    Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    posts = read_table(spark, data_dir, "qa_posts").where(
        col("owner_user_id").isNotNull()
    )
    totals = posts.groupBy("owner_user_id").agg(
        count("*").alias("n_posts"), F.sum("score").alias("total_score")
    )
    return totals.withColumn("mean_score", col("total_score") / col("n_posts"))


OWNER_SCORES_SQL = """
SELECT owner_user_id, count(*) AS n_posts, sum(score)::BIGINT AS total_score, avg(score) AS mean_score
FROM qa_posts WHERE owner_user_id IS NOT NULL GROUP BY ALL"""


def source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, distinct tweet count and first and last row ID per source client.

    The aggregation is salted because a few clients account for nearly all tweets.
    """
    aggregates = {
        "n_rows": ("count", "row_id"),
        "n_tweets": ("count_distinct", "id_str"),
        "first_row_id": ("min", "row_id"),
        "last_row_id": ("max", "row_id"),
    }
    return salted_aggregate(
        read_table(spark, data_dir, "tweets"), ["source"], "id_str", aggregates
    )


SOURCE_ACTIVITY_SQL = """
SELECT source, count(*) AS n_rows, count(DISTINCT id_str) AS n_tweets,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM tweets GROUP BY source"""


def user_activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the posts each user owns or last edited, paginated to bound row size for very active users."""
    roles = {"owned": "owner_user_id", "edited": "last_editor_user_id"}
    return cogroup_pages(
        read_table(spark, data_dir, "qa_posts"), "post_id", roles, "user_id"
    )


ACTIVITY_PAGES_SQL = f"""
SELECT user_id, floor(post_id / {PAGE_SPAN})::BIGINT AS page,
       coalesce(list(post_id ORDER BY post_id) FILTER (role = 'owner_user_id'), []) AS owned,
       coalesce(list(post_id ORDER BY post_id) FILTER (role = 'last_editor_user_id'), []) AS edited
FROM (UNPIVOT qa_posts ON owner_user_id, last_editor_user_id INTO NAME role VALUE user_id) GROUP BY ALL"""


def user_activity_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the output of ``user_activity_pages`` into one row per user."""
    return merge_pages(user_activity_pages(spark, data_dir), "user_id")


USER_ACTIVITY_SQL = """
SELECT user_id, coalesce(owned, []) AS owned, coalesce(edited, []) AS edited
FROM (SELECT owner_user_id AS user_id, list(post_id ORDER BY post_id) AS owned FROM qa_posts GROUP BY ALL)
FULL JOIN (SELECT last_editor_user_id AS user_id, list(post_id ORDER BY post_id) AS edited FROM qa_posts GROUP BY ALL)
USING (user_id) WHERE user_id IS NOT NULL"""


def lineitem_supplier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line item with its supplier's name and nation.

    The two lookup tables are joined first, so the large fact table is joined only once.
    """
    nations = read_table(spark, data_dir, "nation").select(
        col("n_nationkey").alias("s_nationkey"), "n_name"
    )
    suppliers = lookup_join(
        read_table(spark, data_dir, "supplier"), nations, "s_nationkey", ["s_suppkey"]
    )
    lookup = suppliers.select(col("s_suppkey").alias("l_suppkey"), "s_name", "n_name")
    # Line items have no unique key, so salt on the file row index, which distinguishes even exact duplicates.
    line_items = read_table(spark, data_dir, "lineitem").select(
        "*", "_metadata.row_index"
    )
    enriched = lookup_join(line_items, lookup, "l_suppkey", spread_by=["row_index"])
    return enriched.select("l_orderkey", "l_linenumber", *lookup.columns)


LINES_WITH_SUPPLIER_SQL = """
SELECT l_orderkey, l_linenumber, l_suppkey, s_name, n_name
FROM lineitem LEFT JOIN supplier ON s_suppkey = l_suppkey LEFT JOIN nation ON n_nationkey = s_nationkey"""


def posts_owner_hot_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its owner, salting hot keys if the users table is too large to broadcast."""
    posts = read_table(spark, data_dir, "qa_posts").select(
        "post_id", "score", col("owner_user_id").alias("user_id")
    )
    users = read_table(spark, data_dir, "qa_users").select(
        "user_id", "display_name", "reputation", "home_place"
    )
    joined = lookup_join(
        posts.dropna(subset="user_id"), users, "user_id", ["post_id"], "inner"
    )
    return joined.select(
        "post_id", "score", "user_id", "display_name", "reputation", "home_place"
    )


POSTS_WITH_OWNER_SQL = """
SELECT post_id, score, user_id, display_name, reputation, home_place
FROM qa_posts JOIN qa_users ON user_id = owner_user_id"""


def posts_editor_null_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each post to its last editor; the many unedited posts have a null key and bypass the join."""
    posts = read_table(spark, data_dir, "qa_posts").select(
        "post_id", "last_editor_user_id"
    )
    editors = read_table(spark, data_dir, "qa_users").selectExpr(
        "user_id AS last_editor_user_id",
        "display_name AS editor_name",
        "reputation AS editor_reputation",
    )
    joined = left_join_around_nulls(posts, editors, "last_editor_user_id", ["post_id"])
    return joined.select("post_id", *editors.columns)


POSTS_WITH_EDITOR_SQL = """
SELECT post_id, last_editor_user_id, display_name AS editor_name, reputation AS editor_reputation
FROM qa_posts LEFT JOIN qa_users ON user_id = last_editor_user_id"""


def question_left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each question to its author, its accepted answer and that answer's author.

    All three join keys are skewed by nulls or hot values, so each join is salted unless its right side is small.
    """
    posts = read_table(spark, data_dir, "qa_posts")
    users = read_table(spark, data_dir, "qa_users")

    def with_owner_name(df: DataFrame, output_col: str) -> DataFrame:
        owners = users.select(
            col("user_id").alias("owner_user_id"), col("display_name").alias(output_col)
        )
        return lookup_join(df, owners, "owner_user_id", ["post_id"])

    questions = with_owner_name(
        posts.where(col("post_type_id") == 1), "asker_name"
    ).drop("owner_user_id")
    answers = posts.selectExpr(
        "post_id AS accepted_answer_id",
        "post_id AS answer_id",
        "score AS answer_score",
        "owner_user_id",
    )
    joined = with_owner_name(
        lookup_join(questions, answers, "accepted_answer_id", ["post_id"]),
        "answerer_name",
    )
    return joined.select(
        "post_id", "title", "asker_name", "answer_id", "answer_score", "answerer_name"
    )


QUESTION_CHAIN_SQL = """
SELECT question.post_id, question.title, asker.display_name AS asker_name, answer.post_id AS answer_id,
       answer.score AS answer_score, answerer.display_name AS answerer_name
FROM qa_posts question
LEFT JOIN qa_users asker ON asker.user_id = question.owner_user_id
LEFT JOIN qa_posts answer ON answer.post_id = question.accepted_answer_id
LEFT JOIN qa_users answerer ON answerer.user_id = answer.owner_user_id
WHERE question.post_type_id = 1"""
