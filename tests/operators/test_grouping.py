"""Tests for grouping and deduplication on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from feedloom.operators import grouping
from feedloom.operators.dedup import deduplicate_by_text, compute_duplicate_stats
from tests.helpers import assert_rows, create_df, measure_shuffle_records, settings


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id < 300 THEN 0 WHEN id < 800 THEN id END AS key"
    return spark.range(900).selectExpr("id", key_expr, "id % 7 AS x")


def test_skew_report_counts_nulls_separately(rows):
    assert_rows(
        grouping.skew_report(rows, "t", ["key"]),
        [("t.key", 900, 100, 1 / 9, 501, 300, 300 / (800 / 501))],
    )
    assert_rows(
        grouping.skew_report(rows.limit(0), "t", ["key"]),
        [("t.key", 0, 0, None, 0, 0, None)],
    )


def test_shuffle_balance_matches_actual_partition_sizes(rows):
    sizes = [
        size
        for _, size in rows.repartition(16, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    expected = ("t.key", 16 - len(sizes), max(sizes), max(sizes) * 16 / 900)
    assert_rows(grouping.shuffle_balance(rows, "t", ["key"], 16), [expected])


def test_salted_aggregate_matches_unsalted_aggregate(rows):
    aggregates = {
        "n": ("count", "id"),
        "kinds": ("count_distinct", "x"),
        "total": ("sum", "id"),
        "last": ("max", "id"),
    }
    expected_df = rows.groupBy("key").agg(
        count("id"), count_distinct("x"), F.sum("id"), F.max("id")
    )
    assert_rows(
        grouping.salted_aggregate(rows, ["key"], "x", aggregates), expected_df.collect()
    )
    with pytest.raises(ValueError, match="distinct"):
        grouping.salted_aggregate(rows, ["key"], "id", aggregates)


def test_cogrouped_pages_are_bounded_and_merge_in_order(spark):
    posts = [
        (post_id, 1, 2 if post_id % 10 == 0 else None) for post_id in range(-15, 25)
    ]
    posts_df = create_df(
        spark,
        "post bigint, owner int, editor int",
        [(99, None, None), *reversed(posts)],
    )
    pages_df = grouping.cogroup_pages(
        posts_df, "post", {"owned": "owner", "edited": "editor"}, "user", page_span=8
    )
    assert max(len(page.owned) for page in pages_df.collect()) == 8
    assert_rows(
        grouping.merge_pages(pages_df, "user"),
        [(1, list(range(-15, 25)), []), (2, [], [-10, 0, 10, 20])],
    )


def test_deduplicate_by_text_keeps_columns_of_first_occurrence(spark):
    rows = [
        (5, "a", "late"),
        (2, "\xa0a\n", None),
        (3, "A", "x"),
        (4, " ", "x"),
        (1, None, "x"),
    ]
    deduplicated_df = deduplicate_by_text(
        create_df(spark, "row_id bigint, text string, source string", rows)
    )
    assert_rows(deduplicated_df, [(2, "a", None, 2), (3, "A", "x", 1), (4, "", "x", 1)])


def test_duplicate_stats_count_distinct_tweets_and_sources(spark):
    rows = [
        (1, "7", "a", "web"),
        (2, "7", "a", "app"),
        (3, "8", "a", "web"),
        (4, "9", "a", None),
        (5, "7", "b", None),
    ]
    tweets_df = create_df(
        spark,
        "row_id bigint, id_str string, text string, source string",
        [*rows, (6, "1", None, "web")],
    )
    assert_rows(
        compute_duplicate_stats(tweets_df).drop("hash"),
        [(4, 3, 2, 1, 4), (1, 1, 0, 5, 5)],
    )


def test_duplicate_stats_handle_null_empty_and_duplicate_rows(spark):
    schema = "row_id bigint, id_str string, text string, source string"
    null_id_cases = [
        (1, None, "a", None),
        (2, None, "b", "web"),
        (3, None, "b", "web"),
        (4, "web", "b", "web"),
    ]
    blank_text_cases = [
        *[(5, "7", "", "")] * 3,
        (None, "", "", None),
        (None, "7", " ", "app"),
    ]
    expected = [
        (1, 0, 0, 1, 1),
        (3, 1, 1, 2, 4),
        (4, 2, 1, 5, 5),
        (1, 1, 1, None, None),
    ]
    assert_rows(
        compute_duplicate_stats(
            create_df(spark, schema, null_id_cases + blank_text_cases)
        ).drop("hash"),
        expected,
    )
    assert_rows(compute_duplicate_stats(create_df(spark, schema, [])), [])


def test_duplicate_stats_shuffle_unique_tweet_once_and_its_source_twice(
    spark, tmp_path
):
    n_rows = 20_000
    tweets_df = spark.range(n_rows).selectExpr(
        "id AS row_id", "hex(id) AS id_str", "hex(id) AS text", "'web' AS source"
    )
    # AQE would coalesce this small input into one task, allowing more partial aggregation than on a large table.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            measure_shuffle_records(
                spark, tmp_path / "log", compute_duplicate_stats(tweets_df).collect
            )
            <= 3 * n_rows
        )
