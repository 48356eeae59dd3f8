"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from feedloom.operators.entities import Gazetteer
from feedloom.operators.labelling import with_votes
from feedloom.operators.lexicon import Lexicon
from feedloom.operators.ranking import KeyOrder
from feedloom.operators.word_vectors import WordVectors
from feedloom.plans import datasets, skew
from feedloom.sources.files import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def tweets(spark, data_dir):
    return read_table(spark, data_dir, "tweets")


def test_small_term_list_lookups_avoid_shuffle(spark, data_dir, tweets):
    terms_df = read_table(spark, data_dir, "term_lists")
    lexicon_df = read_table(spark, data_dir, "lexicon")
    for result_df in (
        with_votes(tweets, terms_df),
        Gazetteer(terms_df).tag(tweets),
        Lexicon(lexicon_df).content_words(tweets),
    ):
        assert not re.findall("Exchange |EvalPython", get_physical_plan(result_df))
    similarity_plan = get_physical_plan(
        WordVectors(lexicon_df, 32).text_similarity(tweets, "row_id", "cats").dropna()
    )
    assert re.findall("Exchange |ArrowEvalPython", similarity_plan) == [
        "ArrowEvalPython"
    ]


def test_pagination_pushes_down_key_range_filter(tweets):
    page_df = KeyOrder(tweets, "row_id").page(60, "position")
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(row_id", get_physical_plan(page_df)
    )


def test_top_n_prunes_columns_and_avoids_global_sort(spark, data_dir):
    plan = get_physical_plan(skew.source_value_counts(spark, data_dir))
    assert (
        "ReadSchema: struct<source:string>" in plan and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize(
    "plan", [datasets.dedup_texts, skew.text_spread_stats, skew.owner_score_stats]
)
def test_skewed_keys_are_partially_aggregated_before_first_shuffle(
    spark, data_dir, plan
):
    assert (
        "partial_"
        in get_physical_plan(plan(spark, data_dir)).rpartition("Exchange ")[2]
    )
