"""Tests for plans that randomly sample or split rows.

The random row assignment is unspecified; everything else is checked exactly.
"""

from collections import Counter

import pytest

from feedloom.plans import datasets, labels, sql
from tests.helpers import collect_by_key, query


@pytest.fixture(scope="module")
def distinct(data_dir):
    """Map the row ID of each text's first occurrence to its stripped text and keyword label."""
    labelled_sql = f"SELECT row_id, text, {sql.matches_list('text', 'ai')}::INT FROM ({datasets.DEDUPLICATED_TWEETS_SQL})"
    return {
        row_id: (text, label) for row_id, text, label in query(data_dir, labelled_sql)
    }


@pytest.fixture(scope="module")
def split_sizes(distinct):
    quarter = len(distinct) // 4
    sizes = {
        "test": min(1_000, quarter),
        "dev": min(500, quarter),
        "weak_train": min(10_000, quarter),
    }
    return sizes | {"train": len(distinct) - sum(sizes.values())}


def numbers(split_sizes, start):
    return Counter(
        (split, start + offset)
        for split, size in split_sizes.items()
        for offset in range(size)
    )


def test_fixed_size_split(spark, data_dir, distinct, split_sizes):
    splits = collect_by_key(
        datasets.fixed_size_split(spark, data_dir), "row_id", "split"
    )
    assert splits.keys() == distinct.keys() and Counter(splits.values()) == split_sizes


def test_ratio_split(spark, data_dir):
    splits = collect_by_key(datasets.ratio_split(spark, data_dir), "line_id", "split")
    assert [(len(splits),)] == query(data_dir, "SELECT count(*) FROM sentiment_lines")
    ratios = {
        name: count / len(splits) for name, count in Counter(splits.values()).items()
    }
    assert ratios == pytest.approx(
        {"train": 0.8, "validation": 0.1, "test": 0.1}, abs=0.03
    )


def test_sample(spark, data_dir):
    tweets = set(query(data_dir, "SELECT row_id, id_str, text FROM tweets"))
    sampled_rows = list(map(tuple, datasets.tweet_sample(spark, data_dir).collect()))
    assert (
        len(tweets.intersection(sampled_rows))
        == len(sampled_rows)
        == pytest.approx(len(tweets) / 10, rel=0.15)
    )


def test_prepared_datasets(spark, data_dir, distinct, split_sizes):
    rows = datasets.dataset_prepare(spark, data_dir).collect()
    assert Counter((row.split, row.text_id) for row in rows) == numbers(
        split_sizes, start=1
    )
    assert {row.row_id: row.text for row in rows} == {
        row_id: text for row_id, (text, _) in distinct.items()
    }
    assert {(row.slabel, row.label) for row in rows if row.split == "weak_train"} == {
        (None, None)
    }
    labelled_rows = [row for row in rows if row.split != "weak_train"]
    assert all(
        row.slabel <= row.label == distinct[row.row_id][1] for row in labelled_rows
    )
    assert (
        sum(row.slabel for row in labelled_rows)
        > sum(row.label for row in labelled_rows) / 2
    )


def test_export_applies_corrections_only_to_test_and_dev_splits(
    spark, data_dir, distinct, split_sizes
):
    corrected_labels = dict(
        query(
            data_dir,
            f"SELECT row_id, label FROM ({datasets.CORRECTED_LABELS_SQL}) WHERE edited",
        )
    )
    rows = datasets.annotated_dataset_export(spark, data_dir).collect()
    assert Counter((row.split, row.id) for row in rows) == numbers(split_sizes, start=0)
    for row in rows:
        text, label = distinct[row.row_id]
        expected = {"weak_train": None, "train": label}.get(
            row.split, corrected_labels.get(row.row_id, label)
        )
        assert (row.text, row.label) == (text, expected)


def test_label_model_assigns_same_probability_to_identical_votes(spark, data_dir):
    probabilities = collect_by_key(
        labels.label_model_fit(spark, data_dir), "row_id", "prob_ai"
    )
    pairs = {
        (tuple(votes), probabilities[row_id])
        for row_id, *votes in query(data_dir, labels.VOTES_SQL)
    }
    prob_by_votes = dict(pairs)
    abstentions = (-1,) * 6
    assert len(prob_by_votes) == len(pairs)
    assert (
        prob_by_votes[1, -1, *abstentions]
        > prob_by_votes[-1, -1, *abstentions]
        == 0.5
        > prob_by_votes[-1, 0, *abstentions]
    )
