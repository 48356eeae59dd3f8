"""Tests for sampling and dataset splits."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from feedloom.operators.splits import (
    draw,
    stage_split_candidates,
    sample,
    compute_split_boundaries,
    with_fixed_split,
    with_ratio_split,
)
from tests.helpers import assert_rows, collect_by_key


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [
        (50_000, {"test": 1_000, "dev": 500, "weak_train": 10_000, "train": 38_500}),
        (3_003, {"test": 750, "dev": 500, "weak_train": 750, "train": 1_003}),
        (3, {"train": 3}),
        (0, {}),
    ],
)
def test_fixed_splits_have_exact_sizes_and_no_bias(spark, n_rows, sizes):
    splits = collect_by_key(with_fixed_split(spark.range(n_rows), "id"), "id", "split")
    assert Counter(splits.values()) == sizes
    lower_half_counts = Counter(splits[key] for key in range(n_rows // 2))
    assert all(
        abs(lower_half_counts[name] - size / 2) <= 3 * size**0.5
        for name, size in sizes.items()
    )


@pytest.mark.parametrize("least_lot", [0, 0.3], ids=["even", "no low draws"])
def test_split_boundaries_from_candidates_match_full_dataset(spark, least_lot):
    df = spark.range(2_000).where(draw("id", "fixed split", 42) >= least_lot)
    sizes = {"test": 30, "dev": 70}
    candidates_df, n_candidates = stage_split_candidates(df, "id", df.count(), 100)
    assert 100 <= n_candidates == candidates_df.count() < 1_000
    assert compute_split_boundaries(
        candidates_df, "id", df.count(), sizes
    ) == compute_split_boundaries(df, "id", df.count(), sizes)


def test_ratio_split_is_independent_of_sampling(spark):
    splits = collect_by_key(
        with_ratio_split(sample(spark.range(100_000), "id", 0.1), "id"), "id", "split"
    )
    assert Counter(splits.values()) == pytest.approx(
        {"train": 8_000, "validation": 1_000, "test": 1_000}, abs=250
    )


@pytest.mark.parametrize(
    "deal", [with_fixed_split, with_ratio_split, lambda df, key: sample(df, key, 0.1)]
)
def test_result_is_independent_of_partitioning_and_row_order(spark, deal):
    df = spark.range(2_000)
    assert_rows(
        deal(df.repartition(5).sortWithinPartitions(desc("id")), "id"),
        deal(df, "id").collect(),
    )
