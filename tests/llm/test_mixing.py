"""Tests for curriculum mixing: per-source targets, sampling and training order."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import queries
from feedloom.llm.mixing import (
    Schedule,
    assign_schedules_round_robin,
    plan_mix,
    allocate_by_weight,
    build_training_order,
)
from tests.helpers import assert_rows, create_df, get_physical_plan
from tests.llm.corpora import with_conflicting_columns, split_words

CONSTANT_SCHEDULE = Schedule.ramp(1, 1)


def create_source_documents_df(spark, rows):
    return create_df(spark, "doc_id bigint, text string, source string", rows)


def reference_capped_allocation(total, weights, limits):
    """Allocate ``total`` by weight, capping sources and redistributing the excess until none exceeds its limit."""
    capped = {}
    while uncapped := [source for source in weights if source not in capped]:
        rate = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = {
            source: limits[source]
            for source in uncapped
            if rate * weights[source] > limits[source]
        }
        if not over_limit:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= over_limit
    return capped


@settings(database=None, deadline=None)
@given(
    st.integers(0, 900),
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 200)), min_size=1, max_size=8),
)
def test_allocation_matches_iterative_redistribution(total, sources):
    weights, limits = (dict(enumerate(column)) for column in zip(*sources))
    assert allocate_by_weight(total, weights, limits) == pytest.approx(
        reference_capped_allocation(total, weights, limits), abs=1e-9
    )


def test_cumulative_sampled_words_match_schedule_integral(spark):
    schedules = {
        "fading": Schedule.ramp(4, 0),
        "late": Schedule(((0, 0), (0.6, 0), (0.6, 2), (1, 3))),
        "pausing": Schedule(((0, 0), (0.2, 5), (0.4, 0), (0.7, 0), (1, 2))),
        "unused": Schedule.ramp(0, 0),
    }
    docs_df = create_source_documents_df(
        spark,
        [(doc_id, "w " * 10, list(schedules)[doc_id % 4]) for doc_id in range(1200)],
    )
    samples = build_training_order(plan_mix(docs_df, schedules, volume=1.0)).collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    time_grid = np.linspace(0, 1, 100_001)
    for source, schedule in schedules.items():
        sampling_rates = (
            np.interp(time_grid, *zip(*schedule.points))
            * 12_000
            / sum(s.weight for s in schedules.values())
        )
        for cutoff in (0.1, 0.3, 0.55, 0.8, 1.0):
            n_sampled_words = sum(
                row.size
                for row in samples
                if row.source == source and row.position <= cutoff
            )
            assert n_sampled_words == pytest.approx(
                sampling_rates[time_grid <= cutoff].sum() / 100_000, abs=5.5
            )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_source_documents_df(
        spark,
        [(doc_id, "w " * (doc_id % 9), "ab"[doc_id % 3 > 0]) for doc_id in range(300)],
    )
    baseline_rows = plan_mix(docs_df, assign_schedules_round_robin(docs_df)).collect()
    assert_rows(
        plan_mix(docs_df.repartition(5), assign_schedules_round_robin(docs_df)),
        baseline_rows,
    )
    assert sorted(
        plan_mix(docs_df, assign_schedules_round_robin(docs_df), seed=1).collect()
    ) != sorted(baseline_rows)


def test_round_robin_orders_sources_by_code_point_with_nulls_last(spark):
    docs_df = create_source_documents_df(
        spark, [(1, "", source) for source in (None, "a", "😀", "B", "￮")]
    )
    weights = [
        (source, schedule.weight)
        for source, schedule in assign_schedules_round_robin(docs_df).items()
    ]
    assert weights == [("B", 5), ("a", 2), ("￮", 1), ("😀", 5), (None, 2)]


def test_handles_nulls_duplicates_long_documents_and_empty_input(spark):
    rows = [
        (None, "a b", None),
        (1, "a b", None),
        (1, "a b", None),
        (2, None, "blank"),
        (3, "w " * 500_000, "long"),
    ]
    docs_df = with_conflicting_columns(create_source_documents_df(spark, rows))
    plan_df = plan_mix(docs_df, assign_schedules_round_robin(docs_df), volume=2.0)
    expected = [(None, 2, 4), (1, 2, 4), (1, 2, 4), (2, 0, 0), (3, 500_000, 1_000_000)]
    assert_rows(
        plan_df.select("doc_id", "size", "taken", "before"),
        [(*row, "before") for row in expected],
    )
    assert build_training_order(plan_mix(docs_df.limit(0), {})).collect() == []


def test_invalid_or_missing_schedule_raises(spark):
    with pytest.raises(ValueError, match="rise from 0 to 1"):
        Schedule(((0, 1), (0.5, 1)))
    with pytest.raises(ValueError, match="'b'"):
        plan_mix(
            create_source_documents_df(spark, [(1, "w", "a"), (2, "w", "b")]),
            {"a": CONSTANT_SCHEDULE},
        )


def test_sample_corpus_mix_is_within_half_a_document_of_each_target(
    spark, data_dir, sample_texts
):
    report_df = queries.curriculum_mix(spark, data_dir)
    assert (
        "text#"
        not in get_physical_plan(report_df)
        .partition("Window")[2]
        .partition("regexp_extract_all")[0]
    )
    rows = report_df.collect()
    source_sizes = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    for row in rows:
        source_sizes[row.source] += row.size
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    for source, target in reference_capped_allocation(
        1.5 * source_sizes.total(), weights, source_sizes + source_sizes
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == source_sizes[source]
            for row in source_rows
        )
        assert all(
            row.taken == len(row.positions) * row.size <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
