"""Tests for top-N ranking, consecutive row numbering and pagination."""

import pytest

from feedloom.operators.listings import LAST_PAGE, dashboard_page, tagger_pages
from feedloom.operators.ranking import KeyOrder, most_frequent
from tests.helpers import (
    assert_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
    create_text_df,
)

KEYS = sorted(
    [-(2**63), *[number**3 for number in range(-60, 61)], *range(2**63 - 9, 2**63)]
)


@pytest.fixture
def keyed(spark):
    return create_df(
        spark,
        "key bigint, parity string",
        [(key, str(key % 2)) for key in reversed(KEYS)],
    )


def test_most_frequent_breaks_ties_by_ascending_value(spark):
    df = create_text_df(spark, [None, None, None, "z", "z", "b", "a", "B"])
    assert_rows(most_frequent(df, ["text"], 3), [(1, "z", 2), (2, "B", 1), (3, "a", 1)])


def test_row_numbering_is_consecutive_and_avoids_single_partition(keyed):
    numbered_df = KeyOrder(keyed, "key").numbered("position")
    assert collect_by_key(numbered_df, "position", "key") == dict(
        enumerate(KEYS, start=1)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_row_numbering_restarts_per_group(keyed):
    numbered_df = KeyOrder(keyed, "key", within="parity").numbered(
        "own", overall="overall"
    )
    group_positions = {
        key: sum(other <= key and other % 2 == key % 2 for other in KEYS)
        for key in KEYS
    }
    assert collect_by_key(numbered_df, "key", "own", "overall") == {
        key: (group_positions[key], KEYS.index(key) + 1) for key in KEYS
    }


def test_pagination_returns_each_row_once(keyed):
    order = KeyOrder(keyed, "key")
    pages = [
        sorted(collect_by_key(order.page(page_number, "position"), "key", "position"))
        for page_number in range(1, 5)
    ]
    assert pages == [KEYS[:50], KEYS[50:100], KEYS[100:], []]
    assert order.last_page() == 3
    assert sorted(collect_by_key(order.first(70), "key", "parity")) == KEYS[:70]


def test_empty_table_has_no_pages(keyed):
    order = KeyOrder(keyed.limit(0), "key")
    assert (
        order.total,
        order.numbered("position").count(),
        order.page(1, "position").count(),
    ) == (0, 0, 0)


def test_dashboard_lists_scores_above_threshold_as_ai(spark):
    rows = [(row_id, 0.9 if row_id % 2 else 0.5, None) for row_id in range(104)]
    page_df = dashboard_page(
        create_df(spark, "row_id bigint, ai_prob double, text string", rows),
        "row_id",
        page=2,
    )
    expected_all = [
        ("all", row_id + 1, row_id, score, None, 104)
        for row_id, score, _ in rows[50:100]
    ]
    assert_rows(
        page_df,
        [*expected_all, ("ai", 51, 101, 0.9, None, 52), ("ai", 52, 103, 0.9, None, 52)],
    )


def test_last_page_is_returned_once_when_also_requested_by_number(spark):
    labelled_df = create_df(
        spark,
        "row_id bigint, text string, label int",
        [(30, "c", -1), (10, "a", 1), (20, None, 0)],
    )
    expected = [
        (1, 1, 10, "a", "AI", 3),
        (2, 1, 20, None, "OTHER", 3),
        (3, 1, 30, "c", "ABSTAIN", 3),
    ]
    assert_rows(tagger_pages(labelled_df, [1, 3, LAST_PAGE]), expected)
