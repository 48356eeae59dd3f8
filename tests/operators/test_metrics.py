"""Tests for manual annotations and classification metrics."""

from datetime import timedelta

import pytest

from feedloom.operators.annotations import get_gold_labels, with_corrections
from feedloom.operators.metrics import (
    accuracy_by_method,
    classification_report,
    confusion_matrix,
)
from tests.helpers import EDITS_SCHEMA, NOON, assert_rows, create_df


@pytest.fixture
def judged(spark):
    return create_df(spark, "gold int, label int", [(1, 1), (1, 1), (1, 1), (0, 1)])


def test_latest_edit_determines_label(spark):
    earlier = NOON - timedelta(hours=1)
    edit_rows = [
        (9, 1, "OTHER", earlier),
        (1, 1, "AI", NOON),
        (2, 2, "AI", NOON),
        (3, 2, "ABSTAIN", NOON),
    ]
    edits_df = create_df(
        spark,
        EDITS_SCHEMA,
        [
            *edit_rows,
            (4, 3, "AI", earlier),
            (5, 3, "UNSURE", NOON),
            (6, 99, "OTHER", NOON),
        ],
    )
    assert_rows(get_gold_labels(edits_df), [(1, 1), (99, 0)])
    labelled_df = create_df(
        spark, "row_id bigint, label int", [(row_id, 0) for row_id in (1, 2, 3, 4)]
    )
    assert_rows(
        with_corrections(labelled_df, edits_df), [(1, 1), (2, -1), (3, 1), (4, 0)]
    )


def test_confusion_matrix_includes_zero_counts(judged):
    assert_rows(
        confusion_matrix(judged, "gold", "label"),
        [(0, 0, 0), (0, 1, 1), (1, 0, 0), (1, 1, 3)],
    )


def test_class_without_predictions_scores_zero(judged):
    expected = [
        ("0", 0.0, 0.0, 0.0, 1),
        ("1", 75.0, 100.0, 600 / 7, 3),
        ("micro", 75.0, 75.0, 75.0, 4),
        ("macro", 37.5, 50.0, 300 / 7, 4),
        ("weighted", 56.25, 75.0, 450 / 7, 4),
    ]
    assert_rows(classification_report(judged, "gold", "label"), expected)


def test_reports_keep_all_rows_for_empty_input(judged):
    scopes = ("0", "1", "micro", "macro", "weighted")
    assert_rows(
        classification_report(judged.limit(0), "gold", "label"),
        [(scope, 0, 0, 0, 0) for scope in scopes],
    )
    assert_rows(
        accuracy_by_method(judged.limit(0), "gold", {"keyword": "label"}),
        [("keyword", 0, 0, None)],
    )
