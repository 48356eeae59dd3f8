"""Tests for dataset preparation, annotation and export, and for versioned classifier training."""

from datetime import timedelta

import pytest

from feedloom.jobs.ai_classifier import load_or_train_ai_classifier, build_weak_labels
from feedloom.jobs.annotation import LabelledTable
from feedloom.jobs.datasets import export_annotated, prepare_datasets
from feedloom.operators.dedup import get_distinct_texts
from feedloom.operators.splits import with_fixed_split
from feedloom.sources.tweets import flatten_tweets
from feedloom.storage.folders import stage
from feedloom.storage.workspace import MissingTableError, OutputExistsError
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from feedloom.streaming.scoring import AI_TABLE, score_ai_tweets
from tests.helpers import (
    EDITS_SCHEMA,
    NOON,
    assert_rows,
    collect_by_key,
    evaluate_column_function,
    delete_last_commit,
    create_df,
    measure_records_read,
    term_lists,
    create_text_df,
    tweet,
)


@pytest.fixture
def keywords(spark):
    return term_lists(spark, ai=["ai"], lookalike=["machine"])


def test_missing_version_raises(spark, workspace, keywords):
    with pytest.raises(MissingTableError):
        prepare_datasets(workspace, keywords, 0)
    with pytest.raises(MissingTableError):
        export_annotated(workspace, create_df(spark, EDITS_SCHEMA, []), 0)


def test_replacing_outputs_requires_overwrite(spark, workspace, keywords):
    edits_df = create_df(
        spark, EDITS_SCHEMA, [(row_id, row_id, "ABSTAIN", NOON) for row_id in range(20)]
    )
    workspace.save_table(
        create_text_df(spark, ["lonely", " lonely", None]), "raw_tweet_dataset_4"
    )
    assert_rows(
        prepare_datasets(workspace, keywords, 4).select("row_id", "split"),
        [(0, "train")],
    )
    export_annotated(workspace, edits_df, 4)
    with pytest.raises(OutputExistsError):
        prepare_datasets(workspace, keywords, 4)
    with pytest.raises(OutputExistsError):
        export_annotated(workspace, edits_df, 4)

    workspace.save_table(
        create_text_df(spark, [f"ai {i}" for i in range(4)]),
        "raw_tweet_dataset_4",
        "replace",
    )
    prepare_datasets(workspace, keywords, 4, overwrite=True)
    text_ids = collect_by_key(
        workspace.table("deduplicated_raw_tweet_dataset_4"), "row_id", "text_id"
    )
    assert text_ids == {0: 1, 1: 2, 2: 3, 3: 4}
    exported = collect_by_key(
        export_annotated(workspace, edits_df, 4, overwrite=True), "split", "id", "label"
    )
    assert exported == {
        "test": (0, -1),
        "dev": (0, -1),
        "weak_train": (0, None),
        "train": (0, 1),
    }
    unannotated_df = spark.read.parquet(
        workspace.path("exports", "raw_tweet_dataset_4", "test")
    )
    assert_rows(unannotated_df.select("id", "label"), [(0, 1)])


def test_prepare_datasets_scans_deduplicated_tweets_three_times(
    spark, workspace, keywords, tmp_path
):
    n_rows = 100_000
    workspace.save_table(
        spark.range(n_rows).selectExpr("id AS row_id", "string(id) AS text"),
        "raw_tweet_dataset_0",
    )
    records_read = measure_records_read(
        spark, tmp_path / "log", lambda: prepare_datasets(workspace, keywords, 0)
    )
    # Allow three more scans: reading the raw table and writing the split tables and export directories.
    assert records_read < 6.5 * n_rows


def test_export_scans_edits_once(spark, workspace, keywords, tmp_path):
    workspace.save_table(create_text_df(spark, "abcdefgh"), "raw_tweet_dataset_0")
    prepare_datasets(workspace, keywords, 0)
    edits_df = stage(
        create_df(
            spark,
            EDITS_SCHEMA,
            [(row_id, row_id, "AI", NOON) for row_id in range(1_000)],
        )
    )
    assert (
        measure_records_read(
            spark, tmp_path / "log", lambda: export_annotated(workspace, edits_df, 0)
        )
        < 1_100
    )


def test_splits_and_edits_handle_null_and_duplicate_rows(spark, workspace, keywords):
    rows = [
        *[(row_id, f"ai {row_id}") for row_id in range(20)] * 2,
        (None, "ai none"),
        (3, "ai again"),
        (30, None),
        (31, " "),
    ]
    tweets_df = create_df(spark, "row_id bigint, text string", rows)
    workspace.save_table(tweets_df, "raw_tweet_dataset_0")
    prepare_datasets(workspace, keywords, 0)
    edits = [
        *[(row_id, row_id, "ABSTAIN", NOON) for row_id in range(10)] * 2,
        (10, None, "OTHER", NOON),
        (11, 11, None, None),
    ]
    exported = collect_by_key(
        export_annotated(workspace, create_df(spark, EDITS_SCHEMA, edits), 0),
        "text",
        "split",
        "id",
        "label",
    )
    split_rows = with_fixed_split(get_distinct_texts(tweets_df), "row_id").collect()
    assert len(exported) == len(split_rows) == 23
    for row_id, text, split in split_rows:
        rule_label = int(text != "")
        expected_label = {"weak_train": None, "train": rule_label}.get(
            split, -1 if row_id in range(10) else rule_label
        )
        assert exported[text][::2] == (split, expected_label)
    split_sizes = {"test": 5, "dev": 5, "weak_train": 5, "train": 8}
    assert {row[:2] for row in exported.values()} == {
        (split, n) for split in split_sizes for n in range(split_sizes[split])
    }


@pytest.mark.parametrize("values", [[], [None]])
def test_version_without_texts_produces_empty_exports(
    spark, workspace, keywords, values
):
    workspace.save_table(create_text_df(spark, values), "raw_tweet_dataset_0")
    assert_rows(prepare_datasets(workspace, keywords, 0), [])
    assert_rows(export_annotated(workspace, create_df(spark, EDITS_SCHEMA, []), 0), [])


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, workspace):
    labelled_df = create_df(spark, "row_id bigint, label int", [(1, 0), (2, 0), (3, 1)])
    initial_edits = [(1, 1, "AI", NOON), (2, 99, "AI", NOON)]
    late_edits = [
        (3, 1, "ABSTAIN", NOON - timedelta(days=1)),
        (4, 2, "OTHER", NOON),
        (5, 3, "UNSURE", NOON),
    ]
    LabelledTable(workspace).create(labelled_df)
    for batch in (initial_edits, late_edits, late_edits):
        LabelledTable(workspace).merge(create_df(spark, EDITS_SCHEMA, batch))
    assert_rows(
        LabelledTable(workspace).read(), [(1, 1, True), (2, 0, True), (3, 1, False)]
    )
    with pytest.raises(OutputExistsError):
        LabelledTable(workspace).create(labelled_df)


def test_weak_labels_exclude_duplicates_of_held_out_texts(spark, keywords):
    tweets_df = create_text_df(
        spark, ["ai news", " ai news", "machine shop", "ai test\n", "ai test", None]
    )
    training_df = build_weak_labels(
        tweets_df, keywords, held_out=create_text_df(spark, [" ai test", None])
    )
    assert_rows(training_df, [("ai news", 1), ("machine shop", 0)])


def test_saved_model_is_reused_and_streaming_scores_match_batch(
    spark, inbox, workspace
):
    training_df = create_df(
        spark, "text string, label int", [("neural net", 1), ("fishing net", 0)] * 5
    )
    load_or_train_ai_classifier(workspace, 2, lambda: training_df)
    model = load_or_train_ai_classifier(
        workspace, 2, lambda: pytest.fail("a stored version was trained again")
    )
    texts = ["neural", "fishing"]
    for text in texts:
        inbox.send(tweet("1", text))
        scored_df = score_ai_tweets(
            flatten_tweets(inbox.stream()), workspace, 2, AVAILABLE_NOW_TRIGGER
        )
        delete_last_commit(workspace.checkpoint(AI_TABLE))
    expected = dict(
        zip(texts, evaluate_column_function(spark, model.probability, texts))
    )
    assert collect_by_key(scored_df, "text", "ai_prob") == pytest.approx(expected)
    assert expected["neural"] > 0.5 > expected["fishing"]
