"""Test the corpus pipeline stages in sequence. Injected texts and addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm.__main__ import main
from feedloom.llm.identifiers import IdentifierScanner
from feedloom.sources.files import read_table
from feedloom.storage.folders import stage
from feedloom.storage.workspace import OutputExistsError
from tests.helpers import create_df, query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run each stage with extra columns it must ignore and return the output rows by stage name."""
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, with_conflicting_columns(docs_df), data_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


@pytest.fixture(scope="module")
def after(spark, data_dir):
    return run_pipeline_stages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def test_drops_toxic_documents_and_retains_clean_ones(after, data_dir):
    retained_ids = {row.doc_id for row in after["toxicity"]}
    outcomes = Counter(
        (toxic, doc_id in retained_ids)
        for doc_id, toxic in query(data_dir, "SELECT doc_id, toxic FROM labels")
    )
    assert (
        outcomes[1, False] > 3 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )


def test_removes_duplicates(after):
    deduped_rows = after["near_duplicates"]
    assert set(deduped_rows) < set(after["toxicity"]) and len(
        {row.text for row in deduped_rows}
    ) == len(deduped_rows)
    assert len(deduped_rows) > 0.8 * len(after["toxicity"])


def test_redacts_pii_and_leaves_other_texts_unchanged(after):
    scanner = IdentifierScanner()
    input_by_id = {row.doc_id: row for row in after["near_duplicates"]}
    changed_rows = [
        row for row in after["personal_data"] if row != input_by_id[row.doc_id]
    ]
    assert len(after["personal_data"]) == len(input_by_id) and changed_rows
    assert all(
        scanner.mentions(input_by_id[row.doc_id].text) and row.n_chars == len(row.text)
        for row in changed_rows
    )
    assert not any(scanner.checked_spans(row.text) for row in after["personal_data"])


def test_mixing_upsamples_redacted_documents_to_target_word_count(after):
    sample_counts = Counter(after["mixing"])
    assert (
        sample_counts.keys() <= set(after["personal_data"])
        and max(sample_counts.values()) == 2
    )
    n_output_words, n_input_words = (
        sum(len(split_words(row.text)) for row in after[name])
        for name in ("mixing", "personal_data")
    )
    assert n_output_words == pytest.approx(1.5 * n_input_words, rel=0.02)


def test_pipeline_packs_all_tokens_from_mixing_stage(spark, after, data_dir, tokenizer):
    encode = tokenizer.encoder()
    n_tokens = sum(len(encode(row.text)) for row in after["mixing"])
    assert (
        corpus_pipeline.run(spark, data_dir).agg(F.sum("n_tokens")).first()[0]
        == n_tokens
    )


def test_all_stages_handle_edge_case_rows(spark, tiny_data_dir):
    texts = [*EDGE_CASE_TEXTS, "write to me@example.org", generate_prose(1, 100_000)]
    rows_by_stage = run_pipeline_stages(
        spark,
        create_df(
            spark, DOCUMENTS_SCHEMA, [(None, text, None, None, None) for text in texts]
        ),
        tiny_data_dir,
    )
    assert [
        len(rows_by_stage[name])
        for name in ("toxicity", "near_duplicates", "personal_data")
    ] == [10, 7, 7]
    assert (None, "write to [EMAIL]", None, None, 16) in rows_by_stage["personal_data"]
    assert (
        sum(row.part == 0 for row in rows_by_stage["packing"])
        == len(rows_by_stage["mixing"])
        >= 6
    )


def test_all_stages_handle_empty_input(spark, tiny_data_dir):
    assert not any(
        run_pipeline_stages(
            spark, create_df(spark, DOCUMENTS_SCHEMA, []), tiny_data_dir
        ).values()
    )


def test_cli_writes_report_and_refuses_to_overwrite(spark, tiny_data_dir, tmp_path):
    arguments = ["repetition_report", tiny_data_dir, str(tmp_path / "report")]
    main(arguments)
    assert (
        spark.read.parquet(arguments[-1]).count()
        == read_table(spark, tiny_data_dir, "documents").count()
    )
    with pytest.raises(OutputExistsError):
        main(arguments)
