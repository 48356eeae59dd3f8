"""Test learning sentence-level toxicity scores from document labels. The insults are synthetic."""

import math

import pytest

from feedloom.llm import queries
from feedloom.llm.toxicity import ToxicityModel
from feedloom.sources.files import read_table
from tests.helpers import collect_by_key, create_df, query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    with_conflicting_columns,
    create_documents_df,
)

INSULTS = ["You grobnik", "Such a zorfling", "What zorfery", "All zorfed"]
NON_TOXIC_TEXT = "You what, such a all"
TEXTS = [
    f"{generate_prose(n, 30)}. {NON_TOXIC_TEXT if n % 5 else INSULTS[n // 5 % 4]}. {generate_prose(n + 300, 30)}"
    for n in range(300)
]


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def true_labels(spark):
    return labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(TEXTS))]
    )


@pytest.fixture(scope="module")
def model(spark, true_labels):
    return ToxicityModel.fit(corpus(spark, TEXTS), true_labels)


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Schön 😀 here. He is a GROBNIK, truly! Fine v1.2 again\n«Zorfish» work"
    row = model.score(corpus(spark, ["ü", text]).coalesce(1)).collect()[1]
    toxic_sentences = [text[span.start : span.end] for span in row.toxic_sentences]
    assert toxic_sentences == ["He is a GROBNIK, truly", "«Zorfish» work"]
    non_toxic_probability = math.exp(-model.leak) * math.prod(
        1 - span.score for span in row.toxic_sentences
    )
    assert row.predicted == 1 and row.score == pytest.approx(1 - non_toxic_probability)


def test_long_text_is_flagged_only_when_toxic_sentence_is_appended(spark, model):
    long_text = generate_prose(7, 5000) * 120
    assert collect_by_key(
        model.score(corpus(spark, [long_text, f"{long_text}. Grobnik"])),
        "doc_id",
        "predicted",
    ) == {0: 0, 1: 1}


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score < 0.2 and row.toxic_sentences == [] and row.row == "row"
        for row in scored_rows
    )
    assert model.score(corpus(spark, [None])).first().predicted == 0
    assert model.score(docs_df.limit(0)).collect() == []


def test_fit_ignores_partitioning_duplicates_and_null_labels(spark, model, true_labels):
    docs_df = with_conflicting_columns(corpus(spark, [*TEXTS, None]))
    dirty_labels_df = true_labels.union(
        labels(spark, [(None, 1), (300, None), (0, 0), (999, 1)])
    )
    refitted_model = ToxicityModel.fit(
        docs_df.union(docs_df).repartition(3), dirty_labels_df
    )
    assert refitted_model.cues == pytest.approx(
        model.cues
    ) and refitted_model.leak == pytest.approx(model.leak)


def test_fit_learns_from_capped_training_sample(spark, true_labels):
    sampled_model = ToxicityModel.fit(
        corpus(spark, TEXTS), true_labels, max_examples=200, max_cue_mentions=250
    )
    assert collect_by_key(
        sampled_model.score(corpus(spark, ["zorfling", generate_prose(999, 30)])),
        "doc_id",
        "predicted",
    ) == {0: 1, 1: 0}


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(1, 0)], [(0, 1), (1, 0)]])
def test_model_with_too_few_labels_flags_no_documents(spark, rows):
    docs_df = corpus(spark, TEXTS[:2])
    assert (
        ToxicityModel.fit(docs_df, labels(spark, rows))
        .score(docs_df)
        .where("predicted = 1")
        .collect()
        == []
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model


def test_held_out_precision_and_recall_meet_thresholds(spark, large_data_dir):
    labels_by_id = dict(query(large_data_dir, "SELECT doc_id, toxic FROM labels"))
    predictions = collect_by_key(
        queries.toxicity_scores(spark, large_data_dir).where("held_out"),
        "doc_id",
        "predicted",
    )
    flagged_ids = {doc_id for doc_id in labels_by_id if predictions.get(doc_id)}
    toxic_ids = {doc_id for doc_id in predictions if labels_by_id.get(doc_id)}
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(flagged_ids) and len(
        flagged_ids & toxic_ids
    ) >= 0.8 * len(toxic_ids)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    read_table(spark, data_dir, "labels").selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.fit_toxicity(spark, str(tmp_path)).cues == pytest.approx(
        queries.fit_toxicity(spark, data_dir).cues
    )
