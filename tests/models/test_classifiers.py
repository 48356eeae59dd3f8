"""Test the label model, text classifiers and name tagger on data with known ground truth."""

import numpy as np
import pytest

from feedloom.models.label_model import LabelModel
from feedloom.models.name_tagger import NameTagger, fit_weights
from feedloom.models.text_classifier import AI_TWEETS, SENTIMENT_NGRAMS, TextClassifier
from feedloom.storage.workspace import OutputExistsError
from tests.helpers import (
    assert_rows,
    collect_by_key,
    evaluate_column_function,
    create_df,
    create_text_df,
)


def create_labeled_df(spark, rows):
    return create_df(spark, "text string, label int", rows)


def test_label_model_learns_rule_accuracies(spark):
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.8, 0.6, 0.55, 0.55])
    true_labels = rng.integers(2, size=(6_000, 1))
    votes = np.where(rng.random((6_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = -1
    votes_df = create_df(
        spark,
        "a int, b int, c int, d int, e int, truth int",
        np.hstack([votes, true_labels]).tolist(),
    )
    model = LabelModel.fit(votes_df, list("abcde"))
    assert [
        positive_weight for _, positive_weight in model.weights.values()
    ] == pytest.approx(np.log(accuracies / (1 - accuracies)), abs=0.6)
    majority_vote = (votes == 1).sum(axis=1) > (votes == 0).sum(axis=1)
    assert (
        model.transform(votes_df).where("slabel = truth").count()
        > (majority_vote == true_labels[:, 0]).sum() + 200
    )


def test_splitting_rule_into_primary_and_fallback_preserves_weights(spark):
    rng = np.random.default_rng(6)
    true_labels = rng.integers(2, size=(6_000, 1))
    votes = np.where(
        rng.random((6_000, 4)) < [0.7, 0.85, 0.85, 0.85], true_labels, 1 - true_labels
    )
    votes_df = create_df(spark, "a int, b int, c int, d int", votes.tolist())
    split_df = votes_df.selectExpr(
        "if(a = 1, 1, -1) AS yes", "if(a = 0, 0, -1) AS no", "b", "c", "d"
    )
    weights = LabelModel.fit(
        split_df, split_df.columns, fallbacks={"no": "yes"}
    ).weights
    assert (weights["no"][0], weights["yes"][1]) == pytest.approx(
        LabelModel.fit(votes_df, votes_df.columns).weights["a"]
    )
    assert weights["yes"][1] == pytest.approx(np.log(0.7 / 0.3), abs=0.15)


def test_label_model_follows_votes_without_training_data(spark):
    votes_df = create_df(spark, "a int, b int", [(1, -1), (-1, 0), (-1, -1)])
    labeled_df = LabelModel.fit(votes_df.limit(0), ["a", "b"]).transform(votes_df)
    assert_rows(
        labeled_df.selectExpr("a", "b", "sign(prob_ai - 0.5)"),
        [(1, -1, 1), (-1, 0, -1), (-1, -1, 0)],
    )


def test_reloaded_ngram_model_handles_negation(spark, workspace):
    rows = [("so good", 1), ("not good", 0), ("so bad", 0), ("not bad", 1)] * 10
    model_dir = workspace.path("model")
    TextClassifier.fit(create_labeled_df(spark, rows), SENTIMENT_NGRAMS).save(
        spark, model_dir
    )
    model = TextClassifier.load(spark, model_dir, SENTIMENT_NGRAMS)
    positive_prob, negative_prob, *neutral_probs = evaluate_column_function(
        spark, model.probability, ["really NOT BAD", "not good at all", "unseen", None]
    )
    assert positive_prob > 0.6 > 0.4 > negative_prob
    assert neutral_probs == pytest.approx([0.5, 0.5], abs=0.01)


def test_single_class_training_data_produces_constant_model(spark):
    model = TextClassifier.fit(
        create_labeled_df(spark, [("a", 0), (None, 0)] * 5), AI_TWEETS
    )
    assert evaluate_column_function(spark, model.probability, ["a", "b"]) == [0, 0]


def test_untrained_model_does_not_overwrite_saved_model(spark, workspace):
    model_dir = workspace.path("model")
    untrained_model = TextClassifier.fit(create_labeled_df(spark, []), AI_TWEETS)
    assert evaluate_column_function(spark, untrained_model.probability, ["a"]) == [0.5]
    with pytest.raises(FileNotFoundError):
        TextClassifier.load(spark, model_dir, AI_TWEETS)
    TextClassifier(AI_TWEETS, 0.0, {"a": 1.0}).save(spark, model_dir)
    with pytest.raises(OutputExistsError):
        untrained_model.save(spark, model_dir)


@pytest.mark.parametrize("inline_limit", [1_000, 0], ids=["inlined", "joined"])
def test_name_tagger_predicts_entity_types_for_unseen_names(spark, inline_limit):
    # These names are synthetic.
    entity_types = {
        "Tom Reed": "PERSON",
        "Ann Moor": "PERSON",
        "Acme Labs": "ORG",
        "Zeta Labs": "ORG",
    }
    invalid_entities = [(0, 99, "GPE"), (0, 5, None)]
    rows = [
        (f"Today, {name} won", [(7, 7 + len(name), ner), *invalid_entities])
        for name, ner in entity_types.items()
    ]
    schema = "text string, entities array<struct<start_char: int, end_char: int, ner: string>>"
    tagger = NameTagger(
        fit_weights(create_df(spark, schema, [*rows, *[("Orbit Labs", None)] * 9])),
        inline_limit,
    )
    names_by_id = collect_by_key(
        tagger.with_names(
            create_text_df(spark, ["Today, Tom Moor joined Orbit Labs", "", None])
        ),
        "row_id",
        "names",
    )
    assert names_by_id == {
        0: [("PERSON", "Tom Moor"), ("ORG", "Orbit Labs")],
        1: [],
        2: [],
    }
