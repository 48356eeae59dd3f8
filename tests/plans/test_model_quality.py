"""Quality tests for trained models on held-out rows and labels."""

from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from feedloom.plans import (
    classifier,
    datasets,
    features,
    ingest,
    labels,
    sentiment,
    topics,
)
from feedloom.plans.entities import model_entity_tagging, name_tagger_evaluate
from tests import brute_force
from tests.helpers import collect_by_key, query


@pytest.fixture(scope="module")
def tfidf(tiny_data_dir):
    """Return the row IDs, vocabulary and dense TF-IDF matrix of the deduplicated tweets."""
    row_ids = [
        row_id
        for (row_id,) in query(
            tiny_data_dir,
            f"SELECT row_id FROM ({datasets.DEDUPLICATED_TWEETS_SQL}) ORDER BY 1",
        )
    ]
    weights = query(tiny_data_dir, features.TFIDF_WEIGHTS_SQL)
    terms = sorted({term for _, term, _ in weights})
    matrix = np.zeros((len(row_ids), len(terms)))
    for row_id, term, weight in weights:
        matrix[row_ids.index(row_id), terms.index(term)] = weight
    return row_ids, terms, matrix


def test_label_model_accuracy_is_comparable_to_majority_vote(spark, data_dir):
    metrics = collect_by_key(
        labels.label_model_evaluate(spark, data_dir), "method", "n_gold", "n_correct"
    )
    for method, labels_sql in {
        "keyword": labels.KEYWORD_LABELS_SQL,
        "majority": labels.MAJORITY_LABELS_SQL,
    }.items():
        joined_sql = f"({labels.GOLD_LABELS_SQL}) JOIN ({labels_sql}) USING (row_id)"
        assert [metrics[method]] == query(
            data_dir, f"SELECT count(*), count_if(gold = label) FROM {joined_sql}"
        )
    n_gold, n_correct = metrics["label_model"]
    assert n_correct >= metrics["majority"][1] - 0.05 * n_gold


def test_ai_classifier_meets_accuracy_threshold_on_gold_labels(spark, data_dir):
    rows = classifier.ai_classifier_train(spark, data_dir).collect()
    gold_labels = query(
        data_dir, f"FROM ({labels.GOLD_LABELS_SQL}) SEMI JOIN tweets USING (row_id)"
    )
    assert sorted((row.row_id, row.gold) for row in rows) == sorted(gold_labels)
    assert mean(row.prediction == row.gold for row in rows) >= 0.72


def test_ai_topic_scores_higher_than_mixed_topic(spark, data_dir):
    scores = collect_by_key(
        classifier.ai_scoring_stream(spark, data_dir), "message_id", "ai_prob"
    )
    scores_by_topic = defaultdict(list)
    for message_id, topic in query(
        data_dir, f"SELECT message_id, topic FROM ({ingest.FLAT_MESSAGES_SQL})"
    ):
        scores_by_topic[topic].append(scores.pop(message_id))
    assert (
        not scores
        and mean(scores_by_topic["ai_tweets_topic"])
        - mean(scores_by_topic["mix_tweets_topic"])
        >= 0.25
    )


def test_full_model_cycle_scores_all_tweets_and_meets_accuracy_threshold(
    spark, data_dir
):
    metrics = collect_by_key(
        classifier.full_model_cycle(spark, data_dir), "measure", "value"
    )
    n_tweets = query(data_dir, f"SELECT count(*) FROM ({ingest.FLAT_MESSAGES_SQL})")
    assert [(metrics["ai rows"] + metrics["other rows"],)] == n_tweets
    assert metrics["test accuracy"] >= 0.72
    assert metrics["dashboard ai rows"] == metrics["tagger rows"] == 50


@pytest.mark.parametrize(
    "train", [sentiment.sentiment_ngram_train, sentiment.sentiment_unigram_train]
)
def test_sentiment_model_meets_accuracy_threshold_on_held_out_rows(
    spark, large_data_dir, train
):
    rows = train(spark, large_data_dir).collect()
    assert mean(row.split == "train" for row in rows) == pytest.approx(0.8, abs=0.02)
    assert (
        mean(row.prediction == row.target for row in rows if row.split != "train")
        >= 0.8
    )


def test_streamed_tweets_with_positive_words_are_predicted_positive_more_often(
    spark, large_data_dir
):
    rows = sentiment.sentiment_scoring_stream(spark, large_data_dir).collect()
    predictions = {(row.text, row.prediction) for row in rows}

    def positive_rate(*words):
        return mean(
            prediction == "4"
            for text, prediction in predictions
            if set(words) & set(text.lower().split())
        )

    assert len(dict(predictions)) == len(predictions)
    assert positive_rate("good", "great") - positive_rate("bad", "sad") >= 0.15


def test_ner_model_finds_gazetteer_names_unseen_in_training(spark, data_dir):
    names = [
        name
        for (name,) in query(
            data_dir, "SELECT term FROM term_lists WHERE list_name = 'PERSON'"
        )
    ]
    tweets = query(
        data_dir, f"SELECT message_id, text FROM ({ingest.FLAT_MESSAGES_SQL})"
    )
    expected = {
        (message_id, name)
        for message_id, text in tweets
        if (name := brute_force.find_last_mention(text, names))
    }
    predicted = set(
        model_entity_tagging(spark, data_dir)
        .where("ner = 'PERSON'")
        .select("message_id", "word")
        .collect()
    )
    assert len(predicted & expected) >= 0.7 * max(len(predicted), len(expected))


def test_ner_model_meets_precision_and_recall_thresholds_on_held_out_texts(
    spark, large_data_dir
):
    metrics = collect_by_key(
        name_tagger_evaluate(spark, large_data_dir), "ner", "precision", "recall"
    )
    assert metrics.keys() == {"PERSON", "ORG", "GPE", "DATE"}
    assert (
        min(min(metrics[entity_type]) for entity_type in ("PERSON", "ORG", "GPE"))
        >= 0.75
    )


def test_tweets_are_assigned_to_nearest_centroid(spark, tiny_data_dir, tfidf):
    row_ids, terms, matrix = tfidf
    actual_ids, clusters, distances, top_terms = zip(
        *sorted(features.tweet_clusters(spark, tiny_data_dir).collect())
    )
    centroids = [
        matrix[np.equal(clusters, cluster_id)].mean(axis=0) for cluster_id in (0, 1)
    ]
    expected_distances = np.column_stack(
        [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (
        list(actual_ids) == row_ids
        and np.mean(expected_distances.argmin(axis=1) == clusters) >= 0.99
    )
    assert distances == pytest.approx(expected_distances[range(len(row_ids)), clusters])
    expected_top_terms = [
        [term for _, term in sorted(zip(-centroid.round(12), terms))[:10]]
        for centroid in centroids
    ]
    assert list(top_terms) == [
        expected_top_terms[cluster_id] for cluster_id in clusters
    ]


def test_principal_components_capture_maximum_variance(spark, tiny_data_dir, tfidf):
    row_ids, _, matrix = tfidf
    components_by_id = collect_by_key(
        features.tweet_principal_components(spark, tiny_data_dir),
        "row_id",
        "pc1",
        "pc2",
    )
    projected = np.array([components_by_id[row_id] for row_id in row_ids])
    expected_variances = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False)[
        :2
    ] ** 2 / len(row_ids)
    assert projected.var(axis=0) == pytest.approx(expected_variances, rel=0.01)
    assert [*projected.mean(axis=0), np.corrcoef(projected.T)[0, 1]] == pytest.approx(
        [0, 0, 0], abs=1e-6
    )
