"""Test topic modeling, clustering and PCA on documents with known structure."""

import numpy as np
import pytest

from feedloom.models.clusters import cluster_documents
from feedloom.models.components import principal_components
from feedloom.models.topics import TopicModel
from feedloom.operators.terms import Vocabulary
from tests.helpers import assert_rows, collect_by_key, documents

SPORT = ["goal", "match", "team"]
MONEY = ["bank", "loan", "rate"]


def build_tfidf_vectors(spark, term_lists):
    docs_df = documents(spark, term_lists)
    vocabulary = Vocabulary(docs_df, 100)
    return vocabulary.tfidf_vectors(docs_df), vocabulary.terms


def test_reloaded_topic_model_separates_two_topics(spark, workspace):
    TopicModel.fit(
        documents(spark, [SPORT, MONEY, []] * 50), "row_id", n_topics=2
    ).save(workspace.path("topics"))
    model = TopicModel.load(workspace.path("topics"))
    assignments_df = model.assign(documents(spark, [SPORT[:2], MONEY[1:], ["unseen"]]))
    topics = collect_by_key(assignments_df, "row_id", "topic_predict")
    mixtures = collect_by_key(assignments_df, "row_id", "mixture")
    expected = dict.fromkeys(SPORT, topics[0]) | dict.fromkeys(MONEY, topics[1])
    assert collect_by_key(model.top_terms(3), "term", "topic") == expected
    assert [sum(mixtures[row_id]) for row_id in range(3)] == pytest.approx([1, 1, 0])


def test_topic_model_trains_on_all_documents_and_terms_of_large_corpus(spark):
    terms_expr = (
        "array('common', if(id % 100 = 0, concat('only in ', id), 'usual')) AS terms"
    )
    model = TopicModel.fit(
        spark.range(45_000).selectExpr("id", terms_expr),
        "id",
        n_topics=2,
        named_terms=100,
    )
    rare_terms_df = model.stages.transform(
        documents(spark, [[f"only in {doc_id}"] for doc_id in range(0, 45_000, 100)])
    )
    feature_indices = [row.features.indices[0] for row in rare_terms_df.collect()]
    term_weights = model.stages.stages[-1].topicsMatrix().toArray().sum(axis=1)
    assert term_weights[feature_indices].min() > np.median(term_weights) + 0.1
    assert {row.term for row in model.top_terms(1).collect()} <= {"common", "usual"}


def test_raises_if_not_converged_within_max_passes(spark):
    rng = np.random.default_rng(1)
    vectors_df, terms = build_tfidf_vectors(
        spark, rng.integers(200, size=(400, 6)).astype(str).tolist()
    )
    with pytest.raises(RuntimeError, match="1 passes"):
        principal_components(vectors_df, "row_id", len(terms), max_passes=1)
    with pytest.raises(RuntimeError, match="1 passes"):
        cluster_documents(vectors_df, "row_id", terms, max_passes=1)


def test_clusters_are_labeled_with_their_top_terms(spark):
    vectors_df, terms = build_tfidf_vectors(spark, [SPORT] * 30 + [MONEY])
    clusters_df = cluster_documents(vectors_df, "row_id", terms)
    assert_rows(
        clusters_df.select("distance", "top_terms"),
        [(0.0, SPORT)] * 30 + [(0.0, MONEY)],
    )


@pytest.mark.parametrize(
    "term_lists",
    [[], [[], []], [SPORT, SPORT]],
    ids=["no rows", "no terms", "all equal"],
)
def test_zero_variance_documents_share_one_cluster_and_project_to_origin(
    spark, term_lists
):
    vectors_df, terms = build_tfidf_vectors(spark, term_lists)
    zeros = [(0, 0.0)] * len(term_lists)
    assert_rows(
        cluster_documents(vectors_df, "row_id", terms).select("cluster", "distance"),
        zeros,
    )
    assert_rows(
        principal_components(vectors_df, "row_id", len(terms)).drop("row_id"), zeros
    )


def test_two_documents_vary_only_along_first_principal_component(spark):
    vectors_df, terms = build_tfidf_vectors(spark, [SPORT, MONEY])
    projected_df = principal_components(vectors_df, "row_id", len(terms))
    assert_rows(projected_df.selectExpr("pc1 * pc1", "pc2"), [(0.5, 0.0)] * 2)
