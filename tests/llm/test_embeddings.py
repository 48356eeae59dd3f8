"""Tests for embedding similarity grouping with quantised prefiltering, checked against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from feedloom.llm import queries
from feedloom.llm.embeddings import (
    cosine_upper_bounds,
    quantise,
    row_upper_bounds,
    group_similar_vectors,
)
from tests.helpers import assert_rows, create_df, query
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def create_embeddings_df(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>, label int", rows)


def brute_force_duplicate_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = ids[
        np.argwhere(
            np.tril(
                (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels),
                -1,
            )
        )
    ].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_connected_components(ids.tolist(), edges)
    return [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [rng.normal(size=(100, dimensions)), rng.standard_cauchy((100, dimensions))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(quantise(vectors), quantise(vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert (
        quantise(vectors)[0].dtype == np.int8
        and slack.min() >= 0
        and slack[:100, :100].max() < 0.03
    )


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
@pytest.mark.parametrize("n_columns", [1, 100])
def test_row_upper_bounds_are_valid_and_tight(dimensions, n_columns):
    rng = np.random.default_rng(3)
    left, right = (
        quantise(rng.normal(size=(n_rows, dimensions))) for n_rows in (300, n_columns)
    )
    slack = row_upper_bounds(left, right) - cosine_upper_bounds(left, right).max(axis=1)
    assert slack.min() >= 0 and slack.max() < 0.01


@pytest.mark.parametrize("tile_rows", [64, 1024, 4096])
def test_edge_counts_and_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    # The noise puts many cosine similarities near the threshold; a third of the rows share the same vector.
    vectors = rng.normal(size=(5, 24))[rng.integers(5, size=1800)] + 0.3 * rng.normal(
        size=(1800, 24)
    )
    vectors[::3] = vectors[0]
    rows = [
        (i - 50, vector, int(i % 20 == 0)) for i, vector in enumerate(vectors.tolist())
    ]
    assert_rows(
        group_similar_vectors(create_embeddings_df(spark, rows), tile_rows=tile_rows),
        brute_force_duplicate_groups(rows),
    )


def test_pairs_within_quantisation_error_of_threshold_use_exact_cosine(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0], 0),
        (2, make_unit_vector(0.93 + 1e-12), 0),
        (3, [1.0, 0.0], 1),
        (4, make_unit_vector(0.93 - 1e-12), 1),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert_rows(group_similar_vectors(create_embeddings_df(spark, rows)), expected)


def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *((vector, 0) for vector in invalid_vectors * 2),
        ([1.0], None),
        ([1.0], None),
        ([1.0], 0),
        ([1.0, 0.0], 0),
    ]
    actual_df = group_similar_vectors(
        create_embeddings_df(spark, [(vec_id, *row) for vec_id, row in enumerate(rows)])
    )
    assert_rows(actual_df, [(vec_id, 0, vec_id, True) for vec_id in range(len(rows))])


def test_handles_null_and_duplicate_ids_extreme_values_and_empty_input(spark):
    rows = [
        (None, [1e300, 1e300], 0),
        (7, [1e-300, 1e-300], 1),
        (7, [1e-300, 1e-300], 1),
        (None, [1.0, -1.0], 2),
    ]
    embeddings_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    expected = [
        (None, 2, 7, False),
        (7, 2, 7, True),
        (7, 2, 7, True),
        (None, 0, None, True),
    ]
    assert_rows(group_similar_vectors(embeddings_df, within=None), expected)
    assert group_similar_vectors(embeddings_df.limit(0)).collect() == []


def test_sample_embedding_groups_match_brute_force(spark, data_dir):
    rows = query(data_dir, "SELECT vec_id, embedding, label FROM embeddings")
    assert_rows(
        queries.embedding_groups(spark, data_dir), brute_force_duplicate_groups(rows)
    )
