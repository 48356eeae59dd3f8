"""Tests for word vectors and nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.operators import kernels
from feedloom.operators.joins import BROADCAST_THRESHOLD_BYTES
from feedloom.operators.neighbours import approximate_neighbours, exact_neighbours
from feedloom.operators.word_vectors import WordVectors
from feedloom.storage.folders import shared_folder
from tests.brute_force import cosine_similarity_matrix, neighbour_precision
from tests.helpers import (
    assert_rows,
    measure_shuffle_bytes,
    create_df,
    local_path,
    create_text_df,
)

VALID_VECTORS = {"east": [2.0, 0.0], "west": [-2.0, 0.0], "north": [0.0, 3.0]}
INVALID_VECTORS = {
    "zero": [0.0, -0.0],
    "short": [1.0],
    "long": [1.0, 1.0, 1.0],
    "hole": [1.0, None],
    "nan": [math.nan, 1.0],
    "endless": [1.0, -math.inf],
    "none": None,
}


@pytest.fixture(params=[BROADCAST_THRESHOLD_BYTES, 0], ids=["broadcast", "joined"])
def words(spark, request):
    return WordVectors(
        create_df(
            spark,
            "word string, vector array<float>",
            (VALID_VECTORS | INVALID_VECTORS).items(),
        ),
        2,
        request.param,
    )


def points(spark, vectors):
    return create_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )


def test_similarity_is_null_for_invalid_vectors_and_unknown_anchors(words):
    scored_rows = [
        ("east", "east", 1.0),
        ("west", "east", -1.0),
        ("north", "east", 0.0),
    ]
    unscored_rows = [(word, "east", None) for word in INVALID_VECTORS] + [
        (word, "up", None) for word in VALID_VECTORS | INVALID_VECTORS
    ]
    assert_rows(words.similarities(["east", "up"]), scored_rows + unscored_rows)


def test_analogy_requires_three_valid_vectors(words):
    assert_rows(
        words.analogy("east", minus="west", plus="north", k=2),
        [(1, "east", 0.8), (2, "north", 0.6)],
    )
    assert_rows(words.analogy("east", minus="zero", plus="north"), [])


def test_text_similarity_uses_mean_word_vector(spark, words):
    df = create_text_df(spark, ["East, east; NORTH", "east west", "zero nan", None])
    scored_df = words.text_similarity(df, "row_id", "East!")
    assert_rows(scored_df, [(0, 3, 0.8), (1, 2, None), (2, 0, None), (3, 0, None)])


@pytest.mark.parametrize(
    "block_rows", [1_000, 20], ids=["queries shared", "queries shuffled"]
)
def test_exact_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(30, 6))
    corpus = np.tile(rng.normal(size=(60, 6)), (2, 1))
    exact_scores = cosine_similarity_matrix(queries, corpus)
    expected = [
        (query_id, rank, neighbour_id, exact_scores[query_id, neighbour_id])
        for query_id in range(len(queries))
        for rank, neighbour_id in enumerate(
            np.argsort(-exact_scores[query_id].round(12), kind="stable")[:5], start=1
        )
    ]
    assert_rows(
        exact_neighbours(points(spark, queries), points(spark, corpus), 5, block_rows),
        expected,
    )


@pytest.mark.parametrize("max_centres", [1_024, 5], ids=["one level", "two levels"])
def test_approximate_neighbours_maintain_precision_with_duplicate_vectors(
    spark, max_centres
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(25, 8))[rng.integers(25, size=1_800)] + 0.3 * rng.normal(
        size=(1_800, 8)
    )
    vectors[::3] = vectors[0]
    neighbours = approximate_neighbours(
        points(spark, vectors), cell_rows=100, max_centres=max_centres
    ).collect()
    assert neighbour_precision(neighbours, dict(enumerate(vectors)), 10) >= 0.9


def test_two_level_probing_maintains_precision_with_many_cells(spark):
    vectors = np.random.default_rng(4).normal(size=(5_000, 12))
    neighbours = approximate_neighbours(
        points(spark, vectors), cell_rows=25, max_centres=16
    ).collect()
    assert neighbour_precision(neighbours, dict(enumerate(vectors)), 10) >= 0.93


def test_shuffle_size_does_not_scale_with_probe_count(spark, tmp_path):
    vectors_df = points(spark, np.random.default_rng(5).normal(size=(3_000, 32)))

    def get_shuffle_bytes(cell_rows):
        log_dir = tmp_path / str(cell_rows)
        return measure_shuffle_bytes(
            spark,
            log_dir,
            lambda: approximate_neighbours(vectors_df, cell_rows=cell_rows).collect(),
        )

    assert get_shuffle_bytes(30) < 1.5 * get_shuffle_bytes(3_000)


@pytest.mark.parametrize("max_centres", [1_024, 8], ids=["one level", "two levels"])
def test_batched_region_search_maintains_precision_and_removes_intermediate_files(
    spark, max_centres
):
    vectors = np.random.default_rng(6).normal(size=(3_000, 10))
    vectors[::4] = vectors[0]
    shared_dir = local_path(shared_folder(spark))
    existing_files = set(shared_dir.rglob("*.parquet"))
    neighbours_df = approximate_neighbours(
        points(spark, vectors), cell_rows=50, max_centres=max_centres, region_rows=150
    )
    assert (
        neighbour_precision(neighbours_df.collect(), dict(enumerate(vectors)), 10)
        >= 0.93
    )
    new_files = set(shared_dir.rglob("*.parquet")) - existing_files
    assert {name for path in new_files for name in pq.read_schema(path).names} == {
        "id",
        "matches",
        "similarities",
    }


def test_small_regions_return_neighbours_for_every_row(spark):
    vectors = np.random.default_rng(7).normal(size=(60, 4))
    neighbours = approximate_neighbours(
        points(spark, vectors), quality=0.1, region_rows=5
    ).collect()
    assert neighbour_precision(neighbours, dict(enumerate(vectors)), 10) > 0.5


def test_multi_batch_cell_search_distinguishes_near_duplicates_beyond_float32_precision():
    vectors = 1 + 2e-4 * np.random.default_rng(8).normal(size=(900, 8))
    columns = {
        "id": np.arange(900),
        "vector": kernels.pack(kernels.to_list_array(vectors)),
        "home": np.zeros(900, int),
    }
    batches = [
        batch
        for cell in (-1, 0)
        for batch in pa.table(columns | {"cell": [cell] * 900}).to_batches(70)
    ]
    result = pa.Table.from_batches(
        kernels.search_probed_cells(batches, [np.zeros((1, 8))], 1, 5, 200)
    )
    exact_scores = cosine_similarity_matrix(vectors, vectors)
    np.fill_diagonal(exact_scores, -1)
    top_scores = np.sort(exact_scores)[:, :-6:-1]
    assert np.abs(kernels.to_matrix(result["similarities"]) - top_scores).max() < 1e-11
    assert (
        np.abs(
            np.take_along_axis(exact_scores, kernels.to_matrix(result["matches"]), 1)
            - top_scores
        ).max()
        < 1e-11
    )


@pytest.mark.parametrize("n_rows", [4, 30])
def test_small_cells_return_neighbours_for_every_row(spark, n_rows):
    vectors = np.random.default_rng(3).normal(size=(n_rows, 4))
    neighbours = approximate_neighbours(points(spark, vectors), cell_rows=2).collect()
    assert neighbour_precision(neighbours, dict(enumerate(vectors)), 10) > 0


@pytest.mark.parametrize("n_rows", [0, 1])
def test_empty_or_single_row_input_has_no_neighbours(spark, n_rows):
    assert_rows(approximate_neighbours(points(spark, np.ones((n_rows, 4)))), [])
