"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedloom.llm import queries
from feedloom.llm.simhash import (
    link_by_hamming_distance,
    build_covering_masks,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from feedloom.sources.files import read_table
from tests.helpers import (
    assert_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
    settings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    generate_prose,
    find_connected_components,
    with_conflicting_columns,
    create_documents_df,
    split_words,
)


def reference_simhash(text, n=3):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("n", [1, 3, 5])
def test_fingerprints_match_reference_simhash(spark, n):
    texts = [
        generate_prose(1, 999) * 500,
        *EDGE_CASE_TEXTS,
        "A  b\tC d",
        "a b a b a b",
        *[generate_prose(seed, seed) for seed in range(30)],
    ]
    fingerprints = collect_by_key(
        corpus(spark, texts).withColumn("bits", fingerprint("text", n)),
        "doc_id",
        "bits",
    )
    assert [fingerprints[doc_id] % 2**64 for doc_id in range(len(texts))] == [
        reference_simhash(text, n) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_has_a_disjoint_mask(radius):
    for fixed_bits in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_bits)
        for positions in combinations(
            [position for position in range(64) if not fixed_bits >> position & 1],
            radius,
        ):
            difference = sum(2**position for position in positions)
            assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize("bucket_rows", [8, 2048])
def test_linked_components_match_brute_force_with_skewed_buckets(spark, bucket_rows):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bits = [2**position for position in range(64)]
    neighbors = {
        center ^ sum(rng.sample(bits, n)) for center in centers for n in [2, 3, 4] * 50
    }
    values = [value - 2**63 for value in neighbors] + list(range(128))
    links = link_by_hamming_distance(
        create_df(spark, "node bigint", zip(values)), 3, bucket_rows
    ).collect()
    similar_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 3]
    assert find_connected_components(values, links) == find_connected_components(
        values, similar_pairs
    )


def test_deduplication_retains_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(seed, 2000) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (9, ""), (8, None)])
    )
    expected_rows = [(5, text_a), (5, text_b), (None, text_c), (8, None)]
    assert_rows(
        drop_near_duplicates(docs_df).select("doc_id", "text", "key"),
        [(*row, "key") for row in expected_rows],
    )
    expected_groups = [
        (5, 5),
        (5, 5),
        (7, 5),
        (None, 5),
        (5, 5),
        (None, None),
        (None, None),
        (9, 8),
        (8, 8),
    ]
    assert_rows(
        group_near_duplicates(docs_df).select("doc_id", "component_id"), expected_groups
    )


def test_ties_on_id_and_text_are_broken_independently_of_row_order(spark):
    rows = [
        (1, "same text", source, {"from": source})
        for source in ("web", "books", "news")
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = create_df(
            spark,
            "doc_id bigint, text string, source string, notes map<string, string>",
            ordered_rows,
        )
        assert_rows(
            drop_near_duplicates(docs_df).select("doc_id", "source"), [(1, "books")]
        )


def test_texts_are_shuffled_only_once(spark, tiny_data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(read_table(spark, tiny_data_dir, "documents"))
        )
    assert plan.partition("FileScan parquet [doc_id")[0].count("Exchange") == 1


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(corpus(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, data_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    groups = find_connected_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)
