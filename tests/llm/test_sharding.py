"""Test shard balancing, edge cuts and slot assignment."""

import random
import re
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import queries
from feedloom.llm.sharding import assign_shards, approve_moves, write_shards
from tests.helpers import assert_rows, create_df, get_physical_plan
from tests.llm.corpora import (
    corpus,
    generate_prose,
    with_conflicting_columns,
    create_documents_df,
)

LOTS_STRATEGY = st.sets(
    st.tuples(
        st.integers(0, 3), st.integers(0, 3), st.integers(0, 3), st.integers(1, 9)
    ),
    max_size=20,
)


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


@settings(database=None, deadline=None)
@given(LOTS_STRATEGY, st.lists(st.integers(90, 110), min_size=4, max_size=4))
def test_approved_moves_never_push_shard_load_out_of_bounds(moves, initial_loads):
    approved_moves, final_loads = approve_moves(
        [move for move in moves if move[1] != move[2]], initial_loads, 95, 105
    )
    for shard, load in enumerate(initial_loads):
        assert final_loads[shard] == load + sum(
            size * ((target == shard) - (source == shard))
            for _, source, target, size in approved_moves
        )
        assert min(95, load) <= final_loads[shard] <= max(105, load)


def test_approves_cyclic_moves_between_full_shards():
    cycle = [(1, 0, 1, 5), (1, 1, 2, 5), (1, 2, 0, 5)]
    assert approve_moves([*cycle, (0, 0, 1, 5)], [10, 10, 10], 10, 10) == (
        cycle,
        [10, 10, 10],
    )


def test_label_propagation_finds_communities_within_balance_tolerance(spark):
    rng = random.Random(1)
    links = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(2000)
        for _ in range(4)
    ]
    links_df = create_df(
        spark, "doc_id bigint, linked_id bigint", [*links, (1, None), (2, 99_999)]
    )
    rows = assign_shards(
        corpus(spark, [generate_prose(seed, 9) for seed in range(2000)]),
        4,
        links_df,
        0.05,
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in rows}
    sizes = get_shard_sizes(rows)
    assert 0.95 * sum(sizes) / 4 <= min(sizes) and max(sizes) <= 1.05 * sum(sizes) / 4
    # With random assignment, about 75% of links would cross shards.
    assert sum(
        shard_by_id[source] != shard_by_id[target] for source, target in links
    ) < 0.2 * len(links)


def test_oversized_group_is_split_deterministically(spark):
    docs_df = corpus(
        spark,
        [generate_prose(doc_id if doc_id % 3 else 0, 9) for doc_id in range(1200)],
    )
    rows = assign_shards(docs_df, 6).collect()
    assert max(get_shard_sizes(rows)) - min(get_shard_sizes(rows)) <= 2 * max(
        row.size for row in rows
    )
    assert max(Counter(row.shard for row in rows if row.doc_id % 3 == 0).values()) > 180
    assert_rows(assign_shards(docs_df.repartition(5), 6), rows)


def test_edge_case_rows_are_assigned_and_written_exactly_once(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (1, "é"),
        (2, "a"),
        (3, None),
        (4, ""),
        (5, "w" * 2_000_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assignments_df = assign_shards(docs_df, 3)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload))
        for doc_id, payload in encoded_rows
    ]
    assert_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert get_shard_sizes(assignments_df.collect())
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).selectExpr(
        "doc_id", "crc32(text)", "shard", "slot"
    )
    assert_rows(written_df, assignments_df.drop("size", "text_hash").collect())


def test_writes_both_null_id_rows_on_size_and_crc32_collision(spark, tmp_path):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    docs_df = create_documents_df(spark, [(None, "plumless"), (None, "buckeroo")])
    write_shards(docs_df, assign_shards(docs_df, 2), str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        docs_df.collect(),
    )


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(corpus(spark, [])).collect() == []


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, data_dir, sample_texts
):
    report_df = queries.balanced_shards(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(report_df))
    rows = report_df.collect()
    sizes = get_shard_sizes(rows)
    assert (
        sorted(row.doc_id for row in rows) == sorted(sample_texts) and len(sizes) == 24
    )
    assert max(sizes) < 1.05 * min(sizes)
    assert len({(sample_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(sample_texts.values())
    )
