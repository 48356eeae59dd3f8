"""Test length bucketing against brute-force search and batch packing with exact round trips."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm import queries
from feedloom.llm.ordering import stored_order
from feedloom.llm.packing import (
    TOKEN_BUDGET,
    collate,
    find_optimal_bucket_limits,
    pack_sequences,
)
from feedloom.llm.tokenizers import SPLIT_PATTERN, get_vocabulary_path
from feedloom.storage.folders import stage
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    with_conflicting_columns,
    create_documents_df,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    *[generate_prose(seed, seed % 60) for seed in range(200)],
]
SMALL_PACKING_OPTIONS = {"max_length": 64, "n_buckets": 4, "token_budget": 256}


def padded_size(histogram, limits):
    return sum(
        count * min(limit for limit in limits if limit >= length)
        for length, count in histogram.items()
    )


def decode_documents(rows, tokenizer):
    token_bytes = {rank: token for token, rank in tokenizer.ranks.items()} | {
        tokenizer.end_of_text: b"<end>"
    }
    texts, dtype = defaultdict(bytes), tokenizer.dtype
    for row in sorted(rows, key=lambda row: row.part):
        texts[row.doc_id] += b"".join(
            map(token_bytes.get, np.frombuffer(row.tokens, dtype).tolist())
        )
    return {doc_id: text.decode() for doc_id, text in texts.items()}


@pytest.fixture(scope="module")
def packed(spark, tokenizer):
    return stage(
        pack_sequences(corpus(spark, TEXTS), tokenizer, **SMALL_PACKING_OPTIONS)
    )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_limits_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*limits, max_length)
        for count in range(n_buckets)
        for limits in combinations(shorter_lengths, count)
    ]
    limits = find_optimal_bucket_limits(histogram, n_buckets)
    assert tuple(limits) in candidates
    assert padded_size(histogram, limits) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_sequences_decode_to_original_texts(packed, tokenizer):
    assert decode_documents(packed.collect(), tokenizer) == {
        doc_id: f"{text or ''}<end>" for doc_id, text in enumerate(TEXTS)
    }


def test_batches_fit_token_budget_and_only_last_per_bucket_is_partial(packed):
    rows = packed.collect()
    batches = defaultdict(list)
    limits = find_optimal_bucket_limits(Counter(row.n_tokens for row in rows), 4)
    for row in rows:
        assert (
            row.padded_length
            == limits[row.bucket]
            == min(limit for limit in limits if limit >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 256
        assert len(slots) == 256 // length or (batch_id + 1, length) not in batches


def test_collated_batches_are_padded_matrices(packed, tokenizer):
    sequences = {(row.batch_id, row.slot): row for row in packed.collect()}
    dtype = tokenizer.dtype
    pad_id = tokenizer.end_of_text
    for batch in collate(packed, tokenizer).collect():
        for slot, token_ids in enumerate(
            np.frombuffer(batch.tokens, dtype).reshape(-1, batch.padded_length)
        ):
            row = sequences.pop((batch.batch_id, slot))
            assert (batch.doc_ids[slot], batch.lengths[slot]) == (
                row.doc_id,
                row.n_tokens,
            )
            assert (
                token_ids[: row.n_tokens].tobytes() == row.tokens
                and (token_ids[row.n_tokens :] == pad_id).all()
            )
    assert not sequences


def test_batches_are_independent_of_partitioning_and_extra_columns(
    spark, packed, tokenizer
):
    assert_rows(
        pack_sequences(
            with_conflicting_columns(corpus(spark, TEXTS)).repartition(3),
            tokenizer,
            **SMALL_PACKING_OPTIONS,
        ),
        packed.collect(),
    )


def test_batches_can_preserve_stored_order(spark, tokenizer):
    staged_df = stage(
        corpus(spark, ["a b c"] * 100)
        .repartitionByRange(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    rows = (
        pack_sequences(staged_df, tokenizer, 4, 1, 28, stored_order())
        .orderBy("progress", "slot")
        .collect()
    )
    assert [row.doc_id for row in rows] == list(range(100))


def test_stored_order_handles_part_numbers_over_five_digits(spark, tokenizer, tmp_path):
    part_numbers = [2, 10_001, 99_999, 100_000, 1_000_000]
    for number in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [number], "text": ["a b c"]}),
            tmp_path / f"part-{number:05}-c000.parquet",
        )
    rows = (
        pack_sequences(
            spark.read.parquet(str(tmp_path)), tokenizer, order=stored_order()
        )
        .orderBy("slot")
        .collect()
    )
    assert [row.doc_id for row in rows] == part_numbers


def test_token_ids_match_hugging_face_tokenizer(tokenizer):
    reference = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    encode = tokenizer.encoder()
    reference.encode_special_tokens = True
    for text in filter(
        None, [*TEXTS, "I'll say it's 3.14,  they've\t\n\n 'read' 中文 ...  "]
    ):
        assert (
            encode(text)[:-1].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_long_text_tokenization_matches_unchunked_encoding(tokenizer):
    text = generate_prose(1, 40_000).replace(". ", ".  \n\n ")
    reference = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    assert tokenizer.encoder()(text)[:-1].tolist() == reference.encode_ordinary(text)


def test_long_character_runs_round_trip(spark, tokenizer):
    texts = ["é" * 150_000, " " * 150_000]
    rows = pack_sequences(corpus(spark, texts), tokenizer).collect()
    assert decode_documents(rows, tokenizer) == {
        0: f"{texts[0]}<end>",
        1: f"{texts[1]}<end>",
    }


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tokenizer):
    docs_df = create_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
    assert sorted(row.slot for row in pack_sequences(docs_df, tokenizer).collect()) == [
        0,
        1,
        2,
    ]
    assert pack_sequences(docs_df.limit(0), tokenizer).collect() == []


def test_sample_corpus_packs_losslessly_with_low_padding_overhead(
    spark, data_dir, sample_texts, tokenizer
):
    rows = queries.length_bucket_batches(spark, data_dir).collect()
    assert decode_documents(rows, tokenizer) == {
        doc_id: f"{text or ''}<end>" for doc_id, text in sample_texts.items()
    }
    assert all((row.slot + 1) * row.padded_length <= TOKEN_BUDGET for row in rows)
    assert sum(row.n_tokens for row in rows) > 0.88 * sum(
        row.padded_length for row in rows
    )
