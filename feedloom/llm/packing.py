"""Build training batches from length buckets chosen to minimise padding."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    unhex,
)

from feedloom.functions.arrays import typed_literal
from feedloom.llm.ordering import shuffled_order, with_prefix_sum
from feedloom.llm.tokenizers import BytePairTokenizer
from feedloom.llm.words import slice_by_bytes, to_valid_utf8
from feedloom.storage.folders import stage

MAX_LENGTH = 4096
N_BUCKETS = 16
TOKEN_BUDGET = 65_536

_TOKENS_PER_FILE = 2**25


def pack_sequences(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Tokenise a corpus and assign each sequence to a batch of at most ``token_budget`` tokens, including padding.

    Each text and its end-of-text token are split into sequences (``part`` 0, 1, ...) of at most ``max_length``
    tokens, without truncation. The result has one row per sequence: ``doc_id``, ``part``, ``n_tokens``, ``tokens``
    (token ids as bytes of ``tokenizer.dtype``), ``bucket``, ``padded_length``, a contiguous ``batch_id`` and the
    ``slot`` within that batch. Only the last batch of a bucket can be incomplete. Batches are filled in ``order``,
    which defaults to a deterministic shuffle. Sorting by ``progress`` (0 to 1) interleaves the buckets evenly.
    Partitions are coalesced to about 64 MB of tokens to avoid writing many small files.

    Null or empty text produces only the end-of-text token. Null ids and duplicate rows are packed normally,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a maximum length between 1 and the token budget"
        )
    texts = docs.select(
        "doc_id",
        *(order or shuffled_order(docs.sparkSession, "doc_id", "text")),
        to_valid_utf8(),
    )
    schema = (
        f"{texts.drop('text').schema.toDDL()}, part int, n_tokens int, tokens binary"
    )
    sequences = stage(
        texts.mapInArrow(
            partial(_tokenize_to_sequences, tokenizer=tokenizer, max_length=max_length),
            schema,
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    limits = find_optimal_bucket_limits(histogram, n_buckets)
    bucket_by_length = typed_literal(
        np.searchsorted(limits, np.arange(max_length + 1)).tolist(), "array<int>"
    )
    bucketed = sequences.withColumns(
        {"group": bucket_by_length[col("n_tokens")], "amount": lit(1)}
    )
    indexed = with_prefix_sum(bucketed)
    bucket = _build_bucket_lookup(histogram, limits, token_budget)[col("group")]
    batch_index = floor(col("before") / bucket["batch_size"])
    n_files = (
        sum(length * count for length, count in histogram.items()) // _TOKENS_PER_FILE
    )
    return indexed.coalesce(
        max(n_files, docs.sparkSession.sparkContext.defaultParallelism)
    ).select(
        "doc_id",
        "part",
        "n_tokens",
        col("group").alias("bucket"),
        bucket["limit"].alias("padded_length"),
        (bucket["first_batch"] + batch_index).alias("batch_id"),
        (col("before") % bucket["batch_size"]).cast("int").alias("slot"),
        ((batch_index + 0.5) / bucket["n_batches"]).alias("progress"),
        "tokens",
    )


def collate(packed: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Aggregate the output of ``pack_sequences`` into one row per batch.

    Each row has ``doc_ids``, ``lengths`` and a ``tokens`` matrix padded with end-of-text tokens.
    """
    pad_bytes = np.array(tokenizer.end_of_text, tokenizer.dtype).tobytes()
    padded_tokens = rpad(
        "tokens", col("padded_length") * len(pad_bytes), lit(pad_bytes)
    )
    slots = sort_array(
        collect_list(
            struct("slot", "doc_id", "n_tokens", padded_tokens.alias("tokens"))
        )
    )
    batch_columns = ["batch_id", "progress", "padded_length"]
    return (
        packed.groupBy(*batch_columns)
        .agg(slots.alias("slots"))
        .select(
            *batch_columns,
            col("slots.doc_id").alias("doc_ids"),
            col("slots.n_tokens").alias("lengths"),
            unhex(
                array_join(transform("slots.tokens", lambda tokens: F.hex(tokens)), "")
            ).alias("tokens"),
        )
    )


def find_optimal_bucket_limits(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket limits that minimise padding for a sequence length histogram.

    Uses dynamic programming: ``min_cost[k, j]`` is the minimum padded size of the ``j`` shortest lengths in ``k``
    buckets. The last bucket ends at the ``j``-th length and starts at the split point with the lowest total cost.
    Ties resolve to the earliest split point.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    n_buckets = min(n_buckets, len(lengths))
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    min_cost[0, 0] = 0
    split_points = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], split_points[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    limits, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = split_points[bucket, end]
    return limits[::-1]


def _build_bucket_lookup(
    histogram: Mapping[int, int], limits: Sequence[int], token_budget: int
) -> Column:
    buckets, first_batch = [], 0
    for prev_limit, limit in zip([0, *limits], limits):
        batch_size = token_budget // limit
        n_batches = -(
            -sum(
                count
                for length, count in histogram.items()
                if prev_limit < length <= limit
            )
            // batch_size
        )
        buckets.append(
            {
                "limit": limit,
                "batch_size": batch_size,
                "first_batch": first_batch,
                "n_batches": n_batches,
            }
        )
        first_batch += n_batches
    return typed_literal(
        buckets,
        "array<struct<limit: int, batch_size: int, first_batch: bigint, n_batches: bigint>>",
    )


def _tokenize_to_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: BytePairTokenizer, max_length: int
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        doc_indices, parts, sequences = zip(
            *[
                (doc_index, part, token_ids[start : start + max_length])
                for doc_index, token_ids in enumerate(
                    map(encode, docs["text"].fill_null("").to_pylist())
                )
                for part, start in enumerate(range(0, len(token_ids), max_length))
            ]
        )
        yield (
            docs.drop_columns("text")
            .take(list(doc_indices))
            .append_column("part", pa.array(parts, pa.int32()))
            .append_column(
                "n_tokens",
                pa.array([len(sequence) for sequence in sequences], pa.int32()),
            )
            .append_column(
                "tokens",
                pa.array([sequence.tobytes() for sequence in sequences], pa.binary()),
            )
        )
