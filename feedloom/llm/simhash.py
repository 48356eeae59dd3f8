"""Near-duplicate detection using SimHash and covering LSH, which has no false negatives."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    min_by,
    struct,
    to_json,
)

from feedloom.functions.arrays import typed_literal, constant_lookup
from feedloom.llm.columns import document_key, unpack_row, pack_row
from feedloom.llm.components import (
    LINK_SCHEMA,
    find_local_component_roots,
    find_component_min_members,
)
from feedloom.llm.words import WordIndex, make_text_udf
from feedloom.operators.joins import lookup_join, salted_join
from feedloom.storage.folders import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 2048

_SEED = 42
_PAIRS_PER_BATCH = 2**22


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter text
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags that document. Texts are never truncated; null and empty texts share
    fingerprint 0. Null ids sort last, so ``component_id`` is null only if every id in the group is. A shared id
    does not link different texts. Duplicate rows get identical results, and empty input gives empty output.
    """
    return _mark_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``group_near_duplicates``.

    Ties on id and text are broken by keeping the row whose other columns sort first when serialized as JSON.
    """
    canonical_keys = (
        _mark_near_duplicates(docs, shingle_words, max_distance)
        .where("kept")
        .select("key")
        .distinct()
    )
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    return unpack_row(
        docs.select(document_key(), pack_row())
        .groupBy("key")
        .agg(first_row)
        .join(canonical_keys, "key")
    )


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build bit masks such that any two values within ``max_distance`` match under at least one (Pagh 2016).

    Each bit position is assigned a non-zero vector of ``max_distance + 1`` bits. The mask for a vector ``v``
    contains the positions whose vectors have an odd dot product with ``v``. The differing positions are too few
    to span that space, so some ``v`` is orthogonal to all of them and its mask excludes them.

    For values already known to match under ``fixed_mask``, only the remaining positions are assigned.
    Masks are signed 64-bit integers, as in Spark.
    """
    # Put unit vectors first so that every mask gains a bit as long as more than max_distance bits are free.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in [*(2**position for position in range(63)), -(2**63)]
        if not bit & fixed_mask
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return [
        fixed_mask
        | sum(
            bit for bit, assigned in assignments if (assigned & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_by_hamming_distance(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges that transitively connect all distinct 64-bit ``node`` values within ``max_distance`` bits.

    Values that match under a covering mask share a bucket. A bucket larger than ``bucket_rows`` is split again
    on its remaining bits rather than truncated. Each level halves those bits, so only a few levels are needed.
    Each bucket emits one star graph per connected component instead of every matching pair.
    """
    if bucket_rows < 2**max_distance:
        raise ValueError(f"buckets must have room for {2**max_distance} values")
    entries = _assign_buckets(
        nodes, typed_literal(build_covering_masks(max_distance), "array<bigint>")
    )
    small_bucket_entries = []
    while True:
        oversized = stage(
            entries.groupBy("bucket.mask", "bucket.bits")
            .count()
            .where(col("count") > bucket_rows)
        )
        oversized_masks = oversized.select("mask").distinct().collect()
        refined_masks = {
            str(mask): build_covering_masks(max_distance, mask)
            for (mask,) in oversized_masks
        }
        if not refined_masks:
            break
        sizes = oversized.select(struct("mask", "bits").alias("bucket"), "count")
        with_sizes = lookup_join(entries, sizes, "bucket", ["node"])
        small_bucket_entries.append(
            with_sizes.where(col("count").isNull()).drop("count")
        )
        masks = constant_lookup(refined_masks, "array<bigint>")(
            col("bucket.mask").cast("string")
        )
        entries = _assign_buckets(
            stage(with_sizes.where(col("count").isNotNull())), masks
        ).distinct()
    buckets = reduce(DataFrame.unionByName, small_bucket_entries, entries).groupBy(
        "bucket.mask", "bucket.bits"
    )
    candidates = buckets.agg(collect_list("node").alias("nodes")).where(
        F.size("nodes") > 1
    )
    return candidates.select("nodes").mapInArrow(
        partial(_build_bucket_forests, max_distance=max_distance), LINK_SCHEMA
    )


def _mark_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id`` and ``kept`` per row. Equal fingerprints share a node."""
    member = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    fingerprints = stage(
        docs.select(document_key(), fingerprint("text", shingle_words).alias("node"))
    )
    nodes = stage(fingerprints.groupBy("node").agg(F.min(member).alias("member")))
    components = find_component_min_members(
        nodes, link_by_hamming_distance(nodes, max_distance)
    )
    canonical_keys = nodes.join(components, "node", "left").select(
        "node", coalesce("smallest", "member")["key"].alias("winner")
    )
    return salted_join(fingerprints, canonical_keys, "node", ["key"]).select(
        "key",
        col("node").alias("fingerprint"),
        col("winner.doc_id").alias("component_id"),
        (col("key") == col("winner")).alias("kept"),
    )


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    bucket = struct("mask", col("node").bitwiseAND(col("mask")).alias("bits"))
    return nodes.select("node", explode(masks).alias("mask")).select(
        "node", bucket.alias("bucket")
    )


def _build_bucket_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's values pairwise and yield node-to-root edges, vectorized over equal-sized buckets."""
    for batch in batches:
        values = batch["nodes"].flatten().to_numpy()
        sizes = batch["nodes"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes).tolist():
            same_size_starts = starts[sizes == size]
            step = max(1, _PAIRS_PER_BATCH // size**2)
            for offset in range(0, len(same_size_starts), step):
                bits = values[
                    same_size_starts[offset : offset + step, None] + np.arange(size)
                ].view(np.uint64)
                within_distance = (
                    np.bitwise_count(bits[:, :, None] ^ bits[:, None, :])
                    <= max_distance
                )
                bucket, left, right = np.nonzero(np.tril(within_distance, -1))
                nodes = bits.view(np.int64).ravel()
                roots = nodes[
                    find_local_component_roots(
                        len(nodes), bucket * size + left, bucket * size + right
                    )
                ]
                yield pa.record_batch(
                    {"node": nodes[roots != nodes], "target": roots[roots != nodes]}
                )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordIndex(pc.ascii_lower(texts))
    # Normalize to one space after each word so that every shingle is a contiguous slice of the buffer.
    normalized = np.where(words.inside, words.data, ord(" "))[
        words.inside | np.roll(words.inside, 1)
    ].tobytes()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    ends = (
        np.arange(len(words.starts))
        + np.minimum(words.counts, shingle_words)[words.owners]
    )
    starts = np.flatnonzero(ends <= np.cumsum(words.counts)[words.owners])
    shingles = map(
        normalized.__getitem__,
        map(slice, memoryview(offsets[starts]), memoryview(offsets[ends[starts]] - 1)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    return pa.array(_majority_bits(hashes, words.owners[starts], len(texts)))


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, counted using per-byte histograms."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
