"""Near-duplicate vector detection: int8 candidate filtering with no false negatives, then float64 verification.

A unit vector ``x`` equals ``scale * codes`` plus a residual with known norm ``error``. By the Cauchy-Schwarz
inequality, the cosine similarity of ``x`` and ``y`` is at most their quantised dot product plus
``error_x + error_y + error_x * error_y``. Pairs whose upper bound is below the threshold are pruned.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.components import (
    find_local_component_roots,
    find_component_min_members,
)
from feedloom.operators.joins import lookup_join, salted_join
from feedloom.operators.kernels import to_list_array, to_matrix
from feedloom.session import task_count
from feedloom.storage.folders import stage

SIMILARITY_THRESHOLD = 0.93
MIN_TILE_ROWS, MAX_TILE_ROWS = 2**9, 2**14

_TILE_KEYS = ("scope", "low_block", "high_block")
_QUANTISED_SCHEMA = (
    "node bigint, scope string, codes array<tinyint>, scale double, error double"
)
_TILES_PER_TASK = 4
_ROUNDING_MARGIN = 1e-9
_SINGLE_PRECISION_MARGIN = 1e-6
_PAIRS_PER_BATCH = _VALUES_AT_ONCE = 2**18


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    within: str | None = "label",
    tile_rows: int | None = None,
) -> DataFrame:
    """Link rows with the same ``within`` value whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether that is the row's own id). The search is
    exact, so it is quadratic in the distinct vectors per ``within`` value. It is split into tiles of about
    ``tile_rows`` squared pairs. A vector is replicated to each of its tiles, so by default tiles are as large as
    memory allows while still giving every task several. The first pass shuffles only int8 codes. Full vectors are
    joined only for a tile's candidates, and each tile emits link counts and one star per component instead of pairs.

    Rows are never linked if ``within`` is null, or if the vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows link to each other and get
    identical results. ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input produces empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    prepared = _prepare_vectors(vectors, col(within) if within else lit(0))
    # Deduplicate identical vectors into one node before the shuffle.
    grouped = prepared.dropna(subset="digest").groupBy("digest", "scope")
    nodes = stage(
        grouped.agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("member"),
            count("*").alias("copies"),
        ).withColumn("node", monotonically_increasing_id())
    )
    candidates = stage(
        _find_candidates(nodes, threshold, tile_rows or _choose_tile_rows(nodes))
    )
    verified = stage(
        candidates.join(nodes.select("node", "vector", "copies"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _verify_tile_candidates(tile, threshold),
            "node bigint, target bigint, n_links bigint",
        )
    )
    node_results = (
        nodes.join(
            verified.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(find_component_min_members(nodes, verified), "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + zeroifnull("n_links")).alias("n_links"),
            coalesce("smallest", "member").alias("smallest"),
        )
    )
    component_id = coalesce("smallest", "vec_id")
    return salted_join(
        stage(prepared.select("vec_id", "digest")),
        node_results,
        "digest",
        ["vec_id"],
        "left",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise each row and quantise it to int8, returning ``codes``, ``scale`` and ``error``."""
    unit_vectors = _l2_normalise(vectors)
    scale = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)


def cosine_upper_bounds(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return a matrix of upper bounds on the pairwise cosine similarities of two sets of quantised vectors."""
    (left_codes, left_scale, left_error), (right_codes, right_scale, right_error) = (
        left,
        right,
    )
    error_bound = np.outer(1 + left_error, 1 + right_error) - (1 - _ROUNDING_MARGIN)
    return (
        _code_dot_products(left_codes, right_codes) * np.outer(left_scale, right_scale)
        + error_bound
    )


def row_upper_bounds(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return an upper bound for each row of ``cosine_upper_bounds`` without materialising that matrix."""
    (left_codes, left_scale, left_error), (right_codes, right_scale, right_error) = (
        left,
        right,
    )
    products = _code_dot_products(left_codes, right_codes)
    products *= right_scale.astype(products.dtype)
    error_bound = (1 + left_error) * (1 + right_error.max()) - (
        1 - _SINGLE_PRECISION_MARGIN
    )
    return products.max(axis=1) * left_scale + error_bound


def _code_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # BLAS has no integer matrix multiplication, but floating-point sums of integers are exact while they fit the mantissa.
    exact_dtype = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64
    return left.astype(exact_dtype) @ right.astype(exact_dtype).T


def _prepare_vectors(vectors: DataFrame, label: Column) -> DataFrame:
    """Compute the blocking key ``scope`` and a 128-bit ``digest`` for deduplication, which is null for invalid rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    scope = concat_ws(" ", size(vector), label.cast("string"))
    digest = when(
        is_valid,
        concat_ws(
            " ", *[F.hex(xxhash64(lit(seed), scope, vector)) for seed in range(2)]
        ),
    )
    return vectors.select(
        "vec_id", vector.alias("vector"), scope.alias("scope"), digest.alias("digest")
    )


def _choose_tile_rows(nodes: DataFrame) -> int:
    n_pairs = (
        nodes.groupBy("scope")
        .count()
        .agg(zeroifnull(F.sum(F.pow("count", 2) / 2)))
        .first()[0]
    )
    target_rows = math.sqrt(
        n_pairs / (_TILES_PER_TASK * task_count(nodes.sparkSession))
    )
    return min(max(int(target_rows), MIN_TILE_ROWS), MAX_TILE_ROWS)


def _find_candidates(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Hash-partition each scope into blocks, pair the blocks into tiles, and return each tile's candidate nodes."""
    quantised = nodes.select("node", "scope", "vector").mapInArrow(
        _quantise_batches, _QUANTISED_SCHEMA
    )
    block_counts = nodes.groupBy("scope").agg(
        ceil(count("*") / tile_rows).alias("n_blocks")
    )
    replicated = lookup_join(
        quantised, block_counts, "scope", ["node"], "inner"
    ).select(
        *quantised.columns,
        pmod(xxhash64("node"), "n_blocks").alias("block"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )
    schema = tiles.select(*_TILE_KEYS, "block", "node").schema
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _find_tile_candidates(tile, threshold).select(schema.names), schema
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths()
        for length in lengths.unique():
            rows = batch.filter(pc.equal(lengths, length))
            codes, scale, error = quantise(to_matrix(rows["vector"]))
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "scope": rows["scope"],
                    "codes": to_list_array(codes),
                    "scale": scale,
                    "error": error,
                }
            )


def _candidates(
    tile: pa.Table, quantised: tuple[np.ndarray, ...], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in small batches, the row indices of the unique pairs whose upper bound meets the threshold."""

    def take_rows(indices: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(array[indices] for array in quantised)

    low, high = (
        np.flatnonzero(pc.equal(tile["block"], tile[block_col]))
        for block_col in ("low_block", "high_block")
    )
    is_diagonal = np.array_equal(low, high)
    step = math.isqrt(_PAIRS_PER_BATCH)
    for row_start in range(0, len(low), step):
        for col_start in range(0, row_start + 1 if is_diagonal else len(high), step):
            rows = low[row_start : row_start + step]
            columns = high[col_start : col_start + step]
            rows = rows[
                row_upper_bounds(take_rows(rows), take_rows(columns)) >= threshold
            ]
            if not len(rows):
                continue
            is_candidate = (
                cosine_upper_bounds(take_rows(rows), take_rows(columns)) >= threshold
            )
            left, right = np.nonzero(
                is_candidate & (rows[:, None] > columns)
                if is_diagonal
                else is_candidate
            )
            if len(left):
                yield rows[left], columns[right]


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    quantised = (
        to_matrix(tile["codes"]),
        tile["scale"].to_numpy(),
        tile["error"].to_numpy(),
    )
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _candidates(tile, quantised, threshold):
        is_candidate[left] = is_candidate[right] = True
    return tile.filter(is_candidate)


def _verify_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each ``node`` with a verified link, its link count in this tile and its local component root as ``target``."""
    vectors = to_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _l2_normalise(vectors)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _candidates(tile, quantise(vectors), threshold):
        split = partial(
            np.array_split,
            indices_or_sections=len(left) * unit_vectors.shape[1] // _VALUES_AT_ONCE
            + 1,
        )
        cosines = [
            np.einsum("pd,pd->p", unit_vectors[i], unit_vectors[j])
            for i, j in zip(split(left), split(right))
        ]
        is_match = np.concatenate(cosines) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = find_local_component_roots(len(tile), roots[left], roots[right])[roots]
    return pa.table({"node": nodes, "target": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, first dividing by their maximum absolute value to avoid overflow."""
    values = vectors.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
