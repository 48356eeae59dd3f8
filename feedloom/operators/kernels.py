"""NumPy kernels for the vector operators. Each processes one bounded block of rows."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SCORES_PER_BLOCK = 2**18
_ROW_BITS, _SCORE_BITS = 22, 40
_RUN_LENGTH = 16
_BLOCKS_PER_MERGE = 4
_COSINE_SENTINEL = -1.5
_PACKED_BYTES, _PACKED_SCALE = 5, 2**39 - 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack(vectors: pa.Array) -> pa.Array:
    """Normalize vectors and quantize to bytes, 40 bits per component. Cosine error is under 2e-12 * sqrt(dimensions)."""
    matrix = to_matrix(vectors)
    quantized = np.rint(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * _PACKED_SCALE
    ).astype("<i8")
    packed = quantized.view(np.uint8).reshape(-1, 8)[:, :_PACKED_BYTES].copy()
    row_type = pa.binary(matrix.shape[1] * _PACKED_BYTES)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(packed)]
    ).cast(pa.binary())


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of unit vectors, stored as lists or encoded by ``pack``, to matrix rows."""
    if pa.types.is_nested(vectors.type):
        return to_matrix(vectors)
    # Read each component as an int64 with its preceding bytes; the arithmetic shift drops them and keeps the sign.
    n_pad_bytes = 8 - _PACKED_BYTES
    packed = b"".join([bytes(n_pad_bytes), *vectors.to_numpy(zero_copy_only=False)])
    quantized = (
        np.ndarray(len(packed) // _PACKED_BYTES, "<i8", packed, strides=_PACKED_BYTES)
        >> 8 * n_pad_bytes
    )
    return (quantized / _PACKED_SCALE).reshape(len(vectors), -1)


def mean_word_vectors(
    texts: pa.Array, lexicon: pa.Table, dimensions: int
) -> pa.StructArray:
    """Return each tokenized text's count of in-vocabulary words (``n_known``) and their mean ``vector``."""
    word_indices = pc.index_in(pc.list_flatten(texts), lexicon["word"])
    text_indices = (
        pc.list_parent_indices(texts).filter(word_indices.is_valid()).to_numpy()
    )
    word_indices = word_indices.drop_null().to_numpy().astype(np.intp)
    vectors = pc.list_flatten(lexicon["vector"]).to_numpy().reshape(-1, dimensions)
    sums = np.column_stack(
        [
            np.bincount(text_indices, values[word_indices], len(texts))
            for values in vectors.T
        ]
    )
    n_known = np.bincount(text_indices, minlength=len(texts)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [n_known, to_list_array(sums / np.maximum(n_known, 1)[:, None])],
        ["n_known", "vector"],
    )


def find_top_k_matches(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return each query's ``id`` with its top ``k`` ``matches`` and ``similarities``, in no particular order.

    Both tables have an ``id`` and a unit ``vector``. Ties are broken by lowest ``id``. The top matches must
    lie in the ``k`` runs of corpus rows with the highest maximum score, so only those runs are fully ranked.
    """
    corpus = corpus.sort_by([("id", "descending")])
    corpus_vectors = to_unit_matrix(corpus["vector"])
    n_runs = -(-corpus.num_rows // _RUN_LENGTH)
    top_rows, similarities = [], []
    for block in _split_into_blocks(
        to_unit_matrix(queries["vector"]), len(corpus_vectors)
    ):
        scores = np.empty((n_runs * _RUN_LENGTH, len(block)))
        query_indices = np.arange(len(block))[:, None]
        np.matmul(corpus_vectors, block.T, out=scores[: len(corpus_vectors)])
        scores[len(corpus_vectors) :] = _COSINE_SENTINEL
        top_runs = _top_k_ids(
            scores.reshape(n_runs, _RUN_LENGTH, -1).max(axis=1).T, np.arange(n_runs), k
        )
        candidates = (
            top_runs[:, :, None] * _RUN_LENGTH + np.arange(_RUN_LENGTH)
        ).reshape(len(block), -1)
        top_rows.append(
            _top_k_ids(
                scores.take(candidates * len(block) + query_indices),
                candidates,
                min(k, len(corpus_vectors)),
            )
        )
        similarities.append(
            np.einsum("qd,qkd->qk", block, corpus_vectors[top_rows[-1]])
        )
    matches = corpus["id"].to_numpy()[np.vstack(top_rows)]
    return pa.table(
        {
            "id": queries["id"],
            "matches": to_list_array(matches),
            "similarities": to_list_array(np.vstack(similarities)),
        }
    )


def search_probed_cells(
    batches: Iterable[pa.RecordBatch],
    codebooks: Sequence[np.ndarray],
    n_probes: int,
    k: int,
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``id`` with the top ``k`` ``matches`` and ``similarities`` in its probed cells, best first.

    Input rows have an ``id`` and a unit ``vector`` and are sorted by ``cell`` and ``id``. Queries come first, with
    ``cell`` -1 and a primary cell (``home``) that is always probed. Only the queries are held in memory; the corpus
    is streamed. Self-matches are excluded.
    """
    chunks = _iter_cell_chunks(batches, max_rows)
    cell, queries = next(chunks, (0, None))
    if cell >= 0:
        return
    query_ids, (query_vectors, probe_keys) = queries["id"].to_numpy(), _plan_probes(
        queries, codebooks, n_probes
    )
    matches = np.zeros((len(query_ids), k), np.int64)
    similarities = np.full((len(query_ids), k), _COSINE_SENTINEL)
    for cell, chunk in chunks:
        query_indices = probe_keys[
            slice(
                *probe_keys.searchsorted(
                    [cell * len(query_ids), (cell + 1) * len(query_ids)]
                )
            )
        ] % len(query_ids)
        if not len(query_indices):
            continue
        corpus_vectors = to_unit_matrix(chunk["vector"])
        corpus_ids = chunk["id"].to_numpy()
        for block, rows, cosines in _iter_top_candidates(
            query_vectors, query_indices, corpus_vectors, similarities[:, 0], k + 1
        ):
            cosines[corpus_ids[rows] == query_ids[block, None]] = _COSINE_SENTINEL
            neighbours = np.hstack([matches[block], corpus_ids[rows]])
            cosines = np.hstack([similarities[block], cosines])
            top_k = (
                np.arange(len(block))[:, None],
                cosines.argsort(kind="stable")[:, -k:],
            )
            matches[block], similarities[block] = neighbours[top_k], cosines[top_k]
    neighbours = pa.table(
        {
            "id": query_ids,
            "matches": to_list_array(matches[:, ::-1]),
            "similarities": to_list_array(similarities[:, ::-1]),
        }
    )
    yield from neighbours.to_batches(max_rows)


def train_codebooks(
    sample: np.ndarray, n_centroids: int, n_levels: int, n_iterations: int = 10
) -> list[np.ndarray]:
    """Train residual quantization codebooks by running k-means on a shuffled sample, then on each level's residuals."""
    codebooks = []
    for _ in range(n_levels):
        centroids = np.unique(sample[:n_centroids], axis=0)
        for _ in range(n_iterations):
            assignments = nearest_cells(sample, [centroids], 1)[:, 0]
            cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
            sums = np.column_stack(
                [
                    np.bincount(assignments, values, len(centroids))
                    for values in sample.T
                ]
            )
            centroids = np.divide(
                sums, cluster_sizes, out=centroids, where=cluster_sizes > 0
            )
        codebooks.append(centroids)
        sample = sample - centroids[nearest_cells(sample, [centroids], 1)[:, 0]]
    return codebooks


def nearest_cells(
    vectors: np.ndarray, codebooks: Sequence[np.ndarray], k: int
) -> np.ndarray:
    """Return the ids of each vector's approximate ``k`` nearest cells, nearest first, using beam search.

    A cell combines one centroid from each codebook, and its own centroid is their sum.
    """
    results = []
    for block in _split_into_blocks(vectors, k * len(codebooks[0])):
        residuals = block[:, None, :]
        cells = np.zeros((len(block), 1), np.int64)
        row_indices = np.arange(len(block))[:, None]
        for centroids in codebooks:
            flat = residuals.reshape(-1, residuals.shape[2])
            distances = (
                (flat**2).sum(axis=1, keepdims=True)
                - 2 * flat @ centroids.T
                + (centroids**2).sum(axis=1)
            )
            parent, child = np.divmod(
                _bottom_k_indices(distances.reshape(len(block), -1), k), len(centroids)
            )
            residuals = residuals[row_indices, parent] - centroids[child]
            cells = cells[row_indices, parent] * len(centroids) + child
        results.append(cells)
    return np.vstack(results)


def primary_and_nearest_cells(
    vectors: np.ndarray, codebooks: Sequence[np.ndarray], beam_width: int, k: int
) -> np.ndarray:
    """Like ``nearest_cells``, but select the first (primary) cell using ``beam_width``, independently of ``k``."""
    return _prepend_primary_cells(
        nearest_cells(vectors, codebooks, beam_width)[:, :1],
        nearest_cells(vectors, codebooks, k),
    )


def cell_distance_margins(
    vectors: np.ndarray, codebooks: Sequence[np.ndarray], cells: np.ndarray
) -> np.ndarray:
    """Return each vector's squared distance to each of its cells, minus its squared distance to the first."""
    codes = np.unravel_index(cells.ravel(), [len(centroids) for centroids in codebooks])
    cell_centroids = sum(
        centroids[code.reshape(cells.shape)]
        for centroids, code in zip(codebooks, codes)
    )
    distances = np.einsum(
        "vcd,vcd->vc", cell_centroids, cell_centroids
    ) - 2 * np.einsum("vcd,vd->vc", cell_centroids, vectors)
    return distances - distances[:, :1]


def scatter_product(batch: pa.RecordBatch, directions: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ direction`` per direction, where ``X`` is the sparse matrix of ``indices`` and ``values``."""
    col_indices, values = (
        pc.list_flatten(batch[name]).to_numpy() for name in ("indices", "values")
    )
    col_indices = col_indices.astype(np.intp)
    row_indices = pc.list_parent_indices(batch["indices"]).to_numpy()
    products = np.empty_like(directions)
    for i, direction in enumerate(directions):
        projections = np.bincount(
            row_indices, values * direction[col_indices], minlength=batch.num_rows
        )
        products[i] = np.bincount(
            col_indices, values * projections[row_indices], minlength=len(direction)
        )
    return products


def _prepend_primary_cells(primary_cells: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Put each row's primary cell first, dropping the last cell if the primary was not already in the row."""
    other_cells = np.take_along_axis(
        cells, (cells == primary_cells).argsort(kind="stable"), 1
    )
    return np.hstack([primary_cells, other_cells[:, :-1]])


def _iter_cell_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(cell, rows)`` chunks of at most ``max_rows`` from sorted batches. Negative cells are not split."""
    runs = (
        (cell, batch.slice(start, length))
        for batch in batches
        for cell, start, length in zip(
            *np.unique(batch["cell"].to_numpy(), return_index=True, return_counts=True)
        )
    )
    for cell, cell_runs in groupby(runs, lambda run: run[0]):
        buffered_batches = []
        for _, run in cell_runs:
            rows = pa.Table.from_batches([*buffered_batches, run])
            while cell >= 0 and len(rows) > max_rows:
                yield cell, rows[:max_rows]
                rows = rows[max_rows:]
            buffered_batches = rows.to_batches()
        yield cell, rows


def _plan_probes(
    queries: pa.Table, codebooks: Sequence[np.ndarray], n_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query vectors and sorted probe keys, each encoded as ``cell * len(queries) + query_index``."""
    query_vectors, probe_keys, offset = [], [], 0
    for batch in filter(len, queries.to_batches(_MAX_SCORES_PER_BLOCK // n_probes + 1)):
        query_vectors.append(to_unit_matrix(batch["vector"]))
        cells = _prepend_primary_cells(
            batch["home"].to_numpy()[:, None],
            nearest_cells(query_vectors[-1], codebooks, n_probes),
        )
        probe_keys.append(
            cells * len(queries) + np.arange(offset, offset + len(batch))[:, None]
        )
        offset += len(batch)
    probe_keys = np.concatenate(probe_keys, axis=None)
    probe_keys.sort()
    return np.vstack(query_vectors), probe_keys


def _iter_top_candidates(
    query_vectors: np.ndarray,
    query_indices: np.ndarray,
    corpus_vectors: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of query indices with the top ``k`` corpus rows meeting each query's threshold, and their cosines.

    Ties are broken by lowest row index. Each query's rows are in ascending order, with cosines padded by
    ``_COSINE_SENTINEL``.
    """
    corpus_f32 = corpus_vectors.astype(np.float32)
    for block in _split_into_blocks(
        query_indices, len(corpus_vectors) // _BLOCKS_PER_MERGE + k
    ):
        block_vectors = query_vectors[block]
        query_rows, corpus_rows = _find_candidate_pairs(
            block_vectors.astype(np.float32),
            corpus_f32,
            thresholds[block].astype(np.float32),
            k,
        )
        if not len(corpus_rows):
            continue
        matched_queries, candidate_counts = np.unique(query_rows, return_counts=True)
        valid_mask = np.arange(candidate_counts.max()) < candidate_counts[:, None]
        candidates = np.zeros(valid_mask.shape, np.intp)
        cosines = np.full(valid_mask.shape, _COSINE_SENTINEL)
        pairs = zip(
            _split_into_blocks(query_rows, corpus_vectors.shape[1]),
            _split_into_blocks(corpus_rows, corpus_vectors.shape[1]),
        )
        candidates[valid_mask] = corpus_rows
        cosines[valid_mask] = np.concatenate(
            [
                np.einsum("pd,pd->p", block_vectors[left], corpus_vectors[right])
                for left, right in pairs
            ]
        )
        if (width := valid_mask.shape[1]) > k:
            top_k = np.sort(width - 1 - _top_k_ids(cosines, np.arange(width)[::-1], k))
            candidates = np.take_along_axis(candidates, top_k, 1)
            cosines = np.take_along_axis(cosines, top_k, 1)
        yield block[matched_queries], candidates, cosines


def _find_candidate_pairs(
    query_vectors: np.ndarray,
    corpus_vectors: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return sorted (query, corpus row) index pairs that may meet the query's threshold and rank in its top ``k``.

    Scores are computed in float32, so a row is pruned only if it misses by more than the rounding error.
    """
    n_runs = -(-len(corpus_vectors) // _RUN_LENGTH)
    tolerance = 2 * (corpus_vectors.shape[1] + 1) * np.finfo(np.float32).eps
    pair_keys = []
    for block in _split_into_blocks(np.arange(len(query_vectors)), len(corpus_vectors)):
        scores = np.empty((n_runs * _RUN_LENGTH, len(block)), np.float32)
        cutoffs = thresholds[block]
        np.matmul(
            corpus_vectors, query_vectors[block].T, out=scores[: len(corpus_vectors)]
        )
        scores[len(corpus_vectors) :] = -np.inf
        run_scores = scores.reshape(_RUN_LENGTH, -1)
        run_maxima = run_scores.max(axis=0).reshape(n_runs, -1)
        if n_runs >= k:
            above_cutoff = run_maxima.max(axis=0) > cutoffs
            cutoffs[above_cutoff] = np.maximum(
                cutoffs[above_cutoff],
                np.partition(run_maxima.T[above_cutoff], -k)[:, -k],
            )
        cutoffs -= tolerance
        candidate_runs = np.flatnonzero(run_maxima >= cutoffs)
        offsets, hits = np.nonzero(
            run_scores.take(candidate_runs, axis=1)
            >= cutoffs[candidate_runs % len(block)]
        )
        run_indices, query_rows = np.divmod(candidate_runs[hits], len(block))
        pair_keys.append(
            block[query_rows] * len(corpus_vectors) + offsets * n_runs + run_indices
        )
    return np.divmod(np.sort(np.concatenate(pair_keys)), len(corpus_vectors))


def _split_into_blocks(rows: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    """Split rows into blocks whose scores fit in the CPU cache."""
    return np.array_split(
        rows, min(len(rows), len(rows) * scores_per_row // _MAX_SCORES_PER_BLOCK + 1)
    )


def _top_k_ids(cosines: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the ids of the ``k`` highest cosines in each row, breaking ties by highest id."""
    # Pack the id into the low bits so a single integer key sorts by cosine, then by id.
    sort_keys = (cosines * 2.0**_SCORE_BITS).astype(
        np.int64, order="C"
    ) << _ROW_BITS | ids
    k = min(k, sort_keys.shape[1])
    return np.partition(sort_keys, -k)[:, -k:] & (2**_ROW_BITS - 1)


def _bottom_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, in ascending order of value."""
    if k == 1:
        return values.argmin(axis=1, keepdims=True)
    col_indices = np.argpartition(values, min(k, values.shape[1]) - 1)[:, :k]
    return np.take_along_axis(
        col_indices,
        np.take_along_axis(values, col_indices, 1).argsort(kind="stable"),
        1,
    )
