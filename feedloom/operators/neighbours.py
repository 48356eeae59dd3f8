"""Cosine nearest-neighbour search over rows with a unique ``id`` and a valid ``vector``.

Spark partitions the rows into bounded blocks, NumPy scores each block, and each task emits only the top
matches per query. Exact and approximate search both return ``id``, ``position``, ``neighbour_id`` and ``similarity``.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedloom.functions.arrays import unit
from feedloom.operators import kernels
from feedloom.operators.frames import create_small_dataframe
from feedloom.operators.joins import lookup_join
from feedloom.operators.splits import SEED, draw
from feedloom.storage.folders import (
    ChunkedStagingArea,
    materialize,
    short_lived_shuffles,
)

BLOCK_ROWS = 20_000

_MATCHES_SCHEMA = "id bigint, matches array<bigint>, similarities array<double>"
_SAMPLE_PER_CENTRE = 64
_ASSIGNMENT_BEAM_WIDTH = 4
_N_TUNING_QUERIES = 400
_ACCEPTABLE_MATCHES_PER_NEIGHBOUR = 4
_BOUNDARY_LOSS_SHARE = 1 / 3
_UNFILED_PARTS, _FILED_PARTS = 3, 8
_WAVE_SHUFFLE_FRACTION = 0.4
_ROWS_ASSIGNED_PER_TASK = 300_000
_PROBES_PER_TASK = 4_000_000


class _Index(NamedTuple):
    """Cell and region codebooks, with the tuned search parameters.

    Each query probes ``probes`` cells. A row is a candidate in those of its ``spread`` nearest regions that are at most
    ``margin`` farther away than its primary region, so only rows near a boundary are replicated.
    """

    cells: list[np.ndarray]
    regions: list[np.ndarray]
    probes: int
    spread: int
    margin: float


class _Block(NamedTuple):
    """The subset of a region's queries handled by one task. ``n_rows`` counts both queries and candidates."""

    region: int
    number: int
    n_blocks: int
    n_rows: int


def exact_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``k`` corpus rows most similar to each query, breaking ties by lowest id.

    If the queries fit in one block, they are broadcast and the corpus is scanned without being shuffled.
    Otherwise both sides are shuffled and compared block by block.
    """
    return _rank_matches(
        _exact_matches(
            materialize(_unit_vectors(queries)), _unit_vectors(corpus), k, block_rows
        ),
        k,
    )


def approximate_neighbours(
    df: DataFrame,
    k: int = 10,
    cell_rows: int = 1_500,
    max_centres: int = 1_024,
    quality: float = 0.95,
    tolerance: float = 0.01,
    region_rows: int = 50_000,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours of each row, excluding itself, with their true cosine similarity.

    A residual quantizer (Chen, Guan and Wang, 2010) partitions the space into cells of about
    ``cell_rows`` rows; three codebooks of ``max_centres`` centroids are enough for a billion cells. Each row is
    assigned to its nearest cell and probes several. To avoid shuffling it to every probed cell, a
    coarser quantizer defines regions of about ``region_rows`` rows: a row is a query in its nearest region
    only, and a candidate in a few. The numbers of cells and regions are tuned on a sample against exact
    search, so that a fraction ``quality`` of the results is within ``tolerance`` of the true ``k``-th
    highest similarity. Queries whose cells contain too few candidates fall back to exact search.

    Regions are searched in sequential batches (waves). Disk usage is limited to one copy of the vectors
    still needed, encoded by ``kernels.pack``, the results so far, and the shuffle files of a single wave.
    """
    spark = df.sparkSession
    unassigned = ChunkedStagingArea(spark)
    assigned = ChunkedStagingArea(spark)
    results = ChunkedStagingArea(spark)
    packed = arrow_udf(kernels.pack, "binary")(
        col("vector").cast("array<double>")
    ).alias("vector")
    with short_lived_shuffles(spark):
        unassigned.add(
            df.select(col("id").cast("bigint"), packed),
            pmod(F.hash("id"), _UNFILED_PARTS),
        )
        points = unassigned.read()
        n_rows = points.count()
        if n_rows < 2:
            return _rank_matches(spark.createDataFrame([], _MATCHES_SCHEMA), k)
        k = min(k, n_rows - 1)
        cell_codebooks = _fit_codebooks(points, n_rows, cell_rows, max_centres)
        region_codebooks = _fit_codebooks(points, n_rows, region_rows, max_centres)
        flagged = _flag_excess_duplicates(points, k + 1)
        ground_truth = _build_ground_truth(
            _shuffled_sample(points, n_rows, _N_TUNING_QUERIES, "trials"),
            _drop_excess_duplicates(flagged),
            k,
            tolerance,
        )
        index = _tune_index(ground_truth, cell_codebooks, region_codebooks, k, quality)

        # Partition rows by the last region that needs them, so they can be deleted once it has been searched.
        regions_per_part = math.ceil(
            math.prod(map(len, region_codebooks)) / _FILED_PARTS
        )
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / _UNFILED_PARTS / _ROWS_ASSIGNED_PER_TASK),
        )
        for part in range(_UNFILED_PARTS):
            chunk = flagged.where(col("part") == part).coalesce(n_tasks)
            assigned.add(
                _assign_cells_and_regions(chunk, index),
                array_max("regions") / regions_per_part,
            )
            unassigned.discard(part)
        underfilled = materialize(_find_underfilled_queries(assigned.read(), index, k))
        exact = (
            None
            if underfilled.isEmpty()
            else materialize(
                _exact_neighbours_excluding_self(
                    underfilled, _drop_excess_duplicates(assigned.read()), k
                )
            )
        )
        max_queries = min(2 * region_rows, math.ceil(_PROBES_PER_TASK / index.probes))
        for wave_number, wave in enumerate(
            _plan_waves(assigned.read(), n_rows, max_queries)
        ):
            for part in range(wave[0].region // regions_per_part):
                assigned.discard(part)
            results.add(_search_wave(assigned.read(), wave, index, k), lit(wave_number))
        for part in range(_FILED_PARTS):
            assigned.discard(part)
    pairs = results.read().select(
        "id", posexplode(arrays_zip("matches", "similarities"))
    )
    approximate = pairs.selectExpr(
        "id",
        "pos + 1 AS position",
        "col.matches neighbour_id",
        "col.similarities similarity",
    )
    return (
        approximate
        if exact is None
        else _replace_matches(approximate, underfilled, exact)
    )


def _fit_codebooks(
    points: DataFrame, n_rows: int, cell_rows: int, max_centres: int
) -> list[np.ndarray]:
    """Fit a residual quantizer on a bounded sample, targeting about ``cell_rows`` rows per cell.

    The first codebook is sorted by descending cluster size.
    """
    n_cells = math.ceil(n_rows / cell_rows)
    n_levels = max(math.ceil(math.log(n_cells, max_centres)), 1)
    n_centres = math.ceil(n_cells ** (1 / n_levels))
    sample_df = _shuffled_sample(
        points, n_rows, min(n_cells, max_centres) * _SAMPLE_PER_CENTRE, "codebooks"
    )
    sample = kernels.to_unit_matrix(sample_df.toArrow()["vector"])
    first_codebook, *residual_codebooks = kernels.train_codebooks(
        sample, n_centres, n_levels
    )
    cluster_sizes = np.bincount(
        kernels.nearest_cells(sample, [first_codebook], 1)[:, 0],
        minlength=len(first_codebook),
    )
    return [
        first_codebook[np.argsort(-cluster_sizes, kind="stable")],
        *residual_codebooks,
    ]


def _assignment_beam_width(codebooks: list[np.ndarray]) -> int:
    """Return the beam width used to assign a row to its primary cell."""
    return _ASSIGNMENT_BEAM_WIDTH ** (len(codebooks) - 1)


def _build_ground_truth(
    queries: DataFrame, corpus: DataFrame, k: int, tolerance: float
) -> pa.Table:
    """Pair each tuning query's ``id`` and ``vector`` with the vector of each acceptable neighbour, as ``answer``."""
    queries = materialize(queries)
    top_matches = _exact_neighbours_excluding_self(
        queries, corpus, _ACCEPTABLE_MATCHES_PER_NEIGHBOUR * k
    )
    kth_best = F.min(when(col("position") <= k, col("similarity"))).over(
        Window.partitionBy("id")
    )
    acceptable = top_matches.withColumn("floor", kth_best - tolerance).where(
        col("similarity") >= col("floor")
    )
    neighbours = corpus.selectExpr("id AS neighbour_id", "vector AS answer").join(
        broadcast(acceptable), "neighbour_id"
    )
    return (
        neighbours.join(broadcast(queries), "id")
        .select("id", "vector", "answer")
        .toArrow()
    )


def _tune_index(
    ground_truth: pa.Table,
    cell_codebooks: list[np.ndarray],
    region_codebooks: list[np.ndarray],
    k: int,
    quality: float,
) -> _Index:
    """Choose roughly the fewest regions and probes that reach a recall@k of ``quality`` on the ground truth.

    Region boundaries may use ``_BOUNDARY_LOSS_SHARE`` of the allowed recall loss; cell probing uses the remainder.
    """
    _, first_indices, query_indices = np.unique(
        ground_truth["id"].to_numpy(), return_index=True, return_inverse=True
    )
    queries = kernels.to_unit_matrix(ground_truth["vector"])[first_indices]
    neighbours = kernels.to_unit_matrix(ground_truth["answer"])
    query_regions = kernels.nearest_cells(
        queries, region_codebooks, _assignment_beam_width(region_codebooks)
    )[query_indices, :1]
    neighbour_cells = kernels.nearest_cells(
        neighbours, cell_codebooks, _assignment_beam_width(cell_codebooks)
    )[:, :1]
    max_hits = np.minimum(np.bincount(query_indices), k).sum()

    def meets_recall_target(hits: np.ndarray, loss_share: float) -> bool:
        return (
            np.minimum(np.bincount(query_indices, hits), k).sum()
            >= (1 - loss_share * (1 - quality)) * max_hits
        )

    def find_min_count(
        get_hits: Callable[[int], np.ndarray],
        codebooks: list[np.ndarray],
        loss_share: float,
    ) -> int:
        count = 1
        while count < math.prod(map(len, codebooks)) and not meets_recall_target(
            get_hits(count), loss_share
        ):
            count = math.ceil(1.25 * count)
        return count

    def get_neighbour_regions(count: int) -> np.ndarray:
        return kernels.primary_and_nearest_cells(
            neighbours,
            region_codebooks,
            _assignment_beam_width(region_codebooks),
            count,
        )

    def is_probed(count: int) -> np.ndarray:
        return (
            kernels.nearest_cells(queries, cell_codebooks, count)[query_indices]
            == neighbour_cells
        ).any(axis=1)

    spread = find_min_count(
        lambda count: (get_neighbour_regions(count) == query_regions).any(axis=1),
        region_codebooks,
        _BOUNDARY_LOSS_SHARE / 2,
    )
    neighbour_regions = get_neighbour_regions(spread)
    required_margins = (
        np.where(
            neighbour_regions == query_regions,
            kernels.cell_distance_margins(
                neighbours, region_codebooks, neighbour_regions
            ),
            np.inf,
        )
        .min(axis=1)
        .clip(0)
    )
    sorted_margins = np.sort(required_margins)
    margin = sorted_margins[
        bisect_left(
            sorted_margins[:-1],
            True,
            key=lambda margin: meets_recall_target(
                required_margins <= margin, _BOUNDARY_LOSS_SHARE
            ),
        )
    ]
    n_probes = find_min_count(
        lambda count: (required_margins <= margin) & is_probed(count), cell_codebooks, 1
    )
    return _Index(cell_codebooks, region_codebooks, n_probes, spread, margin)


def _assign_cells_and_regions(points: DataFrame, index: _Index) -> DataFrame:
    """Add each point's ``cell`` and the ``regions`` where it is a candidate. It is a query in the first region only."""
    cell_codebooks, region_codebooks, _, spread, margin = index
    cell_beam = _assignment_beam_width(cell_codebooks)
    region_beam = _assignment_beam_width(region_codebooks)

    @arrow_udf("cell bigint, regions array<bigint>")
    def assign_vectors(vectors: pa.Array) -> pa.Array:
        matrix = kernels.to_unit_matrix(vectors)
        cell = kernels.nearest_cells(matrix, cell_codebooks, cell_beam)[:, 0]
        nearest_regions = kernels.primary_and_nearest_cells(
            matrix, region_codebooks, region_beam, spread
        )
        within_margin = (
            kernels.cell_distance_margins(matrix, region_codebooks, nearest_regions)
            <= margin
        )
        regions = pa.ListArray.from_arrays(
            np.append(0, within_margin.sum(axis=1).cumsum()),
            nearest_regions[within_margin],
        )
        return pa.StructArray.from_arrays([cell, regions], ["cell", "regions"])

    return points.select(
        "id", "vector", "is_spare", inline(array(assign_vectors("vector")))
    )


def _find_underfilled_queries(assigned: DataFrame, index: _Index, k: int) -> DataFrame:
    """Return the queries that may get fewer than ``k`` neighbours.

    Their probed cells contain at most ``k`` candidates in their region, possibly including the query itself.
    """
    cell_codebooks = index.cells
    n_probes = index.probes
    beam_width = _assignment_beam_width(index.cells)

    @arrow_udf("array<bigint>")
    def get_probed_cells(vectors: pa.Array) -> pa.Array:
        return kernels.to_list_array(
            kernels.primary_and_nearest_cells(
                kernels.to_unit_matrix(vectors), cell_codebooks, beam_width, n_probes
            )
        )

    candidates = assigned.where(~col("is_spare")).select(
        explode("regions").alias("region"), "cell"
    )
    queries = assigned.select("id", "vector", col("regions")[0].alias("region"), "cell")
    members = candidates.withColumn("offer", lit(1)).union(
        queries.select("region", "cell", lit(0))
    )
    join_key = struct("region", "cell").alias("place")
    cell_sizes = materialize(
        members.groupBy("region", "cell")
        .agg(F.sum("offer").alias("size"))
        .select(join_key, "size")
    )
    small_cell_queries = lookup_join(
        queries.select("*", join_key),
        cell_sizes.where(col("size") <= k),
        "place",
        ["id"],
        "inner",
    )
    probes = small_cell_queries.withColumn(
        "cell", explode(get_probed_cells("vector"))
    ).select("id", "vector", join_key)
    candidate_counts = (
        probes.join(cell_sizes, "place")
        .groupBy("id", "vector")
        .agg(F.sum("size").alias("size"))
    )
    return candidate_counts.where(col("size") <= k).drop("size")


def _plan_waves(
    assigned: DataFrame, n_rows: int, max_queries: int
) -> list[list[_Block]]:
    """Split each region into blocks and group the blocks into waves, in region order.

    Each wave shuffles up to ``_WAVE_SHUFFLE_FRACTION`` of ``n_rows``, or more if needed to keep all cores busy.
    """
    n_cores = assigned.sparkSession.sparkContext.defaultParallelism
    max_queries = min(max_queries, math.ceil(n_rows / n_cores))
    members = assigned.select("is_spare", posexplode("regions").alias("rank", "region"))
    region_sizes = members.groupBy("region").agg(
        count_if(col("rank") == 0), count_if(~col("is_spare"))
    )
    waves, wave_rows = [[]], 0
    for region, n_queries, n_candidates in sorted(region_sizes.collect()):
        n_blocks = math.ceil(n_queries / max_queries)
        for block_number in range(n_blocks):
            block = _Block(
                region, block_number, n_blocks, n_queries // n_blocks + n_candidates
            )
            wave_rows += block.n_rows
            if (
                wave_rows > _WAVE_SHUFFLE_FRACTION * n_rows
                and len(waves[-1]) >= n_cores
            ):
                waves.append([])
                wave_rows = block.n_rows
            waves[-1].append(block)
    return waves


def _search_wave(
    assigned: DataFrame, wave: list[_Block], index: _Index, k: int
) -> DataFrame:
    """Find the top ``k`` neighbours of each query in a wave. Each block runs as one task, largest first."""
    tasks = [
        (task_id, *block)
        for task_id, block in enumerate(sorted(wave, key=lambda block: -block.n_rows))
    ]
    blocks = create_small_dataframe(
        assigned.sparkSession,
        tasks,
        "task int, region bigint, number int, n_blocks int, n_rows bigint",
    )
    members = assigned.select("*", posexplode("regions").alias("rank", "region")).join(
        broadcast(blocks), "region"
    )
    is_query = (col("rank") == 0) & (
        pmod(xxhash64("id"), col("n_blocks")) == col("number")
    )
    cell_or_query_marker = explode(
        array(when(is_query, -1), when(~col("is_spare"), col("cell")))
    ).alias("cell")
    task_rows = members.select(
        "task", "id", "vector", col("cell").alias("home"), cell_or_query_marker
    ).dropna(subset="cell")
    cell_codebooks = index.cells
    n_probes = index.probes

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernels.search_probed_cells(
            batches, cell_codebooks, n_probes, k, BLOCK_ROWS
        )

    return (
        task_rows.repartitionById(len(wave), "task")
        .sortWithinPartitions("cell", "id")
        .mapInArrow(search_partition, _MATCHES_SCHEMA)
    )


def _replace_matches(
    matches: DataFrame, queries: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace the matches of the given ``queries`` with ``replacements``."""
    flagged = lookup_join(
        matches, queries.select("id", lit(True).alias("replaced")), "id", ["position"]
    )
    return (
        flagged.where(col("replaced").isNull())
        .drop("replaced")
        .unionByName(replacements)
    )


def _unit_vectors(df: DataFrame) -> DataFrame:
    return df.select(col("id").cast("bigint"), unit(col("vector")).alias("vector"))


def _shuffled_sample(points: DataFrame, n_rows: int, size: int, salt: str) -> DataFrame:
    random_value = draw("id", salt, SEED)
    return (
        points.where(random_value < 2 * size / n_rows)
        .orderBy(random_value, "id")
        .limit(size)
    )


def _exact_neighbours_excluding_self(
    queries: DataFrame, corpus: DataFrame, k: int
) -> DataFrame:
    return _rank_matches(_exact_matches(queries, corpus, k + 1), k, without_self=True)


def _rank_matches(matches: DataFrame, k: int, without_self: bool = False) -> DataFrame:
    """Merge each query's match lists and keep the top ``k``. Spark also applies the limit before the shuffle."""
    pairs = matches.select(
        "id",
        inline(arrays_zip("matches", "similarities")).alias(
            "neighbour_id", "similarity"
        ),
    )
    if without_self:
        pairs = pairs.where(col("id") != col("neighbour_id"))
    position = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbour_id")
    )
    return pairs.select(
        "id", position.alias("position"), "neighbour_id", "similarity"
    ).where(col("position") <= k)


def _exact_matches(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches per corpus block. ``queries`` should already be materialized."""
    if not 0 < queries.count() <= block_rows:
        cell = lit(0).cast("bigint")
        return _search_cells(
            queries.withColumn("cell", cell),
            corpus.withColumn("cell", cell),
            k,
            block_rows,
        )
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from kernels.find_top_k_matches(
                broadcast_queries.value, pa.table(batch), k
            ).to_batches()

    return corpus.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _flag_excess_duplicates(points: DataFrame, max_copies: int) -> DataFrame:
    """Set ``is_spare`` on all but the first ``max_copies`` copies of a vector, since no search can return more."""
    hashed = points.withColumn("fingerprint", xxhash64("vector"))
    # Spark also applies the rank limit before the shuffle, so heavily duplicated vectors do not cause skew.
    copy_number = row_number().over(Window.partitionBy("fingerprint").orderBy("id"))
    numbered = hashed.select(
        "fingerprint", col("id").alias("last_useful"), copy_number.alias("copy")
    )
    cutoffs = materialize(numbered.where(col("copy") == max_copies))
    is_excess = coalesce(col("id") > col("last_useful"), lit(False))
    return lookup_join(hashed, cutoffs, "fingerprint", ["id"]).select(
        *points.columns, is_excess.alias("is_spare")
    )


def _drop_excess_duplicates(flagged: DataFrame) -> DataFrame:
    return flagged.where(~col("is_spare")).select("id", "vector")


def _search_cells(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches per corpus block in its ``cell``.

    In large cells, both queries and corpus are split into blocks, and each pair of blocks is a separate group.
    """
    block_cols = ("query_block", "corpus_block")
    members = queries.select("cell", lit(block_cols[0]).alias("side")).union(
        corpus.select("cell", lit(block_cols[1]))
    )

    def count_blocks(side: str) -> Column:
        return greatest(ceil(count_if(col("side") == side) / block_rows), lit(1)).alias(
            side
        )

    large_cells = materialize(
        members.groupBy("cell")
        .agg(*map(count_blocks, block_cols))
        .where(greatest(*block_cols) > 1)
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased = df.select(
            *[col(name).alias(name) for name in ("cell", "id", "vector")]
        )
        with_block_counts = lookup_join(aliased, large_cells, "cell", ["id"]).fillna(
            1, list(block_cols)
        )
        bucketed = with_block_counts.withColumn(
            block_col, pmod(xxhash64("id"), col(block_col))
        )
        return bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
        ).groupBy("cell", *block_cols)

    def search_block_pair(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return (
            kernels.find_top_k_matches(query_block, corpus_block, k)
            if query_block.num_rows and corpus_block.num_rows
            else pa.table({})
        )

    return (
        group_by_block_pair(queries, *block_cols)
        .cogroup(group_by_block_pair(corpus, *reversed(block_cols)))
        .applyInArrow(search_block_pair, _MATCHES_SCHEMA)
    )
