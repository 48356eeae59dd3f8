"""Deterministic random sampling and dataset splits.

Each random value is a hash of the row's unique key and a seed. Unlike ``rand`` or ``randomSplit``,
it does not depend on partitioning or row order, so results are stable across reruns and task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64

from feedloom.operators.ranking import top_ranked
from feedloom.storage.folders import stage_with_count

SEED = 42
TRAIN = "train"
RATIOS = {TRAIN: 0.8, "validation": 0.1, "test": 0.1}
FIXED_SIZES = {"test": 1_000, "dev": 500, "weak_train": 10_000}


def draw(key: str, salt: str, seed: int) -> Column:
    """Hash ``key`` to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)


def sample(rows: DataFrame, key: str, fraction: float, seed: int = SEED) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return rows.where(draw(key, "sample", seed) < fraction)


def with_ratio_split(
    rows: DataFrame, key: str, ratios: Mapping[str, float] = RATIOS, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, assigning each name in ``ratios`` with probability proportional to its weight."""
    random_value = draw(key, "ratio split", seed) * sum(ratios.values())
    *thresholds, (last_split, _) = zip(ratios, accumulate(ratios.values()))
    return rows.withColumn(
        "split",
        coalesce(
            *[when(random_value < end, name) for name, end in thresholds],
            lit(last_split),
        ),
    )


def with_fixed_split(
    rows: DataFrame,
    key: str,
    sizes: Mapping[str, int] = FIXED_SIZES,
    rest: str = TRAIN,
    seed: int = SEED,
    ends: Mapping[str, Row] | None = None,
) -> DataFrame:
    """Add a ``split`` column with random splits of exactly the given sizes, assigning all other rows to ``rest``.

    Each size is capped at an equal share of the table. Splits are filled in ascending hash order,
    so only their boundaries have to be computed, from the few rows with the lowest hashes.
    ``rows`` is read three times; materialize it if it is expensive to compute. If ``ends`` is the result of
    ``compute_split_boundaries`` for a table, ``rows`` is read once and may be any subset of that table.
    """
    if ends is None:
        ends = compute_split_boundaries(rows, key, rows.count(), sizes, seed)
    sort_key = _fixed_split_sort_key(key, seed)
    split_cases = [
        when(
            (sort_key < boundary.lot)
            | ((sort_key == boundary.lot) & (col(key) <= boundary.key)),
            name,
        )
        for name, boundary in ends.items()
    ]
    return rows.withColumn("split", coalesce(*split_cases, lit(rest)))


def compute_split_boundaries(
    rows: DataFrame,
    key: str,
    n_rows: int,
    sizes: Mapping[str, int] = FIXED_SIZES,
    seed: int = SEED,
) -> dict[str, Row]:
    """Return the hash (``lot``) and ``key`` of the last row of each fixed-size split in a table of ``n_rows`` rows.

    ``rows`` only needs to contain the rows selected by ``stage_split_candidates``.
    """
    capped_sizes = {
        name: min(size, n_rows // (len(sizes) + 1)) for name, size in sizes.items()
    }
    split_by_end = {
        end: name
        for (name, size), end in zip(
            capped_sizes.items(), accumulate(capped_sizes.values())
        )
        if size
    }
    hashed_keys = rows.select(
        _fixed_split_sort_key(key, seed).alias("lot"), col(key).alias("key")
    )
    return {
        split_by_end[row.position]: row
        for row in _get_rows_at_positions(hashed_keys, list(split_by_end), n_rows)
    }


def stage_split_candidates(
    rows: DataFrame, key: str, n_rows: int, min_rows: int, seed: int = SEED
) -> tuple[DataFrame, int]:
    """Stage and count the rows with the lowest hashes, which fill the fixed-size splits first.

    The result has ``min_rows`` rows or slightly more, capped at the table's ``n_rows``.
    """
    target_size = _oversampled_size(min_rows)
    while True:
        candidates, n_candidates = stage_with_count(
            rows.where(_fixed_split_sort_key(key, seed) < target_size / max(n_rows, 1))
        )
        if n_candidates >= min_rows or target_size >= n_rows:
            return candidates, n_candidates
        target_size *= 2


def _fixed_split_sort_key(key: str, seed: int) -> Column:
    return draw(key, "fixed split", seed)


def _oversampled_size(min_rows: int) -> float:
    """Return a target sample size that is very unlikely to yield fewer than ``min_rows`` rows."""
    return min_rows + 5 * math.sqrt(min_rows)


def _get_rows_at_positions(
    hashed_keys: DataFrame, positions: list[int], n_rows: int
) -> list:
    """Collect the rows at ``positions`` in hash order, doubling the hash threshold until all are found."""
    found = []
    max_position = max(positions, default=0)
    target_size = _oversampled_size(max_position)
    while len(found) < len(positions):
        ranked = top_ranked(
            hashed_keys.where(col("lot") < target_size / n_rows),
            ["lot", "key"],
            max_position,
        )
        found = sorted(ranked.where(col("position").isin(positions)).collect())
        target_size *= 2
    return found
