"""Joins that handle data skew caused by hot keys or null keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    zeroifnull,
)

from feedloom.functions.arrays import constant_lookup
from feedloom.session import task_count

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 32


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether the DataFrame's size, estimated by serializing it to JSON, is at most ``max_bytes``."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Enrich a fact table using a broadcast join if the lookup table is small enough, otherwise ``salted_join``."""
    if fits_broadcast(lookup, max_bytes):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    salts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    Fact rows with a hot key are salted by a hash of the ``spread_by`` columns, which is deterministic
    across task retries. The matching lookup rows are replicated for every salt, so no match is lost.
    Other keys get a single salt and are not replicated. Null is salted like any key but never matches.
    When joining the same facts repeatedly, pass the result of ``compute_hot_key_salts`` as ``salts``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    salts = compute_hot_key_salts(facts, key) if salts is None else salts
    if not salts:
        return facts.join(lookup, key, how)
    n_salts = coalesce(constant_lookup(salts, "int")(_key_label(key)), lit(1))
    salted_facts_df = facts.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
    replicated_lookup_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts_df.join(replicated_lookup_df, [key, "_salt"], how).drop("_salt")


def compute_hot_key_salts(facts: DataFrame, key: str) -> dict[str, int]:
    """Return a mapping from each hot key, as a string, to its number of salts.

    A key is hot if its row count exceeds half the mean rows per task, and it gets one salt per
    bucket of that size. This limits the result to two hot keys per task, regardless of table size.
    Only the key column is scanned, and only once: the total reuses the shuffle of the per-key counts.
    """
    counts_df = facts.groupBy(key).count()
    rows_per_salt = greatest(
        counts_df.agg(F.sum("count")).scalar() / (2 * task_count(facts.sparkSession)),
        lit(1),
    )
    salts_df = counts_df.select(
        _key_label(key), ceil(col("count") / rows_per_salt).alias("n_salts")
    )
    return dict(salts_df.where(col("n_salts") > 1).collect())


def left_join_around_nulls(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left join on a mostly null key. Rows with a null key cannot match, so they bypass any shuffle."""
    if fits_broadcast(lookup, max_bytes):
        return facts.join(broadcast(lookup), key, "left")
    joined_df = salted_join(
        facts.where(col(key).isNotNull()), lookup, key, spread_by, "left"
    )
    return joined_df.unionByName(
        facts.where(col(key).isNull()), allowMissingColumns=True
    )


def _key_label(key: str) -> Column:
    return coalesce(col(key).cast("string"), lit("null"))
