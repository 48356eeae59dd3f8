"""Tests for joins on skewed and null keys."""

from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from feedloom.operators.joins import left_join_around_nulls, lookup_join, salted_join
from tests.helpers import assert_rows, create_df, get_physical_plan, settings

N_FACTS = 6_000
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 0 and another third are null."""
    return spark.range(N_FACTS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    rows = [
        (0, "second match"),
        (None, "no key"),
        *[(key, str(key)) for key in range(400)],
    ]
    return create_df(spark, "key bigint, name string", rows)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "join", [salted_join, lookup_join, partial(lookup_join, max_bytes=0)]
)
def test_join_matches_builtin_join(facts, lookup, join, how):
    assert_rows(
        join(facts, lookup, "key", ["id"], how),
        facts.join(lookup, "key", how).collect(),
    )


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_left_join_preserves_rows_with_null_keys(facts, lookup, max_bytes):
    joined_df = left_join_around_nulls(facts, lookup, "key", ["id"], max_bytes)
    assert_rows(joined_df, facts.join(lookup, "key", "left").collect())


@pytest.mark.parametrize("join", [lookup_join, left_join_around_nulls])
def test_broadcast_join_does_not_eagerly_scan_fact_table(facts, lookup, join):
    assert "Broadcast" in get_physical_plan(
        join(facts.where("assert_true(id < 0) IS NULL"), lookup, "key", ["id"])
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, facts, lookup):
    with settings(
        spark, NO_BROADCAST_OR_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(
            facts, lookup.dropDuplicates(["key"]), "key", ["id"], "left"
        )
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < N_FACTS / 8


def test_lookup_is_broadcast_only_within_size_limit(spark, facts, lookup):
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert "Broadcast" in get_physical_plan(
            lookup_join(facts, lookup, "key", ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, lookup, "key", ["id"], max_bytes=1_000)
        )


def test_salted_join_rejects_join_type_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(facts, lookup, "key", ["id"], "full")
