"""Tests for connected components and prefix sums across multiple partitions."""

import random
from itertools import pairwise

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from feedloom.llm.components import LINK_SCHEMA, find_component_roots
from feedloom.llm.ordering import shuffled_order, with_prefix_sum
from tests.helpers import assert_rows, collect_by_key, create_df, settings
from tests.llm.corpora import find_connected_components

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_component_root_is_smallest_node_in_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-5000, 5000), 1200)
    path_nodes = nodes[:400]
    star_nodes = nodes[400:800]
    random_nodes = nodes[800:]
    edges = [
        *pairwise(path_nodes),
        *((max(star_nodes), leaf) for leaf in star_nodes),
        *(rng.choices(random_nodes, k=2) for _ in range(250)),
    ]
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        roots = collect_by_key(
            find_component_roots(create_df(spark, LINK_SCHEMA, edges * 2)),
            "node",
            "root",
        )
    assert roots == {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if root != node
    }


def test_prefix_sum_of_skewed_group_is_exact_and_spread_across_partitions(spark):
    group = least(col("id") % 10, lit(1)).alias("group")
    amount = (col("id") % 7).alias("amount")
    df = spark.range(8000).select("id", group, amount, *shuffled_order(spark, "id"))
    expected_df = df.select(
        "id",
        F.sum("amount").over(Window.partitionBy("group").orderBy("rank"))
        - col("amount"),
    )
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        actual_df = with_prefix_sum(df)
        assert_rows(actual_df.select("id", "before"), expected_df.collect())
        assert (
            max(
                size
                for _, size in actual_df.groupBy(spark_partition_id()).count().collect()
            )
            < 8000 / 3
        )
