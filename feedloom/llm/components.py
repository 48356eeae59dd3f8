"""Distributed connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, size

from feedloom.operators.joins import salted_join
from feedloom.storage.folders import stage

LINK_SCHEMA = "node bigint, target bigint"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has non-null ``node`` and ``target`` columns. Edges are undirected and may be duplicated.
    Each iteration contracts every partition's edges into stars, then redirects each edge to its target's
    parent. This is the alternating small-star/large-star algorithm of Kiveris et al. 2014. A root's incoming
    edges are never collected in one task, so a giant component causes no skew. Each iteration is materialised.
    """
    while True:
        stars = (
            edges.select("node", "target")
            .repartition("node")
            .mapInArrow(_contract_partition, LINK_SCHEMA)
        )
        # Each task emits at most one target per node, so the set size is bounded by the number of tasks.
        adjacency = stage(
            stars.groupBy("node").agg(collect_set("target").alias("targets"))
        )
        star_edges = adjacency.select(
            "node",
            size("targets").alias("n_targets"),
            explode("targets").alias("target"),
        )
        parents = adjacency.select(
            col("node").alias("target"), array_min("targets").alias("next")
        )
        edges = stage(
            salted_join(star_edges, parents, "target", ["node"], "left").select(
                "node",
                coalesce("next", "target").alias("target"),
                (col("next").isNotNull() | (col("n_targets") > 1)).alias("unsettled"),
            )
        )
        if not edges.where("unsettled").count():
            return edges.select("node", col("target").alias("root"))


def find_component_min_members(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with ``smallest``, the minimum ``member`` among the ``nodes`` in its component."""
    roots = find_component_roots(edges)
    membership = roots.union(roots.select("root", "root").distinct())
    min_members = (
        membership.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("member").alias("smallest"))
    )
    return salted_join(membership, min_members, "root", ["node"]).select(
        "node", "smallest"
    )


def find_local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([batch["node"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]:
        nodes, (left, right) = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[find_local_component_roots(len(nodes), left, right)]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "target": roots[roots < nodes]}
        )
