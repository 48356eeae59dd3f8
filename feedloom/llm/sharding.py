"""Assign documents to evenly sized shards, co-locating linked documents with balanced label propagation.

Linked documents start evenly distributed. In each iteration they propose a move to the shard that holds most of
their neighbours, and quotas limit the moves between each pair of shards (Ugander and Backstrom 2013).
Unlinked documents are assigned last to balance shard sizes. All row-level processing runs in Spark SQL.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    crc32,
    floor,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.functions.arrays import typed_literal
from feedloom.llm.ordering import shuffled_order, with_prefix_sum
from feedloom.operators.joins import compute_hot_key_salts, salted_join
from feedloom.storage.folders import stage

N_SHARDS = 24
MAX_SHARDS = 1024
RECORD_OVERHEAD_BYTES = 8

# Include text_hash because a 32-bit checksum cannot reliably distinguish texts with null or duplicate ids.
_IDENTITY_COLUMNS = ("doc_id", "size", "text_crc32", "text_hash")
_MAX_MOVE_GROUPS = 2**18
_MAX_PRIORITY_BITS = 8
_GAIN_BITS = 2


def assign_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    links: DataFrame | None = None,
    tolerance: float = 0.02,
    max_iter: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``text_hash``, ``shard`` and contiguous ``slot``.

    ``links`` pairs a ``doc_id`` with a ``linked_id``; by default, identical texts are linked. A document's size is
    its UTF-8 byte length plus ``RECORD_OVERHEAD_BYTES``. Shard sizes are within about one document of the mean if
    there are enough unlinked documents to balance them, and otherwise within the relative ``tolerance``. A linked
    group too large for one shard is split. Propagation stops after ``max_iter`` iterations, or once an iteration
    reduces the edge cut by less than 0.1% of the links.

    Null text is treated as empty. Linked rows with the same id move together. Self-links and links with null or
    unknown ids are ignored. Ties are broken by hash, so results are deterministic. A text larger than a shard is
    not split. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"quotas are kept for each pair of shards, so there can be 1 to {MAX_SHARDS} of them"
        )
    doc_metadata = stage(
        _with_size_and_hashes(docs).select(
            *_IDENTITY_COLUMNS, sha2("text", 256).alias("content")
        )
    )
    edges = stage(
        _symmetrise_links(
            _link_duplicate_texts(doc_metadata) if links is None else links
        )
    )
    total_bytes = doc_metadata.agg(zeroifnull(F.sum("size"))).first()[0]
    nodes = stage(
        _select_priority_nodes(
            doc_metadata, edges, bulky=tolerance * total_bytes / n_shards
        )
    )
    node_bytes = nodes.agg(zeroifnull(F.sum("size"))).first()[0]
    assignment = stage(_fill_shards(nodes, node_bytes, [0] * n_shards))
    max_load = max(total_bytes, node_bytes * (1 + tolerance)) / n_shards
    min_load = (
        node_bytes * (1 - tolerance) / n_shards
        if node_bytes * (1 + tolerance) > total_bytes
        else 0
    )
    assignment, loads = _propagate_shard_labels(
        assignment, edges, n_shards, (min_load, max_load), max_iter
    )
    rows = stage(
        doc_metadata.drop("content").join(assignment.drop("size"), "doc_id", "left")
    )
    remaining_rows = _fill_shards(
        rows.where(col("shard").isNull()).drop("shard"), total_bytes - node_bytes, loads
    )
    return _with_slots(stage(rows.dropna(subset="shard").unionByName(remaining_rows)))


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` to a new Parquet dataset, partitioned by shard and sorted by slot."""
    join_key = struct(*_IDENTITY_COLUMNS).alias("key")
    texts = _with_size_and_hashes(docs).select(join_key, "text").dropDuplicates(["key"])
    sharded_docs = (
        assignment.select(join_key, "doc_id", "shard", "slot")
        .join(texts, "key")
        .drop("key")
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def approve_moves(
    move_groups: Iterable[Sequence[int]],
    loads: Sequence[int],
    min_load: float,
    max_load: float,
) -> tuple[list[Sequence[int]], list[int]]:
    """Return the approved move groups, each ``(priority, source, target, size, ...)``, and the new shard loads.

    All groups start out approved, so that opposing and cyclic moves can offset each other. While a shard is
    overloaded or underloaded, its lowest-priority incoming or outgoing group, respectively, is reverted. A shard
    that was already out of bounds may remain so, but must not get worse.
    """
    approved = set(move_groups)
    new_loads = list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for group in sorted(approved, reverse=True):
        _, source, target, size, *_ = group
        new_loads[source], new_loads[target] = (
            new_loads[source] - size,
            new_loads[target] + size,
        )
        outgoing[source].append(group)
        incoming[target].append(group)
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check[-1]
        if (
            min(min_load, loads[shard])
            <= new_loads[shard]
            <= max(max_load, loads[shard])
        ):
            shards_to_check.pop()
        elif (
            group := (incoming if new_loads[shard] > loads[shard] else outgoing)[
                shard
            ].pop()
        ) in approved:
            approved.remove(group)
            _, source, target, size, *_ = group
            new_loads[source], new_loads[target] = (
                new_loads[source] + size,
                new_loads[target] - size,
            )
            shards_to_check += [source, target]
    return sorted(approved), new_loads


def _with_size_and_hashes(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    digests = crc32(text).alias("text_crc32"), xxhash64(text).alias("text_hash")
    return docs.select("doc_id", text.alias("text"), size.alias("size"), *digests)


def _link_duplicate_texts(doc_metadata: DataFrame) -> DataFrame:
    """Link each duplicate text to the lowest ``doc_id`` in its group, keeping the link count linear in group size."""
    groups = doc_metadata.groupBy("content").agg(
        F.min("doc_id").alias("linked_id"), F.count("*").alias("copies")
    )
    return salted_join(
        doc_metadata, groups.where(col("copies") > 1), "content", ["doc_id"]
    )


def _symmetrise_links(links: DataFrame) -> DataFrame:
    directions = [("doc_id", "linked_id"), ("linked_id", "doc_id")]
    edges = array(
        *[
            struct(col(src).alias("doc_id"), col(dst).alias("neighbour"))
            for src, dst in directions
        ]
    )
    return (
        links.where(col("doc_id") != col("linked_id")).select(inline(edges)).distinct()
    )


def _select_priority_nodes(
    doc_metadata: DataFrame, edges: DataFrame, bulky: float
) -> DataFrame:
    """Return the ids and sizes of documents to assign first: those linked, or too large for final balancing."""
    sizes = (
        doc_metadata.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    node_degrees = sizes.join(edges.groupBy("doc_id").count(), "doc_id", "left")
    return node_degrees.where(col("count").isNotNull() | (col("size") > bulky)).select(
        "doc_id", "size"
    )


def _fill_shards(df: DataFrame, total_bytes: int, loads: Sequence[int]) -> DataFrame:
    """Add ``shard`` by splitting the shuffled rows, ``total_bytes`` in size, into ranges that balance shard loads."""
    target_load = min(
        (total_bytes + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = typed_literal(
        list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1],
        "array<double>",
    )
    order = shuffled_order(df.sparkSession, *df.columns)
    with_offsets = with_prefix_sum(
        df.select("*", lit(0).alias("group"), col("size").alias("amount"), *order)
    )
    shard = F.size(
        F.filter(
            boundaries, lambda boundary: boundary <= col("before") + col("size") / 2
        )
    )
    return with_offsets.select(*df.columns, shard.alias("shard"))


def _propagate_shard_labels(
    assignment: DataFrame,
    edges: DataFrame,
    n_shards: int,
    load_bounds: tuple[float, float],
    max_iter: int,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the final assignment and shard loads. Only aggregates reach the driver."""
    load_by_shard = dict(assignment.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(n_shards)]
    salts = compute_hot_key_salts(edges, "neighbour")
    n_links = edges.count() // 2
    for iteration in range(max_iter if n_links else 0):
        proposals = stage(
            _with_move_priority(
                _propose_moves(assignment, edges, salts, iteration), n_shards, iteration
            )
        )
        move_groups = (
            proposals.groupBy("priority", "shard", "target")
            .agg(F.sum("size"), F.sum("gain"))
            .collect()
        )
        approved, loads = approve_moves(map(tuple, move_groups), loads, *load_bounds)
        if approved:
            assignment = stage(_apply_moves(assignment, proposals, approved, n_shards))
        if 1000 * sum(group[-1] for group in approved) < n_links:
            break
    return assignment, loads


def _propose_moves(
    assignment: DataFrame, edges: DataFrame, salts: Mapping[str, int], iteration: int
) -> DataFrame:
    """Return the nodes that would reduce the edge cut by ``gain`` if moved to shard ``target``.

    To keep neighbours from swapping shards, a node only considers a shard if at least half of its neighbours there
    rank before it. Nodes are ranked by id in the first iteration, and by a reseeded hash in each later one.
    """
    rank = (
        col if iteration == 0 else lambda id_column: xxhash64(id_column, lit(iteration))
    )
    neighbours = assignment.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    votes = col("votes")
    is_current_shard = col("target") == col("shard")
    candidate = struct(votes, xxhash64("target", lit(iteration)), "target")
    return (
        salted_join(edges, neighbours, "neighbour", ["doc_id"], salts=salts)
        .groupBy("doc_id", "target")
        .agg(
            F.count("*").alias("votes"),
            count_if(rank("neighbour") < rank("doc_id")).alias("leading"),
        )
        .join(assignment, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            zeroifnull(F.max(when(is_current_shard, votes))).alias("at_home"),
            F.max(
                when(~is_current_shard & (2 * col("leading") >= votes), candidate)
            ).alias("best"),
        )
        .select(
            "doc_id",
            "size",
            "shard",
            "best.target",
            (col("best.votes") - col("at_home")).alias("gain"),
        )
        .where(col("gain") > 0)
    )


def _with_move_priority(
    proposals: DataFrame, n_shards: int, iteration: int
) -> DataFrame:
    """Add a ``priority`` that ranks moves by gain, breaking ties by hash.

    The number of priority bits shrinks as the shard count grows, to limit the number of move groups.
    """
    n_bits = min(
        _MAX_PRIORITY_BITS, (_MAX_MOVE_GROUPS // n_shards**2 // 2).bit_length()
    )
    n_gain_bins = 2 ** min(n_bits, _GAIN_BITS)
    n_hash_bins = 2 ** max(n_bits - _GAIN_BITS, 0)
    gain_bin = least(floor(log2("gain")), lit(n_gain_bins - 1))
    return proposals.withColumn(
        "priority",
        gain_bin * n_hash_bins
        + pmod(F.hash("doc_id", lit(iteration)), lit(n_hash_bins)),
    )


def _apply_moves(
    assignment: DataFrame,
    proposals: DataFrame,
    approved: Sequence[Sequence[int]],
    n_shards: int,
) -> DataFrame:
    """Apply the approved move groups. For each shard pair, these are all groups at or above a minimum priority."""
    min_priorities = [None] * n_shards**2
    for priority, source, target, *_ in reversed(approved):
        min_priorities[source * n_shards + target] = priority
    min_priority = typed_literal(min_priorities, "array<int>")[
        col("shard") * n_shards + col("target")
    ]
    moves = proposals.where(col("priority") >= min_priority).select("doc_id", "target")
    return assignment.join(moves, "doc_id", "left").select(
        "doc_id", "size", coalesce("target", "shard").alias("shard")
    )


def _with_slots(df: DataFrame) -> DataFrame:
    order = shuffled_order(df.sparkSession, "text_hash", "doc_id")
    indexed = with_prefix_sum(
        df.select("*", col("shard").alias("group"), lit(1).alias("amount"), *order)
    )
    return indexed.select(*df.columns, col("before").alias("slot"))
