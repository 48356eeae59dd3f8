"""Mix data sources into a single training order, with mixture weights that vary over the training run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    element_at,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from feedloom.functions.arrays import let
from feedloom.llm.columns import unpack_row, pack_row
from feedloom.llm.ordering import sum_by_block, shuffled_order, with_prefix_sum
from feedloom.llm.words import word_count
from feedloom.operators.frames import collect_at_most, create_small_dataframe
from feedloom.storage.folders import stage

VOLUME_MULTIPLIER = 1.5
MAX_EPOCHS = 2.0
MAX_ROUND_ROBIN_SOURCES = 100_000

_SEGMENTS_SCHEMA = (
    "array<struct<start: double, demand: double, rate: double, slope: double>>"
)

Source = str | None


@dataclass(frozen=True)
class Schedule:
    """A source's piecewise linear weight schedule, defined by ``(time, weight)`` points from time 0 to 1.

    Two points at the same time define a step. A weight is the source's sampling rate, so if the total weight
    is constant and no source is exhausted, time equals the fraction of words trained on.
    """

    points: tuple[tuple[float, float], ...]

    def __post_init__(self):
        times, weights = zip(*self.points)
        if (
            times[0] != 0
            or times[-1] != 1
            or list(times) != sorted(times)
            or min(weights) < 0
        ):
            raise ValueError(
                "a schedule needs times that rise from 0 to 1, and weights of at least 0"
            )

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> "Schedule":
        """Create a schedule whose weight changes linearly over the whole run."""
        return cls(((0, start_weight), (1, end_weight)))

    @property
    def weight(self) -> float:
        """The integral of the schedule over the run, which determines the source's share of the mix."""
        return sum(
            (end - start) * (w0 + w1) / 2
            for (start, w0), (end, w1) in pairwise(self.points)
        )

    def demand_curve(self) -> list[dict[str, float]]:
        """Return the cumulative weight, normalised to end at 1, as quadratic segments. Zero-weight intervals are omitted."""
        segments = []
        demand = 0.0
        total_weight = self.weight
        for (start, w0), (end, w1) in pairwise(self.points):
            if end > start and w0 + w1 > 0:
                slope = (w1 - w0) / (end - start)
                segments.append(
                    {
                        "start": start,
                        "demand": demand,
                        "rate": w0 / total_weight,
                        "slope": slope / total_weight,
                    }
                )
                demand += (end - start) * (w0 + w1) / 2 / total_weight
        return segments


# Mean weights of 5, 2 and 1: the bulk source ramps down while the scarce one is upweighted late in training.
ANNEALING_SCHEDULES = (
    Schedule.ramp(5.75, 4.25),
    Schedule.ramp(2, 2),
    Schedule.ramp(0.25, 1.75),
)


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Schedule] = ANNEALING_SCHEDULES
) -> dict[Source, Schedule]:
    """Assign schedules round-robin to the corpus's sources, sorted by code point with null last."""
    source_rows = collect_at_most(
        docs.select("source").distinct(), MAX_ROUND_ROBIN_SOURCES
    )
    if source_rows is None:
        raise ValueError(
            f"there are over {MAX_ROUND_ROBIN_SOURCES} sources; group them before mixing"
        )
    sources = sorted(
        (source for (source,) in source_rows),
        key=lambda source: (source is None, source),
    )
    return dict(zip(sources, cycle(schedules)))


def allocate_by_weight(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess by weight."""
    allocations = dict.fromkeys(weights, 0.0)
    remaining_weight = sum(weights.values())
    for source in sorted(
        filter(weights.get, weights),
        key=lambda source: limits[source] / weights[source],
    ):
        allocations[source] = min(
            float(limits[source]),
            total * weights[source] / max(remaining_weight, weights[source]),
        )
        total = total - allocations[source]
        remaining_weight = remaining_weight - weights[source]
    return allocations


def plan_mix(
    docs: DataFrame,
    recipe: Mapping[Source, Schedule],
    volume: float = VOLUME_MULTIPLIER,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row is sampled for training. ``docs`` must have a ``source`` column.

    A budget of ``volume`` times the corpus word count is allocated to sources by the integrals of their schedules,
    capped at ``max_epochs`` times each source's word count. Whole documents are sampled in a seeded order that
    repeats every epoch, as long as their midpoint is within the source's target, so the total differs from the target
    by at most half a document. A sample's position is the time when the source's cumulative demand reaches that midpoint.

    Adds ``size`` (words), ``source_size``, ``target``, ``taken`` (words sampled, including repeats) and ``positions``.
    Null is treated as a regular source, and a source missing from the recipe raises an error. Null and empty texts
    have size 0 and are never sampled. Duplicate rows are separate documents, texts are never truncated, and empty
    input produces empty output. The result does not depend on the storage layout of the input.
    """
    spark = docs.sparkSession
    ranked_docs = docs.select(
        pack_row(),
        struct("source").alias("group"),
        word_count(col("text")).alias("amount"),
        *shuffled_order(spark, lit(seed), "doc_id", "text"),
    )
    block_totals = stage(sum_by_block(ranked_docs))
    sizes = dict(
        block_totals.groupBy("group.source").sum("amount").take(len(recipe) + 1)
    )
    if unknown := sizes.keys() - recipe.keys():
        raise ValueError(f"the recipe has no schedule for the source {unknown.pop()!r}")
    weights = {
        source: schedule.weight
        for source, schedule in recipe.items()
        if source in sizes
    }
    targets = allocate_by_weight(
        volume * sum(sizes.values()),
        weights,
        {source: max_epochs * sizes[source] for source in sizes},
    )
    sources = create_small_dataframe(
        spark,
        [
            (
                {"source": source},
                sizes[source],
                targets[source],
                recipe[source].demand_curve(),
            )
            for source in sizes
        ],
        f"group struct<source: string>, source_size bigint, target double, curve {_SEGMENTS_SCHEMA}",
    )
    size = col("amount")
    source_size = col("source_size")
    target = col("target")
    midpoint = col("before") + size / 2
    n_samples = when(
        (size > 0) & (midpoint < target), ceil((target - midpoint) / source_size)
    ).otherwise(0)
    positions = transform(
        array_repeat(midpoint, n_samples.cast("int")),
        lambda offset, epoch: _invert_demand_curve(
            col("curve"), (offset + epoch * source_size) / target
        ),
    )
    plan = with_prefix_sum(ranked_docs, block_totals).join(broadcast(sources), "group")
    sampled_words = (n_samples * size).alias("taken")
    return unpack_row(
        plan,
        size.alias("size"),
        "source_size",
        "target",
        sampled_words,
        positions.alias("positions"),
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a ``plan_mix`` result into samples, range-sorted by ``position`` so output files follow the curriculum."""
    samples = plan.withColumn("position", explode("positions")).drop("positions")
    return samples.orderBy("position", "source", "doc_id")


def _invert_demand_curve(curve: Column, demand: Column) -> Column:
    """Return the time at which ``curve`` reaches ``demand`` by solving the matching segment's quadratic."""

    def solve(segment: Column) -> Column:
        remaining_demand = demand - segment["demand"]
        rate = segment["rate"]
        final_rate = sqrt(
            greatest(rate * rate + 2 * segment["slope"] * remaining_demand, lit(0.0))
        )
        return segment["start"] + 2 * remaining_demand / (rate + final_rate)

    return let(
        element_at(F.filter(curve, lambda segment: segment["demand"] < demand), -1),
        solve,
    )
