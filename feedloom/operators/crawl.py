"""Link graph traversal: URL reachability and crawl depth from the start pages."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    split,
    struct,
    try_element_at,
)

from feedloom.operators.frames import run_concurrently
from feedloom.operators.pages import ARTICLE_LINK, NEXT_LINK
from feedloom.storage.folders import stage


def extract_start_sections(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``section`` for the start pages, whose URLs end in ``/<section>/``."""
    section = coalesce(try_element_at(split("url", "/"), lit(-2)), lit(""))
    return pages.where("is_start").select("url", section.alias("section"))


def find_reachable_urls(start_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``url``, ``depth`` and ``section`` for URLs reachable by pagination and at most one article link.

    Each URL inherits the section of its nearest start page, with ties going to the section that sorts
    first. Only pagination links are traversed iteratively; the far more numerous article links
    are joined once at the end.
    """
    links = stage(links.select("field", "url", "target").distinct(), "field")
    listings = find_shortest_paths(
        start_pages, links.where(col("field") == NEXT_LINK).drop("field")
    )
    articles = _follow_edges(
        listings, links.where(col("field") == ARTICLE_LINK).withColumn("length", lit(1))
    )
    paths = (
        listings.unionByName(articles)
        .groupBy("url")
        .agg(F.min(struct("depth", "section")).alias("best"))
    )
    return paths.select("url", "best.*")


def find_shortest_paths(start_pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum (``depth``, ``section``) for each ``url`` reachable from the start pages.

    Each iteration relaxes the outgoing edges of URLs whose path just improved, until convergence.
    Pagination forms long chains, so each URL also has a shortcut edge that doubles in length every
    iteration (pointer jumping): a chain of n pages takes about log2(n) iterations. Shortcuts are real
    paths, so they speed up convergence without changing the result, and there is at most one per URL.
    ``edges`` is read in every iteration, so it should be materialized.
    """
    edges = edges.withColumn("length", lit(1))
    max_path_length = edges.count()
    shortcuts = edges.groupBy("url").agg(
        F.min("target").alias("target"), lit(1).alias("length")
    )
    paths = start_pages.select(
        "url", lit(0).alias("depth"), "section", lit(True).alias("improved")
    ).distinct()
    while True:
        observation = Observation()
        next_paths = _relax_paths(paths, edges.unionByName(shortcuts)).observe(
            observation, count_if("improved").alias("n")
        )
        next_shortcuts = _double_shortcuts(shortcuts).where(
            col("length") <= max_path_length
        )
        paths, shortcuts = run_concurrently(
            edges.sparkSession,
            [partial(stage, next_paths), partial(stage, next_shortcuts)],
        )
        if not observation.get["n"]:
            return paths.drop("improved")


def _relax_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the paths that ``improved`` in the previous iteration by one edge and keep the best path per URL."""
    extended_paths = _follow_edges(paths.where("improved"), edges).withColumn(
        "improved", lit(True)
    )
    # Ties keep the existing path, because False sorts before True.
    candidates = paths.withColumn("improved", lit(False)).unionByName(extended_paths)
    best_paths = candidates.groupBy("url").agg(
        F.min(struct("depth", "section", "improved")).alias("best")
    )
    return best_paths.select("url", "best.*")


def _follow_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    depth = col("depth") + col("length")
    return edges.join(paths, "url").select(
        col("target").alias("url"), depth.alias("depth"), "section"
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    first_hop = shortcuts.select("url", col("target").alias("halfway"))
    second_hop = shortcuts.select(
        col("url").alias("halfway"), "target", (col("length") * 2).alias("length")
    )
    return first_hop.join(second_hop, "halfway").drop("halfway")
