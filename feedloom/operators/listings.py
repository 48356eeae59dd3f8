"""Paginated listings for the dashboard and the annotation tool."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit

from feedloom.functions.markup import linkify
from feedloom.operators.annotations import label_name
from feedloom.operators.ranking import PAGE_SIZE, KeyOrder

LAST_PAGE = -1


def dashboard_page(scored_df: DataFrame, key: str, page: int) -> DataFrame:
    """Return one page of the ``all`` and ``ai`` listings, with clickable links and each listing's ``total``."""

    def build_listing(name: str, order: KeyOrder) -> DataFrame:
        return order.page(page, "position").select(
            lit(name).alias("listing"),
            "position",
            key,
            "ai_prob",
            linkify(col("text")).alias("html"),
            lit(order.total).cast("bigint").alias("total"),
        )

    full_order = KeyOrder(scored_df, key)
    return build_listing("all", full_order).union(
        build_listing("ai", full_order.where(col("ai_prob") > 0.5))
    )


def tagger_pages(labelled_df: DataFrame, pages: Iterable[int]) -> DataFrame:
    """Return the given pages of a labelled table ordered by ``row_id``; ``LAST_PAGE`` selects the final page."""
    order = KeyOrder(labelled_df, "row_id")
    page_numbers = {order.last_page() if page == LAST_PAGE else page for page in pages}
    return reduce(
        DataFrame.union,
        [order.page(page_number, "text_id") for page_number in page_numbers],
    ).select(
        "text_id",
        ceil(col("text_id") / PAGE_SIZE).alias("page"),
        "row_id",
        "text",
        label_name(col("label")).alias("label_name"),
        lit(order.total).cast("bigint").alias("total"),
    )
