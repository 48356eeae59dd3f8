"""Convert the XML dump of a Q&A site into tables."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from feedloom.operators.frames import run_concurrently, create_small_dataframe
from feedloom.sources.xml_rows import (
    infer_attributes,
    parse_xml_rows,
    strip_collision_suffix,
)
from feedloom.storage.workspace import Workspace, quote_name

POSTS_FILE = "Posts.xml"
POST_ATTRIBUTES = {
    "Id": "bigint",
    "PostTypeId": "bigint",
    "ParentId": "bigint",
    "OwnerUserId": "bigint",
    "CreationDate": "timestamp",
    "Score": "bigint",
    "AnswerCount": "bigint",
    "Title": "string",
    "Tags": "string",
    "Body": "string",
}


def read_posts(lines: DataFrame, *attributes: str) -> DataFrame:
    """Parse posts from a dump's lines, selecting the given attributes (default: all ``POST_ATTRIBUTES``)."""
    types = {name: POST_ATTRIBUTES[name] for name in attributes or POST_ATTRIBUTES}
    return parse_xml_rows(lines.where(col("file_name") == POSTS_FILE), types).drop(
        "file_name", "line"
    )


def convert_dump(lines: DataFrame, workspace: Workspace) -> list[str]:
    """Create or replace one external Parquet table per ``file_name`` and return the table names."""

    def convert_file(file_name: str, attributes: dict[str, str]) -> str:
        table = re.sub(
            r"\W", "_", file_name.lower().removesuffix(".xml"), flags=re.ASCII
        )
        file_lines = lines.where(col("file_name") == file_name).select("line")
        workspace.save_table(
            parse_xml_rows(file_lines, attributes).drop("line"), table, "replace"
        )
        return table

    return run_concurrently(
        workspace.spark,
        [partial(convert_file, *file) for file in infer_attributes(lines).items()],
    )


def profile_column_completeness(workspace: Workspace, tables: list[str]) -> DataFrame:
    """Return the row count (``n_rows``) and non-null, non-empty count (``n_filled``) per table and column."""

    def profile_table(table: str) -> DataFrame:
        df = workspace.table(table)
        column_stats = [
            struct(
                lit(strip_collision_suffix(name)).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(col(quote_name(name)).cast("string") != "").alias("n_filled"),
            )
            for name in df.columns
        ]
        stats_df = df.agg(array(*column_stats).alias("columns"))
        return stats_df.select(lit(table).alias("table_name"), inline("columns"))

    if not tables:
        return create_small_dataframe(
            workspace.spark,
            [],
            "table_name string, column_name string, n_rows bigint, n_filled bigint",
        )
    return reduce(DataFrame.union, map(profile_table, tables))
