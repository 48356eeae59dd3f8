"""Build a user interaction network from the answers and comments in a Q&A site's XML dump."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, min_by, struct, when

from feedloom.jobs.qa_dump import read_posts
from feedloom.operators.joins import lookup_join
from feedloom.sources.xml_rows import parse_xml_rows
from feedloom.storage.folders import stage
from feedloom.storage.workspace import Workspace

NETWORK_TABLE = "interactions"
COMMENTS_FILE = "Comments.xml"
COMMENT_ATTRIBUTES = {
    "Id": "bigint",
    "PostId": "bigint",
    "UserId": "bigint",
    "CreationDate": "timestamp",
}
QUESTION, ANSWER = 1, 2


def build_interaction_network(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite and return the ``interactions`` table: ``kind``, ``record_id``, both users and ``created_at``.

    Each answer to a question and each comment on a question or answer produces a row if both authors are known.
    Records with a null ID are dropped; the rest are deduplicated by ID, keeping the lowest ``line_id``.
    """
    posts = stage(
        _deduplicate_by_id(
            read_posts(
                lines, "Id", "PostTypeId", "ParentId", "OwnerUserId", "CreationDate"
            )
        )
    )
    comment_lines = lines.where(col("file_name") == COMMENTS_FILE).select(
        "line_id", "line"
    )
    comments = _deduplicate_by_id(
        parse_xml_rows(comment_lines, COMMENT_ATTRIBUTES).drop("line")
    )
    post_type = when(col("_PostTypeId") == QUESTION, "question").when(
        col("_PostTypeId") == ANSWER, "answer"
    )
    responses = (
        posts.where(post_type == "answer")
        .select(lit("answer"), "_Id", "_ParentId", "_OwnerUserId", "_CreationDate")
        .union(
            comments.select(
                lit("comment"), "_Id", "_PostId", "_UserId", "_CreationDate"
            )
        )
        .toDF("reaction", "record_id", "post_id", "from_user", "created_at")
        .dropna(subset=["post_id", "from_user"])
    )
    targets = (
        posts.select("_Id", post_type, "_OwnerUserId")
        .toDF("post_id", "target", "to_user")
        .dropna()
    )
    kind = concat_ws("_to_", "reaction", "target").alias("kind")
    network = (
        lookup_join(stage(responses), targets, "post_id", ["record_id"], "inner")
        .where(col("reaction") != col("target"))
        .select(kind, "record_id", "from_user", "to_user", "created_at")
    )
    workspace.save_table(network, NETWORK_TABLE, "replace")
    return workspace.table(NETWORK_TABLE)


def _deduplicate_by_id(records: DataFrame) -> DataFrame:
    first_record = min_by(struct("*"), "line_id").alias("first")
    return (
        records.dropna(subset="_Id").groupBy("_Id").agg(first_record).select("first.*")
    )
