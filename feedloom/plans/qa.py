"""Plans for exploring the XML dump of a Q&A site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from feedloom.functions.markup import plain_text
from feedloom.jobs.qa_dump import profile_column_completeness, convert_dump, read_posts
from feedloom.jobs.qa_network import build_interaction_network
from feedloom.operators.ranking import top_ranked
from feedloom.plans import sql
from feedloom.sources.files import read_table
from feedloom.storage.workspace import Workspace


def _read_qa_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qa_lines", use_all_cores=True)


def qa_dump_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each XML file in the dump to a typed table and return column completeness metrics."""
    workspace = Workspace.scratch(spark)
    return profile_column_completeness(
        workspace, convert_dump(_read_qa_lines(spark, data_dir), workspace)
    )


def qa_posts_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posts in the XML dump into typed columns."""
    return read_posts(_read_qa_lines(spark, data_dir))


def qa_top_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five questions with the most answers."""
    posts = read_posts(_read_qa_lines(spark, data_dir), "Id", "AnswerCount", "Body")
    top_questions = top_ranked(
        posts.dropna(subset="_AnswerCount"), [desc("_AnswerCount"), "line_id"], 5
    )
    return top_questions.drop("line_id").withColumnsRenamed(
        {"_Id": "post_id", "_AnswerCount": "answer_count", "_Body": "body"}
    )


def qa_interaction_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timestamped edge list of answers and comments between users, saved as a table for SQL queries."""
    return build_interaction_network(
        _read_qa_lines(spark, data_dir), Workspace.scratch(spark)
    )


def strip_post_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's HTML body to a single line of plain text."""
    return read_table(spark, data_dir, "qa_posts").select(
        "post_id", plain_text(col("body")).alias("plain")
    )


_UNTAGGED_BODY_SQL = r"regexp_replace(body, '<[^>]*>|[\t\r\n]', '', 'g')"

PLAIN_POSTS_SQL = (
    f"SELECT post_id, {sql.strip_whitespace(_UNTAGGED_BODY_SQL)} AS plain FROM qa_posts"
)
