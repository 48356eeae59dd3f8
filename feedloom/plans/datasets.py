"""Plans for building training datasets from stored tweets and merging annotator corrections."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.jobs.annotation import LabelledTable
from feedloom.jobs.datasets import export_annotated, prepare_datasets
from feedloom.jobs.raw_tables import upload
from feedloom.operators.annotations import with_corrections
from feedloom.operators.dedup import get_distinct_texts, deduplicate_by_text
from feedloom.operators.labelling import with_keyword_label
from feedloom.operators.listings import LAST_PAGE, tagger_pages
from feedloom.operators.ranking import KeyOrder
from feedloom.operators.splits import sample, with_fixed_split, with_ratio_split
from feedloom.plans import sql
from feedloom.plans.labels import KEYWORD_LABELS_SQL
from feedloom.sources.feeds import throttled_stream
from feedloom.sources.files import read_table, table_path
from feedloom.storage.folders import materialize
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER


def dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tweets by trimmed text, returning the first row for each text and its occurrence count."""
    return deduplicate_by_text(read_table(spark, data_dir, "tweets"))


DEDUPLICATED_TWEETS_SQL = f"""
SELECT *, count(*) OVER copies AS n_copies
FROM (SELECT * REPLACE ({sql.strip_whitespace("text")} AS text) FROM tweets WHERE text IS NOT NULL)
WINDOW copies AS (PARTITION BY text) QUALIFY row_id = min(row_id) OVER copies"""


def fixed_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deduplicated tweets into fixed-size test, dev and weak-label sets, using the rest for training."""
    deduplicated_df = materialize(
        get_distinct_texts(read_table(spark, data_dir, "tweets")).select("row_id")
    )
    return with_fixed_split(deduplicated_df, "row_id")


def ratio_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled lines into train, validation and test sets with 80/10/10 weights."""
    return with_ratio_split(
        read_table(spark, data_dir, "sentiment_lines").select("line_id"), "line_id"
    )


def tweet_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of the stored tweets."""
    return sample(read_table(spark, data_dir, "tweets"), "row_id", 0.1).select(
        "row_id", "id_str", "text"
    )


def dense_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs in ``row_id`` order: a 1-based ``text_id`` and a 0-based ``id``."""
    tweets = read_table(spark, data_dir, "tweets").select("row_id", "id_str")
    return (
        KeyOrder(tweets, "row_id")
        .numbered("text_id")
        .withColumn("id", col("text_id") - 1)
    )


DENSE_IDS_SQL = "SELECT row_id, id_str, row_number() OVER (ORDER BY row_id) AS text_id, text_id - 1 AS id FROM tweets"


def dataset_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tweets as raw version 0, then build, save and return the labelled splits."""
    splits = _prepare_splits(Workspace.scratch(spark), data_dir)
    return splits.select("row_id", "text", "split", "text_id", "slabel", "label")


def annotated_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared splits with annotator corrections applied and return the exported rows."""
    workspace = Workspace.scratch(spark)
    _prepare_splits(workspace, data_dir)
    exported_df = export_annotated(
        workspace, read_table(spark, data_dir, "label_edits"), version=0
    )
    return exported_df.select("row_id", "text", "split", "id", "label")


def _prepare_splits(workspace: Workspace, data_dir: str) -> DataFrame:
    upload(workspace, table_path(data_dir, "tweets"), version=0)
    return prepare_datasets(
        workspace, read_table(workspace.spark, data_dir, "term_lists"), version=0
    )


def annotation_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the keyword-labelled tweets, merge label edits in micro-batches and return the updated table."""
    workspace = Workspace.scratch(spark)
    edits = read_table(spark, data_dir, "label_edits")
    tweets = read_table(spark, data_dir, "tweets", use_all_cores=True).select(
        "row_id", "text"
    )
    table = LabelledTable(workspace)
    table.create(with_keyword_label(tweets, read_table(spark, data_dir, "term_lists")))
    table.follow(
        throttled_stream(
            edits, workspace.path("edits"), max(math.ceil(edits.count() / 2), 1)
        ),
        AVAILABLE_NOW_TRIGGER,
    )
    return table.read()


CORRECTED_LABELS_SQL = f"""
WITH winners AS (
    SELECT row_id, last(choice ORDER BY edited_at, edit_id) AS choice
    FROM label_edits WHERE choice IN ('AI', 'OTHER', 'ABSTAIN') GROUP BY ALL
)
SELECT row_id, text, CASE choice WHEN 'AI' THEN 1 WHEN 'OTHER' THEN 0 WHEN 'ABSTAIN' THEN -1 ELSE label END AS label,
       choice IS NOT NULL AS edited
FROM tweets JOIN ({KEYWORD_LABELS_SQL}) USING (row_id) LEFT JOIN winners USING (row_id)"""


def tagger_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 and the last page of the labelled tweets, as shown to annotators."""
    labelled_df = with_keyword_label(
        read_table(spark, data_dir, "tweets"), read_table(spark, data_dir, "term_lists")
    )
    return tagger_pages(
        with_corrections(labelled_df, read_table(spark, data_dir, "label_edits")),
        [3, LAST_PAGE],
    )


TAGGER_PAGES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS text_id, count(*) OVER () AS total FROM ({CORRECTED_LABELS_SQL})
)
SELECT text_id, (text_id + 49) // 50 AS page, row_id, text, ['ABSTAIN', 'OTHER', 'AI'][label + 2] AS label_name, total
FROM numbered WHERE page IN (3, (total + 49) // 50)"""
