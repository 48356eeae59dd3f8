"""Commands that manage raw tables, build datasets from them and merge annotations."""

from pyspark.sql import DataFrame

from feedloom.cli.options import (
    EDITS,
    KEYWORDS,
    OVERWRITE,
    PAGE,
    VERSION,
    Invocation,
    command,
    in_workspace,
    option,
    jdbc_options,
    table_option,
)
from feedloom.jobs import raw_tables
from feedloom.jobs.annotation import LabelledTable
from feedloom.jobs.datasets import export_annotated, prepare_datasets
from feedloom.jobs.label_evaluation import compare_labellers
from feedloom.operators.labelling import summarize_votes, with_keyword_label, with_votes
from feedloom.operators.listings import tagger_pages
from feedloom.storage.workspace import SAVE_MODES

_TWEETS = table_option("--tweets", "flattened tweets with a row_id")
_JDBC = jdbc_options("the raw table is in this database instead of the workspace")


@command(
    option("path", "the Parquet files to load"),
    in_workspace,
    VERSION,
    option(
        "--if-exists",
        "what to do with an existing table",
        choices=list(SAVE_MODES),
        default="fail",
    ),
    _JDBC,
)
def upload(run: Invocation) -> None:
    """Load Parquet files into a raw tweet table."""
    upload_args = (run.options.path, run.options.version, run.options.if_exists)
    if run.options.jdbc_url:
        raw_tables.upload_to_database(run.spark, run.jdbc, *upload_args)
    else:
        raw_tables.upload(run.workspace, *upload_args)


@command(
    option("path", "the Parquet folder to write"),
    in_workspace,
    VERSION,
    OVERWRITE,
    _JDBC,
)
def download(run: Invocation) -> DataFrame:
    """Export a raw tweet table to a Parquet directory."""
    download_args = (run.options.path, run.options.version, run.options.overwrite)
    if run.options.jdbc_url:
        return raw_tables.download_from_database(run.spark, run.jdbc, *download_args)
    return raw_tables.download(run.workspace, *download_args)


@command(in_workspace, _TWEETS, VERSION)
def load_checked(run: Invocation) -> DataFrame:
    """Append tweets that satisfy the raw table's constraints and show the rejected rows."""
    _, rejected_df = raw_tables.load_checked(
        run.workspace, run.table("tweets"), run.options.version
    )
    return rejected_df


@command(in_workspace)
def versions(run: Invocation) -> DataFrame:
    """List the stored versions of the raw dataset."""
    return raw_tables.describe_versions(run.workspace)


@command(in_workspace, KEYWORDS, VERSION, OVERWRITE)
def prepare(run: Invocation) -> DataFrame:
    """Split a raw table into labelled test, dev, weak-label and train datasets."""
    splits_df = prepare_datasets(
        run.workspace, run.keywords(), run.options.version, run.options.overwrite
    )
    return (
        splits_df.groupBy("split", "slabel", "label")
        .count()
        .orderBy("split", "slabel", "label")
    )


@command(in_workspace, EDITS, VERSION, OVERWRITE)
def export(run: Invocation) -> DataFrame:
    """Export a version's datasets for training, with annotators' corrections."""
    return export_annotated(
        run.workspace, run.table("edits"), run.options.version, run.options.overwrite
    )


@command(_TWEETS, KEYWORDS)
def summarize_rules(run: Invocation) -> DataFrame:
    """Report coverage, overlaps and conflicts of the labelling rules."""
    return summarize_votes(with_votes(run.table("tweets"), run.keywords()))


@command(_TWEETS, KEYWORDS, EDITS)
def evaluate_labels(run: Invocation) -> DataFrame:
    """Evaluate the keyword rule, the majority vote and the label model against human labels."""
    return compare_labellers(run.table("tweets"), run.keywords(), run.table("edits"))


@command(in_workspace, _TWEETS, KEYWORDS)
def start_annotation(run: Invocation) -> None:
    """Create the annotation table from tweets and their keyword labels."""
    LabelledTable(run.workspace).create(
        with_keyword_label(run.table("tweets"), run.keywords())
    )


@command(in_workspace, EDITS)
def merge_edits(run: Invocation) -> None:
    """Merge a batch of label edits into the annotation table."""
    LabelledTable(run.workspace).merge(run.table("edits"))


@command(in_workspace, PAGE)
def annotation_page(run: Invocation) -> DataFrame:
    """Show a page of the annotation table; use -1 for the last page."""
    return tagger_pages(
        LabelledTable(run.workspace).read(), [run.options.page]
    ).orderBy("text_id")
