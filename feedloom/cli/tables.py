"""Commands for batch jobs over stored files and tables."""

from pyspark.sql import DataFrame

from feedloom.cli.options import (
    KAFKA,
    KEYWORDS,
    Invocation,
    command,
    in_workspace,
    option,
    jdbc_options,
    table_option,
)
from feedloom.jobs import compaction, news_publishing, qa_dump
from feedloom.jobs.qa_network import build_interaction_network
from feedloom.jobs.user_graph import build_user_graph
from feedloom.operators.pages import extract_links, select_articles, unfetched_targets
from feedloom.operators.ranking import with_unique_ids
from feedloom.sources.default_selectors import selector_rules
from feedloom.sources.feeds import KafkaSink
from feedloom.sources.files import read_lines
from feedloom.sources.news import NEWS_FIELDS
from feedloom.storage import layout
from feedloom.storage.upserts import read_current_table, list_upsert_tables
from feedloom.storage.workspace import SAVE_MODES

_PAGES = table_option("--pages", "page_id, url, status and html")
_SITE_RULES = table_option("--site-rules", "where each site keeps each field")


@command(in_workspace, _PAGES, _SITE_RULES, KAFKA)
def publish_news(run: Invocation) -> DataFrame:
    """Extract articles from fetched pages, publish them and save them as JSON lines."""
    kafka_sink = KafkaSink(run.options.kafka) if run.options.kafka else None
    return news_publishing.publish_news(
        run.table("pages"), run.table("site_rules"), run.workspace, kafka_sink
    )


@command(
    _PAGES,
    option(
        "--rules",
        "table of selector rules, instead of the built-in ones",
        metavar="PATH",
    ),
)
def extract_articles(run: Invocation) -> DataFrame:
    """Extract article records from fetched pages using CSS selectors."""
    rules_df = run.table("rules") if run.options.rules else selector_rules(run.spark)
    fields = [
        name for name in (*NEWS_FIELDS, "links") if name not in ("link", "domain")
    ]
    return select_articles(
        run.table("pages").select("page_id", "url", "html"), rules_df, fields
    )


@command(_PAGES, _SITE_RULES)
def crawl_frontier(run: Invocation) -> DataFrame:
    """List the pagination and article links that have not been fetched yet."""
    pages_df = run.table("pages")
    return unfetched_targets(extract_links(pages_df, run.table("site_rules")), pages_df)


@command(option("path", "the XML files of the dump"), in_workspace)
def convert_dump(run: Invocation) -> DataFrame:
    """Convert the XML dump of a Q&A site into tables."""
    tables = qa_dump.convert_dump(
        read_lines(run.spark, run.options.path), run.workspace
    )
    return qa_dump.profile_column_completeness(run.workspace, tables)


@command(option("path", "the XML files of the dump"), in_workspace)
def interaction_network(run: Invocation) -> DataFrame:
    """Build and save a user interaction graph from the answers and comments in a Q&A dump."""
    lines_df = with_unique_ids(read_lines(run.spark, run.options.path), "line_id")
    return build_interaction_network(lines_df, run.workspace)


@command(in_workspace, table_option("--messages", "archived feed messages"), KEYWORDS)
def user_graph(run: Invocation) -> DataFrame:
    """Build the graph of users who tweet about AI."""
    return build_user_graph(run.table("messages"), run.keywords(), run.workspace)


@command(
    option("source", "a Parquet folder of flattened tweets"),
    option("folder", "the folder to replace"),
    option("--key", "a column that is unique in the source", default="message_id"),
    option(
        "--file-rows",
        "the most rows in a file",
        type=int,
        default=compaction.MAX_FILE_ROWS,
    ),
)
def compact(run: Invocation) -> DataFrame:
    """Compact a tweet dataset into fewer files, partitioned by day."""
    options = run.options
    return compaction.compact_by_day(
        run.spark, options.source, options.folder, options.key, options.file_rows
    )


@command(
    option("path", "the rows to store"),
    option("table", "the table to replace"),
    in_workspace,
    option("--key", "the column that joins use", required=True),
    option(
        "--buckets",
        "the number of buckets; the same for tables that are joined",
        type=int,
        required=True,
    ),
)
def bucket(run: Invocation) -> None:
    """Save a table bucketed and sorted by its join key to avoid shuffles in joins."""
    layout.save_bucketed(
        run.workspace,
        run.table("path"),
        run.options.table,
        run.options.key,
        run.options.buckets,
    )


@command(
    option("table", "a table of the workspace"),
    option("columns", "its integer columns", nargs="+"),
    in_workspace,
)
def analyze(run: Invocation) -> DataFrame:
    """Compute table statistics and store them in the catalog."""
    layout.analyze_table(run.workspace, run.options.table, run.options.columns)
    return layout.get_catalog_statistics(
        run.workspace, run.options.table, run.options.columns
    )


@command(
    option("table", "a table of the workspace, such as trending_hashtags or ai_tweets"),
    in_workspace,
    jdbc_options("the database that a dashboard reads", required=True),
    option(
        "--if-exists",
        "what to do with an existing table",
        choices=list(SAVE_MODES),
        default="fail",
    ),
    option(
        "--new-by",
        "append only the rows that are new by this unique integer column",
        metavar="KEY",
    ),
)
def publish_table(run: Invocation) -> None:
    """Copy a workspace table to a JDBC database."""
    options = run.options
    df = read_current_table(run.workspace, run.options.table)
    if options.new_by:
        run.jdbc.append_missing(df, options.table, options.new_by)
    else:
        run.jdbc.write(df, options.table, options.if_exists)


@command(
    option("statement", "a query in Spark SQL over the workspace's tables"),
    in_workspace,
)
def sql(run: Invocation) -> DataFrame:
    """Run a Spark SQL query against the workspace tables."""
    run.spark.catalog.setCurrentDatabase(run.workspace.database)
    for table_name in list_upsert_tables(run.workspace):
        read_current_table(run.workspace, table_name).createOrReplaceTempView(
            table_name
        )
    return run.spark.sql(run.options.statement)
