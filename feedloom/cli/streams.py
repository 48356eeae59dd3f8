"""Commands for feed ingestion and streaming analytics."""

from pyspark.sql import DataFrame

from feedloom.cli.options import (
    KAFKA,
    KEYWORDS,
    NAMES,
    REPLAY,
    Invocation,
    command,
    feed_options,
    in_workspace,
    mirrored,
    option,
    trigger_options,
)
from feedloom.sources.feeds import (
    MESSAGE_SCHEMA,
    NEWS_TOPIC,
    KafkaSink,
    json_lines_stream,
)
from feedloom.storage.batches import BatchFolder
from feedloom.streaming import (
    collection,
    ingest,
    layers,
    links,
    progress,
    routing,
    tagging,
    trending,
)


@command(
    in_workspace,
    feed_options(),
    trigger_options(),
    KEYWORDS,
    KAFKA,
    option(
        "--topic", "fill only this topic instead of both", choices=list(routing.ROUTES)
    ),
    option(
        "--languages",
        "the languages to keep",
        nargs="+",
        default=list(routing.LANGUAGES),
    ),
)
def route(run: Invocation) -> DataFrame | None:
    """Route a raw tweet feed into the AI topic and the mixed topic."""
    topic = run.options.topic
    brokers = run.options.kafka
    output_dir = run.workspace.path("topics", topic or "tweets")
    sink = (
        KafkaSink(brokers)
        if brokers
        else BatchFolder(run.spark, output_dir, MESSAGE_SCHEMA, ("topic",))
    )
    topics = [topic] if topic else list(routing.ROUTES)
    routing.route_feed(
        run.feed(),
        run.keywords(),
        run.workspace,
        sink,
        run.trigger,
        topics,
        run.options.languages,
    )
    return None if brokers else sink.read()


@command(
    in_workspace,
    feed_options(),
    trigger_options(),
    option("--folder", "write here instead of to the bronze lake"),
)
def dump_tweets(run: Invocation) -> DataFrame:
    """Append flattened tweets to the bronze layer and quarantine unparseable payloads."""
    output_dir = run.options.folder
    return ingest.dump_tweets(
        run.feed(), run.workspace, run.trigger, output_dir, set_aside=not output_dir
    )


@command(in_workspace)
def rejected(run: Invocation) -> DataFrame:
    """List the payloads rejected during bronze ingestion, with the reason for each."""
    return ingest.read_rejected_payloads(run.workspace)


@command(
    in_workspace,
    feed_options(),
    trigger_options(),
    REPLAY,
    option("--within", "how long ids are remembered", default=ingest.REDELIVERY_WINDOW),
)
def dump_unique_tweets(run: Invocation) -> DataFrame:
    """Append flattened tweets to the data lake, deduplicating redeliveries."""
    feed_df, trigger = run.ordered_feed("received_at", "unique_tweets")
    return ingest.dump_unique_tweets(
        feed_df, run.workspace, trigger, run.options.within
    )


@command(in_workspace, feed_options(), trigger_options())
def dump_news(run: Invocation) -> DataFrame:
    """Append scraped news to the bronze layer."""
    return ingest.dump_news(run.feed([NEWS_TOPIC]), run.workspace, run.trigger)


@command(
    in_workspace,
    feed_options(),
    trigger_options(),
    mirrored,
    REPLAY,
    option("--run-id", "the version number of the raw table", type=int, default=0),
    option(
        "--budget",
        "how many tweets to collect",
        type=int,
        default=collection.DEFAULT_TWEET_LIMIT,
    ),
)
def collect(run: Invocation) -> DataFrame:
    """Collect a fixed-size raw dataset from the two tweet topics, then stop."""
    feed_df, trigger = run.ordered_feed(
        "message_id", f"collection_{run.options.run_id}"
    )
    return collection.collect_tweets(
        feed_df, run.workspace, run.options.run_id, run.options.budget, trigger
    )


@command(
    in_workspace,
    feed_options(),
    trigger_options(),
    option("--rows", "tweets to print per batch", type=int, default=50),
)
def preview(run: Invocation) -> None:
    """Print the first flattened tweets of each micro-batch."""
    n_rows = run.options.rows
    ingest.preview_tweets(
        run.feed(),
        run.workspace,
        run.trigger,
        n_rows,
        lambda batch_df: batch_df.show(n_rows, 80),
    )


@command(in_workspace, feed_options(), trigger_options())
def ingest_backlog(run: Invocation) -> DataFrame:
    """Ingest tweets, rate-limited by --batch-limit, and log the progress of each micro-batch."""
    return progress.summarize_progress(
        progress.ingest_with_progress(run.feed(), run.workspace, run.trigger)
    )


@command(in_workspace, option("folder", "a folder of JSON-lines files"))
def audit(run: Invocation) -> DataFrame:
    """Count the tweets, notices and malformed records in a directory; a rerun reads only new files."""
    return ingest.audit_payloads(
        json_lines_stream(run.spark, run.options.folder), run.workspace
    )


@command(
    in_workspace,
    feed_options(or_bronze=True),
    trigger_options(),
    mirrored,
    option(
        "--approximate",
        "track only the dominant hashtags, in state of a fixed size",
        action="store_true",
    ),
)
def count_hashtags(run: Invocation) -> DataFrame:
    """Maintain running hashtag counts in a table."""
    track_fn = (
        trending.track_dominant_hashtags
        if run.options.approximate
        else trending.track_hashtags
    )
    return track_fn(run.tweets(), run.workspace, run.trigger)


@command(in_workspace, option("--top", "how many hashtags", type=int, default=20))
def top_hashtags(run: Invocation) -> DataFrame:
    """List the most frequent hashtags from the stored counts."""
    return trending.top_hashtags(run.workspace, run.options.top)


@command(in_workspace, feed_options(or_bronze=True), trigger_options(), mirrored, NAMES)
def tag_entities(run: Invocation) -> DataFrame:
    """Tag gazetteer names, dates and monetary amounts in tweets."""
    return tagging.tag_with_gazetteer(
        run.tweets(), run.table("names"), run.workspace, run.trigger
    )


@command(in_workspace, trigger_options(layers.EVERY_FIVE_MINUTES), NAMES)
def silver(run: Invocation) -> DataFrame:
    """Stream from the bronze layer and append extracted entities to the silver layer."""
    return layers.build_silver(run.table("names"), run.workspace, run.trigger)


@command(in_workspace, trigger_options(layers.EVERY_FIVE_MINUTES))
def gold(run: Invocation) -> DataFrame:
    """Stream from the silver layer and update the daily entity counts."""
    return layers.build_gold(run.workspace, run.trigger)


@command(in_workspace, feed_options(), trigger_options(), KEYWORDS)
def store_links(run: Invocation) -> DataFrame:
    """Upsert the links shared in AI tweets into a table."""
    return links.upsert_ai_links(run.feed(), run.keywords(), run.workspace, run.trigger)
