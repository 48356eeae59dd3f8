"""Route the raw tweet feed to the AI and mixed topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    explode,
    when,
)

from feedloom.operators.keywords import AI, GENERAL, LOOKALIKE, KeywordLists
from feedloom.sources.feeds import AI_TOPIC, MIXED_TOPIC
from feedloom.sources.tweets import full_text, parse_tweets
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, BatchSink, Trigger, append_batches

# Maps each topic to the keyword lists that route tweets to it.
ROUTES = {AI_TOPIC: (AI,), MIXED_TOPIC: (AI, LOOKALIKE, GENERAL)}
LANGUAGES = ("en",)


def route(
    messages: DataFrame,
    keywords: KeywordLists,
    topics: Sequence[str],
    languages: Sequence[str],
) -> DataFrame:
    """Filter tweets by language and emit each original message once per topic whose keywords it matches."""
    tweets = parse_tweets(messages).where(col("tweet.lang").isin(*languages))
    target_topics = [
        when(
            array_contains(
                array(*[col("matches")[name] for name in ROUTES[topic]]), True
            ),
            topic,
        )
        for topic in topics
    ]
    return keywords.mark(tweets, full_text(col("tweet"))).select(
        "message_id",
        explode(array_compact(array(*target_topics))).alias("topic"),
        "received_at",
        "payload",
    )


def route_feed(
    feed: DataFrame,
    term_lists: DataFrame,
    workspace: Workspace,
    sink: BatchSink,
    trigger: Trigger = LIVE_TRIGGER,
    topics: Sequence[str] = tuple(ROUTES),
    languages: Sequence[str] = LANGUAGES,
) -> None:
    """Publish a feed to one or both topics, reading and parsing it only once."""
    keywords = KeywordLists(
        term_lists, sorted({name for topic in topics for name in ROUTES[topic]})
    )
    checkpoint = workspace.checkpoint("_".join(["routing", *sorted(topics)]))
    append_batches(
        feed,
        sink,
        checkpoint,
        trigger,
        lambda batch: route(batch, keywords, topics, languages),
    )
