"""Commands that train models and apply them to streams."""

from pkgutil import resolve_name

from pyspark.sql import DataFrame

from feedloom.cli.options import (
    EDITS,
    KEYWORDS,
    LEXICON,
    OVERWRITE,
    PAGE,
    VERSION,
    Invocation,
    command,
    feed_options,
    in_workspace,
    mirrored,
    option,
    trigger_options,
    table_option,
)
from feedloom.jobs.ai_classifier import train_on_exports
from feedloom.jobs.cycle import run_model_pipeline
from feedloom.jobs.name_tagging import train_name_tagger
from feedloom.jobs.sentiment import train_sentiment_model
from feedloom.jobs.topic_training import train_topics
from feedloom.models.text_classifier import SENTIMENT_NGRAMS, SENTIMENT_WORDS
from feedloom.models.topics import ITERATIONS, N_TOPICS
from feedloom.operators.listings import dashboard_page
from feedloom.operators.ranking import with_unique_ids
from feedloom.sources.feeds import NEWS_TOPIC
from feedloom.sources.files import read_lines
from feedloom.streaming import scoring, tagging
from feedloom.streaming.collection import DEFAULT_TWEET_LIMIT
from feedloom.streaming.runner import AVAILABLE_NOW_TRIGGER

_RECIPES = {"ngrams": SENTIMENT_NGRAMS, "words": SENTIMENT_WORDS}
_FEATURES = option(
    "--features",
    "single words, or runs of up to three",
    choices=list(_RECIPES),
    default="ngrams",
)
_MODEL = option(
    "--model",
    "a function that connects to the model; see call_model",
    required=True,
    metavar="MODULE:FUNCTION",
)


@command(
    option("path", "headerless CSV files of target, id, date, flag, user and text"),
    in_workspace,
    _FEATURES,
)
def train_sentiment(run: Invocation) -> DataFrame:
    """Train, save and evaluate a sentiment model."""
    lines_df = with_unique_ids(
        read_lines(run.spark, run.options.path).select("line"), "line_id"
    )
    return train_sentiment_model(
        lines_df, run.workspace, _RECIPES[run.options.features]
    )


@command(
    in_workspace, feed_options(or_bronze=True), trigger_options(), mirrored, _FEATURES
)
def score_sentiment(run: Invocation) -> DataFrame:
    """Classify tweets as negative or positive with the saved sentiment model."""
    return scoring.score_sentiment(
        run.tweets(), run.workspace, run.trigger, _RECIPES[run.options.features]
    )


@command(in_workspace, VERSION)
def train_classifier(run: Invocation) -> DataFrame:
    """Train and evaluate the AI classifier on a version's exported datasets, reusing a saved model if one exists."""
    return train_on_exports(run.workspace, run.options.version)


@command(
    in_workspace, feed_options(or_bronze=True), trigger_options(), mirrored, VERSION
)
def score_tweets(run: Invocation) -> DataFrame:
    """Score tweets with the saved AI classifier."""
    return scoring.score_ai_tweets(
        run.tweets(), run.workspace, run.options.version, run.trigger
    )


@command(in_workspace, PAGE)
def dashboard(run: Invocation) -> DataFrame:
    """Show a page of each dashboard listing: all scored tweets and AI tweets."""
    page_df = dashboard_page(
        run.workspace.table(scoring.AI_TABLE), "message_id", run.options.page
    )
    return page_df.orderBy("listing", "position")


@command(
    in_workspace,
    feed_options(),
    trigger_options(AVAILABLE_NOW_TRIGGER),
    KEYWORDS,
    EDITS,
    VERSION,
    OVERWRITE,
    option(
        "--archive",
        "a table of stored tweets to add to the collected ones",
        metavar="PATH",
    ),
    option(
        "--budget", "how many tweets to collect", type=int, default=DEFAULT_TWEET_LIMIT
    ),
)
def cycle(run: Invocation) -> DataFrame:
    """Run the model pipeline for one version: collect, prepare, export, train, score and serve."""
    options = run.options
    inputs = (run.feed(), run.keywords(), run.table("edits"))
    archive_df = run.table("archive") if options.archive else None
    return run_model_pipeline(
        *inputs,
        run.workspace,
        options.version,
        archive_df,
        options.budget,
        run.trigger,
        options.overwrite
    )


@command(
    option(
        "mode",
        "learn from the news lake, or apply the stored model to --feed",
        choices=["train", "predict"],
    ),
    in_workspace,
    LEXICON,
    feed_options(required=False),
    trigger_options(scoring.EVERY_MINUTE),
    mirrored,
    option("--topics", "how many topics to learn", type=int, default=N_TOPICS),
    option(
        "--iterations",
        "how many passes to make over the headlines",
        type=int,
        default=ITERATIONS,
    ),
)
def topics(run: Invocation) -> DataFrame:
    """Train a topic model on news headlines, or predict the topic of each incoming article."""
    options = run.options
    lexicon_df = run.table("lexicon")
    if options.mode == "train":
        return train_topics(
            run.workspace,
            lexicon_df,
            n_topics=options.topics,
            iterations=options.iterations,
        )
    if not options.feed:
        raise SystemExit("feedloom topics predict: --feed is required")
    return scoring.assign_topics(
        run.feed([NEWS_TOPIC]), lexicon_df, run.workspace, run.trigger
    )


@command(
    in_workspace,
    table_option("--annotated", "text and the entities that annotators marked in it"),
)
def train_names(run: Invocation) -> None:
    """Train and save the statistical named entity recognition (NER) model."""
    train_name_tagger(run.table("annotated"), run.workspace)


@command(in_workspace, feed_options(or_bronze=True), trigger_options(), mirrored)
def tag_names(run: Invocation) -> DataFrame:
    """Tag tweets with the saved NER model, which also detects names missing from the gazetteer."""
    return tagging.tag_names(run.tweets(), run.workspace, run.trigger)


@command(in_workspace, feed_options(or_bronze=True), trigger_options(), _MODEL)
def tag_with_model(run: Invocation) -> DataFrame:
    """Tag tweets with an external model, continuing after service failures."""
    return tagging.tag_with_model(
        run.tweets(), resolve_name(run.options.model), run.workspace, run.trigger
    )


@command(in_workspace, _MODEL)
def repair_tags(run: Invocation) -> DataFrame:
    """Retry tweets that the external model failed to tag."""
    return tagging.repair_model_tags(resolve_name(run.options.model), run.workspace)
