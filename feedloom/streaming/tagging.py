"""Tag named entities in a stream of tweets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer
from pyspark.sql.types import StringType, StructType

from feedloom.jobs.name_tagging import load_name_tagger
from feedloom.operators.entities import Gazetteer
from feedloom.operators.model_calls import Model, call_model
from feedloom.storage.batches import BATCH_ID, BatchTable
from feedloom.storage.upserts import UpsertTable
from feedloom.storage.workspace import Workspace
from feedloom.streaming.runner import LIVE_TRIGGER, Trigger, append_batches

GAZETTEER_TABLE = "tweet_entities"
NAMES_TABLE = "tweet_names"
MODEL_TABLE = "model_entities"
REPAIRS_TABLE = "model_entity_repairs"
ENTITY_LIST_TYPE = "array<struct<ner:string,word:string>>"


def get_tagged_schema(tweets: DataFrame) -> StructType:
    """Return the output schema of ``Gazetteer.tag`` for these tweets."""
    return (
        StructType(list(tweets.schema))
        .add("ner", StringType())
        .add("word", StringType())
    )


def tag_with_gazetteer(
    tweets: DataFrame,
    term_lists: DataFrame,
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
) -> DataFrame:
    """Append one row per tweet and entity type to ``tweet_entities`` and return the table."""
    table = BatchTable(workspace, GAZETTEER_TABLE, get_tagged_schema(tweets))
    append_batches(
        tweets,
        table,
        workspace.checkpoint(GAZETTEER_TABLE),
        trigger,
        Gazetteer(term_lists).tag,
    )
    return table.read()


def tag_names(
    tweets: DataFrame, workspace: Workspace, trigger: Trigger = LIVE_TRIGGER
) -> DataFrame:
    """Append each name that the saved tagger finds in a tweet to ``tweet_names`` and return the table."""
    tagger = load_name_tagger(workspace)
    table = BatchTable(
        workspace, NAMES_TABLE, get_tagged_schema(tweets.select("message_id"))
    )

    def tag_batch(batch: DataFrame) -> DataFrame:
        return (
            tagger.with_names(batch)
            .select("message_id", inline_outer("names"))
            .dropna(subset="ner")
        )

    append_batches(
        tweets.select("message_id", "text"),
        table,
        workspace.checkpoint(NAMES_TABLE),
        trigger,
        tag_batch,
    )
    return table.read()


def tag_with_model(
    tweets: DataFrame,
    model_factory: Callable[[], Model],
    workspace: Workspace,
    trigger: Trigger = LIVE_TRIGGER,
    **call_options
) -> DataFrame:
    """Append tweets to ``model_entities`` with the ``entities`` extracted by an external model.

    Model failures do not stop the stream: affected tweets are stored with the ``error`` and can be
    retried with ``repair_model_tags``. See ``call_model`` for the model factory and call options.
    """
    tagged = _with_entities(
        tweets.select("message_id", "text"), model_factory, call_options
    )
    table = BatchTable(workspace, MODEL_TABLE, tagged.schema)
    append_batches(tagged, table, workspace.checkpoint(MODEL_TABLE), trigger)
    return read_model_tags(workspace)


def repair_model_tags(
    model_factory: Callable[[], Model], workspace: Workspace, **call_options
) -> DataFrame:
    """Retry the model call for tweets that still have an error and return all tags."""
    failed = (
        read_model_tags(workspace)
        .where(col("error").isNotNull())
        .select("message_id", "text")
    )
    repairs = UpsertTable(workspace, REPAIRS_TABLE, "message_id")
    repairs.upsert(
        _with_entities(failed, model_factory, call_options), repairs.last_number + 1
    )
    return read_model_tags(workspace)


def read_model_tags(workspace: Workspace) -> DataFrame:
    """Return ``message_id``, ``text``, ``entities`` and ``error`` for every tweet, with repairs applied."""
    stored = workspace.table(MODEL_TABLE).drop(BATCH_ID)
    repairs = UpsertTable(workspace, REPAIRS_TABLE, "message_id")
    if not repairs.holds(0):
        return stored
    return stored.join(repairs.read(), "message_id", "anti").unionByName(repairs.read())


def _with_entities(
    tweets: DataFrame, model_factory: Callable[[], Model], call_options: dict
) -> DataFrame:
    response = call_model(col("text"), model_factory, ENTITY_LIST_TYPE, **call_options)
    with_response = tweets.withColumn("answer", response)
    return with_response.select(
        *tweets.columns, col("answer.result").alias("entities"), "answer.error"
    )
