"""Tests for model call deduplication, retries and error handling."""

from pyspark.sql.functions import col

from feedloom.operators.model_calls import call_model
from tests.helpers import assert_rows, create_text_df


def get_model_answers(spark, connect, texts, **options):
    answer_col = call_model(col("text"), connect, "int", first_pause=0, **options)
    return (
        create_text_df(spark, texts)
        .coalesce(1)
        .select("text", answer_col.alias("answer"))
        .select("text", "answer.*")
    )


def test_duplicate_texts_are_sent_once(spark):
    def connect():
        return lambda request: [len(request)] * len(request)

    assert_rows(
        get_model_answers(spark, connect, ["a", "a", None]),
        [("a", 2, None), ("a", 2, None), (None, 2, None)],
    )


def test_transient_failure_is_retried(spark):
    failures = [ConnectionError("starting"), TimeoutError("busy")]

    def connect():
        if failures:
            raise failures.pop()
        return lambda request: [len(text) for text in request]

    assert_rows(get_model_answers(spark, connect, ["abc"]), [("abc", 3, None)])


def test_permanent_failure_does_not_affect_other_requests(spark):
    def connect():
        return lambda request: [{"good": 1}[text] for text in request]

    result_df = get_model_answers(spark, connect, ["bad", "good"], request_size=1)
    assert_rows(result_df, [("bad", None, "KeyError: 'bad'"), ("good", 1, None)])
