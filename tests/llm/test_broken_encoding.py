"""Tests that operators tolerate invalid UTF-8. The malformed texts and email address are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedloom.llm.language_model import LanguageModel
from feedloom.llm.lattice import SubwordModel
from feedloom.llm.packing import pack_sequences
from feedloom.llm.personal_data import find_personal_data, redact
from feedloom.llm.repetition import evaluate_repetition
from feedloom.llm.simhash import fingerprint
from feedloom.llm.tokenizers import BytePairTokenizer
from feedloom.llm.toxicity import ToxicityModel
from tests.helpers import assert_rows, create_df
from tests.llm.corpora import corpus

PAYLOADS = [b"caf\xe9 \x80\x80 write to me@example.org \xf0\x9f", b"\xff plain words"]


def toxicity(docs):
    labels_df = docs.select("doc_id", col("doc_id").alias("toxic"))
    return ToxicityModel.fit(docs, labels_df).score(docs).drop("text")


def likelihood(docs):
    return LanguageModel.fit(
        docs, SubwordModel.from_scores({b" to": -1.0}), passes=0
    ).score(docs)


OPERATORS = {
    "repetition": lambda docs: evaluate_repetition(docs).drop("text"),
    "fingerprint": lambda docs: docs.select("doc_id", fingerprint("text")),
    "masking": lambda docs: redact(find_personal_data(docs)).where("size(spans) > 0"),
    "packing": lambda docs: pack_sequences(docs, BytePairTokenizer.load()).select(
        "doc_id", F.hex("tokens")
    ),
    "toxicity": toxicity,
    "likelihood": likelihood,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_read_as_replacement_characters(spark, name):
    raw_df = create_df(spark, "doc_id bigint, text binary", enumerate(PAYLOADS))
    malformed_df = raw_df.withColumn("text", col("text").cast("string"))
    sanitized_df = corpus(
        spark, [payload.decode(errors="replace") for payload in PAYLOADS]
    )
    assert_rows(OPERATORS[name](malformed_df), OPERATORS[name](sanitized_df).collect())
