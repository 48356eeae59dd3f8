"""Encode text as fixed-length sequences of word ids for neural text models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, transform

from feedloom.functions.arrays import last_items, pad_right
from feedloom.functions.text import unpunctuated_words
from feedloom.operators.dictionary import LookupTable
from feedloom.operators.ranking import most_frequent

PADDING_ID, UNKNOWN_ID, FIRST_WORD_ID = 0, 1, 2
VOCABULARY_SIZE = 8_000
SEQUENCE_LENGTH = 128


def build_vocabulary(df: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return ``word``, ``word_id`` and ``count`` for the most frequent words in ``text``. All ids are below ``size``."""
    words = df.select(explode(unpunctuated_words(col("text"))).alias("word"))
    ranked = most_frequent(words, ["word"], size - FIRST_WORD_ID)
    return ranked.select(
        "word", (col("position") - 1 + FIRST_WORD_ID).alias("word_id"), "count"
    )


def with_word_ids(
    df: DataFrame, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``n_words``, the text's word count, and ``word_ids``, the right-padded ids of its last ``length`` words."""
    tokenized = df.withColumn("_words", unpunctuated_words(coalesce("text", lit(""))))
    with_ids = LookupTable(vocabulary.select("word", "word_id")).look_up(
        tokenized, last_items(col("_words"), length), "_ids"
    )
    ids = transform("_ids", lambda word_id: coalesce(word_id, lit(UNKNOWN_ID)))
    output_cols = {
        "n_words": F.size("_words"),
        "word_ids": pad_right(ids, length, lit(PADDING_ID)),
    }
    return with_ids.withColumns(output_cols).drop("_words", "_ids")
