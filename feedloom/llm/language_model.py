"""Score texts by their marginal probability under a subword unigram model and under a word-count baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from feedloom.llm.lattice import END_TOKEN_ID, SubwordModel
from feedloom.llm.words import (
    WordIndex,
    to_list_array,
    to_struct_array,
    slice_by_bytes,
    make_text_udf,
    to_valid_utf8,
)
from feedloom.operators.joins import salted_join
from feedloom.storage.folders import stage

MAX_COMMON_WORDS = 2**18

_COMMON_WORD_BYTES = 48
_LATTICE_BYTES = 2**17
_PARTIAL_SCORES_SCHEMA = (
    "n_words bigint, n_known bigint, log_counts double, log_likelihood double, "
    "rare array<struct<word: string, times: bigint>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted to a corpus: subword probabilities and a table of every ``word`` with its ``count``.

    Words are split on ASCII whitespace, with A to Z lowercased. Each text ends with an end token.
    """

    subwords: SubwordModel
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        base_model: SubwordModel,
        passes: int = 3,
        prior_strength: float = 10_000.0,
    ) -> "LanguageModel":
        """Count the words in the corpus and fit the probabilities of ``base_model`` to them, keeping its vocabulary.

        Runs ``passes`` expectation-maximisation steps over the distinct words, using the base probabilities as a
        prior worth ``prior_strength`` pseudocounts. With zero passes or empty input, the probabilities are unchanged.
        A null or empty text counts as a single end token, and duplicate rows are each counted.
        """
        partial_counts = docs.select(to_valid_utf8()).mapInArrow(
            _count_words, "word string, count bigint"
        )
        word_counts = stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_words, n_distinct = word_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        n_texts, subwords = docs.count(), base_model
        for _ in range(passes):
            expected = word_counts.mapInArrow(
                partial(_compute_expected_counts, subwords=subwords),
                "piece bigint, uses double",
            )
            piece_counts = np.zeros(len(base_model.log_probs))
            piece_counts[END_TOKEN_ID] = n_texts
            for piece, total in expected.groupBy("piece").sum("uses").collect():
                piece_counts[piece] = total
            subwords = base_model.updated(piece_counts, prior_strength)
        return cls(
            subwords,
            word_counts,
            n_texts,
            n_words + n_texts,
            n_distinct + (n_texts > 0),
        )

    def score(
        self, docs: DataFrame, max_common_words: int = MAX_COMMON_WORDS
    ) -> DataFrame:
        """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the base-10 logarithm of the text's probability, summed over all subword segmentations.
        ``base_score`` is the equivalent under word counts with add-one smoothing, or 0 if the training corpus was empty.
        ``n_known`` counts tokens seen in training, and ``perplexity`` is the per-token perplexity derived from ``score``.

        At most ``max_common_words`` frequent words are serialised with the UDF. The rest are joined against the full
        table, so the limit affects the query plan but not the result. Null and empty texts count as a single end
        token. Texts and words of any length are scored in log space without truncation. Null ids and duplicate rows
        are each scored, other columns are ignored, and empty input produces empty output.
        """
        kernel = partial(
            _score_texts,
            subwords=self.subwords,
            common=self._common_words(max_common_words),
        )
        partial_scores = docs.select(
            "doc_id",
            inline(array(make_text_udf(kernel, _PARTIAL_SCORES_SCHEMA)("text"))),
        )
        staged_scores = stage(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_totals = (
            salted_join(
                staged_scores.select("row", inline("rare")),
                self.word_counts,
                "word",
                ["row"],
            )
            .groupBy("row")
            .agg(
                F.sum("times").alias("n_rare"),
                F.sum(col("times") * log10(col("count") + 1)).alias("log_rare"),
            )
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("log_counts") + zeroifnull("log_rare") + math.log10(self.n_texts + 1)
        )
        score = (
            col("log_likelihood") + float(self.subwords.log_probs[END_TOKEN_ID])
        ) / math.log(10)
        return (
            staged_scores.drop("rare")
            .join(rare_totals, "row", "left")
            .select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (col("n_known") + zeroifnull("n_rare") + int(self.n_texts > 0)).alias(
                    "n_known"
                ),
                (
                    log_counts
                    - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / n_tokens).alias("perplexity"),
            )
        )

    def _common_words(self, limit: int) -> pa.Table:
        """Collect up to ``limit`` of the most frequent short words, in whole frequency buckets, with log likelihoods."""
        short_words = self.word_counts.where(octet_length("word") <= _COMMON_WORD_BYTES)
        bucket_col = floor(8 * log2("count"))
        sizes = dict(short_words.groupBy(bucket_col).agg(count("*")).collect())
        top_buckets = [
            cutoff
            for cutoff in sizes
            if sum(size for bucket, size in sizes.items() if bucket >= cutoff) <= limit
        ]
        log_likelihood_udf = make_text_udf(
            partial(_compute_log_likelihoods, subwords=self.subwords), "double"
        )
        common = short_words.where(bucket_col.isin(top_buckets)).withColumn(
            "log_likelihood", log_likelihood_udf("word")
        )
        return common.toArrow().combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    ):
        vocabulary, ids = WordIndex(pc.ascii_lower(texts)).encode()
        yield pa.record_batch({"word": vocabulary, "count": np.bincount(ids)})


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], subwords: SubwordModel
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(subwords.log_probs))
    for word_counts in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["word"], _LATTICE_BYTES)
    ):
        piece_counts += subwords.expected_uses(
            word_counts["word"], word_counts["count"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _compute_log_likelihoods(words: pa.Array, subwords: SubwordModel) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                subwords.log_likelihoods(words[chunk])
                for chunk in slice_by_bytes(words, _LATTICE_BYTES)
            ]
        )
    )


def _score_texts(
    texts: pa.Array, subwords: SubwordModel, common: pa.Table
) -> pa.StructArray:
    """Return each text's log likelihood, its baseline sums over common words, and its rare word counts.

    Pieces never cross word boundaries, so a text's lattice factorises by word and each distinct word is scored once.
    """
    words = WordIndex(pc.ascii_lower(texts))
    vocabulary, ids = words.encode()
    word_stats = common.drop_columns("word").take(
        pc.index_in(vocabulary, common["word"])
    )
    counts = word_stats["count"].fill_null(0).to_numpy()
    log_likelihoods = word_stats["log_likelihood"].fill_null(0).to_numpy().copy()
    log_likelihoods[counts == 0] = _compute_log_likelihoods(
        vocabulary.filter(counts == 0), subwords
    )
    is_rare = (counts == 0)[ids]
    pairs, pair_counts = np.unique(
        words.owners[is_rare] << 32 | ids[is_rare], return_counts=True
    )
    return to_struct_array(
        n_words=words.counts,
        n_known=words.sum_by_text(~is_rare),
        log_counts=words.sum_by_text(np.log10(counts + 1)[ids]),
        log_likelihood=words.sum_by_text(log_likelihoods[ids]),
        rare=to_list_array(
            to_struct_array(
                word=vocabulary.take(pairs & 0xFFFFFFFF), times=pair_counts
            ),
            pairs >> 32,
            len(texts),
        ),
    )
