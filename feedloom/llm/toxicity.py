"""Sentence-level toxicity detection trained only on document-level labels.

This is multiple-instance learning. Each sentence gets a logistic score from its cues, which are word and
prefix features. A document is toxic if any sentence is, so the scores are combined by noisy-OR:
``P(document) = 1 - (1 - leak) * prod(1 - P(sentence))``. The code works with hazards, ``-log(1 - P)``,
which are additive under noisy-OR. A sentence without cues has hazard 0, so length alone never raises a score.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, size, when, xxhash64

from feedloom.llm.columns import with_struct_fields
from feedloom.llm.words import (
    WHITE_SPACE,
    WordIndex,
    to_list_array,
    bytes_isin,
    to_struct_array,
    slice_by_bytes,
    make_text_udf,
    to_valid_utf8,
)
from feedloom.operators.frames import create_small_dataframe
from feedloom.storage.folders import stage

TOXICITY_THRESHOLD = 0.7
STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_CUE_LENGTH = 64

_SENTENCE_BIAS = -4.0
_MIN_LIKELIHOOD_RATIO_STATISTIC = 7.0
_MIN_ENRICHMENT = 3.0
_CUE_PENALTY = 20.0
_DROPOUT = 0.3
_TRAINING_STEPS = 300
_SCORES_SCHEMA = "score double, toxic_sentences array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with a weight per cue and a leak, the baseline hazard of a document without cues.

    A cue is a lowercase word of up to ``MAX_CUE_LENGTH`` characters, or a prefix of any word followed by ``*``.
    """

    cues: Mapping[str, float]
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_cues: int = 20_000,
        max_cue_mentions: int = 4_000_000,
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        Training uses a deterministic sample of at most ``max_examples`` labelled ids. Spark counts all their
        cues and selects the ``max_cues`` most strongly associated with toxic documents. To bound memory, weights
        are then trained on as many complete examples as fit within ``max_cue_mentions`` mentions of those cues.
        An example that alone exceeds a tenth of this limit is used for cue selection but not for the weights.

        Null ids and labels are ignored. Texts are deduplicated and count as toxic if any of their labels is.
        Unless both classes are present, the model has no cues and scores everything 0.
        """
        examples = _sample_examples(docs, labels, max_examples)
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return cls({}, 0.0)
        cues, g_statistics = _select_cues(
            examples, class_counts[True], class_counts[False], max_cues
        )
        weights, leak = _fit_noisy_or(
            _collect_cue_bags(examples, cues, max_cue_mentions),
            _CUE_PENALTY / g_statistics,
        )
        return cls(
            {
                cue: weight
                for cue, weight in zip(cues.to_pylist(), weights.tolist())
                if weight > 0
            },
            leak,
        )

    def score(
        self,
        docs: DataFrame,
        threshold: float = TOXICITY_THRESHOLD,
        sentence_threshold: float = 0.3,
    ) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and ``toxic_sentences``.

        ``toxic_sentences`` lists the ``start``, ``end`` and ``score`` of each sentence scoring at least
        ``sentence_threshold``. Spans run from the first word to the last, in code points, with an exclusive end.
        A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by whitespace.

        Scores depend only on the text, which is never truncated; null and empty texts are scored on the leak
        alone. Duplicate rows are each scored, and empty input gives empty output.
        """
        scorer = partial(
            _score_texts,
            cues=pa.array(list(self.cues), pa.string()),
            weights=np.array([*self.cues.values(), 0.0]),
            leak=self.leak,
            sentence_threshold=sentence_threshold,
        )
        scored = with_struct_fields(docs, make_text_udf(scorer, _SCORES_SCHEMA)("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new Parquet directory."""
        create_small_dataframe(
            spark,
            [(dict(self.cues), self.leak)],
            "cues map<string,double>, leak double",
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(*spark.read.parquet(folder).first())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct texts with their labels. Ids are sampled first to avoid shuffling the corpus."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    matched_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", to_valid_utf8()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))


def _select_cues(
    examples: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the cues significantly overrepresented in toxic documents and their likelihood-ratio (G) statistics."""

    def g_test_term(observed: Column, class_size: int) -> Column:
        expected = (col("toxic") + col("clean")) * class_size / (n_toxic + n_clean)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    partial_counts = examples.mapInArrow(
        _count_cues, "cue string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    g_statistic = g_test_term(col("toxic"), n_toxic) + g_test_term(
        col("clean"), n_clean
    )
    is_enriched = col("toxic") / n_toxic >= _MIN_ENRICHMENT * col("clean") / n_clean
    is_candidate = (
        is_enriched
        & (g_statistic >= _MIN_LIKELIHOOD_RATIO_STATISTIC)
        & (F.length("cue") <= MAX_CUE_LENGTH)
    )
    candidates = counts.where(is_candidate).select("cue", g_statistic.alias("surprise"))
    top_cues = candidates.orderBy(desc("surprise"), "cue").take(max_cues)
    return pa.array([row.cue for row in top_cues], pa.string()), np.array(
        [row.surprise for row in top_cues]
    )


def _collect_cue_bags(
    examples: DataFrame, cues: pa.Array, max_mentions: int
) -> pa.Table:
    """Collect each example's label and per-sentence cue ``mentions``, up to ``max_mentions`` in total."""
    mentions_udf = make_text_udf(
        partial(_mentions, cues=cues), "array<struct<sentence: int, cue: int>>"
    )
    bags = stage(
        examples.select(
            xxhash64("text").alias("draw"),
            "toxic",
            mentions_udf("text").alias("mentions"),
        )
    )
    # Drop oversized examples so that a single one cannot exhaust the mention budget.
    bags = bags.where(size("mentions") <= max_mentions // 10)
    hashes, sizes = (
        np.array(sorted(bags.select("draw", size("mentions")).collect()))
        .reshape(-1, 2)
        .T
    )
    excluded_hashes = hashes[np.cumsum(sizes) > max_mentions]
    return (
        (
            bags.where(col("draw") < int(excluded_hashes[0]))
            if len(excluded_hashes)
            else bags
        )
        .toArrow()
        .sort_by("draw")
    )


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak by maximizing the label likelihood with projected Adam.

    Each cue is regularized by ``penalty * log(1 + weight)``, which favours a few strong cues over many weak ones.
    Each step applies sentence dropout, so a cue is learned even if it always co-occurs with a stronger one.
    """
    toxic = bags["toxic"].to_numpy()
    mentions = bags["mentions"].combine_chunks()
    cue_ids, sentence_numbers = (
        mentions.flatten().field(name).to_numpy().astype(np.int64)
        for name in ("cue", "sentence")
    )
    sentence_keys, sentence_indices = np.unique(
        pc.list_parent_indices(mentions).to_numpy() << 32 | sentence_numbers,
        return_inverse=True,
    )
    doc_indices = sentence_keys >> 32
    rng = np.random.default_rng(0)
    weights = np.ones(len(penalties))
    leak = 0.01
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        weight_sums = np.bincount(sentence_indices, weights[cue_ids], len(doc_indices))
        keep_mask = rng.random(len(doc_indices)) >= _DROPOUT
        label_over_prob = toxic / _hazard_to_probability(
            leak
            + np.bincount(doc_indices, keep_mask * _hazard(weight_sums), len(toxic))
        )
        sentence_gradient = (
            keep_mask
            * (1 - label_over_prob)[doc_indices]
            / (1 + np.exp(-_SENTENCE_BIAS - weight_sums))
        )
        gradient = np.bincount(
            cue_ids, sentence_gradient[sentence_indices], len(weights)
        ) + penalties / (1 + weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights = np.maximum(
            weights
            - 0.2
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9),
            0,
        )
        leak = (leak * label_over_prob.sum() + 0.1) / (len(toxic) + 1)
    return weights, float(leak)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return the hazard of each sentence's logistic score, minus that of a sentence without cues."""
    return np.logaddexp(0, _SENTENCE_BIAS + weight_sums) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


class _SentenceIndex:
    """An index of the words in a batch of texts, their sentence numbers and each distinct word's candidate cues."""

    def __init__(self, texts: pa.Array):
        self.words = WordIndex(texts, WHITE_SPACE + string.punctuation.encode())
        vocabulary, self.word_ids = self.words.encode()
        data = self.words.data
        is_sentence_end = bytes_isin(data, b".!?") & np.roll(
            bytes_isin(data, WHITE_SPACE), -1
        ) | (data == ord("\n"))
        self.numbers = np.searchsorted(
            np.flatnonzero(is_sentence_end), self.words.starts
        )
        terms = pc.utf8_lower(pc.utf8_trim(vocabulary, "«»„“”‘’¡¿…–—"))
        self.offered = pa.concat_arrays(
            [terms, *[self._stems(terms, length) for length in STEM_LENGTHS]]
        )

    def cue_ids(self, cues: pa.Array) -> np.ndarray:
        """Return indices into ``cues`` (-1 if absent), with one row per cue type and one column per distinct word."""
        return (
            pc.index_in(self.offered, cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)
        )

    @staticmethod
    def _stems(terms: pa.Array, length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, length), "*", ""
        )
        return pc.if_else(pc.greater_equal(pc.utf8_length(terms), length), stems, None)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples containing each cue, yielding partial counts per slice."""
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        sentences = _SentenceIndex(examples["text"])
        toxic = examples["toxic"].to_numpy(zero_copy_only=False)
        cues = sentences.offered.drop_null().unique()
        counts = np.zeros(2 * len(cues), np.int64)
        for cue_ids in sentences.cue_ids(cues)[:, sentences.word_ids]:
            doc_cue_keys = pc.unique(
                (sentences.words.owners << 32 | cue_ids)[cue_ids >= 0]
            ).to_numpy()
            counts += np.bincount(
                2 * (doc_cue_keys & 0xFFFFFFFF) + toxic[doc_cue_keys >> 32],
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"cue": cues, "toxic": counts[1::2], "clean": counts[0::2]}
        )


def _mentions(texts: pa.Array, cues: pa.Array) -> pa.ListArray:
    sentences = _SentenceIndex(texts)
    cue_ids = sentences.cue_ids(cues).T[sentences.word_ids]
    word_indices, cue_types = np.nonzero(cue_ids >= 0)
    mentions = to_struct_array(
        sentence=sentences.numbers[word_indices].astype(np.int32),
        cue=cue_ids[word_indices, cue_types],
    )
    return to_list_array(mentions, sentences.words.owners[word_indices], len(texts))


def _score_texts(
    texts: pa.Array,
    cues: pa.Array,
    weights: np.ndarray,
    leak: float,
    sentence_threshold: float,
) -> pa.StructArray:
    sentences = _SentenceIndex(texts)
    words = sentences.words
    first_words = np.flatnonzero(np.diff(sentences.numbers, prepend=-1))
    last_words = np.flatnonzero(np.diff(sentences.numbers, append=-1))
    word_weights = weights[sentences.cue_ids(cues)].sum(axis=0)[sentences.word_ids]
    hazard = _hazard(np.add.reduceat(word_weights, first_words))
    is_toxic = _hazard_to_probability(hazard) >= sentence_threshold
    text_indices = words.owners[first_words[is_toxic]]
    start, end = words.code_points(
        np.array(
            [words.starts[first_words[is_toxic]], words.ends[last_words[is_toxic]]]
        ),
        text_indices,
    )
    toxic_spans = to_struct_array(
        start=start, end=end, score=_hazard_to_probability(hazard[is_toxic])
    )
    return to_struct_array(
        score=_hazard_to_probability(leak + words.sum_by_text(hazard, first_words)),
        toxic_sentences=to_list_array(toxic_spans, text_indices, len(texts)),
    )
