"""A statistical named entity tagger that also classifies names missing from the gazetteer.

Candidates are sequences of capitalised words, weekdays and relative dates. A Naive Bayes model trained on
annotated texts uses word and shape features to assign each an entity type, or none. The model is a table with
one row per feature, so training is a single aggregation and tagging is a lookup and a sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    length,
    lit,
    log,
    named_struct,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from feedloom.functions.arrays import argmax, let
from feedloom.functions.text import find_all
from feedloom.operators.dictionary import INLINE_LIMIT, LookupTable
from feedloom.operators.frames import with_column_once
from feedloom.storage.folders import materialize

OUTSIDE_TAG = "O"
CLASSES = (OUTSIDE_TAG, "PERSON", "ORG", "GPE", "DATE")

_WEEKDAY_PATTERN = "(?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day"
_RELATIVE_DATE_PATTERN = rf"(?:(?:next|last) (?:week|month|year|{_WEEKDAY_PATTERN})|{_WEEKDAY_PATTERN}|yesterday|today|tomorrow)"
_WORD_END_PATTERN = r"(?![\p{L}\p{N}])"
_CAPITALISED_PATTERN = (
    r"(?:\p{Lu}\. |\p{Lu}')*+\p{Lu}\p{Ll}\p{L}*+(?:['-]\p{Lu}\p{L}*+)*+"
)
_WORD_PATTERN = rf"(?!{_WEEKDAY_PATTERN})(?:(?:Co|Inc|Ltd|Jr|Sr)\.|{_CAPITALISED_PATTERN}){_WORD_END_PATTERN}"
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}#@'_-])(?:{_WORD_PATTERN}(?: {_WORD_PATTERN})*+|{_RELATIVE_DATE_PATTERN}|\p{{Lu}}{{2,}}+){_WORD_END_PATTERN}"
_PRIOR_FEATURE = "any"
_N_FEATURES = 6
_SMOOTHING = 1.0


def extract_annotated_names(text: Column, entities: Column) -> Column:
    """Return the distinct (``ner``, ``word``) pairs of annotated spans, skipping invalid offsets and unknown types."""

    def is_valid_span(span: Column) -> Column:
        in_bounds = (
            (span.start_char >= 0)
            & (span.start_char < span.end_char)
            & (span.end_char <= length(text))
        )
        return in_bounds & span.ner.isin(*CLASSES[1:])

    def extract_name(span: Column) -> Column:
        word = substr(text, span.start_char + 1, span.end_char - span.start_char)
        return named_struct(lit("ner"), span.ner, lit("word"), word)

    return array_distinct(transform(F.filter(entities, is_valid_span), extract_name))


def fit_weights(annotated_df: DataFrame) -> DataFrame:
    """Train on ``text`` and ``entities`` and return one row per ``feature`` with its per-class ``weights``.

    Each entity has ``start_char``, ``end_char`` and ``ner``. Rows with null entities are skipped as unannotated.
    """
    names = extract_annotated_names(col("text"), col("entities")).alias("names")
    candidates = annotated_df.dropna(subset="entities").select(
        names, explode(_candidates()).alias("candidate")
    )
    label = array_min(
        F.filter("names", lambda name: name.word == col("candidate"))["ner"]
    )
    feature = explode(_extract_features(col("candidate"))).alias("feature")
    examples = candidates.select(
        coalesce(label, lit(OUTSIDE_TAG)).alias("label"), feature
    )
    count_exprs = [count_if(col("label") == tag).alias(tag) for tag in CLASSES]
    counts = materialize(examples.groupBy("feature").agg(*count_exprs))
    prior_counts = counts.where(col("feature") == _PRIOR_FEATURE).first()
    class_totals = {
        tag: (prior_counts[tag] if prior_counts else 0) + 1 / len(CLASSES)
        for tag in CLASSES
    }

    def compute_weight(tag: str) -> Column:
        prior = class_totals[tag] / sum(class_totals.values())
        likelihood = (col(tag) + _SMOOTHING * prior) / class_totals[tag]
        return log(when(col("feature") == _PRIOR_FEATURE, prior).otherwise(likelihood))

    return counts.select(
        "feature", array(*map(compute_weight, CLASSES)).alias("weights")
    )


class NameTagger:
    """Tags named entities using a weights table of any size from ``fit_weights``."""

    def __init__(self, weights: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._weights = LookupTable(weights.select("feature", "weights"), inline_limit)

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add ``names``: the distinct (``ner``, ``word``) pairs in each ``text``, in order of appearance."""

        def classify_candidate(candidate: Column, position: Column) -> Column:
            feature_weights = array_compact(
                F.slice("_weights", position * _N_FEATURES + 1, _N_FEATURES)
            )
            scores = aggregate(
                feature_weights, lit([0.0] * len(CLASSES)), _add_elementwise
            )
            return named_struct(
                lit("ner"), lit(list(CLASSES))[argmax(scores)], lit("word"), candidate
            )

        candidates_df = with_column_once(df, "_candidates", _candidates())
        weighted_df = self._weights.look_up(
            candidates_df,
            flatten(transform("_candidates", _extract_features)),
            "_weights",
        )
        names = F.filter(
            transform("_candidates", classify_candidate),
            lambda name: name.ner != OUTSIDE_TAG,
        )
        evaluated_once_df = with_column_once(weighted_df, "_weights", col("_weights"))
        return evaluated_once_df.select(
            *df.columns, array_distinct(names).alias("names")
        )


def _candidates() -> Column:
    return find_all(coalesce("text", lit("")), _CANDIDATE_PATTERN)


def _extract_features(candidate: Column) -> Column:
    shape = regexp_replace(
        regexp_replace(candidate, r"\p{Ll}++", "x"), r"\p{Lu}++", "X"
    )

    def build_features(last_word: Column) -> Column:
        features = {
            "shape": shape,
            "first": substring_index(candidate, " ", 1),
            "last": last_word,
        }
        features |= {"ending": F.right(last_word, lit(3)), "length": length(last_word)}
        return array(
            lit(_PRIOR_FEATURE),
            *[concat(lit(f"{name} "), value) for name, value in features.items()],
        )

    return let(substring_index(candidate, " ", -1), build_features)


def _add_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)
