"""Entity span extraction with character offsets, using a gazetteer for names and regexes for times and numbers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from feedloom.functions.arrays import typed_literal
from feedloom.functions.text import find_overlapping_matches
from feedloom.operators.dictionary import INLINE_LIMIT
from feedloom.operators.entities import AMOUNT_PATTERN, NAME_LISTS, Gazetteer
from feedloom.operators.frames import create_small_dataframe

TIME, ORDINAL = "TIME", "ORDINAL"
TIMES_OF_DAY = ("morning", "afternoon", "evening", "night")
ORDINAL_WORDS = ("first", "second", "third")

# Regex per entity type. Order matters: of patterns that match at the same offset, the longer match is listed first.
ENTITY_PATTERNS = {
    "MONEY": AMOUNT_PATTERN,
    TIME: r"(?<!\p{Alnum})(?:[01]?\d|2[0-3]):[0-5]\d(?!\p{Alnum})",
    "PERCENT": r"(?<!\p{Alnum})\d++(?:\.\d++)?%(?!\p{Alnum})",
    ORDINAL: r"(?<!\p{Alnum})\d++(?:st|nd|rd|th)(?!\p{Alnum})",
    "CARDINAL": r"(?<!\p{Alnum})\d++(?:\.\d++)?(?!\p{Alnum})",
}

# Matches of the built-in patterns start with a dollar sign or a digit. Custom patterns may start with any character.
_NUMBER_FORMS = frozenset(ENTITY_PATTERNS.values())
_NUMBER_INITIALS = "$0123456789"

_CANDIDATES_SCHEMA = (
    "array<struct<start: int, minus_length: int, ner: string, word: string>>"
)


def find_spans(
    df: DataFrame,
    term_lists: DataFrame,
    patterns: Mapping[str, str] = ENTITY_PATTERNS,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Return one row per entity in each row's ``text``, adding ``start_char``, ``end_char``, ``ner`` and ``word``.

    Entities are gazetteer matches, listed dates followed by a time of day, ordinal words, and matches of ``patterns``.
    Overlaps are resolved by preferring the leftmost span, then the longest, then the alphabetically first type.
    Offsets are in code points, and the end offset is exclusive.
    """

    def add_entity_type(match: Column) -> Column:
        labels = [
            when(match["word"].rlike(rf"^(?:{pattern})\z"), label)
            for label, pattern in patterns.items()
        ]
        return match.withField("ner", coalesce(*labels))

    def to_sortable_span(match: Column) -> Column:
        start, ner, word = (
            match[name].alias(name) for name in ("start", "ner", "word")
        )
        return struct(start, (-length(match["word"])).alias("minus_length"), ner, word)

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        overlaps = candidate["start"] < last["start"] - last["minus_length"]
        return when(overlaps, acc).otherwise(array_append(acc, candidate))

    gazetteer = Gazetteer(
        _with_derived_terms(term_lists), (*NAME_LISTS, TIME, ORDINAL), inline_limit
    )
    first_chars = (
        _NUMBER_INITIALS if _NUMBER_FORMS.issuperset(patterns.values()) else ""
    )
    regex_matches = transform(
        find_overlapping_matches(col("text"), "|".join(patterns.values()), first_chars),
        add_entity_type,
    )
    candidates = sort_array(
        transform(concat("_listed", regex_matches), to_sortable_span)
    )
    selected = inline(
        aggregate(candidates, typed_literal([], _CANDIDATES_SCHEMA), append_if_disjoint)
    )
    offsets = [
        col("start").alias("start_char"),
        (col("start") - col("minus_length")).alias("end_char"),
    ]
    spans = gazetteer.locate(df, "_listed").select(*df.columns, selected)
    return spans.select(*df.columns, *offsets, "ner", "word")


def _with_derived_terms(term_lists: DataFrame) -> DataFrame:
    names = term_lists.where(
        col("list_name").isin(*NAME_LISTS) & (col("term") != "")
    ).select("term", "list_name")
    time_phrases = array(*[concat("term", lit(f" {time}")) for time in TIMES_OF_DAY])
    time_terms = names.where(col("list_name") == "DATE").select(
        explode(time_phrases), lit(TIME)
    )
    ordinals = [(word, ORDINAL) for word in ORDINAL_WORDS]
    return names.union(time_terms).union(
        create_small_dataframe(
            names.sparkSession, ordinals, "term string, list_name string"
        )
    )
