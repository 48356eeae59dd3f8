"""Gazetteer-based entity matching and masking.

A mention is an exact, case-sensitive match of a listed term, with no ASCII letter or digit directly
before or after it. Monetary amounts are matched by a regular expression.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from feedloom.functions.arrays import typed_literal, constant_lookup, let
from feedloom.functions.patterns import NEVER_MATCH_PATTERN, build_trie_pattern
from feedloom.functions.text import find_all, find_overlapping_matches
from feedloom.operators.dictionary import INLINE_LIMIT, LookupTable
from feedloom.operators.frames import collect_if_small, with_column_once
from feedloom.storage.workspace import quote_name

PERSON, MONEY = "PERSON", "MONEY"
NAME_LISTS = (PERSON, "ORG", "GPE", "DATE")
MASK = "[MASKED]"
AMOUNT_PATTERN = r"\$[0-9]++(?:\.[0-9]++)?"

_WORD_CHARACTER = r"\p{Alnum}"


def _initials(terms: Sequence[str]) -> str:
    return "".join(sorted({term[0] for term in terms}))


def _mention_pattern(terms: Sequence[str]) -> str:
    """Build a regex matching a mention of any term. A cheap first-character lookahead rejects most positions."""
    if not terms:
        return NEVER_MATCH_PATTERN
    return f"(?=[{re.escape(_initials(terms))}])(?<!{_WORD_CHARACTER}){build_trie_pattern(terms)}(?!{_WORD_CHARACTER})"


def _find_suffix_mentions(
    term: str, terms_by_type: Mapping[str, set[str]]
) -> dict[str, str | None]:
    """Return the longest mention of each type that is a suffix of ``term``, e.g. ``York`` in ``New York``."""
    suffixes = [
        term[boundary.start() :] for boundary in re.finditer("(?<![A-Za-z0-9])", term)
    ]
    return {
        entity_type: next((suffix for suffix in suffixes if suffix in terms), None)
        for entity_type, terms in terms_by_type.items()
    }


def _segments(text: Column) -> Column:
    """Split text into words and single non-word characters. A mention always spans whole segments."""
    return find_all(text, f"(?s){_WORD_CHARACTER}++|.")


def _join_segments(segments: Column, start: Column, stop: Column) -> Column:
    return array_join(F.slice(segments, start + 1, stop - start), "")


class Gazetteer:
    """Matches entities against a table of ``term`` and ``list_name``, where ``list_name`` is the entity type.

    Up to ``inline_limit`` terms are compiled into regular expressions, which avoids a shuffle. A larger
    gazetteer is joined against all candidate spans in the texts.
    """

    def __init__(
        self,
        term_lists: DataFrame,
        types: Sequence[str] = NAME_LISTS,
        inline_limit: int = INLINE_LIMIT,
    ):
        self.types = tuple(types)
        self._inline_limit = inline_limit
        self._terms = term_lists.where(
            col("list_name").isin(*types) & (col("term") != "")
        )
        self._inlined = collect_if_small(
            self._terms.select("list_name", "term"), inline_limit
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and entity type found in its ``text``, with the type as ``ner``.

        ``word`` is the last mention of that type by end position, with ties going to the longest.
        """
        text = col("text")
        if self._inlined is None:
            matched_df, get_last_mention = self._with_mentions(df), self._last_joined
        else:
            matched_df, get_last_mention = self._with_endings(df), self._last_inlined
        last_mentions = {
            entity_type: get_last_mention(entity_type) for entity_type in self.types
        }
        last_mentions[MONEY] = when(
            text.contains("$"), try_element_at(find_all(text, AMOUNT_PATTERN), lit(-1))
        )
        candidates = [
            struct(lit(entity_type).alias("ner"), word.alias("word"))
            for entity_type, word in last_mentions.items()
        ]
        return matched_df.select(*df.columns, inline(array(*candidates))).where(
            col("word") != ""
        )

    def mask(self, df: DataFrame) -> DataFrame:
        """Add ``masked``, the ``text`` with its mentions masked, and the mention count ``n_masked``.

        Overlapping mentions are resolved by leftmost-longest match.
        """
        if self._inlined is None:
            return self._mask_joined(df)
        pattern = _mention_pattern([term for _, term in self._inlined])
        n_masked = when(
            col("masked").contains(MASK), regexp_count("text", lit(pattern))
        ).otherwise(0)
        return df.withColumn(
            "masked", regexp_replace("text", pattern, MASK)
        ).withColumn("n_masked", n_masked)

    def locate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of the mentions in ``text`` with their ``start``, ``word`` and ``ner``.

        Includes at least the longest mention at each start offset. A term with several entity types
        gets the first in alphabetical order.
        """
        if self._inlined is None:

            def to_code_point_span(mention: Column) -> Column:
                start = F.length(
                    _join_segments(col("_segments"), lit(0), mention["start"])
                ).alias("start")
                return struct(
                    start,
                    mention["word"].alias("word"),
                    array_min(mention["types"]).alias("ner"),
                )

            spans = transform("_mentions", to_code_point_span)
            return self._with_mentions(df).select(*df.columns, spans.alias(output_col))
        type_by_term = {
            term: entity_type
            for entity_type, term in sorted(self._inlined, reverse=True)
        }
        terms = list(type_by_term)
        look_up_type = constant_lookup(type_by_term, "string")
        matches = find_overlapping_matches(
            col("text"), _mention_pattern(terms), _initials(terms)
        )
        return df.withColumn(
            output_col,
            transform(matches, lambda m: m.withField("ner", look_up_type(m["word"]))),
        )

    def _with_endings(self, df: DataFrame) -> DataFrame:
        """Add ``_endings``: the longest mention of each type at each end position, from right to left.

        A single regex scan of the reversed text finds them in that order, including overlapping mentions.
        """
        terms_by_type = {
            entity_type: {term for name, term in self._inlined if name == entity_type}
            for entity_type in self.types
        }
        by_reversed_term = {
            term[::-1]: _find_suffix_mentions(term, terms_by_type)
            for _, term in self._inlined
        }
        pattern = f"[^{_WORD_CHARACTER}](?=({build_trie_pattern(by_reversed_term)})(?!{_WORD_CHARACTER}))"
        matches = find_all(concat(lit(" "), reverse("text")), pattern, 1)
        schema = f"struct<{', '.join(f'{quote_name(entity_type)}: string' for entity_type in self.types)}>"
        return with_column_once(
            df,
            "_endings",
            transform(matches, constant_lookup(by_reversed_term, schema)),
        )

    @staticmethod
    def _last_inlined(entity_type: str) -> Column:
        return get(array_compact(col("_endings")[entity_type]), 0)

    @staticmethod
    def _last_joined(entity_type: str) -> Column:
        mentions = F.filter(
            "_mentions", lambda mention: array_contains(mention["types"], entity_type)
        )
        sort_keys = transform(
            mentions, lambda m: struct(m["stop"], -m["start"], m["word"].alias("word"))
        )
        return array_max(sort_keys)["word"]

    def _mask_joined(self, df: DataFrame) -> DataFrame:
        segments = col("_segments")

        def merge_mention(acc: Column, mention: Column) -> Column:
            gaps = array_append(
                acc["gaps"], _join_segments(segments, acc["stop"], mention["start"])
            )
            next_acc = struct(mention["stop"].alias("stop"), gaps.alias("gaps"))
            return when(mention["start"] >= acc["stop"], next_acc).otherwise(acc)

        def append_trailing_text(acc: Column) -> Column:
            return array_append(
                acc["gaps"], _join_segments(segments, acc["stop"], F.size(segments))
            )

        initial_acc = typed_literal(
            {"stop": 0, "gaps": []}, "struct<stop:int,gaps:array<string>>"
        )
        gaps_df = self._with_mentions(df).withColumn(
            "_gaps",
            aggregate("_mentions", initial_acc, merge_mention, append_trailing_text),
        )
        n_masked = zeroifnull(array_size("_gaps") - 1)
        return gaps_df.select(
            *df.columns,
            array_join("_gaps", MASK).alias("masked"),
            n_masked.alias("n_masked"),
        )

    def _with_mentions(self, df: DataFrame) -> DataFrame:
        """Add ``_segments`` and all ``_mentions``, ordered by start position and then by descending length."""
        term_sizes = (
            self._terms.select(F.size(_segments(col("term")))).distinct().collect()
        )
        span_lengths = typed_literal(
            sorted((size for size, in term_sizes), reverse=True), "array<int>"
        )
        segments = col("_segments")

        def is_boundary(index: Column) -> Column:
            return ~coalesce(get(segments, index).rlike(_WORD_CHARACTER), lit(False))

        def build_spans_from(_: Column, start: Column) -> Column:
            def build_span(stop: Column) -> Column:
                span = struct(
                    start.alias("start"),
                    stop.alias("stop"),
                    _join_segments(segments, start, stop).alias("word"),
                )
                return when((stop <= F.size(segments)) & is_boundary(stop), span)

            spans = transform(
                span_lengths, lambda length: let(start + length, build_span)
            )
            return when(is_boundary(start - 1), array_compact(spans))

        segmented_df = with_column_once(df, "_segments", _segments(col("text")))
        spans_by_start = array_compact(transform(segments, build_spans_from))
        spans_df = segmented_df.withColumn("_stretches", flatten(spans_by_start))
        type_lookup = LookupTable(
            self._terms.groupBy("term").agg(collect_set("list_name")),
            self._inline_limit,
        )
        typed_spans = zip_with(
            "_stretches",
            "_types",
            lambda span, entity_types: span.withField("types", entity_types),
        )
        mentions = F.filter(typed_spans, lambda span: span["types"].isNotNull())
        return type_lookup.look_up(
            spans_df, col("_stretches.word"), "_types"
        ).withColumn("_mentions", mentions)
