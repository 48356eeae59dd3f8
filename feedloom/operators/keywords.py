"""Text matching against keyword lists.

Texts and terms are lowercased and stripped of every ``#`` and ``@`` before comparison. A term
matches when delimited by spaces or the start or end of the text. Only a plain space counts
as a delimiter, so ``tensorflow,`` does not match ``tensorflow``.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    lower,
    pmod,
    sequence,
    size,
    split,
    struct,
)

from feedloom.functions.arrays import typed_literal, let, ngrams
from feedloom.functions.patterns import build_trie_pattern
from feedloom.functions.text import delete, find_all
from feedloom.operators.dictionary import INLINE_LIMIT, LookupTable
from feedloom.operators.frames import collect_if_small
from feedloom.session import task_count

AI = "ai"
LOOKALIKE = "lookalike"
GENERAL = "general"


def normalize_keyword_text(text: Column) -> Column:
    """Normalize a text or term for matching by removing ``#`` and ``@`` and lowercasing."""
    return lower(delete(text, "#", "@"))


def _padded(text: Column) -> Column:
    return concat(lit(" "), normalize_keyword_text(text), lit(" "))


class KeywordLists:
    """Named keyword lists selected from a table with ``term`` and ``list_name`` columns.

    Up to ``inline_limit`` terms are inlined as one regular expression per list, which avoids a
    shuffle. Larger lists are joined against the texts' n-grams instead.
    """

    def __init__(
        self,
        term_lists: DataFrame,
        names: Sequence[str],
        inline_limit: int = INLINE_LIMIT,
    ):
        self.names = tuple(names)
        self._inline_limit = inline_limit
        self._terms = term_lists.where(col("list_name").isin(*names)).select(
            "list_name", "term", normalize_keyword_text(col("term")).alias("phrase")
        )
        self._inlined = collect_if_small(self._terms, inline_limit)

    @property
    def suits_streams(self) -> bool:
        """Whether the lists are small enough to match a streaming DataFrame directly, not just its micro-batches."""
        return self._inlined is not None

    def mark(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``matches``, a struct with one boolean per list indicating whether the text matches it."""
        if self._inlined is None:
            matches_df = self._find(df, text, "list_name")
            flags = [array_contains("_found", name).alias(name) for name in self.names]
            return matches_df.withColumn("matches", struct(*flags)).drop("_found")
        padded = col("_padded")
        flags = [
            coalesce(padded.rlike(self._pattern(name)), lit(False)).alias(name)
            for name in self.names
        ]
        return (
            df.withColumn("_padded", _padded(text))
            .withColumn("matches", struct(*flags))
            .drop("_padded")
        )

    def matching(self, df: DataFrame, list_name: str) -> DataFrame:
        """Return the rows whose ``text`` matches the given list."""
        return (
            self.mark(df, col("text")).where(col("matches")[list_name]).drop("matches")
        )

    def usage_grid(self, df: DataFrame, group_col: str, count_col: str) -> DataFrame:
        """Count the rows matching each term for each non-null value of ``group_col``, including zero counts.

        Input rows are only aggregated; zero counts come from a cross join of the distinct values and terms.
        """
        df = df.where(col(group_col).isNotNull())
        matches_df = self._find(df, col("text"), "term").select(
            explode_outer("_found").alias("term"), group_col
        )
        counts_df = matches_df.groupBy("term", group_col).agg(
            count("*").alias(count_col)
        )
        return (
            self._times_terms(df.select(group_col).distinct())
            .join(counts_df, ["term", group_col], "left")
            .fillna({count_col: 0})
        )

    def _times_terms(self, df: DataFrame) -> DataFrame:
        """Cross join with every ``term``, by exploding a literal for inlined lists or joining on hash buckets."""
        if self._inlined is not None:
            terms = sorted({row.term for row in self._inlined})
            return df.withColumn("term", explode(typed_literal(terms, "array<string>")))
        n_blocks = task_count(df.sparkSession)
        terms = (
            self._terms.select("term")
            .distinct()
            .withColumn("block", pmod(F.hash("term"), lit(n_blocks)))
        )
        replicated_df = df.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        return terms.join(replicated_df, "block").drop("block")

    def _pattern(self, list_name: str) -> str:
        return f" {build_trie_pattern(row.phrase for row in self._inlined if row.list_name == list_name)} "

    def _find(self, df: DataFrame, text: Column, value_col: str) -> DataFrame:
        """Add ``_found``, the distinct ``value_col`` values of the matching terms."""
        phrase_lookup = LookupTable(
            self._terms.groupBy("phrase").agg(collect_set(value_col)),
            self._inline_limit,
        )
        distinct_values = coalesce(
            array_distinct(flatten(array_compact("_found"))), array()
        )
        return phrase_lookup.look_up(df, self._candidates(text), "_found").withColumn(
            "_found", distinct_values
        )

    def _candidates(self, text: Column) -> Column:
        """Return the n-grams of a text that may match a term."""
        if not self._inlined:
            lengths = [
                length
                for (length,) in self._terms.select(size(split("phrase", " ")))
                .distinct()
                .collect()
            ]
            return ngrams(split(normalize_keyword_text(text), " "), lengths or [1])
        # Terms may overlap, but at most one term with a given word count can start at each space.
        phrases_by_length = defaultdict(list)
        for row in self._inlined:
            phrases_by_length[row.phrase.count(" ")].append(row.phrase)
        patterns = [
            f" (?=({build_trie_pattern(phrases)}) )"
            for phrases in phrases_by_length.values()
        ]
        return let(
            _padded(text),
            lambda padded: concat(
                *[find_all(padded, pattern, 1) for pattern in patterns]
            ),
        )
