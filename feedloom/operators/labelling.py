"""Weak supervision: labelling functions that vote on whether a tweet is about AI."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from feedloom.functions.patterns import build_trie_pattern
from feedloom.operators.keywords import AI, LOOKALIKE, KeywordLists

ABSTAIN, NEGATIVE, POSITIVE = -1, 0, 1

# Rules that vote negative when the first word of a phrase occurs without the second.
PHRASE_RULES = {
    "not_data_science": ("data", "science"),
    "not_neural_network": ("neural", "network"),
    "not_big_data": ("big", "data"),
    "not_nlp": ("natural", "language"),
    "not_ai": ("artificial", "intelligence"),
    "not_cv": ("computer", "vision"),
}

VOTE_COLUMNS = ("is_ai", "is_not_ai", *PHRASE_RULES)

# Maps each fallback rule to the rule that must abstain for it to vote.
FALLBACKS = {"is_not_ai": "is_ai"}


def with_keyword_label(df: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the ``text`` matches the AI keyword list, else 0."""
    matches_df = KeywordLists(term_lists, [AI]).mark(df, col("text"))
    return matches_df.withColumn("label", col("matches")[AI].cast("int")).drop(
        "matches"
    )


def has_bigram_without_partner(text: Column, word: str, partner: str) -> Column:
    """Return whether any bigram contains ``word`` but not ``partner``, using substring matching."""
    prefix = r"(?:\S++\s++)?\S*?"
    pattern = rf"(?U)(?<!\S)(?={prefix}{build_trie_pattern([word])})(?!{prefix}{build_trie_pattern([partner])})\S++\s++\S"
    return text.contains(word) & text.rlike(pattern)


def load_rule_keywords(term_lists: DataFrame) -> KeywordLists:
    """Load the rules' keyword lists once for reuse across ``with_votes`` calls."""
    return KeywordLists(term_lists, [AI, LOOKALIKE])


def with_votes(df: DataFrame, term_lists: DataFrame | KeywordLists) -> DataFrame:
    """Add one column per rule in ``VOTE_COLUMNS`` with its vote on the ``text``: 1, 0, or -1 to abstain."""

    def vote(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(ABSTAIN)

    text, matches = col("text"), col("matches")
    votes = {
        "is_ai": vote(matches[AI], POSITIVE),
        "is_not_ai": vote(matches[LOOKALIKE] & ~matches[AI], NEGATIVE),
        **{
            name: vote(has_bigram_without_partner(text, *phrase), NEGATIVE)
            for name, phrase in PHRASE_RULES.items()
        },
    }
    keywords = (
        term_lists
        if isinstance(term_lists, KeywordLists)
        else load_rule_keywords(term_lists)
    )
    return keywords.mark(df, text).withColumns(votes).drop("matches")


def probability_to_label(probability: Column) -> Column:
    """Return 1 if the probability is strictly above 0.5, else 0; ties are labelled as not AI."""
    return (probability > 0.5).cast("int")


def with_majority_vote(
    votes_df: DataFrame, vote_cols: Sequence[str] = VOTE_COLUMNS
) -> DataFrame:
    """Add ``n_positive``, ``n_negative``, the fraction of positive votes (``prob_ai``) and the majority ``label``."""
    counts_df = votes_df.withColumns(
        {
            "n_positive": _count_votes(vote_cols, POSITIVE),
            "n_negative": _count_votes(vote_cols, NEGATIVE),
        }
    )
    positive_fraction = try_divide("n_positive", col("n_positive") + col("n_negative"))
    return counts_df.withColumn(
        "prob_ai", coalesce(positive_fraction, lit(0.5))
    ).withColumn("label", probability_to_label(col("prob_ai")))


def summarize_votes(
    votes_df: DataFrame, vote_cols: Sequence[str] = VOTE_COLUMNS
) -> DataFrame:
    """Return one row per rule with its polarity (the labels it emits) and coverage, overlap and conflict rates."""

    def compute_fraction(condition: Column) -> Column:
        return zeroifnull(
            try_divide(F.sum(when(condition, col("count"))), F.sum("count"))
        )

    def summarize_rule(name: str) -> Column:
        has_vote = col(name) != ABSTAIN
        return struct(
            lit(name).alias("function_name"),
            sort_array(collect_set(when(has_vote, col(name)))).alias("polarity"),
            compute_fraction(has_vote).alias("coverage"),
            compute_fraction(
                has_vote & (col("n_positive") + col("n_negative") > 1)
            ).alias("overlaps"),
            compute_fraction(has_vote & (least("n_positive", "n_negative") > 0)).alias(
                "conflicts"
            ),
        )

    vote_patterns_df = with_majority_vote(
        votes_df.groupBy(*vote_cols).count(), vote_cols
    )
    return vote_patterns_df.agg(
        array(*map(summarize_rule, vote_cols)).alias("rules")
    ).select(inline("rules"))


def _count_votes(vote_cols: Sequence[str], label: int) -> Column:
    return reduce(add, [(col(name) == label).cast("int") for name in vote_cols])
