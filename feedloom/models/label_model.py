"""A weak supervision label model that estimates each labelling rule's reliability from votes alone.

Follows Dawid and Skene (1979): each row has a latent class, and the rules' votes are conditionally
independent given that class. A rule and its fallback count as one voter. Rows with identical votes are
interchangeable, so Spark aggregates the table into counts per vote pattern, and
expectation-maximisation (EM) runs on those counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

from feedloom.operators.frames import collect_at_most
from feedloom.operators.labelling import (
    ABSTAIN,
    FALLBACKS,
    NEGATIVE,
    POSITIVE,
    VOTE_COLUMNS,
    probability_to_label,
)

MAX_PATTERNS = 3**12

# Assume every rule is at least slightly better than chance, so a vote never favours the opposite class.
MIN_WEIGHT = 0.05

_VOTE_VALUES = (ABSTAIN, NEGATIVE, POSITIVE)


@dataclass(frozen=True)
class LabelModel:
    """Per-rule weights: the log-odds of class 1 contributed by a negative and by a positive vote."""

    weights: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        vote_cols: Sequence[str] = VOTE_COLUMNS,
        iterations: int = 200,
        copies: str | None = None,
        fallbacks: Mapping[str, str] = FALLBACKS,
    ) -> "LabelModel":
        """Fit the model on a table of votes, assuming two classes with equal priors.

        ``copies`` optionally names a column of frequency weights. ``fallbacks`` maps each fallback rule to its
        primary rule. A fallback votes only where its primary abstains, so the two never conflict. They are
        fitted as one voter because that lack of conflict is not evidence of accuracy.
        """
        pattern_counts = collect_at_most(
            votes_df.groupBy(*vote_cols).agg(F.sum(copies or lit(1))), MAX_PATTERNS
        )
        if pattern_counts is None:
            raise ValueError(
                f"the rules produce more than {MAX_PATTERNS} vote patterns"
            )
        table = np.array(sorted(pattern_counts), dtype=float).reshape(
            -1, len(vote_cols) + 1
        )
        voters, rule_to_voter = np.unique(
            [fallbacks.get(name, name) for name in vote_cols], return_inverse=True
        )
        # ABSTAIN is the lowest value, so the maximum over a voter's rules is the vote that was cast.
        voter_votes = [
            table[:, :-1][:, rule_to_voter == voter].max(axis=1)
            for voter in range(len(voters))
        ]
        log_odds = _estimate_log_odds(
            np.column_stack(voter_votes), table[:, -1], iterations
        )[rule_to_voter]
        return cls(
            {
                name: (min(negative, -MIN_WEIGHT), max(positive, MIN_WEIGHT))
                for name, (_, negative, positive) in zip(vote_cols, log_odds.tolist())
            }
        )

    def transform(self, votes_df: DataFrame) -> DataFrame:
        """Add ``prob_ai`` and the predicted label ``slabel``. Abstentions are ignored, so a row with no votes gets 0.5."""
        log_odds = sum(
            when(col(name) == NEGATIVE, negative)
            .when(col(name) == POSITIVE, positive)
            .otherwise(0.0)
            for name, (negative, positive) in self.weights.items()
        )
        return votes_df.withColumn("prob_ai", 1 / (1 + exp(-log_odds))).withColumn(
            "slabel", probability_to_label(col("prob_ai"))
        )


def _estimate_log_odds(
    patterns: np.ndarray, counts: np.ndarray, iterations: int
) -> np.ndarray:
    """Estimate ``ln(P(vote | 1) / P(vote | 0))`` per rule and vote with EM, initialised by soft majority vote."""
    one_hot = np.stack([patterns == value for value in _VOTE_VALUES], axis=2).astype(
        float
    )
    _, negative, positive = one_hot.sum(axis=1).T
    posterior = np.divide(
        positive,
        positive + negative,
        out=np.full(len(counts), 0.5),
        where=positive + negative > 0,
    )

    def compute_log_likelihoods(row_weights: np.ndarray) -> np.ndarray:
        smoothed_counts = 1 + np.einsum("p,prv->rv", row_weights, one_hot)
        return np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))

    log_odds = np.zeros(one_hot.shape[1:])
    for _ in range(iterations):
        log_odds = compute_log_likelihoods(
            counts * posterior
        ) - compute_log_likelihoods(counts * (1 - posterior))
        posterior = 1 / (1 + np.exp(-np.einsum("prv,rv->p", one_hot, log_odds)))
    return log_odds
