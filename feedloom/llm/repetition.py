"""Quality rules based on repetition within a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from feedloom.llm.columns import with_struct_fields
from feedloom.llm.words import WordIndex, bytes_isin, to_struct_array, make_text_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Maximum allowed character fractions by n-gram length, from Rae et al. 2021, table A1.
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. N-grams must have at least two words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_lines: float = 0.30
    max_dup_line_chars: float = 0.20
    max_top_ngram_chars: Mapping[int, float] = field(
        default_factory=TOP_NGRAM_LIMITS.copy
    )
    max_dup_ngram_chars: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )

    def limits(self) -> dict[str, float]:
        """Return the limit for each ``*_share`` metric, keyed by column name."""
        return {
            "dup_line_share": self.max_dup_lines,
            "dup_line_char_share": self.max_dup_line_chars,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.max_top_ngram_chars.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_dup_ngram_chars.items()
            },
        }


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to every row, in a single pass without a shuffle.

    Words are delimited by ASCII whitespace, and character counts include only the code points within words.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, characters and symbols (any of ``#*$%&|<>``).
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``dup_line_share`` and
      ``dup_line_char_share`` are the fractions of non-blank lines and of characters that they account for.
    - ``n_repeat_words`` counts words covered by any three-word window that occurs at least twice.
    - ``top_<n>gram_share`` is the maximum of occurrence count times character length over all repeated n-grams,
      as a fraction of all characters, capped at 1.
    - ``dup_<n>gram_share`` is the fraction of characters covered by n-grams that occurred earlier in the text.
    - ``base_failed`` flags too few words or too many repeated words, ``broken_rules`` lists the ``*_share``
      metrics that exceed their limits, and ``kept`` is true if both checks pass.

    Null and empty texts score 0 on every metric and fail the minimum word count. Long texts are not truncated.
    A metric equal to its limit passes. Duplicate rows are evaluated independently, and empty input returns an
    empty DataFrame.
    """
    limits = rules.limits()
    schema = ", ".join(
        [f"{name} bigint" for name in _COUNT_COLUMNS]
        + [f"{name} double" for name in limits]
    )
    metrics = with_struct_fields(
        docs, make_text_udf(partial(_compute_metrics, rules=rules), schema)("text")
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    violations = array_compact(
        array(*[when(col(name) > limit, name) for name, limit in limits.items()])
    )
    passes_rules = ~base_failed & (size(violations) == 0)
    return metrics.withColumns(
        {"base_failed": base_failed, "broken_rules": violations, "kept": passes_rules}
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = WordIndex(texts)
    vocabulary, word_ids = words.encode()
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    char_offsets = np.append(0, np.cumsum(word_lengths))
    word_chars = words.sum_by_text(word_lengths)
    n_lines, n_dup_lines, dup_line_chars = _count_duplicate_lines(
        texts, words, char_offsets
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(bytes_isin(words.data, SYMBOLS)), words.borders
            )
        ),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": _safe_ratio(n_dup_lines, n_lines),
        "dup_line_char_share": _safe_ratio(dup_line_chars, word_chars),
    }
    max_n = max([REPEAT_WINDOW, *rules.max_top_ngram_chars, *rules.max_dup_ngram_chars])
    for n, starts, counts, is_first in _find_repeated_ngrams(words, word_ids, max_n):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = words.sum_by_text(
                _clip_window_ends(starts, n) - starts, starts
            )
        if n in rules.max_top_ngram_chars:
            top_chars = np.zeros(len(texts), np.int64)
            np.maximum.at(
                top_chars,
                words.owners[starts],
                counts * (char_offsets[starts + n] - char_offsets[starts]),
            )
            metrics[f"top_{n}gram_share"] = _safe_ratio(
                np.minimum(top_chars, word_chars), word_chars
            )
        if n in rules.max_dup_ngram_chars:
            dup_starts = starts[~is_first]
            dup_chars = (
                char_offsets[_clip_window_ends(dup_starts, n)]
                - char_offsets[dup_starts]
            )
            metrics[f"dup_{n}gram_share"] = _safe_ratio(
                words.sum_by_text(dup_chars, dup_starts), word_chars
            )
    return to_struct_array(
        **{name: metrics[name] for name in (*_COUNT_COLUMNS, *rules.limits())}
    )


def _find_repeated_ngrams(
    words: WordIndex, word_ids: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, counts, is_first)`` for the n-grams repeated within a text, for n from 2 to ``max_n``.

    A polynomial rolling hash over random 64-bit word codes is extended by one word for each n. It is seeded with a
    per-text code, so n-grams never match across texts. A repeated n-gram must have a repeated prefix,
    so the set of candidate windows shrinks quickly.
    """
    codes = np.random.default_rng(0).integers(
        2**64, size=len(word_ids) + len(words.counts), dtype=np.uint64
    )
    text_ends = np.cumsum(words.counts)[words.owners]
    starts = np.arange(len(word_ids))
    hashes = codes[len(word_ids) + words.owners] * _HASH_BASE + codes[word_ids]
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + codes[word_ids[starts + n - 1]]
        counts, is_first = _occurrences(hashes)
        is_repeated = counts > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, counts[is_repeated], is_first[is_repeated]


def _count_duplicate_lines(
    texts: pa.Array, words: WordIndex, char_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return per-text counts of non-blank lines, duplicate lines and characters in those duplicates."""
    lines = WordIndex(texts, separators=b"\n")
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_chars = char_offsets[end_word] - char_offsets[first_word]
    _, is_first = _occurrences(lines.owners << 32 | lines.encode()[1])
    is_duplicate = (line_chars > 0) & ~is_first
    return [
        lines.sum_by_text(values)
        for values in (line_chars > 0, is_duplicate, line_chars * is_duplicate)
    ]


def _occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence count and a first-occurrence flag for each element of ``keys``."""
    # Arrow assigns dictionary indices in order of first appearance.
    indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    return (
        np.bincount(indices)[indices],
        np.diff(np.maximum.accumulate(indices), prepend=-1) > 0,
    )


def _clip_window_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the ends of sorted ``n``-word windows, each clipped to the next start to avoid double counting words."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
