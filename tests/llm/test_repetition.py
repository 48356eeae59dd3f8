"""Test repetition metrics against a pure-Python reference implementation."""

from collections import Counter

import pytest

from feedloom.llm import queries
from feedloom.llm.repetition import RepetitionRules, evaluate_repetition
from tests.helpers import assert_matches_sql, collect_by_key, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    with_conflicting_columns,
    create_documents_df,
    split_words,
)


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        )
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        ngram_counts = Counter(ngrams)
        if n == 3:
            repeat_starts = [
                i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
            ]
            metrics["n_repeat_words"] = len(
                {i + offset for i in repeat_starts for offset in range(n)}
            )
        if n <= 4:
            top_ngram_chars = max(
                (
                    count * len("".join(ngram))
                    for ngram, count in ngram_counts.items()
                    if count > 1
                ),
                default=0,
            )
            metrics[f"top_{n}gram_share"] = min(top_ngram_chars / max(word_chars, 1), 1)
        else:
            duplicate_positions = {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram in ngrams[:i]
                for offset in range(n)
            }
            metrics[f"dup_{n}gram_share"] = sum(
                len(words[i]) for i in duplicate_positions
            ) / max(word_chars, 1)
    return metrics


def test_metrics_match_reference_implementation(spark):
    random_texts = [
        generate_prose(seed, seed * 2, 2 + seed % 7).replace(". ", "\n")
        for seed in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b\n \n \na #b\r\na #b\n<a> ä",
        "x " * 40,
        *random_texts,
    ]
    for row in evaluate_repetition(corpus(spark, texts)).collect():
        expected = reference_repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(
            expected
        ), row.text


def test_rejects_each_repetition_type_and_retains_prose(spark):
    clean_text = generate_prose(1, 300)
    texts = [
        clean_text,
        generate_prose(1, 49),
        f"{clean_text} {clean_text}",
        f"{clean_text} {clean_text[:220]}",
        "menu\n" * 9 + clean_text,
        None,
    ]
    results = collect_by_key(
        evaluate_repetition(corpus(spark, texts)),
        "doc_id",
        "kept",
        "base_failed",
        "broken_rules",
    )
    assert [results[doc_id][:2] for doc_id in (0, 1, 2, 5)] == [
        (True, False),
        *[(False, True)] * 3,
    ]
    assert results[3][:2] == (False, False) and "dup_10gram_share" in results[3][2]
    assert results[4] == (False, False, ["dup_line_share"])


def test_share_thresholds_are_inclusive(spark):
    rules = RepetitionRules(
        1, 50, 0.5, 0.5, max_top_ngram_chars={}, max_dup_ngram_chars={}
    )
    assert collect_by_key(
        evaluate_repetition(corpus(spark, ["a\na", "a\na\na"]), rules), "doc_id", "kept"
    ) == {0: True, 1: False}


def test_long_text_is_evaluated_without_truncation(spark):
    text = " ".join(map(str, range(600_000))) + " 0 1 2"
    metrics = collect_by_key(
        evaluate_repetition(corpus(spark, [text, "a a a a"] * 2)),
        "doc_id",
        "n_words",
        "n_repeat_words",
    )
    assert [metrics[doc_id] for doc_id in range(4)] == [(600_003, 6), (4, 4)] * 2


def test_handles_null_ids_duplicate_ids_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    rows = evaluate_repetition(docs_df).collect()
    assert [(row.n_words, row.kept, row.row, row["a.b"]) for row in rows] == [
        (1, False, "row", "a.b")
    ] * 3
    assert evaluate_repetition(docs_df.limit(0)).collect() == []


def test_report_matches_sql_with_one_udf_pass_and_no_shuffle(spark, data_dir):
    report_df = queries.repetition_report(spark, data_dir)
    plan = get_physical_plan(report_df.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_matches_sql(
        report_df.select(report_df.columns[:7]), data_dir, queries.REPETITION_COUNTS_SQL
    )
