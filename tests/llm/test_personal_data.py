"""Test PII format validation against reference regexes, and pattern bootstrapping. All identifiers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import queries
from feedloom.llm.identifiers import IdentifierScanner
from feedloom.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.helpers import assert_rows, collect_by_key, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    with_conflicting_columns,
    create_documents_df,
)

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "25",
    "256",
    "1.2",
    "b@c.d",
    "_",
    "4111",
    "1111 1111",
    "٣",
]
PHONES = [f"+1 (202) 555-01{number:02}" for number in range(12)]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        13 <= len(weighted_digits) <= 19
        and sum(digit - 9 * (digit > 9) for digit in weighted_digits) % 10 == 0
    )


def reference_pii_spans(text):
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def masked(spark, texts, **options):
    redacted_by_id = collect_by_key(
        redact(find_personal_data(corpus(spark, texts), **options)), "doc_id", "text"
    )
    return [redacted_by_id[doc_id] for doc_id in range(len(texts))]


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_validated_spans_match_reference_regexes(text):
    spans = [
        (mention["kind"], mention["start"], mention["end"])
        for mention in IdentifierScanner().mentions(text)
        if mention["kind"]
    ]
    assert spans == reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "0", "1.", "1 ", "a@", "a-", "+1(", "(1", "1/", "a (at) ", "12345 x"]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    mentions = IdentifierScanner().mentions(unit * 100_000 + "x\nme@example.org")
    assert (
        mentions[0]["value"] == "me@example.org"
        and time.process_time() - start_time < 10
    )


def test_confidence_propagates_from_seeds_through_discovered_values_to_new_patterns(
    spark,
):
    local_phones = [f"555-02{number:02}" for number in range(8)]
    texts = [
        "Telefon 555-0999 bitte",
        "a note with 555-0200 in it",
        "order 555-0777 is late, call later",
        *[f"please call {phone} soon" for phone in PHONES + local_phones],
        *[f"Telefon {phone} bitte" for phone in local_phones],
    ]
    assert masked(spark, texts)[:3] == [
        "Telefon [PHONE] bitte",
        "a note with [PHONE] in it",
        texts[2],
    ]
    assert masked(spark, texts, settings=BootstrapConfig(rounds=1))[:2] == [
        texts[0],
        "a note with [PHONE] in it",
    ]


def test_bootstrapping_ignores_common_words_duplicates_and_ambiguous_contexts(spark):
    unlabeled_texts = ["the 20240101 report", "dial 555-0300", "see 555-0400"]
    common_word_texts = [f"the cat and the dog like the {phone}" for phone in PHONES]
    ambiguous_texts = [
        f"see {value}"
        for value in [*PHONES[:6], *(f"192.0.2.{host}" for host in range(6))]
    ]
    assert (
        masked(
            spark,
            [
                *unlabeled_texts,
                *common_word_texts,
                *[f"dial {PHONES[0]}"] * 50,
                *ambiguous_texts,
            ],
        )[:3]
        == unlabeled_texts
    )


def test_format_is_learned_only_if_validation_rate_exceeds_chance(spark):
    numbers = [f"4000 0000 0000 0{number:03}" for number in range(200)]
    valid_cards = [number for number in numbers if passes_luhn(number)]
    mistyped_card = "4000 0000 0000 0003"
    assert masked(spark, [mistyped_card, *valid_cards])[0] == "[CARD]"
    assert masked(spark, [mistyped_card, *numbers])[0] == mistyped_card


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    seeds_df = create_df(
        spark,
        "kind string, value string",
        [*(("patient", f"px-{n}000") for n in range(4)), (None, None)],
    )
    texts = [f"Patient no. PX-{number}000" for number in range(8)]
    assert masked(spark, [*texts, "Model QX-9000"], seeds=seeds_df) == [
        "Patient no. [PATIENT]"
    ] * 8 + ["Model QX-9000"]


def test_overlapping_spans_share_one_placeholder_and_clean_texts_are_unchanged(spark):
    long_text = "wört " * 500_000
    texts = [
        "😀 +4222222222222 or a@192.0.2.1!",
        f"{long_text}me@example.org",
        *EDGE_CASE_TEXTS,
    ]
    assert masked(spark, texts) == [
        "😀 [PHONE] or [EMAIL]!",
        f"{long_text}[EMAIL]",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_null_ids_duplicate_ids_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c"), (1, "clean")]
        )
    )
    expected = [
        (None, "[EMAIL]", 1, "key"),
        *[(1, "[EMAIL]", 1, "key")] * 2,
        (1, "clean", 0, "key"),
    ]
    assert_rows(
        redact(find_personal_data(docs_df)).selectExpr(
            "doc_id", "text", "size(spans)", "key"
        ),
        expected,
    )
    assert redact(find_personal_data(docs_df.limit(0))).collect() == []


def test_report_lists_all_validated_spans(spark, data_dir, sample_texts):
    rows = queries.personal_data_report(spark, data_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in reference_pii_spans(sample_texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        assert set(spans) <= set(row.spans.split(","))


def test_redacts_card_number_adjacent_to_another_identifier(spark):
    texts = [
        "paid 4111 1111 1111 1111 192.0.2.7 today",
        "4111111111111111 7up@example.org",
    ]
    redacted_df = redact(find_personal_data(corpus(spark, texts)))
    assert collect_by_key(redacted_df, "doc_id", "text") == {
        0: "paid [CARD] [IP] today",
        1: "[CARD] [EMAIL]",
    }
