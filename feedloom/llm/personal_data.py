"""Detect personal data (PII) by bootstrapping extraction patterns from known identifiers.

Identifiers whose format can be validated serve as seeds. A pattern is either an identifier's context, such as
``call <number>``, or the shape of a long identifier, such as ``0000-0000-0000-0000``. Confidence propagates
iteratively over the bipartite graph of patterns and identifiers: a pattern is trusted if its known
identifiers agree on a kind, and the other identifiers it matches are then recognised in every text
that mentions them. Scoring follows Snowball (Agichtein and Gravano 2000).
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    inline_outer,
    lit,
    lower,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedloom.llm.columns import document_key, unpack_row, pack_row
from feedloom.llm.identifiers import (
    IDENTIFIER_KINDS,
    IdentifierScanner,
    Span,
    merge_overlapping_spans,
)
from feedloom.llm.words import make_text_udf, to_valid_utf8
from feedloom.operators.joins import compute_hot_key_salts, salted_join
from feedloom.storage.folders import stage

_PATTERNS_TYPE = pa.list_(
    pa.struct({"pattern": pa.string(), "specificity": pa.float64()})
)
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_MENTIONS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"value": pa.string(), "patterns": _PATTERNS_TYPE})
)
_IDENTIFIER_PREFILTER_PATTERN = r"[\p{Nd}@]|[(\[]at[)\]]"

# Decimal sums are order-independent, so a task retry cannot push a pattern over the confidence threshold.
_RATIO_DECIMAL_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern scoring and bootstrapping.

    A pattern's confidence is ``specificity * support / (known + unknown_weight * unknown + doubt)``. ``known``
    and ``unknown`` count its distinct identifiers, so duplicate texts add no evidence. ``support`` is the total
    confidence of the identifiers of its dominant kind, and ``doubt`` is a smoothing term. A discovered identifier
    inherits the confidence of its best pattern, so confidence decays with each iteration away from the seeds.
    ``rounds`` is the maximum number of iterations.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    doubt: float = 1.0
    rounds: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end``, ``confidence`` and ``checked`` flag of each PII match.

    Checked spans are validated by format: e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check
    and international phone numbers. Other spans are discovered by bootstrapping or listed in ``seeds``, a DataFrame
    of ``kind`` and ``value``. These are address-like strings, numbers of six or more digits, or codes of six or more
    characters containing a digit, and never overlap a checked span. Offsets are in code points, with an exclusive
    end. Spans are sorted by kind in the order above, then by start. Intermediate tables store identifier hashes
    rather than raw values.

    Texts are scanned in full, in linear time. Null and empty texts have no spans. Ties between kinds resolve to the
    last in alphabetical order. Null ids and duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    mentions = _mentions(docs)
    known = mentions.dropna(subset="kind").select("identifier", "kind")
    if seeds is not None:
        known = known.union(
            seeds.dropna(subset=["kind", "value"]).select(_identifier(), "kind")
        )
    known = stage(
        known.groupBy("identifier").agg(
            F.max("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    known = _bootstrap(_build_pattern_graph(mentions, settings), known, settings)
    candidates = mentions.select(
        "key",
        "start",
        "end",
        "identifier",
        "kind",
        col("kind").isNotNull().alias("checked"),
    )
    recognised = salted_join(
        candidates.where(~col("checked")).drop("kind"), known, "identifier", ["key"]
    )
    matches = (
        candidates.where("checked")
        .withColumn("confidence", lit(1.0))
        .unionByName(recognised)
    )
    kind_rank = coalesce(
        nullifzero(array_position(lit(list(IDENTIFIER_KINDS)), col("kind"))),
        lit(len(IDENTIFIER_KINDS) + 1),
    )
    ranked_span = struct(
        kind_rank, struct("kind", "start", "end", "confidence", "checked").alias("span")
    )
    spans = stage(
        matches.groupBy("key").agg(
            sort_array(collect_set(ranked_span))["span"].alias("spans")
        )
    )
    joined = docs.select(document_key(), pack_row()).join(spans, "key", "left")
    return unpack_row(joined, coalesce("spans", array()).alias("spans"))


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with a placeholder for their kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Masking can expose an identifier that was concatenated with
    another, such as a card number directly before an IP address; these are masked too. Texts without spans,
    including nulls, are left unchanged and are never sent to the Python worker.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        scanner = IdentifierScanner()
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and _mask_until_clean(text, row_spans, scanner)
                for text, row_spans in rows
            ],
            texts.type,
        )

    text_to_mask = when(size("spans") > 0, to_valid_utf8())
    return annotated_docs.withColumn(
        "text", coalesce(mask_texts(text_to_mask, "spans"), "text")
    )


def _identifier() -> Column:
    return xxhash64(lower("value")).alias("identifier")


def _mentions(docs: DataFrame) -> DataFrame:
    """Extract every identifier mention with its offsets and patterns. This is the only step that scans the texts."""
    scan_udf = make_text_udf(
        _extract_mentions, from_arrow_type(_MENTIONS_TYPE).simpleString()
    )
    # Use inline_outer: with inline, Spark would evaluate the UDF twice to filter out empty arrays.
    mentions = docs.select(document_key(), inline_outer(scan_udf("text"))).dropna(
        subset="start"
    )
    return stage(
        mentions.select("key", "kind", "start", "end", _identifier(), "patterns")
    )


def _build_pattern_graph(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return the distinct ``pattern`` and ``identifier`` pairs, with each pattern's ``specificity`` and ``size``.

    Patterns that could not reach ``min_confidence`` even if all their identifiers were seeds are pruned.
    """
    occurrences = mentions.select("identifier", inline("patterns"))
    pairs = stage(
        occurrences.groupBy("pattern", "identifier").agg(
            F.max("specificity").alias("specificity")
        )
    )
    specificity = (
        avg(col("specificity").cast(_RATIO_DECIMAL_TYPE))
        .cast("double")
        .alias("specificity")
    )
    patterns = pairs.groupBy("pattern").agg(specificity, count("*").alias("size"))
    max_confidence = col("specificity") * col("size") / (col("size") + settings.doubt)
    candidate_patterns = patterns.where(max_confidence >= settings.min_confidence)
    return stage(
        salted_join(
            pairs.drop("specificity"), candidate_patterns, "pattern", ["identifier"]
        )
    )


def _bootstrap(
    graph: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Iteratively extend the seeds (``identifier``, ``kind``, ``confidence``) with matches of trusted patterns."""
    identifier_salts = compute_hot_key_salts(graph, "identifier")
    pattern_salts = compute_hot_key_salts(graph, "pattern")
    n_known = col("n_known")
    denominator = (
        n_known + settings.unknown_weight * (col("size") - n_known) + settings.doubt
    )
    for _ in range(settings.rounds):
        trusted_patterns = (
            salted_join(graph, known, "identifier", ["pattern"], salts=identifier_salts)
            .groupBy("pattern", "specificity", "size", "kind")
            .agg(
                F.sum(col("confidence").cast(_RATIO_DECIMAL_TYPE)).alias("support"),
                count("*").alias("n_known"),
            )
            .groupBy("pattern", "specificity", "size")
            .agg(
                F.max(struct("support", "kind")).alias("best"),
                F.sum(n_known).alias("n_known"),
            )
            .select(
                "pattern",
                "best.kind",
                (col("specificity") * col("best.support") / denominator).alias(
                    "confidence"
                ),
            )
            .where(col("confidence") >= settings.min_confidence)
        )
        discovered = stage(
            salted_join(
                graph, trusted_patterns, "pattern", ["identifier"], salts=pattern_salts
            )
            .groupBy("identifier")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .join(known, "identifier", "anti")
            .select("identifier", "best.kind", "best.confidence")
        )
        if not discovered.count():
            break
        known = known.unionByName(discovered)
    return known


def _extract_mentions(texts: pa.Array) -> pa.Array:
    scanner = IdentifierScanner()
    prefilter_hits = pc.match_substring_regex(
        texts, _IDENTIFIER_PREFILTER_PATTERN
    ).to_pylist()
    return pa.array(
        [
            scanner.mentions(text.as_py()) if hit else []
            for text, hit in zip(texts, prefilter_hits)
        ],
        _MENTIONS_TYPE,
    )


def _mask_until_clean(
    text: str, detected_spans: list[dict], scanner: IdentifierScanner
) -> str:
    spans = [(span["kind"], span["start"], span["end"]) for span in detected_spans]
    while spans:
        text = _mask(text, spans)
        spans = scanner.checked_spans(text)
    return text


def _mask(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in merge_overlapping_spans(spans):
        parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = end
    return "".join([*parts, text[offset:]])
