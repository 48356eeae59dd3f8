"""Predefined reports, one per operator, each a function of ``(spark, data_dir)``.

Each ``*_SQL`` constant reproduces columns of the preceding report in DuckDB SQL, using views named after the tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from feedloom.llm import warc
from feedloom.llm.embeddings import group_similar_vectors
from feedloom.llm.identifiers import IDENTIFIER_KINDS
from feedloom.llm.language_model import LanguageModel
from feedloom.llm.lattice import SubwordModel
from feedloom.llm.mixing import assign_schedules_round_robin, plan_mix
from feedloom.llm.packing import pack_sequences
from feedloom.llm.personal_data import find_personal_data
from feedloom.llm.repetition import evaluate_repetition
from feedloom.llm.sharding import assign_shards
from feedloom.llm.simhash import group_near_duplicates
from feedloom.llm.tokenizers import BytePairTokenizer
from feedloom.llm.toxicity import ToxicityModel
from feedloom.sources.files import read_table
from feedloom.storage.folders import create_scratch_folder


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on two thirds of the ``labels`` table, holding out the rest for evaluation."""
    return ToxicityModel.fit(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~is_in_fold(1, 3)),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics = evaluate_repetition(_read_texts(spark, data_dir)).drop("text")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(*leading_columns, *metrics.drop(*leading_columns).columns)


REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS gram
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and return each sequence with its batch and slot."""
    return pack_sequences(_read_texts(spark, data_dir), BytePairTokenizer.load())


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the annealing mix, ordered by first position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(docs, assign_schedules_round_robin(docs))
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    # Unsampled documents sort last; doc_id spreads them across range partitions to avoid skew.
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC files to the shared scratch folder, then read back and index the records."""
    folder = f"{create_scratch_folder(spark, 'archive')}/pages"
    warc.write_warc(
        warc.build_page_chunks(read_table(spark, data_dir, "pages")),
        folder,
        in_order=True,
    )
    index = warc.index_records(warc.read_warc(spark, folder))
    payload_columns = ["payload_bytes", "payload_digest"]
    return index.select(
        "page_id", *payload_columns, "record_type", "refers_to", "record_id", "n_chunks"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM ranked"""


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's personal data: counts and a digest of the checked spans, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_checked_spans(kind: str) -> Column:
        return (
            size(F.filter(checked_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    checked_spans = F.filter("spans", lambda span: span.checked)
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_checked_spans, IDENTIFIER_KINDS),
        sha2(format_spans(checked_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(checked_spans)).cast("bigint").alias("n_discovered"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic sentences and whether its label was held out from training."""
    scored = fit_toxicity(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id",
        is_in_fold(1, 3).alias("held_out"),
        "score",
        "predicted",
        "toxic_sentences",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six sevenths of the corpus."""
    docs = _read_texts(spark, data_dir)
    is_held_out = is_in_fold(2, 7)
    model = LanguageModel.fit(docs.where(~is_held_out), SubwordModel.load())
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size, co-locating duplicate texts.

    ``grown_shard`` is null because a size-based assignment does not predict the layout after adding a shard.
    """
    assignment = assign_shards(_read_texts(spark, data_dir))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


REPORTS = (
    repetition_report,
    length_bucket_batches,
    curriculum_mix,
    archive_round_trip,
    personal_data_report,
    toxicity_scores,
    simhash_groups,
    lattice_scores,
    balanced_shards,
    embedding_groups,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
