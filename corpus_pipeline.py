"""Convert raw documents into training batches: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. All stages except the last return only the ``documents`` columns. Null ids, languages and
sources are treated like any other value, long texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from feedloom.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from feedloom.llm.ordering import stored_order
from feedloom.llm.packing import pack_sequences
from feedloom.llm.personal_data import find_personal_data, redact
from feedloom.llm.queries import fit_toxicity
from feedloom.llm.simhash import drop_near_duplicates
from feedloom.llm.tokenizers import BytePairTokenizer
from feedloom.session import build_session
from feedloom.sources.files import read_table, ensure_paths_absent, write_parquet
from feedloom.storage.folders import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows classified as toxic. Null texts, empty texts and duplicate rows are retained."""
    scored_df = fit_toxicity(spark, sf_dir).score(docs.select(DOCUMENT_COLUMNS))
    return scored_df.where(col("predicted") == 0).select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped; rows without PII are unchanged."""
    masked_df = redact(find_personal_data(docs.select(DOCUMENT_COLUMNS)))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample of the annealing mix, in training order. Null and empty texts are never sampled."""
    return build_training_order(
        plan_mix(docs.select(DOCUMENT_COLUMNS), assign_schedules_round_robin(docs))
    ).select(DOCUMENT_COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token sequences into batches in stored order to preserve the curriculum. Duplicate rows are packed too."""
    return pack_sequences(docs, BytePairTokenizer.load(), order=stored_order())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed sequences")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    ensure_paths_absent(spark, options.output)
    write_parquet(run(spark, options.data_dir), options.output)


if __name__ == "__main__":
    main()
