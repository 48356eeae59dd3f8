"""Build versioned test, dev, weak-label and train datasets from a raw tweet table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedloom.jobs.raw_tables import raw_table_name, read_version
from feedloom.models.label_model import LabelModel
from feedloom.operators.annotations import with_corrections
from feedloom.operators.dedup import deduplicate_by_text
from feedloom.operators.frames import run_concurrently
from feedloom.operators.labelling import (
    POSITIVE,
    VOTE_COLUMNS,
    load_rule_keywords,
    with_votes,
)
from feedloom.operators.ranking import KeyOrder, range_sample_size
from feedloom.operators.splits import (
    FIXED_SIZES,
    TRAIN,
    stage_split_candidates,
    compute_split_boundaries,
    with_fixed_split,
)
from feedloom.sources.files import ensure_paths_absent, write_parquet
from feedloom.storage.batches import BATCH_ID
from feedloom.storage.folders import materialize, stage_with_count
from feedloom.storage.workspace import Workspace

SPLITS = (*FIXED_SIZES, TRAIN)
WEAK_TRAIN = "weak_train"
ANNOTATED_SPLITS = ("test", "dev")


def split_table_name(split: str, version: int) -> str:
    """Return the table name for a split and version."""
    return f"{split}_dataset_{version}"


def prepare_datasets(
    workspace: Workspace,
    term_lists: DataFrame,
    version: int,
    overwrite: bool = False,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate, split and label a version's raw table; return the union of the saved splits.

    The label model is fitted on ``weak_train`` only and adds ``slabel`` to the other splits, alongside
    the keyword rule's ``label``. Each split is saved as a table, numbered by ``text_id`` for the
    annotation pages, and exported to Parquet with a 0-based ``id``; fixed-size splits are written as a
    single file. Unless ``overwrite`` is set, the job fails before writing if any output already exists.

    Tweets from ``archive`` are included with their original ``row_id``, so their annotations still apply.
    """
    spark = workspace.spark
    tweets = _with_row_ids(read_version(workspace, version), archive)
    deduped_table = f"deduplicated_{raw_table_name(version)}"
    if_exists = "replace" if overwrite else "fail"
    tables = {split: split_table_name(split, version) for split in SPLITS}
    export_paths = _export_folders(workspace, raw_table_name(version))
    if not overwrite:
        table_paths = [
            workspace.path("tables", name) for name in (deduped_table, *tables.values())
        ]
        ensure_paths_absent(spark, *table_paths, *export_paths.values())

    deduped, n_deduped = stage_with_count(deduplicate_by_text(tweets).drop("n_copies"))
    # Sample the fixed-size splits in one pass. The sample is random, so it also provides the ID range boundaries.
    sample_size = max(sum(FIXED_SIZES.values()), range_sample_size(spark))
    sampled, n_sampled = stage_split_candidates(
        deduped.select("row_id", "text"), "row_id", n_deduped, sample_size
    )
    assign_splits = partial(
        with_fixed_split,
        key="row_id",
        ends=compute_split_boundaries(sampled, "row_id", n_deduped),
    )
    keywords = load_rule_keywords(term_lists)
    model = LabelModel.fit(
        with_votes(assign_splits(sampled).where(col("split") == WEAK_TRAIN), keywords)
    )
    order = KeyOrder(
        assign_splits(deduped), "row_id", within="split", sample=(sampled, n_sampled)
    )
    labelled = _with_labels(
        with_votes(order.numbered("id_in_split", overall="text_id"), keywords), model
    )
    workspace.write_table(labelled.write.partitionBy("split"), deduped_table, if_exists)

    def write_split(split: str) -> None:
        split_df = workspace.table(deduped_table).where(col("split") == split)
        if split in FIXED_SIZES:
            split_df = split_df.coalesce(1)
        output_df = split_df.withColumn("text_id", col("id_in_split")).drop(
            "split", "id_in_split"
        )
        workspace.save_table(output_df, tables[split], if_exists)
        write_parquet(_with_export_id(output_df), export_paths[split], overwrite)

    run_concurrently(spark, [partial(write_split, split) for split in SPLITS])
    return _union_splits(
        {split: workspace.table(table) for split, table in tables.items()}
    )


def export_annotated(
    workspace: Workspace, edits: DataFrame, version: int, overwrite: bool = False
) -> DataFrame:
    """Export a version's splits for training, applying annotator corrections to test and dev.

    The output paths are separate from those of ``prepare_datasets``. Returns the exported rows.
    """
    spark = workspace.spark
    export_paths = _annotated_folders(workspace, version)
    tables = {
        split: workspace.table(split_table_name(split, version)) for split in SPLITS
    }
    if not overwrite:
        ensure_paths_absent(spark, *export_paths.values())

    # Union the two small splits so that correcting them takes only one pass over the edits.
    corrected = materialize(
        with_corrections(
            _union_splits({split: tables[split] for split in ANNOTATED_SPLITS}), edits
        )
    )
    tables |= {
        split: corrected.where(col("split") == split).drop("split").coalesce(1)
        for split in ANNOTATED_SPLITS
    }

    def export_split(split: str) -> DataFrame:
        output_df = _with_export_id(tables[split])
        write_parquet(output_df, export_paths[split], overwrite)
        return spark.read.schema(output_df.schema).parquet(export_paths[split])

    return _union_splits(
        dict(
            zip(
                SPLITS,
                run_concurrently(
                    spark, [partial(export_split, split) for split in SPLITS]
                ),
            )
        )
    )


def read_annotated(workspace: Workspace, split: str, version: int) -> DataFrame:
    """Read a split written by ``export_annotated``."""
    return workspace.spark.read.parquet(_annotated_folders(workspace, version)[split])


def _with_row_ids(raw: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Use ``message_id`` as ``row_id`` for collected tweets; uploaded tweets already have one.

    If ``archive`` is given, offset the new IDs past its highest ID and union the two.
    """
    tweets = (
        raw
        if "row_id" in raw.columns
        else raw.withColumnRenamed("message_id", "row_id").drop(BATCH_ID)
    )
    if archive is None:
        return tweets
    max_archived_id = archive.agg(F.max("row_id")).first()[0]
    min_new_id = tweets.agg(F.min("row_id")).first()[0]
    reindexed = tweets.withColumn(
        "row_id", col("row_id") + ((max_archived_id or 0) + 1 - (min_new_id or 0))
    )
    return archive.unionByName(reindexed, allowMissingColumns=True)


def _with_labels(votes: DataFrame, model: LabelModel) -> DataFrame:
    labels = {"slabel": col("slabel"), "label": (col("is_ai") == POSITIVE).cast("int")}
    masked_labels = {
        name: when(col("split") != WEAK_TRAIN, label) for name, label in labels.items()
    }
    return (
        model.transform(votes).withColumns(masked_labels).drop(*VOTE_COLUMNS, "prob_ai")
    )


def _export_folders(workspace: Workspace, name: str) -> dict[str, str]:
    return {split: workspace.path("exports", name, split) for split in SPLITS}


def _annotated_folders(workspace: Workspace, version: int) -> dict[str, str]:
    return _export_folders(workspace, f"{raw_table_name(version)}_annotated")


def _with_export_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", col("text_id") - 1)


def _union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("split", lit(split)) for split, df in splits.items()],
    )
