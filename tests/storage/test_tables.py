"""Tests for workspaces, batch-append tables and upsert tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from feedloom.storage import folders
from feedloom.storage.batches import BatchTable
from feedloom.storage.upserts import UpsertTable, read_current_table
from feedloom.storage.workspace import MissingTableError, OutputExistsError, Workspace
from tests.helpers import assert_rows, create_df, local_path


def reopen_with_empty_catalog(workspace):
    """Return a workspace with the same root directory and a new, empty catalog database."""
    return Workspace(workspace.spark, workspace.root, f"{workspace.database}_again")


def inject_failure(df):
    return df.where(raise_error("made-up failure").isNull())


def test_intermediate_data_is_written_to_configured_directory(spark):
    shared_dir = spark.conf.get(folders.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path for path in folders.stage(spark.range(3)).inputFiles()
    )
    assert shared_dir in Workspace.scratch(spark).root


def test_cluster_does_not_fall_back_to_local_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_tables_are_recovered_without_metastore(spark, workspace):
    df = spark.range(2)
    workspace.save_table(df, "plain")
    BatchTable(workspace, "batches", df.schema).append(df, 7)
    UpsertTable(workspace, "upserted", "id").upsert(df, 0)
    reopened_workspace = reopen_with_empty_catalog(workspace)
    for table in ("plain", "batches", "upserted"):
        assert_rows(
            read_current_table(reopened_workspace, table).select("id"), [(0,), (1,)]
        )
    with pytest.raises(MissingTableError):
        read_current_table(reopened_workspace, "unknown")


def test_two_workspaces_cannot_share_a_database(spark, tmp_path):
    Workspace(spark, f"{tmp_path}/first one", "shared_name")
    with pytest.raises(OutputExistsError, match="first one"):
        Workspace(spark, f"{tmp_path}/second one", "shared_name")


def test_batch_append_is_idempotent_and_atomic(spark, workspace):
    table = BatchTable(workspace, "numbers", spark.range(0).schema)
    assert [table.append(spark.range(2), 0), table.append(spark.range(9), 0)] == [2, 2]
    with pytest.raises(Exception, match="made-up failure"):
        table.append(inject_failure(spark.range(1)), 1)
    assert not table.holds(1)
    table.append(spark.range(1), 1)
    assert_rows(table.read(), [(0, 0), (1, 0), (0, 1)])


def test_upserts_replace_by_key_and_are_compacted(spark, workspace):
    table = UpsertTable(workspace, "counts", "key", compact_every=2)
    expected = {}
    for batch_id in range(7):
        changes = {"every": batch_id, f"only {batch_id}": batch_id}
        table.upsert(
            create_df(spark, "key string, value int", changes.items()), batch_id
        )
        expected |= changes
        assert_rows(workspace.table("counts"), expected.items())
    assert len(list(local_path(workspace.root).glob("upserts/counts/key/*"))) <= 4


def test_small_upserts_are_merged_without_rewriting_large_table(spark, workspace):
    table = UpsertTable(workspace, "hashes", "id", compact_every=2)
    table.upsert(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    for batch_id in range(1, 6):
        table.upsert(
            create_df(spark, "id bigint, value bigint", [(0, batch_id), (batch_id, 0)]),
            batch_id,
        )
    assert len(list(local_path(workspace.root).glob("upserts/hashes/id/*full*"))) == 1
    current_df = read_current_table(workspace, "hashes")
    assert_rows(
        current_df.where("id <= 5"),
        [(0, 5), *[(batch_id, 0) for batch_id in range(1, 6)]],
    )
    assert current_df.count() == 50_000


def test_failed_upsert_leaves_table_unchanged(spark, workspace):
    table = UpsertTable(workspace, "numbers", "id", spark.range(0).schema)
    assert_rows(workspace.table("numbers"), [])
    table.upsert(spark.range(1), 0)
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(inject_failure(spark.range(5)), 1)
    assert_rows(read_current_table(workspace, "numbers"), [(0,)])
    assert not UpsertTable(workspace, "numbers", "id").holds(1)


def test_staging_area_discards_only_specified_chunk(spark):
    staging_area = folders.ChunkedStagingArea(spark)
    for start in (0, 4):
        staging_area.add(spark.range(start, start + 4), col("id") % 2)
    staging_area.discard(0)
    assert_rows(staging_area.read(), [(1, 1), (3, 1), (5, 1), (7, 1)])
