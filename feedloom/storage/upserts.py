"""Merge-on-read upsert tables built from plain Parquet directories and a view."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedloom.storage import folders
from feedloom.storage.workspace import MissingTableError, Workspace, quote_name

_UPSERTS = "upserts"
_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"


class UpsertTable:
    """A catalog view over a full snapshot of a table and the deltas written since.

    Each write stores only the changed rows in a new versioned directory and then updates the
    view: its cost scales with the size of the change, readers never see a partial write, and a failed
    write leaves the table unchanged. Above ``compact_every`` directories the newest are compacted, and an
    older one is included only once their combined size reaches its own. ``key`` is a column name or a
    comma-separated list of names. Keys must be unique within a write, and concurrent writers are not supported.

    Streaming writers pass ``schema``. The view is then published on initialization, even if empty,
    and is up to date even if the previous run stopped just before updating it.
    """

    def __init__(
        self,
        workspace: Workspace,
        table: str,
        key: str,
        schema: StructType | None = None,
        compact_every: int = 20,
    ):
        self.workspace = workspace
        self.table = table
        self.key = key
        self.compact_every = compact_every
        self._schema = schema
        self._folder = workspace.path(_UPSERTS, table, key)
        self._parts = self._stored_parts()
        self._written: list[folders.TempParquetFolder] = []
        if schema is not None:
            self._publish()

    @property
    def last_number(self) -> int:
        """The latest committed version, or -1 before the first write."""
        return int(self._parts[-1].split("-")[0]) if self._parts else -1

    def holds(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return version <= self.last_number

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.workspace.spark.sql(self._content_sql(self._parts))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        if not self._parts:
            self.replace(df, version)
            return
        self._parts.append(self._write(df, version, _CHANGES))
        self._publish()
        if len(self._parts) > self.compact_every:
            self._compact(version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with a new full snapshot."""
        self._switch_to([self._write(df, version, _FULL)])

    def _compact(self, version: int) -> None:
        sizes = [
            folders.get_folder_size_bytes(
                self.workspace.spark, f"{self._folder}/{part}"
            )
            for part in self._parts
        ]
        merge_start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 2,
        )
        merged_df = self.workspace.spark.sql(
            self._content_sql(self._parts[merge_start:])
        )
        part_type = (
            f"{_SINCE}-{self._parts[merge_start - 1].split('-')[0]}"
            if merge_start
            else _FULL
        )
        self._switch_to(
            [*self._parts[:merge_start], self._write(merged_df, version, part_type)]
        )

    def _switch_to(self, parts: list[str]) -> None:
        previous_parts, self._parts = self._parts, parts
        self._publish()
        # Retain the previous version for in-flight queries.
        for folder in [
            folder
            for folder in self._written
            if folder.name not in previous_parts + self._parts
        ]:
            folder.discard()
            self._written.remove(folder)

    def _write(self, df: DataFrame, version: int, part_type: str) -> str:
        self._written.append(
            folders.TempParquetFolder(df, self._folder, f"{version:012}-{part_type}")
        )
        return self._written[-1].name

    def _stored_parts(self) -> list[str]:
        """List committed directories not yet superseded. A compacted delta's name records the last version it excludes."""
        spark = self.workspace.spark
        parts = []
        base_version = None
        for name in reversed(folders.list_subfolders(spark, self._folder)):
            version, part_type, suffix = name.split("-")[:3]
            if (
                base_version is None or version <= base_version
            ) and folders.has_commit_marker(spark, f"{self._folder}/{name}"):
                parts.insert(0, name)
                if part_type == _FULL:
                    break
                base_version = suffix if part_type == _SINCE else base_version
        return parts

    def _content_sql(self, parts: list[str]) -> str:
        if not parts and self._schema is None:
            raise MissingTableError(
                f"there is no table {self.table} in {self.workspace.root}"
            )
        if not parts:
            return f"SELECT inline(CAST(array() AS array<struct<{self._schema.toNullable().toDDL()}>>))"
        base_sql = f"SELECT * FROM parquet.{quote_name(f'{self._folder}/{parts[0]}')}"
        if len(parts) == 1:
            return base_sql
        delta_glob = quote_name(self._folder + "/{" + ",".join(parts[1:]) + "}")
        key_sql = ", ".join(map(quote_name, self.key.split(",")))
        join_condition = " AND ".join(
            f"stored.{name} = changed.{name}"
            for name in map(quote_name, self.key.split(","))
        )
        return f"""
            WITH ranked AS (
                SELECT *, row_number() OVER (PARTITION BY {key_sql} ORDER BY _metadata.file_path DESC) AS _age
                FROM parquet.{delta_glob}
            ), changed AS (SELECT * EXCEPT (_age) FROM ranked WHERE _age = 1)
            {base_sql} AS stored ANTI JOIN changed ON {join_condition}
            UNION ALL SELECT * FROM changed"""

    def _publish(self) -> None:
        view = self.workspace.full_name(self.table)
        self.workspace.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._content_sql(self._parts)}"
        )


def list_upsert_tables(workspace: Workspace) -> list[str]:
    """Return the sorted names of a workspace's upsert tables."""
    return folders.list_subfolders(workspace.spark, workspace.path(_UPSERTS))


def read_current_table(workspace: Workspace, table: str) -> DataFrame:
    """Read any workspace table. Upsert tables are resolved by directory, so they do not require a metastore."""
    keys = folders.list_subfolders(workspace.spark, workspace.path(_UPSERTS, table))
    return (
        UpsertTable(workspace, table, keys[0]).read()
        if keys
        else workspace.table(table)
    )
