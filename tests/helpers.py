"""Helpers for building test data and asserting on results."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.sources.feeds import MIXED_TOPIC, parquet_stream

MESSAGES_SCHEMA = (
    "message_id bigint, topic string, received_at timestamp, payload string"
)
EDITS_SCHEMA = "edit_id bigint, row_id bigint, choice string, edited_at timestamp"
NOON = datetime(2024, 4, 1, 12)


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def create_text_df(spark, values):
    """Create a DataFrame of ``row_id`` and ``text``, with IDs starting at 0."""
    return create_df(spark, "row_id bigint, text string", enumerate(values))


def documents(spark, values):
    """Create a DataFrame of ``row_id`` and ``terms``, with IDs starting at 0."""
    return create_df(spark, "row_id bigint, terms array<string>", enumerate(values))


def term_lists(spark, **terms_by_list):
    """Create a DataFrame of ``term`` and ``list_name`` from named term lists."""
    return create_df(
        spark,
        "term string, list_name string",
        [(term, name) for name in terms_by_list for term in terms_by_list[name]],
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to the values and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


def assert_maps(spark, function, examples):
    """Assert that a column function maps each key in ``examples`` to its value."""
    assert (
        dict(zip(examples, evaluate_column_function(spark, function, examples)))
        == examples
    )


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dict mapping a unique key to a column value, or a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 8)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def assert_rows(actual_df, expected_rows):
    """Assert that a DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual, expected = (
        Counter(map(_to_comparable, rows))
        for rows in (actual_df.collect(), expected_rows)
    )
    unexpected = list((actual - expected).items())[:3]
    missing = list((expected - actual).items())[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}\nmissing rows: {missing}"


@cache
def database(data_dir):
    """Return a cached DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    return database(data_dir).sql(sql).fetchall()


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = database(data_dir).sql(sql)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_records_read(spark, folder, action):
    """Return the number of input records an action reads. Creates ``folder`` for the event log."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, folder, action)
    )


def measure_shuffle_bytes(spark, folder, action):
    """Return the number of shuffle bytes an action writes. Creates ``folder`` for the event log."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in _collect_task_metrics(spark, folder, action)
    )


def measure_shuffle_records(spark, folder, action):
    """Return the number of shuffle records an action writes. Creates ``folder`` for the event log."""
    task_metrics = _collect_task_metrics(spark, folder, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def _collect_task_metrics(spark, folder, action):
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    folder.mkdir()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def tweet(id_str, text="", urls=None, **fields):
    """Build the JSON payload for a synthetic tweet."""
    if urls is not None:
        fields["entities"] = {"urls": [{"expanded_url": url} for url in urls]}
    return json.dumps({"id_str": id_str, "text": text, "lang": "en", **fields})


class ParquetStreamSource:
    """A streaming test source backed by a Parquet directory, with one file per write."""

    def __init__(self, spark, folder, schema=MESSAGES_SCHEMA):
        self.spark = spark
        self.folder = Path(folder)
        self.schema = schema
        self.folder.mkdir()
        self._sent = 0

    def add(self, rows):
        pq.write_table(
            _to_arrow_table(self.schema, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )

    def send(self, *payloads, topic=MIXED_TOPIC, minute=0):
        """Write messages with sequential IDs, timestamped ``minute`` minutes after ``NOON``."""
        received_at = NOON + timedelta(minutes=minute)
        self.add(
            [
                (message_id, topic, received_at, payload)
                for message_id, payload in enumerate(payloads, self._sent)
            ]
        )
        self._sent += len(payloads)

    def stream(self, files_per_batch=None):
        return parquet_stream(
            self.spark,
            str(self.folder),
            StructType.fromDDL(self.schema),
            files_per_batch,
        )


def local_path(path):
    """Convert a workspace path to a local filesystem path."""
    return Path(path.removeprefix("file:"))


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    last_commit = max(
        (local_path(checkpoint) / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
