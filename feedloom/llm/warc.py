"""Read and write WARC archives as a table of bounded chunks, so that no record has to fit in memory.

A record is one or more rows with the same ``record_id`` and ``chunk_number`` 0, 1, ..., the final one flagged
``is_last``. ``data`` holds the chunk's part of the payload. ``warc_head`` is the record's header, and
``http_head`` is the HTTP header preceding the payload, if any. ``write_warc`` takes such a table and
``read_warc`` returns one, so archives can be filtered and rewritten with ordinary DataFrame code.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.words import slice_by_bytes
from feedloom.operators.joins import lookup_join, salted_join
from feedloom.sources.files import ensure_paths_absent
from feedloom.storage import folders

CHUNK_BYTES = 2**15
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WRITE_COLUMNS = (
    "record_id",
    "chunk_number",
    "is_last",
    "warc_head",
    "http_head",
    "data",
)
_READ_SCHEMA = (
    "record_id string, chunk_number bigint, is_last boolean, warc_head string, http_head binary, data binary, "
    "bytes_so_far bigint, digest_so_far string"
)
_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**20
_BATCH_BYTES = 2**23


class CorruptArchiveError(ValueError):
    """Raised when bytes or chunks do not form complete WARC records."""


def header_field(name: str) -> Column:
    """Extract the first value of the named field from ``warc_head``, or null if it has none."""
    return nullif(regexp_extract("warc_head", _field_pattern(name), 1), lit(""))


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the ordered chunks of a WARC record.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id is stored as a ``response`` and the others become ``revisit`` records referring
    to it. Null ids rank lowest, and ties go to the larger URL.

    The id is written to the ``Page-ID`` field. A null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Record ids are derived from the row, so duplicate rows produce duplicate records.
    Other columns are ignored, and empty input gives empty output.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    page = struct("page_id", url.alias("url"))
    hashed_pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    payload_groups = hashed_pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("content")
    duplicates = payload_groups.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).where(col("copies") > 1)
    with_originals = lookup_join(
        hashed_pages, folders.stage(duplicates.drop("copies")), "content", ["page"]
    )
    records = with_originals.select(*_record_columns(captured_at or datetime.now(UTC)))
    last_chunk_number = greatest(ceil(F.length("stored") / chunk_bytes) - 1, lit(0))
    chunks = records.withColumn(
        "chunk_number", explode(sequence(lit(0), last_chunk_number))
    )
    data = substring(
        "stored", (col("chunk_number") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return chunks.withColumns(
        {"is_last": col("chunk_number") == last_chunk_number, "data": data}
    ).select(*_WRITE_COLUMNS)


def write_warc(chunks: DataFrame, folder: str, in_order: bool = False) -> int:
    """Stream a chunk table into a new directory of ``.warc.gz`` files and return the number of records.

    Each record is a separate gzip member. Chunks are first repartitioned by record, deduplicated and sorted;
    ``in_order`` skips that shuffle for chunks that still have their original partitioning and order.
    Each task writes a hidden temporary file and renames it on completion, so a retry overwrites it. Missing
    chunks raise an error. ``folder`` must be on a file system accessible to both Spark and Arrow.
    """
    spark = chunks.sparkSession
    ensure_paths_absent(spark, folder)
    folders.create(spark, folder)
    df = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        key_columns = ["record_id", "chunk_number"]
        df = (
            df.repartition("record_id")
            .dropDuplicates(key_columns)
            .sortWithinPartitions(*key_columns)
        )
    record_counts = df.mapInArrow(
        partial(_write_partition, folder=folders.qualify_path(spark, folder)),
        "n_records bigint",
    )
    return record_counts.agg(zeroifnull(F.sum("n_records"))).first()[0]


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream a directory's ``.warc`` and ``.warc.gz`` files into a chunk table.

    ``bytes_so_far`` and ``digest_so_far`` (hexadecimal SHA-1) cover the payload up to and including each chunk.
    A record without a payload has one empty chunk. A truncated or malformed file raises an error with its path.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return files.mapInArrow(
        partial(
            _read_partition, schema=to_arrow_schema(schema), chunk_bytes=chunk_bytes
        ),
        schema,
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from ``read_warc``, with the size and digest computed over its full payload.

    A revisit takes ``payload_bytes`` and ``payload_digest`` from the record it references, whose ``page_id``
    becomes ``refers_to``. All three are null if that record is missing from ``chunks``.
    """
    records = folders.stage(
        chunks.where("is_last").select(
            "record_id",
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Refers-To").alias("original_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            (col("chunk_number") + 1).alias("n_chunks"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = salted_join(
        records.where(is_revisit).drop(*payload_columns),
        originals.distinct(),
        "original_id",
        ["record_id"],
        "left",
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _record_columns(captured_at: datetime) -> list[Column]:
    """Build ``record_id``, both headers and the ``stored`` payload from ``page`` and its optional ``original``."""

    def build_record_id(page_column: str) -> Column:
        digest = sha1(concat(to_json(page_column), "content"))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).+", "<urn:uuid:$1-$2-5$3-8$4-$5>"
        )

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))

    is_revisit = col("original") != col("page")
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields).cast("binary")
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "Page-ID": col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    warc_header = build_header("WARC/1.1", warc_fields).alias("warc_head")
    return [
        build_record_id("page").alias("record_id"),
        warc_header,
        http_header.alias("http_head"),
        stored_payload.alias("stored"),
    ]


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1].strip() if match else ""


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
        for chunk in batch[row_slice].to_pylist()
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, path = _resolve_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        n_records = _write_records(chain([first_chunk], chunks), sink)
    file_system.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():05}.warc.gz"
    )
    yield pa.record_batch({"n_records": [n_records]})


def _write_records(chunks: Iterable[dict], sink: BinaryIO) -> int:
    n_records, expected_key = 0, None
    for chunk in chunks:
        record_id = chunk["record_id"]
        chunk_number = chunk["chunk_number"]
        if (record_id, chunk_number) != (expected_key or (record_id, 0)):
            raise CorruptArchiveError(
                f"chunks are missing before chunk {chunk_number} of {record_id}"
            )
        if chunk_number == 0:
            gzip_member = gzip.GzipFile(
                "", "wb", compresslevel=6, fileobj=sink, mtime=0
            )
            gzip_member.write(chunk["warc_head"].encode() + chunk["http_head"])
            bytes_left = int(
                _parse_header_field(chunk["warc_head"], "Content-Length")
            ) - len(chunk["http_head"])
        bytes_left -= gzip_member.write(chunk["data"])
        expected_key = None if chunk["is_last"] else (record_id, chunk_number + 1)
        if chunk["is_last"]:
            if bytes_left:
                raise CorruptArchiveError(
                    f"{record_id} does not have the length that its header states"
                )
            gzip_member.write(_RECORD_END)
            gzip_member.close()
            n_records += 1
    if expected_key:
        raise CorruptArchiveError(f"chunks are missing at the end of {expected_key[0]}")
    return n_records


def _read_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = _resolve_uri(uri)
        with io.BufferedReader(
            file_system.open_input_stream(path, compression="detect"), 2**18
        ) as stream:
            try:
                for chunks in batched(
                    _read_records(stream, chunk_bytes),
                    min(1024, _BATCH_BYTES // chunk_bytes + 1),
                ):
                    yield pa.record_batch(
                        [list(column) for column in zip(*chunks)], schema=schema
                    )
            except (ValueError, OSError) as error:
                raise CorruptArchiveError(f"{uri}: {error}") from error


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while warc_header := _read_header(stream, _MAX_HEADER_BYTES).decode(
        errors="replace"
    ):
        length = _parse_header_field(warc_header, "Content-Length")
        record_id = _parse_header_field(warc_header, "WARC-Record-ID")
        if not warc_header.startswith("WARC/") or not length.isdigit():
            raise CorruptArchiveError("a record lacks its version line or its length")
        has_http_header = _parse_header_field(warc_header, "Content-Type").startswith(
            "application/http"
        )
        http_header = (
            _read_header(stream, min(int(length), _MAX_HEADER_BYTES))
            if has_http_header
            else b""
        )
        payload_size = int(length) - len(http_header)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_number, start in enumerate(
            range(0, max(payload_size, 1), chunk_bytes)
        ):
            end = min(start + chunk_bytes, payload_size)
            data = stream.read(end - start)
            if (
                len(data) < end - start
                or end == payload_size
                and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise CorruptArchiveError(
                    f"{record_id} does not have the length that its header states"
                )
            digest.update(data)
            yield record_id, chunk_number, end == payload_size, warc_header, http_header, data, end, digest.hexdigest()


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or until ``max_bytes`` is reached."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
