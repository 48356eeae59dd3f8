"""Test exact WARC round trips and validate the format with an independent parser. All pages are synthetic."""

import gzip
import hashlib
import re
import tracemalloc

import pytest
from pyspark.errors import PythonException

from feedloom.llm import queries, warc
from feedloom.storage.workspace import OutputExistsError
from tests.helpers import assert_matches_sql, assert_rows, create_df
from tests.llm.corpora import generate_prose, with_conflicting_columns

LONG_TEXT = generate_prose(1, 3000) + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n😀"
HTML = [
    None,
    "",
    "ä" * 500,
    "ä" * 500,
    "a" * 999,
    "a" * 999,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT,
]


def pages(spark, rows):
    return create_df(spark, "page_id bigint, url string, html string", rows).coalesce(2)


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def build_warc_record(block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(HTML)
    ]
    chunks_df = warc.build_page_chunks(pages(spark, rows), chunk_bytes=700)
    assert warc.write_warc(chunks_df, str(archive_dir), in_order=True) == len(HTML)
    return archive_dir


def test_large_duplicate_payloads_become_revisit_records_referring_to_last_page(
    spark, archive
):
    index_df = warc.index_records(warc.read_warc(spark, str(archive)))
    refers_to = {2: 3, 6: 8, 7: 8}
    payloads = [(html or "").encode() for html in HTML]
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, payload in enumerate(payloads)
    ]
    assert_rows(
        index_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )


def test_chunks_respect_size_limit_and_include_running_digest(spark, archive):
    chunks_df = warc.read_warc(spark, str(archive), 1000).where(
        warc.header_field("page-id") == "8"
    )
    payload = b""
    for chunk in chunks_df.orderBy("chunk_number").collect():
        payload += chunk.data
        assert len(chunk.data) <= 1000 and (
            chunk.bytes_so_far,
            chunk.digest_so_far,
        ) == (len(payload), sha1(payload))
        assert chunk.is_last == (payload == LONG_TEXT.encode())
    assert payload == LONG_TEXT.encode()


def test_written_records_are_well_formed(archive):
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(archive.iterdir())
    )
    payloads = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and re.search(
            rb"WARC-Date: [-\d]{10}T[:\d]{8}Z", header
        )
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            remaining.startswith(b"HTTP/1.1 200")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        payloads.append(remaining[:length].partition(b"\r\n\r\n")[2].decode())
        remaining = remaining[length + 4 :]
    assert payloads == ["", "", "", *HTML[3:6], "", "", LONG_TEXT]


def test_writer_reorders_and_deduplicates_chunks(spark, archive, tmp_path):
    chunks_df = warc.read_warc(spark, str(archive), 300)
    output_dir = str(tmp_path / "copy")
    warc.write_warc(chunks_df.union(chunks_df).repartition(4), output_dir)
    assert_rows(warc.read_warc(spark, output_dir, 300), chunks_df.collect())
    with pytest.raises(OutputExistsError):
        warc.write_warc(chunks_df, output_dir)


def test_writer_raises_on_missing_chunk(spark, archive, tmp_path):
    with pytest.raises(PythonException, match="chunks are missing"):
        warc.write_warc(
            warc.read_warc(spark, str(archive), 300).where("chunk_number != 1"),
            str(tmp_path / "copy"),
        )


def test_reads_uncompressed_external_files_and_raises_with_filename_if_truncated(
    spark, tmp_path
):
    (tmp_path / "whole.warc").write_bytes(build_warc_record(bytes(range(256))))
    assert_rows(
        warc.read_warc(spark, str(tmp_path)).select("record_id", "data"),
        [("<urn:x>", bytes(range(256)))],
    )
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(build_warc_record(b"x" * 50)[:-20])
    with pytest.raises(PythonException, match="cut.warc"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_streams_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc").write_bytes(build_warc_record(bytes(40_000_000)))
    tracemalloc.start()
    with open(tmp_path / "huge.warc", "rb") as source, open(
        tmp_path / "copy.warc.gz", "wb"
    ) as sink:
        chunks = warc._read_records(source, warc.CHUNK_BYTES)
        warc._write_records(
            (dict(zip(warc._WRITE_COLUMNS, chunk)) for chunk in chunks), sink
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2_000_000
    assert (
        gzip.decompress((tmp_path / "copy.warc.gz").read_bytes())
        == (tmp_path / "huge.warc").read_bytes()
    )


def test_large_page_round_trip_preserves_size_and_digest(spark, tmp_path):
    html = LONG_TEXT * 1500
    output_dir = str(tmp_path / "long")
    warc.write_warc(warc.build_page_chunks(pages(spark, [(1, "a", html)])), output_dir)
    index_df = warc.index_records(warc.read_warc(spark, output_dir)).select(
        "payload_bytes", "payload_digest", "n_chunks"
    )
    assert_rows(
        index_df,
        [
            (
                len(html.encode()),
                sha1(html.encode()),
                -(-len(html.encode()) // warc.CHUNK_BYTES),
            )
        ],
    )


def test_round_trip_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    def round_trip(rows, name):
        output_dir = str(tmp_path / name)
        warc.write_warc(
            warc.build_page_chunks(with_conflicting_columns(pages(spark, rows))),
            output_dir,
            in_order=True,
        )
        return warc.index_records(warc.read_warc(spark, output_dir)).select(
            "page_id", "url", "refers_to"
        )

    rows = [
        (None, None, LONG_TEXT),
        (1, "a\r\nPage-ID: 9", LONG_TEXT),
        (2, "b", LONG_TEXT),
        (2, "b", LONG_TEXT),
    ]
    expected = [
        (None, "about:blank", 2),
        (1, "a%0D%0APage-ID: 9", 2),
        (2, "b", None),
        (2, "b", None),
    ]
    assert_rows(round_trip(rows, "odd"), expected)
    assert_rows(round_trip([], "empty"), [])


def test_sample_page_index_matches_sql(spark, data_dir):
    index_df = queries.archive_round_trip(spark, data_dir)
    assert_matches_sql(
        index_df.select(index_df.columns[:5]), data_dir, queries.ARCHIVED_PAGES_SQL
    )
