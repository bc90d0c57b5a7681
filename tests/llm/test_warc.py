"""Tests for reading and writing WARC archives. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lakeloom.llm.jobs import archived_pages
from lakeloom.llm.warc import assemble_captures, list_warc, read_warc, write_warc
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import row_multiset, files_under, make_df, table_rows, write_files

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def record(record_type, record_id, *concurrent_to, block=""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n  <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}\r\n"
    return f"{header}\r\n{block}\r\n\r\n".encode()


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, sample_dir, tmp_path
):
    warc_like_body = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀\n"
    bodies = [
        None,
        "",
        warc_like_body,
        warc_like_body,
        "\r\n\r\n",
        "x" * 3_000_000,
        *["copy"] * 300,
    ]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: request", "no scheme"]
    edge_case_pages = [
        {"page_id": -n, "url": urls[n % 4], "html": body}
        for n, body in enumerate(bodies, 1)
    ]
    pages = sorted(
        table_rows(sample_dir, "pages") + edge_case_pages,
        key=lambda page: page["page_id"],
    )
    pq.write_table(
        pa.Table.from_pylist(pages + edge_case_pages[:3]), tmp_path / "pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page in pages:
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_reference = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_reference))
    assert row_multiset(archived_pages(spark, str(tmp_path))) == row_multiset(expected)


def test_files_are_size_bounded_deterministic_and_contain_complete_transactions(
    spark, tmp_path
):
    rows = [
        (n, f"http://a.example/{n}?q#part", generate_prose(n, 200)) for n in range(40)
    ]
    rows += [
        (None, "http://a.example/copy", generate_prose(0, 200)),
        (50, "x:1", "tiny"),
        (50, "x:2", "tiny"),
    ]
    pages = with_clashing_columns(make_df(spark, SCHEMA, rows), "payload", "capture")
    outputs = []
    for _ in range(2):
        files = write_warc(
            pages, str(tmp_path), NOON, least_revisit_bytes=5, file_bytes=5000
        )
        outputs.append(files_under(tmp_path))
    assert outputs[0] == outputs[1] and max(map(len, outputs[0].values())) < 8000
    assert row_multiset(files) == row_multiset(
        (f"{tmp_path}/{name}", len(content)) for name, content in outputs[0].items()
    )
    for content in outputs[0].values():
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )

    captures = assemble_captures(read_warc(list_warc(spark, str(tmp_path)))).collect()
    by_url = {capture.response.target_uri: capture for capture in captures}
    assert len(captures) == len(rows)
    for page_id, url, html in rows:
        capture = by_url[url]
        (metadata,) = capture.metadata
        assert capture.response.payload == (b"" if page_id is None else html.encode())
        assert metadata.fields.get("page-id") == (
            None if page_id is None else str(page_id)
        )
    first_capture = by_url[rows[0][1]]
    assert (
        by_url["http://a.example/copy"].response.refers_to == first_capture.capture_id
    )
    assert [
        (request.http_head, request.date) for request in first_capture.requests
    ] == [("GET /0?q HTTP/1.1\r\nHost: a.example", "2024-05-01T12:00:00Z")]


def test_assembles_transactions_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    uncompressed_records = [
        record("response", "a", block="first"),
        record("response", "b", "b-request"),
        record("revisit", "c"),
    ]
    gzip_records = [
        record("request", "a-request", "a"),
        record("metadata", "a-note", "a-request"),
        record("metadata", "both", "a", "b", "b-request"),
        record("request", "b-request"),
        record("response", "a", block="again"),
        record("metadata", "stray", "missing"),
        record("warcinfo", "info"),
    ]
    files = {
        "1 %.warc": b"".join(uncompressed_records),
        "in/2.warc.gz": gzip.compress(b"".join(gzip_records)),
        "3.warc": b"",
        "x.txt": "no",
    }
    records_df = with_clashing_columns(
        read_warc(list_warc(spark, write_files(tmp_path, files))),
        "record",
        "capture_id",
    )
    actual = {
        row.capture_id: (
            row.response.payload,
            *([entry.record_id for entry in group] for group in row[2:]),
        )
        for row in assemble_captures(records_df).collect()
    }
    assert actual == {
        "<a>": (b"first", ["<a-request>"], ["<a-note>", "<both>"]),
        "<b>": (b"", ["<b-request>"], ["<both>"]),
        "<c>": (b"", [], []),
    }


@pytest.mark.parametrize(
    "content",
    [
        b"junk",
        record("response", "a", block="0123456789")[:-9],
        gzip.compress(record("response", "a"))[:-9],
    ],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(PySparkException, match="Cannot read the archive .*bad.warc"):
        read_warc(
            list_warc(spark, write_files(tmp_path, {"bad.warc": content}))
        ).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert assemble_captures(
        read_warc(write_warc(make_df(spark, SCHEMA, []), str(tmp_path), NOON))
    ).isEmpty()
    assert not files_under(tmp_path)
