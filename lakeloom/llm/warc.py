"""Write pages as WARC archives, read archives as records, and assemble records into captures."""

from __future__ import annotations

import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.lake import storage
from lakeloom.llm.frames import named, store
from lakeloom.llm.warc_format import (
    Fields,
    format_fields,
    format_record,
    parse_fields,
    parse_records,
)
from lakeloom.operators.joins import join_lookup

RECORD_SCHEMA = """
    path string, record_number long, record_id string, record_type string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, headers map<string, string>, http_head string,
    fields map<string, string>, payload binary"""

# Values defined by the WARC standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS_TYPE = "application/warc-fields"
_HTTP_TYPE = "application/http"

_RADIX_32_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_ALPHABET = string.ascii_uppercase + "234567"

_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 4096
_ARCHIVE_BYTES_PER_TASK = 128 << 20


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32, as written after ``sha1:`` in WARC headers."""
    digest = F.sha1(payload)
    groups = (
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _RADIX_32_DIGITS, _BASE32_ALPHABET)


def _record_id(capture_id: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_id}#{record_type}').urn}>"


def _build_capture_records(
    page: dict[str, Any], date: str
) -> Iterator[tuple[list[tuple[str, object]], bytes]]:
    """Yield the header fields and content block of a page's response (or revisit), request and metadata records."""
    uri = quote(page["url"] or b"about:blank", safe=string.punctuation)
    host, target = re.match(r"(?:[^/?#]*://([^/?#]*))?([^#]*)", uri).groups("")
    response_id = _record_id(page["capture"], "response")

    def build_headers(
        record_type: str, record_id: str, content_type: str
    ) -> list[tuple[str, object]]:
        names = (
            "WARC-Type",
            "WARC-Record-ID",
            "WARC-Date",
            "WARC-Target-URI",
            "Content-Type",
        )
        return list(zip(names, (record_type, record_id, date, uri, content_type)))

    payload = page["payload"]
    http_fields = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    http_head = b"HTTP/1.1 200 OK\r\n" + format_fields(http_fields) + b"\r\n"
    fields = build_headers(
        "revisit" if page["original"] else "response",
        response_id,
        f"{_HTTP_TYPE}; msgtype=response",
    )
    fields.append(("WARC-Payload-Digest", f"sha1:{page['digest']}"))
    if page["original"]:
        fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", _record_id(page["original"], "response")),
        ]
    yield fields, http_head if page["original"] else http_head + payload

    request = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    metadata = format_fields(
        [("page-id", page["id"]), ("payload-length", len(payload))]
    )
    for record_type, content_type, block in (
        ("request", f"{_HTTP_TYPE}; msgtype=request", request),
        ("metadata", _FIELDS_TYPE, metadata),
    ):
        yield [
            *build_headers(
                record_type, _record_id(page["capture"], record_type), content_type
            ),
            ("WARC-Concurrent-To", response_id),
        ], block


def _add_original_captures(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the id of the capture that a page revisits. Aggregates only digests, never payloads."""
    digests = store(
        pages.where(F.length("payload") >= least_revisit_bytes).select(
            "id", "capture", "content"
        )
    )
    first_capture = F.min(F.struct(F.isnull("id"), "id", "capture"))["capture"].alias(
        "original"
    )
    originals = (
        digests.groupBy("content")
        .agg(first_capture, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = join_lookup(digests, originals, ["content"], "inner").where(
        "capture != original"
    )
    return pages.repartition("capture").join(
        revisits.select("capture", "original").distinct(), "capture", "left"
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Eagerly write a response, request and metadata record per page, and return each file's ``path`` and ``length``.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the lowest id gets the
    response, and the others get a revisit record that refers to it. The metadata record holds the integer page id.
    Files roll over at ``file_bytes``. Each becomes visible only when complete and is named after its first page, so
    task retries are idempotent. ``output_dir`` should be new and must be accessible to every executor through
    ``pyarrow.fs``.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. Spaces, control characters
    and non-ASCII characters in URLs are percent-encoded. Null ids sort last. Rows with the same id, URL and payload
    are written once, other columns are ignored, and empty input writes no files.
    """
    output_dir = storage.to_absolute_path(output_dir).rstrip("/")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        named(id_col).cast("long").alias("id"),
        named(url_col).cast("binary").alias("url"),
        F.coalesce(named(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Compare payloads by SHA-256, since SHA-1 collisions can be crafted.
    captures = captures.withColumn("content", F.sha2("payload", 256))
    capture_key = F.to_json(F.struct("id", "url", "content", F.lit(date)))
    captures = captures.withColumn("capture", F.sha2(capture_key, 256).substr(1, 32))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        all_pages = (page for chunk in chunks for page in chunk.to_pylist())
        unique_pages = (
            next(duplicates)
            for _, duplicates in groupby(all_pages, itemgetter("capture"))
        )
        for first_page in unique_pages:
            filename = f"pages-{first_page['capture']}.warc.gz"
            warcinfo = [
                ("WARC-Type", "warcinfo"),
                ("WARC-Record-ID", _record_id(filename, "warcinfo")),
                ("WARC-Date", date),
            ]
            warcinfo += [("WARC-Filename", filename), ("Content-Type", _FIELDS_TYPE)]
            with storage.create(f"{output_dir}/{filename}") as file:
                length = file.write(
                    format_record(
                        warcinfo,
                        format_fields([("software", "lakeloom")]),
                        compression_level,
                    )
                )
                for page in chain([first_page], unique_pages):
                    records = (
                        format_record(*record, compression_level)
                        for record in _build_capture_records(page, date)
                    )
                    length += file.write(b"".join(records))
                    if length >= file_bytes:
                        break
            yield pa.record_batch(
                {"path": [f"{output_dir}/{filename}"], "length": [length]}
            )

    sorted_captures = _add_original_captures(
        captures, least_revisit_bytes
    ).sortWithinPartitions("capture")
    sorted_captures = sorted_captures.withColumn(
        "digest", payload_digest(F.col("payload"))
    ).drop("content")
    return store(
        sorted_captures.mapInArrow(write_partition, "path string, length long")
    )


def list_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path", "length")


def _parse_record_row(fields: Fields, block: bytes) -> dict[str, Any]:
    headers = dict(fields)
    content_type = headers.get("content-type", "").lower()
    http_head = None
    if content_type.startswith(_HTTP_TYPE):
        head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_head = head.decode("latin-1")
        block = b"".join(body)
    return {
        "record_id": headers.pop("warc-record-id", None),
        "record_type": headers.pop("warc-type", None),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.pop("warc-refers-to", None),
        "target_uri": headers.pop("warc-target-uri", None),
        "date": headers.pop("warc-date", None),
        "headers": [
            (name, value)
            for name, value in headers.items()
            if name != "warc-concurrent-to"
        ],
        "http_head": http_head,
        "fields": (
            dict(parse_fields(block.splitlines()))
            if content_type.startswith(_FIELDS_TYPE)
            else None
        ),
        "payload": block,
    }


def read_warc(files: DataFrame) -> DataFrame:
    """Read the archives listed by :func:`write_warc` or :func:`list_warc`, returning one row per record.

    Archives are streamed, so they can be of any size. An HTTP block is split into ``http_head`` and the raw
    ``payload``. ``fields`` holds the parsed content of a ``warc-fields`` block, and ``headers`` holds the WARC headers
    that have no dedicated column. Duplicate paths are read once, null paths are ignored, and an empty file yields no
    records. A corrupt archive raises an error that includes its path.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_records(path: str) -> Iterator[dict[str, Any]]:
        try:
            with storage.open_file(path) as file:
                for record_number, record in enumerate(parse_records(file)):
                    yield {
                        "path": path,
                        "record_number": record_number,
                        **_parse_record_row(*record),
                    }
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"Cannot read the archive {path}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_records(path)
        ):
            rows.append(row)
            buffered_bytes += len(row["payload"])
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # The path list is tiny regardless of data volume, so derive the partition count from the total file size.
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = (
        files.sparkSession.sparkContext.defaultParallelism
        + total_bytes // _ARCHIVE_BYTES_PER_TASK
    )
    return (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(num_partitions)
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _build_concurrent_edges(records: DataFrame) -> DataFrame:
    """Return edges in both directions for each ``concurrent_to`` link, with the types of both records."""
    targets = records.select("record_id", "record_type")
    references = records.select(
        "record_id", "record_type", F.explode("concurrent_to").alias("other_id")
    )
    edges = store(references.join(targets.toDF("other_id", "other_type"), "other_id"))
    forward_edges = edges.select("record_id", "record_type", "other_id", "other_type")
    return forward_edges.union(
        edges.select("other_id", "other_type", "record_id", "record_type")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    A record in any file belongs to a capture if it references the response in ``concurrent_to`` or is referenced by
    it. Metadata may also be linked through the request. Each nested record includes all columns of ``records``, so
    drop unneeded columns first. Arrays are sorted by record id.

    Records are deduplicated by id, keeping the first by ``path`` and ``record_number``. Records without an id, records
    of other types and orphaned records are dropped. A capture with no related records has empty arrays.
    """
    is_capture_record = F.col("record_type").isin(
        "response", "revisit", "request", "metadata"
    ) & F.isnotnull("record_id")
    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy("record.path", "record.record_number")
    )
    nested = records.where(is_capture_record).select(
        "record_id", "record_type", "concurrent_to", F.struct("*").alias("record")
    )
    nested = store(nested.withColumn("copy", row_number).where("copy = 1").drop("copy"))

    edges = _build_concurrent_edges(nested)
    direct = edges.where(
        "record_type IN ('request', 'metadata') AND other_type IN ('response', 'revisit')"
    )
    requests = (
        direct.where("record_type = 'request'")
        .select("other_id", "record_id")
        .toDF("capture_id", "other_id")
    )
    indirect = edges.where("record_type = 'metadata' AND other_type = 'request'").join(
        requests, "other_id"
    )
    members = (
        indirect.select("capture_id", "record_id")
        .union(direct.select("other_id", "record_id"))
        .distinct()
    )

    def get_sorted_records(record_type: str) -> Column:
        matching = F.filter(
            F.coalesce("companions", F.array()),
            lambda record: record["record_type"] == record_type,
        )
        return F.array_sort(
            matching,
            lambda left, right: F.when(
                left["record_id"] < right["record_id"], -1
            ).otherwise(1),
        )

    by_capture = members.join(nested, "record_id").groupBy("capture_id")
    related_records = by_capture.agg(F.collect_list("record").alias("companions"))
    responses = nested.where("record_type IN ('response', 'revisit')").select(
        "record_id", "record"
    )
    return (
        responses.toDF("capture_id", "response")
        .join(related_records, "capture_id", "left")
        .select(
            "capture_id",
            "response",
            get_sorted_records("request").alias("requests"),
            get_sorted_records("metadata").alias("metadata"),
        )
    )
