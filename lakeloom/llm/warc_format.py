"""Serialize and parse WARC records (ISO 28500): a version line, header fields, a content block and two CRLFs."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

Fields = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize header fields one per line, skipping those whose value is None."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def format_record(
    fields: Iterable[tuple[str, object]], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    header = format_fields([*fields, ("Content-Length", len(block))])
    return gzip.compress(
        b"WARC/1.1\r\n" + header + b"\r\n" + block + b"\r\n\r\n",
        compression_level,
        mtime=0,
    )


def parse_fields(lines: Iterable[bytes]) -> Fields:
    """Parse header fields up to the first blank line, lowercasing names. An indented line continues a value."""
    fields: Fields = []
    for line in lines:
        text = line.strip().decode(errors="replace")
        if not text:
            break
        if line[:1] in b" \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {text}".strip()
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.strip()))
    return fields


def parse_records(file: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Stream a plain or gzipped archive one record at a time, yielding its header fields and content block."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for line in stream:
        if not line.strip():
            continue
        fields = parse_fields(stream) if line.startswith(b"WARC/") else []
        length = dict(fields).get("content-length", "")
        if not length.isdecimal():
            raise ValueError(f"{line[:40]!r} does not start a record with a length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("The last record is cut off")
        yield fields, block
