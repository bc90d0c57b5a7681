"""Readers for JSON arrays, XML documents and zip archives. A corrupt file is rejected in its entirety."""

from __future__ import annotations

import codecs
import io
import posixpath
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.functions.json_text import parse_json_records
from lakeloom.functions.text import quote_name
from lakeloom.settings import FileFormat
from lakeloom.sources.delimited import decode_file_text, record_pieces
from lakeloom.sources.json_arrays import NOT_AN_ARRAY, array_pieces
from lakeloom.sources.whole_files import (
    FILE_KEYS,
    CHUNK_COLUMNS,
    ERROR_COLUMN,
    RECORD_NO,
    RECORDS_BEFORE,
    damaged_if,
    with_record_offsets,
    open_archive,
    open_member,
    parse_each_file,
    xml_elements,
)

# For each format parsed by Spark, the function that splits a file into small UTF-8 chunks of the same format.
_SPLITTERS = {"csv": record_pieces, "json": array_pieces}

# Leading bytes that identify an XML document's encoding without an encoding declaration.
_XML_SIGNATURES = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def scan_json(files: DataFrame, form: FileFormat, columns: Sequence[str]) -> DataFrame:
    """Return one row per object in each file's top-level or nested array. ``columns`` are case-sensitive keys."""
    fields_ddl = ", ".join(f"{quote_name(name)} string" for name in columns)
    records = F.array_compact(
        parse_json_records(F.col("_text"), f"struct<{fields_ddl}>", form.records_key)
    )
    # Prepend a null placeholder before exploding, so that only a corrupt file yields a row with a null position.
    padded = F.concat(F.array(F.lit(None)), records)
    record_no_cols = (
        [(F.col(RECORDS_BEFORE) + F.col("_position")).alias(RECORD_NO)]
        if form.numbered
        else []
    )
    return (
        files.withColumn(
            "_text",
            prevent_filter_pushdown(
                decode_file_text(F.col("file_bytes"), form.encoding)
            ),
        )
        .select(
            *FILE_KEYS,
            ERROR_COLUMN,
            RECORDS_BEFORE,
            F.posexplode_outer(padded).alias("_position", "_object"),
        )
        .filter("_object IS NOT NULL OR _position IS NULL")
        .withColumn(
            ERROR_COLUMN,
            F.coalesce(ERROR_COLUMN, F.when(F.isnull("_position"), NOT_AN_ARRAY)),
        )
        .select("_object.*", *record_no_cols, *FILE_KEYS, ERROR_COLUMN)
    )


def _open_xml_text(file: BinaryIO, default_encoding: str) -> io.TextIOWrapper:
    prefix = file.read(256)
    file.seek(0)
    declared = re.match(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""", prefix)
    detected = (
        encoding
        for signature, encoding in _XML_SIGNATURES.items()
        if prefix.startswith(signature)
    )
    with damaged_if(LookupError):
        return io.TextIOWrapper(
            file,
            next(detected, declared[1].decode() if declared else default_encoding),
            newline="",
        )


def scan_xml(files: DataFrame, form: FileFormat, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``row_tag`` element, at any depth.

    Each column names a child element, or an attribute as ``@name``. The format's encoding is the fallback for
    documents that do not specify one. Spark's built-in XML reader is not used because it returns partial results
    for a truncated document, and those must not be written to the lake.
    """

    def extract_value(row: ElementTree.Element, column: str) -> str | None:
        if column.startswith("@"):
            text = row.get(column[1:], "")
        else:
            child = row.find("{*}" + column)
            text = "" if child is None else "".join(child.itertext())
        return text.strip(" \t\r\n") or None

    def parse_rows(file: BinaryIO) -> Iterator[list[str | None]]:
        for element in xml_elements(_open_xml_text(file, form.encoding), form.row_tag):
            yield [extract_value(element, column) for column in columns]

    return parse_each_file(files, parse_rows, columns)


def scan_zip(archives: DataFrame, form: FileFormat) -> DataFrame:
    """Extract the members whose base name matches the format's pattern, keeping the archive's path and load ID.

    Members are decompressed one at a time, in chunks for delimited text and JSON. Record numbering continues
    across members.
    """
    splitter = _SPLITTERS.get(form.kind)

    def iter_member_chunks(file: BinaryIO) -> Iterator[tuple[bytes, int]]:
        with open_archive(file) as archive:
            for member in archive.infolist():
                if re.fullmatch(
                    form.member_pattern, posixpath.basename(member.filename)
                ):
                    with open_member(archive, member) as stream:
                        yield from (
                            splitter(stream, form) if splitter else [(stream.read(), 0)]
                        )

    return parse_each_file(
        archives,
        lambda file: with_record_offsets(iter_member_chunks(file)),
        CHUNK_COLUMNS,
    )
