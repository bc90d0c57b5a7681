"""Parse a column of delimited text into records and fields inside the JVM.

Partner files require per-file headers, preamble skipping and preserved line breaks within quotes. Spark's CSV reader
supports none of these, so records are parsed with regular expressions instead. Stored files are first split into
record-aligned chunks, so files of any size can be read.
"""

from __future__ import annotations

import codecs
import math
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.functions.text import quote_name
from lakeloom.settings import FileFormat
from lakeloom.sources.text_lines import LineReader
from lakeloom.sources.whole_files import (
    FILE_KEYS,
    ERROR_COLUMN,
    RECORD_NO,
    RECORDS_BEFORE,
)

CHUNK_SIZE = 1 << 20


class ParseState(NamedTuple):
    """The number of ``records`` completed in a block of lines, and whether the block ends ``inside`` quotes."""

    records: int
    inside: bool


def decode_file_text(content: Column, encoding: str) -> Column:
    """Decode file content and strip the byte order mark. Undecodable bytes become replacement characters."""
    if codecs.lookup(encoding).name == "utf-8":
        text = content.cast("string")
    else:
        # Spark decodes only a handful of character sets unless a legacy setting is changed for the whole session.
        @F.arrow_udf("string")
        def decode(contents: pa.Array) -> pa.Array:
            return pa.array(
                [
                    (data or b"").decode(encoding, "replace")
                    for data in contents.to_pylist()
                ],
                pa.string(),
            )

        text = decode(content)
    return F.ltrim(text, F.lit("\N{BYTE ORDER MARK}"))


def _regex_literal(character: str) -> str:
    """Escape a character for use in both Java and Python regular expressions."""
    return rf"\x{ord(character):02x}" if character.isascii() else character


def _quoted_text_pattern(form: FileFormat) -> str:
    escape = _regex_literal(form.escape)
    return (
        r'(?:[^"]++|"")*+'
        if form.escape == '"'
        else rf'(?:[^"{escape}]++|{escape}(?s:.)?)*+'
    )


def _field_pattern(form: FileFormat) -> str:
    # Possessive quantifiers match records of any length without backtracking or recursion.
    return rf'(?:"{_quoted_text_pattern(form)}"?)?+(?:[^{_regex_literal(form.delimiter)}\r\n]++|\r(?!\n))*+'


def _record_pattern(form: FileFormat) -> str:
    return f"{_field_pattern(form)}(?:{_regex_literal(form.delimiter)}{_field_pattern(form)})*+"


def _make_record_scanner(form: FileFormat) -> Callable[[str, bool], ParseState]:
    """Build a function that returns the parse state after complete lines, given whether they start inside quotes."""
    record_or_remainder = re.compile(
        rf'(?:\r?\n)*+(?:[^"\n]*+\n|{_record_pattern(form)}\r?\n)|((?s:.+))'
    )

    def scan_lines(lines: str, inside: bool) -> ParseState:
        *records, remainder = record_or_remainder.findall(
            '"' * inside + lines + "\r\n\n"
        )
        return ParseState(len(records), '"' in remainder)

    return scan_lines


def _remaining_record_lines(
    lines: Iterator[str], form: FileFormat, inside: bool = True
) -> Iterator[str]:
    """Yield lines through the end of the current record, or of the next record if none is in progress."""
    scan_lines = _make_record_scanner(form)
    for line in lines:
        yield line
        record_count, inside = scan_lines(line, inside)
        if record_count:
            return


def open_records(file: BinaryIO, form: FileFormat) -> tuple[LineReader, str]:
    """Return a reader positioned at the file's first data record, and the header text."""
    reader = LineReader(file, form.encoding)
    deque(islice(reader.blocks(), form.skip_rows), maxlen=0)
    return reader, (
        "".join(_remaining_record_lines(reader.blocks(), form, inside=False))
        if form.header
        else ""
    )


def probe_range(
    file: BinaryIO, form: FileFormat, start: int, end: int
) -> list[ParseState]:
    """Scan the lines that start in a byte range, returning the end states for starting outside and inside quotes."""
    (reader, _), scan_lines = open_records(file, form), _make_record_scanner(form)
    reader.skip_to(start)
    states = [ParseState(0, False), ParseState(0, True)]
    for lines in reader.blocks(CHUNK_SIZE, end):
        transitions = {
            inside: scan_lines(lines, inside)
            for inside in {state.inside for state in states}
        }
        states = [
            ParseState(
                record_count + transitions[inside].records, transitions[inside].inside
            )
            for record_count, inside in states
        ]
    return states


def record_pieces(
    file: BinaryIO,
    form: FileFormat,
    start: int = 0,
    end: float = math.inf,
    inside: bool = False,
    size: int = CHUNK_SIZE,
) -> Iterator[tuple[bytes, int]]:
    """Yield the records that start in a byte range as UTF-8 chunks, each with the header and its record count."""
    (reader, header), scan_lines = open_records(file, form), _make_record_scanner(form)
    reader.skip_to(start)
    if inside:
        deque(_remaining_record_lines(reader.blocks(end=end), form), maxlen=0)
    for lines in reader.blocks(size, end):
        record_count, ends_in_quotes = scan_lines(lines, False)
        remaining_lines = (
            _remaining_record_lines(reader.blocks(), form) if ends_in_quotes else ()
        )
        yield "".join(
            [header, lines, *remaining_lines]
        ).encode(), record_count + ends_in_quotes


def file_records(content: Column, form: FileFormat, first_only: bool = False) -> Column:
    """Split a file into records, including the header but skipping the preamble and empty lines."""
    text = decode_file_text(content, form.encoding)
    if form.skip_rows:
        text = F.regexp_replace(text, rf"\A(?:[^\n]*+\n?){{{form.skip_rows}}}", "")
    pattern = f"({_record_pattern(form)})"
    if first_only:
        return F.array_remove(
            F.array(F.regexp_extract(text, rf"\A(?:\r?\n)*+{pattern}", 1)), ""
        )
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"{pattern}(?:\r?\n|\z)"), 1), ""
    )


def count_records(content: Column, form: FileFormat) -> Column:
    """Count the data records in a file."""
    return F.greatest(
        F.array_size(file_records(content, form)) - int(form.header), F.lit(0)
    )


def _split(record: Column, form: FileFormat) -> Column:
    delimiter = _regex_literal(form.delimiter)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(form.delimiter), record),
        F.lit(f"{delimiter}({_field_pattern(form)})"),
        1,
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(
        F.split(record, delimiter)
    )


def _unquote(field: Column, form: FileFormat) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_quoted_text_pattern(form)})"?', "$1")
    if form.escape == '"':
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    else:
        unescaped = F.regexp_replace(
            unquoted, f"(?s){_regex_literal(form.escape)}(.)", "$1"
        )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _names(records: Column, form: FileFormat) -> Column:
    return F.transform(
        _split(F.get(records, 0), form), lambda name: F.lower(_unquote(name, form))
    )


def header_names(content: Column, form: FileFormat) -> Column:
    """Return the lowercase column names from a file's header, or null if it has none."""
    return _names(file_records(content, form, first_only=True), form)


def scan_csv(
    files_df: DataFrame,
    form: FileFormat,
    columns: Sequence[str],
    by_position: bool = False,
) -> DataFrame:
    """Return one row per record. Empty and missing fields are null, extra fields are ignored, and nothing is trimmed.

    Columns are matched case-insensitively against each file's header, or in order if ``by_position`` is set.
    """
    header_columns = F.col("_names")
    if by_position or not form.header:
        column_indices = F.lit(list(range(len(columns))))
        header_mismatch = F.lit(form.header and form.check_header) & (
            F.array_size(header_columns) != len(columns)
        )
    else:
        expected_columns = F.lit([name.lower() for name in columns])
        column_indices = F.transform(
            expected_columns,
            lambda name: F.array_position(header_columns, name).cast("int") - 1,
        )
        header_mismatch = F.lit(form.check_header) & F.array_contains("_places", -1)
    header_error = F.concat(
        F.lit(f"Expected the columns {list(columns)}, found "),
        header_columns.cast("string"),
    )

    records = F.col("_records")
    error = F.col(ERROR_COLUMN)
    parsed_df = (
        files_df.select(
            *FILE_KEYS,
            RECORDS_BEFORE,
            file_records(F.col("file_bytes"), form).alias("_records"),
            ERROR_COLUMN,
        )
        .withColumn("_names", _names(records, form))
        .withColumn("_places", column_indices)
        .withColumn(
            ERROR_COLUMN,
            F.coalesce(
                error,
                F.when(header_mismatch & (F.array_size(records) > 1), header_error),
            ),
        )
    )
    data_records = F.when(
        error.isNull(), F.slice(records, 1 + form.header, F.array_size(records))
    ).otherwise(F.array())
    errors = F.when(error.isNotNull(), F.array(error)).otherwise(F.array())
    lines = F.posexplode(
        F.arrays_zip(data_records.alias("record"), errors.alias(ERROR_COLUMN))
    ).alias("_position", "_line")
    selected_fields = F.transform("_places", lambda index: F.get("_fields", index))
    values = F.transform(
        F.transform(selected_fields, lambda field: _unquote(field, form)),
        lambda text: F.when(text != "", text),
    )
    column_exprs = (
        f"_values[{index}] AS {quote_name(name)}" for index, name in enumerate(columns)
    )
    record_number_exprs = (
        [f"{RECORDS_BEFORE} + _position + 1 AS {RECORD_NO}"] if form.numbered else []
    )
    return (
        parsed_df.select(*FILE_KEYS, RECORDS_BEFORE, "_places", lines)
        .withColumn(
            "_fields", prevent_filter_pushdown(_split(F.col("_line.record"), form))
        )
        .withColumn("_values", prevent_filter_pushdown(values))
        .selectExpr(
            *column_exprs, *record_number_exprs, *FILE_KEYS, f"_line.{ERROR_COLUMN}"
        )
    )
