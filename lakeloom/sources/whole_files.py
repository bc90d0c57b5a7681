"""Shared utilities for whole-file readers.

Readers take a DataFrame with one row per file (``file_path``, ``load_id``, and ``file_bytes`` or ``file_uri``) and
return one row of strings per record. A corrupt file instead produces a single row with the error in ``_problem``.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lakeloom.errors import DamagedFileError
from lakeloom.lake import storage

FILE_KEYS = ("file_path", "load_id")
ERROR_COLUMN = "_problem"
RECORD_NO = "record_no"
# A chunk is a small UTF-8 file containing a subset of a stored file's records.
RECORDS_BEFORE = "_records_before"
CHUNK_COLUMNS = {"file_bytes": pa.binary(), RECORDS_BEFORE: pa.int64()}

_BATCH_ROWS, _BATCH_LENGTH = 10_000, 4 << 20
# Only errors caused by file content. Any other error, such as unreachable storage, fails the task.
_CORRUPT_FILE_ERRORS = (
    DamagedFileError,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ElementTree.ParseError,
    UnicodeError,
)


@contextmanager
def damaged_if(*errors: type[Exception]) -> Iterator[None]:
    """Re-raise the given exception types as :class:`DamagedFileError`."""
    try:
        yield
    except errors as error:
        raise DamagedFileError(f"{type(error).__name__}: {error}") from error


def open_archive(file: BinaryIO) -> zipfile.ZipFile:
    with damaged_if(NotImplementedError):
        return zipfile.ZipFile(file)


def open_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo | str) -> BinaryIO:
    """Open an archive member.

    Raises :class:`DamagedFileError` if it is missing, encrypted, has an invalid offset or uses unsupported compression.
    """
    with damaged_if(KeyError, RuntimeError):
        info = archive.getinfo(member) if isinstance(member, str) else member
        if info.header_offset < 0:
            raise DamagedFileError(
                f"{info.filename} lies before the start of its archive"
            )
        return archive.open(info)


def xml_elements(
    stream: BinaryIO | io.TextIOBase, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements matching ``tag`` in any namespace and at any depth, discarding processed ones to free memory."""
    parents, match_depth = [], 0
    for event, element in ElementTree.iterparse(stream, ("start", "end")):
        is_match = element.tag.rpartition("}")[2] == tag
        if event == "start":
            parents.append(element)
            match_depth += is_match
            continue
        parents.pop()
        match_depth -= is_match
        if is_match:
            yield element
        if parents and (is_match or not match_depth):
            parents[-1].remove(element)


class _NonClosingFile(io.BufferedReader):
    """A file that stays open until its ``with`` block exits, even if a parser's text wrapper tries to close it."""

    def close(self) -> None:
        pass

    def __exit__(self, *exc_info: object) -> None:
        super().close()


def _batched(rows: Iterable[Sequence]) -> Iterator[list[Sequence]]:
    batch, length = [], 0
    for row in rows:
        batch.append(row)
        length += sum(len(value) for value in row if isinstance(value, str | bytes))
        if len(batch) >= _BATCH_ROWS or length >= _BATCH_LENGTH:
            yield batch
            batch, length = [], 0
    if batch:
        yield batch


def with_record_offsets(
    chunks: Iterable[tuple[bytes, int]], offset: int = 0
) -> Iterator[tuple[bytes, int]]:
    """Replace each chunk's record count with its offset, the number of records that precede it."""
    for chunk, record_count in chunks:
        yield chunk, offset
        offset += record_count


def map_files(
    files: DataFrame,
    parse: Callable[..., Iterable[Sequence]],
    columns: Mapping[str, pa.DataType],
    *arg_cols: Column,
) -> DataFrame:
    """Open each file in a task, call ``parse`` with it and the values of ``arg_cols``, and stream the output rows."""
    lineage_cols = [*FILE_KEYS, ERROR_COLUMN]
    schema = pa.schema({**columns, **dict.fromkeys(lineage_cols, pa.string())})

    def parse_file(
        path: str,
        load_id: str,
        error_msg: str | None,
        source: bytes | str,
        *args: object,
    ) -> Iterator[tuple]:
        if not error_msg:
            stream = (
                io.BytesIO(source)
                if isinstance(source, bytes)
                else storage.open_file(source)
            )
            try:
                with _NonClosingFile(stream, 1 << 18) as file:
                    yield from (
                        (*row, path, load_id, None) for row in parse(file, *args)
                    )
            except _CORRUPT_FILE_ERRORS as error:
                error_msg = f"{type(error).__name__}: {error}"
        if error_msg:
            yield *[None] * len(columns), path, load_id, error_msg

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            (value.as_py() for value in file_row)
            for batch in batches
            for file_row in zip(*batch.columns)
        )
        for rows in _batched(
            row for file_row in file_rows for row in parse_file(*file_row)
        ):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    source_col = "file_bytes" if "file_bytes" in files.columns else "file_uri"
    aliased_args = (
        column.alias(f"_argument_{index}") for index, column in enumerate(arg_cols)
    )
    return files.select(*lineage_cols, source_col, *aliased_args).mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def parse_each_file(
    files: DataFrame,
    parse: Callable[[BinaryIO], Iterable[Sequence]],
    columns: Sequence[str] | Mapping[str, pa.DataType],
) -> DataFrame:
    """Like :func:`map_files`, but a file that fails partway yields only its error row. Columns default to strings.

    Each file is fully parsed before any rows are emitted. If its rows exceed one batch, it is parsed a second time
    instead of being buffered in memory.
    """

    def validate_and_parse(file: BinaryIO) -> Iterable[Sequence]:
        batches = _batched(parse(file))
        first_batch = next(batches, [])
        overflow = deque(batches, maxlen=1)
        file.seek(0)
        return parse(file) if overflow else first_batch

    return map_files(
        files,
        validate_and_parse,
        (
            columns
            if isinstance(columns, Mapping)
            else dict.fromkeys(columns, pa.string())
        ),
    )
