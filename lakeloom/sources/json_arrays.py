"""Split an arbitrarily large JSON array into small arrays that Spark can parse."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NoReturn

from lakeloom.errors import DamagedFileError
from lakeloom.settings import FileFormat
from lakeloom.sources.delimited import CHUNK_SIZE
from lakeloom.sources.whole_files import damaged_if

NOT_AN_ARRAY = "Not one complete JSON array"

_TOKEN_PATTERN = re.compile(r"[ \t\r\n]*([^ \t\r\n])[ \t\r\n]*")
# The decoder reports a truncated literal, number or escape within this many characters of the end of the text.
_TRUNCATION_MARGIN = 16


def _reject_constant(constant: str) -> NoReturn:
    raise DamagedFileError(f"{constant} is not JSON")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    )


def _scan_complete_elements(prefix: str, key: str | None) -> tuple[int, int]:
    """Return the end offset of the last comma-terminated element in ``prefix``, and the object count up to it."""
    decode = _decoder().raw_decode
    end = 0
    object_count = 0
    with suppress(json.JSONDecodeError):
        token, field_name = _TOKEN_PATTERN.match(prefix), None
        while token and field_name != key:
            field_name, offset = decode(prefix, token.end())
            if colon := _TOKEN_PATTERN.match(prefix, offset):
                offset = (
                    colon.end() if field_name == key else decode(prefix, colon.end())[1]
                )
            token = _TOKEN_PATTERN.match(prefix, offset)
        if not token or token[1] != "[":
            return 0, 0
        while True:
            element, offset = decode(prefix, token.end())
            if not (token := _TOKEN_PATTERN.match(prefix, offset)) or token[1] != ",":
                break
            end, object_count = offset, object_count + isinstance(element, dict)
    return end, object_count


def _validate_json_prefix(text: str, key: str | None, is_complete: bool) -> int:
    """Fail fast on errors that more input cannot fix, to avoid buffering the rest of a corrupt file.

    Returns the number of objects in the array if the text is a complete document.
    """
    if (first_token := _TOKEN_PATTERN.match(text)) and first_token[1] != (
        "{" if key else "["
    ):
        raise DamagedFileError(NOT_AN_ARRAY)
    try:
        document = _decoder().decode(text)
    except json.JSONDecodeError as error:
        is_truncated = (
            error.msg.startswith("Unterminated string")
            or len(text) - error.pos <= _TRUNCATION_MARGIN
        )
        if is_complete or not is_truncated:
            raise DamagedFileError(NOT_AN_ARRAY) from error
        return 0
    if not isinstance(elements := document.get(key) if key else document, list):
        raise DamagedFileError(NOT_AN_ARRAY)
    return sum(isinstance(element, dict) for element in elements)


def array_pieces(
    file: BinaryIO, form: FileFormat, size: int = CHUNK_SIZE
) -> Iterator[tuple[bytes, int]]:
    """Split a file at element boundaries into UTF-8 chunks of the same format, and yield each with its object count.

    In every chunk after the first, the array starts with a null placeholder for the preceding elements.
    """
    key = form.records_key
    stream = io.TextIOWrapper(file, form.encoding, "replace", newline="")
    opening, closing = (f"{{{json.dumps(key)}:[", "]}") if key else ("[", "]")
    buffer = stream.read(1).removeprefix("\N{BYTE ORDER MARK}") + stream.read(size)
    with damaged_if(RecursionError):
        while next_block := stream.read(max(size, len(buffer) // 2)):
            end, object_count = _scan_complete_elements(buffer, key)
            if end:
                chunk, buffer = buffer[:end] + closing, f"{opening}null{buffer[end:]}"
                # Only the first chunk can contain envelope fields, which were skipped and still need validation.
                yield chunk.encode(), (
                    object_count
                    if chunk.startswith(opening)
                    else _validate_json_prefix(chunk, key, is_complete=True)
                )
            _validate_json_prefix(buffer, key, is_complete=False)
            buffer += next_block
        yield buffer.encode(), _validate_json_prefix(buffer, key, is_complete=True)
