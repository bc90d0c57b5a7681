"""Read complete lines from a stored text file, starting at any byte offset."""

from __future__ import annotations

import codecs
import math
from collections.abc import Iterator
from typing import BinaryIO


def is_stateless_encoding(encoding: str) -> bool:
    """Return whether lines decode independently. In stateful encodings, earlier lines can switch the character set."""
    return not codecs.lookup(encoding).name.startswith("iso2022")


class LineReader:
    """Line reader that skips the byte order mark and decodes invalid bytes as replacement characters."""

    def __init__(self, file: BinaryIO, encoding: str) -> None:
        codec_name = codecs.lookup(encoding).name.removesuffix("-sig")
        prefix = file.read(4)
        if codec_name in ("utf-16", "utf-32"):
            codec_name += (
                "-be"
                if prefix.startswith((codecs.BOM_UTF16_BE, codecs.BOM_UTF32_BE))
                else "-le"
            )
        bom = "\N{BYTE ORDER MARK}".encode(codec_name, "ignore")
        file.seek(len(bom) if prefix.startswith(bom) else 0)
        self._file = file
        self._newline = "\n".encode(codec_name)
        self._decoder = codecs.getincrementaldecoder(codec_name)("replace")

    def _through_line_end(self, size: int) -> bytearray:
        code_unit_size = len(self._newline)
        data = bytearray(self._file.read(size + -size % code_unit_size))
        while not data.endswith(self._newline) and (fragment := self._file.readline()):
            data += fragment + self._file.read(-len(fragment) % code_unit_size)
        return data

    def skip_to(self, offset: int) -> None:
        """Advance to the first line that starts at or after the given byte offset."""
        if offset > self._file.tell():
            self._file.seek((offset - 1) // len(self._newline) * len(self._newline))
            self._through_line_end(1)

    def blocks(self, size: int = 1, end: float = math.inf) -> Iterator[str]:
        """Yield lines that start before byte offset ``end``, in blocks of about ``size`` bytes (default: one line)."""
        while (remaining := end - self._file.tell()) > 0 and (
            data := self._through_line_end(min(size, remaining))
        ):
            yield self._decoder.decode(bytes(data), True)
