"""Read cell values from xlsx workbooks, for which Spark has no built-in reader."""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from lakeloom.settings import FileFormat
from lakeloom.sources.whole_files import (
    damaged_if,
    open_archive,
    open_member,
    parse_each_file,
    xml_elements,
)

# Epoch for Excel serial dates.
SERIAL_EPOCH = datetime(1899, 12, 30)


def _parse_column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789").upper()
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )


def _iter_part_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with open_member(workbook, part) as stream:
        yield from xml_elements(stream, tag)


def _find_sheet_part(workbook: zipfile.ZipFile, sheet_name: str | None) -> str:
    relationships = _iter_part_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets_by_id = {rel.get("Id"): rel.get("Target") for rel in relationships}
    for sheet in _iter_part_elements(workbook, "xl/workbook.xml", "sheet"):
        if sheet_name in (None, sheet.get("name")):
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            return posixpath.normpath(
                posixpath.join("/xl", targets_by_id[rel_id])
            ).lstrip("/")
    raise LookupError(f"No sheet named {sheet_name}")


def _decode_string_item(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or "" for run in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str, cell_type: str) -> str:
    number = int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)
    if cell_type in ("date", "timestamp"):
        timestamp = SERIAL_EPOCH + timedelta(seconds=int(number * 86400 + 0.5))
        return str(timestamp.date() if cell_type == "date" else timestamp)
    return (
        str(int(number))
        if cell_type == "integer" or number == int(number)
        else repr(number)
    )


def _cell_text(
    cell: ElementTree.Element, shared_strings: Sequence[str], cell_type: str
) -> str | None:
    raw_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if raw_type == "inlineStr":
        return "".join(map(_decode_string_item, cell.findall("{*}is")))
    if not raw_value:
        return None
    if raw_type == "s":
        return shared_strings[int(raw_value)]
    if raw_type == "b":
        return "true" if raw_value == "1" else "false"
    return _format_number(raw_value, cell_type) if raw_type == "n" else raw_value


def scan_excel(files: DataFrame, form: FileFormat, columns: Sequence[str]) -> DataFrame:
    """Read the sheet rows after the skipped rows and header, dropping those where all ``columns`` are empty.

    Columns are specified by letter. The first sheet is read if no sheet name is configured.
    """
    cell_types = {
        _parse_column_number(letters): form.cell_types.get(letters, "number")
        for letters in columns
    }
    sheet_name = form.sheet
    last_skipped_row = form.skip_rows + form.header

    def parse_cells(
        row: ElementTree.Element, shared_strings: Sequence[str]
    ) -> list[str | None]:
        values = dict.fromkeys(cell_types)
        column_number = 0
        for cell in row.findall("{*}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            if column_number in values:
                values[column_number] = (
                    _cell_text(cell, shared_strings, cell_types[column_number]) or None
                )
        return list(values.values())

    def parse_rows(file: BinaryIO) -> Iterator[list[str | None]]:
        # Treat broken references and invalid numbers as file corruption.
        with open_archive(file) as workbook, damaged_if(
            LookupError, ValueError, OverflowError
        ):
            has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
            shared_strings = (
                list(
                    map(
                        _decode_string_item,
                        _iter_part_elements(workbook, "xl/sharedStrings.xml", "si"),
                    )
                )
                if has_shared_strings
                else []
            )
            row_number = 0
            for row in _iter_part_elements(
                workbook, _find_sheet_part(workbook, sheet_name), "row"
            ):
                row_number = int(row.get("r", row_number + 1))
                if row_number > last_skipped_row and any(
                    values := parse_cells(row, shared_strings)
                ):
                    yield values

    return parse_each_file(files, parse_rows, columns)
