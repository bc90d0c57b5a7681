"""Sequential pure-Python readers for the inbound files, used as a reference implementation for the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import table_rows

EXTENSIONS = {
    "flow": "csv",
    "stock": "txt",
    "equipment": "json",
    "member": "xml",
    "hospital": "xlsx",
    "academy": "zip",
    "account": "csv",
    "opportunity": "csv",
}


class DataFile(NamedTuple):
    entity: str
    path: str
    load_id: str
    content: bytes
    ready: bool

    @property
    def records(self) -> list[dict] | None:
        """The parsed records, or ``None`` if the file is corrupt."""
        try:
            return list(_READERS[self.entity](self.content))
        except (ValueError, KeyError, ExpatError, zipfile.BadZipFile):
            return None


def data_files(data_dir: str, *entities: str) -> Iterator[DataFile]:
    files = {
        row["file_path"]: row["file_bytes"]
        for row in table_rows(data_dir, "inbound_files")
    }
    for entity in entities:
        for path, content in sorted(files.items()):
            if match := re.fullmatch(
                rf"(inbound/{entity}/{entity}_(?:\d+_)?(\d{{8}}))\.{EXTENSIONS[entity]}",
                path,
            ):
                ready = entity not in ("flow", "stock") or f"{match[1]}.ok" in files
                yield DataFile(entity, path, f"{match[2]}000000", content, ready)


def records(data_dir: str, entity: str) -> Iterator[tuple[DataFile, dict]]:
    return (
        (file, record)
        for file in data_files(data_dir, entity)
        for record in file.records or []
    )


def parse_strict_datetime(
    text: str | None, fmt: str = "%Y-%m-%d %H:%M:%S"
) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None


def api_records(data_dir: str, endpoint: str) -> Iterator[tuple[dict, dict]]:
    """Yield ``(page, record)`` pairs from an endpoint's valid responses, ordered by load ID and response ID."""
    for page in sorted(
        table_rows(data_dir, "api_pages"),
        key=lambda page: (page["load_id"], page["response_id"]),
    ):
        try:
            data = json.loads(page["body"] or "").get("data")
        except ValueError:
            continue
        if (page["endpoint"], page["http_status"]) == (endpoint, 200) and isinstance(
            data, list
        ):
            yield from ((page, record) for record in data)


def _read_delimited(text: str, **dialect) -> Iterator[dict]:
    for record in csv.DictReader(io.StringIO(text, newline=""), **dialect):
        yield {name.lower(): value or None for name, value in record.items() if name}


def _read_stock(content: bytes) -> Iterator[dict]:
    text = "".join(content.decode("gbk").split("\n", 2)[2:])
    return _read_delimited(text, delimiter="|", escapechar="\\", doublequote=False)


def _read_json(content: bytes) -> list[dict]:
    if not isinstance(objects := json.loads(content), list):
        raise ValueError("not an array")
    return objects


def _text(element: minidom.Element, tag: str) -> str:
    return "".join(
        node.data
        for child in element.getElementsByTagName(tag)
        for node in child.childNodes
    )


def _members(content: bytes) -> Iterator[dict]:
    for member in minidom.parseString(content).getElementsByTagName("member"):
        values = {
            "id": member.getAttribute("id"),
            **{tag: _text(member, tag) for tag in ("name", "unionid", "score", "bio")},
        }
        yield {name: value.strip(" \t\r\n") or None for name, value in values.items()}


def _read_hospitals(content: bytes) -> Iterator[dict]:
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list[minidom.Element]:
        name = f"xl/{part}"
        return (
            minidom.parseString(workbook.read(name)).getElementsByTagName(tag)
            if name in workbook.namelist()
            else []
        )

    def read_attributes(part: str, tag: str, key: str, value: str) -> dict[str, str]:
        return {
            element.getAttribute(key): element.getAttribute(value)
            for element in read_elements(part, tag)
        }

    shared_strings = [
        _text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    rel_id = read_attributes("workbook.xml", "sheet", "name", "r:id")["list"]
    for row in read_elements(
        read_attributes("_rels/workbook.xml.rels", "Relationship", "Id", "Target")[
            rel_id
        ],
        "row",
    ):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            raw = _text(cell, "v").removesuffix(".0") + _text(cell, "t")
            cells[cell.getAttribute("r")[0]] = (
                shared_strings[int(raw)] if cell.getAttribute("t") == "s" else raw
            )
        values = {column: cells.get(column) or None for column in "ABDE"}
        if int(row.getAttribute("r")) > 2 and any(values.values()):
            yield values


def _read_reading_logs(content: bytes) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    for name in archive.namelist():
        if re.search(r"(^|/)log_\d+\.csv$", name):
            yield from _read_delimited(archive.read(name).decode())


_READERS = {
    "flow": lambda content: _read_delimited(content.decode("utf-8-sig")),
    "account": lambda content: _read_delimited(content.decode("utf-8-sig")),
    "opportunity": lambda content: _read_delimited(
        content.decode("utf-8-sig"), delimiter="|"
    ),
    "stock": _read_stock,
    "equipment": _read_json,
    "member": _members,
    "hospital": _read_hospitals,
    "academy": _read_reading_logs,
}
