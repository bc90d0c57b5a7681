"""File operations that Spark's readers and writers do not provide. They work on both the driver and executors.

These helpers never delete a caller-supplied path. A file appears under its final name only once it is fully written,
so task retries are idempotent.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 8 << 20

_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def is_uri(path: str) -> bool:
    return re.match(r"\w+:/", path) is not None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or not is_uri(uri):
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    root_uri = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}"
    if root_uri not in _file_systems:
        _file_systems[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _file_systems[root_uri]
    return filesystem, base_path.rstrip("/") + path


def to_absolute_path(uri: str) -> str:
    """Make a local path absolute so the catalog and executors resolve it identically. URIs are returned unchanged."""
    return uri if is_uri(uri) else os.path.abspath(uri)


def exists(uri: str) -> bool:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path)


def entries(folder: str, recursive: bool = False) -> list[fs.FileInfo]:
    """List the entries in ``folder``, excluding names that Spark treats as hidden."""
    filesystem, path = _resolve_filesystem(folder)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return [info for info in file_infos if not info.base_name.startswith(("_", "."))]


def list_files(folder: str) -> list[fs.FileInfo]:
    """List the files directly in ``folder``, sorted by name."""
    return sorted(
        (info for info in entries(folder) if info.is_file),
        key=lambda info: info.base_name,
    )


def files_below(folder: str) -> set[str]:
    """Return the paths of the files under ``folder``, recursively."""
    return {info.path for info in entries(folder, recursive=True) if info.is_file}


def has_subfolders(folder: str) -> bool:
    return any(not info.is_file for info in entries(folder))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield a file's raw bytes in chunks of at most ``CHUNK_BYTES``."""
    with open_file(uri) as source:
        file_size = source.size()
        for offset in range(0, file_size, CHUNK_BYTES):
            yield source.read(min(CHUNK_BYTES, file_size - offset))


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``uri`` if the block succeeds."""
    if ".." in uri.split("/"):
        raise ValueError(f"Refusing to write to {uri}, which leaves its folder")
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


@contextmanager
def temporary_folder(parent: str, prefix: str = "") -> Iterator[str]:
    """Create a temporary directory in ``parent``, and delete it and its contents on exit."""
    folder = f"{parent}/{prefix}temporary-{uuid.uuid4().hex}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        filesystem.delete_dir(path)


def move(uri: str, target: str) -> None:
    """Move or rename a file within the same filesystem."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.move(path, _resolve_filesystem(target)[1])


def read_text(uri: str) -> str | None:
    """Return the contents of a small UTF-8 file, or ``None`` if it does not exist."""
    return b"".join(read_chunks(uri)).decode() if exists(uri) else None


def write_text(uri: str, text: str) -> None:
    with create(uri) as stream:
        stream.write(text.encode())
