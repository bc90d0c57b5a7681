"""Copying whole files in tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from lakeloom.lake import storage
from lakeloom.session import materialize, repartition_across_cores

# Called in tasks with the path of each file that the lake no longer needs in the drop folder, possibly twice.
ReleaseCallback = Callable[[str], None]


def _iter_source_chunks(source: bytes | str) -> Iterator[bytes]:
    if isinstance(source, bytes):
        yield source
    elif source.endswith("/"):
        for part in storage.list_files(source):
            yield from storage.read_chunks(source + part.base_name)
    else:
        yield from storage.read_chunks(source)


def _write_to_targets(
    chunks: Iterable[bytes], targets: Sequence[str]
) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with ExitStack() as stack:
        outputs = [stack.enter_context(storage.create(target)) for target in targets]
        for chunk in chunks:
            size += len(chunk)
            digest.update(chunk)
            for output in outputs:
                output.write(chunk)
    return size, digest.hexdigest()


def _copy(
    source: bytes | str, targets: Sequence[str], known_sha256: str | None
) -> tuple[int, str]:
    if (
        known_sha256
        and (measured := _write_to_targets(_iter_source_chunks(source), []))[1]
        == known_sha256
    ):
        return measured
    return _write_to_targets(_iter_source_chunks(source), targets)


def copy_files(files: DataFrame) -> DataFrame:
    """Copy each file, now, to every URI in its ``targets``, reading it once and a piece at a time.

    The source is ``file_bytes`` or ``file_uri``; a URI ending in a slash stands for that folder's files joined in
    name order. A file with a ``known_sha256`` is checked first, and copied only if it has other content. Returns the
    other columns with each file's ``size_bytes`` and ``sha256``.
    """
    source = "file_bytes" if "file_bytes" in files.columns else "file_uri"
    kept = files.drop(source, "targets").schema
    names = kept.names

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = (
                batch["known_sha256"]
                if "known_sha256" in names
                else pa.nulls(len(batch))
            )
            done = [
                _copy(*(value.as_py() for value in file))
                for file in zip(batch[source], batch["targets"], known)
            ]
            sizes = pa.array([size for size, _ in done], pa.int64())
            digests = pa.array([digest for _, digest in done], pa.string())
            yield batch.select(names).append_column("size_bytes", sizes).append_column(
                "sha256", digests
            )

    receipt = (
        StructType(kept.fields[:])
        .add("size_bytes", LongType())
        .add("sha256", StringType())
    )
    tasks = (
        files if source == "file_bytes" else repartition_across_cores(files, "targets")
    )
    return materialize(tasks.mapInArrow(copy_batches, receipt))


def release_files(files: DataFrame, release: ReleaseCallback) -> None:
    """Tell the owner of a drop folder, now, that the lake has these files."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                release(path)
            yield batch

    paths = repartition_across_cores(files.select("file_path"), "file_path")
    paths.mapInArrow(tell, paths.schema).write.format("noop").mode("overwrite").save()
