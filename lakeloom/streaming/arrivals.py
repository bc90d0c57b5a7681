"""A log of file arrivals in a folder, exposed as a streaming source.

Spark's built-in file source either tracks every file it has seen on the driver or ignores late files. Here, a Spark
job compares each listing with the previous one and appends new files to a log of numbered entries. The stream offset
is a position in that log, so it stays a single number, and each file is ingested once however old its timestamp is.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock
from typing import NamedTuple
from weakref import WeakSet

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from lakeloom.context import utc_now
from lakeloom.functions.times import time_literal
from lakeloom.lake import storage
from lakeloom.sinks.layers import overwrite_partitions
from lakeloom.sources.drop_folder import LISTING_SCHEMA
from lakeloom.sources.loads import read_parquet_or_empty

# Approximate size limits for a log entry, and therefore for a micro-batch.
FILES_PER_ENTRY = 10_000
BYTES_PER_ENTRY = 64 << 30
# Retention period for the paths of missing files, so that a briefly unreadable folder does not cause duplicates.
REMEMBERED_FOR = timedelta(days=7)

_FILE_COLUMNS = ("file_path", "file_uri", "modified_at", "file_size")
# Sessions in which the data source is already registered. Registering it again fails in some threads.
_registering, _registered = Lock(), WeakSet()


class _LogHead(NamedTuple):
    """Log state: the last published position, the poll count, and the last poll's total and unpublished entries."""

    position: int = 0
    polls: int = 0
    entries: int = 0
    unpublished: int = 0

    @classmethod
    def read(cls, folder: str) -> _LogHead:
        return cls(**json.loads(storage.read_text(f"{folder}/head.json") or "{}"))

    def write(self, folder: str) -> None:
        storage.write_text(f"{folder}/head.json", json.dumps(self._asdict()))


class ArrivalReader(DataSourceStreamReader):
    """Reads the log entries between two offsets, with one partition per entry."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        return {"position": _LogHead.read(self._folder).position}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(position + 1)
            for position in range(start["position"], end["position"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        entry_path = f"{self._folder}/entries/position={partition.value}"
        for info in storage.list_files(entry_path):
            with storage.open_file(f"{entry_path}/{info.base_name}") as file:
                yield from pq.ParquetFile(file).iter_batches()


class ArrivalSource(DataSource):
    """The ``arrivals`` data source, which emits one row per file recorded in the log at ``path``."""

    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> ArrivalReader:
        return ArrivalReader(self.options["path"])


@dataclass(frozen=True)
class ArrivalLog:
    """The arrival log in ``folder``. Each step writes its data before updating the head, so a crash loses no data.

    A file is identified by its path for as long as it stays in the watched folder, even if its content changes. Once
    a poll finds it missing, a file with the same path and a different modification time is treated as new.
    """

    spark: SparkSession
    folder: str

    def stream(self) -> DataFrame:
        with _registering:
            if self.spark not in _registered:
                self.spark.dataSource.register(ArrivalSource)
                _registered.add(self.spark)
        return self.spark.readStream.format(ArrivalSource.name()).load(self.folder)

    def known(self) -> DataFrame:
        """Return the last listing's files with their metadata on arrival, plus recently missing ones (``gone_since``)."""
        schema = f"{LISTING_SCHEMA}, is_new boolean, gone_since timestamp_ntz"
        return read_parquet_or_empty(
            self.spark,
            f"{self.folder}/known/{_LogHead.read(self.folder).polls % 2}",
            schema,
        )

    def poll(self, listing: DataFrame) -> bool:
        """Record which files in a listing are new. Return False if the previous poll still has unpublished entries."""
        if (head := _LogHead.read(self.folder)).unpublished:
            return False
        now, (path_col, *metadata_cols) = utc_now(), _FILE_COLUMNS
        previous_state = self.known().select(
            path_col, F.struct(*metadata_cols).alias("was"), "gone_since"
        )
        joined = listing.select(path_col, F.struct(*metadata_cols).alias("found")).join(
            previous_state, path_col, "full"
        )
        is_new = F.expr(
            "(was IS NULL OR gone_since IS NOT NULL AND was.modified_at != found.modified_at) IS TRUE"
        )
        gone_since = F.when(
            F.isnull("found"), F.coalesce("gone_since", time_literal(now))
        )
        metadata = F.when(is_new, F.col("found")).otherwise(F.col("was"))
        state = joined.select(
            path_col,
            *(metadata[name].alias(name) for name in metadata_cols),
            is_new.alias("is_new"),
            gone_since.alias("gone_since"),
        ).filter(
            F.isnull("gone_since")
            | (F.col("gone_since") > time_literal(now - REMEMBERED_FOR))
        )

        observation = Observation()
        metrics = (F.count_if("is_new"), F.sum(F.expr("IF(is_new, file_size, 0)")))
        state.observe(observation, *metrics).write.parquet(
            f"{self.folder}/known/{(head.polls + 1) % 2}", mode="overwrite"
        )
        file_count, total_bytes = observation.get.values()
        entry_count = min(
            file_count,
            math.ceil(
                max(file_count / FILES_PER_ENTRY, (total_bytes or 0) / BYTES_PER_ENTRY)
            ),
        )
        head._replace(
            polls=head.polls + 1, entries=entry_count, unpublished=entry_count
        ).write(self.folder)
        return True

    def publish(self) -> bool:
        """Publish the next batch of the last poll's new files as a log entry. Return False if none is pending."""
        if not (head := _LogHead.read(self.folder)).unpublished:
            return False
        if head.unpublished == head.entries:
            self._write_entries(head)
        head._replace(
            position=head.position + 1, unpublished=head.unpublished - 1
        ).write(self.folder)
        return True

    def _write_entries(self, head: _LogHead) -> None:
        """Hash-partition all new files into entries in one pass. Readers see an entry only once the head reaches it."""
        position = head.position + 1 + F.pmod(F.xxhash64("file_path"), head.entries)
        new_files = (
            self.known()
            .filter("is_new")
            .select(*_FILE_COLUMNS, position.alias("position"))
        )
        overwrite_partitions(
            new_files.repartition(head.entries, "position"),
            f"{self.folder}/entries",
            "position",
        )
