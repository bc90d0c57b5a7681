"""Resumable batch delivery to a bulk API.

Each batch is one CSV file of an export. The export is written by the whole cluster; only sending is subject to the
target's concurrency limit. Once a batch is acknowledged, its outcomes are saved in a receipt file named after it.
A batch with a receipt is never resent, whether by a task retry or by a later run.
"""

from __future__ import annotations

import csv
import hashlib
import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import DeliveryError
from lakeloom.lake import storage
from lakeloom.sources.loads import read_parquet_or_empty

OUTCOME_SCHEMA = (
    "record_key string, header_line string, outcome string, error_code string"
)

# Each group of batches is one Spark job. Short jobs keep a multi-hour push from exhausting its task retries.
_BATCHES_PER_TASK = 32


class BulkBatch(NamedTuple):
    """Rows as CSV text with a header, to be upserted by ``key_field``.

    If the acknowledgement is lost, the batch is resent with the same ``idempotency_key``.
    """

    csv_text: str
    key_field: str
    idempotency_key: str


# Returns one result per row, in batch order: an error code, or None if the row was accepted.
Sender = Callable[[BulkBatch], Sequence[str | None]]


@dataclass(frozen=True)
class Outbox:
    """The folders that hold the ``batches`` and ``receipts`` of one push."""

    batches: str
    receipts: str

    def row_count(self) -> int | None:
        """Return the total row count of the batches, or ``None`` if they are not yet sealed."""
        text = storage.read_text(f"{self.batches}/_sealed")
        return text and int(text)

    def seal(self, row_count: int) -> None:
        """Mark the batches as complete and ready to send. They must not change afterwards."""
        storage.write_text(f"{self.batches}/_sealed", str(row_count))

    def unsent(self) -> list[str]:
        """Return the names of the unacknowledged batches."""
        acknowledged = {info.base_name for info in storage.list_files(self.receipts)}
        batch_names = (
            [info.base_name for info in storage.list_files(self.batches)]
            if self.row_count()
            else []
        )
        return [name for name in batch_names if f"{name}.parquet" not in acknowledged]

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return the outcome of each row in the acknowledged batches."""
        return read_parquet_or_empty(spark, self.receipts, OUTCOME_SCHEMA)

    def deliver(self, name: str, key_field: str, send: Sender) -> None:
        """Send one batch and write its receipt. Skip the batch if a receipt already exists."""
        if storage.exists(receipt_path := f"{self.receipts}/{name}.parquet"):
            return
        text = storage.read_text(f"{self.batches}/{name}")
        csv.field_size_limit(max(len(text), csv.field_size_limit()))
        records = csv.reader(io.StringIO(text, newline=""))
        header = next(records)
        key_index = header.index(key_field)
        keys = [record[key_index] for record in records]
        errors = list(
            send(
                BulkBatch(
                    text,
                    key_field,
                    hashlib.sha256(f"{name}\n{text}".encode()).hexdigest(),
                )
            )
        )
        if len(errors) != len(keys):
            raise DeliveryError(
                f"The receiver answered for {len(errors)} of the {len(keys)} rows of {name}"
            )
        outcomes = {
            "record_key": keys,
            "header_line": [",".join(header)] * len(keys),
            "outcome": ["rejected" if error else "accepted" for error in errors],
            "error_code": pa.array(errors, pa.string()),
        }
        with storage.create(receipt_path) as receipt_file:
            pq.write_table(pa.table(outcomes), receipt_file)


def _send_batches(
    spark: SparkSession,
    names: Sequence[str],
    deliver: Callable[[str], None],
    concurrency: int,
) -> None:
    def deliver_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for index in record_batch["id"].to_pylist():
                deliver(names[index])
            yield record_batch

    index_df = spark.range(0, len(names), 1, min(concurrency, len(names)))
    index_df.mapInArrow(deliver_partition, index_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()


def bulk_push(
    spark: SparkSession,
    outbox: Outbox,
    key: str,
    send: Sender,
    concurrency: int = 8,
    max_batches: int | None = None,
) -> int:
    """Send up to ``max_batches`` unacknowledged batches, ``concurrency`` at a time, and return the number remaining."""
    for batch_names in batched(
        outbox.unsent()[:max_batches], concurrency * _BATCHES_PER_TASK
    ):
        _send_batches(
            spark,
            batch_names,
            lambda name: outbox.deliver(name, key, send),
            concurrency,
        )
    return len(outbox.unsent())
