"""Run file-based streams and append micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.text import sql_text
from lakeloom.lake.layout import Lake
from lakeloom.session import create_empty_df, temporary_scratch
from lakeloom.sinks.layers import overwrite_partitions
from lakeloom.sources.drop_folder import LISTING_SCHEMA, list_tree
from lakeloom.streaming.arrivals import ArrivalLog

BatchWriter = Callable[[DataFrame, int], None]

MAX_START_ATTEMPTS = 3
# Spark raises this error if a source's Python worker does not start within ten seconds. The timeout is not configurable.
WORKER_TIMEOUT_MESSAGE = "Python worker failed to connect back"


class WatchedSource(NamedTuple):
    """A polled file source: ``listing`` lists the current files and ``read`` loads the rows of a batch of files."""

    listing: Callable[[], DataFrame]
    read: Callable[[DataFrame], DataFrame] = lambda files_df: files_df

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> WatchedSource:
        """Return a copy of this source that applies ``func`` to each micro-batch."""
        return self._replace(read=lambda files_df: func(self.read(files_df)))

    def no_rows(self, lake: Lake) -> DataFrame:
        """Return an empty DataFrame with the micro-batch schema."""
        return self.read(create_empty_df(lake.spark, LISTING_SCHEMA))


def watch_parquet(lake: Lake, folder: str, schema: str) -> WatchedSource:
    """Watch a folder recursively for Parquet files. Each batch's bounded file list is collected for Spark's reader."""

    def read_files(files_df: DataFrame) -> DataFrame:
        escaped_uri = F.regexp_replace("file_uri", r"[\\*?\[\]{}]", r"\\$0")
        uris = [
            uri
            for (uri,) in files_df.filter("file_size > 0").select(escaped_uri).collect()
        ]
        return (
            lake.spark.read.schema(schema).parquet(*uris)
            if uris
            else create_empty_df(lake.spark, schema)
        )

    return WatchedSource(lambda: list_tree(lake.spark, folder), read_files)


def _drain_backlog(query: StreamingQuery, arrival_log: ArrivalLog) -> bool:
    """Publish pending log entries one at a time, waiting for each to commit. Return False if the query stops."""
    query.processAllAvailable()
    while query.isActive and arrival_log.publish():
        query.processAllAvailable()
    return query.isActive


def _retry_on_worker_timeout(run: Callable[[], None]) -> None:
    """Run a stream, retrying only if a Python worker times out on startup, as can happen on an overloaded host."""
    for attempts_left in reversed(range(MAX_START_ATTEMPTS)):
        try:
            return run()
        except StreamingQueryException as error:
            if not attempts_left or WORKER_TIMEOUT_MESSAGE not in str(error):
                raise


def run_stream(
    lake: Lake,
    name: str,
    source: WatchedSource,
    write_batch: BatchWriter,
    every: str | None = None,
    on_commit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Process all available files and return, or keep polling if ``every`` is an interval such as ``5 minutes``.

    After each poll, ``on_commit`` is called with the committed files that still exist and are unmodified. Intermediate
    tables are cleaned up after each poll or micro-batch. If a worker times out on startup, the stream restarts from its
    checkpoint, for up to :data:`MAX_START_ATTEMPTS` attempts in total; any other error is raised immediately.
    """
    spark = lake.spark
    arrival_log = ArrivalLog(lake.spark, lake.path("arrivals", name))
    poll_seconds = (
        every
        and spark.sql(f"SELECT INTERVAL {sql_text(every)}").first()[0].total_seconds()
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        # Skip the initial batch that a new stream emits for the empty log.
        if batch_id or not files_df.isEmpty():
            with temporary_scratch(spark):
                write_batch(source.read(files_df), batch_id)

    def run_from_checkpoint() -> None:
        writer = arrival_log.stream().writeStream.option(
            "checkpointLocation", lake.path("checkpoints", name)
        )
        query = (
            writer.foreachBatch(process_batch)
            .trigger(processingTime="1 second" if every else "0 seconds")
            .start()
        )
        try:
            while query.isActive:
                with temporary_scratch(spark):
                    has_polled = arrival_log.poll(source.listing())
                    if _drain_backlog(query, arrival_log) and on_commit:
                        on_commit(
                            source.listing().join(
                                arrival_log.known(),
                                ["file_path", "modified_at"],
                                "left_semi",
                            )
                        )
                if has_polled and (not every or query.awaitTermination(poll_seconds)):
                    break
        finally:
            query.stop()
        if error := query.exception():
            raise error

    _retry_on_worker_timeout(run_from_checkpoint)


def append_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Append rows partitioned by ``load_id`` and ``batch_id``. A replayed batch overwrites its own partitions."""
    overwrite_partitions(
        rows.withColumn("batch_id", F.lit(batch_id)), folder, "load_id", "batch_id"
    )
