"""Exactly-once file ingestion from a watched drop folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.lake.layout import Lake
from lakeloom.plans.land_files import archive_path
from lakeloom.plans.raw import (
    read_entity_records,
    handle_corrupt_files,
    standardize_column_names,
)
from lakeloom.session import run_concurrently, materialize, repartition_across_cores
from lakeloom.settings import Entity
from lakeloom.sinks.files import ReleaseCallback, copy_files, release_files
from lakeloom.sources.drop_folder import data_files, list_drop_folder
from lakeloom.streaming.batches import WatchedSource, append_batch, run_stream


def stream_files(
    lake: Lake,
    entity: Entity,
    root: str,
    targets: Sequence[str],
    release: ReleaseCallback | None = None,
    every: str | None = None,
) -> None:
    """Append the records of each new data file under ``root`` to every target folder, and archive the file.

    No marker file is required and there is no size limit; empty files are only archived. ``release`` is called for an
    archived file only after its batch commits, so a batch replayed after a restart can still read its input. Files
    modified after ingestion are not released.
    """

    def list_files() -> DataFrame:
        return data_files(list_drop_folder(lake.spark, root, [entity]), entity)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = repartition_across_cores(
            materialize(data_files(batch_df, entity)), "file_path"
        )
        records_df = standardize_column_names(
            entity, read_entity_records(entity, files_df.filter("file_size > 0"))
        )
        output_df = materialize(
            handle_corrupt_files(lake, entity, records_df).hint("rebalance", "load_id")
        )
        run_concurrently(
            files_df.sparkSession,
            lambda target: append_batch(output_df, batch_id, target),
            targets,
        )
        copy_files(
            files_df.withColumn(
                "targets", F.array(F.concat(F.lit(lake.path("")), archive_path()))
            )
        )

    on_commit = release and (lambda files_df: release_files(files_df, release))
    run_stream(
        lake,
        f"{entity}.files",
        WatchedSource(list_files),
        write_batch,
        every,
        on_commit,
    )
