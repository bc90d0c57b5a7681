"""Stream incoming loads to a target folder and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.lake.layout import Lake
from lakeloom.operators.quality import split_valid_invalid
from lakeloom.session import run_concurrently
from lakeloom.settings import Entity
from lakeloom.streaming.batches import WatchedSource, append_batch, run_stream


def stream_loads(
    lake: Lake,
    entity: Entity,
    source: WatchedSource,
    target: str,
    every: str | None = None,
) -> None:
    """Append valid rows to ``target``, partitioned by load, and invalid rows to the entity's quarantine.

    Progress is tracked per file rather than per load ID, so a load may span batches or arrive out of order. Uniqueness
    rules are only checked within each micro-batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = zip(
            split_valid_invalid(batch_df, entity.rules),
            (target, lake.quarantine(entity)),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda output: append_batch(output[0], batch_id, output[1]),
            outputs,
        )

    run_stream(lake, f"{entity}.loads", source, write_batch, every)
