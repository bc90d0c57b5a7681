"""Promotion from the raw to the enriched layer: quarantine invalid rows and add keys and system columns to the rest."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakeloom.lake.layout import Lake
from lakeloom.operators.lineage import add_hash_key, add_record_id, add_system_columns
from lakeloom.operators.loads import count_rows_by_load
from lakeloom.operators.quality import split_valid_invalid
from lakeloom.plans.run_log import logged_stage
from lakeloom.session import run_concurrently
from lakeloom.settings import Entity
from lakeloom.sinks.layers import clear_loads, write_load_partition
from lakeloom.sources.loads import scan_loads


class EnrichmentResult(NamedTuple):
    """The rows written by enrichment. Together the two DataFrames contain exactly the raw input rows."""

    enriched: DataFrame
    quarantined: DataFrame


def _enrich(
    lake: Lake, entity: Entity, df: DataFrame, row_counts: dict[str, int]
) -> EnrichmentResult:
    valid_df, invalid_df = split_valid_invalid(df, entity.rules)
    keyed_df = add_hash_key(
        add_record_id(valid_df), entity.primary_keys, entity.safe_hash_key
    )
    outputs = [
        (add_system_columns(keyed_df, entity, lake.run), lake.enriched(entity)),
        (invalid_df, lake.quarantine(entity)),
    ]
    enriched, quarantined = run_concurrently(
        lake.spark, lambda output: write_load_partition(*output), outputs
    )
    row_counts.update(enriched.size + quarantined.size)
    for output, write_result in zip(outputs, (enriched, quarantined)):
        clear_loads(*output, set(row_counts) - set(write_result.size))
    return EnrichmentResult(enriched.rows, quarantined.rows)


def promote_to_enriched(
    lake: Lake,
    entity: Entity,
    raw_df: DataFrame,
    load_ids: Collection[str] | None = None,
) -> EnrichmentResult:
    """Enrich the given loads of ``raw_df`` (all by default) and log the input row count of each.

    Both outputs are written concurrently and counted during the write. A separate count job runs only on failure.
    """
    df = scan_loads(raw_df, load_ids)
    with logged_stage(
        lake, entity.domain, entity.name, "enriched", load_ids or ()
    ) as row_counts:
        try:
            return _enrich(lake, entity, df, row_counts)
        except Exception:
            # A failure while counting the input must not mask the original error.
            with suppress(Exception):
                row_counts.update(count_rows_by_load(df))
            raise
