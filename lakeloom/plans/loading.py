"""Apply stored loads to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.context import check_load_id, utc_now
from lakeloom.errors import NoDataError, SettingsError
from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.lake.tables import Table
from lakeloom.operators.loads import count_rows_by_load
from lakeloom.plans.run_log import logged_stage
from lakeloom.session import create_empty_df
from lakeloom.settings import Entity, Target
from lakeloom.sinks.layers import write_load_partition
from lakeloom.sinks.targets import write_target
from lakeloom.sources.loads import scan_loads


def get_succeeded_loads(lake: Lake, target: Target) -> list[str]:
    """Return the load IDs that the load ledger records as successful for this target."""
    target_filter = (F.col("load_table_schema") == target.schema) & (
        F.col("load_table_name") == target.table
    )
    return list(
        count_rows_by_load(
            lake.ledger("loads")
            .read()
            .filter(target_filter)
            .filter("load_status = 'success'")
        )
    )


def get_ledger_offset(lake: Lake, target: Target) -> str | None:
    """Return the latest successful load ID, or None if there is none."""
    return max(get_succeeded_loads(lake, target), default=None)


def read_target(lake: Lake, target: Target) -> DataFrame:
    """Read the target table, or return an empty DataFrame if it does not exist yet."""
    table = lake.table(target.schema, target.table)
    return (
        table.read()
        if table.exists()
        else create_empty_df(lake.spark, target.columns or "load_id string")
    )


def _write(
    lake: Lake,
    entity: Entity,
    table: Table,
    source: DataFrame,
    loads: Mapping[str, int],
) -> None:
    previous_definition = table.definition() if table.exists() else None
    staging_table = replace(
        lake.table(f"{entity.target.schema}_stage", entity.target.table), listed=False
    )
    try:
        write_target(table, staging_table, entity, source, loads)
    finally:
        if table.exists() and table.definition() != previous_definition:
            entry = {
                "table_name": table.name,
                "definition": table.definition(),
                "logged_at": utc_now(),
            }
            lake.ledger("definitions").append([entry])


def _last_load(table: Table) -> str:
    return (table.state().last_load or "") if table.exists() else ""


def get_latest_load_id(lake: Lake, target: Target) -> str:
    """Return the latest load ID applied to the target table, or '' if there is none."""
    return _last_load(lake.table(target.schema, target.table))


def _find_outdated_loads(table: Table, changed_at: Mapping[str, datetime]) -> list[str]:
    """Return the changed load IDs at or below the table's latest load ID.

    Replaying a load is idempotent if the table has a ``load_id`` column. Otherwise, the table is assumed to include
    all changes made before its last write.
    """
    if not (last_load_id := _last_load(table)):
        return []
    state = table.state()
    cutoff = (
        datetime.min
        if "load_id" in state.stored
        else datetime.fromisoformat(state.written_at)
    )
    return [
        load_id
        for load_id, timestamp in changed_at.items()
        if load_id <= last_load_id and timestamp > cutoff
    ]


def _build_replay_filter(
    table: Table, target: Target, outdated_ids: list[str]
) -> Column:
    """Build a filter for the outdated loads, plus later applied loads for ``cleanup`` or ``latest_only`` targets."""
    if outdated_ids and not target.truncates and "load_id" not in table.state().stored:
        raise SettingsError(
            f"{table.name} has no load_id column by which to replace the loads {outdated_ids}"
        )
    if outdated_ids and (target.cleanup or target.latest_only):
        return F.col("load_id").between(min(outdated_ids), _last_load(table))
    return F.col("load_id").isin(outdated_ids)


@contextmanager
def _record_loads_in_ledger(
    lake: Lake, entity: Entity, loads: Mapping[str, int]
) -> Iterator[None]:
    target = entity.target
    base_entry = {
        "source_uri": lake.enriched(entity),
        "load_statement": f"{target.mode} into {target.schema}.{target.table}",
        "load_status": "failed",
        "load_table_schema": target.schema,
        "load_table_name": target.table,
        "load_start_time": utc_now(),
    }
    try:
        yield
        base_entry["load_status"] = "success"
    finally:
        base_entry["load_end_time"] = utc_now()
        lake.ledger("loads").append(
            {**base_entry, "load_id": load_id, "row_count": count}
            for load_id, count in loads.items()
        )


def load_target(
    lake: Lake,
    entity: Entity,
    source: DataFrame,
    through: str | None = None,
    changed_at: Mapping[str, datetime] | None = None,
) -> dict[str, int]:
    """Incrementally load ``source`` into the entity's target and return the row count for each processed load.

    Pending loads are those after the load ledger's offset, up to ``through``. A run with no pending loads succeeds.
    ``changed_at`` maps load IDs to their last modification time. Late-arriving loads and loads modified after they
    were applied are replayed, giving the same result as in-order processing.

    The table commits its latest load ID together with its rows, and the ledger is written last. If a run is
    interrupted between the two, the next run detects the applied loads and only adds the missing ledger entries.
    """
    target = entity.need("target")
    table = lake.table(target.schema, target.table)
    with logged_stage(
        lake, entity.domain, entity.name, "model", changed_at or ()
    ) as counts:
        outdated_ids = _find_outdated_loads(table, changed_at or {})
        pending = count_rows_by_load(
            scan_loads(source, after=get_ledger_offset(lake, target), through=through)
        )
        to_write = {
            load_id: count
            for load_id, count in pending.items()
            if load_id > _last_load(table)
        }
        if outdated_ids:
            to_replay = dict.fromkeys(outdated_ids, 0) | count_rows_by_load(
                source.filter(_build_replay_filter(table, target, outdated_ids))
            )
            pending, to_write = to_replay | pending, to_replay | to_write
        if pending and target.latest_only:
            pending = dict([max(pending.items())])
            to_write = {
                load_id: count
                for load_id, count in pending.items()
                if load_id in to_write
            }
        counts.update(pending)

        with _record_loads_in_ledger(lake, entity, pending):
            if to_write or not table.exists():
                _write(lake, entity, table, source, to_write)
            elif pending:
                table.register()
    return pending


def load_named(
    lake: Lake, entity: Entity, source: DataFrame, *load_ids: str
) -> dict[str, int]:
    """Apply the given loads regardless of the offset, replacing earlier versions, and return row counts by load.

    Other loads are read only for keys removed from a corrected load, or to rerun the cleanup of later loads.
    """
    target = entity.need("target")
    requested_ids = list(map(check_load_id, load_ids))
    table = lake.table(target.schema, target.table)
    with logged_stage(
        lake, entity.domain, entity.name, "model", requested_ids
    ) as counts:
        outdated_ids = [
            load_id
            for load_id in requested_ids
            if load_id <= _last_load(table) and not target.truncates
        ]
        replay_filter = _build_replay_filter(
            table, replace(target, latest_only=False), outdated_ids
        )
        loads = count_rows_by_load(
            source.filter(F.col("load_id").isin(requested_ids) | replay_filter)
        )
        if missing_ids := sorted(set(requested_ids) - set(loads)):
            raise NoDataError(f"{entity} has no rows in the loads {missing_ids}")
        counts.update(loads)
        with _record_loads_in_ledger(lake, entity, loads):
            _write(lake, entity, table, source, loads)
    return loads


def load_skipped(lake: Lake, entity: Entity, source: DataFrame) -> dict[str, int]:
    """Backfill loads before the offset that never succeeded, which incremental runs do not revisit.

    This is a no-op for targets that use only the latest load or are truncated on every load. Use :func:`load_named`
    to restore an older load into such a target.
    """
    target = entity.need("target")
    if target.latest_only or target.truncates:
        return {}
    succeeded_ids = get_succeeded_loads(lake, target)
    load_id = F.col("load_id")
    skipped = count_rows_by_load(
        source.filter(
            (load_id < max(succeeded_ids, default="")) & ~load_id.isin(succeeded_ids)
        )
    )
    return load_named(lake, entity, source, *skipped) if skipped else {}


def rerun_load(
    spark: SparkSession,
    folder: str,
    load_id: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to one load partition and overwrite it, without listing any other partition."""
    load_folder = f"{folder}/load_id={check_load_id(load_id)}"
    if storage.list_files(load_folder):
        corrected_df = transform(spark.read.parquet(load_folder)).withColumn(
            "load_id", F.lit(load_id)
        )
        write_load_partition(corrected_df, folder, [load_id])
