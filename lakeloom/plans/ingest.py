"""Common entry point for ingesting configured entities from any source type."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.context import check_load_id
from lakeloom.errors import SettingsError
from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.operators.flatten import EntityRule, flatten_entity, render_flat_text
from lakeloom.operators.lineage import derive_load_id
from lakeloom.operators.shaping import select_ordered, stringify_columns
from lakeloom.plans.enriched import promote_to_enriched
from lakeloom.plans.land_api import land_prefetched_responses, read_landed_records
from lakeloom.plans.land_database import land_database
from lakeloom.plans.land_files import land_files
from lakeloom.plans.loading import load_target, get_latest_load_id
from lakeloom.plans.pull_api import pull_entities
from lakeloom.plans.raw import landed_records, promote_to_raw
from lakeloom.plans.run_log import (
    get_empty_load_status,
    logged_stage,
    get_pending_loads,
)
from lakeloom.session import run_concurrently
from lakeloom.settings import Entity, find_entity
from lakeloom.sinks.files import ReleaseCallback
from lakeloom.sinks.layers import write_landing
from lakeloom.sources.api_client import ApiClient
from lakeloom.sources.database import JDBC_URLS, Database
from lakeloom.sources.drop_folder import list_drop_folder
from lakeloom.sources.loads import scan_parquet_merged


@dataclass(frozen=True)
class Connections:
    """Source connections for a run. ``drop_folder`` is a folder URI or a DataFrame with one row per file.

    ``tables`` are either ingested directly or supply keys for API requests. ``api_filter`` selects listings to pull.
    """

    drop_folder: DataFrame | str | None = None
    release: ReleaseCallback | None = None
    api_responses: DataFrame | None = None
    databases: Mapping[str, Database] = field(default_factory=dict)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    api_client: ApiClient | None = None
    api_filter: str = "true"


def _require_connection[Connection](
    connection: Connection | None, entity: Entity
) -> Connection:
    if connection is None:
        raise SettingsError(
            f"There is no connection for {entity}, whose source is {entity.source_system}"
        )
    return connection


def _land_files(
    lake: Lake, entity: Entity, connections: Connections, load_id: str
) -> None:
    drop_folder = _require_connection(connections.drop_folder, entity)
    listing_df = (
        list_drop_folder(lake.spark, drop_folder, [entity])
        if isinstance(drop_folder, str)
        else drop_folder
    )
    land_files(lake, [entity], listing_df, load_id, connections.release)


def _land_database(
    lake: Lake, entity: Entity, connections: Connections, load_id: str
) -> None:
    database = _require_connection(
        connections.databases.get(entity.need("database").connection), entity
    )
    land_database(lake, entity, database, load_id)


def _land_table(
    lake: Lake, entity: Entity, connections: Connections, load_id: str
) -> None:
    with logged_stage(
        lake, entity.domain, entity.name, "landing", [load_id]
    ) as row_counts:
        source_df = _require_connection(
            connections.tables.get(entity.source_system.partition("_")[2]), entity
        )
        row_counts[load_id] = write_landing(
            stringify_columns(source_df), lake.landing(entity, load_id)
        ).size


def _land_api(
    lake: Lake, entity: Entity, connections: Connections, load_id: str
) -> None:
    if entity.need("api").url:
        client = _require_connection(connections.api_client, entity)
        pull_entities(
            lake, [entity], client, load_id, connections.tables, connections.api_filter
        )
    else:
        land_prefetched_responses(
            lake,
            entity,
            _require_connection(connections.api_responses, entity),
            load_id,
        )


def _select_source_columns(entity: Entity, df: DataFrame) -> DataFrame:
    return (
        select_ordered(df, [*entity.source_columns, "load_id"])
        if entity.source_columns
        else df
    )


def _read_extracts(lake: Lake, entity: Entity, load_ids: Collection[str]) -> DataFrame:
    df = lake.spark.read.parquet(
        *(lake.landing(entity, load_id) for load_id in load_ids), mergeSchema=True
    )
    return _select_source_columns(
        entity, df.withColumn("load_id", derive_load_id(F.col("_metadata.file_path")))
    )


def read_flat_records(
    lake: Lake, entity: Entity, load_ids: Collection[str], *rules: EntityRule
) -> DataFrame:
    """Read an entity's landed API records.

    Records are flattened using the entity's flatten spec, or into one column per schema field if it has no spec.
    Without a record schema they are returned unflattened.
    """
    df = read_landed_records(lake, entity, load_ids)
    if not entity.api.record_schema:
        return _select_source_columns(
            entity,
            df.select("endpoint", "response_id", "record_pos", "record", "load_id"),
        )
    if not entity.flat:
        return _select_source_columns(
            entity, render_flat_text(df.select("record.*", "load_id"))
        )
    spec = replace(
        entity.flat, columns=tuple(dict.fromkeys([*entity.flat.columns, "load_id"]))
    )
    return _select_source_columns(entity, flatten_entity(df, spec, *rules))


LandedReader = Callable[[Lake, Entity, Collection[str]], DataFrame]


class SourceKind(NamedTuple):
    """Handlers for a source type: ``land`` lands one load, and ``read`` reads the selected columns of landed loads."""

    land: Callable[[Lake, Entity, Connections, str], None]
    read: LandedReader


# Keyed by the prefix of an entity's source system.
SOURCE_KINDS = {
    **dict.fromkeys(("sftp", "crm"), SourceKind(_land_files, landed_records)),
    **dict.fromkeys(JDBC_URLS, SourceKind(_land_database, _read_extracts)),
    "table": SourceKind(_land_table, _read_extracts),
    "api": SourceKind(_land_api, read_flat_records),
}


def _get_source_kind(entity: Entity) -> SourceKind:
    if entity.system not in SOURCE_KINDS:
        raise SettingsError(
            f"{entity} has the unsupported source system {entity.source_system}"
        )
    return SOURCE_KINDS[entity.system]


def ingest(
    lake: Lake,
    entities: Sequence[Entity],
    connections: Connections,
    domain: str,
    name: str,
    load_id: str,
) -> int:
    """Ingest one load of an entity into the landing and raw layers, and return its row count."""
    entity = find_entity(entities, domain, name)
    with logged_stage(
        lake,
        domain,
        name,
        "ingest",
        [check_load_id(load_id)],
        get_empty_load_status(entity),
    ) as row_counts:
        kind = _get_source_kind(entity)
        kind.land(lake, entity, connections, load_id)
        row_counts[load_id] = promote_to_raw(
            lake, entity, kind.read(lake, entity, [load_id]), [load_id]
        ).size[load_id]
    return row_counts[load_id]


def ingest_all(
    lake: Lake, entities: Sequence[Entity], connections: Connections, load_id: str
) -> DataFrame:
    """Ingest all entities concurrently and return this run's log. One entity's failure does not stop the others."""

    def try_ingest(entity: Entity) -> None:
        # Failures and their error messages are reported in the returned run log.
        with suppress(Exception):
            ingest(lake, entities, connections, entity.domain, entity.name, load_id)

    check_load_id(load_id)
    run_concurrently(
        lake.spark,
        try_ingest,
        [find_entity(entities, entity.domain, entity.name) for entity in entities],
    )
    runs_df = lake.ledger("runs").read().filter("stage = 'ingest'")
    return runs_df.filter(
        (F.col("run_id") == lake.run.run_id) & (F.col("load_id") == load_id)
    )


def promote_to_model(
    lake: Lake, entity: Entity, reader: LandedReader | None = None
) -> None:
    """Run the pending raw, enriched and model stages for every landed load.

    The ledgers track each load's progress, so processing resumes after an interruption, and a load with a late-arriving
    file is reprocessed through all stages. ``reader`` overrides the default reader for the entity's landed loads.
    """
    pending = get_pending_loads(lake, entity, ["landing", "raw", "enriched", "model"])
    if pending["raw"]:
        promote_to_raw(
            lake,
            entity,
            (reader or _get_source_kind(entity).read)(lake, entity, pending["raw"]),
            pending["raw"],
        )
    if pending["enriched"] and storage.has_subfolders(lake.raw(entity)):
        raw_df = scan_parquet_merged(lake.spark, lake.raw(entity), pending["enriched"])
        promote_to_enriched(lake, entity, raw_df, pending["enriched"])
    if (
        pending["model"]
        and entity.target
        and storage.has_subfolders(lake.enriched(entity))
    ):
        # Other loads only need to be scanned when a pending load is late-arriving or corrected.
        loads_to_scan = (
            pending["model"]
            if min(pending["model"]) > get_latest_load_id(lake, entity.target)
            else None
        )
        enriched_df = scan_parquet_merged(
            lake.spark, lake.enriched(entity), loads_to_scan
        )
        load_target(lake, entity, enriched_df, changed_at=pending["model"])
