"""Ingest files from the drop folder into the landing layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.context import check_load_id, utc_now
from lakeloom.errors import SettingsError
from lakeloom.functions.times import time_literal
from lakeloom.lake.layout import Lake
from lakeloom.operators.joins import join_lookup, anti_join
from lakeloom.operators.loads import LoadRowCounter, count_rows_by_load
from lakeloom.operators.ranking import latest_per_key
from lakeloom.plans.run_log import get_empty_load_status, logged_stage
from lakeloom.session import materialize, create_small_df
from lakeloom.settings import Entity
from lakeloom.sinks.files import ReleaseCallback, copy_files, release_files
from lakeloom.sinks.layers import write_load_partition
from lakeloom.sources.drop_folder import (
    data_files,
    marker_files,
    scan_ready_files,
    with_readiness,
)
from lakeloom.sources.files import scan_object_extract

_FILE_KEYS = ["domain", "entity", "file_path"]


def sense_files(
    lake: Lake,
    entities: Sequence[Entity],
    drop_df: DataFrame,
    dates: Sequence[str] = (),
) -> DataFrame:
    """Report the file state (``ready``, ``waiting`` or ``missing``) for each entity and ``yyyyMMdd`` date.

    ``dates`` defaults to every date that has files. A date that is not ready is logged as a soft failure, or raises
    if soft failure is disabled for the entity.
    """
    grouped_files = with_readiness(drop_df, *entities).groupBy(
        "domain", "entity", "file_date"
    )
    file_counts = {
        row[:3]: row[3:]
        for row in grouped_files.agg(F.count("*"), F.count_if("ready")).collect()
    }
    report = []
    for entity in entities:
        with logged_stage(
            lake,
            entity.domain,
            entity.name,
            "sense",
            if_empty=get_empty_load_status(entity),
        ) as counts:
            for date in dates or sorted({date for _, _, date in file_counts}):
                total, ready = file_counts.get(
                    (entity.domain, entity.name, date), (0, 0)
                )
                counts[f"{date}000000"] = ready
                report.append(
                    {
                        "entity": entity.name,
                        "file_date": date,
                        "data_files": total,
                        "ready_files": ready,
                    }
                )
    state = F.expr(
        "CASE WHEN ready_files > 0 THEN 'ready' WHEN data_files > 0 THEN 'waiting' ELSE 'missing' END"
    )
    schema = "entity string, file_date string, data_files bigint, ready_files bigint"
    return create_small_df(lake.spark, report, schema).withColumn("state", state)


def archive_path(*subfolders: Column) -> Column:
    """Build a data file's archive path, relative to the lake root."""
    file_name = F.substring_index("file_path", "/", -1)
    return F.concat_ws(
        "/", F.lit("archive"), "domain", "entity", "file_date", *subfolders, file_name
    )


def _derive_landed_names(files_df: DataFrame, entities: Sequence[Entity]) -> Column:
    file_names = F.array(F.substring_index("file_path", "/", -1))
    for entity in entities:
        if entity.files.copy_as:
            entity_filter = (F.col("domain") == entity.domain) & (
                F.col("entity") == entity.name
            )
            if any(
                count > 1
                for count in count_rows_by_load(files_df.filter(entity_filter)).values()
            ):
                raise SettingsError(
                    f"{entity} lands its file under fixed names, but a load has several files"
                )
            templates = [
                f"{stem}.{entity.files.extension}" for stem in entity.files.copy_as
            ]
            dated_names = F.transform(
                F.lit(templates),
                lambda name: F.replace(name, F.lit("{date}"), "file_date"),
            )
            file_names = F.when(entity_filter, dated_names).otherwise(file_names)
    return file_names


def _get_latest_landed_files(lake: Lake) -> DataFrame:
    """Return the latest ``known_sha256``, ``known_load`` and ``known_resend`` for each previously landed file."""
    latest = F.max_by(
        F.struct(
            F.col("sha256").alias("known_sha256"), F.col("load_id").alias("known_load")
        ),
        "logged_at",
    )
    by_file = lake.ledger("landed_files").read().groupBy(*_FILE_KEYS)
    return (
        by_file.agg(latest.alias("last"), F.max("resend_id").alias("known_resend"))
        .select("*", "last.*")
        .drop("last")
    )


def _copy_changed_files(
    lake: Lake, entities: Sequence[Entity], files_df: DataFrame, drop_df: DataFrame
) -> DataFrame:
    """Copy the files in ``files_df`` whose checksum differs from ``known_sha256`` and return their ledger entries."""
    now, root = utc_now(), F.lit(lake.path(""))
    # The archive keeps every version of a file.
    version = F.when(F.isnotnull("known_sha256"), f"resent_{now:%Y%m%d%H%M%S%f}")
    copy_plan_df = (
        files_df.withColumn("name", F.explode(_derive_landed_names(files_df, entities)))
        .withColumn(
            "landing_path",
            F.concat_ws("/", F.lit("landing"), "domain", "load_id", "entity", "name"),
        )
        .withColumn("archive_path", archive_path(version))
        .withColumn(
            "targets",
            F.array(F.concat(root, "landing_path"), F.concat(root, "archive_path")),
        )
    )
    # The copy plan depends only on file names, so join any inline file content after building it.
    if "file_bytes" in drop_df.columns:
        copy_plan_df = (
            data_files(drop_df, *entities)
            .select("file_path", "file_bytes")
            .join(copy_plan_df, "file_path")
        )
    is_unchanged = F.expr("sha256 <=> known_sha256")
    result_columns = {
        "unchanged": is_unchanged,
        "load_id": F.when(is_unchanged, F.col("known_load")).otherwise(
            F.col("load_id")
        ),
        **{
            path: F.when(~is_unchanged, F.col(path))
            for path in ("landing_path", "archive_path")
        },
        "logged_at": time_literal(now),
    }
    counter = LoadRowCounter(
        copy_files(copy_plan_df).withColumns(result_columns),
        "domain",
        "entity",
        "unchanged",
        "load_id",
    )
    entries_df = lake.ledger("landed_files").append_frame(counter.rows)
    for entity in entities:
        with logged_stage(lake, entity.domain, entity.name, "landing") as counts:
            counts.update(counter.loads(entity.domain, entity.name, "false"))
    return entries_df.filter("NOT unchanged")


def land_files(
    lake: Lake,
    entities: Sequence[Entity],
    drop_df: DataFrame,
    load_id: str | None = None,
    release: ReleaseCallback | None = None,
) -> DataFrame:
    """Copy new or changed ready files to the landing layer and the archive, and return their ledger entries.

    Each file's load is derived from its date unless ``load_id`` is given. The ``landed_files`` ledger prevents
    duplicate ingestion, even if the same content is redelivered with a different modification time. The drop folder is
    externally owned, so nothing is deleted from it here. Its owner may pass a ``release`` callback, which receives each
    data file and marker after both copies and the ledger have been written.
    """
    ready_df = scan_ready_files(drop_df.drop("file_bytes"), *entities)
    unprocessed_df = anti_join(
        ready_df, lake.ledger("landed_files").read(), [*_FILE_KEYS, "modified_at"]
    )
    pending_df = unprocessed_df.join(_get_latest_landed_files(lake), _FILE_KEYS, "left")
    if load_id:
        pending_df = pending_df.withColumn("load_id", F.lit(check_load_id(load_id)))
    entries_df = _copy_changed_files(lake, entities, pending_df, drop_df)
    if release:
        markers_df = join_lookup(
            marker_files(drop_df, *entities),
            ready_df.select("release_key"),
            ["release_key"],
            "left_semi",
        )
        release_files(
            ready_df.select("file_path").union(markers_df.select("file_path")), release
        )
    return entries_df


def land_resent_files(
    lake: Lake, entities: Sequence[Entity], resent_df: DataFrame
) -> DataFrame:
    """Replace landed files with resent versions from the same paths, and return their ledger entries.

    ``resent_df`` is like a drop folder listing, except that no markers are required and a path may repeat with an
    increasing ``resend_id``. The latest delivery of each path is used and keeps the load ID of the file it replaces.
    It is skipped if its content is unchanged, a later delivery was already processed, or its path was never landed.
    """
    delivery_keys = ["file_path", "resend_id"]
    latest_df = latest_per_key(
        data_files(resent_df.drop("file_bytes"), *entities),
        _FILE_KEYS,
        [F.desc("resend_id")],
    )
    pending_df = latest_df.join(_get_latest_landed_files(lake), _FILE_KEYS).filter(
        "known_resend IS NULL OR resend_id > known_resend"
    )
    pending_df = materialize(pending_df.withColumn("load_id", F.col("known_load")))
    return _copy_changed_files(
        lake,
        entities,
        pending_df,
        resent_df.join(pending_df.select(delivery_keys), delivery_keys, "left_semi"),
    )


def land_crm_object(lake: Lake, entity: Entity, drop_df: DataFrame) -> DataFrame:
    """Land a CRM object's bulk extracts as Parquet, with one load per file date, and return the written rows."""
    with logged_stage(lake, entity.domain, entity.name, "extract") as counts:
        files_df = data_files(drop_df, entity)
        records_df = scan_object_extract(
            files_df, entity.files.format, entity.need("crm_object")
        )
        counts.update(dict.fromkeys(count_rows_by_load(files_df), 0))
        folder = lake.landed_records(entity.domain, entity.name)
        write_result = write_load_partition(
            records_df.hint("rebalance", "load_id"), folder, list(counts)
        )
        counts.update(write_result.size)
    return write_result.rows
