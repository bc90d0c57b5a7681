"""Promote landed data to the raw layer: string columns with standardized names, in Parquet partitioned by load."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.operators.flatten import add_constants
from lakeloom.operators.lineage import source_lineage
from lakeloom.operators.loads import count_rows_by_load
from lakeloom.operators.shaping import rename_positional
from lakeloom.plans.run_log import get_empty_load_status, logged_stage
from lakeloom.session import run_concurrently, materialize
from lakeloom.settings import Entity, FileFormat
from lakeloom.sinks.layers import WriteResult, write_empty_load, write_load_partition
from lakeloom.sources.delimited import header_names
from lakeloom.sources.drop_folder import source_folder
from lakeloom.sources.files import (
    filter_corrupt_files,
    scan_files,
    scan_folders,
    scan_headers,
)
from lakeloom.sources.loads import scan_loads
from lakeloom.sources.whole_files import FILE_KEYS, ERROR_COLUMN, RECORD_NO


class _ReadOptions(NamedTuple):
    form: FileFormat
    columns: Sequence[str]
    by_position: bool


def _get_read_options(entity: Entity) -> _ReadOptions:
    file_format = entity.need("files").format
    if entity.crm_object:
        return _ReadOptions(
            replace(file_format, check_header=False), entity.crm_object.columns(), False
        )
    return _ReadOptions(
        file_format,
        entity.source_columns or entity.need("standard_columns"),
        not entity.source_columns,
    )


def read_entity_records(entity: Entity, files_df: DataFrame) -> DataFrame:
    """Read the entity's configured columns from the data files in ``files_df``."""
    return scan_files(files_df, *_get_read_options(entity))


def landed_records(lake: Lake, entity: Entity, load_ids: Collection[str]) -> DataFrame:
    """Read the entity's configured columns from its landed files, with ``file_path`` set to the drop folder path."""
    folders = [lake.landing(entity, load_id) for load_id in load_ids]
    for folder in folders:
        storage.make_folder(folder)
    file_format, columns, by_position = _get_read_options(entity)
    if entity.crm_object and not entity.crm_object.fields:
        header_format = replace(file_format, encoding="utf-8", skip_rows=0)
        header_columns = _get_columns_by_load(
            scan_headers(lake.spark, folders, file_format), header_format
        ).values()
        columns = list(
            dict.fromkeys(
                filter(None, chain(entity.primary_keys, *header_columns, columns))
            )
        )
    records_df = scan_folders(lake.spark, folders, file_format, columns, by_position)
    return records_df.withColumn(
        "file_path", source_lineage(F.col("file_path"), source_folder(entity))
    )


def standardize_column_names(entity: Entity, df: DataFrame) -> DataFrame:
    """Rename the data columns to the entity's standard names, if configured."""
    if not entity.standard_columns:
        return df
    record_no_columns = (
        [RECORD_NO] if entity.files and entity.files.format.numbered else []
    )
    return rename_positional(
        df, entity.standard_columns, keep=[*record_no_columns, *FILE_KEYS, ERROR_COLUMN]
    )


def handle_corrupt_files(lake: Lake, entity: Entity, df: DataFrame) -> DataFrame:
    """Return the records from valid files.

    A corrupt file fails the Spark job that evaluates the result. If the format sets ``skip_damaged``, the files are
    parsed eagerly instead, and corrupt ones are recorded in the ``skipped_files`` ledger.
    """
    if entity.files.format.skip_damaged:
        df = materialize(df)
        skipped_df = (
            df.filter(F.isnotnull(ERROR_COLUMN))
            .select(*FILE_KEYS, F.col(ERROR_COLUMN).alias("problem"))
            .distinct()
        )
        audit_fields = {
            "domain": entity.domain,
            "entity": entity.name,
            "run_id": lake.run.run_id,
        }
        lake.ledger("skipped_files").append_frame(
            add_constants(skipped_df, audit_fields)
        )
    return filter_corrupt_files(df, entity.files.format)


def promote_to_raw(
    lake: Lake, entity: Entity, df: DataFrame, load_ids: Collection[str]
) -> WriteResult[Counter[str]]:
    """Overwrite the given load partitions in the raw layer with ``df``, and log each load.

    An empty load fails unless the entity allows soft failure.
    """
    with logged_stage(
        lake, entity.domain, entity.name, "raw", load_ids, get_empty_load_status(entity)
    ) as counts:
        raw_df = standardize_column_names(entity, df)
        if ERROR_COLUMN in raw_df.columns:
            raw_df = handle_corrupt_files(lake, entity, raw_df).withColumnRenamed(
                "file_path", "input_file_name"
            )
        write_result = write_load_partition(raw_df, lake.raw(entity), load_ids)
        counts.update(write_result.size)
    return write_result


def promote_files(lake: Lake, entity: Entity, files_df: DataFrame) -> DataFrame:
    """Read the data files in ``files_df`` and run :func:`promote_to_raw` for all of their loads."""
    return promote_to_raw(
        lake,
        entity,
        read_entity_records(entity, files_df),
        list(count_rows_by_load(files_df)),
    ).rows


def _get_columns_by_load(
    files_df: DataFrame, file_format: FileFormat
) -> dict[str, tuple[str, ...]]:
    headers_df = files_df.select(
        "load_id",
        F.posexplode(header_names(F.col("file_bytes"), file_format)).alias(
            "place", "name"
        ),
    )
    columns_df = (
        headers_df.groupBy("load_id", "name")
        .agg(F.min("place").alias("place"))
        .select("load_id", "place", "name")
    )
    by_load = groupby(sorted(columns_df.collect()), key=lambda row: row.load_id)
    return {load_id: tuple(row.name for row in rows) for load_id, rows in by_load}


def write_loads_with_schema_drift(
    lake: Lake, entity: Entity, files_df: DataFrame
) -> Mapping[str, tuple[str, ...]]:
    """Write each load of delimited files with only the columns in its own headers, lowercasing their names.

    Returns the column names by load ID. Loads that share a schema are written together.
    """
    file_format = replace(entity.need("files").format, check_header=False)
    folder = lake.raw(entity)
    columns_by_load = _get_columns_by_load(files_df, file_format)

    def write_schema_group(columns: tuple[str, ...]) -> None:
        load_ids = [
            load_id
            for load_id in columns_by_load
            if columns_by_load[load_id] == columns
        ]
        with logged_stage(
            lake,
            entity.domain,
            entity.name,
            "raw",
            load_ids,
            get_empty_load_status(entity),
        ) as counts:
            raw_df = filter_corrupt_files(
                scan_files(scan_loads(files_df, load_ids), file_format, columns),
                file_format,
            ).drop("file_path")
            counts.update(
                write_load_partition(
                    raw_df.hint("rebalance", "load_id"), folder, load_ids
                ).size
            )
            for load_id in load_ids:
                if not counts[load_id]:
                    write_empty_load(raw_df, folder, load_id)

    run_concurrently(lake.spark, write_schema_group, set(columns_by_load.values()))
    return columns_by_load
