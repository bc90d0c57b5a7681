"""Match drop folder files to entities and dates, and determine which are ready to land.

A drop folder listing is a DataFrame with one row per file: ``file_path`` (relative to the folder), ``modified_at``,
and either the content as ``file_bytes`` or its ``file_uri`` and ``file_size``.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lakeloom.functions.text import sql_text
from lakeloom.lake import storage
from lakeloom.operators.joins import add_match_flag
from lakeloom.session import materialize, create_small_df, repartition_across_cores
from lakeloom.settings import Entity

MARKER_EXTENSION = "ok"
LISTING_SCHEMA = (
    "file_path string, file_uri string, modified_at timestamp_ntz, file_size bigint"
)

_FILES_PER_BATCH = 10_000


def source_folder(entity: Entity) -> str:
    """Return the entity's source folder, relative to the drop folder."""
    return (
        entity.need("files")
        .folder.format(domain=entity.domain, entity=entity.name)
        .rstrip("/")
    )


def _expand_folders(listing: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder row in the listing with the folder's contents. Folder rows have a null ``file_size``."""

    def list_folder(folder: str) -> Iterator[dict]:
        for info in storage.entries(posixpath.join(root, folder)):
            path = posixpath.join(folder, info.base_name)
            if info.is_file:
                mtime_us = info.mtime_ns // 1000
                yield {
                    "file_path": path,
                    "file_uri": f"{root}/{path}",
                    "modified_at": mtime_us,
                    "file_size": info.size,
                }
            else:
                yield from list_folder(path) if recursive else [{"file_path": path}]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        expanded = (
            entry
            for row in rows
            for entry in ([row] if row["file_uri"] else list_folder(row["file_path"]))
        )
        for entries in batched(expanded, _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    schema = to_arrow_schema(listing.schema)
    return listing.mapInArrow(expand_batches, LISTING_SCHEMA)


def list_drop_folder(
    spark: SparkSession, root: str, entities: Sequence[Entity]
) -> DataFrame:
    """Return a snapshot of the entities' folders under ``root``, including the empty files Spark's sources skip."""
    folders = create_small_df(
        spark,
        ({"file_path": name} for name in set(map(source_folder, entities))),
        LISTING_SCHEMA,
    )
    return materialize(
        _expand_folders(folders, root, recursive=False).dropna(subset="file_size")
    )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` that Spark would read. Subfolders are listed in parallel."""
    top_level = _expand_folders(
        create_small_df(spark, [{"file_path": ""}], LISTING_SCHEMA),
        root,
        recursive=False,
    )
    return _expand_folders(
        repartition_across_cores(top_level, "file_path"), root, recursive=True
    )


def _match_entity_files(
    listing: DataFrame, entities: Sequence[Entity], extension: str | None
) -> DataFrame:
    """Return the files that match an entity's file name pattern. ``extension`` overrides the entity's own if set."""

    def build_when_clause(entity: Entity) -> str:
        file_config = entity.need("files")
        stem = file_config.pattern.replace("{entity}", re.escape(entity.name)).replace(
            "{date}", "(?<date>[0-9]{8})"
        )
        suffix = f".{extension or file_config.extension}"
        pattern = sql_text(
            rf"\A{re.escape(source_folder(entity))}/(?:{stem}){re.escape(suffix)}\z"
        )
        metadata = {
            "domain": entity.domain,
            "entity": entity.name,
            "markers": file_config.markers,
            "ending": suffix,
        }
        fields = ", ".join(
            f"{sql_text(value)} AS {key}" for key, value in metadata.items()
        )
        date_sql = f"regexp_replace(file_path, {pattern}, {sql_text('${date}')})"
        return f"WHEN file_path RLIKE {pattern} THEN array(struct(struct({fields}) AS _of, {date_sql} AS file_date))"

    in_folders = " OR ".join(
        f"startswith(file_path, {sql_text(source_folder(entity) + '/')})"
        for entity in entities
    )
    release_key = """CASE _of.markers
        WHEN 'own' THEN left(file_path, length(file_path) - length(_of.ending))
        WHEN 'any' THEN concat_ws('/', _of.domain, _of.entity, file_date) END AS release_key"""
    matched = listing.where(in_folders).selectExpr(
        "*", f"inline(CASE {' '.join(map(build_when_clause, entities))} END)"
    )
    return matched.selectExpr(
        *listing.columns, "_of.domain", "_of.entity", "file_date", release_key
    )


def data_files(listing: DataFrame, *entities: Entity) -> DataFrame:
    """Return files whose full path matches an entity, adding ``domain``, ``entity``, ``file_date`` and ``load_id``.

    ``release_key`` is the join key between a data file and its marker. It is null if no marker is required.
    """
    return _match_entity_files(listing, entities, None).withColumn(
        "load_id", F.concat("file_date", F.lit("000000"))
    )


def marker_files(listing: DataFrame, *entities: Entity) -> DataFrame:
    """Return the ``file_path`` and ``release_key`` of each marker file, for entities that use markers."""
    markers = _match_entity_files(listing, entities, MARKER_EXTENSION)
    return markers.where("release_key IS NOT NULL").select("file_path", "release_key")


def with_readiness(listing: DataFrame, *entities: Entity) -> DataFrame:
    """Return the data files with a ``ready`` flag, true if the file has a matching marker or does not need one."""
    files = data_files(listing, *entities)
    marker_entities = [entity for entity in entities if entity.files.markers != "none"]
    if not marker_entities:
        return files.withColumn("ready", F.lit(True))
    flagged = add_match_flag(
        files, marker_files(listing, *marker_entities), ["release_key"], "ready"
    )
    return flagged.withColumn("ready", F.expr("ready OR release_key IS NULL"))


def find_unlandable_files(listing: DataFrame, *entities: Entity) -> DataFrame:
    """Return the files that landing would skip, with a ``cause`` of unreleased, orphaned_marker or stray_name."""
    paths = listing.select("file_path", "modified_at")
    files = with_readiness(paths, *entities)
    markers = add_match_flag(
        marker_files(paths, *entities),
        data_files(paths, *entities),
        ["release_key"],
        "used",
    )
    classified = files.selectExpr(
        "file_path", "IF(ready, '', 'unreleased') AS cause"
    ).union(markers.selectExpr("file_path", "IF(used, '', 'orphaned_marker')"))
    return (
        paths.join(classified, "file_path", "left")
        .fillna("stray_name", "cause")
        .where("cause != ''")
    )


def scan_ready_files(listing: DataFrame, *entities: Entity) -> DataFrame:
    """Return the data files that are ready to land."""
    return with_readiness(listing, *entities).where("ready").drop("ready")
