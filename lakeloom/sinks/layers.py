"""Idempotent load writers. Rerunning a load overwrites only that load, and rows are counted during the write."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter

from lakeloom.context import check_load_id
from lakeloom.lake import storage
from lakeloom.operators.loads import LoadRowCounter, write_and_count
from lakeloom.sources.loads import load_folder, record_column_metadata, read_loads

RECORDS_PER_JSON_FILE = 10_000
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class WriteResult[Size](NamedTuple):
    """The written data, read back from storage, and its row count (total or per load)."""

    rows: DataFrame
    size: Size


def write_landing(
    df: DataFrame, path: str, num_files: int | None = None
) -> WriteResult[int]:
    """Overwrite a load's directory with Parquet, writing exactly ``num_files`` part files if specified."""
    row_count = write_and_count(
        df.repartition(num_files) if num_files else df,
        lambda out_df: out_df.write.parquet(path, "overwrite"),
    )
    return WriteResult(df.sparkSession.read.schema(df.schema).parquet(path), row_count)


def _json_writer(
    df: DataFrame, overwrite_mode: str, *partition_columns: str
) -> DataFrameWriter:
    options = {
        "maxRecordsPerFile": RECORDS_PER_JSON_FILE,
        "partitionOverwriteMode": overwrite_mode,
        **_JSON_OPTIONS,
    }
    return (
        df.write.format("json")
        .mode("overwrite")
        .options(**options)
        .partitionBy(*partition_columns)
    )


def write_json_chunks(
    df: DataFrame, path: str, *partition_columns: str
) -> WriteResult[int]:
    """Overwrite an entire directory with JSON Lines files."""
    row_count = write_and_count(
        df, lambda out_df: _json_writer(out_df, "static", *partition_columns).save(path)
    )
    return WriteResult(
        df.sparkSession.read.options(**_JSON_OPTIONS).json(path, df.schema), row_count
    )


def replace_json_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    partitions: Collection[tuple[str, ...]],
) -> Counter[tuple[str, ...]]:
    """Overwrite the given JSON partitions with ``df`` and return the row count of each.

    Partitions with no rows in ``df`` are truncated. ``df`` may read from the partitions being replaced.
    """
    row_counter = LoadRowCounter(df, *partition_columns)
    _json_writer(row_counter.rows, "dynamic", *partition_columns).save(path)
    written_counts = row_counter.loads()
    row_counts = Counter(
        {tuple(values): written_counts["/".join(values)] for values in partitions}
    )
    for values, row_count in row_counts.items():
        partition_path = "/".join(
            [path, *map("=".join, zip(partition_columns, values))]
        )
        if not row_count and storage.list_files(partition_path):
            _json_writer(df.drop(*partition_columns).filter("false"), "static").save(
                partition_path
            )
    return row_counts


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the Parquet partitions present in ``df``. Nothing is committed until all tasks succeed."""
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    )
    writer.parquet(path, mode="overwrite")


def write_empty_load(template_df: DataFrame, path: str, load_id: str) -> None:
    """Write an empty load partition with the schema of ``template_df``, since a partitioned write would skip it."""
    template_df.drop("load_id").filter("false").write.parquet(
        f"{path}/load_id={check_load_id(load_id)}", mode="overwrite"
    )


def clear_loads(template_df: DataFrame, path: str, load_ids: Collection[str]) -> None:
    """Truncate any existing partitions for the given load IDs."""
    for load_id in load_ids:
        if storage.list_files(load_folder(path, load_id)):
            write_empty_load(template_df, path, load_id)


def write_load_partition(
    df: DataFrame, path: str, load_ids: Collection[str] = ()
) -> WriteResult[Counter[str]]:
    """Overwrite the load partitions present in ``df`` and truncate any others listed in ``load_ids``.

    ``df`` may be derived from the data at ``path``.
    """
    row_counter = LoadRowCounter(df, "load_id")
    overwrite_partitions(row_counter.rows, path, "load_id")
    record_column_metadata(path, df.schema)
    row_counts = row_counter.loads()
    clear_loads(df, path, set(load_ids) - set(row_counts))
    return WriteResult(
        read_loads(df.sparkSession, path, df.schema, row_counts), row_counts
    )
