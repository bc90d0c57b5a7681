"""Table-level write operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import SettingsError
from lakeloom.lake.tables import Table
from lakeloom.operators.merge import replace_where
from lakeloom.operators.shaping import select_ordered, stringify_columns
from lakeloom.session import run_concurrently, materialize


def full_refresh(table: Table, source_df: DataFrame) -> None:
    """Replace all rows with ``source_df``, matching columns by name and preserving the table definition."""
    table.replace(select_ordered(source_df, list(table.state().stored)))


def delete_and_insert(
    table: Table, condition: str, df: DataFrame, last_load: str | None = None
) -> None:
    """Atomically delete the rows matching the SQL condition and insert ``df``.

    Only partitions with deleted or inserted rows are rewritten.
    """
    df = select_ordered(df, list(table.state().stored))
    affected = table.partitions_of(table.read(undeclared=True).filter(condition), df)
    table.replace(
        replace_where(table.read(affected, undeclared=True), condition, df),
        affected,
        last_load=last_load,
    )


def merge_into(
    table: Table, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Merge ``df`` with the existing rows of the affected partitions, and return those partitions.

    Intended for tables where keys never move between partitions. Idempotent if ``merge`` ignores duplicates.
    """
    updates_df = materialize(merge(df))
    if affected := table.partitions_of(updates_df):
        merged_df = merge(table.read(affected).unionByName(updates_df))
        table.replace(
            merged_df.hint("rebalance", *table.state().partition_by), affected
        )
    return affected


def reload_stage_table(table: Table, df: DataFrame) -> str:
    """Overwrite a staging table with ``df`` as strings. Return the action: ``create``, ``rebuild`` or ``reuse``."""
    exists = table.exists()
    if exists and set(table.columns()) == set(df.columns):
        table.replace(df)
        return "reuse"
    table.create(stringify_columns(df))
    return "rebuild" if exists else "create"


def snapshot_tables(
    spark: SparkSession, names: Sequence[str], suffix: str
) -> list[str]:
    """Copy catalog tables to independent snapshots named with ``suffix``. Fail before copying if any already exists."""
    if existing := [
        name + suffix for name in names if spark.catalog.tableExists(name + suffix)
    ]:
        raise SettingsError(f"Refusing to overwrite the snapshots {existing}")
    run_concurrently(
        spark,
        lambda name: spark.table(name).write.saveAsTable(name + suffix, "parquet"),
        names,
    )
    return [name + suffix for name in names]
