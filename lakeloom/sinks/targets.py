"""Write staged loads to a warehouse table using its configured schema and write mode.

Tables always store each row's load ID, even when it is not exposed to readers. A new load therefore only adds a
directory, and a corrected load can replace its earlier rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeloom.functions.text import quote_name
from lakeloom.functions.times import load_time
from lakeloom.lake.key_bounds import KeyBounds, LoadBounds
from lakeloom.lake.tables import Table
from lakeloom.operators.joins import join_lookup, anti_join
from lakeloom.operators.lineage import AUDIT_COLUMNS, add_audit_columns
from lakeloom.operators.merge import keep_latest_load_per_key, upsert_by_key
from lakeloom.operators.quality import profile_widths
from lakeloom.operators.ranking import latest_per_key, sort_keys
from lakeloom.operators.shaping import (
    apply_column_mapping,
    cast_typed,
    select_ordered,
    stringify_columns,
    union_feeds,
)
from lakeloom.session import materialize
from lakeloom.settings import ColumnMapping, Entity, Target
from lakeloom.sinks.tables import delete_and_insert, reload_stage_table
from lakeloom.sources.loads import loads_condition, scan_loads

_KEY_RANGE = "_key_range"


class _TargetRows(NamedTuple):
    """Rows conformed to the target schema, with ``load_id`` retained, and the target's declared column names."""

    rows: DataFrame
    columns: list[str]


def _apply_column_mapping(df: DataFrame, target: Target) -> _TargetRows:
    maps_load_id = any(
        entry.target == "load_id" and entry.is_active for entry in target.mapping
    )
    lineage_mapping = (
        [] if maps_load_id else [ColumnMapping("load_id", source="load_id")]
    )
    mapped_df = apply_column_mapping(df, [*target.mapping, *lineage_mapping])
    return _TargetRows(
        mapped_df,
        [name for name in mapped_df.columns if maps_load_id or name != "load_id"],
    )


def _cast_to_target_schema(df: DataFrame, target: Target) -> _TargetRows:
    schema = StructType.fromDDL(target.columns)
    columns = list(schema.names)
    df = df.withColumns(
        {name: F.expr(expression) for name, expression in target.expressions.items()}
    )
    return _TargetRows(
        cast_typed(
            df, schema if "load_id" in columns else schema.add("load_id", StringType())
        ),
        columns,
    )


def _conform_to_target(df: DataFrame, target: Target) -> _TargetRows:
    if target.mapping:
        df, columns = _apply_column_mapping(df, target)
    elif target.columns:
        df, columns = _cast_to_target_schema(df, target)
    else:
        df = stringify_columns(df, keep=target.version)
        columns = [
            name for name in df.columns if target.keep_load_id or name != "load_id"
        ]
    if target.audit_user:
        df = add_audit_columns(df, load_time(F.col("load_id")), target.audit_user)
        columns = list(dict.fromkeys([*columns, *AUDIT_COLUMNS]))
    return _TargetRows(df, columns)


def _deduplicate_by_merge_order(df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate by primary key if the entity is an upsert with a merge order. Rows with a null key are kept."""
    if not (entity.target.mode == "upsert" and entity.merge_order):
        return df
    has_key = F.expr(
        " AND ".join(
            f"{quote_name(key)} IS NOT NULL" for key in entity.need("primary_keys")
        )
    )
    order_by = [F.desc("load_id"), *sort_keys(entity.merge_order)]
    return latest_per_key(df.filter(has_key), entity.primary_keys, order_by).union(
        df.filter(~has_key)
    )


def _infer_column_types(
    existing_types: dict[str, str], df: DataFrame, target: Target
) -> dict[str, str]:
    """Extend ``existing_types`` with the new columns in ``df``. Untyped text is sized to fit; widths never shrink."""
    if target.mapping or target.columns or target.audit_user:
        return existing_types | dict(df.dtypes) | existing_types

    def fits_existing_type(name: str, max_length: int | None) -> bool:
        width_match = re.fullmatch(r"varchar\(([0-9]+)\)", existing_types.get(name, ""))
        return name in existing_types and (
            not width_match or (max_length or 0) <= int(width_match[1])
        )

    widths = profile_widths(df).collect()
    dtypes = dict(df.dtypes)
    return existing_types | {
        name: (
            required_type.replace("varchar(max)", "string")
            if dtypes[name] == "string"
            else dtypes[name]
        )
        for name, _, max_length, required_type in widths
        if not fits_existing_type(name, max_length)
    }


def _partition_columns(table: Table, target: Target) -> list[str]:
    if table.exists():
        return table.state().partition_by
    if target.partition_by:
        return [target.partition_by]
    return ["load_id"] if target.mode == "append" else ["load_id", _KEY_RANGE]


def _assign_key_ranges(df: DataFrame, target: Target, row_count: int) -> DataFrame:
    """Range-partition loads by key, so that updating a key rewrites one range rather than the whole load."""
    num_ranges = max(1, math.ceil(row_count / target.range_rows))
    partitioned_df = df.repartitionByRange(
        num_ranges, "load_id", *map(quote_name, target.keys)
    )
    return partitioned_df.withColumn(_KEY_RANGE, F.spark_partition_id())


def _repartition_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rebalance by partition columns after a shuffle by key, so that not every task writes to every partition."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _existing_loads_condition(table: Table, load_ids: list[str]) -> str:
    """Build a SQL predicate for existing rows from these loads. Nothing matches if the table lacks ``load_id``."""
    return loads_condition(load_ids if "load_id" in table.state().stored else ())


def _is_partitioned_by_load(table: Table) -> bool:
    return table.state().partition_by[:1] == ["load_id"]


def _read_existing_loads(table: Table, load_ids: list[str]) -> DataFrame | None:
    """Read existing rows from these loads, or return ``None`` if the table metadata shows there are none."""
    state = table.state()
    if min(load_ids) > (state.last_load or "") or (
        _is_partitioned_by_load(table) and not state.slots_of(load_ids)
    ):
        return None
    return table.read(
        load_ids if _is_partitioned_by_load(table) else None, undeclared=True
    ).filter(_existing_loads_condition(table, load_ids))


def append_loads(
    table: Table, target: Target, df: DataFrame, load_ids: list[str]
) -> None:
    """Run the target's cleanup and append these loads, replacing any rows previously written for them."""
    if target.truncates:
        table.replace(df, last_load=max(load_ids))
    elif _is_partitioned_by_load(table) and not target.cleanup:
        table.replace(df, load_ids, last_load=max(load_ids))
    else:
        delete_condition = f"{_existing_loads_condition(table, load_ids)} OR ({target.cleanup or 'false'})"
        delete_and_insert(table, delete_condition, df, max(load_ids))


def upsert_loads(
    table: Table,
    keys_df: DataFrame,
    df: DataFrame,
    load_ids: list[str],
    *fallback_dfs: DataFrame,
) -> None:
    """Replace existing rows matching the staged ``keys_df`` with these loads' rows, and insert ``fallback_dfs``.

    Partitions are pruned using the table's key bounds, without being opened or listed. The key columns of the
    remaining partitions are scanned for matches, and only the affected partitions are rewritten.
    """
    bounds = KeyBounds(table, keys_df.columns)
    reload_condition = _existing_loads_condition(table, load_ids)
    candidates_df = table.read(bounds.partitions_for(keys_df), undeclared=True)
    superseded_df = join_lookup(
        candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
    )
    if _is_partitioned_by_load(table):
        affected_partitions = {
            *table.partitions_of(superseded_df, *fallback_dfs),
            *load_ids,
        }
    else:
        affected_partitions = table.partitions_of(
            superseded_df,
            df,
            *fallback_dfs,
            *filter(None, [_read_existing_loads(table, load_ids)]),
        )
    existing_df = table.read(affected_partitions, undeclared=True).filter(
        f"({reload_condition}) IS NOT TRUE"
    )
    updates_df = select_ordered(union_feeds([df, *fallback_dfs]), existing_df.columns)
    merged_df = _repartition_for_write(
        upsert_by_key(existing_df, updates_df, keys_df.columns, keys_df),
        table.state().partition_by,
    )
    with bounds.following(affected_partitions):
        table.replace(merged_df, affected_partitions, last_load=max(load_ids))


def _resolve_key_conflicts(df: DataFrame, target: Target) -> DataFrame:
    """Keep each key's rows from its latest load in upsert mode; otherwise keep each non-null key's latest version."""
    if target.mode == "upsert":
        return keep_latest_load_per_key(df, target.keys)
    order_by = [
        F.col(quote_name(name)).desc_nulls_last()
        for name in (*target.version, "load_id")
    ]
    return latest_per_key(df.dropna(subset=list(target.keys)), target.keys, order_by)


def _scan_candidate_loads(
    table: Table, target: Target, loads_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Filter to loads whose bounds cover a key in ``keys_df``. Loads without bounds are read once to compute them."""
    bounds = LoadBounds(table, target.keys)
    bounds.add(
        _conform_to_target(
            loads_df.filter(~F.expr(loads_condition(bounds.measured()))), target
        ).rows
    )
    return loads_df.filter(loads_condition(bounds.loads_for(keys_df)))


def _find_fallback_rows(
    table: Table,
    entity: Entity,
    source_df: DataFrame,
    df: DataFrame,
    load_ids: list[str],
) -> list[DataFrame]:
    """Find rows in other loads, if any, for keys whose existing rows are missing from these corrected loads."""
    target = entity.target
    join_keys = [*entity.target.keys, *entity.target.version, "load_id"]
    if (
        target.latest_only
        or (existing_df := _read_existing_loads(table, load_ids)) is None
    ):
        return []
    removed_keys_df = materialize(
        anti_join(existing_df.select(*join_keys), df, join_keys)
        .select(*target.keys)
        .dropna()
    )
    if removed_keys_df.isEmpty():
        return []
    other_loads_df = scan_loads(source_df, through=table.state().last_load).filter(
        ~F.expr(loads_condition(load_ids))
    )
    candidates_df = _deduplicate_by_merge_order(
        _scan_candidate_loads(table, target, other_loads_df, removed_keys_df), entity
    )
    fallback_df = join_lookup(
        _conform_to_target(candidates_df, target).rows,
        removed_keys_df,
        target.keys,
        "left_semi",
    )
    return [materialize(fallback_df.withColumn(_KEY_RANGE, F.lit(0)))]


def merge_loads(
    table: Table,
    entity: Entity,
    source_df: DataFrame,
    df: DataFrame,
    load_ids: list[str],
) -> None:
    """Resolve key conflicts between ``df``, which may be stale, and existing rows, then upsert the latest rows.

    A late or corrected load therefore affects only its own keys, and subsequent loads do not need to be replayed.
    """
    target = entity.target
    in_batch = F.expr(loads_condition(load_ids))
    df = materialize(df)
    LoadBounds(table, target.keys).forget(load_ids)
    candidates_df = table.read(
        KeyBounds(table, target.keys).partitions_for(df), undeclared=True
    ).filter(~in_batch)
    matched_df = join_lookup(candidates_df, df, target.keys, "left_semi").select(
        *target.keys, *target.version, "load_id"
    )
    conflicting_dfs = [
        matched_df.withColumn("_is_stored", F.lit(True)),
        *_find_fallback_rows(table, entity, source_df, df, load_ids),
    ]
    updates_df = materialize(
        _resolve_key_conflicts(union_feeds([df, *conflicting_dfs]), target).filter(
            "_is_stored IS NULL"
        )
    )
    upsert_loads(
        table,
        updates_df.select(*target.keys),
        updates_df.filter(in_batch),
        load_ids,
        updates_df.filter(~in_batch),
    )


def write_target(
    table: Table,
    stage_table: Table,
    entity: Entity,
    source_df: DataFrame,
    load_row_counts: Mapping[str, int],
) -> None:
    """Conform the given loads of ``source_df`` to the target schema, and create or update the entity's table.

    ``stage_table`` is used only with a column mapping. New columns are added to the table, columns missing from the
    loads are filled with nulls, and untyped text tables infer their column widths from the data.
    """
    target = entity.target
    load_ids = list(load_row_counts)
    batch_df = _deduplicate_by_merge_order(scan_loads(source_df, load_ids), entity)
    if target.mapping:
        reload_stage_table(stage_table, batch_df)
        batch_df = stage_table.read()
    staged_df, columns = _conform_to_target(batch_df, target)
    may_have_conflicts = target.mode == "replicate" or (
        target.mode == "upsert" and not entity.merge_order and len(load_row_counts) > 1
    )
    df = _resolve_key_conflicts(staged_df, target) if may_have_conflicts else staged_df
    partition_by = _partition_columns(table, target)
    if _KEY_RANGE in partition_by:
        df = _assign_key_ranges(df, target, sum(load_row_counts.values()))

    existing_types = table.state().declared if table.exists() else {}
    declared_types = _infer_column_types(
        existing_types, select_ordered(staged_df, columns), target
    )
    if not table.exists():
        df = (
            _repartition_for_write(df, partition_by)
            if target.keys and target.partition_by
            else df
        )
        latest_load_id = max(load_ids, default=None)
        table.create(
            df,
            *partition_by,
            declared=declared_types,
            last_load=latest_load_id,
            hidden=target.deleted or "false",
        )
        if target.mode != "append":
            KeyBounds(table, target.keys).rebuild()
        return
    if declared_types != existing_types:
        table.redeclare(declared_types)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in table.state().stored.items()
        if name not in df.columns
    }
    df = df.withColumns(missing_columns)
    if target.mode == "append":
        append_loads(table, target, df, load_ids)
    elif target.mode == "upsert" and min(load_ids) > (table.state().last_load or ""):
        upsert_loads(table, staged_df.select(*target.keys), df, load_ids)
    else:
        merge_loads(table, entity, source_df, df, load_ids)
