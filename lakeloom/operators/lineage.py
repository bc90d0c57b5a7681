"""Key, lineage and audit columns that identify a row, its source and the run that wrote it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.context import RunContext
from lakeloom.functions.text import empty_to_null
from lakeloom.operators.flatten import add_constants
from lakeloom.settings import Entity

AUDIT_COLUMNS = ("insert_dt", "insert_user", "update_dt", "update_user")


def derive_load_id(path: Column) -> Column:
    """Extract the load ID from the innermost folder named ``<id>`` or ``<key>=<id>``, or null if there is none."""
    return empty_to_null(F.regexp_extract(path, r"\A.*[/=]([0-9]{14})/", 1))


def source_lineage(landed_path: Column, source_folder: str) -> Column:
    """Reconstruct a landed file's original path in its source folder."""
    return F.concat(F.lit(f"{source_folder}/"), F.substring_index(landed_path, "/", -1))


def hash_key(keys: Sequence[str], safe: bool = False) -> Column:
    """Return the SHA-256 hash of a business key, or the string ``null`` if there are no key columns.

    Existing keys concatenate the columns without a separator, so ('1', '23') collides with ('12', '3') and any null
    yields null. ``safe`` hashes a JSON array instead, which avoids both problems but does not match existing keys.
    """
    if not keys:
        return F.lit("null")
    parts = [F.col(key).cast("string") for key in keys]
    return F.sha2(F.to_json(F.array(*parts)) if safe else F.concat(*parts), 256)


def add_record_id(df: DataFrame) -> DataFrame:
    return df.withColumn("sys_record_id", F.expr("uuid()"))


def add_hash_key(df: DataFrame, keys: Sequence[str], safe: bool = False) -> DataFrame:
    return df.withColumn("sys_primary_key", hash_key(keys, safe))


def add_system_columns(df: DataFrame, entity: Entity, run: RunContext) -> DataFrame:
    """Add metadata columns for the enrichment run, source system and country."""
    return add_constants(
        df,
        {
            "sys_created_dt": run.utc_text,
            "sys_created_by": run.job_name,
            "sys_created_id": run.run_id,
            "sys_data_source": f"{entity.source_system}_{entity.country}",
            "sys_tenant": entity.country,
            "sys_delete_flag": "0",
            "sys_src_modified_dt": run.utc_text,
        },
    )


def add_audit_columns(df: DataFrame, timestamp: Column, user: str) -> DataFrame:
    """Set all four audit columns. An upsert reinserts the row, so it also resets the insert columns."""
    return df.withColumns(
        {
            "insert_dt": timestamp,
            "insert_user": F.lit(user),
            "update_dt": timestamp,
            "update_user": F.lit(user),
        }
    )


def find_key_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find hash keys shared by multiple business keys.

    Colliding keys are different splits of the same string, so that string's length bounds each collected list.
    """
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return (
        add_hash_key(key_counts, keys)
        .groupBy("sys_primary_key")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("row_count").alias("row_count"),
            F.array_join(
                F.sort_array(F.collect_list(F.concat_ws("|", *keys))), ","
            ).alias("key_list"),
        )
        .filter("key_count > 1")
    )
