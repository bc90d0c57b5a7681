"""Upserts, conditional overwrites and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import quote_name
from lakeloom.operators.joins import join_lookup, anti_join


def upsert_by_key(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    staged_keys: DataFrame | None = None,
) -> DataFrame:
    """Drop target rows that match a staged key and append all staged rows. Staged duplicates and null keys are kept.

    ``staged_keys`` is an optional DataFrame with the same keys that is cheaper to recompute than ``staged``.
    """
    return anti_join(
        target, staged if staged_keys is None else staged_keys, keys
    ).unionByName(staged)


def keep_latest_load_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows from each key's latest load, as if the loads had been upserted in order.

    Rows with a null key are kept from every load. This allows any number of pending loads to be applied
    with a single rewrite of the target.
    """
    load_ranges = df.groupBy(*keys).agg(
        F.min("load_id").alias("_first_load"), F.max("load_id").alias("_last_load")
    )
    reloaded_keys = load_ranges.filter("_first_load != _last_load").drop("_first_load")
    return (
        join_lookup(df, reloaded_keys, keys)
        .filter("_last_load IS NULL OR load_id = _last_load")
        .drop("_last_load")
    )


def replace_where(target: DataFrame, condition: str, source: DataFrame) -> DataFrame:
    """Drop target rows that match the SQL condition and append ``source``. Rows where it evaluates to null are kept."""
    return target.filter(~F.expr(condition).eqNullSafe(True)).unionByName(source)


def detect_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows of ``current`` that ``held``, which has one row per key, does not have exactly so. Null equals null.

    ``action`` is ``insert`` for a key that is not held and ``update`` for one that is.
    """
    row_struct = F.struct(*map(quote_name, source.columns))
    joined = join_lookup(
        source, target.select(*map(quote_name, keys), row_struct.alias("_held")), keys
    )
    action = F.when(F.isnull("_held"), "insert").otherwise("update")
    return (
        joined.filter(~row_struct.eqNullSafe(F.col("_held")))
        .withColumn("action", action)
        .drop("_held")
    )
