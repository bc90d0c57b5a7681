"""Profile the keys of schemaless records and detect schema drift between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.functions.variants import extract_key_paths
from lakeloom.operators.joins import join_lookup


def profile_keys(df: DataFrame, feed: str, variant_col: str = "record") -> DataFrame:
    """Compute a variant column's ``record_count`` and sorted ``json_types`` per ``feed``, load and ``key_path``.

    The row with a null path holds the load's total record count. Paths are deduplicated within each record, so only
    partial counts are shuffled, regardless of how many records a load or key has.
    """
    paths = df.select(
        feed,
        "load_id",
        prevent_filter_pushdown(extract_key_paths(F.col(variant_col))).alias("paths"),
    )
    markers = "transform(array_append(array_distinct(paths.path), NULL), path -> struct(path, string(NULL) AS json_type))"
    exploded = paths.selectExpr(
        feed,
        "load_id",
        f"inline_outer(concat(paths, {markers})) AS (key_path, json_type)",
    )
    return (
        exploded.groupBy(feed, "load_id", "key_path", "json_type")
        .count()
        .groupBy(feed, "load_id", "key_path")
        .agg(
            F.sum(F.when(F.isnull("json_type"), F.col("count"))).alias("record_count"),
            F.array_join(F.sort_array(F.collect_list("json_type")), ",").alias(
                "json_types"
            ),
        )
    )


def detect_schema_drift(profile: DataFrame, feed: str) -> DataFrame:
    """Compare each path in a persisted :func:`profile_keys` result with the feed's previous load.

    Adds a ``drift`` column of ``added``, ``retyped`` or ``same``. A path found only in the previous load is
    reported as ``removed``, with a zero record count and no types.
    """
    next_load_id = F.lead("load_id").over(Window.partitionBy(feed).orderBy("load_id"))
    loads = profile.filter("key_path IS NULL").select(
        feed, "load_id", next_load_id.alias("next_load")
    )
    paths = profile.filter("key_path IS NOT NULL")
    previous_paths = join_lookup(
        paths, loads.dropna(subset="next_load"), [feed, "load_id"], "inner"
    ).selectExpr(
        feed, "next_load AS load_id", "key_path", "json_types AS earlier_types"
    )
    return paths.join(previous_paths, [feed, "load_id", "key_path"], "full").selectExpr(
        feed,
        "load_id",
        "key_path",
        "coalesce(record_count, 0) AS record_count",
        "coalesce(json_types, '') AS json_types",
        """CASE WHEN earlier_types IS NULL THEN 'added' WHEN json_types IS NULL THEN 'removed'
                WHEN json_types != earlier_types THEN 'retyped' ELSE 'same' END AS drift""",
    )
