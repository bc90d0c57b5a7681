"""Jobs that validate, enrich, merge and load the staged comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.comments import entities
from lakeloom.jobs.datasets import SCHEMAS, create_job_lake, read_table
from lakeloom.lake.layout import Lake
from lakeloom.operators.lineage import find_key_collisions, hash_key
from lakeloom.operators.loads import describe_loads, get_last_success_offset
from lakeloom.operators.quality import profile_widths, count_rule_failures
from lakeloom.operators.ranking import latest_per_key, sort_keys
from lakeloom.plans.enriched import promote_to_enriched
from lakeloom.plans.loading import (
    load_skipped,
    load_target,
    read_target,
    rerun_load,
    get_succeeded_loads,
)
from lakeloom.sources.loads import read_parquet_or_empty
from lakeloom.streaming.batches import watch_parquet
from lakeloom.streaming.loads import stream_loads

AUTHOR_KEY = ("content_id", "user_id")


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_loads")


def enrich_loads(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Enrich every load and return the keys and system columns of the valid rows."""
    lake = lake or create_job_lake(spark, "enrich")
    enriched_df, _ = promote_to_enriched(
        lake, entities.COMMENTS, _read_comments(spark, data_dir)
    )
    return enriched_df.select(
        "id", "content_id", "load_id", enriched_df.colRegex("`sys_.*`")
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate every load and return the quarantined rows, each with all of its failed rules."""
    lake = lake or create_job_lake(spark, "audit")
    _, quarantined_df = promote_to_enriched(
        lake, entities.AUDITED_COMMENTS, _read_comments(spark, data_dir)
    )
    return quarantined_df.select(
        "id",
        "user_id",
        "likes",
        "review_status",
        "created_at",
        "updated_at",
        "load_id",
        "failed_rules",
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load and data quality rule, count the failing rows and the rows that fail only that rule."""
    return count_rule_failures(
        _read_comments(spark, data_dir), entities.AUDITED_COMMENTS.rules
    )


def load_mapped_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the comment mart using its column mapping and return it."""
    lake = lake or create_job_lake(spark, "load_mapped")
    load_target(lake, entities.MAPPED_COMMENTS, _read_comments(spark, data_dir))
    return read_target(lake, entities.MAPPED_COMMENTS.target)


def upsert_typed_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the typed comment table and return it. The large historical load is committed before the daily loads."""
    lake = lake or create_job_lake(spark, "upsert")
    comments_df = _read_comments(spark, data_dir)
    (historical_load_id,) = comments_df.agg(F.min("load_id")).first()
    load_target(lake, entities.TYPED_COMMENTS, comments_df, through=historical_load_id)
    load_target(lake, entities.TYPED_COMMENTS, comments_df)
    return read_target(lake, entities.TYPED_COMMENTS.target).drop("load_id")


def append_comments(lake: Lake, comments_df: DataFrame) -> DataFrame:
    """Append pending loads to the comment table and return a per-load summary, flagging new loads as ``appended``."""
    appended_load_ids = list(load_target(lake, entities.COMMENTS, comments_df))
    load_summary_df = describe_loads(read_target(lake, entities.COMMENTS.target), "id")
    return load_summary_df.withColumn(
        "appended", F.col("load_id").isin(appended_load_ids)
    )


def backfill_comments(lake: Lake, comments_df: DataFrame) -> DataFrame:
    """Backfill loads skipped by the offset. Return the table with the added load count and resulting ledger offset."""
    target = entities.COMMENTS_WITHOUT_LOAD_ID.target
    loads_before = get_succeeded_loads(lake, target)
    load_skipped(lake, entities.COMMENTS_WITHOUT_LOAD_ID, comments_df)
    loads_after = get_succeeded_loads(lake, target)
    added_count = F.lit(len(loads_after) - len(loads_before))
    offset = F.lit(max(loads_after, default=None))
    ledger_columns = {
        "loads_added": added_count.cast("long"),
        "offset_after": offset.cast("string"),
    }
    return read_target(lake, target).withColumns(ledger_columns)


def replace_comments(lake: Lake, comments_df: DataFrame) -> DataFrame:
    """Overwrite the comment table with only the latest pending load and return it."""
    load_target(lake, entities.RESENT_COMMENTS, comments_df)
    return read_target(lake, entities.RESENT_COMMENTS.target)


def repair_comment_load(lake: Lake, load_id: str) -> None:
    """Remove exact duplicates and rows with a null id from one raw load."""
    rerun_load(
        lake.spark,
        lake.raw(entities.COMMENTS),
        load_id,
        lambda df: df.dropna(subset="id").distinct(),
    )


def stream_comment_loads(
    lake: Lake, source_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Stream the loads arriving in ``source_dir`` into the streamed comments table and return that table."""
    schema = SCHEMAS["comment_loads"]
    target_path = lake.path("current", entities.STREAMED_COMMENTS.name)
    stream_loads(
        lake,
        entities.STREAMED_COMMENTS,
        watch_parquet(lake, source_dir, schema),
        target_path,
        trigger_interval,
    )
    return read_parquet_or_empty(lake.spark, target_path, schema).drop("batch_id")


def merge_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate comments across all loads using the configured sort order, adding the merged row count per key."""
    keys = list(entities.MERGED_COMMENTS.primary_keys)
    merge_order = entities.MERGED_COMMENTS.merge_order
    comments_df = _read_comments(spark, data_dir).select(
        *keys, *(ordering.column for ordering in merge_order)
    )
    counts_df = comments_df.groupBy(*keys).agg(F.count("*").alias("merged_rows"))
    return latest_per_key(comments_df, keys, sort_keys(merge_order)).join(
        counts_df, keys
    )


def profile_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the varchar type that each comment column needs in a new warehouse table."""
    return profile_widths(_read_comments(spark, data_dir).drop("load_id"))


def hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct (content_id, user_id) pairs that collide on the stored hash key."""
    return find_key_collisions(_read_comments(spark, data_dir), AUTHOR_KEY)


def safe_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (content_id, user_id) pair with its stored hash key and a collision-free replacement."""
    pairs_df = _read_comments(spark, data_dir).select(*AUTHOR_KEY).distinct()
    return pairs_df.withColumns(
        {
            "stored_key": hash_key(AUTHOR_KEY),
            "safe_key": hash_key(AUTHOR_KEY, safe=True),
        }
    )


def last_success_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's restart offset and the number of failed loads left pending or skipped."""
    return get_last_success_offset(read_table(spark, data_dir, "load_ledger"))
