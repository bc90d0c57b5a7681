"""Jobs that store complete feed records, infer their schemas and detect schema drift."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.datasets import create_job_lake, read_table
from lakeloom.jobs.feeds.entities import ALL_FEEDS
from lakeloom.lake.layout import Lake
from lakeloom.operators.drift import detect_schema_drift, profile_keys
from lakeloom.operators.shaping import union_feeds
from lakeloom.plans.ingest import read_flat_records
from lakeloom.plans.land_api import land_responses
from lakeloom.plans.raw import promote_to_raw
from lakeloom.session import run_concurrently, materialize
from lakeloom.settings import Entity
from lakeloom.sources.api import UNASSIGNED_ENTITY, explode_json_records, whole_record
from lakeloom.sources.loads import read_parquet_or_empty

# Schemaless versions of the feeds, plus a catch-all for other endpoints. A separate domain isolates them from
# the flattened rows of the same feeds.
SCHEMALESS_FEEDS = tuple(
    Entity(
        "crm_records",
        feed.name,
        "api",
        api=replace(feed.api, record_schema=None),
        soft_fail=True,
    )
    for feed in (*ALL_FEEDS, UNASSIGNED_ENTITY)
)


def discover_feed_schemas(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store complete records in the raw layer and report added keys, removed keys and type changes per load."""
    lake = lake or create_job_lake(spark, "discover")
    landed_loads = land_responses(
        lake, SCHEMALESS_FEEDS, read_table(spark, data_dir, "api_pages")
    )

    def promote_feed(feed: Entity) -> DataFrame:
        load_ids = [load_id for name, load_id in landed_loads if name == feed.name]
        records_df = read_flat_records(lake, feed, load_ids)
        if load_ids:
            promote_to_raw(lake, feed, records_df, load_ids)
        return read_parquet_or_empty(spark, lake.raw(feed), records_df.schema)

    raw_df = union_feeds(run_concurrently(spark, promote_feed, SCHEMALESS_FEEDS))
    return detect_schema_drift(
        materialize(profile_keys(raw_df, "endpoint")), "endpoint"
    )


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema from all records of each endpoint, as a basis for an entity's ``record_schema``.

    Keys whose values have no common type are reported as ``VARIANT`` and are best declared as strings.
    """
    records_df = explode_json_records(
        read_table(spark, data_dir, "api_pages"), ALL_FEEDS
    )
    schema = F.schema_of_variant_agg(whole_record(F.col("record")))
    return records_df.groupBy("endpoint").agg(
        F.count("*").alias("record_count"), schema.alias("record_schema")
    )
