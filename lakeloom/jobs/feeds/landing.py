"""Jobs that land paginated API listings and load call-centre records into their target tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.casts import parse_time
from lakeloom.functions.text import empty_to_null
from lakeloom.functions.urls import build_recording_name
from lakeloom.jobs.datasets import QUARTER_CLOSE, SCHEMAS, create_job_lake, read_table
from lakeloom.jobs.feeds.entities import (
    ALL_FEEDS,
    CALL_HISTORY_START,
    CALLS,
    REP_REQUEST_KEYS,
    WINDOW_KEYS,
    build_api_feeds,
    build_rep_feeds,
)
from lakeloom.jobs.feeds.flatten import call_rule, feed_records
from lakeloom.lake.layout import Lake
from lakeloom.operators.joins import join_lookup
from lakeloom.operators.loads import high_water_mark
from lakeloom.operators.periods import HistoryRange, midnight
from lakeloom.operators.ranking import add_running_totals
from lakeloom.plans.ingest import promote_to_model, read_flat_records
from lakeloom.plans.land_api import (
    summarize_slices,
    land_history,
    land_listings,
    land_responses,
    read_landed_json,
)
from lakeloom.plans.loading import read_target
from lakeloom.plans.pull_api import pull_entities
from lakeloom.session import materialize
from lakeloom.sinks.layers import write_landing
from lakeloom.sources.api import matches_endpoint, unwrap_envelope
from lakeloom.sources.api_client import ApiClient
from lakeloom.streaming.batches import watch_parquet
from lakeloom.streaming.upserts import stream_call_totals

# Placeholders used in a recording's storage key when the start time, agent name or customer number is missing.
DEFAULT_TIMESTAMP = "1900-01-01 00:00:00"
DEFAULT_AGENT_NAME = "empty_agent_name"
DEFAULT_CUSTOMER_NUMBER = "null_customer_number"


def land_api_pages(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the records of all complete listings and return each listing's state, page count and record counts."""
    log_df = land_listings(
        lake or create_job_lake(spark, "land_api"),
        ALL_FEEDS,
        read_table(spark, data_dir, "api_pages"),
    )
    return log_df.select(
        "listing_id", "state", "pages_taken", "records_taken", "records_landed"
    )


def pull_feeds(lake: Lake, url: str, client: ApiClient) -> DataFrame:
    """Ingest all feeds from the API at ``url`` into the current load and return counts per endpoint and window."""
    feeds = build_api_feeds(url)
    load_id = lake.run.load_id
    log_df = pull_entities(lake, feeds, client, load_id)
    landed_df = read_landed_json(
        lake, CALLS.domain, [(feed.name, load_id) for feed in feeds]
    )
    id_counts_df = landed_df.groupBy("listing_id").agg(
        F.count_distinct(F.get_json_object("record", "$.id")).alias("id_count")
    )
    start, end = (
        parse_time(F.get_json_object("parameters", f"$.{key}")) for key in WINDOW_KEYS
    )
    return log_df.join(id_counts_df, "listing_id", "left").select(
        "endpoint",
        start.alias("window_start"),
        end.alias("window_end"),
        F.col("last_asked").alias("pages_requested"),
        "records_landed",
        F.coalesce("id_count", F.lit(0)).alias("id_count"),
    )


def pull_rep_feeds(
    lake: Lake, url: str, client: ApiClient, roster_df: DataFrame
) -> DataFrame:
    """Ingest each rostered rep's records into the current load and return each record's position in its listing."""
    feeds = build_rep_feeds(url)
    load_id = lake.run.load_id
    log_df = pull_entities(
        lake, feeds, client, load_id, {REP_REQUEST_KEYS.table: roster_df}
    )
    reps_df = log_df.select(
        "listing_id",
        F.from_json("parameters", "map<string, string>")[
            REP_REQUEST_KEYS.parameter
        ].alias("rep_id"),
    )
    landed_df = read_landed_json(
        lake, CALLS.domain, [(feed.name, load_id) for feed in feeds]
    )
    record_ids = F.from_json("record", "id string, externalUserId string").alias(
        "record"
    )
    records_df = materialize(
        landed_df.select("entity", "listing_id", "page_num", "record_pos", record_ids)
    )
    page_counts_df = (
        records_df.groupBy("listing_id", "page_num")
        .count()
        .withColumn("block", F.expr("page_num DIV 1000"))
    )
    running_totals_df = add_running_totals(
        page_counts_df, ["listing_id"], "block", ["page_num"], {"through_page": "count"}
    )
    return join_lookup(
        records_df,
        join_lookup(running_totals_df, reps_df, ["listing_id"]),
        ["listing_id", "page_num"],
    ).selectExpr(
        "entity",
        "rep_id",
        "through_page - count + record_pos AS listing_pos",
        "page_num",
        "try_cast(record.id AS bigint) AS source_id",
        "record.externalUserId AS external_user_id",
    )


def backfill_call_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    step: timedelta | None = timedelta(days=6),
) -> DataFrame:
    """Backfill call history up to three days after the run date and return counts per time slice."""
    lake = lake or create_job_lake(
        spark, "backfill_calls", QUARTER_CLOSE - timedelta(days=1)
    )
    history_range = HistoryRange(
        CALL_HISTORY_START, midnight(lake.run.utc_date, 3), step
    )
    landed = land_history(
        lake, CALLS, read_table(spark, data_dir, "api_pages"), history_range, "beginAt"
    )
    return summarize_slices(landed, history_range, "id").withColumnRenamed(
        "id_count", "call_count"
    )


def build_attachment_manifest(calls_df: DataFrame, prefix: str) -> DataFrame:
    """Return the source ``url`` and date-partitioned ``storage_key`` for each call recording."""
    url = F.col("record.talkRecord")
    begin_at = F.col("record.beginAt")
    start_time = F.col("started")
    call_date = start_time.cast("date")
    folder = F.concat_ws(
        "/",
        F.lit(prefix),
        F.year(call_date),
        F.month(call_date),
        F.day(call_date),
        F.lit(""),
    )
    agent_name = F.coalesce(
        empty_to_null("record.agentName"), F.lit(DEFAULT_AGENT_NAME)
    )
    customer_number = F.coalesce(
        "record.customerNumber", F.lit(DEFAULT_CUSTOMER_NUMBER)
    )
    return (
        calls_df.filter(url != "")
        .withColumn(
            "started",
            F.when(parse_time(begin_at).isNotNull(), begin_at).otherwise(
                DEFAULT_TIMESTAMP
            ),
        )
        .withColumn(
            "storage_key",
            build_recording_name(folder, start_time, agent_name, customer_number, url),
        )
        .select("response_id", "record_pos", url.alias("url"), "storage_key")
    )


def recording_manifest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the manifest of call recordings for a downloader to fetch."""
    lake = lake or create_job_lake(spark, "recording_manifest")
    manifest_df = build_attachment_manifest(
        feed_records(spark, data_dir, CALLS), f"{CALLS.domain}/{CALLS.name}"
    )
    return write_landing(
        manifest_df, lake.path("manifests", CALLS.name, lake.run.load_id)
    ).rows


def load_calls(lake: Lake, responses_df: DataFrame, roster_df: DataFrame) -> None:
    """Load new and retried API pulls through all layers into the calls table, no matter how late they arrive."""
    land_responses(lake, [CALLS], responses_df)
    promote_to_model(
        lake, CALLS, lambda *args: read_flat_records(*args, call_rule(roster_df))
    )


def api_to_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the typed calls table, loading the backlog first so a failure in the latest load cannot block it."""
    lake = lake or create_job_lake(spark, "load_calls")
    responses_df = read_table(spark, data_dir, "api_pages").filter(
        matches_endpoint(CALLS.api)
    )
    roster_df = read_table(spark, data_dir, "rep_roster")
    latest_load_id = high_water_mark(responses_df, "load_id")
    load_calls(
        lake, responses_df.filter(F.col("load_id") < F.lit(latest_load_id)), roster_df
    )
    load_calls(lake, responses_df, roster_df)
    return read_target(lake, CALLS.target)


def stream_daily_call_totals(
    lake: Lake, source_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Incrementally update daily call totals from API responses arriving in ``source_dir``."""

    def parse_calls(responses_df: DataFrame) -> DataFrame:
        records_df = unwrap_envelope(
            responses_df, CALLS.api, "id string, beginAt string, talkTime string"
        )
        return records_df.select(
            F.col("record.id").alias("call_id"),
            parse_time(F.col("record.beginAt")).alias("begin_at"),
            F.col("record.talkTime").try_cast("bigint").alias("talk_seconds"),
        ).dropna(subset=["call_id", "begin_at"])

    stream_df = watch_parquet(lake, source_dir, SCHEMAS["api_pages"])
    return stream_call_totals(
        lake, "call_totals", stream_df.transform(parse_calls), trigger_interval
    )
