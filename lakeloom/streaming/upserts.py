"""Streaming upserts from overlapping, late-arriving and duplicate extracts.

Late rows must never be dropped, so a watermark cannot be used to bound a state store. The target table holds the
state instead, and each micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.times import year_month
from lakeloom.lake.layout import Lake
from lakeloom.lake.tables import Table
from lakeloom.operators.ranking import get_latest_versions
from lakeloom.session import create_empty_df
from lakeloom.sinks.tables import merge_into
from lakeloom.streaming.batches import WatchedSource, run_stream

SCHEMA = "current"


def _get_or_create_table(
    lake: Lake, name: str, template_df: DataFrame, partition_by: str
) -> Table:
    table = lake.table(SCHEMA, name)
    if not table.exists():
        table.create(
            create_empty_df(lake.spark, template_df.schema.toNullable().toDDL()),
            partition_by,
        )
    return table


def stream_latest_versions(
    lake: Lake,
    name: str,
    source: WatchedSource,
    key: str,
    keys_per_range: int = 1_000_000,
    num_buckets: int = 4096,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each record into the table ``name`` and return its contents.

    The key must be an integer that increases over time. Adjacent keys share a partition, so an extract of recent
    records affects few partitions. ``num_buckets`` caps the partition count regardless of the key range.
    """
    key_bucket = F.expr(f"CAST(pmod({key} DIV {keys_per_range}, {num_buckets}) AS int)")
    bucketed_source = source.transform(
        lambda df: df.withColumn("key_bucket", key_bucket)
    )
    table = _get_or_create_table(
        lake, name, bucketed_source.no_rows(lake), "key_bucket"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(
            table, batch_df, lambda merged_df: get_latest_versions(merged_df, key)
        )

    run_stream(lake, name, bucketed_source, upsert_batch, every)
    return table.read().drop("key_bucket")


def stream_call_totals(
    lake: Lake, name: str, source: WatchedSource, every: str | None = None
) -> DataFrame:
    """Maintain and return daily totals for a stream of ``call_id``, ``begin_at`` and ``talk_seconds``.

    Redelivered calls are deduplicated, keeping the longest talk time. The deduplicated calls are partitioned by month,
    and each micro-batch recomputes totals only for the affected months.
    """

    def deduplicate_calls(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "call_id", "begin_at").agg(
            F.max("talk_seconds").alias("talk_seconds")
        )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "month", F.col("begin_at").cast("date").alias("call_date")
        ).agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("talk_seconds") > 0).alias("connected_calls"),
            F.coalesce(F.sum("talk_seconds"), F.lit(0)).alias("talk_seconds"),
        )

    source_with_month = source.transform(
        lambda df: df.withColumn("month", year_month("begin_at"))
    )
    template_df = source_with_month.no_rows(lake)
    calls_table = _get_or_create_table(lake, f"{name}_calls", template_df, "month")
    totals_table = _get_or_create_table(
        lake, name, aggregate_daily(template_df), "month"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if affected_months := merge_into(calls_table, batch_df, deduplicate_calls):
            totals_table.replace(
                aggregate_daily(calls_table.read(affected_months)), affected_months
            )

    run_stream(lake, name, source_with_month, upsert_batch, every)
    return totals_table.read().drop("month")
