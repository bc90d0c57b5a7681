"""Point-in-time snapshots of the reps' customer mart, so past months reflect the data known at the time."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.datasets import create_job_lake, read_table
from lakeloom.lake.layout import Lake
from lakeloom.operators.timeline import build_daily_snapshots

_ACTIVITY_TYPES = ("visit", "call", "meeting")


def build_customer_snapshots(
    spark: SparkSession, data_dir: str, snapshot_dates: Collection[date]
) -> DataFrame:
    """Build an end-of-day snapshot of each contact per date, with month- and quarter-to-date activity counts."""
    contacts = read_table(spark, data_dir, "crm_contacts").selectExpr(
        "external_user_id",
        "update_time",
        "major_follow_user AS rep_id",
        "corp_id",
        "lead_status",
    )
    active_on = F.when(
        F.col("template_name").isin(*_ACTIVITY_TYPES), F.col("create_time").cast("date")
    ).alias("active_on")
    records = read_table(spark, data_dir, "biz_records").select(
        "record_id", "update_time", "external_user_id", active_on
    )
    join_keys = ["snapshot_date", "external_user_id"]
    snapshot_date = F.col("snapshot_date")
    activity_counts = (
        build_daily_snapshots(records, "record_id", "update_time", snapshot_dates)
        .filter(
            F.col("active_on").between(F.trunc(snapshot_date, "quarter"), snapshot_date)
        )
        .groupBy(*join_keys)
        .agg(
            F.count_if(F.col("active_on") >= F.trunc(snapshot_date, "month")).alias(
                "mtd_activities"
            ),
            F.count("*").alias("qtd_activities"),
        )
    )
    snapshots = build_daily_snapshots(
        contacts, "external_user_id", "update_time", snapshot_dates
    ).join(activity_counts, join_keys, "left")
    return snapshots.drop("update_time").fillna(0, ["mtd_activities", "qtd_activities"])


def write_snapshots(
    lake: Lake, data_dir: str, snapshot_dates: Collection[date]
) -> DataFrame:
    """Write only the given dates' snapshot partitions to the history table, and return the full table."""
    table = lake.table("mart", "customer_history")
    snapshots = build_customer_snapshots(lake.spark, data_dir, snapshot_dates)
    if table.exists():
        table.replace(snapshots, [day.isoformat() for day in snapshot_dates])
    else:
        table.create(snapshots, "snapshot_date")
    return table.read()


def mart_month_end_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    year: int = 2024,
    month: int = 9,
) -> DataFrame:
    """Write the year's month-end customer snapshots through ``month``. The latest closed month is published first."""
    lake = lake or create_job_lake(spark, "month_end")
    *earlier_dates, latest_date = (
        date(year, month_num, monthrange(year, month_num)[1])
        for month_num in range(1, month + 1)
    )
    history = write_snapshots(lake, data_dir, [latest_date])
    return write_snapshots(lake, data_dir, earlier_dates) if earlier_dates else history
