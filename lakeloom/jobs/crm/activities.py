"""Jobs that re-extract, decode and upsert sales rep activity records."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import RunContext
from lakeloom.functions.arrays import bind_value
from lakeloom.functions.custom_fields import chosen_keys, find_option
from lakeloom.functions.text import normalize_codes
from lakeloom.jobs.crm.entities import ACTIVITY_FIELDS
from lakeloom.jobs.datasets import SCHEMAS, read_latest_records, read_table
from lakeloom.lake.layout import Lake
from lakeloom.operators.periods import filter_relative_window
from lakeloom.streaming.batches import watch_parquet
from lakeloom.streaming.upserts import stream_latest_versions

CHOICE_TYPES = ("droplist", "checkbox", "chained_droplist")
NIGHTLY_EXTRACT_CONTEXT = RunContext(
    "recent_window", clock=datetime(2024, 9, 26, 2, tzinfo=ZoneInfo("Asia/Shanghai"))
)


def recent_window_extract(
    spark: SparkSession,
    data_dir: str,
    run: RunContext = NIGHTLY_EXTRACT_CONTEXT,
    days_before: int = 3,
    days_after: int = 3,
) -> DataFrame:
    """Extract all versions of records created in a window around the run's UTC date, to capture late updates."""
    records_df = read_table(spark, data_dir, "biz_records").select(
        "record_id", "update_time", "create_time", "template_name", "external_user_id"
    )
    return filter_relative_window(
        records_df, "create_time", run.utc_date, -days_before, days_after
    )


def _labelled_choices(field: Column) -> Column:
    """Return a choice field's selected keys with their option labels and levels, or null for other field types."""
    options = field["option_list"]
    sub_options = F.flatten(F.array_compact(options["sub_option_list"]))

    def lookup_option(key: Column, candidates: Column, level: int) -> Column:
        def build_option_struct(option: Column) -> Column:
            option_struct = F.struct(
                option["option_value"].alias("choice_label"),
                F.lit(level).alias("option_level"),
            )
            return F.when(option.isNotNull(), option_struct)

        return bind_value(
            find_option(candidates, key, ACTIVITY_FIELDS), build_option_struct
        )

    def decode_choice(key: Column) -> Column:
        option = F.coalesce(
            lookup_option(key, options, 1), lookup_option(key, sub_options, 2)
        )
        return F.struct(key.alias("key"), option.alias("option"))

    selected_keys = F.when(
        field["content_type"].isin(*CHOICE_TYPES), chosen_keys(field["content"])
    )
    return F.transform(F.transform(selected_keys, normalize_codes), decode_choice)


def decode_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per choice in each record's latest version; sub-options of chained choices are level 2.

    Choices are decoded before deduplication to avoid shuffling the option lists, which make up most of a record.
    """
    codes = F.col("biz_field.field_code")
    choices = F.transform("biz_field", _labelled_choices)
    return (
        read_latest_records(
            spark,
            data_dir,
            "biz_records",
            codes.alias("codes"),
            choices.alias("fields"),
        )
        .selectExpr("record_id", "codes", "posexplode(fields) AS (field_at, choices)")
        .withColumn("field_code", F.expr("codes[field_at]"))
        .selectExpr(
            "record_id",
            "field_at",
            "field_code",
            "posexplode(choices) AS (choice_at, choice)",
        )
        .selectExpr(
            "record_id",
            "field_at + 1 AS field_pos",
            "choice_at + 1 AS choice_pos",
            "field_code",
            "choice.key AS choice_key",
            "choice.option.*",
        )
    )


def late_record_versions(
    spark: SparkSession, data_dir: str, days_before: int = 3
) -> DataFrame:
    """Count record versions by template and days from creation to update, flagging those within the lookback window.

    ``covered_share`` is the cumulative share of a template's versions that a lookback of ``days_late`` days captures.
    """
    days_late = F.greatest(F.date_diff("update_time", "create_time"), F.lit(0))
    template_window = Window.partitionBy("template_name")
    coverage = F.sum("versions").over(template_window.orderBy("days_late")) / F.sum(
        "versions"
    ).over(template_window)
    return (
        read_table(spark, data_dir, "biz_records")
        .select("record_id", "update_time", "create_time", "template_name")
        .dropna(subset="create_time")
        .distinct()
        .groupBy("template_name", days_late.alias("days_late"))
        .agg(F.count("*").alias("versions"))
        .withColumns(
            {"caught": F.col("days_late") <= days_before, "covered_share": coverage}
        )
    )


def stream_current_records(
    lake: Lake, source_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Stream the extracts arriving in ``source_dir`` and upsert them into the current activity records table."""
    select_exprs = (
        "record_id",
        "update_time",
        "create_time",
        "template_name",
        "rep_id",
        "external_user_id",
        "corp_id",
        "coalesce(array_size(biz_field), 0) AS field_count",
        "call_record.call_result",
    )
    versions_df = watch_parquet(lake, source_dir, SCHEMAS["biz_records"]).transform(
        lambda df: df.selectExpr(*select_exprs)
    )
    return stream_latest_versions(
        lake, "activity_records", versions_df, "record_id", every=trigger_interval
    )
