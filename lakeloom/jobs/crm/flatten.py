"""Flatten CRM records into each entity's landing directory, with one wide row per version, including duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.arrays import join_items, latest_element_ids, pluck_field
from lakeloom.functions.custom_fields import (
    choice_flags,
    content_text,
    field_label,
    find_content,
    find_field,
    last_label,
    pick_dependent_field,
)
from lakeloom.functions.times import (
    clean_time_text,
    duration_minutes,
    millis_to_seconds,
)
from lakeloom.functions.urls import build_recording_name
from lakeloom.jobs.crm import entities
from lakeloom.jobs.crm.entities import ACTIVITY_FIELDS, CONTACT_FIELDS, field_code
from lakeloom.jobs.datasets import create_job_lake, read_table
from lakeloom.lake.layout import Lake
from lakeloom.operators.flatten import fill_sentinels
from lakeloom.operators.lookups import lookup_code, lookup_hierarchy, lookup_range
from lakeloom.plans.land_api import land_flattened_records


def find_activity_field(field_number: int) -> Column:
    """Return the last custom field with the given number in an activity record."""
    return find_field(
        F.col(ACTIVITY_FIELDS.path), field_code(field_number), ACTIVITY_FIELDS
    )


def find_activity_content(field_number: int) -> Column:
    """Return the content of the field matched by :func:`find_activity_field`."""
    return find_content(
        F.col(ACTIVITY_FIELDS.path), field_code(field_number), ACTIVITY_FIELDS
    )


def standing() -> Column:
    """Return the content of the custom field that reps use to flag a contact as potential or important."""
    return find_content(F.col(CONTACT_FIELDS.path), entities.STANDING, CONTACT_FIELDS)


def _read_activities(
    spark: SparkSession, data_dir: str, template_name: str
) -> DataFrame:
    return read_table(spark, data_dir, "biz_records").filter(
        F.col("template_name") == template_name
    )


def flatten_corps(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten hospitals, adding decoded custom fields, size band, industry, province and city."""
    areas_df = read_table(spark, data_dir, "area_tree")

    def enrich_hospitals(df: DataFrame) -> DataFrame:
        with_location_df = lookup_hierarchy(
            df, "corp_city", areas_df, entities.MUNICIPALITIES
        )
        return fill_sentinels(with_location_df, "corp_size").withColumns(
            {
                "size_label": lookup_range(F.col("corp_size"), entities.SIZE_BANDS),
                "industry_label": lookup_code(
                    F.col("industry_type_id"), entities.INDUSTRIES
                ),
            }
        )

    records_df = read_table(spark, data_dir, "crm_corps")
    return land_flattened_records(
        lake or create_job_lake(spark, "flatten"),
        entities.HOSPITALS,
        records_df,
        enrich_hospitals,
    )


def flatten_contacts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten contacts, adding decoded custom fields, potential/important flags, tags and most recent followers."""

    def enrich_contacts(df: DataFrame) -> DataFrame:
        return fill_sentinels(df, "corp_id").withColumns(
            {
                "gender_label": lookup_code(F.col("gender"), entities.GENDERS),
                **choice_flags(standing(), entities.STANDING_FLAGS),
                "tags": join_items(pluck_field(F.col("external_tags"), "tag_name")),
                "latest_followers": join_items(
                    latest_element_ids(F.col("flow_users"), "add_time", "user_id")
                ),
            }
        )

    records_df = read_table(spark, data_dir, "crm_contacts")
    return land_flattened_records(
        lake or create_job_lake(spark, "flatten"),
        entities.CONTACTS,
        records_df,
        enrich_contacts,
    )


def flatten_visits(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten visits, decoding one of four detail fields depending on the communication stage."""
    lake = lake or create_job_lake(spark, "flatten")

    def enrich_visits(df: DataFrame) -> DataFrame:
        detail_field = pick_dependent_field(
            F.col("biz_field"), entities.STAGE, entities.STAGE_DETAILS, ACTIVITY_FIELDS
        )
        return df.withColumn("detail", detail_field).withColumns(
            {
                "stage_detail": content_text(F.col("detail.content")),
                "stage_detail_label": field_label(F.col("detail"), ACTIVITY_FIELDS),
                "loaded_at": F.lit(lake.run.local_text),
            }
        )

    return land_flattened_records(
        lake, entities.VISITS, _read_activities(spark, data_dir, "visit"), enrich_visits
    )


def flatten_phone_calls(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten rep calls, adding decoded custom fields, call details, duration and recording file name."""

    def enrich_calls(df: DataFrame) -> DataFrame:
        recording_name_parts = map(
            F.col, ("start_time", "rep_id", "called_number", "call_record.recfile")
        )
        return df.withColumns(
            {
                "stage": field_label(find_activity_field(495), ACTIVITY_FIELDS),
                "product": field_label(find_activity_field(470), ACTIVITY_FIELDS),
                "manner": field_label(find_activity_field(469), ACTIVITY_FIELDS),
                "stage_detail": last_label(
                    F.col("biz_field"),
                    list(entities.STAGE_DETAILS.values()),
                    ACTIVITY_FIELDS,
                ),
                "remarks": find_activity_content(465),
                "duration_seconds": millis_to_seconds(
                    F.col("call_record.call_duration")
                ),
                "recording": build_recording_name(
                    F.lit("recording/"), *recording_name_parts
                ),
            }
        )

    records_df = _read_activities(spark, data_dir, "call")
    return land_flattened_records(
        lake or create_job_lake(spark, "flatten"),
        entities.PHONE_CALLS,
        records_df,
        enrich_calls,
    )


def flatten_meetings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten meetings, adding the manually entered attendance time as cleaned text and in minutes."""

    def enrich_meetings(df: DataFrame) -> DataFrame:
        attendance_time = F.col("attended")
        return df.withColumn("attended", find_activity_content(474)).withColumns(
            {
                "participate_time": clean_time_text(attendance_time),
                "duration_minutes": duration_minutes(attendance_time),
            }
        )

    records_df = _read_activities(spark, data_dir, "meeting")
    return land_flattened_records(
        lake or create_job_lake(spark, "flatten"),
        entities.MEETINGS,
        records_df,
        enrich_meetings,
    )


def flatten_equipment(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten the device counts, brands and models that reps recorded at hospitals."""
    return land_flattened_records(
        lake or create_job_lake(spark, "flatten"),
        entities.EQUIPMENT,
        _read_activities(spark, data_dir, "equipment"),
    )
