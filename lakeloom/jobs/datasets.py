"""Source table schemas and readers, and the default run context for jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from lakeloom.context import RunContext
from lakeloom.lake.layout import Lake
from lakeloom.operators.ranking import get_latest_versions

# Timestamp of the first run after the Q3 2024 close.
QUARTER_CLOSE = datetime(2024, 10, 1, tzinfo=timezone.utc)

_CUSTOM_FIELDS = """array<struct<
    field_id bigint, field_code string, field_name string, content_type string, content string,
    option_list array<struct<
        option_key string, option_value string,
        sub_option_list array<struct<option_key string, option_value string>>>>>>"""

SCHEMAS = {
    "biz_records": f"""
        record_id bigint, update_time timestamp_ntz, create_time timestamp_ntz, template_name string, rep_id string,
        rep_name string, external_user_id string, corp_id bigint, biz_field {_CUSTOM_FIELDS},
        call_record struct<
            recfile string, called_number string, call_result string, start_time string, answered_time string,
            hangup_time string, call_duration bigint>""",
    "crm_corps": f"""
        corp_id bigint, update_time timestamp_ntz, corp_name string, corp_nickname string, corp_tel string,
        corp_address string, corp_website string, corp_level string, corp_size int, industry_type_id int,
        corp_city array<string>, custom_field {_CUSTOM_FIELDS}""",
    "crm_contacts": f"""
        external_user_id string, update_time timestamp_ntz, add_time timestamp_ntz, nick_name string,
        real_name string, mobile string, email string, gender int, union_id string, corp_id bigint,
        major_follow_user string, lead_status string, external_tags array<struct<tag_name string>>,
        flow_users array<struct<user_id string, add_time string>>, custom_fields {_CUSTOM_FIELDS}""",
    "api_pages": """
        response_id bigint, listing_id bigint, load_id string, endpoint string, url string, page_num int,
        http_status int, fetched_at timestamp_ntz, body string""",
    "inbound_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "resent_files": "resend_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary",
    "comment_loads": """
        id string, content_id string, comment_type string, user_id string, open_id string, comment_text string,
        likes string, review_status string, approver_id string, approver_time string, created_at string,
        updated_at string, union_id string, is_pinned string, load_id string""",
    "published_sales": """
        source_system string, year_month int, sales_year int, market_code int, brand_code int, product_code bigint,
        final_client_code bigint, client_code bigint, territory_type_name string, territory_code string,
        sales_qty decimal(18,4), all_sales_qty decimal(18,4)""",
    "sales_transfers": """
        source_system string, sales_year int, sales_month int, year_month int, market_code int, client_code bigint,
        product_code bigint, territory_type_name string, is_supplement string, sales_qty decimal(18,4)""",
    "market_flows": """
        flow_id bigint, sales_year int, sales_month int, year_month int, sale_date date, client_code bigint,
        product_code bigint, quantity decimal(18,4), updated_at timestamp_ntz""",
    "area_tree": """
        area_code string, area_label string,
        children array<struct<
            area_code string, area_label string, children array<struct<area_code string, area_label string>>>>""",
    "rep_roster": "list_position bigint, rep_id string, rep_name string, manager_id string, sales_region string",
    "course_catalog": "course_id bigint, course_name string, pass_mark int",
    "load_ledger": """
        load_id string, source_uri string, row_count bigint, load_statement string, load_status string,
        load_table_schema string, load_table_name string,
        load_start_time timestamp_ntz, load_end_time timestamp_ntz""",
}

# The CRM tables hold every extracted version of a record. These key columns identify the record across versions.
RECORD_KEYS = {
    "biz_records": "record_id",
    "crm_corps": "corp_id",
    "crm_contacts": "external_user_id",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_latest_records(
    spark: SparkSession, data_dir: str, table_name: str, *columns: Column | str
) -> DataFrame:
    """Return the key and ``columns`` for each CRM record's latest version. Columns are projected before the shuffle."""
    key = RECORD_KEYS[table_name]
    versions_df = read_table(spark, data_dir, table_name).select(
        key, "update_time", *columns
    )
    return get_latest_versions(versions_df, key).drop("update_time")


def create_job_lake(
    spark: SparkSession, job_name: str, run_time: datetime = QUARTER_CLOSE
) -> Lake:
    """Create a scratch lake for a job that was not given one."""
    return Lake.scratch(spark, RunContext(job_name, "run-1", run_time))
