"""Jobs that ingest inbound files into the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.context import utc_now
from lakeloom.functions.times import time_literal
from lakeloom.jobs.datasets import create_job_lake, read_table
from lakeloom.jobs.inbound import entities
from lakeloom.lake.layout import Lake
from lakeloom.operators.joins import join_lookup
from lakeloom.operators.loads import summarize_loads
from lakeloom.operators.shaping import union_feeds
from lakeloom.plans.ingest import promote_to_model
from lakeloom.plans.land_files import land_files, land_crm_object, sense_files
from lakeloom.plans.loading import read_target
from lakeloom.plans.raw import (
    read_entity_records,
    promote_files,
    standardize_column_names,
    write_loads_with_schema_drift,
)
from lakeloom.session import create_empty_df, materialize, create_small_df
from lakeloom.settings import Entity
from lakeloom.sinks.tables import reload_stage_table
from lakeloom.sources.delimited import count_records
from lakeloom.sources.documents import text_schema
from lakeloom.sources.drop_folder import data_files, find_unlandable_files
from lakeloom.sources.files import filter_corrupt_files
from lakeloom.sources.loads import scan_parquet_merged
from lakeloom.sources.whole_files import ERROR_COLUMN

ACCOUNT_COLUMNS = (
    "id",
    "name",
    "phone",
    "fax",
    "ownerid",
    "isdeleted",
    "tier__c",
    "systemmodstamp",
)


def read_entity_files(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Return all data files for an entity, whether or not they are marked ready."""
    return data_files(read_table(spark, data_dir, "inbound_files"), entity)


def entity_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's records with standard column names, ``file_path`` and ``load_id``, excluding corrupt files."""
    records_df = read_entity_records(entity, read_entity_files(spark, data_dir, entity))
    return filter_corrupt_files(
        standardize_column_names(entity, records_df), entity.files.format
    )


def sense_inbound_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, days: int = 7
) -> DataFrame:
    """Report file readiness per entity and date for the ``days`` days before the run."""
    lake = lake or create_job_lake(spark, "sense")
    dates = [
        f"{lake.run.local - timedelta(days=days_ago):%Y%m%d}"
        for days_ago in range(days, 0, -1)
    ]
    return sense_files(
        lake,
        entities.ALL_FILE_ENTITIES,
        read_table(spark, data_dir, "inbound_files"),
        dates,
    )


def stranded_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that cannot be landed without action from the sender, with the reason for each."""
    return find_unlandable_files(
        read_table(spark, data_dir, "inbound_files"), *entities.ALL_FILE_ENTITIES
    )


def damaged_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data files that would be skipped as corrupt so they can be requested again."""
    return union_feeds(
        read_entity_records(entity, read_entity_files(spark, data_dir, entity))
        .select(
            F.lit(entity.name).alias("entity"),
            "load_id",
            "file_path",
            F.col(ERROR_COLUMN).alias("problem"),
        )
        .dropna(subset="problem")
        for entity in entities.ALL_FILE_ENTITIES
        if entity.files.format.skip_damaged
    )


def land_object_extract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the second CRM's account extract."""
    return land_crm_object(
        lake or create_job_lake(spark, "land"),
        entities.ACCOUNT,
        read_table(spark, data_dir, "inbound_files"),
    )


def _promote_entity_files(
    spark: SparkSession, data_dir: str, lake: Lake | None, entity: Entity
) -> DataFrame:
    return promote_files(
        lake or create_job_lake(spark, "raw"),
        entity,
        read_entity_files(spark, data_dir, entity),
    )


def raw_from_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote the sales flow CSV files to the raw layer."""
    return _promote_entity_files(spark, data_dir, lake, entities.FLOW)


def raw_from_encoded_text(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote the stock reports (GBK-encoded text with a preamble and backslash escapes) to the raw layer."""
    return _promote_entity_files(spark, data_dir, lake, entities.STOCK)


def raw_from_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote the equipment files (one JSON array each) to the raw layer. Corrupt files are reported and skipped."""
    return _promote_entity_files(spark, data_dir, lake, entities.EQUIPMENT)


def raw_from_xml(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote the member XML files to the raw layer. Corrupt files are reported and skipped."""
    return _promote_entity_files(spark, data_dir, lake, entities.MEMBER)


def raw_from_workbooks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote one sheet from each hospital workbook to the raw layer. Corrupt files are reported and skipped."""
    return _promote_entity_files(spark, data_dir, lake, entities.HOSPITAL)


def raw_from_archives(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote the academy's zipped reading logs to the raw layer. Corrupt files are reported and skipped."""
    return _promote_entity_files(spark, data_dir, lake, entities.ACADEMY)


def read_drifted_loads(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each account load with its own schema, then read all loads with a merged schema."""
    lake = lake or create_job_lake(spark, "raw")
    empty_df = create_empty_df(
        spark, ", ".join(f"{name} string" for name in (*ACCOUNT_COLUMNS, "load_id"))
    )
    if not write_loads_with_schema_drift(
        lake, entities.ACCOUNT, read_entity_files(spark, data_dir, entities.ACCOUNT)
    ):
        return empty_df
    return union_feeds(
        [empty_df, scan_parquet_merged(spark, lake.raw(entities.ACCOUNT))]
    )


def rebuild_stage_on_drift(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stage the account loads sequentially and report the action taken, columns and row count after each."""
    lake = lake or create_job_lake(spark, "stage")
    account = entities.ACCOUNT
    stage_table = lake.table("stage", "account")
    report = []
    for load_id, columns in write_loads_with_schema_drift(
        lake, account, read_entity_files(spark, data_dir, account)
    ).items():
        raw_df = spark.read.schema(text_schema(columns)).parquet(
            f"{lake.raw(account)}/load_id={load_id}"
        )
        action = reload_stage_table(stage_table, raw_df)
        staged_df = stage_table.read()
        column_names = ",".join(sorted(staged_df.columns))
        report.append(
            {
                "load_id": load_id,
                "action": action,
                "column_names": column_names,
                "row_count": staged_df.count(),
            }
        )
    return create_small_df(
        spark,
        report,
        "load_id string, action string, column_names string, row_count bigint",
    )


def summarize_csv_loads(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute file, byte and record counts per load for the CSV entities and append them to a ledger."""
    lake = lake or create_job_lake(spark, "summarize")
    started_at = utc_now()
    file_stats_df = union_feeds(
        read_entity_files(spark, data_dir, entity).select(
            "entity",
            "load_id",
            "file_path",
            F.octet_length("file_bytes").alias("size_bytes"),
            count_records(F.col("file_bytes"), entity.files.format).alias("row_count"),
        )
        for entity in (entities.FLOW, entities.ACCOUNT, entities.OPPORTUNITY)
    )
    summary_df = summarize_loads(materialize(file_stats_df))
    timestamps = {
        "started_at": time_literal(started_at),
        "ended_at": time_literal(utc_now()),
    }
    return (
        lake.ledger("load_summaries")
        .append_frame(summary_df.withColumns(timestamps))
        .drop(*timestamps)
    )


def files_to_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load sales flow files marked ready through all layers into their typed table. Reruns resume unfinished work."""
    lake = lake or create_job_lake(spark, "load_flows")
    inbound_df = read_table(spark, data_dir, "inbound_files")
    sense_files(lake, [entities.FLOW], inbound_df)
    land_files(lake, [entities.FLOW], inbound_df)
    promote_to_model(lake, entities.FLOW)
    return read_target(lake, entities.FLOW.target)


def late_file_reload(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the on-time sales flow files, then all files, to show the effect of late-arriving data.

    A late file belongs to its original load, so it overrides older loads but not newer ones. ``previous_load_id``
    identifies each document's source load before the late files were applied.
    """
    lake, flow = lake or create_job_lake(spark, "reload_flows"), entities.FLOW
    inbound_df = read_table(spark, data_dir, "inbound_files")
    arrival_date = F.replace(F.to_date("modified_at").cast("string"), F.lit("-"))
    late_files_df = data_files(inbound_df, flow).filter(
        arrival_date > F.col("file_date")
    )

    def load_files(files_df: DataFrame) -> DataFrame:
        land_files(lake, [flow], files_df)
        promote_to_model(lake, flow)
        return read_target(lake, flow.target)

    on_time_df = load_files(
        inbound_df.join(late_files_df.select("file_path"), "file_path", "left_anti")
    )
    snapshot_df = materialize(
        on_time_df.selectExpr("doc_no", "load_id AS previous_load_id").distinct()
    )
    load_files(inbound_df)
    # Simulate the next scheduled run, which is a no-op.
    return join_lookup(load_files(inbound_df), snapshot_df, ["doc_no"]).drop(
        "sys_primary_key"
    )
