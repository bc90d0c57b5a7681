"""Jobs that parse and reconcile exports from the legacy warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import loose_text
from lakeloom.functions.arrays import last_element, bind_value
from lakeloom.jobs.crm.entities import field_code
from lakeloom.jobs.datasets import create_job_lake
from lakeloom.jobs.feeds.entities import OPPORTUNITIES
from lakeloom.jobs.feeds.flatten import feed_records
from lakeloom.jobs.inbound.entities import EQUIPMENT, OPPORTUNITY
from lakeloom.jobs.inbound.layers import entity_rows
from lakeloom.lake.layout import Lake
from lakeloom.operators.reconcile import compare_datasets
from lakeloom.session import materialize
from lakeloom.settings import Entity
from lakeloom.sinks.layers import overwrite_partitions

FIELD_LABELS = {
    "field_id": "id",
    "field_name": "fieldName",
    "content_type": "contentType",
    "content": "content",
    "field_code": "fieldCode",
}
EQUIPMENT_FIELDS = {
    "devices": 894,
    "scanner_brand": 746,
    "injector_brand": 679,
    "other_brand": 678,
    "injector_model": 680,
    "scanner_model": 677,
}


def _parse_and_quarantine_rows(
    lake: Lake, data_dir: str, entity: Entity, text: Column, entry_pattern: str
) -> DataFrame:
    """Parse the entity's files once and return all rows, copying those with malformed ``text`` to quarantine."""
    records_df = materialize(entity_rows(lake.spark, data_dir, entity))
    malformed_df = records_df.filter(
        loose_text.has_unparsed_text(text, entry_pattern)
    ).withColumn("failed_rules", F.lit("text_parses"))
    overwrite_partitions(malformed_df, lake.quarantine(entity), "load_id")
    return records_df


def parse_loose_fields(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Explode the exported opportunities into one row per custom field.

    Rows with truncated or malformed text are copied to quarantine; their complete entries are still extracted.
    """
    lake = lake or create_job_lake(spark, "recover")
    text = F.col("customfield")
    records_df = _parse_and_quarantine_rows(
        lake, data_dir, OPPORTUNITY, text, loose_text.build_entry_pattern(FIELD_LABELS)
    )
    entries = F.posexplode(loose_text.parse_loose_records(text, FIELD_LABELS))
    return (
        records_df.select("file_path", "id", entries.alias("position", "entry"))
        .selectExpr(
            "file_path", "id AS opportunity_id", "position + 1 AS entry_pos", "entry.*"
        )
        .withColumn("content", F.nullif("content", F.lit("None")))
    )


def decode_loose_equipment(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Decode ``EQUIPMENT_FIELDS`` from each exported equipment record. Malformed rows are copied to quarantine."""
    lake = lake or create_job_lake(spark, "recover")
    text = F.col("biz_field")
    records_df = _parse_and_quarantine_rows(
        lake, data_dir, EQUIPMENT, text, loose_text.OPTION_ENTRY_PATTERN
    )

    def decode_fields(entries: Column) -> Column:
        def decode_field(code: Column) -> Column:
            return loose_text.decode_loose_options(
                last_element(F.filter(entries, lambda entry: entry["code"] == code))
            )

        return F.transform(
            F.lit([field_code(number) for number in EQUIPMENT_FIELDS.values()]),
            decode_field,
        )

    select_exprs = (
        f"decoded[{index}] AS {name}_{number}"
        for index, (name, number) in enumerate(EQUIPMENT_FIELDS.items())
    )
    decoded_df = records_df.withColumn(
        "decoded", bind_value(loose_text.parse_option_entries(text), decode_fields)
    )
    return decoded_df.selectExpr("file_path", "id", *select_exprs)


def compare_export_to_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export against its source API, reporting whether the values match for each opportunity ID."""
    api_fields = ("id", "name", "productName", "preSaleAmount", "preSignDate")
    join_key, *value_columns = (name.lower() for name in api_fields)
    api_df = feed_records(
        spark,
        data_dir,
        OPPORTUNITIES,
        ", ".join(f"{name} string" for name in api_fields),
    )
    datasets = {
        "export": entity_rows(spark, data_dir, OPPORTUNITY),
        "api": api_df.select("record.*").toDF(join_key, *value_columns),
    }
    return compare_datasets(
        {source: df.dropna(subset=join_key) for source, df in datasets.items()},
        [join_key],
        value_columns,
    )
