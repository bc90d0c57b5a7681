"""Append-only Parquet logs. They are the only state carried between runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom.lake import storage
from lakeloom.session import create_arrow_table, create_empty_df

LEDGER_SCHEMAS = {
    "runs": """
        domain string, entity string, stage string, load_id string, run_id string, run_status string,
        row_count bigint, error string, started_at timestamp_ntz, ended_at timestamp_ntz""",
    "loads": """
        load_id string, source_uri string, row_count bigint, load_statement string, load_status string,
        load_table_schema string, load_table_name string,
        load_start_time timestamp_ntz, load_end_time timestamp_ntz""",
    "offsets": """
        domain string, entity string, load_id string, row_count bigint, offset_before string, offset_after string,
        logged_at timestamp_ntz""",
    "definitions": "table_name string, definition string, logged_at timestamp_ntz",
    "landed_files": """
        domain string, entity string, load_id string, file_path string, modified_at timestamp_ntz,
        landing_path string, archive_path string, size_bytes bigint, sha256 string, unchanged boolean,
        resend_id bigint, logged_at timestamp_ntz""",
    "landed_responses": "domain string, entity string, load_id string, fingerprint string, logged_at timestamp_ntz",
    "skipped_files": "domain string, entity string, load_id string, run_id string, file_path string, problem string",
    "listings": """
        listing_id bigint, entity string, load_id string, run_id string, endpoint string, parameters string,
        state string, last_asked bigint, pages_taken bigint, records_taken bigint, records_landed bigint,
        file_count bigint""",
    "listing_files": """
        listing_id bigint, entity string, load_id string, run_id string, file_path string, row_count bigint,
        logged_at timestamp_ntz""",
    "exports": """
        domain string, entity string, load_id string, run_id string, job_status string, unloaded_rows bigint,
        invalid_rows bigint, error string, started_at timestamp_ntz, ended_at timestamp_ntz""",
    "load_summaries": """
        entity string, load_id string, file_count bigint, byte_count bigint, row_count bigint, empty_files bigint,
        file_list string, load_status string, started_at timestamp_ntz, ended_at timestamp_ntz""",
}


@dataclass(frozen=True)
class Ledger:
    """A log that supports concurrent appends by writing each one to its own file or directory."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, entries: Iterable[Mapping[str, Any]]) -> None:
        """Atomically append a small batch of audit rows by writing them as a single file."""
        table = create_arrow_table(entries, self.schema)
        if table.num_rows:
            with storage.create(f"{self.folder}/{uuid.uuid4().hex}.parquet") as stream:
                pq.write_table(table, stream)

    def append_frame(self, df: DataFrame) -> DataFrame:
        """Append a DataFrame and return the persisted rows. Use this for entries that scale with data volume."""
        output_path = f"{self.folder}/{uuid.uuid4().hex}"
        df.to(StructType.fromDDL(self.schema)).write.parquet(output_path)
        return self.spark.read.schema(self.schema).parquet(output_path)

    def read(self) -> DataFrame:
        if not storage.exists(self.folder):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )
