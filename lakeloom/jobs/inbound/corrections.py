"""Jobs that keep tables consistent when files are resent or loads arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.datasets import create_job_lake, read_table
from lakeloom.jobs.inbound.entities import ACCOUNT_REPLICA, FLOW
from lakeloom.lake.layout import Lake
from lakeloom.operators.joins import join_lookup
from lakeloom.operators.loads import count_rows_by_load
from lakeloom.operators.shaping import union_feeds
from lakeloom.plans.ingest import promote_to_model
from lakeloom.plans.land_files import land_files, land_resent_files
from lakeloom.plans.loading import read_target
from lakeloom.session import create_empty_df
from lakeloom.sources.drop_folder import data_files

_ACCOUNT_FIELDS = (
    "id",
    "name",
    "phone",
    "fax",
    "ownerid",
    "tier__c",
    "systemmodstamp",
    "load_id",
)


def corrected_file_reload(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the original sales flow files, then the resent files, to show the effect of the corrections.

    A correction replaces the entire file, so a document missing from it reverts to an older load or is deleted.
    The correction backlog is processed in two batches. ``previous_load_id`` identifies each document's source load
    before any corrections were applied.
    """
    lake = lake or create_job_lake(spark, "correct_flows")
    resent_df = read_table(spark, data_dir, "resent_files")
    land_files(lake, [FLOW], read_table(spark, data_dir, "inbound_files"))
    promote_to_model(lake, FLOW)
    if not (snapshot_table := lake.table("audit", "flows_before_corrections")).exists():
        snapshot_table.create(
            read_target(lake, FLOW.target)
            .selectExpr("doc_no", "load_id AS previous_load_id")
            .distinct()
        )
    (median_resend_id,) = resent_df.agg(F.percentile_approx("resend_id", 0.5)).first()
    for batch_df in (
        resent_df.filter(F.col("resend_id") <= F.lit(median_resend_id)),
        resent_df,
    ):
        land_resent_files(lake, [FLOW], batch_df)
        promote_to_model(lake, FLOW)
    return join_lookup(
        read_target(lake, FLOW.target), snapshot_table.read(), ["doc_no"]
    ).drop("sys_primary_key")


def replicate_crm_object(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the account replica from the second CRM's extracts and return the non-deleted accounts.

    Replication is independent of load order, so the most useful data is loaded first: the latest load, then the
    intermediate loads, and finally the oldest, which is usually the large initial extract.
    """
    lake = lake or create_job_lake(spark, "replicate_accounts")
    inbound_df = read_table(spark, data_dir, "inbound_files")
    extracts_df = data_files(inbound_df, ACCOUNT_REPLICA)
    all_load_ids = list(count_rows_by_load(extracts_df))
    for load_ids in filter(
        None, (all_load_ids[1:][-1:], all_load_ids[1:-1], all_load_ids[:1])
    ):
        land_files(
            lake,
            [ACCOUNT_REPLICA],
            extracts_df.filter(F.col("load_id").isin(load_ids)).select(
                inbound_df.columns
            ),
        )
        promote_to_model(lake, ACCOUNT_REPLICA)

    empty_df = create_empty_df(
        spark, ", ".join(f"{name} string" for name in _ACCOUNT_FIELDS)
    )
    accounts_df = union_feeds(
        [empty_df, read_target(lake, ACCOUNT_REPLICA.target)]
    ).select(*_ACCOUNT_FIELDS)
    return accounts_df.withColumn(
        "systemmodstamp", F.expr("CAST(left(systemmodstamp, 23) AS timestamp_ntz)")
    )
