"""Common entry point for configured outbound jobs of any target type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.context import check_load_id, utc_now
from lakeloom.errors import InvalidRowsError, RejectedRowsError, SettingsError
from lakeloom.lake.layout import Lake
from lakeloom.plans.outbound import export_marked_batch, push_bulk
from lakeloom.plans.sync import OutboundSync
from lakeloom.session import run_concurrently
from lakeloom.settings import OutboundJob, find_entity
from lakeloom.sinks.bulk import Sender
from lakeloom.sinks.exports import count_exported_rows


@dataclass(frozen=True)
class Outlets:
    """The ``tables`` that queries can reference, the destination folder for file exports, and bulk senders by job."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    destination: str | None = None
    senders: Mapping[str, Sender] = field(default_factory=dict)


def _run_export_job(
    lake: Lake, job: OutboundJob, connections: Outlets, load_id: str
) -> int:
    if job.source != "warehouse" or job.target not in ("files", "bulk", "sync"):
        raise SettingsError(
            f"{job.name} goes from {job.source} to {job.target}, which is not supported"
        )
    if not (
        job.query
        and (
            connections.destination
            if job.target == "files"
            else job.key and job.name in connections.senders
        )
    ):
        raise SettingsError(
            f"{job.name} needs a query, and a destination for files or a key and a sender for bulk"
        )
    df = lake.spark.sql(job.query, **connections.tables)
    if job.target == "bulk":
        return push_bulk(lake, job, df, connections.senders[job.name], load_id).count()
    if job.target == "sync":
        return (
            OutboundSync(lake, job, df, connections.senders[job.name])
            .run(df, load_id)
            .count()
        )
    export_marked_batch(
        lake, job, df, f"{connections.destination}/{job.domain}/{job.name}", load_id
    )
    return count_exported_rows(lake.staging(job, load_id))


def export(
    lake: Lake,
    jobs: Sequence[OutboundJob],
    connections: Outlets,
    domain: str,
    name: str,
    load_id: str,
) -> int:
    """Run one outbound job as batch ``load_id``, log its final status, and return the number of rows unloaded."""
    job = find_entity(jobs, domain, name)
    log_entry = {
        "domain": domain,
        "entity": name,
        "load_id": check_load_id(load_id),
        "run_id": lake.run.run_id,
    }
    log_entry |= {
        "started_at": utc_now(),
        "job_status": "failed",
        "unloaded_rows": 0,
        "invalid_rows": 0,
    }
    try:
        log_entry["unloaded_rows"] = (
            _run_export_job(lake, job, connections, load_id) if job.active else 0
        )
        log_entry["job_status"] = "succeeded" if job.active else "skipped"
        return log_entry["unloaded_rows"]
    except Exception as error:
        log_entry["error"] = f"{type(error).__name__}: {error}"
        if isinstance(error, InvalidRowsError):
            log_entry |= {
                "unloaded_rows": error.unloaded,
                "invalid_rows": error.invalid,
            }
        elif isinstance(error, RejectedRowsError):
            log_entry["unloaded_rows"] = error.outcomes.count()
        raise
    finally:
        lake.ledger("exports").append([{**log_entry, "ended_at": utc_now()}])


def export_all(
    lake: Lake, jobs: Sequence[OutboundJob], connections: Outlets, load_id: str
) -> DataFrame:
    """Run all jobs concurrently and return their log entries. One job's failure does not stop the others."""

    def try_export(job: OutboundJob) -> None:
        # Failures and their error messages are reported in the returned log.
        with suppress(Exception):
            export(lake, jobs, connections, job.domain, job.name, load_id)

    check_load_id(load_id)
    run_concurrently(
        lake.spark,
        try_export,
        [find_entity(jobs, job.domain, job.name) for job in jobs],
    )
    return (
        lake.ledger("exports")
        .read()
        .filter((F.col("run_id") == lake.run.run_id) & (F.col("load_id") == load_id))
    )
