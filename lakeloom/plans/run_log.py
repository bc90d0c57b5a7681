"""Log the status of each stage and load, and determine which work is pending after a restart."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.context import utc_now
from lakeloom.errors import NoDataError, StepsFailedError
from lakeloom.lake.layout import Lake
from lakeloom.operators.loads import count_rows_by_load
from lakeloom.operators.shaping import union_feeds
from lakeloom.session import run_concurrently
from lakeloom.settings import Entity


def get_empty_load_status(entity: Entity) -> str:
    """Return the status to log for an empty load of this entity."""
    return "soft_failed" if entity.soft_fail else "failed"


@contextmanager
def logged_stage(
    lake: Lake,
    domain: str,
    name: str,
    stage: str,
    load_ids: Iterable[str] = (),
    if_empty: str = "succeeded",
) -> Iterator[dict[str, int]]:
    """Log a stage's status per load, even on failure. The caller fills the yielded dict with row counts by load ID.

    Empty loads get the status ``if_empty``. If that is ``failed``, ``NoDataError`` is raised after logging.
    """
    started_at = utc_now()
    counts = dict.fromkeys(load_ids, 0)

    def write_log_entries(error: str | None = None) -> None:
        base_entry = {
            "domain": domain,
            "entity": name,
            "stage": stage,
            "run_id": lake.run.run_id,
            "started_at": started_at,
        }
        entries = []
        for load_id, count in (counts or {None: 0}).items():
            status = "failed" if error else "succeeded" if count else if_empty
            outcome = {
                "run_status": status,
                "error": None if status == "succeeded" else error or "Nothing to load",
            }
            entries.append(
                {
                    **base_entry,
                    **outcome,
                    "load_id": load_id,
                    "row_count": count,
                    "ended_at": utc_now(),
                }
            )
        lake.ledger("runs").append(entries)

    try:
        yield counts
    except Exception as error:
        write_log_entries(f"{type(error).__name__}: {error}")
        raise
    write_log_entries()
    if if_empty == "failed" and not (counts and all(counts.values())):
        empty_loads = [
            load_id for load_id, count in counts.items() if not count
        ] or "any load"
        raise NoDataError(
            f"{domain}.{name} has nothing for stage {stage} in {empty_loads}, and soft failure is off"
        )


def _read_finished_runs(lake: Lake, domain: str) -> DataFrame:
    runs_df = lake.ledger("runs").read()
    return runs_df.filter(
        (F.col("domain") == domain)
        & F.expr("run_status != 'failed' AND load_id IS NOT NULL")
    )


def get_finished_loads(lake: Lake, entity: Entity, stage: str) -> list[str]:
    """Return the entity's load IDs that have completed the given stage."""
    runs_df = _read_finished_runs(lake, entity.domain).filter(
        (F.col("entity") == entity.name) & (F.col("stage") == stage)
    )
    return list(count_rows_by_load(runs_df))


def get_pending_loads(
    lake: Lake, entity: Entity, stages: list[str]
) -> dict[str, dict[str, datetime]]:
    """Return, for each stage after the first, the loads with unprocessed upstream changes and their latest change time.

    A load counts as landed once it is in the ``offsets`` or ``landed_files`` ledger, even if an interruption left it
    out of the run log, because its source will not be read again.
    """
    run_log_exprs = (
        "domain",
        "entity",
        "load_id",
        "'landing' AS stage",
        "logged_at AS ended_at",
    )
    landed_files_df = lake.ledger("landed_files").read().filter("unchanged IS NOT TRUE")
    landing_dfs = (
        df.selectExpr(*run_log_exprs)
        for df in (lake.ledger("offsets").read(), landed_files_df)
    )
    entity_filter = (F.col("domain") == entity.domain) & (
        F.col("entity") == entity.name
    )
    runs_df = union_feeds(
        [_read_finished_runs(lake, entity.domain), *landing_dfs]
    ).filter(entity_filter)
    pending_by_stage = {stage: {} for stage in stages[1:]}
    for load_id, *end_times in sorted(
        runs_df.groupBy("load_id")
        .pivot("stage", stages)
        .agg(F.max("ended_at"))
        .collect()
    ):
        for index, stage in enumerate(stages[1:], 1):
            changed_at = max(filter(None, end_times[:index]), default=None)
            if changed_at and (
                end_times[index] is None or end_times[index] < changed_at
            ):
                pending_by_stage[stage][load_id] = changed_at
    return pending_by_stage


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts per step, including the first, and the delay between them."""

    attempts: int = 3
    wait_seconds: float = 60


def run_steps(
    lake: Lake,
    domain: str,
    stage: str,
    steps: Mapping[str, Callable[[], int]],
    retry: RetryPolicy,
    resume: bool = True,
    non_retryable: Collection[str] = (),
) -> None:
    """Run a stage's independent steps concurrently, logging the row count that each returns.

    With ``resume``, steps that already succeeded for this run's load ID are skipped. A failing step does not stop the
    others; the final error lists every step that exhausted its retries. ``non_retryable`` steps are attempted once.
    """
    load_id = lake.run.load_id
    completed = set()
    if resume:
        runs_df = _read_finished_runs(lake, domain).filter(
            (F.col("stage") == stage) & (F.col("load_id") == load_id)
        )
        completed = {name for (name,) in runs_df.select("entity").collect()}

    def run_with_retries(name: str) -> Exception | None:
        for attempts_left in reversed(
            range(1 if name in non_retryable else retry.attempts)
        ):
            try:
                with logged_stage(lake, domain, name, stage, [load_id]) as counts:
                    counts[load_id] = steps[name]()
                return None
            except Exception as error:
                if not attempts_left:
                    return error
                time.sleep(retry.wait_seconds)

    pending = [name for name in steps if name not in completed]
    errors = {
        name: error
        for name, error in zip(
            pending, run_concurrently(lake.spark, run_with_retries, pending)
        )
        if error
    }
    if errors:
        raise StepsFailedError(
            f"Stage {stage} failed for {', '.join(errors)}"
        ) from next(iter(errors.values()))
