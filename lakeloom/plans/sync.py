"""Incrementally sync to an external system by pushing only the changes it has not yet accepted."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.context import check_load_id
from lakeloom.errors import RejectedRowsError, SettingsError
from lakeloom.functions.text import quote_name
from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.operators.merge import detect_changes
from lakeloom.operators.shaping import union_feeds
from lakeloom.plans.loading import load_target, read_target
from lakeloom.plans.outbound import push_bulk
from lakeloom.plans.run_log import logged_stage
from lakeloom.settings import Entity, OutboundJob, Target
from lakeloom.sinks.bulk import Sender
from lakeloom.sinks.layers import write_landing, write_load_partition
from lakeloom.sources.documents import text_schema
from lakeloom.sources.loads import read_loads

_OUTCOME_COLUMNS = ("action", "outcome", "error_code", "load_id")


class OutboundSync:
    """Incremental sync for one outbound job. ``template_df`` defines the schema and must include the key column.

    The ``sync.DOMAIN_JOB`` table stores the last row the destination accepted for each key. Each run stages the diff
    between the current rows and that table, pushes it, and upserts the accepted rows. Rejected rows are therefore
    retried on the next run, and source deletes are not propagated. Value validation is left to the destination.
    """

    def __init__(
        self, lake: Lake, job: OutboundJob, template_df: DataFrame, send: Sender
    ) -> None:
        self._lake = lake
        self._job = replace(job, check_values=False)
        self._send = send
        self._folder = lake.path("sync", job.domain, job.name)
        if not job.active or {name.lower() for name in template_df.columns} & set(
            _OUTCOME_COLUMNS
        ):
            raise SettingsError(
                f"{job.name} is inactive, or has a column named like one of {_OUTCOME_COLUMNS}"
            )
        if not (
            keys := tuple(
                name
                for name in template_df.columns
                if name.lower() == (job.key or "").lower()
            )
        ):
            raise SettingsError(
                f"{job.name} needs a key that is one of the columns {template_df.columns}"
            )
        target = Target(
            "sync",
            f"{job.domain}_{job.name}",
            "upsert",
            keys,
            template_df.schema.toNullable().toDDL(),
        )
        self._accepted = Entity(job.domain, job.name, "sync", target=target)
        self._record_key = F.col(quote_name(*keys)).cast("string")

    def run(self, current_df: DataFrame, load_id: str) -> DataFrame:
        """Push changes in ``current_df`` as ``load_id``; return them with ``action``, ``outcome`` and ``error_code``.

        An interrupted run resumes from its staged changes, regardless of the contents of ``current_df``. If a later
        run starts first, it completes the interrupted run before detecting new changes.
        """
        last_load_id, is_finished = json.loads(
            storage.read_text(self._note) or '["", true]'
        )
        if check_load_id(load_id) < last_load_id and not storage.exists(
            self._changes(load_id)
        ):
            raise SettingsError(
                f"{self._job.name} has run as {last_load_id} and cannot go back to {load_id}"
            )
        if not is_finished:
            self._push(last_load_id)
        if load_id > last_load_id:
            self._store_changes(current_df, load_id)
            self._push(load_id)
        schema = StructType(
            [
                *StructType.fromDDL(self._accepted.target.columns),
                *text_schema(_OUTCOME_COLUMNS),
            ]
        )
        return read_loads(
            self._lake.spark, f"{self._folder}/outcomes", schema, [load_id]
        )

    @property
    def _note(self) -> str:
        """Path to the state file that stores the last run's load ID and completion flag."""
        return f"{self._folder}/last_run.json"

    def _changes(self, load_id: str) -> str:
        return f"{self._folder}/changes/{load_id}"

    def _store_changes(self, current_df: DataFrame, load_id: str) -> None:
        key_counts_df = current_df.groupBy(self._record_key.alias("key")).count()
        if invalid_row := key_counts_df.filter("count > 1 OR key IS NULL").first():
            raise SettingsError(
                f"{self._job.name} needs one row per key, but has {invalid_row['count']} for {invalid_row.key}"
            )
        accepted_df = union_feeds(
            [current_df.filter("false"), read_target(self._lake, self._accepted.target)]
        )
        write_landing(
            detect_changes(current_df, accepted_df, self._accepted.target.keys),
            self._changes(load_id),
        )
        storage.write_text(self._note, json.dumps([load_id, False]))

    def _push(self, load_id: str) -> None:
        changes_df = self._lake.spark.read.parquet(self._changes(load_id))
        try:
            results_df = push_bulk(
                self._lake, self._job, changes_df.drop("action"), self._send, load_id
            )
        except RejectedRowsError as error:
            results_df = error.outcomes
        statuses_df = results_df.selectExpr(
            "record_key AS _record_key", "outcome", "error_code", "batch_id AS load_id"
        )
        outcomes_df = changes_df.join(
            statuses_df, self._record_key == F.col("_record_key")
        ).drop("_record_key")
        with logged_stage(
            self._lake, self._job.domain, self._job.name, "sync", [load_id]
        ) as counts:
            write_result = write_load_partition(
                outcomes_df, f"{self._folder}/outcomes", [load_id]
            )
            load_target(
                self._lake,
                self._accepted,
                write_result.rows.filter("outcome = 'accepted'"),
            )
            counts.update(write_result.size)
        storage.write_text(self._note, json.dumps([load_id, True]))
