"""Tests that stages and exports compute rows once and collect row counts during the write."""

import csv
import io
import uuid
from contextlib import contextmanager
from dataclasses import replace
from unittest import mock

import pytest
from pyspark import TaskContext

from lakeloom.jobs.inbound import old_exports
from lakeloom.plans.enriched import promote_to_enriched
from lakeloom.plans.ingest import SOURCE_KINDS, Connections, promote_to_model, ingest
from lakeloom.plans.loading import read_target
from lakeloom.plans.raw import promote_to_raw
from lakeloom.settings import Entity, Rule, Target
from lakeloom.sinks.exports import export_csv
from lakeloom.streaming import arrivals
from tests.support import row_multiset, files_under, session_settings, write_files

ONE, TWO, THREE = (f"2024010{day}000000" for day in (1, 2, 3))
THINGS = Entity(
    "shop",
    "things",
    "table_things",
    rules=(Rule("small", "range", "id", high=89),),
    soft_fail=True,
)


@contextmanager
def expect_jobs(spark, count):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group_id)) == count


@pytest.fixture
def rows(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "id", f"IF(id < 30, '{ONE}', '{TWO}') AS load_id"
    )


def logged_row_counts(lake, stage):
    return dict(
        lake.ledger("runs")
        .read()
        .filter(f"stage = '{stage}'")
        .select("load_id", "row_count")
        .collect()
    )


def with_row_accumulator(df):
    """Return a pass-through DataFrame and an accumulator that counts its computed rows."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def test_each_stage_runs_one_spark_job_per_write(spark, lake, rows):
    with expect_jobs(spark, 1):
        SOURCE_KINDS["table"].land(
            lake, THINGS, Connections(tables={"things": rows}), ONE
        )
    with expect_jobs(spark, 1):
        raw_df = promote_to_raw(lake, THINGS, rows, [ONE, TWO, THREE]).rows
    with expect_jobs(spark, 2):
        enriched_df, quarantined_df = promote_to_enriched(lake, THINGS, raw_df)
    assert logged_row_counts(lake, "landing") == {ONE: 100} and logged_row_counts(
        lake, "raw"
    ) == {ONE: 30, TWO: 70, THREE: 0}
    assert logged_row_counts(lake, "enriched") == {ONE: 30, TWO: 70} and (
        enriched_df.count(),
        quarantined_df.count(),
    ) == (90, 10)


def test_file_backlog_is_split_into_log_entries_in_one_pass(spark, tmp_path):
    log = arrivals.ArrivalLog(spark, str(tmp_path))
    reader = arrivals.ArrivalReader(str(tmp_path))
    file_exprs = (
        "string(id) AS file_path",
        "'' AS file_uri",
        "timestamp_ntz'2024-01-01' AS modified_at",
        "1L AS file_size",
    )

    def read_published_file_ids():
        entries = reader.partitions(reader.initialOffset(), reader.latestOffset())
        return sorted(
            int(path)
            for entry in entries
            for batch in reader.read(entry)
            for path in batch[0].to_pylist()
        )

    for file_count in (40, 60):
        with mock.patch.object(arrivals, "FILES_PER_ENTRY", 1):
            assert log.poll(spark.range(file_count).selectExpr(*file_exprs))
        assert log.publish() and len(read_published_file_ids()) < file_count
        with expect_jobs(spark, 0):
            while log.publish():
                pass
        assert read_published_file_ids() == list(range(file_count))


def test_entity_without_rules_is_enriched_in_one_pass(lake, rows):
    raw_df, row_counter = with_row_accumulator(rows)
    enriched_df, quarantined_df = promote_to_enriched(
        lake, replace(THINGS, rules=()), raw_df
    )
    assert (row_counter.value, enriched_df.count(), quarantined_df.count()) == (
        100,
        100,
        0,
    )
    assert set(quarantined_df.columns) == {"id", "load_id", "failed_rules"}


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (old_exports.parse_loose_fields, old_exports.OPPORTUNITY),
        (old_exports.decode_loose_equipment, old_exports.EQUIPMENT),
    ],
)
def test_legacy_export_is_parsed_once_for_output_and_quarantine(
    spark, lake, rows, monkeypatch, job, entity
):
    # The field values are deliberately truncated.
    parsed_df, row_counter = with_row_accumulator(
        rows.selectExpr(
            "*", "'a' AS file_path", "'{id' AS customfield", "'{id' AS biz_field"
        )
    )
    monkeypatch.setattr(old_exports, "entity_rows", lambda *_: parsed_df)
    job(spark, "", lake).collect()
    assert (
        row_counter.value == spark.read.parquet(lake.quarantine(entity)).count() == 100
    )


def test_task_retry_does_not_double_count_rows(lake, rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    assert promote_to_raw(
        lake, THINGS, rows.mapInArrow(fail_first_attempt, rows.schema), []
    ).size == {ONE: 30, TWO: 70}


def test_new_load_does_not_read_files_from_previous_loads(spark, lake, tmp_path):
    entity = replace(
        THINGS, target=Target("shop", "things", columns="id string, dropped string")
    )
    for load_id, source_df in (
        (ONE, spark.range(2).selectExpr("id", "'x' AS dropped")),
        (TWO, spark.range(1)),
    ):
        # Corrupt the files from previous loads so that reading them would fail.
        for layer_path in (f"{layer}/shop/things" for layer in ("raw", "enriched")):
            write_files(
                tmp_path / "lake" / layer_path,
                dict.fromkeys(files_under(lake.path(layer_path)), "not to be opened"),
            )
        ingest(
            lake,
            [entity],
            Connections(tables={"things": source_df}),
            "shop",
            "things",
            load_id,
        )
        promote_to_model(lake, entity)
    assert row_multiset(
        read_target(lake, entity.target).select("id", "dropped")
    ) == row_multiset([("0", "x"), ("1", "x"), ("0", None)])


def test_export_computes_rows_once_and_fills_files_in_order(spark, tmp_path):
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id", "IF(id BETWEEN 300 AND 400, repeat('\"é', 100), NULL) AS text"
    )
    df, row_counter = with_row_accumulator(df)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert export_csv(df, str(tmp_path), max_file_bytes=2000) == 1000
    contents = [content for _, content in sorted(files_under(tmp_path).items())]
    records = [
        record
        for content in contents
        for record in list(csv.reader(io.StringIO(content.decode())))[1:]
    ]
    assert row_counter.value == 1000 and [int(key) for key, _ in records] == list(
        range(1000)
    )
    # Only the last file of each task may have room left for a long row.
    assert (
        max(map(len, contents)) <= 2000
        and sum(len(content) <= 2000 - 409 for content in contents) <= 2
    )
