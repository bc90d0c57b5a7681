"""Tests for resuming interrupted bulk pushes and keeping a receiver in sync."""

import csv
import io
import json
import uuid
from dataclasses import replace

import pytest

from lakeloom.errors import PushPausedError, SettingsError
from lakeloom.plans.export import Outlets, export
from lakeloom.plans.sync import OutboundSync
from lakeloom.settings import OutboundJob
from tests.support import row_multiset, files_under, make_df, stopped_before_ledger

ONE, TWO, THREE = (f"2024010{day}000000" for day in (1, 2, 3))
JOB = OutboundJob("ids", key="id", concurrency=2, batch_rows=5)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def make_fake_receiver(inbox, should_fail=lambda records: False):
    """Return a fake send function that writes batches to ``inbox`` and rejects rows with an empty second field.

    It raises ``ConnectionResetError`` before writing a batch if ``should_fail(records)`` is true.
    """

    def send(batch):
        _, *records = csv.reader(io.StringIO(batch.csv_text, newline=""))
        if should_fail(records):
            raise ConnectionResetError
        (inbox / uuid.uuid4().hex).write_text(json.dumps(records))
        return [None if record[1] else "EMPTY" for record in records]

    return send


def arrivals(inbox):
    return row_multiset(
        record
        for content in files_under(inbox).values()
        for record in json.loads(content)
    )


def test_new_sync_completes_interrupted_sync_first(spark, lake, inbox):
    df = spark.range(0, 12, 1, 1).selectExpr("id", "'old' AS name")
    with pytest.raises(PushPausedError):
        OutboundSync(
            lake, replace(JOB, batches_per_run=1), df, make_fake_receiver(inbox)
        ).run(df, ONE)
    with stopped_before_ledger("loads"):
        OutboundSync(lake, JOB, df, make_fake_receiver(inbox)).run(df, ONE)
    job = replace(
        JOB,
        target="sync",
        query="SELECT id, IF(id = 3, 'new', name) AS name FROM {rows}",
    )
    assert (
        export(
            lake,
            [job],
            Outlets({"rows": df}, senders={"ids": make_fake_receiver(inbox)}),
            job.domain,
            "ids",
            THREE,
        )
        == 1
    )
    assert arrivals(inbox) == row_multiset(
        [*((str(n), "old", ONE) for n in range(12)), ("3", "new", THREE)]
    )
    with pytest.raises(SettingsError, match="cannot go back"):
        OutboundSync(lake, JOB, df, make_fake_receiver(inbox)).run(df, TWO)


@pytest.mark.parametrize("keys", [[1, 1], [None]])
def test_sync_rejects_duplicate_or_null_keys(spark, lake, keys):
    df = make_df(spark, "id int", zip(keys))
    with pytest.raises(SettingsError, match="one row per key"):
        OutboundSync(lake, JOB, df, None).run(df, ONE)
