"""Tests for stream restarts, micro-batch replay and late-arriving data."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from lakeloom.jobs.comments.entities import STREAMED_COMMENTS
from lakeloom.jobs.comments.loading import stream_comment_loads
from lakeloom.jobs.crm.activities import stream_current_records
from lakeloom.jobs.datasets import SCHEMAS
from lakeloom.jobs.feeds.landing import stream_daily_call_totals
from lakeloom.jobs.inbound.entities import FLOW
from lakeloom.lake import storage
from lakeloom.lake.tables import Table
from lakeloom.session import get_shared_folder, create_small_df
from lakeloom.sources.drop_folder import list_tree
from lakeloom.streaming import arrivals, batches
from lakeloom.streaming.files import stream_files
from tests.odd_files import FLOW_HEADER
from tests.support import row_multiset, files_under, write_files


@pytest.fixture
def arrive(spark, tmp_path):
    def append_rows(table_name, rows):
        create_small_df(spark, rows, SCHEMAS[table_name]).write.parquet(
            str(tmp_path / "watched"), mode="append"
        )
        return str(tmp_path / "watched")

    return append_rows


def run_with_crash_and_replay(
    run_query, patch_target=batches, attribute_name="overwrite_partitions"
):
    """Fail the query after its first write but before the micro-batch is committed, then rerun it."""
    original_write = getattr(patch_target, attribute_name)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("lost after writing")

    with mock.patch.object(
        patch_target, attribute_name, write_then_fail
    ), pytest.raises(StreamingQueryException):
        run_query()
    return run_query()


def test_handles_split_and_out_of_order_loads(spark, lake, arrive):
    def make_rows(load_id, *ids):
        return [{"id": comment_id, "load_id": load_id} for comment_id in ids]

    folder = arrive("comment_loads", make_rows("20240102000000", "a", "a", ""))
    stream_comment_loads(lake, folder)
    arrive(
        "comment_loads",
        make_rows("20240102000000", "b") + make_rows("20240101000000", "c", None),
    )
    run_with_crash_and_replay(lambda: stream_comment_loads(lake, folder))
    assert row_multiset(
        stream_comment_loads(lake, folder).select("id")
    ) == row_multiset("aabc")
    assert row_multiset(
        spark.read.parquet(lake.quarantine(STREAMED_COMMENTS)).select("id")
    ) == row_multiset([("",), (None,)])


def test_upserts_only_newer_versions_and_preserves_unaffected_partitions(lake, arrive):
    def make_record(record_id, day):
        return {
            "record_id": record_id,
            "update_time": datetime(2024, 1, day),
            "rep_id": f"day {day}",
        }

    folder = arrive(
        "biz_records",
        [
            make_record(1, 5),
            make_record(2, 5),
            make_record(2, 5),
            make_record(7_000_000, 5),
        ],
    )
    stream_current_records(lake, folder)
    table = lake.table("current", "activity_records")
    unaffected_files = table.read(["7"]).inputFiles()
    arrive("biz_records", [make_record(1, 4), make_record(2, 6), make_record(-3, 1)])
    current_df = run_with_crash_and_replay(
        lambda: stream_current_records(lake, folder), Table, "replace"
    )
    assert row_multiset(current_df.select("record_id", "rep_id")) == row_multiset(
        [(1, "day 5"), (2, "day 6"), (-3, "day 1"), (7_000_000, "day 5")]
    )
    assert unaffected_files and table.read(["7"]).inputFiles() == unaffected_files


def test_deduplicates_redelivered_calls_regardless_of_lateness(lake, arrive):
    def make_page(*calls, status=200):
        records = [
            {"id": call_id, "beginAt": f"{day} 10:00:00", "talkTime": talk_time}
            for call_id, day, talk_time in calls
        ]
        return {
            "endpoint": "/call/search",
            "http_status": status,
            "body": json.dumps({"data": records}),
        }

    folder = arrive("api_pages", [make_page((1, "2024-01-01", 9), status=502)])
    assert stream_daily_call_totals(lake, folder).isEmpty()
    arrive(
        "api_pages",
        [
            make_page(
                (1, "2024-01-01", None),
                (2, "2024-01-01", 7),
                (3, "2024-09-01", None),
                (None, "2024-09-01", 1),
            )
        ],
    )
    stream_daily_call_totals(lake, folder)
    arrive(
        "api_pages",
        [
            make_page(
                (1, "2024-01-01", 5),
                (2, "2024-01-01", 3),
                (2, "2024-01-02", 0),
                (4, "2024-13-01", 1),
            )
        ],
    )
    totals_df = run_with_crash_and_replay(
        lambda: stream_daily_call_totals(lake, folder), Table, "replace"
    )
    assert row_multiset(totals_df) == row_multiset(
        [
            (date(2024, 1, 1), 2, 2, 12),
            (date(2024, 1, 2), 1, 0, 0),
            (date(2024, 9, 1), 1, 0, 0),
        ]
    )


def test_each_file_is_written_exactly_once_to_both_targets_and_archived(
    spark, lake, tmp_path
):
    root = tmp_path / "drop"
    targets = [lake.path("primary"), lake.path("mirror")]

    def run_query():
        stream_files(
            lake, FLOW, str(root), targets, lambda path: os.remove(root / path)
        )

    initial_files = {
        "flow_20240102.csv": f'{FLOW_HEADER}\n"a\nb",D1\n\n,D1\n',
        "flow_20240102_old.csv": f"{FLOW_HEADER}\n,D9",
    }
    write_files(root / "inbound/flow", initial_files)
    run_query()
    write_files(
        root / "inbound/flow",
        {"flow_20240101.csv": f"{FLOW_HEADER}\n,D2", "flow_20240103.csv": ""},
    )
    os.utime(root / "inbound/flow/flow_20240101.csv", (86400, 86400))
    run_with_crash_and_replay(run_query)
    for target in targets:
        target_df = spark.read.parquet(target).select("doc_no", "file_path")
        assert row_multiset(target_df) == row_multiset(
            [("D1", "inbound/flow/flow_20240102.csv")] * 2
            + [("D2", "inbound/flow/flow_20240101.csv")]
        )
    assert sorted(files_under(lake.path("archive"))) == [
        f"crm/flow/2024010{day}/flow_2024010{day}.csv" for day in (1, 2, 3)
    ]
    assert list(files_under(root)) == ["inbound/flow/flow_20240102_old.csv"]


def test_stream_cleans_up_source_files_while_running(spark, lake, tmp_path):
    root = write_files(
        tmp_path / "drop", {"inbound/flow/flow_20240101.csv": f"{FLOW_HEADER}\n,D1"}
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_files,
            lake,
            FLOW,
            root,
            [lake.path("flows")],
            lambda path: os.remove(f"{root}/{path}"),
            "1 second",
        )
        deadline = time.monotonic() + 120
        while (
            os.listdir(f"{root}/inbound/flow")
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        remaining_files = os.listdir(f"{root}/inbound/flow")
        was_running = not future.done()
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert (
        was_running
        and not remaining_files
        and spark.read.parquet(lake.path("flows")).count() == 1
    )


def test_backlog_uses_bounded_batches_and_checkpoints_only_offsets(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "FILES_PER_ENTRY", 10)
    files = {
        f"inbound/flow/flow_{n}_20240101.csv": f"{FLOW_HEADER}\n,D{n}"
        for n in range(30)
    }
    root = write_files(tmp_path / "drop", files)
    original_shared_files = storage.files_below(get_shared_folder(spark))
    run_with_crash_and_replay(
        lambda: stream_files(lake, FLOW, root, [lake.path("flows")])
    )
    result_df = spark.read.parquet(lake.path("flows"))
    assert row_multiset(result_df.select("doc_no")) == row_multiset(
        (f"D{n}",) for n in range(30)
    )
    assert result_df.select("batch_id").distinct().count() == 3
    checkpoint = b"".join(files_under(lake.path("checkpoints")).values())
    assert b'{"position": 3}' in checkpoint and b"flow_" not in checkpoint
    assert storage.files_below(get_shared_folder(spark)) == original_shared_files


def test_arrival_log_retains_only_current_and_recently_seen_files(
    spark, tmp_path, monkeypatch
):
    log = arrivals.ArrivalLog(spark, str(tmp_path / "log"))
    root = write_files(
        tmp_path / "watched",
        {"a": "1", "day/1/b": "2", "day/_temporary/c": "3", ".d": "4"},
    )

    def poll_new_files(exclude=""):
        log.poll(list_tree(spark, root).filter(f"file_path != '{exclude}'"))
        was_published = log.publish()
        new_paths = sorted(
            row.file_path for row in log.known().filter("is_new").collect()
        )
        assert was_published == bool(new_paths) and not log.publish()
        return new_paths

    assert poll_new_files() == ["a", "day/1/b"]
    assert (
        poll_new_files(exclude="a")
        == poll_new_files()
        == poll_new_files(exclude="a")
        == []
    )
    os.utime(f"{root}/a", (86400, 86400))
    assert poll_new_files() == ["a"]
    monkeypatch.setattr(arrivals, "REMEMBERED_FOR", timedelta(0))
    assert poll_new_files(exclude="a") == [] and row_multiset(
        log.known().select("file_path")
    ) == row_multiset([("day/1/b",)])
