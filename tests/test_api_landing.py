"""Tests for reruns and retries when landing and pulling API listings."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from lakeloom.errors import IncompleteListingError
from lakeloom.jobs.datasets import SCHEMAS
from lakeloom.jobs.feeds.entities import CALLS
from lakeloom.jobs.feeds.landing import backfill_call_history, load_calls
from lakeloom.plans.ingest import Connections, ingest
from lakeloom.plans.land_api import land_listings, read_landed_records
from lakeloom.plans.loading import read_target
from lakeloom.plans.pull_api import pull_entities
from lakeloom.session import create_small_df
from lakeloom.settings import ApiSource, Entity, RequestWindow
from lakeloom.sources.api import unwrap_envelope
from lakeloom.sources.api_client import ApiClient
from tests.support import row_multiset, files_under

ONE, TWO = "20240101000000", "20240102000000"
THINGS = Entity("shop", "things", "api", api=ApiSource(("/things",), "id string"))


def page(listing_id, records, total=None, load_id=ONE, endpoint="/things", status=200):
    body = json.dumps(
        {"paging": {"total": len(records) if total is None else total}, "data": records}
    )
    metadata = {
        "listing_id": listing_id,
        "response_id": listing_id,
        "page_num": 1,
        "load_id": load_id,
    }
    return {
        **metadata,
        "endpoint": endpoint,
        "url": endpoint,
        "http_status": status,
        "body": body,
    }


def make_responses_df(spark, *pages):
    return create_small_df(spark, pages, SCHEMAS["api_pages"])


def make_records(ids):
    return [{"id": key} for key in ids]


def landed_ids(lake, entity=THINGS):
    return row_multiset(read_landed_records(lake, entity, [ONE]).select("record.id"))


def test_retried_listing_overwrites_only_its_own_records(spark, lake):
    land_listings(
        lake,
        [THINGS],
        make_responses_df(
            spark, page(1, make_records("ab")), page(2, make_records("c"), total=2)
        ),
    )
    for _ in range(2):
        log_df = land_listings(
            lake, [THINGS], make_responses_df(spark, page(2, make_records("cd")))
        )
        assert row_multiset(
            log_df.select("listing_id", "state", "records_landed")
        ) == row_multiset([(2, "complete", 2)])
        assert landed_ids(lake) == row_multiset("abcd")
    land_listings(lake, [THINGS], make_responses_df(spark, page(1, []), page(2, [])))
    assert not landed_ids(lake)


def test_logs_every_file_of_large_listing(spark, lake, monkeypatch):
    monkeypatch.setattr("lakeloom.sinks.layers.RECORDS_PER_JSON_FILE", 1)
    assert (
        land_listings(
            lake, [THINGS], make_responses_df(spark, page(1, make_records(range(450))))
        )
        .first()
        .file_count
        == 450
    )
    logged = [row.file_path for row in lake.ledger("listing_files").read().collect()]
    stored = [
        name for name, content in files_under(lake.path("landing")).items() if content
    ]
    assert sum(map(len, logged)) > 65_000 and sorted(
        path.split("/landing/")[1] for path in logged
    ) == sorted(stored)


def test_backfill_with_different_step_overwrites_previous_slices(
    spark, sample_dir, lake
):
    runs = (
        backfill_call_history(spark, sample_dir, lake, step).collect()
        for step in (timedelta(days=90), None)
    )
    sliced_count, unsliced_count = (
        sum(row.record_count for row in slices) for slices in runs
    )
    assert sliced_count == unsliced_count > 0


def test_late_arriving_pull_loads_without_overwriting_newer_records(spark, lake):
    def make_calls_page(listing_id, load_id, **talk_times):
        begin_at = "2024-01-01 10:00:00"
        calls = [
            {"id": key[1:], "beginAt": begin_at, "talkTime": seconds}
            for key, seconds in talk_times.items()
        ]
        return page(listing_id, calls, load_id=load_id, endpoint="/call/search")

    older_page = make_calls_page(1, ONE, c1=10, c2=20)
    newer_page = make_calls_page(2, TWO, c2=21)
    roster_df = create_small_df(spark, [], SCHEMAS["rep_roster"])
    load_calls(lake, make_responses_df(spark, newer_page), roster_df)
    load_calls(lake, make_responses_df(spark, older_page, newer_page), roster_df)
    assert row_multiset(
        read_target(lake, CALLS.target).select("call_id", "talk_seconds")
    ) == row_multiset([(1, 10), (2, 21)])


def test_retried_pull_matches_fresh_run(spark, lake):
    def make_calls_page(listing_id, load_id, call_id, status=200):
        calls = [{"id": call_id, "beginAt": "2024-01-01 10:00:00"}]
        return page(
            listing_id, calls, load_id=load_id, endpoint="/call/search", status=status
        )

    roster_df = create_small_df(spark, [], SCHEMAS["rep_roster"])
    first_run = [make_calls_page(1, ONE, 1), make_calls_page(2, TWO, 2, status=500)]
    for pages in (
        first_run,
        [*first_run, make_calls_page(3, TWO, 2)],
        [make_calls_page(4, TWO, 3)],
        [make_calls_page(4, TWO, 3)],
    ):
        load_calls(lake, make_responses_df(spark, *pages), roster_df)
    assert row_multiset(
        read_target(lake, CALLS.target).select("call_id")
    ) == row_multiset([(1,), (2,), (3,)])
    landing_runs_df = (
        lake.ledger("runs")
        .read()
        .filter("stage = 'landing'")
        .select("load_id", "row_count")
    )
    assert row_multiset(landing_runs_df) == row_multiset(
        [(ONE, 1), (TWO, 0), (TWO, 1), (TWO, 2)]
    )


def test_non_object_element_does_not_invalidate_page(spark, lake):
    responses_df = make_responses_df(spark, page(1, [{"id": 3}, 5, [], {"id": 4}]))
    records_df = unwrap_envelope(responses_df, THINGS.api).select(
        "record_pos", "record.id"
    )
    assert row_multiset(records_df) == row_multiset(
        [(1, "3"), (2, None), (3, None), (4, "4")]
    )
    assert row_multiset(
        land_listings(lake, [THINGS], responses_df).select("state", "records_landed")
    ) == row_multiset([("complete", 4)])


def test_incomplete_listing_fails_load_only_in_strict_mode(spark, lake):
    connections = Connections(
        api_responses=make_responses_df(spark, page(1, make_records("a"), total=3))
    )
    with pytest.raises(IncompleteListingError):
        ingest(lake, [THINGS], connections, "shop", "things", ONE)
    assert not landed_ids(lake)
    lenient_entity = replace(THINGS, api=replace(THINGS.api, strict=False))
    assert ingest(lake, [lenient_entity], connections, "shop", "things", ONE) == 1
    assert row_multiset(
        lake.ledger("listings").read().select("state", "records_landed")
    ) == row_multiset([("failed", 0), ("failed", 1)])


def test_pull_requests_each_slice_and_preserves_landed_data_on_failure(spark, lake):
    def echo_request(request):
        if "broken" in request.url:
            return 500, None
        request_summary = " ".join(
            map(str, [request.url, *request.parameters.values()])
        )
        return 200, json.dumps(
            {"paging": {"total": 1}, "data": [{"id": request_summary}]}
        )

    def make_entity(name, url, window=None):
        api = ApiSource(
            (f"/{name}",),
            "id string",
            url=url,
            parameters={"kind": "x"},
            page_size=7,
            window=window,
        )
        return Entity("shop", name, "api", api=api)

    client = ApiClient(echo_request, 2, retry_seconds=0)
    history_window = RequestWindow("from", "to", 0, 1, "2024-09-25", step_days=4)
    things = make_entity("things", "a:/", history_window)
    assert (
        ingest(lake, [things], Connections(api_client=client), "shop", "things", ONE)
        == 2
    )
    slices = [
        "2024-09-25 00:00:00 2024-09-29 00:00:00",
        "2024-09-29 00:00:00 2024-10-02 00:00:00",
    ]
    recent = make_entity("recent", "a:", RequestWindow("from", "to"))
    with pytest.raises(IncompleteListingError, match="of things stayed"):
        pull_entities(lake, [make_entity("things", "broken:"), recent], client, ONE)
    assert landed_ids(lake) == row_multiset(
        (f"a:/things x 7 {bounds}",) for bounds in slices
    )
    assert landed_ids(lake, recent) == row_multiset(
        [("a:/recent x 7 2024-09-28 00:00:00 2024-10-04 00:00:00",)]
    )
    landing_runs_df = (
        lake.ledger("runs")
        .read()
        .filter("stage = 'landing'")
        .select("entity", "run_status")
    )
    assert row_multiset(landing_runs_df) == row_multiset(
        [("things", "succeeded"), ("things", "failed"), ("recent", "succeeded")]
    )
