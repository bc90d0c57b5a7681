"""Tests for the paginated API Spark data source and config-driven pulls. No network requests are made."""

import io
import json
import uuid
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeloom.errors import IncompleteListingError, SettingsError
from lakeloom.jobs.feeds.landing import pull_feeds, pull_rep_feeds
from lakeloom.plans.ingest import Connections, ingest_all
from lakeloom.plans.land_api import read_landed_records
from lakeloom.plans.pull_api import plan_listings, pull_entities
from lakeloom.settings import (
    ApiSource,
    Entity,
    RequestKeys,
    RequestStyle,
    RequestWindow,
    read_entities,
)
from lakeloom.sources.api import resolve_listings
from lakeloom.sources.api_client import (
    ApiClient,
    HttpTransport,
    Listing,
    PageRange,
    PageRequest,
)
from lakeloom.sources.api_source import read_pages, scan_paged_api
from tests.support import row_multiset, files_under, make_df

LOAD = "20240101000000"
API = ApiSource(("/things",), "id string", "items", "count", url="https://api.example")
WEEKS = RequestWindow("from", "to", history_start="2024-01-01", step_days=7)


@pytest.fixture
def journal(tmp_path):
    (tmp_path / "requests").mkdir()
    return tmp_path / "requests"


def read_logged_requests(log_dir):
    return [json.loads(content) for content in files_under(log_dir).values()]


def make_fake_api(log_dir, first_page=1, **client_options):
    """Return a fake client serving IDs below the ``size`` parameter, two per page. Page 2 times out ``failures`` times."""

    def handle_request(request):
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps({**request.parameters, "page": request.page_num})
        )
        if request.page_num == 2 and request.attempt <= request.parameters.get(
            "failures", 0
        ):
            raise TimeoutError
        size = request.parameters.get("size", 1)
        offset = 2 * (request.page_num - first_page)
        items = [{"id": n} for n in range(size)[offset : offset + 2]]
        return 200, json.dumps(
            {"count": request.parameters.get("total", size), "items": items}
        )

    return ApiClient(handle_request, retry_seconds=0, **client_options)


def entity(name="things", **api_overrides):
    return Entity("shop", name, "api", api=replace(API, **api_overrides))


def landed_ids(lake, api_entity):
    return sorted(
        int(key)
        for (key,) in read_landed_records(lake, api_entity, [LOAD])
        .select("record.id")
        .collect()
    )


def test_paginates_listings_to_the_end_with_retries(spark, journal):
    expected = {
        (5, 5, 0): ("complete", 3, 5),
        (5, None, 2): ("complete", 4, 5),
        (5, 5, 3): ("failed", 1, 2),
        (9, 4, 0): ("complete", 2, 4),
        (1, 10**30, 0): ("complete", 2, 1),
        (3, -1, 0): ("complete", 3, 3),
        (0, 0, 0): ("complete", 1, 0),
        (41, "41", 0): ("complete", 21, 41),
        (70, None, 0): ("complete", 36, 70),
        (200, 200, 0): ("complete", 100, 200),
    }
    sources = (
        replace(API, parameters=dict(zip(("size", "total", "failures"), params)))
        for params in expected
    )
    listings = [Listing("things", api, "/things") for api in sources]
    responses_df = scan_paged_api(
        spark, listings, make_fake_api(journal, max_attempts=3)
    )
    resolved_df = resolve_listings(
        responses_df.withColumn("load_id", F.lit(LOAD))
    ).listings
    assert row_multiset(
        resolved_df.select("listing_id", "state", "pages_taken", "records_taken")
    ) == row_multiset(
        (listing.listing_id, *outcome)
        for listing, outcome in zip(listings, expected.values())
    )
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == len(read_logged_requests(journal))
    )


def test_large_listing_is_split_across_tasks_without_duplicate_requests(spark, journal):
    listing = Listing("things", replace(API, parameters={"size": 400}), "/things")
    responses_df = scan_paged_api(
        spark, [listing], make_fake_api(journal, concurrency=4)
    )
    assert sorted(request["page"] for request in read_logged_requests(journal)) == list(
        range(1, 201)
    )
    pages_per_task = [
        count
        for _, count in responses_df.groupBy(F.shiftright("response_id", 33))
        .count()
        .collect()
    ]
    assert sorted(pages_per_task) == [16, 40, 48, 48, 48]


def test_filter_pushdown_prunes_request_windows(spark, lake, journal):
    windowed_entity = entity(window=WEEKS)
    page_ranges = list(
        map(PageRange, plan_listings([windowed_entity, entity("whole")], lake.run, {}))
    )
    scan_pages = partial(read_pages, spark, make_fake_api(journal), page_ranges)
    june_df = scan_pages(
        "window_start >= '2024-06-10' AND window_end < TIMESTAMP_NTZ '2024-07-01' AND page_num < 9"
    )
    assert june_df.count() == 2 and len(page_ranges) == 41
    assert sorted(
        (request["from"], request["to"]) for request in read_logged_requests(journal)
    ) == [
        ("2024-06-10 00:00:00", "2024-06-17 00:00:00"),
        ("2024-06-17 00:00:00", "2024-06-24 00:00:00"),
    ]
    assert row_multiset(june_df.select(F.spark_partition_id())) == row_multiset(
        [(0,), (1,)]
    )
    assert (
        scan_pages("entity IN ('whole', 'other')").count()
        == scan_pages("window_end IS NULL").count()
        == 1
    )
    assert scan_pages("endpoint LIKE '/none%'").isEmpty()
    unfiltered_df = scan_pages()
    assert (
        unfiltered_df.filter("entity = 'whole'")
        .union(unfiltered_df.filter("entity = 'things'"))
        .count()
        == 41
    )
    assert unfiltered_df.select(F.spark_partition_id()).distinct().count() == 8


def test_time_filter_within_slice_narrows_request_bounds(lake, journal):
    windowed_entity = entity(parameters={"size": 40}, window=WEEKS)
    time_filter = "window_start >= '2024-06-12 08:00:00' AND window_end <= '2024-06-18'"
    log_df = pull_entities(
        lake, [windowed_entity], make_fake_api(journal), LOAD, where=time_filter
    )
    bounds = [
        ("2024-06-12 08:00:00", "2024-06-17 00:00:00"),
        ("2024-06-17 00:00:00", "2024-06-18 00:00:00"),
    ]
    assert row_multiset(
        (request["from"], request["to"]) for request in read_logged_requests(journal)
    ) == row_multiset(bounds * 20)
    assert sorted(json.loads(row.parameters)["from"] for row in log_df.collect()) == [
        start for start, _ in bounds
    ]
    with pytest.raises(AnalysisException, match="page_num"):
        pull_entities(
            lake, [windowed_entity], make_fake_api(journal), LOAD, where="page_num < 3"
        )


def test_supports_zero_based_pagination_and_fails_incomplete_listing(lake, journal):
    client = make_fake_api(journal, first_page=0)
    misconfigured = entity(parameters={"size": 5})
    with pytest.raises(IncompleteListingError, match="things"):
        pull_entities(lake, [misconfigured], client, LOAD)
    assert not landed_ids(lake, misconfigured)
    pull_entities(lake, [entity(parameters={"size": 5}, strict=False)], client, LOAD)
    assert landed_ids(lake, misconfigured) == [2, 3, 4]
    pull_entities(
        lake,
        [entity(parameters={"size": 5}, request=RequestStyle(first_page=0))],
        client,
        LOAD,
    )
    assert landed_ids(lake, misconfigured) == [0, 1, 2, 3, 4]


def test_entities_sharing_an_endpoint_land_separately(lake, journal):
    entities = [
        entity("few", parameters={"size": 1}),
        entity("many", parameters={"size": 3}),
    ]
    entities.append(replace(entities[0], name="twin"))
    pull_entities(lake, entities, make_fake_api(journal), LOAD)
    assert [landed_ids(lake, api_entity) for api_entity in entities] == [
        [0],
        [0, 1, 2],
        [0],
    ]
    assert row_multiset(
        lake.ledger("runs").read().select("entity", "row_count")
    ) == row_multiset([("few", 1), ("many", 3), ("twin", 1)])


def test_config_supports_mixed_request_styles_and_per_key_fan_out(spark, lake):
    def echo_request(request):
        http_request = request.build()
        request_summary = f"{http_request.get_method()} {http_request.full_url} {(http_request.data or b'').decode()} {http_request.get_header('Team')}"
        return 200, json.dumps(
            {"paging": {"total": 1}, "data": [{"said": request_summary}]}
        )

    def make_config(name, **api):
        api |= {
            "endpoints": ["/x"],
            "record_schema": "said string",
            "url": "https://a.example",
            "page_size_key": None,
        }
        return {"domain": "shop", "name": name, "source_system": "api", "api": api}

    per_shop = {"table": "shops", "column": "code", "parameter": "shop"}
    settings = [
        make_config(
            "got",
            request={"kind": "query", "page_key": "p", "first_page": 0},
            per_key=per_shop,
        ),
        make_config(
            "posted",
            request={"kind": "text", "body_prefix": "q=", "headers": {"Team": "red"}},
        ),
    ]
    entities = read_entities(json.dumps(settings))
    shops_df = make_df(spark, "code string", zip(["a b", "a b", None, "c", "d"]))
    connections = Connections(
        tables={"shops": shops_df},
        api_client=ApiClient(echo_request),
        api_filter="NOT listing_key <=> 'd'",
    )
    runs_df = ingest_all(lake, entities, connections, LOAD).select(
        "entity", "run_status", "row_count", "error"
    )
    assert row_multiset(runs_df) == row_multiset(
        [("got", "succeeded", 2, None), ("posted", "succeeded", 1, None)]
    )
    assert sorted(
        row.said
        for api_entity in entities
        for row in spark.read.parquet(lake.raw(api_entity)).collect()
    ) == [
        "GET https://a.example/x?shop=a+b&p=0  None",
        "GET https://a.example/x?shop=c&p=0  None",
        'POST https://a.example/x q={"pageNum": 1} red',
    ]


def test_example_feeds_plan_one_listing_per_week_and_per_shop(spark, lake):
    feeds = read_entities(
        (Path(__file__).parent.parent / "examples" / "feeds.json").read_text()
    )
    listings = plan_listings(feeds, lake.run, {"shops": spark.range(3).toDF("shop_id")})
    assert [listing.entity for listing in listings] == ["calls"] * 40 + ["reviews"] * 3


def test_empty_key_table_lands_nothing_and_missing_key_table_raises(
    spark, lake, journal
):
    keyed_entity = entity(per_key=RequestKeys("shops", "id", "shop"))
    assert pull_entities(
        lake, [keyed_entity], make_fake_api(journal), LOAD, {"shops": spark.range(0)}
    ).isEmpty()
    with pytest.raises(SettingsError, match="no table shops"):
        pull_entities(lake, [keyed_entity], make_fake_api(journal), LOAD)
    assert not read_logged_requests(journal)


def test_rep_feeds_number_records_per_rep(spark, lake):
    def handle_request(request):
        feed = request.style.headers["X-Feed"]
        rep_id = request.parameters["repId"]
        ids = {
            ("messages", "R1"): [7, 7, 8],
            ("lost", "R2"): [9],
            ("customers", "R2"): [None],
        }.get((feed, rep_id), [])
        offset = 2 * (request.page_num - (feed != "messages"))
        records = [
            {"id": key, "externalUserId": f"u{key}"} for key in ids[offset : offset + 2]
        ]
        return 200, json.dumps(
            {
                "paging": {"total": len(ids)},
                "data": records,
                "total": len(ids),
                "records": records,
            }
        )

    roster_df = make_df(spark, "rep_id string", zip(["R1", "R2", "R1", "R3"]))
    assert row_multiset(
        pull_rep_feeds(lake, "https://a.example", ApiClient(handle_request), roster_df)
    ) == row_multiset(
        [
            ("messages", "R1", 1, 0, 7, "u7"),
            ("messages", "R1", 2, 0, 7, "u7"),
            ("messages", "R1", 3, 1, 8, "u8"),
            ("lost", "R2", 1, 1, 9, "u9"),
            ("customers", "R2", 1, 1, None, "uNone"),
        ]
    )


def test_pull_feeds_reports_every_endpoint_and_window(lake):
    def handle_request(request):
        has_data = (
            request.url.endswith("/call/search")
            and request.parameters["startTime"] == "2022-03-01 00:00:00"
        )
        ids = [n // 2 for n in range(201 * has_data)][200 * (request.page_num - 1) :][
            :200
        ]
        return 200, json.dumps(
            {
                "paging": {"total": 201 * has_data},
                "data": [{"id": n} for n in ids],
                "records": [],
            }
        )

    actual = row_multiset(
        pull_feeds(lake, "https://a.example", ApiClient(handle_request))
    )
    assert actual.total() == 159 + 9 and actual > row_multiset(
        [
            ("/call/search", datetime(2022, 3, 1), datetime(2022, 3, 7), 2, 201, 101),
            ("/call/search", datetime(2024, 9, 28), datetime(2024, 10, 4), 1, 0, 0),
            (
                "/opportunity/list",
                datetime(2024, 9, 28),
                datetime(2024, 10, 4),
                1,
                0,
                0,
            ),
            ("/customer/list", None, None, 1, 0, 0),
        ]
    )


def test_builds_http_request_for_each_style():
    page_request = PageRequest(
        "https://api.example/list?v=2", {"from": "a b"}, 3, 1, RequestStyle("query")
    )
    assert (
        page_request.build().full_url
        == "https://api.example/list?v=2&from=a+b&pageNum=3"
    )
    assert json.loads(
        page_request._replace(style=RequestStyle(page_key="page")).build().data
    ) == {"from": "a b", "page": 3}
    # Dummy signature, for testing only.
    transport = HttpTransport(sign=lambda request: request.add_header("Sign", "abc"))
    http_error = HTTPError(page_request.url, 502, "", None, io.BytesIO(b"busy"))
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as mock_urlopen:
        assert transport(page_request._replace(style=RequestStyle("text", "q="))) == (
            502,
            "busy",
        )
    (signed,) = mock_urlopen.call_args.args
    assert (signed.get_method(), signed.data[:3], signed.headers["Sign"]) == (
        "POST",
        b"q={",
        "abc",
    )
    with pytest.raises(SettingsError):
        RequestStyle("soap")
