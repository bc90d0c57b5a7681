"""Tests for API records without a declared schema."""

import json

import pytest

from lakeloom.errors import SettingsError
from lakeloom.jobs.datasets import SCHEMAS
from lakeloom.jobs.feeds.schemas import (
    SCHEMALESS_FEEDS,
    discover_feed_schemas,
    infer_feed_schemas,
)
from lakeloom.plans.ingest import Connections, promote_to_model, ingest
from lakeloom.plans.loading import read_target
from lakeloom.session import create_small_df
from lakeloom.settings import ApiSource, Entity, FlattenSpec, Rule, Target
from lakeloom.sources.api import unwrap_envelope
from tests.support import row_multiset, write_tables

ONE, TWO, THREE, FOUR = (f"2024010{day}000000" for day in (1, 2, 3, 4))


def pages(*responses):
    for response_id, (endpoint, load_id, records) in enumerate(responses):
        body = f'{{"paging": {{"total": 0}}, "data": {records if isinstance(records, str) else json.dumps(records)}}}'
        metadata = {
            "response_id": response_id,
            "listing_id": response_id,
            "page_num": 1,
            "endpoint": endpoint,
            "load_id": load_id,
        }
        yield {**metadata, "http_status": 200, "body": body}


def test_detects_schema_drift_for_added_removed_and_retyped_keys(spark, lake, tmp_path):
    responses = pages(
        (
            "/sms/list",
            ONE,
            [
                {"id": 1, "ID": "1", "tags": [[1, None], {"a": {}}, "x", "y"]},
                {"id": 2.5, "tags": []},
            ],
        ),
        ("/sms/list", TWO, []),
        ("/sms/list", THREE, [{"id": "3", "ID": "3", "ok": True}] * 2),
        ("/sms/list", FOUR, [{}]),
        ("/unheard/of", TWO, [{"a.b": None, "a": {"b": 1}}, 7]),
    )
    result_df = discover_feed_schemas(
        spark, write_tables(tmp_path, api_pages=list(responses)), lake
    )
    nested_types = {
        "tags[]": "array,object,string",
        "tags[][]": "null,number",
        "tags[].a": "object",
    }
    expected_sms = [
        (ONE, "id", 2, "number", "added"),
        (ONE, "ID", 1, "string", "added"),
        (ONE, "tags", 2, "array", "added"),
        *((ONE, path, 1, types, "added") for path, types in nested_types.items()),
        (THREE, "id", 2, "string", "retyped"),
        (THREE, "ID", 2, "string", "same"),
        (THREE, "ok", 2, "boolean", "added"),
        *((THREE, path, 0, "", "removed") for path in ("tags", *nested_types)),
        *((FOUR, path, 0, "", "removed") for path in ("id", "ID", "ok")),
    ]
    expected_unknown = [
        (TWO, "a", 1, "object", "added"),
        (TWO, "a.b", 1, "null,number", "added"),
    ]
    assert row_multiset(result_df) == row_multiset(
        [
            *(("/sms/list", *row) for row in expected_sms),
            *(("/unheard/of", *row) for row in expected_unknown),
        ]
    )
    runs_df = (
        lake.ledger("runs")
        .read()
        .filter("stage = 'raw' AND entity = 'sms'")
        .orderBy("load_id")
    )
    assert [row.row_count for row in runs_df.collect()] == [2, 0, 2, 1]
    assert spark.read.parquet(lake.raw(SCHEMALESS_FEEDS[-1])).count() == 2


def test_infers_one_merged_schema_per_endpoint(spark, tmp_path):
    first_record = {"id": 1, "to": ["a"]}
    second_record = {"id": 2, "to": "b", "by": {"n": "c"}}
    responses = pages(
        ("/sms/list", ONE, [first_record]), ("/sms/list", TWO, [second_record])
    )
    schemas_df = infer_feed_schemas(
        spark, write_tables(tmp_path, api_pages=list(responses))
    )
    assert schemas_df.collect() == [
        ("/sms/list", 2, "OBJECT<by: OBJECT<n: STRING>, id: BIGINT, to: VARIANT>")
    ]


def test_schemaless_entity_preserves_all_keys_and_loads_typed_table(spark, lake):
    records = [
        {"id": 1, "agent": {"name": "Ann", "Name": None}, "new": [10**30, "é😀"]},
        {"id": "2"},
        {"other": 3},
    ]
    responses_df = create_small_df(
        spark,
        pages(("/x", ONE, records), ("/x", ONE, '[{"id": 4, "id": 5}]')),
        SCHEMAS["api_pages"],
    )
    expressions = {"id": "record:id::string", "agent": "record:agent.name::string"}
    entity = Entity(
        "shop",
        "tickets",
        "api",
        api=ApiSource(("/x",)),
        rules=(Rule("id_present", "sql", condition="record:id IS NOT NULL"),),
        target=Target(
            "shop", "tickets", columns="id int, agent string", expressions=expressions
        ),
    )
    assert (
        ingest(
            lake,
            [entity],
            Connections(api_responses=responses_df),
            "shop",
            "tickets",
            ONE,
        )
        == 4
    )
    for records_df in (
        spark.read.parquet(lake.raw(entity)),
        unwrap_envelope(responses_df, entity.api),
    ):
        actual_records = [
            row.record.toPython()
            for row in records_df.orderBy("response_id", "record_pos").collect()
        ]
        assert actual_records == [*records, '{"id":4,"id":5}']
    promote_to_model(lake, entity)
    assert row_multiset(read_target(lake, entity.target)) == row_multiset(
        [(1, "Ann"), (2, None)]
    )
    with pytest.raises(SettingsError, match="record schema"):
        Entity("shop", "tickets", "api", api=entity.api, flat=FlattenSpec(("id",)))
