"""Test jobs on small synthetic datasets against hand-calculated expected results."""

import json
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from lakeloom.jobs.comments import loading as comments
from lakeloom.jobs.comments.entities import COMMENTS_WITHOUT_LOAD_ID
from lakeloom.jobs.datasets import SCHEMAS
from lakeloom.jobs.feeds import landing
from lakeloom.jobs.inbound import layers
from lakeloom.jobs.marts import history
from lakeloom.plans.loading import load_named
from lakeloom.session import create_small_df
from tests.support import row_multiset, write_tables

FEED_URL = "https://api.example/folder"


def day(month, day_of_month):
    return datetime(2024, month, day_of_month)


def make_custom_field(field_id, content, **options):
    option_list = [
        {"option_key": key.lstrip("_"), "option_value": value}
        for key, value in options.items()
    ]
    return {
        "field_code": f"CustomField_{field_id}",
        "content": content,
        "option_list": option_list,
    }


def record(
    record_id,
    template,
    created_at,
    updated_at=None,
    rep="R1",
    contact="ann",
    corp=1,
    **extra,
):
    attrs = {
        "rep_id": rep,
        "external_user_id": contact,
        "corp_id": corp,
        "template_name": template,
    }
    return {
        "record_id": record_id,
        "create_time": created_at,
        "update_time": updated_at or created_at,
        **attrs,
        **extra,
    }


def contact(contact_id, updated_at, rep, corp):
    foreign_keys = {"major_follow_user": rep, "corp_id": corp}
    return {
        "external_user_id": contact_id,
        "update_time": updated_at,
        "real_name": contact_id,
        **foreign_keys,
    }


def make_inventory_record(record_id, corp, device_count, brand):
    fields = [
        make_custom_field(894, device_count),
        make_custom_field(746, brand, _1="Acme", _2="Bolt"),
    ]
    return record(
        record_id, "equipment", day(1, 2), contact=None, corp=corp, biz_field=fields
    )


def pages(**records_by_endpoint):
    for response_id, (name, records) in enumerate(records_by_endpoint.items(), 1):
        body = json.dumps(
            {"total": 9, "records" if name == "customer_list" else "data": records}
        )
        metadata = {
            "endpoint": "/" + name.replace("_", "/"),
            "url": f"{FEED_URL}?page=1",
            "load_id": "20240301000000",
        }
        yield {"response_id": response_id, "http_status": 200, "body": body, **metadata}


def make_readings_response(*readings):
    return {"dataRadarResponse": {"material4DataRadarResponseList": readings}}


def opportunity(opportunity_id, amount, corp, product="Scan"):
    return {
        "id": opportunity_id,
        "preSaleAmount": amount,
        "corpId": corp,
        "flowUserId": "R1",
        "productName": product,
    }


TABLES = {
    "area_tree": [{"area_code": "44", "area_label": "South"}],
    "rep_roster": [
        {
            "list_position": 2,
            "rep_id": "R2",
            "rep_name": "Later line",
            "sales_region": "West",
        },
        {"list_position": 1, "rep_id": "R2", "rep_name": "Rui", "sales_region": "East"},
    ],
    "crm_corps": [
        {"corp_id": 1, "update_time": day(1, 1), "corp_name": "Old name"},
        {
            "corp_id": 1,
            "update_time": day(1, 2),
            "corp_name": "General",
            "corp_level": "3A",
            "corp_city": ["44"],
        },
        {
            "corp_id": 2,
            "update_time": day(1, 1),
            "corp_name": "Idle",
            "corp_city": ["44"],
        },
    ],
    "crm_contacts": [
        contact("ann", day(1, 1), "R1", 1),
        contact("ann", day(2, 10), "R2", 1),
        contact("bo", day(2, 1), "R9", 7),
    ],
    "biz_records": [
        *[
            record(
                1,
                "visit",
                day(1, 5),
                biz_field=[
                    make_custom_field(465, "draft"),
                    make_custom_field(465, "kept"),
                ],
            )
        ]
        * 2,
        record(2, "visit", day(1, 20)),
        record(
            2,
            "call",
            day(1, 20),
            day(2, 3),
            call_record={"call_result": "answered", "call_duration": 1000},
        ),
        record(3, "call", day(2, 18), call_record={"call_result": "missed"}),
        record(
            4,
            "call",
            day(2, 19),
            rep="R2",
            call_record={"call_result": "answered", "call_duration": 5},
        ),
        record(
            5,
            "meeting",
            day(2, 1),
            biz_field=[
                make_custom_field(474, " 1:02:03"),
                make_custom_field(473, "None"),
                make_custom_field(472, "[3,1]"),
            ],
        ),
        make_inventory_record(6, 1, "3", '["01", 2]'),
        make_inventory_record(7, 1, "1", "2"),
        make_inventory_record(8, 9, "2", "7"),
        make_inventory_record(9, 9, "two", "1"),
    ],
    "market_flows": [
        {
            "flow_id": flow_id,
            "client_code": 1,
            "sales_year": year,
            "quantity": Decimal("2.5"),
        }
        for flow_id, year in enumerate([2023, 2024, 2024])
    ],
    "published_sales": [
        {
            "source_system": system,
            "client_code": 1,
            "sales_year": 2024,
            "sales_qty": Decimal(4),
        }
        for system in ("current", "legacy")
    ],
    "api_pages": list(
        pages(
            browse_list=[
                {
                    "id": 1,
                    "desc": "shown",
                    **make_readings_response({"count": 1, "duration": 9}, {"count": 2}),
                },
                {"id": 2, "desc": "also", **make_readings_response()},
                {
                    "id": 3,
                    "desc": "hidden",
                    "content": "nan",
                    "externalUserid": "ann",
                    "newsTime": str(day(2, 19)),
                },
            ],
            opportunity_list=[
                opportunity(1, "999", 5),
                opportunity(1, "10.5", 1),
                opportunity(2, 7, 1),
                opportunity(3, "1.234", 2),
                opportunity(4, None, None, "None"),
                opportunity(None, "1", 3),
            ],
            customer_list=[
                {
                    "externalUserId": "ann",
                    "followUser": [{"extId": "R1", "remark": "x"}, {"extId": "R2"}],
                }
            ],
            material_shared=[{"id": 8, "name": "NULL", "title": "null", "readCnt": 0}],
            sms_list=[
                {
                    "id": 70,
                    "externalUserId": "bo",
                    "createTime": "2024-13-01 00:00:00",
                    "textContent": "[hi]",
                }
            ],
        )
    ),
}


def sale(system, quantity, territory="T1", month=202409):
    keys = {
        "market_code": 1,
        "product_code": 1,
        "client_code": 1,
        "territory_type_name": "A",
    }
    period = {"year_month": month, "sales_year": month // 100}
    return {
        "source_system": system,
        "sales_qty": Decimal(quantity),
        "territory_code": territory,
        **keys,
        **period,
    }


def delivery(flow_id, sold_at, quantity):
    keys = {
        "client_code": 1,
        "product_code": 1,
        "sales_year": 2024,
        "year_month": 202400 + sold_at.month,
    }
    return {
        "flow_id": flow_id,
        "sale_date": sold_at.date(),
        "quantity": Decimal(quantity),
        **keys,
    }


def attempt(load_id, status):
    return {
        "load_id": load_id,
        "load_status": status,
        "load_table_schema": "model",
        "load_table_name": "things",
    }


STAGE_FIELDS = [
    make_custom_field(470, "[2, 1, 7]", _1="CT scan", _2="MR"),
    make_custom_field(495, "02", _2="Second"),
    make_custom_field(497, "[1]", _1="Price talk"),
    make_custom_field(496, "1", _1="Greeting"),
]
CALL = {
    "recfile": "a.b/c.wav?x=1.2",
    "start_time": "2024-01-05 09:30:00",
    "called_number": "7",
    "call_duration": 1999,
}

DETAIL_TABLES = {
    "area_tree": [
        {
            "area_code": code,
            "area_label": label,
            "children": [{"area_code": f"{code}01", "area_label": "Town"}],
        }
        for code, label in (("11", "Capital"), ("44", "South"))
    ],
    "rep_roster": [
        {
            "list_position": position,
            "rep_id": rep,
            "rep_name": "Rui",
            "manager_id": manager,
        }
        for position, (rep, manager) in enumerate([("R1", "R2"), ("R2", "R3")])
    ],
    "crm_corps": [
        {
            "corp_id": 1,
            "corp_size": 10_000,
            "industry_type_id": 3,
            "corp_city": ["44", "4401"],
        },
        {
            "corp_id": 2,
            "corp_city": ["11", "1101"],
            "custom_field": [make_custom_field(24950, "1", _1="A")],
        },
    ],
    "crm_contacts": [
        contact("ann", day(1, 1), "R1", 1)
        | {
            "mobile": "123",
            "gender": 2,
            "custom_fields": [make_custom_field(27331, "[12,2]")],
        },
        contact("ann", day(1, 2), "R1", 1)
        | {"union_id": "u", "external_tags": [{"tag_name": "x"}, {}]},
        contact("ann", day(1, 3), "R2", None) | {"mobile": "12 3", "email": "a@"},
        contact("bo", day(1, 1), "R1", 1) | {"mobile": "9", "union_id": "u"},
    ],
    "biz_records": [
        record(1, "visit", day(1, 5), biz_field=STAGE_FIELDS),
        record(2, "call", day(1, 5), biz_field=STAGE_FIELDS, call_record=CALL),
        make_inventory_record(3, 1, "007", '["01", 2]'),
        record(
            4,
            "memo",
            day(1, 5),
            biz_field=[
                make_custom_field(1, '["002", 9]', _2="Two")
                | {"content_type": "checkbox"}
            ],
        ),
    ],
    "published_sales": [
        sale("current", 5),
        sale("current", 2, None),
        *[sale("legacy", 3)] * 2,
        sale("legacy", 1, "T2"),
    ],
    "market_flows": [
        delivery(1, day(3, 31), 1),
        delivery(2, day(4, 1), 2),
        delivery(3, day(4, 1), 2),
    ],
    "load_ledger": [
        attempt("1", "failed"),
        attempt("2", "failed"),
        attempt("2", "success"),
        attempt("3", "failed"),
    ],
    "comment_loads": [
        {
            "id": "7",
            "content_id": "1",
            "user_id": "23",
            "updated_at": "2024-01-02 00:00:00",
            "load_id": "1",
        },
        {
            "id": "7",
            "content_id": "12",
            "user_id": "3",
            "updated_at": "2024-01-32 00:00:00",
            "load_id": "2",
        },
    ],
    "api_pages": list(
        pages(
            call_search=[
                {
                    "beginAt": str(day(1, 5)),
                    "agentName": "Rui",
                    "customerNumber": "7",
                    "talkRecord": "r.mp3?v=1",
                },
                {"talkRecord": "r.wav", "phoneInfo": {"City": "Town"}},
            ],
            opportunity_list=[
                {
                    "id": 1,
                    "customField": [
                        {"fieldCode": "CustomField_26914", "content": val}
                        for val in ([3, "a"], 4)
                    ],
                }
            ],
        )
    ),
}


def comment(load_day, comment_id, content_id, user_id, likes, status, text):
    timestamps = {
        "created_at": "2024-01-01 08:00:00",
        "updated_at": f"2024-01-0{load_day} 09:00:00",
    }
    values = {
        "likes": likes,
        "review_status": status,
        "comment_text": text,
        "load_id": f"2024010{load_day}000000",
    }
    return {
        "id": comment_id,
        "content_id": content_id,
        "user_id": user_id,
        **timestamps,
        **values,
    }


def sha256_digests(*texts):
    return tuple(sha256(text.encode()).hexdigest() for text in texts)


LOAD_TABLES = {
    "comment_loads": [
        comment(1, "1", "12", "3", "5", "1", "good"),
        comment(1, "2", "1", "23", "2000000", "1", "bad"),
        comment(2, "1", "12", "x", "7", "9", "edited"),
    ],
    "biz_records": [
        record(1, "visit", day(9, 22)),
        record(1, "visit", day(9, 22), day(9, 27)),
        record(2, "visit", day(9, 1)),
        record(3, "visit", day(9, 21), day(9, 24)),
    ],
    "market_flows": [{"flow_id": 1, "updated_at": datetime(2024, 2, 29, 16, 30)}],
}


@pytest.fixture(scope="module")
def load_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("loads"), **LOAD_TABLES)


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.fixture(scope="module")
def detail_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("details"), **DETAIL_TABLES)


def test_snapshot_rerun_overwrites_only_its_date_partition(example_dir, lake):
    initial_df = history.write_snapshots(
        lake, example_dir, [date(2024, 1, 31), date(2024, 2, 29)]
    )
    rows = row_multiset(initial_df)
    files = set(initial_df.inputFiles())
    rerun_df = history.write_snapshots(lake, example_dir, [date(2024, 2, 29)])
    assert row_multiset(rerun_df) == rows and files & set(rerun_df.inputFiles()) == {
        path for path in files if "01-31" in path
    }


def test_enriches_valid_comments_and_profiles_column_widths(spark, tmp_path):
    valid = {
        "id": "1",
        "content_id": "2",
        "review_status": "0",
        "created_at": "2024-01-01 00:00:00",
    }
    rows = [
        valid | {"comment_text": "é" * 64},
        valid | {"id": ""},
        valid | {"created_at": "2024-02-30 00:00:00"},
    ]
    data_dir = write_tables(
        tmp_path, comment_loads=[row | {"load_id": "20240101000000"} for row in rows]
    )
    audit_values = (
        "2024-10-01 00:00:00",
        "enrich",
        "run-1",
        "mysql_CN",
        "CN",
        "0",
        "2024-10-01 00:00:00",
    )
    enriched_df = comments.enrich_loads(spark, data_dir).drop("sys_record_id")
    assert enriched_df.collect() == [
        ("1", "2", "20240101000000", sha256(b"12").hexdigest(), *audit_values)
    ]
    assert row_multiset(comments.profile_column_widths(spark, data_dir)) > row_multiset(
        [
            ("id", 1, 1, "varchar(384)"),
            ("comment_text", 6, 64, "varchar(192)"),
            ("likes", 7, None, "varchar(768)"),
        ]
    )


def test_file_sensor_reports_ready_waiting_and_missing_statuses(spark, tmp_path):
    names = [
        "flow_20240930.csv",
        "flow_20240930.ok",
        "flow_1_20240930.csv",
        "flow_20240929.csv",
        "flow_20240928.ok",
    ]
    data_dir = write_tables(
        tmp_path,
        inbound_files=[{"file_path": f"inbound/flow/{name}"} for name in names],
    )
    assert sorted(
        layers.sense_inbound_files(spark, data_dir, days=3)
        .filter("entity = 'flow'")
        .collect()
    ) == [
        ("flow", "20240928", 0, 0, "missing"),
        ("flow", "20240929", 1, 0, "waiting"),
        ("flow", "20240930", 2, 1, "ready"),
    ]


def test_backfills_missing_loads_below_offset(spark, lake):
    rows = [
        {"id": f"day {load_day}", "load_id": f"2024010{load_day}000000"}
        for load_day in (1, 1, 2, 3)
    ]
    staged_df = create_small_df(spark, rows, SCHEMAS["comment_loads"])
    load_named(lake, COMMENTS_WITHOUT_LOAD_ID, staged_df, "20240102000000")
    backfilled_df = comments.backfill_comments(lake, staged_df).select(
        "id", "loads_added", "offset_after"
    )
    assert sorted(backfilled_df.collect()) == [
        (f"day {load_day}", 1, "20240102000000") for load_day in (1, 1, 2)
    ]
