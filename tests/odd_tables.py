"""Small source tables built from random combinations of edge-case values. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.odd_files import EDGE_CASE_FILES

TEXTS = [
    None,
    "",
    "None",
    "nan",
    "NULL",
    "null",
    " a ",
    "[x]",
    'say "hi"',
    "a\\",
    "甲\u00a0乙",
    "😀e\u0301",
    "a\r\nb",
    "a,b|c",
]
TIMES = [
    "2024-03-10 02:30:00",
    "2024-09-30 23:59:59",
    "2024-02-29 00:00:00",
    "2024-10-03 00:00:00",
    "2022-02-23 00:00:00",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-1-1 0:00:00",
    "2024-01-01 00:00:00.5",
    "2024-01-01 00:00:00\n",
    "0000-00-00 00:00:00",
    "None",
    "",
    None,
]
NUMBERS = [
    "1",
    "23",
    "12",
    "3",
    "3.0",
    "-3.7",
    "1e2",
    " 12 ",
    "+7",
    ".5",
    "2.675",
    "1000000.5",
    "99999999999",
    "1d",
    "n/a",
]
CONTENTS = [
    None,
    "",
    "None",
    "null",
    "1",
    "02",
    "3",
    "4",
    "0",
    "12",
    "9",
    "[3,1]",
    '["02", 2]',
    "[]",
    "[x]",
    "[null]",
    '[""]',
]
ATTENDANCE = [
    "1:02:03",
    "1:02:00",
    " 5:01 ",
    "7",
    "1：02",
    "9:30 am",
    "PM",
    "1:2:3:4",
    "1234567:00",
]
CONTACTS = ["ex1", "ex2", "ex3", "EX1", "", "ex4"]
REPS = ["R1", "R2", "R3", "R9", None]
LOADS = ["20240915233000", "20240920233035", "20240924233103", "20240930233145"]
QUANTITIES = [
    None,
    *map(Decimal, ["0", "0", "0", "0.01", "0.5", "1", "-3", "5", "5.05"]),
]


class _RowFactory(random.Random):
    def of(self, *values):
        return self.choice(values)

    def some(self, make_item, max_size=3):
        return self.of(
            None,
            *(
                [make_item() for _ in range(count)]
                for count in (0, 1, max_size, max_size)
            ),
        )

    def moment(self):
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            days=self.of(0, 0, 1, 29, 30, 196, 202), hours=self.of(0, 0, -2.5)
        )

    def option(self, nested=True):
        option = {
            "option_key": self.of("1", "01", "2", "3", "0", "12", "", None),
            "option_value": self.choice(TEXTS),
        }
        return (
            {**option, "sub_option_list": self.some(lambda: self.option(False))}
            if nested
            else option
        )

    def fields(self, *field_ids):
        def make_field():
            field_id = self.choice(field_ids)
            return {
                "field_code": self.of(*[f"CustomField_{field_id}"] * 9, None),
                "content_type": self.of(
                    "text", "droplist", "checkbox", "chained_droplist", None
                ),
                "content": self.choice(ATTENDANCE if field_id == 474 else CONTENTS),
                "option_list": self.some(
                    lambda: self.of(*[self.option()] * 9, None), 6
                ),
            }

        return self.some(
            lambda: self.of(*[make_field()] * 19, None), 2 * len(field_ids)
        )

    def versions(self, key_column, ids, count, make_row):
        """Generate rows with distinct update times spread over a few days, plus some exact duplicates."""
        update_times = (
            self.moment() + timedelta(microseconds=offset) for offset in range(count)
        )
        rows = [
            {key_column: self.choice(ids), "update_time": update_time, **make_row()}
            for update_time in update_times
        ]
        return rows + self.sample(rows, count // 5)

    def activity(self):
        call = {
            "recfile": self.of("https://x.example/a.b.mp3?k=1.2", "plain", "", None),
            "called_number": self.of("007", "", None),
            "call_result": self.of("answered", "Answered", "None", None),
            "start_time": self.choice(TIMES),
            "call_duration": self.of(None, 0, 999, 1999, -1999, self.randrange(10**6)),
        }
        return {
            "create_time": self.of(None, *[self.moment()] * 5),
            "template_name": self.of(
                "visit", "call", "meeting", "equipment", "memo", None
            ),
            "rep_id": self.choice(REPS),
            "rep_name": self.choice(TEXTS),
            "external_user_id": self.of(*CONTACTS, "stranger", None),
            "corp_id": self.of(1, 2, 3, 99, None),
            "biz_field": self.fields(
                465, 469, 470, 474, 475, 495, 496, 497, 531, 533, 746, 894
            ),
            "call_record": self.of(call, call, call, None),
        }

    def hospital(self):
        return {
            "corp_name": self.choice(TEXTS),
            "corp_level": self.choice(TEXTS),
            "corp_size": self.of(None, -1, 0, 1, 4, 5, 9999, 10000, 10001),
            "industry_type_id": self.of(None, 1, 2, 18, 19),
            "corp_city": self.of(
                None,
                [],
                [None],
                ["11", "1101"],
                ["20"],
                ["20", "2001"],
                ["20", "1101"],
                ["30", "1"],
                ["9"],
            ),
            "custom_field": self.fields(24950, 24961, 25058),
        }

    def contact(self):
        return {
            "add_time": self.of(None, self.moment()),
            "real_name": self.of(*TEXTS, "😀" * 80, "x" * 81),
            "nick_name": self.of(None, "n" * 40, "n" * 41),
            "mobile": self.of(
                *TEXTS[:6] * 4,
                f"{self.randrange(30)}",
                "u1",
                "1" * 14,
                "12a" * 5,
                "12\n",
            ),
            "email": self.of(None, "", "a@b", "@b", "a@b@c", "a\n@b", "None"),
            "gender": self.of(None, 0, 1, 2, 9),
            "union_id": self.of(
                *TEXTS[:6], f"u{self.randrange(40)}", f"u{self.randrange(3)}"
            ),
            "corp_id": self.of(1, 1, 1, None),
            "major_follow_user": self.of("R1", "R1", "R2", None),
            "lead_status": self.of("won", "won", "won", None),
            "external_tags": self.some(
                lambda: self.of({"tag_name": self.choice(TEXTS)}, None)
            ),
            "flow_users": self.some(
                lambda: {
                    "user_id": self.choice(REPS),
                    "add_time": self.of(*TIMES[:2], "", None),
                }
            ),
            "custom_fields": self.fields(24939, 24943, 24944, 27331),
        }

    def sparse(self, **values):
        return {key: value for key, value in values.items() if self.random() < 0.9}

    def api_record(self):
        def make_custom_field():
            content = self.of(None, 3, "007", "[1,2]", "None", [10, 19], ["a b", 2], [])
            return self.sparse(
                fieldCode=self.of("CustomField_26948", "CustomField_26914"),
                content=content,
            )

        text_fields = "name content desc title textContent courseTitle customerNumber productName flowUserId ID".split()
        read_counts = self.some(
            lambda: self.sparse(customerName=self.choice(TEXTS), count=self.of(1, "2"))
        )
        return self.sparse(
            **{
                key: self.of(None, *range(1, 12))
                for key in ("id", "submitId", "corpId")
            },
            **{key: self.choice(TEXTS) for key in text_fields},
            **{
                key: self.of(*TIMES, *TIMES[:3] * 3)
                for key in ("beginAt", "createTime", "newsTime", "createdAt")
            },
            **{
                key: self.of(*CONTACTS, None)
                for key in ("externalUserId", "externalUserid")
            },
            courseId=self.randrange(4),
            answerScore=self.of(None, 79, 80, 100, 100),
            agentName=self.of("Ann", "Bo", "ann", "None", "", None),
            talkTime=self.of(None, 0, 5, 61),
            talkRecord=self.of(
                "https://x.example/a.wav?s=1.x", "nodot", "", "None", None
            ),
            preSaleAmount=self.of("1", "2.50", "2.505", "-1", "1" * 13, "", None),
            agentInfo=self.of(None, {}, "", {"id": 4, "name": "nan"}),
            phoneInfo=self.of(
                None, {"Province": self.choice(TEXTS), "province": "wrong case"}
            ),
            customField=self.some(make_custom_field),
            dataRadarResponse=self.of(
                None, {}, *[{"material4DataRadarResponseList": read_counts}] * 4
            ),
            followUser=self.some(
                lambda: self.sparse(extId=self.choice(REPS), remark=self.choice(TEXTS))
            ),
        )

    def api_pages(self):
        endpoints = (
            "call/search " * 4
            + "opportunity/list browse/list material/folder material/markting material/new"
        )
        endpoints += " customer/list sms/list course/list assignment/list other/list"
        pages = []
        for listing_id, endpoint in enumerate(endpoints.split() * 3):
            metadata = {
                "listing_id": listing_id,
                "load_id": self.choice(LOADS),
                "endpoint": f"/{endpoint}",
            }
            metadata["url"] = f"https://x.example/{endpoint}" + self.of(
                "", "?a=1?b", "?in=folder"
            )
            for page_num in self.of(
                [1], [1, 1, 2, 2], [1, 1, 2, 2, 3, 3], [0, 1, 3], [2]
            ):
                records = [self.api_record() for _ in range(self.of(0, 4, 4, 4, 4))]
                total = self.of(None, 4, 8, 12)
                envelope = (
                    {"total": total, "records": records}
                    if "customer" in endpoint
                    else {"paging": {"total": total}, "data": records}
                )
                body = json.dumps(
                    envelope, ensure_ascii=self.of(True, False), separators=(",", ":")
                )
                invalid_responses = [
                    (200, body[:-1]),
                    (200, body + "x"),
                    (500, body),
                    (None, body),
                    (200, None),
                    (200, '{"data":{}}'),
                ]
                responses = [
                    self.choice(invalid_responses)
                    for _ in range(self.of(0, 0, 0, 1, 9, 10))
                ] + [(200, body)]
                pages += [
                    {
                        **metadata,
                        "page_num": page_num,
                        "http_status": status,
                        "body": text,
                    }
                    for status, text in responses
                ]
        return [
            {**page, "response_id": response_id, "fetched_at": self.moment()}
            for response_id, page in enumerate(pages)
        ]

    def comment(self):
        return {
            "id": self.of(None, "", " 5 ", "-6", "1" * 20, *map(str, range(12))),
            **{
                name: self.of(None, "", *NUMBERS)
                for name in ("content_id", "user_id", "likes")
            },
            **{name: self.choice(TIMES) for name in ("created_at", "updated_at")},
            "comment_text": self.choice(TEXTS),
            "open_id": "😀" * self.of(1, 63),
            "union_id": "x" * self.of(0, 64),
            "review_status": self.of("0", "1", "2", "2 ", None),
            "is_pinned": self.of("true", "TRUE", "1", "false", None),
            "load_id": self.choice(LOADS),
        }

    def sale(self):
        return {
            "source_system": self.of(*["current", "legacy"] * 5, "other"),
            "year_month": self.of(*[202401] * 6, 202409, 202312, None),
            "sales_year": self.of(*[2024] * 8, 2023, None),
            "market_code": self.of(3, 3, 3, 3, 5, None),
            "brand_code": self.of(100, None),
            "product_code": self.of(*[1] * 9, None),
            "client_code": self.of(*range(1, 30), None),
            "territory_type_name": self.of("CORE", "CORE", "CORE", "KA", "ka", None),
            "territory_code": self.of("T1", "T1", "T2", "t1", None),
            "is_supplement": self.of("true", "false", "false", "TRUE", "", None),
            "sale_date": self.of(
                None,
                date(2023, 12, 31),
                date(2024, 1, 1),
                date(2024, 3, 31),
                date(2024, 4, 1),
            ),
            "updated_at": self.of(
                None,
                self.moment(),
                datetime(2024, 2, 29, 16, 0, 0, 120000),
                datetime(1969, 12, 31, 23, 59, 59, 5),
            ),
            **{
                name: self.choice(QUANTITIES)
                for name in ("sales_qty", "all_sales_qty", "quantity")
            },
        }

    def ledger_entry(self):
        return {
            "load_id": self.choice(LOADS[:3]),
            "load_status": self.of("success", "failed", "failed", "Success"),
            "load_table_schema": self.of("model", "Model"),
            "load_table_name": self.of("comments", "other", "third"),
            "load_start_time": self.moment(),
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + factory.sample(rows, count // 5)

    def make_area(code, label, children=None):
        return {"area_code": code, "area_label": label, "children": children}

    roster = [
        ("R2", "Ann", "R1"),
        ("R1", "Ann", "R3"),
        ("R3", "Bo", "R2"),
        ("R1", "Cy", "boss"),
        ("R4", "None", "R4"),
        ("R4", "Di", "R3"),
        ("R5", "Ed", None),
        ("R2", "Ann", "R1"),
    ]
    return {
        "biz_records": factory.versions("record_id", range(350), 500, factory.activity),
        "crm_corps": factory.versions("corp_id", range(12), 80, factory.hospital),
        "crm_contacts": factory.versions(
            "external_user_id",
            CONTACTS * 8 + [f"c{n}" for n in range(60)],
            250,
            factory.contact,
        ),
        "api_pages": factory.api_pages(),
        "inbound_files": [
            {"file_path": path, "modified_at": factory.moment(), "file_bytes": content}
            for path, content in EDGE_CASE_FILES.items()
        ],
        "comment_loads": generate_with_duplicates(factory.comment, 400),
        "published_sales": generate_with_duplicates(factory.sale, 1500),
        "sales_transfers": generate_with_duplicates(factory.sale, 120),
        "market_flows": [
            {**factory.sale(), "flow_id": 3 * index - 20} for index in range(40)
        ],
        "area_tree": [
            make_area("11", "Capital", [make_area("1101", "Inner")]),
            make_area(
                "20",
                "North",
                [make_area("2001", "Port"), make_area("2001", "Port again"), None],
            ),
            make_area("30", "South"),
        ],
        "rep_roster": [
            {
                "list_position": position,
                "rep_id": rep_id,
                "rep_name": name,
                "manager_id": manager_id,
                "sales_region": factory.choice(TEXTS),
            }
            for position, (rep_id, name, manager_id) in enumerate(roster)
        ],
        "load_ledger": generate_with_duplicates(factory.ledger_entry, 25),
    }
