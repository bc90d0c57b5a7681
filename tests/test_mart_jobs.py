"""Check marts and estimates with no exact SQL equivalent against plain Python or holdout data."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest
from lakeloom.functions.text import BLANK_MARKERS, NULL_MARKERS
from lakeloom.jobs.feeds.landing import api_to_model
from lakeloom.jobs.marts import sql
from lakeloom.jobs.marts.potential import score_potential_contacts
from tests.plain_files import api_records, parse_strict_datetime, records
from tests.support import row_multiset, table_rows, write_tables


def current_contacts(data_dir):
    versions = sorted(
        table_rows(data_dir, "crm_contacts"), key=lambda row: row["update_time"]
    )
    return {row["external_user_id"]: row for row in versions}


def readings_by_contact(data_dir):
    readings_by_member = defaultdict(set)
    for _, record in records(data_dir, "academy"):
        if (read_at := parse_strict_datetime(record["read at"])) and record[
            "member"
        ] not in (None, *BLANK_MARKERS):
            readings_by_member[record["member"]].add((read_at, record["title"]))
    return {
        contact_id: readings_by_member[row["union_id"]]
        for contact_id, row in current_contacts(data_dir).items()
    }


def test_call_table_keeps_latest_record_per_call(spark, data_dir):
    roster = sorted(
        table_rows(data_dir, "rep_roster"), key=lambda row: -row["list_position"]
    )
    rep_ids = {row["rep_name"]: row["rep_id"] for row in roster}
    calls_by_id = {}
    for page, record in api_records(data_dir, "/call/search"):
        fields = {**record, "Province": (record.get("phoneInfo") or {}).get("Province")}
        get_field = {
            key: text for key, text in fields.items() if text not in NULL_MARKERS
        }.get
        if get_field("id") is not None and (
            begin_at := parse_strict_datetime(get_field("beginAt"))
        ):
            details = map(
                get_field, ("customerNumber", "talkTime", "callResult", "Province")
            )
            agent_name = get_field("agentName")
            calls_by_id[get_field("id")] = (
                get_field("id"),
                begin_at,
                agent_name,
                rep_ids.get(agent_name),
                *details,
                page["load_id"],
            )
    assert row_multiset(api_to_model(spark, data_dir)) == row_multiset(
        calls_by_id.values()
    )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.60), ("sf0.1", 0.70)])
def test_holdout_scores_meet_minimum_roc_auc(spark, scale, least_area):
    scored_rows = score_potential_contacts(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    positives, negatives = (
        sorted(row.score for row in scored_rows if row.is_potential is label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    assert u_statistic / (len(positives) * len(negatives)) >= least_area


def test_scores_default_to_half_with_single_class_training_data(spark, tmp_path):
    def make_contact(contact_id, add_time, raw_label):
        fields = [{"field_code": "CustomField_27331", "content": raw_label}]
        return {
            "external_user_id": contact_id,
            "update_time": datetime(2024, 9, 1),
            "add_time": add_time,
            "custom_fields": fields,
        }

    training_time = datetime(2024, 3, 31)
    holdout_time = datetime(2024, 4, 1)
    contacts = [
        make_contact("a", training_time, "[1]"),
        make_contact("b", training_time, "null"),
        make_contact("c", holdout_time, "12"),
        make_contact("d", None, "01"),
    ]
    scored_df = score_potential_contacts(
        spark, write_tables(tmp_path, crm_contacts=contacts)
    )
    assert row_multiset(scored_df) == row_multiset(
        [("b", None, 0.5), ("c", False, 0.5), ("d", True, 0.5)]
    )
