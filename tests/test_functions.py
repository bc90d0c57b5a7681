"""Edge case tests for the column functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.functions import casts, custom_fields, text, times, urls
from lakeloom.functions.arrays import (
    prevent_filter_pushdown,
    json_items,
    latest_element_ids,
)
from lakeloom.functions.json_text import parse_complete_json, parse_json_records
from lakeloom.operators.lineage import derive_load_id
from lakeloom.settings import CustomFieldArray
from tests.support import assert_values, final_plan, make_df, session_settings


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {
                "3.0": 3,
                "-3.7": -3,
                "1e2": 100,
                " 12 ": 12,
                "2.99999999999999999999": 2,
                "2147483647.9": 2**31 - 1,
            },
        ),
        (
            "int",
            {
                "1e-999999999": 0,
                "0e999": 0,
                **dict.fromkeys(
                    ["2147483648", "1e999999999", "1d", "NaN", "\t1", "", None]
                ),
            },
        ),
        (
            "bigint",
            {"9007199254740993.5": 9007199254740993, "9223372036854775808": None},
        ),
        ("boolean", {"true": True, "TRUE": False, "1": False, None: False}),
        (
            "timestamp",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-01-01 00:00:00.0": None,
            },
        ),
        (
            "datetime",
            dict.fromkeys(
                [
                    "2023-02-29 00:00:00",
                    "2024-01-01",
                    "2024-01-01 00:00:60",
                    "0000-01-01 00:00:00",
                ]
            ),
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2024-2-9": None, "2024-02-29 ": None},
        ),
        ("nvarchar(2)", {"longer": "longer"}),
    ],
)
def test_model_casts(any_ansi_mode, data_type, expected):
    assert_values(
        any_ansi_mode, lambda value: casts.cast_model_text(value, data_type), expected
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("bigint", {" +5 ": 5, "-007": -7, "3.0": None, "1e2": None}),
        (
            "decimal(5,2)",
            {
                "2.675": Decimal("2.68"),
                "-.005": Decimal("-0.01"),
                "1e2": Decimal(100),
                "999.995": None,
            },
        ),
        (
            "timestamp",
            {
                "2024-01-01 00:00:00.25": datetime(2024, 1, 1, 0, 0, 0, 250000),
                "2024-01-01T00:00:00": None,
            },
        ),
    ],
)
def test_mapping_casts(any_ansi_mode, data_type, expected):
    assert_values(
        any_ansi_mode, lambda value: casts.cast_text(value, data_type), expected
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            times.duration_minutes,
            {
                "1:02:03": 63,
                "1:02:00": 62,
                " 5:01 ": 6,
                "7": None,
                "1：2": None,
                "1:2\n": None,
            },
        ),
        (times.clean_time_text, {"9：30 pM": "9:30", " AM ": None, "": None}),
        (
            times.load_time,
            {"20240310023000": datetime(2024, 3, 10, 2, 30), "20241399000000": None},
        ),
        (
            text.normalize_codes,
            {
                "002": "2",
                "000": "0",
                "0": "0",
                "01a": "01a",
                "": "",
                "0" + "9" * 30: "9" * 30,
            },
        ),
        (text.strip_white_space, {" a b　\n": "ab"}),
        (
            custom_fields.chosen_keys,
            {
                '[3, "01"]': ["3", "01"],
                "[]": [],
                "[x]": ["[x]"],
                "[[1]]": ["[[1]]"],
                "": None,
            },
        ),
        (
            custom_fields.content_text,
            {"[3,1]": "3, 1", "[]": "", "[03]": "[03]", None: None},
        ),
        (
            lambda value: json_items(custom_fields.parse_array_items(value)),
            {'[3,"a\\"]"]': '["3", "a\\"]"]', "[]": "[]"},
        ),
        (
            lambda url: urls.classify_feed(url, {"a": "1", "b": "2"}),
            {"b?a": "1", "b": "2", "A": None},
        ),
        (
            derive_load_id,
            {
                "/x/20240101000000/load_id=20240202000000/f": "20240202000000",
                "/x/2024/f": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, expected):
    assert_values(spark, function, expected)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.millis_to_seconds, {1999: 1, 999: 0, -1999: -1, 0: None, None: None}),
    ],
)
def test_numeric_functions(spark, function, expected):
    assert_values(spark, function, expected, "int")


def test_only_complete_json_is_parsed(spark):
    valid = {' {"a": 1, "b": [2]} ': ("1", [2]), "{}": (None, None)}
    malformed = [
        '{"a": 1, "b": [2]',
        '{"a": 1, "b":',
        '{"a": 1}}',
        '{"a": 1} {}',
        '{"a": 1}, {}',
        '{"a": 1}, "x": 1',
        "{'a': 1}",
        '{"a": 1, "c": "\n"}',
        "[]",
        "",
        None,
    ]
    assert_values(
        spark,
        lambda col: parse_complete_json(col, "struct<a string, b array<int>>"),
        valid | dict.fromkeys(malformed),
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    expected = {
        '[{"b": "not a list", "a": "kept"}, 1]': [("kept", None), None],
        '{"a": "no array"}': None,
        "[]": [],
    }
    assert_values(
        spark,
        lambda col: parse_json_records(col, "struct<a string, b array<int>>"),
        expected,
    )


def test_decodes_options_in_selection_order_with_custom_field_names(spark):
    field_config = CustomFieldArray("fields", option_key="k", option_value="v")
    options = [("01", "A"), ("1", "later"), ("3", "C")]
    df = make_df(
        spark,
        "keys array<string>, options array<struct<k string, v string>>",
        [(["3", "1", "9", "003"], options)],
    )
    assert df.select(
        custom_fields.decode_options(F.col("keys"), F.col("options"), field_config)
    ).first()[0] == ["C", "A", "C"]


def test_latest_element_ids_keeps_ties(spark):
    df = make_df(
        spark,
        "items array<struct<id string, at string>>",
        [([("a", "1"), ("c", "2"), (None, "2"), ("b", "2")],)],
    )
    assert df.select(latest_element_ids(F.col("items"), "at", "id")).first()[0] == [
        "c",
        "b",
    ]


def test_quoted_literals_and_identifiers_round_trip(spark):
    name, value = "a'b\\c`d.e f", "a'b\\c`d.e ${f}"
    result_df = spark.range(1).selectExpr(
        f"{text.sql_text(value)} AS {text.quote_name(name)}"
    )
    assert result_df.first().asDict() == {name: value}


def test_prevent_filter_pushdown_avoids_duplicate_evaluation(spark):
    df = spark.range(3).withColumn(
        "digest", prevent_filter_pushdown(F.md5(F.col("id").cast("string")))
    )
    assert final_plan(df.filter("digest > 'c' OR digest < '1'")).count("md5(") == 1
