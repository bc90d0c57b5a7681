"""Tests for table sinks, exports, bulk pushes and database publishing."""

import csv
import gzip
import io
import time
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lakeloom.errors import SettingsError
from lakeloom.settings import OutboundJob, TargetField
from lakeloom.sinks import exports
from lakeloom.sinks.layers import write_json_chunks
from lakeloom.sinks.tables import delete_and_insert, full_refresh, snapshot_tables
from tests.support import row_multiset, files_under, make_df, stopped_at, write_files


def csv_rows(content):
    return list(csv.reader(io.StringIO(content.decode(), newline="")))


@pytest.fixture(params=[(), ("id",)], ids=["whole", "partitioned"])
def table(spark, lake, request):
    table = lake.table("model", "things")
    table.create(
        make_df(spark, "name string, id int", [("a", 1), ("b", 2), ("c", None)]),
        *request.param,
    )
    return table


def test_full_refresh_matches_columns_by_name_and_preserves_definition(spark, table):
    definition = table.definition()
    for _ in range(3):
        full_refresh(
            table,
            make_df(spark, "id int, extra int, name string", [(7, 0, "NULL")] * 2),
        )
    assert (
        row_multiset(spark.table(table.name)) == row_multiset([("NULL", 7)] * 2)
        and table.definition() == definition
    )
    with pytest.raises(SettingsError, match="name"):
        full_refresh(table, spark.range(1))


def test_delete_and_insert_keeps_null_predicate_rows_and_is_idempotent(spark, table):
    for _ in range(2):
        delete_and_insert(
            table, "id > 1", make_df(spark, "id int, name string", [(5, "new")])
        )
        assert row_multiset(spark.table(table.name)) == row_multiset(
            [("a", 1), ("c", None), ("new", 5)]
        )


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = row_multiset(table.read())
    with pytest.raises(AnalysisException):
        delete_and_insert(table, "no_such_column = 1", table.read())
    with pytest.raises(PySparkException, match="half-way"):
        table.replace(
            table.read().withColumn(
                "name", F.expr("IF(id = 2, raise_error('half-way'), name)")
            )
        )
    assert (
        row_multiset(spark.table(table.name))
        == row_multiset(table.read())
        == original_rows
    )


def test_next_write_recovers_from_crash_before_catalog_update(spark, table):
    with stopped_at("lakeloom.lake.tables.Table._point_catalog"):
        delete_and_insert(
            table, "id = 1", make_df(spark, "id int, name string", [(1, "new")])
        )
    assert spark.table(table.name).count() == 3
    delete_and_insert(
        table, "id IS NULL", make_df(spark, "id int, name string", [(None, "newer")])
    )
    assert row_multiset(spark.table(table.name)) == row_multiset(
        [("new", 1), ("b", 2), ("newer", None)]
    )


def test_replace_is_atomic_for_catalog_readers(spark, table):
    observed_states, original_sql = [], spark.sql

    def execute_and_record_state(statement):
        original_sql(statement)
        observed_states.append(
            "".join(sorted(row.name for row in spark.table(table.name).collect()))
        )

    with mock.patch.object(spark, "sql", execute_and_record_state):
        table.replace(table.read().selectExpr("upper(name) AS name", "id + 1 AS id"))
    assert observed_states == ["abc", "ABC"]


def test_only_affected_partitions_are_rewritten(spark, lake):
    table = lake.table("model", "months")
    table.create(spark.range(12).selectExpr("id", "id % 4 AS month"), "month")
    unaffected_files = set(table.read(["0", "3"]).inputFiles())
    delete_and_insert(table, "id = 1", spark.sql("SELECT 20L AS id, 2L AS month"))
    assert unaffected_files == set(table.read(["0", "3"]).inputFiles())
    assert row_multiset(spark.table(table.name).select("id")) == row_multiset(
        (n,) for n in (0, *range(2, 12), 20)
    )
    with pytest.raises(PySparkException, match="not to be replaced"):
        table.replace(spark.sql("SELECT 1L AS id, 3L AS month"), ["2"])
    assert table.read().count() == 12


def test_replace_reregisters_table_missing_from_catalog(spark, table):
    spark.sql(f"DROP VIEW {table.name}")
    table.replace(table.read().filter("id = 1"))
    assert row_multiset(spark.table(table.name)) == row_multiset([("a", 1)])


def test_snapshots_are_independent_and_never_overwritten(spark, lake, table):
    original_rows = row_multiset(table.read())
    (snapshot,) = snapshot_tables(spark, [table.name], "_1104")
    for _ in range(2):
        table.replace(table.read().filter("false"))
    with pytest.raises(SettingsError, match="Refusing"):
        snapshot_tables(spark, [table.name], "_1104")
    with pytest.raises(SettingsError, match="does not belong"):
        lake.table("model", "things_1104").create(spark.range(1))
    assert row_multiset(spark.table(snapshot)) == original_rows


def test_json_files_hold_at_most_ten_thousand_records(spark, tmp_path):
    assert write_json_chunks(spark.range(0, 25_000, 1, 1), str(tmp_path)).size == 25_000
    assert sorted(
        content.count(b"\n") for content in files_under(tmp_path).values()
    ) == [5000, 10_000, 10_000]


def test_quoted_csv_export_overwrites_folder_and_round_trips(spark, tmp_path):
    values = [
        "a\r\nb",
        "a\nb",
        "\r",
        " x ",
        '"q"',
        "b\\",
        '\\"',
        "#x",
        "﻿😀",
        "a\x00,b",
        "x" * 100_000,
        "",
        None,
    ]
    df = make_df(spark, "one string, two string", [(value, value) for value in values])
    folder = write_files(tmp_path, {"earlier.csv": "one,two\nold,old\n"})
    assert exports.export_csv(df, folder, parallel=False) == len(values)
    assert row_multiset(exports.read_export(spark, folder, df.schema)) == row_multiset(
        (value or None,) * 2 for value in values
    )
    ((name, content),) = files_under(folder).items()
    assert (
        name.endswith(".csv")
        and content.startswith(b'"one","two"\n"')
        and b'\n"",""\n' in content
    )


@pytest.mark.parametrize("name", ["notes.txt", "inner/part.csv"])
def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path, name):
    with pytest.raises(SettingsError, match="other than an earlier export"):
        exports.export_csv(spark.range(1), write_files(tmp_path, {name: "keep"}))
    assert files_under(tmp_path) == {name: b"keep"}


def test_export_respects_max_file_bytes_with_skewed_row_sizes(spark, tmp_path):
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id", "IF(id < 30, repeat('\"é', 250), '') AS text"
    )
    exports.export_csv(df, str(tmp_path), max_file_bytes=20_000)
    contents = files_under(tmp_path).values()
    assert max(map(len, contents)) <= 20_000
    assert sorted(
        int(row[0]) for content in contents for row in csv_rows(content)[1:]
    ) == list(range(1000))
    with pytest.raises(SettingsError, match="do not fit"):
        exports.export_csv(df, str(tmp_path), max_file_bytes=1000)


@pytest.mark.parametrize("count", [0, 1000])
def test_gzip_export_writes_single_file_with_one_header(spark, tmp_path, count):
    exports.export_gzip(
        spark.range(0, count, 1, 5).selectExpr("id", "NULL AS gap"),
        f"{tmp_path}/ids.csv.gz",
    )
    (content,) = files_under(tmp_path).values()
    assert gzip.decompress(content).decode().splitlines() == [
        "id|gap",
        *(f"{n}|" for n in range(count)),
    ]


PUSH = OutboundJob(
    "ids",
    "batch",
    "Id",
    (TargetField("Id"), TargetField("BATCH")),
    concurrency=2,
    batch_rows=10,
)
