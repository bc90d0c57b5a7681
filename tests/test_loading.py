"""Tests for loading warehouse tables and restarting interrupted pipeline runs."""

import random
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from lakeloom.context import utc_now
from lakeloom.errors import NoDataError, SettingsError
from lakeloom.jobs.datasets import read_table
from lakeloom.jobs.feeds.entities import CALLS
from lakeloom.jobs.feeds.landing import api_to_model, load_calls
from lakeloom.jobs.inbound.entities import ACCOUNT, FLOW, MEMBER
from lakeloom.lake import storage
from lakeloom.plans.ingest import promote_to_model, ingest
from lakeloom.plans.land_files import land_files
from lakeloom.plans.loading import (
    get_ledger_offset,
    load_named,
    load_skipped,
    load_target,
    read_target,
    rerun_load,
)
from lakeloom.settings import ColumnMapping, Entity, Target
from lakeloom.sinks.layers import overwrite_partitions
from lakeloom.sources.drop_folder import list_drop_folder
from tests.odd_files import FLOW_HEADER
from tests.support import (
    row_multiset,
    files_under,
    make_df,
    stopped_at,
    stopped_before_ledger,
    write_files,
)

ONE, TWO, THREE = (f"2024010{day}000000" for day in (1, 2, 3))
STAGED_ROWS = [
    ("1", ONE),
    ("2", ONE),
    (None, ONE),
    ("2", TWO),
    ("2", TWO),
    (None, TWO),
    ("3", THREE),
]


@pytest.fixture
def staged(spark):
    return make_df(spark, "id string, load_id string", STAGED_ROWS)


def make_entity(**target):
    return Entity("shop", "things", "mysql", target=Target("model", "things", **target))


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        ({}, STAGED_ROWS),
        (
            {"mapping": (ColumnMapping("n", "int", source="id"),)},
            [(1,), (2,), (None,), (2,), (2,), (None,), (3,)],
        ),
        (
            {"mode": "upsert", "keys": ("id",), "columns": "id int"},
            [(1,), (None,), (2,), (2,), (None,), (3,)],
        ),
    ],
)
def test_retry_after_failure_before_ledger_write_is_idempotent(
    spark, lake, staged, target, expected
):
    entity = make_entity(**target)
    assert load_target(lake, entity, staged, through=ONE) == {ONE: 3}
    with stopped_before_ledger("loads"):
        load_target(lake, entity, staged, through=TWO)
    assert get_ledger_offset(lake, entity.target) == ONE
    assert load_target(lake, entity, staged) == {TWO: 3, THREE: 1}
    assert load_target(lake, entity, staged) == {}
    assert row_multiset(
        spark.table(lake.table("model", "things").name)
    ) == row_multiset(expected)
    assert row_multiset(
        lake.ledger("loads").read().select("load_id", "row_count", "load_status")
    ) == row_multiset([(ONE, 3, "success"), (TWO, 3, "success"), (THREE, 1, "success")])
    assert lake.ledger("definitions").read().count() == 1


@pytest.mark.parametrize(
    "target",
    [
        {"keep_load_id": False},
        {
            "mode": "upsert",
            "keys": ("id",),
            "columns": "id string, note string",
            "range_rows": 2,
        },
        {
            "mode": "upsert",
            "keys": ("id",),
            "columns": "id string, note string",
            "partition_by": "id",
        },
    ],
)
def test_late_retried_and_corrected_loads_match_full_load(spark, lake, target):
    rng = random.Random(len(str(target)))
    entity = make_entity(**target)
    rows_by_load = {}
    # Load TWO overrides key "b", then a correction removes it from that load. The appended deliveries are random.
    deliveries = [
        (TWO, ["b", None]),
        (ONE, "ab"),
        (TWO, ["c", None]),
        (THREE, "ac"),
        (THREE, ""),
    ]
    deliveries += [
        (rng.choice([ONE, TWO, THREE]), rng.choices([*"abcd", None], k=4))
        for _ in range(2)
    ]
    for index, (load_id, keys) in enumerate(deliveries):
        rows_by_load[load_id] = [(key, f"delivery {index}", load_id) for key in keys]
        rows = [
            row for load_id in sorted(rows_by_load) for row in rows_by_load[load_id]
        ]
        source_df = make_df(spark, "id string, note string, load_id string", rows)
        load_target(lake, entity, source_df, changed_at={load_id: utc_now()})
        latest_load_by_key = {
            key: load_id for key, _, load_id in rows if key and "keys" in target
        }
        expected = [
            (key, note)
            for key, note, load_id in rows
            if latest_load_by_key.get(key, load_id) == load_id
        ]
        assert row_multiset(
            spark.table(lake.table("model", "things").name)
        ) == row_multiset(expected)


@pytest.mark.parametrize("target", [{}, {"mode": "upsert", "keys": ("id",)}])
def test_table_without_load_id_column_rejects_reload(lake, staged, target):
    entity = make_entity(columns="id string", **target)
    lake.table("model", "things").create(staged.drop("load_id"), last_load=THREE)
    with pytest.raises(SettingsError, match="no load_id column"):
        load_target(lake, entity, staged, changed_at={TWO: utc_now()})


def test_correction_is_applied_after_intervening_load(lake, staged):
    entity = make_entity(columns="id string, load_id string")
    load_target(lake, entity, staged, through=TWO)
    corrected_at = utc_now()
    load_named(lake, entity, staged, THREE)
    load_target(lake, entity, staged.distinct(), changed_at={TWO: corrected_at})
    assert row_multiset(read_target(lake, entity.target)) == row_multiset(
        set(STAGED_ROWS)
    )


def test_mapped_append_preserves_existing_files_and_lists_only_new_partition(
    lake, staged
):
    entity = make_entity(mapping=(ColumnMapping("n", "int", source="id"),))
    load_target(lake, entity, staged, through=TWO)
    files_before = set(read_target(lake, entity.target).inputFiles())
    with mock.patch.object(
        storage, "files_below", wraps=storage.files_below
    ) as listing_spy:
        load_target(lake, entity, staged)
    assert files_before < set(read_target(lake, entity.target).inputFiles())
    listed_partitions = {
        folder.rsplit("/", 1)[1]
        for (folder,), _ in listing_spy.call_args_list
        if "/model/things" in folder
    }
    assert listed_partitions == {f"load_id={THREE}"}


def test_single_key_upsert_rewrites_only_one_key_range(spark, lake):
    entity = make_entity(mode="upsert", keys=("id",), columns="id int", range_rows=100)
    source_df = make_df(
        spark, "id int, load_id string", [*((n, ONE) for n in range(1000)), (500, TWO)]
    )
    load_target(lake, entity, source_df, through=ONE)
    files_before = set(read_target(lake, entity.target).inputFiles())
    load_target(lake, entity, source_df)
    result_df = read_target(lake, entity.target)
    assert spark.read.parquet(*set(result_df.inputFiles()) - files_before).count() < 150
    assert row_multiset(result_df) == row_multiset((n,) for n in range(1000))


def test_new_source_column_evolves_text_table_schema(spark, lake, staged):
    entity = make_entity(keep_load_id=False)
    load_target(lake, entity, staged.dropna(), through=ONE)
    load_target(lake, entity, staged.filter("id = '3'").selectExpr("'x' AS added", "*"))
    assert row_multiset(
        spark.table(lake.table("model", "things").name)
    ) == row_multiset([("1", None), ("2", None), ("3", "x")])
    assert (
        lake.ledger("definitions")
        .read()
        .filter("definition LIKE '%`added` varchar%'")
        .count()
        == 1
    )


def test_named_and_skipped_loads_backfill_without_moving_offset(lake, staged):
    for entity in (
        make_entity(),
        replace(make_entity(), target=Target("model", "keyed", "upsert", ("id",))),
    ):
        assert load_named(lake, entity, staged, TWO) == {TWO: 3}
        assert (
            ONE in load_skipped(lake, entity, staged)
            and load_skipped(lake, entity, staged) == {}
        )
        superseded_rows = row_multiset([("2", ONE)] if entity.target.keys else [])
        assert (
            row_multiset(read_target(lake, entity.target))
            == row_multiset(STAGED_ROWS[:-1]) - superseded_rows
        )
        assert get_ledger_offset(lake, entity.target) == TWO
    with pytest.raises(NoDataError):
        load_named(lake, entity, staged, "20200101000000")


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_upsert_does_not_rewrite_partitions_without_matching_keys(
    spark, lake, staged, partition_by
):
    entity = make_entity(
        mode="upsert",
        keys=("id",),
        columns="id int, load_id string",
        partition_by=partition_by,
    )
    for load_id in (ONE, TWO):
        load_target(lake, entity, staged, through=load_id)
    files_before = set(read_target(lake, entity.target).inputFiles())
    load_target(lake, entity, staged)
    result_df = read_target(lake, entity.target)
    assert files_before < set(result_df.inputFiles())
    assert row_multiset(result_df) == row_multiset(
        [(1, ONE), (None, ONE), (2, TWO), (2, TWO), (None, TWO), (3, THREE)]
    )


def test_interrupted_rewrite_preserves_existing_rows(lake, staged):
    entity = make_entity(mode="upsert", keys=("id",), columns="id int")
    load_target(lake, entity, staged, through=ONE)
    with stopped_at("lakeloom.lake.storage.write_text"):
        load_target(lake, entity, staged)
    assert row_multiset(read_target(lake, entity.target)) == row_multiset(
        [(1,), (2,), (None,)]
    )
    assert load_target(lake, entity, staged) == {TWO: 3, THREE: 1}


def test_varchar_widths_are_inferred_and_widened_from_data(spark, lake):
    entity = make_entity()
    source_df = make_df(
        spark,
        "a string, b string, load_id string",
        [("x" * 64, None, ONE), ("x" * 200, "y", TWO)],
    )
    load_target(lake, entity, source_df, through=ONE)
    load_target(lake, entity, source_df)
    initial_ddl, widened_ddl = (
        row.definition
        for row in lake.ledger("definitions").read().orderBy("logged_at").collect()
    )
    assert (
        "`a` varchar(192), `b` varchar(768)" in initial_ddl
        and "`a` varchar(600), `b` varchar(768)" in widened_ddl
    )
    assert row_multiset(
        spark.table(lake.table("model", "things").name)
    ) == row_multiset(source_df)


def test_latest_only_with_truncation_permanently_skips_older_loads(spark, lake, staged):
    entity = make_entity(latest_only=True, cleanup="true")
    load_target(lake, entity, staged, through=ONE)
    assert [load_target(lake, entity, staged) for _ in range(2)] == [{THREE: 1}, {}]
    assert row_multiset(
        spark.table(lake.table("model", "things").name)
    ) == row_multiset([("3", THREE)])


def test_cleanup_runs_before_insert_and_aborts_load_on_failure(lake, staged):
    mapping = (ColumnMapping("n", "int", source="id"),)
    load_target(lake, make_entity(mapping=mapping), staged, through=ONE)
    with pytest.raises(AnalysisException):
        load_target(lake, make_entity(mapping=mapping, cleanup="missing > 1"), staged)
    assert row_multiset(
        lake.ledger("loads").read().filter("load_status = 'failed'").select("load_id")
    ) == row_multiset([(TWO,), (THREE,)])
    load_target(lake, make_entity(mapping=mapping, cleanup="n > 1"), staged)
    assert row_multiset(lake.table("model", "things").read()) == row_multiset(
        [(1,), (None,), (2,), (2,), (None,), (3,)]
    )


def test_rerun_load_preserves_files_of_other_loads(spark, staged, tmp_path):
    folder = str(tmp_path / "layer")
    overwrite_partitions(staged, folder, "load_id")
    other_load_files = {
        name: content
        for name, content in files_under(folder).items()
        if TWO not in name
    }
    for transform, remaining_count in (
        (lambda df: df.dropna().distinct(), 1),
        (lambda df: df.filter("false"), 0),
    ):
        for load_id in (TWO, TWO, "20991231000000"):
            rerun_load(spark, folder, load_id, transform)
        assert spark.read.parquet(folder).count() == 4 + remaining_count
    assert other_load_files.items() <= files_under(folder).items()
    with pytest.raises(SettingsError, match="14 digits"):
        rerun_load(spark, folder, "../elsewhere", lambda df: df)


def test_promote_to_model_handles_interruptions_and_late_arriving_files(
    spark, lake, tmp_path
):
    def land_flow_file(name, *doc_numbers):
        lines = "".join(f"{name},{doc_no},2024-01-01,1,1,1\n" for doc_no in doc_numbers)
        files = {
            f"inbound/flow/flow_{name}.csv": f"{FLOW_HEADER}\n{lines}",
            f"inbound/flow/flow_{name}.ok": "",
        }
        land_files(
            lake,
            [FLOW],
            list_drop_folder(spark, write_files(tmp_path / "drop", files), [FLOW]),
        )

    land_flow_file("20240101", "A", "B")
    land_flow_file("20240102", "B")
    for stage in ("promote_to_raw", "promote_to_enriched", "load_target"):
        with stopped_at(f"lakeloom.plans.ingest.{stage}"):
            promote_to_model(lake, FLOW)
    with stopped_before_ledger("loads"):
        promote_to_model(lake, FLOW)
    for _ in range(2):
        promote_to_model(lake, FLOW)
    assert set(
        dict(lake.ledger("runs").read().groupBy("stage").count().collect()).values()
    ) == {2}

    land_flow_file("7_20240101", "B", "C")
    promote_to_model(lake, FLOW)
    documents_df = read_target(lake, FLOW.target).select("doc_no", "note")
    assert row_multiset(documents_df) == row_multiset(
        [("A", "20240101"), ("B", "20240102"), ("C", "7_20240101")]
    )

    land_flow_file("20240102", "D")
    promote_to_model(lake, FLOW)
    assert row_multiset(
        read_target(lake, FLOW.target).select("doc_no")
    ) == row_multiset("ABBCD")


def test_retried_full_load_of_calls_matches_incremental_loads(spark, odd_dir, lake):
    source_dfs = [
        read_table(spark, odd_dir, name) for name in ("api_pages", "rep_roster")
    ]
    with stopped_before_ledger("loads"):
        load_calls(lake, *source_dfs)
    load_calls(lake, *source_dfs)
    assert row_multiset(read_target(lake, CALLS.target)) == row_multiset(
        api_to_model(spark, odd_dir)
    )
