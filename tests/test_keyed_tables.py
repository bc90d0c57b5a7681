"""Tests for keyed tables: data skipping by key bounds, replicas, and resent files."""

import random
import re
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from lakeloom.context import utc_now
from lakeloom.jobs.inbound import corrections
from lakeloom.jobs.inbound.entities import ACCOUNT_REPLICA, FLOW
from lakeloom.jobs.inbound.layers import files_to_model
from lakeloom.lake.key_bounds import KeyBounds, LoadBounds
from lakeloom.operators.joins import range_semi_join
from lakeloom.plans.land_files import land_files
from lakeloom.plans.loading import load_named, load_skipped, load_target, read_target
from lakeloom.settings import Entity, Target
from lakeloom.sources.drop_folder import list_drop_folder
from lakeloom.sources.loads import read_parquet_or_empty
from tests.odd_files import FLOW_HEADER
from tests.plain_files import parse_strict_datetime, records
from tests.support import (
    row_multiset,
    files_under,
    make_df,
    session_settings,
    stopped_at,
    table_rows,
    write_files,
    write_tables,
)

ONE, TWO, THREE = (f"2024010{day}000000" for day in (1, 2, 3))


def make_entity(mode="upsert", keys=("id",), **target):
    return Entity(
        "shop",
        "things",
        "mysql",
        target=Target("model", "things", mode, keys, **target),
    )


def test_range_semi_join_matches_brute_force(spark):
    rng = random.Random(0)
    ranges = [
        (f"r{n}", low := rng.randrange(3000), low + rng.choice([0, 0, 1, 9, 900]))
        for n in range(400)
    ]
    ranges_df = make_df(spark, "a string, b int, c int", ranges)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for points in (
            [],
            [ranges[0][1]] * 500 + [-1, 9999],
            [rng.randrange(3000) for _ in range(700)],
        ):
            matched_df = range_semi_join(
                ranges_df, make_df(spark, "x int", zip(points))
            )
            assert row_multiset(matched_df) == row_multiset(
                (name,)
                for name, low, high in ranges
                if any(low <= x <= high for x in points)
            )


def test_upsert_prunes_partitions_by_key_bounds(spark, lake):
    entity = make_entity(
        keys=("shop", "id"),
        columns="shop string, id int, load_id string",
        range_rows=100,
    )
    history = [("a", n, ONE) for n in range(1000)] + [("a", None, ONE)]
    updates = [
        ("a", 500, TWO),
        ("a", -1, TWO),
        ("b", 7, TWO),
        ("a", None, TWO),
        ("a", 500, THREE),
    ]
    source_df = make_df(spark, "shop string, id int, load_id string", history + updates)
    load_target(lake, entity, source_df, through=ONE)
    dfs_by_path = {
        Path(urlsplit(uri).path): spark.read.parquet(uri)
        for uri in read_target(lake, entity.target).inputFiles()
    }
    pruned_files = {
        path: path.read_bytes()
        for path, file_df in dfs_by_path.items()
        if file_df.filter("id = 500").isEmpty()
    }
    # Corrupt the files that should be pruned so the load fails if it reads any of them.
    for path in pruned_files:
        path.write_bytes(b"not to be opened")
    for load_id in (TWO, THREE):
        load_target(lake, entity, source_df, through=load_id)
    for path, content in pruned_files.items():
        path.write_bytes(content)
    assert len(pruned_files) >= 9
    assert row_multiset(read_target(lake, entity.target)) == row_multiset(
        history + updates
    ) - row_multiset([("a", 500, ONE), ("a", 500, TWO)])


def test_correcting_old_load_does_not_rewrite_later_loads(spark, lake):
    entity = make_entity(columns="id int, load_id string")
    later_rows = [(2, TWO), (3, TWO), (4, THREE)]
    load_target(
        lake,
        entity,
        make_df(spark, "id int, load_id string", [(1, ONE), (2, ONE), *later_rows]),
    )
    later_files = {
        uri for uri in read_target(lake, entity.target).inputFiles() if ONE not in uri
    }
    corrected_df = make_df(
        spark, "id int, load_id string", [(3, ONE), (5, ONE), *later_rows]
    )
    assert load_target(lake, entity, corrected_df, changed_at={ONE: utc_now()}) == {
        ONE: 2
    }
    result_df = read_target(lake, entity.target)
    assert row_multiset(result_df) == row_multiset(
        [(5, ONE), *later_rows]
    ) and later_files < set(result_df.inputFiles())


def test_key_falls_back_to_load_between_two_corrected_loads(spark, lake):
    entity = make_entity(columns="id int, load_id string")
    unchanged_rows = [(1, ONE), (1, TWO), (1, TWO)]
    load_target(
        lake,
        entity,
        make_df(spark, "id int, load_id string", [*unchanged_rows, (1, THREE)]),
    )
    corrected_df = make_df(
        spark, "id int, load_id string", [*unchanged_rows, (2, THREE)]
    )
    load_target(
        lake, entity, corrected_df, changed_at=dict.fromkeys([ONE, THREE], utc_now())
    )
    assert row_multiset(read_target(lake, entity.target)) == row_multiset(
        [(1, TWO), (1, TWO), (2, THREE)]
    )


def test_removed_key_lookup_prunes_loads_by_key_bounds(spark, lake, tmp_path):
    entity = make_entity(columns="id int, load_id string")
    schema = "id string, load_id string"
    earlier_rows = [
        ("9", ONE),
        ("10", ONE),
        ("11", ONE),
        (None, ONE),
        ("100", TWO),
        ("900", TWO),
    ]
    make_df(spark, schema, earlier_rows).write.partitionBy("load_id").parquet(
        str(tmp_path / "source")
    )

    def make_source_df(*latest_keys):
        latest_df = make_df(spark, schema, [(key, THREE) for key in latest_keys])
        return read_parquet_or_empty(spark, str(tmp_path / "source"), schema).union(
            latest_df
        )

    load_target(lake, entity, make_source_df("9", "10", "1000", "1001"))
    assert not files_under(f"{lake.table('model', 'things').folder}/_load_bounds")
    load_named(lake, entity, make_source_df("10", "1000", "1001"), THREE)
    # Corrupt the files that should be pruned so the load fails if it reads any of them.
    for path in (tmp_path / "source" / f"load_id={TWO}").glob("*.parquet"):
        path.write_bytes(b"not to be opened")
    load_named(lake, entity, make_source_df("1000"), THREE)
    expected = [
        (9, ONE),
        (10, ONE),
        (11, ONE),
        (None, ONE),
        (100, TWO),
        (900, TWO),
        (1000, THREE),
    ]
    assert row_multiset(read_target(lake, entity.target)) == row_multiset(expected)


def test_load_bounds_are_recomputed_after_correction(spark, lake):
    entity = make_entity(columns="id int, load_id string")
    table = lake.table("model", "things")

    def make_source_df(first_keys, second_keys):
        return make_df(
            spark,
            "id int, load_id string",
            [(key, ONE) for key in first_keys] + [(key, TWO) for key in second_keys],
        )

    load_target(lake, entity, make_source_df([1], [1, 7, 8]))
    load_named(lake, entity, make_source_df([1], [7, 8]), TWO)
    assert row_multiset(LoadBounds(table, ["id"]).read()) == row_multiset(
        [(ONE, (1,), (1,))]
    )
    load_named(lake, entity, make_source_df([1, 7], [7, 8]), ONE)
    load_named(lake, entity, make_source_df([1, 7], [8]), TWO)
    assert row_multiset(table.read()) == row_multiset([(1, ONE), (7, ONE), (8, TWO)])


def test_key_bounds_are_stored_once_table_has_multiple_partitions(spark, lake):
    entity = make_entity(columns="id int, load_id string")
    table = lake.table("model", "things")
    source_df = make_df(
        spark, "id int, load_id string", [(1, ONE), (5, ONE), (5, TWO), (9, TWO)]
    )
    load_target(lake, entity, source_df, through=ONE)
    assert not files_under(f"{table.folder}/_bounds")
    load_target(lake, entity, source_df)
    assert files_under(f"{table.folder}/_bounds") and row_multiset(
        table.read()
    ) == row_multiset([(1, ONE), (5, TWO), (9, TWO)])
    assert row_multiset(KeyBounds(table, ["id"]).read()) == row_multiset(
        [(f"{ONE}/0", (1,), (1,)), (f"{TWO}/0", (5,), (9,))]
    )


def test_stale_key_bounds_are_recomputed(spark, lake):
    entity = make_entity(columns="id int, load_id string")
    table = lake.table("model", "things")
    source_df = make_df(
        spark, "id int, load_id string", [(1, ONE), (5, TWO), (5, THREE)]
    )
    load_target(lake, entity, source_df, through=ONE)
    with stopped_at("lakeloom.lake.key_bounds.KeyBounds._store"):
        load_target(lake, entity, source_df, through=TWO)
    load_target(lake, entity, source_df)
    assert row_multiset(table.read()) == row_multiset([(1, ONE), (5, THREE)])
    assert row_multiset(KeyBounds(table, ["id"]).read()) == row_multiset(
        [(f"{ONE}/0", (1,), (1,)), (f"{THREE}/0", (5,), (5,))]
    )


@pytest.mark.parametrize(
    ("latest_only", "cleanup"), [(True, "true"), (False, "true"), (True, None)]
)
def test_snapshot_target_does_not_backfill_skipped_loads(
    spark, lake, latest_only, cleanup
):
    entity = make_entity(
        "append",
        (),
        columns="id int, load_id string",
        latest_only=latest_only,
        cleanup=cleanup,
    )
    source_df = make_df(
        spark, "id int, load_id string", [(1, ONE), (1, TWO), (1, THREE)]
    )
    load_named(lake, entity, source_df, THREE)
    assert load_skipped(lake, entity, source_df) == {} and row_multiset(
        read_target(lake, entity.target)
    ) == row_multiset([(1, THREE)])


REPLICA = make_entity(
    "replicate",
    columns="id string, stamp int, gone boolean",
    version=("stamp",),
    deleted="gone",
)
VERSIONS_SCHEMA = "id string, stamp int, gone boolean, load_id string"


@pytest.mark.parametrize("order", list(permutations([ONE, TWO, THREE]))[1::2])
def test_replica_is_independent_of_load_order(spark, lake, order):
    rows_by_load = {
        ONE: [
            ("kept", 9, False),
            ("deleted", 1, False),
            ("revived", 1, False),
            (None, 1, False),
        ],
        TWO: [
            ("kept", 2, True),
            ("deleted", 5, True),
            ("revived", 2, True),
            ("new", 1, None),
            ("new", 10, None),
        ],
        THREE: [("deleted", 4, False), ("revived", 3, False), ("revived", 3, False)],
    }
    source_rows = []
    for load_id in order:
        source_rows += [(*row, load_id) for row in rows_by_load[load_id]]
        load_target(
            lake,
            REPLICA,
            make_df(spark, VERSIONS_SCHEMA, source_rows),
            changed_at={load_id: utc_now()},
        )
    expected = row_multiset(
        [("kept", 9, False), ("revived", 3, False), ("new", 10, None)]
    )
    assert (
        row_multiset(spark.table(lake.table("model", "things").name))
        == row_multiset(read_target(lake, REPLICA.target))
        == expected
    )


def test_replica_keys_removed_by_correction_fall_back_to_other_loads(spark, lake):
    unchanged_rows = [
        ("a", 1, False, ONE),
        ("b", 1, False, ONE),
        ("b", 2, False, THREE),
    ]
    load_target(
        lake,
        REPLICA,
        make_df(
            spark,
            VERSIONS_SCHEMA,
            [*unchanged_rows, *((key, 9, key == "a", TWO) for key in "abc")],
        ),
    )
    load_target(
        lake,
        REPLICA,
        make_df(spark, VERSIONS_SCHEMA, [*unchanged_rows, ("d", 1, False, TWO)]),
        changed_at={TWO: utc_now()},
    )
    assert row_multiset(read_target(lake, REPLICA.target)) == row_multiset(
        [("a", 1, False), ("b", 2, False), ("d", 1, False)]
    )


def test_account_replica_keeps_latest_record_per_non_deleted_account(
    spark, data_dir, lake
):
    latest_by_id, invalid_count = {}, 0
    for file, record in sorted(
        records(data_dir, "account"),
        key=lambda pair: pair[1].get("systemmodstamp") or "",
    ):
        modified_at = parse_strict_datetime(
            re.sub(r"Z\Z", "000Z", record.get("systemmodstamp") or ""),
            "%Y-%m-%dT%H:%M:%S.%fZ",
        )
        if modified_at and record.get("id"):
            values = map(
                record.get, ("id", "name", "phone", "fax", "ownerid", "tier__c")
            )
            latest_by_id[record["id"]] = record.get("isdeleted") != "true" and (
                *values,
                modified_at,
                file.load_id,
            )
        else:
            invalid_count += 1
    assert row_multiset(
        corrections.replicate_crm_object(spark, data_dir, lake)
    ) == row_multiset(filter(None, latest_by_id.values()))
    assert (
        read_parquet_or_empty(
            spark, lake.quarantine(ACCOUNT_REPLICA), "id string"
        ).count()
        == invalid_count
    )


def dropped(files):
    modified_at = datetime(2024, 1, 1)
    return [
        {"file_path": path, "modified_at": modified_at, "file_bytes": text.encode()}
        for path, text in files
    ]


def test_account_replica_handles_version_ties_and_schema_evolution(
    spark, lake, tmp_path
):
    iso_timestamp = "2024-03-10T02:30:00.250Z"
    tied_lines = "".join(
        f"{key},{n},{iso_timestamp}\n" for n in range(12) for key in "AB"
    )
    files = {
        "inbound/account/account_20240101.csv": f"FAX,id,SystemModstamp\nf,B,{iso_timestamp}\nf,C,2024-02-30T00:00:00.000Z\n",
        "inbound/account/account_1_20240102.csv": f"Id,Name,SystemModstamp\n{tied_lines}",
    }
    data_dir = write_tables(tmp_path, inbound_files=dropped(files.items()))
    modified_at = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    for _ in range(2):
        assert row_multiset(
            corrections.replicate_crm_object(spark, data_dir, lake)
        ) == row_multiset(
            [
                ("A", "11", None, None, None, None, modified_at, TWO),
                ("B", None, None, "f", None, None, modified_at, ONE),
            ]
        )
    assert row_multiset(
        spark.table(lake.table("model", "accounts").name)
    ) == row_multiset(read_target(lake, ACCOUNT_REPLICA.target))
    definitions = lake.ledger("definitions").read().orderBy("logged_at").collect()
    assert ["`fax`" in row.definition for row in definitions] == [False, True]


def flow_file(name, *doc_numbers):
    return f"inbound/flow/flow_{name}.csv", FLOW_HEADER + "".join(
        f"\n,{doc_no},2024-01-01,1,2,3" for doc_no in doc_numbers
    )


def test_resent_files_replace_only_their_own_rows(spark, lake, tmp_path):
    original_files = [
        flow_file("20240101", "A", "B"),
        flow_file("20240102", "B", "C", ""),
        flow_file("5_20240102", "D"),
    ]
    original_files += [flow_file("20240103", "E")]
    marker_files = [(path.replace(".csv", ".ok"), "") for path, _ in original_files]
    resent_files = [
        flow_file("20240102", "X"),
        original_files[0],
        flow_file("20240109", "Y"),
        flow_file("20240102", "E", "F"),
    ]
    inbound_rows = dropped([*original_files, *marker_files, flow_file("20240109", "Y")])
    files_to_model(spark, write_tables(tmp_path, inbound_files=inbound_rows), lake)

    def list_other_load_files():
        return {
            name
            for layer in (lake.raw, lake.enriched)
            for name in files_under(layer(FLOW))
            if TWO not in name
        }

    files_before = list_other_load_files()
    resent_rows = [
        {"resend_id": n, **file} for n, file in enumerate(dropped(resent_files))
    ]
    data_dir = write_tables(
        tmp_path, inbound_files=inbound_rows, resent_files=resent_rows
    )
    expected = [
        ("A", 0, ONE, ONE),
        ("B", 0, ONE, TWO),
        ("D", 2, TWO, TWO),
        ("E", 3, THREE, THREE),
        ("F", 1, TWO, None),
    ]
    for _ in range(2):
        assert row_multiset(
            corrections.corrected_file_reload(spark, data_dir, lake)
        ) == row_multiset(
            (
                doc_no,
                date(2024, 1, 1),
                1,
                2,
                3,
                None,
                original_files[file_index][0],
                *load_ids,
            )
            for doc_no, file_index, *load_ids in expected
        )
        assert len(files_under(lake.path("archive"))) == len(original_files) + 2
    assert (
        list_other_load_files() == files_before
        and spark.read.parquet(lake.quarantine(FLOW)).isEmpty()
    )


def test_applying_corrections_matches_full_load_of_corrected_files(
    spark, sample_dir, tmp_path
):
    resent_files = sorted(
        table_rows(sample_dir, "resent_files"), key=lambda row: row["resend_id"]
    )
    latest_by_path = {row["file_path"]: row for row in resent_files}
    corrected_files = [
        latest_by_path.get(row["file_path"], row)
        for row in table_rows(sample_dir, "inbound_files")
    ]
    previous_load_ids = dict(
        files_to_model(spark, sample_dir).select("doc_no", "load_id").collect()
    )
    full_load_rows = (
        files_to_model(spark, write_tables(tmp_path, inbound_files=corrected_files))
        .drop("sys_primary_key")
        .collect()
    )
    expected = row_multiset(
        (*row, previous_load_ids.get(row.doc_no)) for row in full_load_rows
    )
    assert (
        row_multiset(corrections.corrected_file_reload(spark, sample_dir)) == expected
    )


def test_unchanged_resent_file_is_not_landed_again(spark, lake, tmp_path):
    landed_counts = []
    for load_id, doc_no in ((ONE, "A"), (TWO, "A"), (THREE, "B")):
        path, text = flow_file("20240101", doc_no)
        drop_folder = write_files(
            tmp_path / "drop", {path: text, path.replace(".csv", ".ok"): ""}
        )
        landed_counts.append(
            land_files(
                lake, [FLOW], list_drop_folder(spark, drop_folder, [FLOW]), load_id
            ).count()
        )
    assert landed_counts == [1, 0, 1] and not files_under(lake.landing(FLOW, TWO))
