"""Check operators on small DataFrames against expected values or plain Python implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.errors import SettingsError
from lakeloom.operators import (
    flatten,
    graphs,
    lineage,
    loads,
    merge,
    quality,
    ranking,
    shaping,
    timeline,
)
from lakeloom.operators.joins import expand_duplicates
from lakeloom.settings import ColumnMapping, FlattenSpec, SortKey, Rule, TargetField
from tests.support import row_multiset, make_df, session_settings

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def test_ranks_are_global_across_partitions_and_equal_for_ties(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 7, rng.randrange(200)]),) for _ in range(600)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_rows = ranking.sort_and_rank(
            make_df(spark, "n int", rows), [SortKey("n")], "place"
        ).collect()
    sorted_rows = sorted(rows, key=lambda row: 1 if row[0] is None else -row[0])
    assert list(map(tuple, ranked_rows)) == [
        (*row, sorted_rows.index(row) + 1) for row in sorted_rows
    ]


def test_top_n_per_key_above_window_group_limit_threshold(spark):
    top_df = ranking.top_n_per_key(
        spark.range(9000).withColumn("key", F.lit(1)), ["key"], [F.desc("id")], 1001
    )
    assert row_multiset(top_df.select("id", "recency")) == row_multiset(
        (9000 - rank, rank) for rank in range(1, 1002)
    )


def test_file_lists_are_truncated_to_max_length(spark):
    files_df = spark.range(50).selectExpr("1 AS load_id", "string(id) AS file_path")
    assert (
        loads.aggregate_file_paths(files_df, ["load_id"], 21).first().file_list
        == ",".join(sorted(map(str, range(50))))[:21]
    )


def test_expands_duplicates_across_block_boundaries(spark):
    expanded_df = expand_duplicates(
        make_df(spark, "key int, n bigint", [(1, 1), (2, 10_000), (3, 20_001)]), "n"
    )
    assert dict(expanded_df.groupBy("key").count().collect()) == {
        1: 1,
        2: 10_000,
        3: 20_001,
    }


def hour(number):
    return datetime(2024, 3, 9) + timedelta(hours=number)


@few_examples
@given(
    st.dictionaries(
        st.integers(0, 120), st.sampled_from(["a", "a", "b", None]), min_size=8
    ),
    st.lists(st.integers(0, 130)),
)
def test_scd2_history_and_as_of_join(spark, state_by_hour, query_hours):
    versions_df = make_df(
        spark,
        "key int, at timestamp_ntz, state string",
        [(1, hour(n), state) for n, state in state_by_hour.items()] * 2,
    )
    start_hours = [
        next(group) for _, group in groupby(sorted(state_by_hour), state_by_hour.get)
    ]
    end_times = [*map(hour, start_hours[1:]), None]
    expected_history = [
        (1, version, state_by_hour[n], hour(n), end, end is None)
        for version, (n, end) in enumerate(zip(start_hours, end_times), 1)
    ]
    assert row_multiset(
        timeline.build_scd2_history(versions_df, "key", "at", ["state"])
    ) == row_multiset(expected_history)

    expected = [
        (
            1,
            hour(n),
            state_by_hour.get(max((h for h in state_by_hour if h <= n), default=None)),
        )
        for n in [*query_hours, *state_by_hour]
    ]
    expected += [(2, hour(130), None), (None, hour(130), None), (1, None, None)]
    queries_df = make_df(
        spark, "key int, asked timestamp_ntz", [row[:2] for row in expected]
    )
    assert row_multiset(
        timeline.as_of_join(queries_df, versions_df, "key", "asked", "at")
    ) == row_multiset(expected)


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    member_values = [(n + step, f"chain{n}") for n in range(300) for step in (0, 1)] + [
        (n, "star") for n in range(400, 1000)
    ]
    members_df = spark.range(1001).toDF("member")
    components_df = graphs.group_by_shared_values(
        members_df,
        make_df(spark, "member bigint, value string", member_values),
        "first",
        "size",
    )
    expected = [
        (n, 0, 301) if n <= 300 else (n, 400, 600) if 400 <= n < 1000 else (n, n, 1)
        for n in range(1001)
    ]
    assert row_multiset(components_df) == row_multiset(expected)


def test_shortest_path_lengths_in_long_cycle_with_shortcut(spark):
    edges = [*((n, (n + 1) % 40) for n in range(40)), (0, 10), (5, 5), (None, 3)]
    expected_lengths = {
        (start, end): min((end - start) % 40, -start % 40 + 1 + (end - 10) % 40)
        for start in range(40)
        for end in range(40)
        if start != end
    }
    assert {
        row[:2]: row.depth
        for row in graphs.shortest_path_lengths(
            make_df(spark, "a int, b int", edges)
        ).collect()
    } == expected_lengths


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from("abc")), min_size=6
    )
)
def test_batch_upsert_matches_sequential_upserts(spark, staged_rows):
    expected = target_rows = [(1, ""), (4, ""), (None, "")]
    for load_id in "abc":
        load_rows = [row for row in staged_rows if row[1] == load_id]
        expected = [
            row for row in expected if row[0] is None or row[0] not in dict(load_rows)
        ] + load_rows
    schema = "id int, load_id string"
    latest_df = merge.keep_latest_load_per_key(
        make_df(spark, schema, staged_rows), ["id"]
    )
    assert row_multiset(
        merge.upsert_by_key(make_df(spark, schema, target_rows), latest_df, ["id"])
    ) == row_multiset(expected)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["1", "2", "", None]),
            st.sampled_from(["0", "5.01", "x", None]),
        ),
        min_size=3,
    )
)
def test_valid_and_quarantined_rows_add_up_to_input(spark, rows):
    rules = [Rule("once", "unique", "id"), Rule("small", "range", "n", high=5)]
    valid_df, invalid_df = quality.split_valid_invalid(
        make_df(spark, "id string, n string", rows), rules
    )
    key_counts = Counter(key for key, _ in rows if key is not None)
    assert row_multiset(valid_df) == row_multiset(
        row for row in rows if key_counts[row[0]] <= 1 and row[1] == "0"
    )
    assert row_multiset(valid_df) + row_multiset(
        invalid_df.drop("failed_rules")
    ) == row_multiset(rows)


def test_profile_widths_at_boundary_lengths(spark):
    df = spark.range(1).selectExpr(
        "NULL", *(f"repeat('😀', {length})" for length in (63, 64, 21844, 21845))
    )
    column_types = [
        row.column_type for row in quality.profile_widths(df.toDF(*"abcde")).collect()
    ]
    assert column_types == [
        f"varchar({width})" for width in (768, 384, 192, 65532, "max")
    ]


def test_export_validation_checks_sql_types_and_rejects_unknown_columns(spark):
    df = make_df(
        spark, "key int, born string", [(1, "2024-02-30"), (2, "2024-02-29"), (3, "")]
    )
    assert row_multiset(
        quality.validate_export(df, "key", [TargetField("Born", "date")])
    ) == row_multiset([(1, "Born", "type", "2024-02-30")])
    with pytest.raises(SettingsError, match="born"):
        quality.validate_export(df, "key", [TargetField("Name")])


def test_hash_key_collisions_and_null_handling(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("1", "23"), ("12", "3"), ("1", None), (None, "1")],
    )
    hashes_df = df.select(
        lineage.hash_key(["a", "b"]),
        lineage.hash_key(["a", "b"], safe=True),
        lineage.hash_key([]),
    )
    default_hashes, safe_hashes, keyless_hashes = zip(*hashes_df.collect())
    assert default_hashes[0] == default_hashes[1] and default_hashes[2:] == (None, None)
    assert len(set(safe_hashes) - {None}) == 4 and set(keyless_hashes) == {"null"}


def test_flatten_entity_applies_steps_in_order(spark):
    schema = "kind string, tags array<int>, deep struct<Name string, list array<string>>, note string"
    nested_df = make_df(spark, schema, [("own", [1, 2], ("nan", ["x"]), "[it's]")])
    fields = {
        "name": "deep.Name",
        "wrong_case": "deep.name",
        "kind": "note",
        "copy": "note",
    }
    spec_kwargs = {
        "columns": ("kind", "name", "wrong_case", "copy", "tags", "deep", "late"),
        "fields": fields,
    }
    spec = FlattenSpec(
        **spec_kwargs, constants={"kind": "constant", "late": "constant"}
    )
    flat_df = flatten.flatten_entity(
        nested_df,
        spec,
        lambda df: df.withColumns({"late": F.lit("null"), "helper": F.lit(1)}),
    )
    assert row_multiset(flat_df) == row_multiset(
        [
            (
                "constant",
                None,
                None,
                "[it's]",
                "1, 2",
                '{"Name":"nan","list":["x"]}',
                "null",
            )
        ]
    )
    assert (
        flatten.flatten_entity(
            nested_df, FlattenSpec(("note",), strip_punctuation=True)
        )
        .first()
        .note
        == "its"
    )


def test_rejects_settings_that_do_not_match_schema(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS b", "3 AS c")
    with pytest.raises(SettingsError, match="2 standard columns"):
        shaping.rename_positional(df, ["x", "y"])
    with pytest.raises(SettingsError, match="gone"):
        shaping.apply_column_mapping(df, [ColumnMapping("x", source="gone")])
    assert shaping.rename_positional(
        shaping.select_ordered(df, ["c", "a"]), ["a", "c"]
    ).first().asDict() == {"a": 3, "c": 1}
