"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import os
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lakeloom.jobs.crm import entities as crm
from lakeloom.jobs.crm.activities import recent_window_extract
from lakeloom.jobs.datasets import read_table
from lakeloom.jobs.inbound.entities import EQUIPMENT, FLOW
from lakeloom.jobs.inbound.layers import entity_rows
from lakeloom.operators.flatten import flatten_entity
from lakeloom.operators.joins import join_lookup
from lakeloom.operators.ranking import top_n_per_key
from lakeloom.plans.land_files import land_files
from lakeloom.session import materialize
from tests.support import final_plan, session_settings

# Thresholds at which a few hundred thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id < 50000, 0, id) AS key", "sha2(string(id), 256) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed, how):
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = join_lookup(
            skewed,
            skewed.groupBy("key").count().filter("count > 1 OR key > 100000"),
            ["key"],
            how,
        )
        assert "skew=true" in final_plan(
            joined_df.groupBy("key")
            .agg(F.max(F.hash("*")).alias("top"))
            .filter("top = 0")
        )


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = final_plan(
        top_n_per_key(skewed, ["key"], [F.desc("value")], 5).filter("recency > 1")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_flatten_entity_avoids_shuffles_and_python_udfs(spark, sample_dir):
    plan = final_plan(
        flatten_entity(read_table(spark, sample_dir, "biz_records"), crm.EQUIPMENT.flat)
    )
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("from_json") == 1


@pytest.mark.parametrize(
    ("read", "entity", "condition", "parser"),
    [
        (entity_rows, FLOW, "doc_no > '' AND qty != note", "regexp_extract_all"),
        (entity_rows, EQUIPMENT, "id > corp_id OR id < corp_name", "from_json"),
    ],
)
def test_parsing_runs_in_jvm_and_is_not_duplicated_by_filter(
    spark, sample_dir, read, entity, condition, parser
):
    records_df = read(spark, sample_dir, entity)
    filtered_plan = final_plan(records_df.filter(condition))
    assert 0 < filtered_plan.count(parser) == final_plan(records_df).count(parser) <= 3
    assert not re.search("Python|Arrow", filtered_plan)


def test_large_result_from_small_input_is_not_broadcast(spark, skewed):
    exploded_df = materialize(
        spark.range(1).selectExpr("explode(sequence(1L, 100000L)) AS key")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" not in final_plan(
            skewed.join(exploded_df, "key").agg(F.max("value"))
        )


def test_landing_shuffles_file_contents_at_most_once(spark, odd_dir, lake):
    materialize_patch = mock.patch(
        "lakeloom.sinks.files.materialize", wraps=materialize
    )
    with session_settings(spark, LARGE_DATA_CONF), materialize_patch as materialize_spy:
        land_files(lake, [FLOW], read_table(spark, odd_dir, "inbound_files"))
        plan = (
            materialize_spy.call_args.args[0]
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )

    def count_content_shuffles(node):
        child_shuffles = sum(
            count_content_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_shuffles + (
            node.nodeName() == "Exchange" and "file_bytes" in node.schema().toDDL()
        )

    assert count_content_shuffles(plan) == 1
