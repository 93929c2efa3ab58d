"""Tests for physical plan properties that only matter at data volumes too large to test directly."""

import re

import pytest

from rowferry.operators.offered_rows import validate_rows, find_first_failures
from rowferry.operators.sizing import explode_evenly, is_broadcastable
from rowferry.operators.upsert import upsert
from rowferry.plans.catalog import discover_jobs
from rowferry.plans.run import read_input, read_inputs
from rowferry.sources.lake import list_objects
from tests.support import get_query_plan


@pytest.fixture
def planned(spark, data_dirs):
    return lambda job_name: get_query_plan(
        discover_jobs()[job_name](spark, data_dirs["given"])
    )


def test_bound_query_pushes_down_filters_and_prunes_columns(planned):
    plan = planned("bound_query_totals")
    assert "EqualTo(kind,purchase), GreaterThan(value,50.0)" in plan
    assert "ReadSchema: struct<kind:string,value:double>" in plan


def test_path_prefix_filter_is_pushed_down(planned):
    assert "StringStartsWith(path,landing/)" in planned("csv_file_check")


@pytest.mark.parametrize(
    "name",
    [
        "config_overlay",
        "expand_placeholders",
        "normalise_mapping_rows",
        "lake_read_text",
    ],
)
def test_row_level_jobs_do_not_shuffle_large_inputs(planned, configure, name):
    configure("spark.sql.files.maxPartitionBytes", "16")
    assert "Exchange" not in planned(name)


def test_errors_are_classified_without_a_join(planned):
    assert "Join" not in planned("classify_errors")


def test_small_upsert_does_not_shuffle_target(spark, data_dirs):
    target_df, changes_df = read_inputs(
        spark, data_dirs["given"], "warehouse_orders", "order_changes"
    )
    merged_df = upsert(
        target_df.select("order_id", "amount"),
        changes_df.select("change_id", "order_id", "amount"),
        ["order_id"],
        ["change_id"],
    )
    plan = get_query_plan(merged_df)
    target_subplan = re.search(
        r"BroadcastHashJoin LeftAnti BuildRight(.*?)Scan parquet +\(1\)",
        plan,
        re.DOTALL,
    )[1]
    assert (
        "warehouse_orders" in re.search("Location: .*", plan)[0]
        and "Exchange" not in target_subplan
    )
    assert "partial_max_by" in plan


def test_duplicate_key_check_limits_rows_per_key_before_shuffle(spark, data_dirs):
    validated_df = validate_rows(
        read_input(spark, data_dirs["given"], "load_rows"), ["order_id"]
    )
    assert re.search(
        r"row_number\(\), 2, Partial",
        get_query_plan(find_first_failures(validated_df, "order_id")),
    )


def test_data_fetched_by_tasks_is_not_broadcastable(spark, data_dirs):
    assert not is_broadcastable(list_objects(spark, data_dirs["given"]))
    assert not is_broadcastable(
        discover_jobs()["database_partitioned_scan"](spark, data_dirs["given"])
    )


def test_explode_evenly_distributes_large_array_across_partitions(spark):
    df = spark.sql("SELECT 1 AS id, sequence(1, 200000) AS items")
    exploded_df = explode_evenly(df, df["items"], ["id"], ["id"]).selectExpr(
        "item = item_no AS in_place", "spark_partition_id() AS task"
    )
    partition_counts = exploded_df.groupBy("in_place", "task").count().collect()
    assert (
        all(row.in_place for row in partition_counts)
        and sum(row["count"] for row in partition_counts) == 200_000
    )
    assert len(partition_counts) >= min(2, spark.sparkContext.defaultParallelism)
