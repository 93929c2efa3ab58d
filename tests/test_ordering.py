"""Tests for running aggregates, row numbering, batching and joins, including on skewed keys."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from rowferry.errors import UsageError
from rowferry.operators.batches import (
    batches_with_copies,
    map_batches,
    wrap_pandas_function,
    with_batch_no,
)
from rowferry.operators.ordering import (
    min_measure,
    number_rows,
    sum_measure,
    with_preceding_aggregates,
)
from rowferry.operators.skew import skew_safe_join
from tests.support import assert_same_rows

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-200_000, 200_000)


@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), KEYS),
        st.none() | st.integers(-9, 9),
        min_size=40,
    )
)
def test_preceding_aggregates_span_blocks_at_every_level(spark, values_by_key):
    expected = []
    for (group, key), value in values_by_key.items():
        preceding = [
            v
            for (g, k), v in values_by_key.items()
            if g == group and k < key and v is not None
        ]
        expected.append(
            (group, key, value, sum(preceding), min(preceding, default=None))
        )
    df = spark.createDataFrame(
        [row[:3] for row in expected], "g string, k bigint, v int"
    )
    assert_same_rows(
        with_preceding_aggregates(
            df,
            "k",
            {"total": sum_measure(col("v")), "least": min_measure(col("v"))},
            ["g"],
        ),
        expected,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_row_numbers_are_consecutive_with_custom_ordering(spark):
    numbered_df = number_rows(
        spark.range(1000).withColumn("name", col("id").cast("string")), [desc("name")]
    )
    expected = enumerate(sorted(map(str, range(1000)), reverse=True), 1)
    assert_same_rows(numbered_df.select("position", "name"), expected)


def test_only_last_batch_is_partial(spark):
    assert_same_rows(
        with_batch_no(spark.range(25), "id", 10).groupBy("batch_no").count(),
        [(1, 10), (2, 10), (3, 5)],
    )


def test_duplicate_rows_span_multiple_batches(spark):
    df = spark.range(30_005).select(
        when(col("id").between(3, 30_002), 3).otherwise(col("id")).alias("id")
    )
    batch_sizes_df = (
        batches_with_copies(df, "id", 2).groupBy("batch_no").agg(F.sum("copies"))
    )
    assert_same_rows(
        batch_sizes_df, [(batch_no, 2) for batch_no in range(1, 15_003)] + [(15_003, 1)]
    )


def test_map_batches_passes_complete_sorted_batches(spark):
    df = spark.createDataFrame(
        [(key,) for key in (5, 1, 2, 2, 2, 2**53 + 1, 4)], "id bigint"
    )
    result_df = map_batches(
        df,
        "id",
        3,
        lambda batch: pa.table({"ids": [batch["id"].to_pylist()]}),
        "ids array<bigint>",
    )
    assert_same_rows(result_df, [(1, [1, 2, 2]), (2, [2, 4, 5]), (3, [2**53 + 1])])


def test_pandas_functions_preserve_nullable_integer_precision(spark):
    df = spark.createDataFrame([(1, None), (2, 2**53 + 1)], "id bigint, big bigint")
    assert_same_rows(
        map_batches(df, "id", 5, wrap_pandas_function(lambda pdf: pdf), df.schema),
        [(1, 1, None), (1, 2, 2**53 + 1)],
    )


@pytest.mark.parametrize("cut", [with_batch_no, batches_with_copies])
def test_non_positive_batch_size_is_rejected(spark, cut):
    with pytest.raises(UsageError):
        cut(spark.range(3), "id", 0)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, how
):
    skewed_df = spark.range(9000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("int(id) AS key", "-id AS value")
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
