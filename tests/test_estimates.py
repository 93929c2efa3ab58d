"""Test that sketches, sampling and random jitter stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from rowferry.errors import UsageError
from rowferry.operators.profile import profile_columns, scan_bounds
from rowferry.operators.reconcile import compare_sample
from rowferry.operators.skew import find_frequent_keys
from rowferry.plans import failures, load_history, reconciliation
from tests.support import as_tuples, assert_same_rows, run_sql, table_rows


def test_scan_bounds_partition_skewed_ids_evenly(spark, data_dir):
    ids = sorted(row["order_id"] for row in table_rows(data_dir, "source_orders"))
    bounds = sorted(as_tuples(reconciliation.approx_scan_bounds(spark, data_dir)))
    assert [partition_no for partition_no, _ in bounds] == (
        list(range(1, 16)) if ids else []
    )
    for partition_no, upper in bounds:
        assert upper in ids
        assert (
            abs(bisect_right(ids, upper) - partition_no * len(ids) / 16)
            <= 0.005 * len(ids) + 1
        )


def test_scan_bounds_preserve_precision_for_large_keys(spark):
    min_id = 2**62 + 1
    for partition_no, upper in scan_bounds(
        spark.range(min_id, min_id + 400_000, 2, numPartitions=7), "id", 16
    ).collect():
        assert (
            upper % 2 == 1 and abs((upper - min_id) / 2 - partition_no * 12_500) <= 1000
        )


def test_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    orders = table_rows(data_dir, "source_orders")
    profiles = reconciliation.approx_source_profile(spark, data_dir).collect()
    assert len(profiles) == 8
    for profile in profiles:
        values = [
            row[profile.column_name]
            for row in orders
            if row[profile.column_name] is not None
        ]
        assert (profile.row_count, profile.null_count) == (
            len(orders),
            len(orders) - len(values),
        )
        assert profile.max_length == max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert abs(profile.distinct_values - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def test_distinct_counts_are_within_tolerance_across_partitions(spark):
    (profile,) = profile_columns(spark.range(300_000, numPartitions=7)).collect()
    assert profile.distinct_values == pytest.approx(300_000, rel=0.05)


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    hot_keys = as_tuples(reconciliation.approx_hot_keys(spark, data_dir))
    for feed, key_column in (("app_events", "user_id"), ("order_changes", "order_id")):
        counts = Counter(
            row[key_column]
            for row in table_rows(data_dir, feed)
            if row[key_column] is not None
        )
        estimates, total = {
            key: count for name, key, count in hot_keys if name == feed
        }, counts.total()
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            estimates
        )
        assert all(
            counts[key] >= 0.005 * total >= abs(count - counts[key])
            for key, count in estimates.items()
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    )
    hot_keys_df = find_frequent_keys(spark.range(400_000, numPartitions=5), key, 0.0075)
    assert {row.key_value for row in hot_keys_df.collect()} == {-1, -3}


def test_throughput_quantiles_are_within_rank_error(spark, data_dir):
    rates = defaultdict(list)
    for chunk in {
        (row["run_id"], row["chunk_no"]): row
        for row in table_rows(data_dir, "load_chunks")
    }.values():
        if chunk["chunk_rows"] > 0 and (chunk["elapsed_ms"] or 0) > 0:
            size_class = max(
                10**power for power in range(10) if 10**power <= chunk["chunk_rows"]
            )
            rates[chunk["load_method"], size_class].append(
                1000 * chunk["chunk_rows"] / chunk["elapsed_ms"]
            )
    groups = load_history.approx_load_throughput(spark, data_dir).collect()
    assert {
        (group.load_method, group.size_class): group.chunks for group in groups
    } == {key: len(group_rates) for key, group_rates in rates.items()}
    for group in groups:
        sorted_rates = sorted(rates[group.load_method, group.size_class])
        for quantile, value in ((0.05, group.p05), (0.5, group.p50), (0.95, group.p95)):
            ranks = range(
                bisect_left(sorted_rates, value) + 1,
                bisect_right(sorted_rates, value) + 1,
            )
            assert (
                min(abs(rank - quantile * len(sorted_rates)) for rank in ranks)
                <= 0.01 * len(sorted_rates) + 1
            )


def test_sample_is_unbiased_and_verdicts_are_exact(spark, data_dir):
    verdicts = {
        row["order_id"]: "equal" for row in table_rows(data_dir, "source_orders")
    }
    mismatches = as_tuples(run_sql(data_dir, reconciliation.RECONCILE_ROWS_SQL))
    verdicts |= {
        order_id: verdict for order_id, verdict, _ in mismatches if verdict != "extra"
    }
    sample = as_tuples(reconciliation.sampled_copy_check(spark, data_dir))
    assert all(verdicts[order_id] == verdict for order_id, verdict in sample)
    sample_counts = Counter(verdict for _, verdict in sample)
    for verdict, total in Counter(verdicts.values()).items():
        assert abs(sample_counts[verdict] - 0.05 * total) <= math.sqrt(total) + 2


def test_sample_depends_on_seed_not_row_order(spark):
    df = spark.range(2000)

    def sample_ids(source_df, seed):
        return {
            row.id for row in compare_sample(source_df, df, ["id"], 0.1, seed).collect()
        }

    assert sample_ids(df, 1) == sample_ids(df.repartition(5), 1) != sample_ids(df, 2)
    with pytest.raises(UsageError):
        compare_sample(df, df, ["id"], 1.5, 1)


def test_jitter_delays_are_uniform_up_to_backoff_ceiling(spark, data_dir):
    delays = failures.retry_jitter_delays(spark, data_dir).collect()
    backoffs = {
        error_id: delay
        for error_id, _, delay in as_tuples(
            run_sql(data_dir, failures.RETRY_DECISIONS_SQL)
        )
    }
    assert sorted(row.error_id for row in delays) == sorted(backoffs)
    assert all(
        row.ceiling_seconds == pytest.approx(backoffs[row.error_id])
        for row in delays
        if backoffs[row.error_id]
    )
    assert all(
        row.delay_seconds == row.ceiling_seconds
        for row in delays
        if row.jitter == "none"
    )
    buckets = Counter(
        int(10 * row.delay_seconds / row.ceiling_seconds)
        for row in delays
        if row.jitter == "full"
    )
    assert set(buckets) <= set(range(10))
    assert all(
        abs(buckets[i] - buckets.total() / 10) <= 1.5 * math.sqrt(buckets.total()) + 1
        for i in range(10)
    )
    assert_same_rows(failures.retry_jitter_delays(spark, data_dir), delays)
