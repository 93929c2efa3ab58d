"""Source-to-warehouse reconciliation and repair, and profiling of feeds before they are copied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from rowferry.jobs.copying import repair
from rowferry.operators.columns import define_schema
from rowferry.operators.profile import profile_columns, scan_bounds
from rowferry.operators.reconcile import (
    HALF_CENT_TOLERANCE,
    compare_rows,
    compare_sample,
    compare_totals,
    find_missing_ranges,
)
from rowferry.operators.skew import find_frequent_keys
from rowferry.plans.run import (
    ORDER_KEY,
    ORDER_VALUES,
    STRICT_ORDER_COLUMNS,
    JobRun,
    convert_cents_to_amount,
    read_input,
    read_inputs,
)

_TOLERANCES = {"amount": HALF_CENT_TOLERANCE}
_JOINED_ORDERS = """
paired AS (
    SELECT order_id, s, w, s.order_id IS NOT NULL AS in_source, w.order_id IS NOT NULL AS in_warehouse,
        concat_ws(',',
            CASE WHEN s.customer IS DISTINCT FROM w.customer THEN 'customer' END,
            CASE WHEN s.region IS DISTINCT FROM w.region THEN 'region' END,
            CASE WHEN (abs(amount - amount_cents / 100) < 0.005) IS NOT TRUE THEN 'amount' END,
            CASE WHEN s.status IS DISTINCT FROM w.status THEN 'status' END) AS differences
    FROM source_orders s FULL JOIN warehouse_orders w USING (order_id))"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are missing, extra or changed in the warehouse, along with the changed columns."""
    source, warehouse = _read_source_and_warehouse(spark, data_dir, *ORDER_VALUES)
    mismatches = compare_rows(source, warehouse, ORDER_KEY, _TOLERANCES).filter(
        "verdict != 'equal'"
    )
    return mismatches.select(
        "order_id",
        "verdict",
        array_join("changed_columns", ",").alias("changed_columns"),
    )


RECONCILE_ROWS_SQL = f"""
WITH {_JOINED_ORDERS}
SELECT order_id,
    CASE WHEN NOT in_warehouse THEN 'missing' WHEN NOT in_source THEN 'extra' ELSE 'changed' END AS verdict,
    CASE WHEN verdict = 'changed' THEN differences END AS changed_columns
FROM paired WHERE differences <> ''"""


def sampled_copy_check(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 1
) -> DataFrame:
    """Validate the warehouse against a reproducible random sample of source orders."""
    dfs = _read_source_and_warehouse(spark, data_dir, *ORDER_VALUES)
    return compare_sample(*dfs, ORDER_KEY, fraction, seed, _TOLERANCES).select(
        "order_id", "verdict"
    )


def reconcile_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse row counts and totals by day and region."""
    created_on = col("created_at").cast("date")
    dfs = (
        df.withColumn("created_on", created_on)
        for df in _read_source_and_warehouse(
            spark, data_dir, "created_at", "region", "amount"
        )
    )
    totals = compare_totals(*dfs, ["created_on", "region"], "amount")
    return totals.withColumnsRenamed(
        {"target_rows": "warehouse_rows", "target_total": "warehouse_total"}
    )


RECONCILE_GROUP_TOTALS_SQL = """
SELECT created_at::DATE AS created_on, region, count(*) - count(order_ref) AS source_rows,
    count(order_ref) AS warehouse_rows, coalesce(sum(amount_cents) / 100, 0) AS source_total,
    coalesce(round(sum(amount) FILTER (NOT isnan(amount)), 2), 0) AS warehouse_total,
    source_rows = warehouse_rows AND abs(source_total - warehouse_total) < 0.005 AS agrees
FROM (FROM source_orders UNION ALL BY NAME FROM warehouse_orders) GROUP BY 1, 2"""


def reconcile_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key ranges missing from the warehouse after chunk failures, so only those need a backfill."""
    missing_ranges = find_missing_ranges(
        *_read_source_and_warehouse(spark, data_dir), "order_id"
    )
    return missing_ranges.withColumnsRenamed(
        {"first_key": "first_order_id", "last_key": "last_order_id"}
    )


RECONCILE_MISSING_RANGES_SQL = """
WITH placed AS (SELECT order_id, row_number() OVER (ORDER BY order_id) - 1 AS place FROM source_orders),
lost AS (
    SELECT *, place - row_number() OVER (ORDER BY place) AS run FROM placed ANTI JOIN warehouse_orders USING (order_id))
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS missing_rows,
    min(place) AS rows_before
FROM lost GROUP BY run"""


def reconcile_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the warehouse with the source and return the action taken and the resulting row for each order."""
    run = JobRun(spark, data_dir)
    warehouse = run.copy_of(
        "warehouse_orders", define_schema(STRICT_ORDER_COLUMNS, ORDER_KEY)
    )
    source = convert_cents_to_amount(run.read("source_orders")).select(
        "order_id", *ORDER_VALUES
    )
    actions = repair(source, warehouse, run.table("quarantine"), ORDER_KEY, _TOLERANCES)
    return actions.join(warehouse.read(), "order_id", "left")


RECONCILE_AND_REPAIR_SQL = f"""
WITH {_JOINED_ORDERS},
decided AS (
    SELECT order_id,
        CASE WHEN NOT in_source THEN 'deleted'
            WHEN s.customer IS NULL OR s.region IS NULL OR s.amount_cents IS NULL OR s.status IS NULL THEN 'rejected'
            WHEN NOT in_warehouse THEN 'inserted' WHEN differences = '' THEN 'kept' ELSE 'updated' END AS action,
        CASE WHEN action IN ('inserted', 'updated') THEN s END AS new_row,
        CASE WHEN action IN ('kept', 'rejected') THEN w END AS old_row
    FROM paired)
SELECT order_id, action, coalesce(new_row.customer, old_row.customer) AS customer,
    coalesce(new_row.region, old_row.region) AS region, coalesce(new_row.amount_cents / 100, old_row.amount) AS amount,
    coalesce(new_row.status, old_row.status) AS status
FROM decided"""


def approx_scan_bounds(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Estimate `order_id` bounds that split the source into roughly equal ranges for a parallel read."""
    bounds = scan_bounds(
        read_input(spark, data_dir, "source_orders"), "order_id", num_ranges
    )
    return bounds.withColumnRenamed("upper_key", "upper_order_id")


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source columns to help choose keys, nullability and string lengths for a target schema."""
    return profile_columns(read_input(spark, data_dir, "source_orders"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find hot `user_id` and `order_id` keys in the event and change feeds.

    The default `min_share` finds every key with at least 1% of the rows and none with less than 0.5%.
    """
    hot_users, hot_orders = (
        find_frequent_keys(
            read_input(spark, data_dir, feed), col(key), min_share
        ).select(lit(feed).alias("feed"), "*")
        for feed, key in (("app_events", "user_id"), ("order_changes", "order_id"))
    )
    return hot_users.union(hot_orders).drop("share")


def _read_source_and_warehouse(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    source, warehouse = read_inputs(
        spark, data_dir, "source_orders", "warehouse_orders"
    )
    return convert_cents_to_amount(source).select(
        "order_id", *columns
    ), warehouse.select("order_id", *columns)
