"""Read jobs: parameterised queries, batched scans, lookups, exports and user-supplied SQL."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, min_by, struct, when

from rowferry.functions.numbers import sum_ignoring_nan
from rowferry.jobs.statements import Params, Statement, export_query, run_script
from rowferry.operators.batches import batches_with_copies, map_batches
from rowferry.operators.columns import define_schema
from rowferry.operators.ordering import COUNTER_BLOCK_BITS, with_running_totals
from rowferry.operators.parameter_sets import lookup_many
from rowferry.plans.run import (
    INPUT_COLUMNS,
    ORDER_KEY,
    ORDER_VALUES,
    JobRun,
    read_input,
)
from rowferry.workspace import materialise

# Tables available to user scripts, mapped to (primary key, NOT NULL columns, defaults).
_CONSTRAINTS = {
    "source_orders": (ORDER_KEY, [], {}),
    "warehouse_orders": (ORDER_KEY, ["order_ref", *ORDER_VALUES], {"status": "new"}),
    "app_events": ([], ["event_id", "received_at"], {}),
}


def bound_query_totals(
    spark: SparkSession, data_dir: str, params: Params = ("purchase", 50.0)
) -> DataFrame:
    """Return the count, sum and mean of values above a threshold for one event kind.

    Parameters are bound by position or by name (`kind` and `above`).
    """
    is_named = isinstance(params, dict)
    kind_marker, threshold_marker = (":kind", ":above") if is_named else ("?", "?")
    statement = f"""
        SELECT count(*) AS matching_rows, coalesce(sum(value), 0) AS total_value, coalesce(avg(value), 0) AS mean_value
        FROM {{events}} WHERE kind = {kind_marker} AND value > {threshold_marker} AND NOT isnan(value)"""
    return spark.sql(
        statement,
        params if is_named else list(params),
        events=read_input(spark, data_dir, "app_events"),
    )


BOUND_QUERY_TOTALS_SQL = """
SELECT count(*) AS matching_rows, coalesce(sum(value), 0) AS total_value, coalesce(avg(value), 0) AS mean_value
FROM app_events WHERE kind = 'purchase' AND value > 50 AND NOT isnan(value)"""


def first_row_and_summary(
    spark: SparkSession, data_dir: str, region: str = "EMEA"
) -> DataFrame:
    """Compute the source's control totals and the largest order in `region` in a single scan."""
    top_order = min_by(
        struct("order_id", "customer"),
        when(col("region") == region, _amount_desc_sort_key()),
    )
    return read_input(spark, data_dir, "source_orders").agg(
        count("*").alias("orders"),
        F.sum("amount_cents").alias("total_cents"),
        F.max("amount_cents").alias("max_cents"),
        F.max("updated_at").alias("last_updated_at"),
        top_order["order_id"].alias("top_order_id"),
        top_order["customer"].alias("top_customer"),
    )


FIRST_ROW_AND_SUMMARY_SQL = """
WITH largest AS (FROM source_orders WHERE region = 'EMEA' ORDER BY amount_cents DESC NULLS LAST, order_id LIMIT 1)
SELECT count(*) AS orders, sum(amount_cents)::BIGINT AS total_cents, max(amount_cents) AS max_cents,
    max(updated_at) AS last_updated_at, (SELECT order_id FROM largest) AS top_order_id,
    (SELECT customer FROM largest) AS top_customer
FROM source_orders"""


def lookup_many_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up orders by each change's customer and region, returning the match count and the largest order."""
    join_keys = ["customer", "region"]
    param_sets = read_input(spark, data_dir, "order_changes").select(
        "change_id", *join_keys
    )
    orders = read_input(spark, data_dir, "source_orders").select(
        *join_keys, "order_id", "amount_cents"
    )
    return lookup_many(
        param_sets, orders, join_keys, "change_id", _amount_desc_sort_key()
    ).select(
        "change_id",
        "matches",
        col("first.order_id").alias("top_order_id"),
        col("first.amount_cents").alias("top_amount_cents"),
    )


LOOKUP_MANY_BY_KEY_SQL = """
WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY customer, region) AS matches FROM source_orders
    QUALIFY row_number() OVER (PARTITION BY customer, region ORDER BY amount_cents DESC NULLS LAST, order_id) = 1)
SELECT change_id, coalesce(matches, 0) AS matches, order_id AS top_order_id, amount_cents AS top_amount_cents
FROM (SELECT DISTINCT change_id, customer, region FROM order_changes) LEFT JOIN answers USING (customer, region)"""


def events_chunked_scan(
    spark: SparkSession, data_dir: str, batch_size: int = 5000
) -> DataFrame:
    """Batch events in `event_id` order and return per-batch and running totals."""
    events = read_input(spark, data_dir, "app_events").select("event_id", "value")
    batch_totals = (
        batches_with_copies(events, "event_id", batch_size)
        .groupBy("batch_no")
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
            sum_ignoring_nan(col("value") * col("copies")).alias("value_sum"),
        )
    )
    running_total_cols = {
        "rows_so_far": col("row_count"),
        "value_so_far": col("value_sum"),
    }
    return with_running_totals(
        materialise(batch_totals),
        "batch_no",
        running_total_cols,
        blocks=COUNTER_BLOCK_BITS,
    )


EVENTS_CHUNKED_SCAN_SQL = """
WITH batches AS (
    SELECT batch_no, count(*) AS row_count, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
        coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS value_sum
    FROM (SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // 5000 + 1 AS batch_no FROM app_events) GROUP BY 1)
SELECT *, (sum(row_count) OVER so_far)::BIGINT AS rows_so_far, sum(value_sum) OVER so_far AS value_so_far
FROM batches WINDOW so_far AS (ORDER BY batch_no)"""


def batch_function_apply(
    spark: SparkSession, data_dir: str, batch_size: int = 1000
) -> DataFrame:
    """Apply a function to each event batch to compute the row count, batch share and median value per kind."""
    events = read_input(spark, data_dir, "app_events").select(
        "event_id", "kind", "value"
    )
    output_schema = (
        "kind string, row_count bigint, batch_share double, median_value double"
    )
    return map_batches(
        events, "event_id", batch_size, _summarise_batch_by_kind, output_schema
    )


BATCH_FUNCTION_APPLY_SQL = """
SELECT batch_no, kind, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY batch_no) AS batch_share,
    median(value) FILTER (NOT isnan(value)) AS median_value
FROM (SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // 1000 + 1 AS batch_no FROM app_events) GROUP BY 1, 2"""


def query_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export EMEA orders to CSV in descending amount order and read them back with their row positions."""
    run = JobRun(spark, data_dir)
    statement = """
        SELECT order_id, customer, amount_cents, note FROM source_orders
        WHERE region = ? ORDER BY amount_cents DESC NULLS LAST, order_id"""
    return export_query(run.inputs, statement, ["EMEA"], run.path("export"), "csv")


QUERY_EXPORT_CSV_SQL = """
SELECT row_number() OVER (ORDER BY amount_cents DESC NULLS LAST, order_id) AS position, order_id,
    nullif(customer, '') AS customer, amount_cents, nullif(note, '') AS note
FROM source_orders WHERE region = 'EMEA'"""


def query_export_json(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Export the largest shipped orders to JSON and read them back with their row positions."""
    run = JobRun(spark, data_dir)
    statement = """
        SELECT order_id, customer, amount_cents, note, created_at FROM source_orders
        WHERE status = ? AND amount_cents > ? ORDER BY amount_cents DESC, order_id"""
    return export_query(
        run.inputs, statement, ["shipped", "int:0"], run.path("export"), "json", limit
    )


QUERY_EXPORT_JSON_SQL = """
SELECT row_number() OVER (ORDER BY amount_cents DESC, order_id) AS position, order_id, customer, amount_cents, note,
    created_at
FROM source_orders WHERE status = 'shipped' AND amount_cents > 0 QUALIFY position <= 1000"""


def run_user_statement(
    spark: SparkSession, data_dir: str, statements: Sequence[Statement] | None = None
) -> DataFrame:
    """Run a user script, by default `user_statements`, against copies of the order and event tables.

    The copies retain their primary keys, NOT NULL constraints and defaults. Each statement returns an exit code and
    either its ordered result rows or its affected row count.
    """
    run = JobRun(spark, data_dir)
    for name, (primary_key, required_cols, defaults) in _CONSTRAINTS.items():
        run.copy_of(
            name,
            define_schema(
                INPUT_COLUMNS[name], primary_key, defaults, required=required_cols
            ),
        )
    if statements is None:
        statements = [
            Statement(*row)
            for row in run.read("user_statements").orderBy("statement_no").collect()
        ]
    return run_script(run.outputs, statements)


def _amount_desc_sort_key() -> Column:
    amount = col("amount_cents")
    return struct(amount.isNull(), bitwise_not(amount), "order_id")


def _summarise_batch_by_kind(batch: pa.Table) -> pa.Table:
    grouped = batch.group_by("kind", use_threads=False).aggregate([("value", "list")])
    values_by_kind = [
        value_list.values.to_numpy(zero_copy_only=False)
        for value_list in grouped["value_list"]
    ]
    return pa.table(
        {
            "kind": grouped["kind"],
            "row_count": [len(values) for values in values_by_kind],
            "batch_share": [len(values) / batch.num_rows for values in values_by_kind],
            "median_value": [
                None if np.isnan(values).all() else np.nanmedian(values)
                for values in values_by_kind
            ],
        }
    )
