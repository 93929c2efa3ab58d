"""Jobs that update and delete rows by predicate, by a table of parameter sets, and within transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import LoadError, verify_equal
from rowferry.jobs.loading import (
    delete_by_param_sets,
    insert_new_keys,
    update_by_param_sets,
)
from rowferry.jobs.table_changes import execute_dml
from rowferry.operators.upsert import ONE_PER_KEY
from rowferry.plans.run import (
    CHANGE_ORDER,
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_VALUES,
    JobRun,
    convert_cents_to_amount,
)
from rowferry.reporting import log


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders that are cancelled or have a non-positive amount, keeping rows where the predicate is null."""
    columns = "order_id bigint, customer string, region string, amount_cents bigint, status string"
    orders = JobRun(spark, data_dir).copy_of("source_orders", columns)
    execute_dml(
        orders,
        "DELETE FROM source_orders WHERE status = ? OR amount_cents <= ?",
        ["cancelled", 0],
    )
    return orders.read()


DELETE_WHERE_SQL = """
SELECT order_id, customer, region, amount_cents, status
FROM source_orders WHERE (status = 'cancelled' OR amount_cents <= 0) IS NOT TRUE"""


def update_many_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each change's status and timestamp in order to existing rows only, and count the updates per row."""
    run = JobRun(spark, data_dir)
    columns = "order_id bigint, amount double, status string, updated_at timestamp_ntz, times_updated bigint"
    warehouse = run.copy_of("warehouse_orders", columns)
    param_sets = run.read("order_changes").selectExpr(
        "change_id", "order_id", "status", "changed_at AS updated_at"
    )
    update_by_param_sets(
        param_sets, warehouse, ORDER_KEY, CHANGE_ORDER, count_as="times_updated"
    )
    return warehouse.read()


UPDATE_MANY_BY_KEY_SQL = """
SELECT w.order_id, w.amount, if(change_id IS NULL, w.status, c.status) AS status,
    if(change_id IS NULL, updated_at, changed_at) AS updated_at,
    count(change_id) OVER (PARTITION BY w.order_id) AS times_updated
FROM warehouse_orders w LEFT JOIN order_changes c ON c.order_id = w.order_id
QUALIFY row_number() OVER (PARTITION BY w.order_id ORDER BY change_id DESC) = 1"""


def delete_many_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cancellation in sequence, delete earlier orders for its customer and region, and report row counts."""
    run = JobRun(spark, data_dir)
    keys = ["customer", "region"]
    param_sets = (
        run.read("order_changes")
        .filter("status = 'cancelled'")
        .select("change_id", *keys, "changed_at")
        .distinct()
    )
    warehouse = run.copy_of("warehouse_orders")
    return delete_by_param_sets(
        param_sets,
        warehouse,
        keys,
        time="created_at",
        cutoff="changed_at",
        set_id="change_id",
        row_id="order_id",
    )


DELETE_MANY_BY_KEY_SQL = """
WITH cancellations AS (
    SELECT DISTINCT change_id, customer, region, changed_at FROM order_changes WHERE status = 'cancelled'),
deleted AS (
    SELECT order_id, min(change_id) AS change_id
    FROM warehouse_orders JOIN cancellations USING (customer, region) WHERE created_at < changed_at GROUP BY 1)
SELECT change_id, count(order_id) AS rows_deleted,
    ((SELECT count(*) FROM warehouse_orders) - sum(count(order_id)) OVER (ORDER BY change_id))::BIGINT AS rows_left
FROM cancellations LEFT JOIN deleted USING (change_id) GROUP BY 1"""


def _reject_orders(orders: DataFrame) -> None:
    raise LoadError("the inserted orders were not approved")


def orders_transaction(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame], None] = _reject_orders,
) -> DataFrame:
    """Commit two updates in one transaction, then insert the missing orders in a second.

    The second transaction rolls back if `check` raises.
    """
    run = JobRun(spark, data_dir)
    orders = run.copy_of("warehouse_orders", f"{ORDER_COLUMNS}, updates int")
    increment_clause = "updates = coalesce(updates, 0) + 1"
    with orders.transaction():
        execute_dml(
            orders,
            f"UPDATE orders SET status = ?, {increment_clause} WHERE status = ?",
            ["open", "new"],
        )
        execute_dml(
            orders,
            f"UPDATE orders SET amount = amount * ?, {increment_clause} WHERE region = ?",
            [1.1, "APAC"],
        )

    count_before = orders.read().count()
    source = convert_cents_to_amount(run.read("source_orders")).select(
        "order_id", *ORDER_VALUES
    )
    try:
        with orders.transaction():
            insert_new_keys(source, orders, ORDER_KEY, ONE_PER_KEY)
            check(orders.read())
    except LoadError as error:
        log.info("rolled back: %s", error)
        verify_equal("rows after the rollback", count_before, orders.read().count())
    return orders.read().fillna({"updates": 0})


ORDERS_TRANSACTION_SQL = """
SELECT order_id, customer, region, if(region = 'APAC', amount * 1.1, amount) AS amount,
    if(status = 'new', 'open', status) AS status, (status = 'new')::INTEGER + (region = 'APAC')::INTEGER AS updates
FROM warehouse_orders"""
