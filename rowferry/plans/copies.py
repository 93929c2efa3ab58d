"""Jobs that copy orders and sets of tables between systems."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, upper, when

from rowferry.errors import PartialLoadError, verify_equal
from rowferry.functions.numbers import sum_money, nan_to_null
from rowferry.jobs.copying import (
    Cleaning,
    copy_changes,
    copy_in_batches,
    copy_resumably,
    copy_table,
    copy_tables,
)
from rowferry.operators.batches import with_batch_no
from rowferry.operators.columns import all_not_null, define_schema
from rowferry.operators.reconcile import compare_tables
from rowferry.operators.upsert import ONE_PER_KEY
from rowferry.plans.run import (
    CHANGE_ORDER,
    ORDER_COLUMNS,
    ORDER_KEY,
    JobRun,
    convert_cents_to_amount,
)
from rowferry.reporting import log
from rowferry.sources.table import Table, TableFolder

SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)

_CLEAN_COLUMNS = """order_id bigint, customer string not null, region string not null, amount double not null,
    is_cancelled int not null"""


def copy_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy orders with a positive amount, normalizing units and case, and verify the target against the source."""
    run = JobRun(spark, data_dir)
    target = _create_clean_table(run)
    cleaning_spec = Cleaning(
        col("amount_cents") > 0,
        lambda orders: _clean_orders(convert_cents_to_amount(orders)),
    )
    copy_table(
        run.read("source_orders"), target, cleaning_spec, run.table("quarantine")
    )
    return target.read()


COPY_ORDERS_CLEAN_SQL = """
SELECT order_id, upper(replace(customer, 'ß', 'SS')) AS customer, region, amount_cents / 100 AS amount,
    (status IS NOT DISTINCT FROM 'cancelled')::INTEGER AS is_cancelled
FROM source_orders WHERE amount_cents > 0 AND customer IS NOT NULL AND region IS NOT NULL"""


def copy_batch_report(
    spark: SparkSession, data_dir: str, batch_size: int = 5000
) -> DataFrame:
    """Copy cleaned orders in key order, and report the rows read, dropped, rejected and written per batch."""
    run = JobRun(spark, data_dir)
    orders = _clean_orders(convert_cents_to_amount(run.read("source_orders")))
    report = copy_in_batches(
        orders, _create_clean_table(run), "order_id", batch_size, keep=col("amount") > 0
    )
    return report.withColumnsRenamed(
        {"first_key": "first_order_id", "last_key": "last_order_id"}
    )


COPY_BATCH_REPORT_SQL = """
WITH judged AS (
    SELECT order_id, (row_number() OVER (ORDER BY order_id) - 1) // 5000 + 1 AS batch_no,
        coalesce(amount_cents > 0, false) AS kept, customer IS NOT NULL AND region IS NOT NULL AS allowed
    FROM source_orders),
batches AS (
    SELECT batch_no, min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS rows_read,
        count(*) FILTER (NOT kept) AS rows_dropped, count(*) FILTER (kept AND NOT allowed) AS rows_rejected,
        count(*) FILTER (kept AND allowed) AS rows_written
    FROM judged GROUP BY 1)
SELECT *, (sum(rows_written) OVER (ORDER BY batch_no))::BIGINT AS running_written FROM batches"""


def copy_rerun_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned orders and then their changes, verify that the load is idempotent, and aggregate by region."""
    run = JobRun(spark, data_dir)
    target = _create_clean_table(run)
    is_valid = all_not_null(["order_id", "customer", "region"]) & (
        nan_to_null("amount") > 0
    )

    def copy_once() -> DataFrame:
        with target.transaction():
            target.upsert(
                _clean_orders(
                    convert_cents_to_amount(run.read("source_orders")).filter(is_valid)
                ),
                ORDER_KEY,
                ONE_PER_KEY,
            )
            target.upsert(
                _clean_orders(run.read("order_changes").filter(is_valid), "change_id"),
                ORDER_KEY,
                CHANGE_ORDER,
            )
        return target.read()

    first_result = copy_once()
    rerun_result = copy_once()
    verify_equal(
        "rows that the rerun changed",
        0,
        compare_tables(first_result, rerun_result).differing_rows,
    )
    return rerun_result.groupBy("region").agg(
        count("*").alias("orders"),
        F.sum("is_cancelled").alias("cancelled"),
        sum_money("amount").alias("total"),
    )


COPY_RERUN_WITH_CHANGES_SQL = """
WITH latest AS (
    FROM (SELECT *, amount_cents / 100 AS amount FROM source_orders UNION ALL BY NAME FROM order_changes)
    WHERE order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL AND amount > 0 AND NOT isnan(amount)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1)
SELECT region, count(*) AS orders, count(*) FILTER (status = 'cancelled') AS cancelled, round(sum(amount), 2) AS total
FROM latest GROUP BY 1"""


def copy_resume_after_stop(
    spark: SparkSession, data_dir: str, chunk_size: int = 1000
) -> DataFrame:
    """Inject a failure in the first chunk past a copy's midpoint, then resume using only the saved checkpoint."""
    run = JobRun(spark, data_dir)
    source = run.read("source_orders")
    run.table(
        "orders",
        define_schema(
            f"{source.schema.toDDL()}, chunk_no bigint, run_no int", ORDER_KEY
        ),
    )
    middle_chunk = math.ceil(source.count() / chunk_size) // 2
    chunks = with_batch_no(source.select("order_id"), "order_id", chunk_size)
    (failing_order_id,) = (
        chunks.filter(col("batch_no") == middle_chunk + 1)
        .agg(F.max("order_id"))
        .first()
    )
    status_or_error = when(
        col("order_id") == failing_order_id, raise_error("the copy was stopped")
    ).otherwise(col("status"))
    try:
        copy_resumably(
            source.withColumn("status", status_or_error),
            run.table("orders"),
            "order_id",
            chunk_size,
        )
    except PartialLoadError as error:
        log.info("run 1 stopped with %d row(s) committed", error.rows_written)
    copy_resumably(source, run.table("orders"), "order_id", chunk_size)
    return (
        run.table("orders")
        .read()
        .select("order_id", "customer", "amount_cents", "status", "chunk_no", "run_no")
    )


COPY_RESUME_AFTER_STOP_SQL = """
SELECT *, if(chunk_no <= max(chunk_no) OVER () // 2, 1, 2) AS run_no
FROM (
    SELECT order_id, customer, amount_cents, status, (row_number() OVER (ORDER BY order_id) - 1) // 1000 + 1 AS chunk_no
    FROM source_orders)"""


def incremental_copy_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy orders updated at or after the warehouse's high-water mark, preserving existing `created_at` values."""
    run = JobRun(spark, data_dir)
    columns = f"{ORDER_COLUMNS}, created_at timestamp_ntz, updated_at timestamp_ntz, copied boolean"
    warehouse = run.copy_of("warehouse_orders", columns)
    source = (
        convert_cents_to_amount(run.read("source_orders"))
        .drop("note")
        .withColumn("copied", lit(True))
    )
    copy_changes(source, warehouse, ORDER_KEY, "updated_at", set_once=["created_at"])
    return warehouse.read().fillna({"copied": False})


INCREMENTAL_COPY_HIGH_WATER_SQL = """
WITH mark AS (SELECT max(updated_at) FROM warehouse_orders),
changed AS (FROM source_orders WHERE (FROM mark) IS NULL OR updated_at >= (FROM mark))
SELECT s.order_id, s.customer, s.region, amount_cents / 100 AS amount, s.status,
    if(w.order_id IS NULL, s.created_at, w.created_at) AS created_at, s.updated_at, true AS copied
FROM changed s LEFT JOIN warehouse_orders w ON w.order_id = s.order_id
UNION ALL
SELECT * EXCLUDE (order_ref), false FROM warehouse_orders ANTI JOIN changed USING (order_id)"""


def multi_table_copy(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SHARED_TABLES
) -> DataFrame:
    """Copy and verify tables whose first column is an integer, recording each completed table in a journal."""
    run = JobRun(spark, data_dir)
    report = copy_tables(
        run.inputs, run.outputs, tables, journal=TableFolder(spark, run.path("journal"))
    )
    return report.withColumns(
        {name: col(name).cast("bigint") for name in ("min_key", "max_key")}
    )


MULTI_TABLE_COPY_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS target_rows, count(DISTINCT id) AS distinct_keys,
    min(id)::BIGINT AS min_key, max(id)::BIGINT AS max_key, 0::BIGINT AS differing_rows
FROM {name} AS copied(id)""" for name in SHARED_TABLES)


def _clean_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    is_cancelled = (
        col("status").eqNullSafe("cancelled").cast("int").alias("is_cancelled")
    )
    return orders.select(
        "order_id",
        upper("customer").alias("customer"),
        "region",
        "amount",
        is_cancelled,
        *extra_columns,
    )


def _create_clean_table(run: JobRun) -> Table:
    return run.table("orders_clean", define_schema(_CLEAN_COLUMNS, ORDER_KEY))
