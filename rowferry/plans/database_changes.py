"""Queries, loads and updates executed inside a SQL database. File-based databases stand in for database servers."""

from collections import Counter
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowferry.errors import EXIT_OK, LoadError, PartialLoadError, exit_code
from rowferry.jobs.copying import Cleaning, copy_then_upsert, synchronise
from rowferry.jobs.database_changes import (
    append_atomically,
    load_in_order,
    merge_staged,
    one_commit,
)
from rowferry.jobs.statements import run_statement
from rowferry.operators.batches import with_batch_no
from rowferry.operators.columns import all_not_null, define_schema
from rowferry.operators.reconcile import HALF_CENT_TOLERANCE
from rowferry.plans.databases import (
    filled_table,
    create_scratch_connections,
    create_scratch_database,
)
from rowferry.plans.run import (
    CHANGE_ORDER,
    ORDER_KEY,
    ORDER_VALUES,
    JobRun,
    convert_cents_to_amount,
)
from rowferry.reporting import log
from rowferry.session import run_concurrently
from rowferry.sources.database import Database
from rowferry.sources.dialects import SQLITE

_CUSTOMER_TOTALS = """
SELECT customer, region, count(*) AS orders, sum(amount_cents) AS total_cents, max(order_id) AS last_order_id
FROM source_orders WHERE status = :status AND amount_cents > :above GROUP BY customer, region
ORDER BY total_cents DESC, customer NULLS LAST, region NULLS LAST"""


def database_query_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipped orders by customer and region in the database, preserving the query's row order."""
    run = JobRun(spark, data_dir)
    shop_db = create_scratch_connections(run, "shop").open("shop")
    filled_table(shop_db, "source_orders", run.read("source_orders"))
    df = run_statement(
        shop_db,
        _CUSTOMER_TOTALS,
        {"status": "shipped", "above": 0},
        position="position",
    ).rows
    # Cast explicitly because column types cannot be inferred from an empty result set.
    return df.withColumns(
        {
            name: col(name).cast("bigint")
            for name in ("orders", "total_cents", "last_order_id")
        }
    )


DATABASE_QUERY_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY sum(amount_cents) DESC, customer NULLS LAST, region NULLS LAST) AS position,
    customer, region, count(*) AS orders, sum(amount_cents)::BIGINT AS total_cents, max(order_id) AS last_order_id
FROM source_orders WHERE status = 'shipped' AND amount_cents > 0 GROUP BY customer, region"""


def database_change_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status updates, increment revision counts and delete cancelled orders in a single transaction."""
    run = JobRun(spark, data_dir)
    existing_df = run.read("warehouse_orders").select("order_id", "customer", "status")
    schema = define_schema(
        f"{existing_df.schema.toDDL()}, revision bigint", ORDER_KEY, {"revision": 0}
    )
    orders = create_scratch_database(run, SQLITE).table("orders").create(schema)
    orders.append(existing_df)
    changes_df = run.read("order_changes").select("change_id", "order_id", "status")
    is_cancelled = col("status").eqNullSafe("cancelled")
    with one_commit(orders) as transaction:
        transaction.update(
            changes_df.filter(~is_cancelled),
            ORDER_KEY,
            CHANGE_ORDER,
            count_in="revision",
        )
        transaction.delete(changes_df.filter(is_cancelled).select("order_id"))
    log.info("affected rows of %s: %s", orders.name, transaction.counts)
    return orders.read()


DATABASE_CHANGE_MANY_SQL = """
SELECT w.order_id, w.customer, if(change_id IS NULL, w.status, c.status) AS status,
    count(change_id) OVER (PARTITION BY w.order_id) AS revision
FROM warehouse_orders w ANTI JOIN (FROM order_changes WHERE status = 'cancelled') USING (order_id)
    LEFT JOIN order_changes c ON c.order_id = w.order_id
QUALIFY row_number() OVER (PARTITION BY w.order_id ORDER BY change_id DESC) = 1"""


def database_append_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three atomic appends to a constrained table: new orders, complete orders, then new complete orders."""
    run = JobRun(spark, data_dir)
    columns = ["order_id", "customer", "region", "status"]
    existing_df, source_df = (
        run.read(name).select(*columns)
        for name in ("warehouse_orders", "source_orders")
    )
    strict_schema = define_schema(existing_df.schema, ORDER_KEY, required=columns)
    orders = create_scratch_database(run, SQLITE).table("orders").create(strict_schema)
    orders.append(existing_df)
    new_df = source_df.join(existing_df, ORDER_KEY, "left_anti")
    is_complete = all_not_null(columns)
    results = []
    for load_no, batch_df in enumerate(
        [new_df, source_df.filter(is_complete), new_df.filter(is_complete)], 1
    ):
        try:
            rows_written = append_atomically(batch_df, orders).rows_written
            result = "committed", rows_written, rows_written
        except LoadError as exc:
            log.info("load %d was rolled back: %s", load_no, exc)
            result = "rolled_back", batch_df.count(), 0
        results.append(
            (load_no, *result, *orders.measure("count(*)", "count(DISTINCT customer)"))
        )
    metrics_ddl = (
        "rows_offered bigint, rows_written bigint, table_rows bigint, customers bigint"
    )
    return spark.createDataFrame(results, f"load_no int, outcome string, {metrics_ddl}")


DATABASE_APPEND_ATOMIC_SQL = """
WITH judged AS (
    SELECT customer, order_id NOT IN (SELECT order_id FROM warehouse_orders) AS is_new,
        customer IS NOT NULL AND region IS NOT NULL AND status IS NOT NULL AS is_complete
    FROM source_orders),
verdicts AS (
    SELECT count(*) FILTER (is_new AND NOT is_complete) = 0 AS first_fits,
        count(*) FILTER (is_new AND is_complete) AS both_rows,
        count(*) FILTER (is_complete AND NOT is_new) = 0 AND NOT (first_fits AND both_rows > 0) AS second_fits,
        unnest([1, 2, 3]) AS load_no,
        unnest([count(*) FILTER (is_new), count(*) FILTER (is_complete), both_rows]) AS rows_offered,
        unnest([first_fits, second_fits, both_rows = 0 OR NOT (first_fits OR second_fits)]) AS fits
    FROM judged),
loads AS (SELECT *, bool_or(fits) OVER (ORDER BY load_no) AS has_new FROM verdicts)
SELECT load_no, if(fits, 'committed', 'rolled_back') AS outcome, rows_offered,
    if(fits, rows_offered, 0) AS rows_written, table_rows, customers
FROM loads, (
    SELECT count(*) AS table_rows, count(DISTINCT customer) AS customers
    FROM (
        SELECT customer FROM warehouse_orders
        UNION ALL SELECT customer FROM judged WHERE has_new AND is_new AND is_complete))"""


def database_staged_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a full extract in the target database and merge it into the orders table in a single transaction."""
    run = JobRun(spark, data_dir)
    orders = filled_table(
        create_scratch_database(run, SQLITE),
        "orders",
        run.read("warehouse_orders").drop("updated_at"),
    )
    extract_df = convert_cents_to_amount(run.read("source_orders")).select(
        "order_id", *ORDER_VALUES, "created_at"
    )
    merge_staged(extract_df, orders, ORDER_KEY, update_columns=ORDER_VALUES)
    return orders.read()


# Detect NaN by its string form: DuckDB constant-folds isnan to false using Parquet statistics, which exclude NaN.
DATABASE_STAGED_MERGE_SQL = """
SELECT s.order_id, order_ref, s.customer, s.region, amount_cents / 100 AS amount, s.status,
    if(w.order_id IS NULL, s.created_at, w.created_at) AS created_at
FROM source_orders s LEFT JOIN warehouse_orders w ON w.order_id = s.order_id
UNION ALL
SELECT order_id, order_ref, customer, region, if(amount::VARCHAR LIKE '%nan', NULL, amount), status, created_at
FROM warehouse_orders ANTI JOIN source_orders USING (order_id)"""


def database_copy_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy paid orders between two databases, upsert the changes, and return the progress callback's events.

    The callback raises on every second call, which must not affect the load.
    """
    run = JobRun(spark, data_dir)
    progress_events = []
    call_counts = Counter()
    shop_db, warehouse_db = _open_database_pair(run)
    orders_df = run.read("source_orders").select(
        "order_id", "customer", "region", "amount_cents", "status"
    )
    source = filled_table(replace(shop_db, chunk_size=5000), "orders", orders_df)
    changes_df = run.read("order_changes").select(
        "change_id", "order_id", "customer", "region", "status"
    )
    target = warehouse_db.table("orders").create(
        define_schema(changes_df.drop("change_id").schema, ORDER_KEY)
    )

    def record_progress(phase: str, rows_so_far: int, rows_in_chunk: int) -> None:
        call_counts[phase] += 1
        progress_events.append((phase, call_counts[phase], rows_so_far, rows_in_chunk))
        if len(progress_events) % 2 == 0:
            raise ConnectionError("the progress display is not reachable")

    cleaning_spec = Cleaning(
        col("amount_cents") > 0, lambda df: df.drop("amount_cents")
    )
    copy_then_upsert(
        source,
        target,
        cleaning_spec,
        changes_df,
        ORDER_KEY,
        CHANGE_ORDER,
        record_progress,
    )
    return spark.createDataFrame(
        progress_events,
        "phase string, call_no bigint, rows_so_far bigint, rows_in_chunk bigint",
    )


DATABASE_COPY_PROGRESS_SQL = """
WITH phases AS (
    SELECT 'read' AS phase, count(*) AS total, 5000 AS size FROM source_orders
    UNION ALL SELECT 'insert', count(*), 1000 FROM source_orders WHERE amount_cents > 0
    UNION ALL SELECT 'upsert', count(DISTINCT order_id), 1000 FROM order_changes)
SELECT phase, done // size + 1 AS call_no, least(done + size, total) AS rows_so_far, rows_so_far - done AS rows_in_chunk
FROM (SELECT *, unnest(range(0, total, size)) AS done FROM phases)"""


def database_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders in key order three times: run 1 fails on a rejected row, and later runs resume from the last commit."""
    run = JobRun(spark, data_dir)
    source_df = run.read("source_orders").select(
        "order_id", "customer", "region", "amount_cents"
    )
    database = create_scratch_database(run, SQLITE)
    orders = database.table("orders").create(define_schema(source_df.schema, ORDER_KEY))
    numbered_df = with_batch_no(source_df.select("order_id"), "order_id", 1, "row_no")
    if rejected_row := numbered_df.filter(
        col("row_no") == 3 * source_df.count() // 4 + 1
    ).first():
        database.execute(
            f"CREATE TRIGGER refusal BEFORE INSERT ON orders WHEN new.order_id = {rejected_row.order_id:d}"
            " BEGIN SELECT raise(ABORT, 'this order is on hold'); END"
        )
    results, rows_committed = [], 0
    for run_no in (1, 2, 3):
        try:
            code, result = EXIT_OK, load_in_order(
                source_df, orders, ORDER_KEY, resume_from=rows_committed
            )
        except PartialLoadError as exc:
            code, result = exit_code(exc), exc
            database.execute("DROP TRIGGER refusal")
        rows_committed += result.rows_written
        table_metrics = orders.measure("count(*)", "max(order_id)", "sum(amount_cents)")
        results.append(
            (run_no, code, result.rows_written, result.chunks, *table_metrics)
        )
    metrics_ddl = "rows_written bigint, chunks bigint, table_rows bigint, last_order_id bigint, total_cents bigint"
    return spark.createDataFrame(results, f"run_no int, exit_code int, {metrics_ddl}")


DATABASE_LOAD_RESUME_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY order_id) AS row_no FROM source_orders),
sizes AS (SELECT count(*) AS total, 3 * total // 4 // 1000 * 1000 AS stop FROM source_orders),
runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, unnest([(total > 0)::INTEGER, 0, 0]) AS exit_code,
        unnest([stop, total - stop, 0]) AS rows_written, unnest([stop, total, total]) AS reached
    FROM sizes)
SELECT run_no, exit_code, rows_written, (rows_written + 999) // 1000 AS chunks, count(order_id) AS table_rows,
    max(order_id) AS last_order_id, sum(amount_cents)::BIGINT AS total_cents
FROM runs LEFT JOIN numbered ON row_no <= reached GROUP BY 1, 2, 3"""


def database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the warehouse database with the source: copy changed rows incrementally, then reconcile any drift."""
    run = JobRun(spark, data_dir)
    columns = ["order_id", *ORDER_VALUES, "updated_at"]
    shop_db, warehouse_db = _open_database_pair(run)
    source, target = run_concurrently(
        spark,
        partial(filled_table, shop_db, "orders", run.read("source_orders")),
        partial(filled_table, warehouse_db, "orders", run.read("warehouse_orders")),
    )
    cleaning_spec = Cleaning(
        reshape=lambda df: convert_cents_to_amount(df).select(*columns)
    )
    actions_df = synchronise(
        source,
        target,
        run.table("quarantine"),
        ORDER_KEY,
        "updated_at",
        cleaning_spec,
        {"amount": HALF_CENT_TOLERANCE},
    )
    return actions_df.join(target.read(columns=columns), ORDER_KEY, "left")


DATABASE_SYNC_SQL = """
WITH mark AS (SELECT max(updated_at) FROM warehouse_orders),
judged AS (
    SELECT order_id, s, w,
        CASE WHEN s.order_id IS NULL THEN 'deleted'
            WHEN (FROM mark) IS NULL OR s.updated_at >= (FROM mark) THEN 'copied'
            WHEN w.order_id IS NULL THEN 'inserted'
            WHEN (s.customer, s.region, s.status) IS NOT DISTINCT FROM (w.customer, w.region, w.status)
                AND if(isnan(amount), amount_cents IS NULL, abs(amount - amount_cents / 100) < 0.005) THEN 'kept'
            ELSE 'updated' END AS action
    FROM source_orders s FULL JOIN warehouse_orders w USING (order_id))
SELECT order_id, action, s.customer, s.region,
    if(action = 'kept' AND NOT isnan(w.amount), w.amount, s.amount_cents / 100) AS amount, s.status,
    if(action = 'kept', w.updated_at, s.updated_at) AS updated_at
FROM judged"""


def _open_database_pair(run: JobRun) -> list[Database]:
    names = ("shop", "warehouse")
    connections = create_scratch_connections(run, *names)
    return run_concurrently(
        run.spark, *(partial(connections.open, name) for name in names)
    )
