"""Streaming jobs. Each replays its full input table in several batches and restarts between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, window

from rowferry.functions.numbers import nan_to_null, sum_ignoring_nan
from rowferry.operators.columns import define_schema
from rowferry.operators.triage import classify
from rowferry.plans.failures import CLASSIFIED_ERRORS_SQL
from rowferry.plans.files import landed_files, landed_order_schema
from rowferry.plans.run import ORDER_COLUMNS, ORDER_KEY, ORDER_VALUES, JobRun
from rowferry.streaming.landing import LEDGER_SCHEMA, load_landed_files
from rowferry.streaming.monitor import PERIOD_SCHEMA, STATUS_SCHEMA, monitor_loads
from rowferry.streaming.replay import replay
from rowferry.streaming.tables import copy_once, keep_totals, upsert_latest


def stream_copy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a table with exactly-once semantics."""
    run = JobRun(spark, data_dir)
    source = run.read("app_events").drop("received_at")
    events = run.table("events", define_schema(source.schema, ["event_id"]))
    replay(
        source, run.path("stream"), partial(copy_once, target=events, keys=["event_id"])
    )
    return events.read()


STREAM_COPY_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM app_events"


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a change stream into the warehouse, tolerating replays and late-arriving batches."""
    run = JobRun(spark, data_dir)
    warehouse = run.copy_of(
        "warehouse_orders",
        define_schema(f"{ORDER_COLUMNS}, last_change_id bigint", ORDER_KEY),
    )
    changes = run.read("order_changes").select(
        "order_id", *ORDER_VALUES, col("change_id").alias("last_change_id")
    )
    job = partial(
        upsert_latest,
        target=warehouse,
        quarantine=run.table("quarantine"),
        keys=ORDER_KEY,
        version="last_change_id",
    )
    replay(changes, run.path("stream"), job)
    return warehouse.read()


STREAM_UPSERT_ORDERS_SQL = """
SELECT order_id, customer, region, amount, status, change_id AS last_change_id
FROM (FROM warehouse_orders UNION ALL BY NAME FROM order_changes) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1"""


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file once as it lands and return the file ledger."""
    run = JobRun(spark, data_dir)
    staging = run.table("staging", landed_order_schema(key=()))
    ledger = run.table("ledger", LEDGER_SCHEMA)
    job = partial(
        load_landed_files,
        staging=staging,
        quarantine=run.table("quarantine"),
        ledger=ledger,
        amount="amount",
    )
    replay(landed_files(run.read("lake_objects")), run.path("stream"), job)
    return ledger.read()


def stream_kind_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily counts, sums and means per event kind."""
    run = JobRun(spark, data_dir)
    totals = run.table(
        "totals",
        "event_date date, kind string, events bigint, value_sum double, valued bigint",
    )

    def summarise(events: DataFrame) -> DataFrame:
        return events.groupBy(
            col("event_time").cast("date").alias("event_date"), "kind"
        ).agg(
            count("*").alias("events"),
            sum_ignoring_nan("value").alias("value_sum"),
            count(nan_to_null("value")).alias("valued"),
        )

    job = partial(
        keep_totals,
        totals=totals,
        row_id="event_id",
        summarise=summarise,
        sums=["events", "value_sum", "valued"],
    )
    replay(
        run.read("app_events").select("event_id", "kind", "value", "event_time"),
        run.path("stream"),
        job,
    )
    return (
        totals.read()
        .withColumn("mean_value", try_divide("value_sum", "valued"))
        .drop("valued")
    )


STREAM_KIND_TOTALS_SQL = """
SELECT event_time::DATE AS event_date, kind, count(*) AS events,
    coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS value_sum, avg(value) FILTER (NOT isnan(value)) AS mean_value
FROM (SELECT DISTINCT * FROM app_events) GROUP BY 1, 2"""


def stream_retry_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming errors and count them per backend in five-minute tumbling windows to detect outages."""
    run = JobRun(spark, data_dir)
    schema_ddl = """window_start timestamp_ntz, backend string, errors bigint, retryable_errors bigint,
        failed_retries bigint, max_attempt int"""
    window_totals = run.table("windows", schema_ddl)
    rules = run.read("error_rules")

    def summarise(errors: DataFrame) -> DataFrame:
        window_start = window("occurred_at", "5 minutes")["start"].alias("window_start")
        return (
            classify(errors, rules)
            .groupBy(window_start, "backend")
            .agg(
                count("*").alias("errors"),
                count_if("retryable").alias("retryable_errors"),
                count_if(col("attempt") > 1).alias("failed_retries"),
                F.max("attempt").alias("max_attempt"),
            )
        )

    sum_cols = ["errors", "retryable_errors", "failed_retries"]
    job = partial(
        keep_totals,
        totals=window_totals,
        row_id="error_id",
        summarise=summarise,
        sums=sum_cols,
        maxima=["max_attempt"],
    )
    replay(
        run.read("driver_errors").drop(
            "statement_id", "connection_id", "elapsed_ms", "recovered"
        ),
        run.path("stream"),
        job,
    )
    return window_totals.read()


STREAM_RETRY_STORMS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, occurred_at) AS window_start, backend, count(*) AS errors,
    count(*) FILTER (retryable) AS retryable_errors, count(*) FILTER (attempt > 1) AS failed_retries,
    max(attempt) AS max_attempt
FROM ({CLASSIFIED_ERRORS_SQL}) GROUP BY 1, 2"""


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor load progress logs to distinguish slow loads from stalled ones."""
    run = JobRun(spark, data_dir)
    status = run.table("status", define_schema(STATUS_SCHEMA, ["run_id"]))
    periods = run.table("periods", define_schema(PERIOD_SCHEMA, ["run_id", "period"]))
    monitor = partial(
        monitor_loads, history=run.table("history"), periods=periods, status=status
    )
    replay(run.read("load_chunks"), run.path("stream"), monitor)
    return status.read()


STREAM_LOAD_MONITOR_SQL = """
WITH gaps AS (
    SELECT *, (epoch_us(logged_at) - epoch_us(lag(logged_at) OVER in_run)) / 1e6 AS gap
    FROM (SELECT DISTINCT * FROM load_chunks) WINDOW in_run AS (PARTITION BY run_id ORDER BY logged_at))
SELECT run_id, count(*) AS chunks, sum(chunk_rows)::BIGINT AS rows_written, max(chunk_no) AS last_chunk_no,
    max(logged_at) AS last_logged_at, coalesce(max(gap), 0) AS longest_silence_seconds,
    count(*) FILTER (gap > 300) AS stalls
FROM gaps GROUP BY 1"""
