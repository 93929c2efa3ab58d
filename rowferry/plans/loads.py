"""Bulk load jobs for DataFrames and caller-supplied rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnan, lit

from rowferry.functions.numbers import sum_money
from rowferry.jobs.bulk_copy import copy_through_stage, with_null_marker_collisions
from rowferry.jobs.loading import load, load_frame, upsert_feed
from rowferry.jobs.offered_loads import (
    load_chunks_until_error,
    load_whole_or_not_at_all,
)
from rowferry.operators.columns import define_schema, replace_nan_with_null
from rowferry.operators.offered_rows import (
    infer_columns,
    project_sequences,
    project_mappings,
)
from rowferry.operators.sizing import materialize_with_stats
from rowferry.plans.run import (
    CHANGE_ORDER,
    ORDER_KEY,
    JobRun,
    convert_cents_to_amount,
    read_input,
)
from rowferry.reporting import LoadReport
from rowferry.sources.text_files import encode_for_copy, write_chunk_files
from rowferry.workspace import materialise

LOADED_COLUMNS = ("order_id", "customer", "region", "amount")


def bulk_load_region_report(
    spark: SparkSession, data_dir: str, threshold: float = 10.0
) -> DataFrame:
    """Load all orders into a new table and return the per-region count and total of amounts above `threshold`."""
    run = JobRun(spark, data_dir)
    orders = run.table(
        "orders", "order_id bigint, customer string, region string, amount double"
    )
    load(
        convert_cents_to_amount(run.read("source_orders")).select(*LOADED_COLUMNS),
        orders,
        chunk_size=5000,
    )
    large_orders = spark.sql(
        "SELECT region, amount FROM {orders} WHERE amount > ?",
        [threshold],
        orders=orders.read(),
    )
    return large_orders.groupBy("region").agg(
        count("*").alias("orders"), sum_money("amount").alias("total")
    )


BULK_LOAD_REGION_REPORT_SQL = """
SELECT region, count(*) AS orders, sum(amount_cents) / 100 AS total
FROM source_orders WHERE amount_cents > 1000 GROUP BY 1"""


def bulk_load_then_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load a table with NOT NULL constraints, upsert the change feed, and return metrics for both phases."""
    run = JobRun(spark, data_dir)
    schema_ddl = "order_id bigint, customer string not null, region string not null, amount double not null"
    orders = run.table("orders", define_schema(schema_ddl, ORDER_KEY))

    def summarise_phase(phase: str, report: LoadReport) -> DataFrame:
        metrics = {
            "rows_written": report.rows_written,
            "rows_rejected": report.counts["rejected"],
            "chunks": report.chunks,
        }
        return orders.read().agg(
            lit(phase).alias("phase"),
            *(lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
            count("*").alias("table_rows"),
            sum_money("amount").alias("total"),
        )

    source = convert_cents_to_amount(run.read("source_orders")).select(*LOADED_COLUMNS)
    insert_summary = summarise_phase(
        "insert", load(source, orders, run.table("rejected_orders"), chunk_size=5000)
    )
    changes = replace_nan_with_null(
        run.read("order_changes").select("change_id", *LOADED_COLUMNS)
    )
    report = upsert_feed(
        changes,
        orders,
        ORDER_KEY,
        CHANGE_ORDER,
        quarantine=run.table("rejected_changes"),
    )
    return insert_summary.union(summarise_phase("upsert", report))


BULK_LOAD_THEN_UPSERT_SQL = """
WITH offered AS (
    SELECT *, order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL
        AND NOT coalesce(isnan(amount), true) AS written
    FROM (SELECT 1 AS step, 0 AS change_id, order_id, customer, region, amount_cents / 100 AS amount FROM source_orders
        UNION ALL SELECT 2, change_id, order_id, customer, region, amount FROM order_changes)),
phases(step, phase, chunk_size) AS (VALUES (1, 'insert', 5000), (2, 'upsert', 1000)),
held AS (
    SELECT p.step, amount FROM phases p JOIN offered o ON o.step <= p.step AND written
    QUALIFY row_number() OVER (PARTITION BY p.step, order_id ORDER BY o.step DESC, change_id DESC) = 1),
counted AS (
    SELECT phase, chunk_size,
        (SELECT count(*) FROM offered WHERE step = p.step AND written) AS rows_written,
        (SELECT count(*) FROM offered WHERE step = p.step AND NOT written) AS rows_rejected,
        (SELECT count(*) FROM held WHERE step = p.step) AS table_rows,
        (SELECT round(fsum(amount), 2) FROM held WHERE step = p.step) AS total
    FROM phases p)
SELECT phase, rows_written, rows_rejected, ceil(rows_written / chunk_size)::BIGINT AS chunks, table_rows, total
FROM counted"""


def frame_load_nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into a table with the DataFrame's schema, converting NaN to null and flagging it in `was_nan`."""
    run = JobRun(spark, data_dir)
    events = run.read("app_events").select(
        "event_id", "kind", "user_id", "value", "event_time"
    )
    measurements = run.table("measurements")
    load_frame(events.withColumn("was_nan", isnan("value")), measurements)
    return measurements.read()


FRAME_LOAD_NAN_TO_NULL_SQL = """
SELECT event_id, kind, user_id, CASE WHEN NOT isnan(value) THEN value END AS value, event_time,
    coalesce(isnan(value), false) AS was_nan
FROM app_events"""


def staged_copy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy orders via gzipped CSV staging files and count each row's values lost to null marker collisions."""
    run = JobRun(spark, data_dir)
    source = run.read("source_orders").drop("updated_at")
    orders = run.table("orders", define_schema(source.schema, ORDER_KEY))
    copy_through_stage(source, orders)
    collision_counts = (
        with_null_marker_collisions(source)
        .filter("collisions > 0")
        .select("order_id", "collisions")
    )
    return (
        orders.read()
        .join(materialize_with_stats(collision_counts), "order_id", "left")
        .fillna({"collisions": 0})
    )


STAGED_COPY_LOAD_SQL = r"""
SELECT order_id, nullif(customer, '\N') AS customer, nullif(region, '\N') AS region, amount_cents,
    nullif(status, '\N') AS status, nullif(note, '\N') AS note, created_at,
    len([text FOR text IN [customer, region, status, note] IF text = '\N'])::INTEGER AS collisions
FROM source_orders"""


def copy_text_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode orders as CSV lines for a native bulk loader and write one file per chunk."""
    run = JobRun(spark, data_dir)
    encoded = materialise(
        encode_for_copy(
            run.read("source_orders").drop("created_at", "updated_at"), "order_id"
        )
    )
    write_chunk_files(encoded, "order_id", run.path("chunks"))
    return encoded


COPY_TEXT_ENCODE_SQL = r"""
SELECT order_id, (row_number() OVER (ORDER BY order_id) - 1) // 50000 + 1 AS chunk_no,
    array_to_string([
        CASE WHEN regexp_matches(text, '[,"\r\n]') THEN '"' || replace(text, '"', '""') || '"'
            ELSE coalesce(text, '\N') END
        FOR text IN [order_id::VARCHAR, customer, region, amount_cents::VARCHAR, status, note]], ',') AS line,
    coalesce('\N' IN (customer, region, status, note), false) AS ambiguous
FROM source_orders"""

_NORMALIZED_ROWS = """
named AS (
    SELECT *, named_values IS NOT NULL AS is_mapping, [pair.name FOR pair IN named_values] AS names,
        coalesce(len(positional_values), 0)::INTEGER AS width, ['order_id', 'customer', 'region', 'amount'] AS wanted
    FROM load_rows),
shaped AS (
    SELECT *, [name FOR name IN wanted IF is_mapping AND NOT list_contains(names, name)] AS absent,
        CASE WHEN is_mapping THEN [[pair.value FOR pair IN named_values IF pair.name = name][-1] FOR name IN wanted]
            ELSE positional_values END AS cells
    FROM named)"""
_CELLS = (
    "cells[1] AS order_id, cells[2] AS customer, cells[3] AS region, cells[4] AS amount"
)
_VALIDATED_ROWS = f"""{_NORMALIZED_ROWS},
judged AS (
    SELECT *, row_number() OVER in_load AS place,
        CASE WHEN is_mapping <> first_value(is_mapping) OVER in_load THEN 'mixed'
            WHEN len(absent) > 0 THEN 'missing'
            WHEN len(coalesce(cells, [])) <> 4 THEN 'width'
            WHEN list_count(cells) < 4 THEN 'null'
            WHEN row_number() OVER (PARTITION BY load_id, cells[1] ORDER BY row_no) > 1 THEN 'duplicate' END AS fault
    FROM shaped WINDOW in_load AS (PARTITION BY load_id ORDER BY row_no))"""


def normalise_mapping_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project mapping rows onto the order columns and list each row's missing columns."""
    return project_mappings(read_input(spark, data_dir, "load_rows"), LOADED_COLUMNS)


NORMALISE_MAPPING_ROWS_SQL = f"""
WITH {_NORMALIZED_ROWS}
SELECT load_id, row_no, {_CELLS}, nullif(array_to_string(absent, ','), '') AS missing FROM shaped WHERE is_mapping"""


def normalise_sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project positional rows onto the order columns and flag rows with the wrong number of values."""
    return project_sequences(read_input(spark, data_dir, "load_rows"), LOADED_COLUMNS)


NORMALISE_SEQUENCE_ROWS_SQL = f"""
WITH {_NORMALIZED_ROWS}
SELECT load_id, row_no, width, width = 4 AS valid, {_CELLS}
FROM (SELECT * REPLACE (CASE WHEN width = 4 THEN cells END AS cells) FROM shaped WHERE NOT is_mapping)"""


def load_infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each load's columns from its first row, and count nonconforming rows and ignored column names."""
    return infer_columns(read_input(spark, data_dir, "load_rows"))


LOAD_INFER_COLUMNS_SQL = f"""
WITH {_NORMALIZED_ROWS},
firsts AS (
    SELECT load_id, list_filter(names, lambda name, nth: name IS NOT NULL AND list_position(names, name) = nth) AS own
    FROM named QUALIFY row_no = min(row_no) OVER (PARTITION BY load_id)),
usable AS (
    SELECT load_id, array_to_string(own, ',') AS column_names,
        count(*) FILTER (NOT is_mapping OR NOT list_has_all(names, own)) AS bad_rows,
        min(row_no) FILTER (NOT is_mapping OR NOT list_has_all(names, own)) AS first_bad_row_no,
        len(list_distinct(flatten(list(names)))) - len(own) AS ignored_names
    FROM named JOIN firsts USING (load_id) WHERE len(own) > 0 GROUP BY load_id, own)
SELECT load_id,
    CASE WHEN own IS NULL THEN 'columns_required' WHEN len(own) = 0 THEN 'empty_first_row'
        WHEN bad_rows > 0 THEN 'bad_rows' ELSE 'ok' END AS verdict,
    column_names, bad_rows, first_bad_row_no, ignored_names
FROM firsts LEFT JOIN usable USING (load_id)"""


def load_commit_per_chunk(
    spark: SparkSession, data_dir: str, chunk_size: int = 100
) -> DataFrame:
    """Commit each load in chunks, stopping at the first chunk with an invalid row, and report where to resume."""
    run = JobRun(spark, data_dir)
    outcomes = run.table("outcomes")
    load_chunks_until_error(
        run.read("load_rows"),
        run.table("orders"),
        outcomes,
        LOADED_COLUMNS,
        "order_id",
        chunk_size,
    )
    return outcomes.read()


LOAD_COMMIT_PER_CHUNK_SQL = f"""
WITH {_VALIDATED_ROWS}
SELECT load_id, count(*) AS rows_offered,
    coalesce((min(place) FILTER (fault IS NOT NULL) - 1) // 100 * 100, count(*)) AS rows_committed,
    (rows_committed + 99) // 100 AS chunks_committed,
    min(row_no) FILTER (fault IS NOT NULL) AS failed_row_no, arg_min(fault, row_no) FILTER (fault IS NOT NULL) AS reason
FROM judged GROUP BY 1"""


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit only loads with no invalid rows and record the rejected loads in `refused_loads`."""
    run = JobRun(spark, data_dir)
    orders = run.table("orders")
    load_whole_or_not_at_all(
        run.read("load_rows"),
        orders,
        run.table("refused_loads"),
        LOADED_COLUMNS,
        "order_id",
    )
    return orders.read()


LOAD_ALL_OR_NOTHING_SQL = f"""
WITH {_VALIDATED_ROWS}
SELECT load_id, row_no, {_CELLS} FROM judged QUALIFY count(fault) OVER (PARTITION BY load_id) = 0"""
