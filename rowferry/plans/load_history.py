"""Analyze past loads from the progress log and predict chunk durations for future loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowferry.jobs.training import train_and_score
from rowferry.operators.learning import DurationModel
from rowferry.operators.pools import checkout_report, pool_pressure
from rowferry.operators.progress import (
    deduplicate_chunks,
    fallback_slowdown,
    running_progress,
    summarise_runs,
    throughput_quantiles,
)
from rowferry.plans.run import JobRun, read_input, read_inputs


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each past load's row count, chunk count, duration and throughput, with a one-line summary."""
    return summarise_runs(read_input(spark, data_dir, "load_chunks"))


LOAD_REPORT_SQL = """
WITH runs AS (
    SELECT run_id, arg_min(target_table, chunk_no) AS target_table, arg_min(load_method, chunk_no) AS load_method,
        sum(chunk_rows)::BIGINT AS rows_written, count(*) AS chunks, coalesce(sum(elapsed_ms), 0)::BIGINT AS ms
    FROM (SELECT DISTINCT * FROM load_chunks) GROUP BY 1)
SELECT * EXCLUDE (ms), ms / 1000 AS seconds, if(ms > 0, rows_written / (ms / 1000), 0) AS rows_per_second,
    format('{:,} row(s) into {} in {} chunk(s), {}s, {:,} rows/s [{}]', rows_written, target_table, chunks,
        round(ms * 0.001, 2)::VARCHAR,
        if(ms > 0, sign(rows_written) * ((abs(rows_written) * 2000 + ms) // (2 * ms)), 0), load_method) AS summary
FROM runs"""


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each load's progress: rows per chunk, cumulative rows and cumulative elapsed time."""
    return running_progress(read_input(spark, data_dir, "load_chunks"))


LOAD_PROGRESS_SQL = """
SELECT run_id, chunk_no, chunk_rows, (sum(chunk_rows) OVER so_far)::BIGINT AS rows_so_far,
    (sum(coalesce(elapsed_ms, 0)) OVER so_far)::BIGINT AS ms_so_far
FROM (SELECT DISTINCT * FROM load_chunks) WINDOW so_far AS (PARTITION BY run_id ORDER BY chunk_no)"""


def copy_fallback_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the slowdown for each table whose bulk copies fell back to batched inserts."""
    return fallback_slowdown(read_input(spark, data_dir, "load_chunks"))


COPY_FALLBACK_SLOWDOWN_SQL = """
WITH rates AS (
    SELECT target_table, load_method, count(DISTINCT run_id) AS runs, sum(chunk_rows)::BIGINT AS loaded,
        1000 * sum(chunk_rows) / sum(elapsed_ms) AS rate
    FROM (SELECT DISTINCT * FROM load_chunks) WHERE elapsed_ms > 0 AND chunk_rows > 0 GROUP BY 1, 2)
SELECT slow.target_table, slow.runs AS fallback_runs, slow.loaded AS fallback_rows, slow.rate AS fallback_rate,
    fast.rate AS copy_rate, fast.rate / slow.rate AS slowdown
FROM rates slow LEFT JOIN rates fast ON fast.target_table = slow.target_table AND fast.load_method = 'copy'
WHERE slow.load_method = 'copy-fallback'"""


def connection_pool_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak usage per connection pool, flagging pools exhausted by concurrent loads."""
    return pool_pressure(
        *read_inputs(spark, data_dir, "load_chunks", "connection_records")
    )


CONNECTION_POOL_PRESSURE_SQL = """
WITH spans AS (
    SELECT DISTINCT *, logged_at - to_milliseconds(elapsed_ms) AS started_at FROM load_chunks WHERE elapsed_ms > 0),
crowding AS (
    SELECT a.connection_id, a.started_at, count(*) AS in_use
    FROM spans a JOIN spans b
        ON b.connection_id = a.connection_id AND b.started_at <= a.started_at AND a.started_at < b.logged_at
    GROUP BY a.connection_id, a.started_at, a.run_id, a.chunk_no)
SELECT connection_id, count(*) AS chunks, max(in_use) AS peak_in_use,
    first(started_at ORDER BY in_use DESC, started_at) AS peak_at, coalesce(max(pool.max_size), 5) AS max_size,
    peak_in_use >= max_size AS exhausted
FROM crowding LEFT JOIN connection_records USING (connection_id) GROUP BY 1"""


def pool_checkout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkout wait times, timeouts, and leaked or broken connections for each pool."""
    return checkout_report(read_input(spark, data_dir, "pool_leases"))


POOL_CHECKOUT_REPORT_SQL = """
WITH leases AS (
    SELECT DISTINCT *, epoch_us(borrowed_at - least(requested_at, borrowed_at)) / 1e6 AS wait,
        if(borrowed_at IS NULL, NULL, epoch_us(returned_at - least(borrowed_at, returned_at)) / 1e6) AS hold
    FROM pool_leases)
SELECT connection_id, count(*) AS requests, count(*) - count(wait) AS timeouts, count(wait) - count(hold) AS unreturned,
    count(hold) FILTER (discarded) AS discarded, count(*) FILTER (wait > 0) AS waited, avg(wait) AS mean_wait_seconds,
    max(wait) AS max_wait_seconds, avg(hold) AS mean_hold_seconds
FROM leases GROUP BY 1"""


def approx_load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate chunk throughput quantiles by load method and chunk size."""
    return throughput_quantiles(read_input(spark, data_dir, "load_chunks"))


def learn_chunk_duration(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-02-01"
) -> DataFrame:
    """Train on chunks logged before `cutoff` and predict the duration of each later chunk."""
    run = JobRun(spark, data_dir)
    chunks_df = deduplicate_chunks(
        run.read("load_chunks"),
        "target_table",
        "load_method",
        "chunk_rows",
        "elapsed_ms",
        "logged_at",
    )
    is_before_cutoff = col("logged_at") < lit(cutoff).cast("timestamp_ntz")
    train_df = chunks_df.filter(is_before_cutoff)
    test_df = chunks_df.filter(~is_before_cutoff)
    return train_and_score(
        DurationModel, train_df, test_df, run.path("model"), ["run_id", "chunk_no"]
    )
