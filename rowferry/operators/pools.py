"""Check whether a connection pool is large enough for the loads that share it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from rowferry.functions.connection_rules import POOL_DEFAULTS
from rowferry.functions.numbers import epoch_micros
from rowferry.operators.ordering import TIMESTAMP_BLOCK_BITS, with_running_totals
from rowferry.operators.progress import deduplicate_chunks
from rowferry.workspace import materialise


def pool_pressure(chunk_log: DataFrame, connections: DataFrame) -> DataFrame:
    """Compare peak chunk concurrency with the pool's `max_size` for each connection that has timed chunks.

    A chunk holds one pooled connection over the half-open interval [`logged_at` - `elapsed_ms`, `logged_at`).
    Concurrency is a running total of start and end events, which avoids a self-join of overlapping chunks. `peak_at`
    is when `peak_in_use` was first reached, and the pool is `exhausted` if the peak is at least `max_size`.
    """
    timed_chunks = chunk_log.filter(
        (col("elapsed_ms") > 0) & col("connection_id").isNotNull()
    )
    started_at = col("logged_at") - col("elapsed_ms") * expr("INTERVAL '0.001' SECOND")
    events = array(
        struct(started_at.alias("at"), lit(1).alias("taken")),
        struct(col("logged_at").alias("at"), lit(-1).alias("taken")),
    )
    timeline = materialise(
        deduplicate_chunks(timed_chunks, "connection_id", "elapsed_ms", "logged_at")
        .select("connection_id", inline(events))
        .groupBy("connection_id", "at")
        .agg(F.sum("taken").alias("taken"), count_if(col("taken") > 0).alias("started"))
        .withColumn("micros", epoch_micros(col("at")))
    )
    peaks = (
        with_running_totals(
            timeline,
            "micros",
            {"in_use": col("taken")},
            ["connection_id"],
            TIMESTAMP_BLOCK_BITS,
        )
        .groupBy("connection_id")
        .agg(
            F.sum("started").alias("chunks"),
            F.max("in_use").alias("peak_in_use"),
            max_by("at", struct("in_use", -col("micros"))).alias("peak_at"),
        )
    )
    return (
        peaks.join(
            connections.select("connection_id", "pool.max_size"),
            "connection_id",
            "left",
        )
        .fillna({"max_size": POOL_DEFAULTS["max_size"]})
        .withColumn("exhausted", col("peak_in_use") >= col("max_size"))
    )


def checkout_report(leases: DataFrame) -> DataFrame:
    """Summarise pool checkout outcomes, wait times and hold times per connection.

    Identical lease rows are deduplicated. A request that never acquired a connection counts only as a timeout, and
    negative wait or hold times are clamped to 0 seconds.
    """

    def seconds_between(start: str, end: str) -> Column:
        micros = epoch_micros(col(end)) - epoch_micros(col(start))
        return when(micros < 0, 0).otherwise(micros) / 1e6

    wait_seconds = seconds_between("requested_at", "borrowed_at")
    hold_seconds = seconds_between("borrowed_at", "returned_at")
    was_borrowed = col("borrowed_at").isNotNull()
    was_returned = col("returned_at").isNotNull()
    return (
        leases.distinct()
        .groupBy("connection_id")
        .agg(
            count("*").alias("requests"),
            count_if(~was_borrowed).alias("timeouts"),
            count_if(was_borrowed & ~was_returned).alias("unreturned"),
            count_if(was_borrowed & was_returned & col("discarded")).alias("discarded"),
            count_if(wait_seconds > 0).alias("waited"),
            avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
            avg(hold_seconds).alias("mean_hold_seconds"),
        )
    )
