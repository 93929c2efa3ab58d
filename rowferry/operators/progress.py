"""Progress and throughput reports for completed and running loads, from a log with one record per committed chunk.

Each record has `run_id`, `chunk_no`, `target_table`, `load_method`, `chunk_rows`, `elapsed_ms` and `logged_at`.
Records may be missing, late or duplicated; duplicates are identical and are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    greatest,
    lag,
    length,
    lit,
    min_by,
    percentile_approx,
    shiftright,
    when,
)

from rowferry.functions.numbers import divide_half_up, epoch_micros
from rowferry.operators.ordering import (
    COUNTER_BLOCK_BITS,
    TIMESTAMP_BLOCK_BITS,
    with_running_totals,
)

# Format string for the run summary: rows, table, chunks, seconds, throughput and load method.
_SUMMARY = "%,d row(s) into %s in %d chunk(s), %ss, %,d rows/s [%s]"
_PERIOD_BITS = 32


def deduplicate_chunks(log_df: DataFrame, *columns: str) -> DataFrame:
    return log_df.select("run_id", "chunk_no", *columns).distinct()


def summarise_runs(log_df: DataFrame) -> DataFrame:
    """Return each run's table, load method, row and chunk counts, duration, throughput and one-line `summary`."""
    runs_df = (
        deduplicate_chunks(
            log_df, "target_table", "load_method", "chunk_rows", "elapsed_ms"
        )
        .groupBy("run_id")
        .agg(
            min_by("target_table", "chunk_no").alias("target_table"),
            min_by("load_method", "chunk_no").alias("load_method"),
            F.sum("chunk_rows").alias("rows_written"),
            count("*").alias("chunks"),
            coalesce(F.sum("elapsed_ms"), lit(0)).alias("ms"),
        )
    )
    rows, ms = col("rows_written"), col("ms")
    display_seconds = (
        (divide_half_up(ms, 10).cast("decimal(20,0)") / 100)
        .cast("decimal(22,2)")
        .cast("string")
    )
    display_rate = when(
        ms > 0, divide_half_up(rows.cast("decimal(20,0)") * 1000, ms)
    ).otherwise(0)
    summary = format_string(
        _SUMMARY,
        rows,
        "target_table",
        "chunks",
        display_seconds,
        display_rate,
        "load_method",
    )
    return runs_df.withColumns(
        {
            "seconds": ms / 1000,
            "rows_per_second": when(ms > 0, rows / (ms / 1000)).otherwise(0.0),
            "summary": summary,
        }
    ).drop("ms")


def running_progress(log_df: DataFrame) -> DataFrame:
    """Return each chunk's row count with the per-run running totals `rows_so_far` and `ms_so_far`."""
    totals = {"rows_so_far": col("chunk_rows"), "ms_so_far": col("elapsed_ms")}
    chunks_df = deduplicate_chunks(log_df, "chunk_rows", "elapsed_ms")
    return with_running_totals(
        chunks_df, "chunk_no", totals, ["run_id"], COUNTER_BLOCK_BITS
    ).drop("elapsed_ms")


def fallback_slowdown(log_df: DataFrame) -> DataFrame:
    """Return copy and fallback throughput and the slowdown factor for each table that fell back to batched inserts."""
    is_copy = col("load_method") == "copy"
    is_fallback = col("load_method") == "copy-fallback"

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)))

    return (
        _timed_chunks(log_df.filter(is_copy | is_fallback), "target_table")
        .groupBy("target_table")
        .agg(
            count_distinct(when(is_fallback, col("run_id"))).alias("fallback_runs"),
            sum_if("chunk_rows", is_fallback).alias("fallback_rows"),
            (
                sum_if("chunk_rows", is_fallback)
                * 1000.0
                / sum_if("elapsed_ms", is_fallback)
            ).alias("fallback_rate"),
            (
                sum_if("chunk_rows", is_copy) * 1000.0 / sum_if("elapsed_ms", is_copy)
            ).alias("copy_rate"),
        )
        .filter(col("fallback_runs") > 0)
        .withColumn("slowdown", col("copy_rate") / col("fallback_rate"))
    )


def throughput_quantiles(log_df: DataFrame) -> DataFrame:
    """Return approximate `p05`, `p50` and `p95` rows per second by load method and chunk size order of magnitude."""
    size_class = F.pow(lit(10), length(col("chunk_rows").cast("string")) - 1).cast(
        "bigint"
    )
    rates = percentile_approx(
        col("chunk_rows") * 1000.0 / col("elapsed_ms"), [0.05, 0.5, 0.95]
    )
    return (
        _timed_chunks(log_df)
        .groupBy("load_method", size_class.alias("size_class"))
        .agg(
            count("*").alias("chunks"),
            rates[0].alias("p05"),
            rates[1].alias("p50"),
            rates[2].alias("p95"),
        )
    )


def period_number(logged_at: Column) -> Column:
    """Return the index of the roughly 72-minute period containing a timestamp. Null timestamps map to period 0."""
    return coalesce(shiftright(epoch_micros(logged_at), _PERIOD_BITS), lit(0))


def period_status(chunks_df: DataFrame, stall_seconds: float) -> DataFrame:
    """Return progress, time bounds (`opens`, `closes`) and inactivity gap metrics per run and `period`.

    Expects deduplicated log records. Gaps are measured within blocks of a few seconds and then between blocks, to
    avoid sorting all the records of a high-volume run in a single task.
    """
    logged_at_micros = epoch_micros(col("logged_at"))
    records_df = chunks_df.select(
        "run_id",
        period_number(col("logged_at")).alias("period"),
        shiftright(logged_at_micros, TIMESTAMP_BLOCK_BITS[0]).alias("block"),
        lit(1).alias("chunks"),
        col("chunk_rows").alias("rows_written"),
        col("chunk_no").alias("last_chunk_no"),
        col("logged_at").alias("last_logged_at"),
        lit(0.0).alias("longest_silence_seconds"),
        lit(0).alias("stalls"),
        logged_at_micros.alias("opens"),
        logged_at_micros.alias("closes"),
    )
    blocks_df = _merge_interval_summaries(
        records_df, ["run_id", "period", "block"], stall_seconds
    )
    return _merge_interval_summaries(blocks_df, ["run_id", "period"], stall_seconds)


def run_status(periods: DataFrame, stall_seconds: float) -> DataFrame:
    """Roll up `period_status` output into per-run progress, longest gap and `stalls` (gaps over `stall_seconds`)."""
    return _merge_interval_summaries(periods, ["run_id"], stall_seconds).drop(
        "opens", "closes"
    )


def _merge_interval_summaries(
    intervals_df: DataFrame, group_keys: list[str], stall_seconds: float
) -> DataFrame:
    """Aggregate summaries of non-overlapping time intervals by `group_keys`, including the gaps between intervals."""
    previous_end = lag("closes").over(Window.partitionBy(*group_keys).orderBy("opens"))
    gap = col("gap")
    return (
        intervals_df.withColumn("gap", col("opens") - previous_end)
        .groupBy(*group_keys)
        .agg(
            F.sum("chunks").alias("chunks"),
            F.sum("rows_written").alias("rows_written"),
            F.max("last_chunk_no").alias("last_chunk_no"),
            F.max("last_logged_at").alias("last_logged_at"),
            F.max(greatest(gap / 1_000_000, "longest_silence_seconds")).alias(
                "longest_silence_seconds"
            ),
            (F.sum("stalls") + count_if(gap > stall_seconds * 1_000_000)).alias(
                "stalls"
            ),
            F.min("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
    )


def _timed_chunks(log_df: DataFrame, *columns: str) -> DataFrame:
    timed_df = log_df.filter((col("chunk_rows") > 0) & (col("elapsed_ms") > 0))
    return deduplicate_chunks(
        timed_df, "load_method", "chunk_rows", "elapsed_ms", *columns
    )
