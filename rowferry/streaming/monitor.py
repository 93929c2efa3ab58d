"""Monitoring of running loads from their progress logs."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.progress import period_number, period_status, run_status
from rowferry.operators.skew import skew_safe_join
from rowferry.sources.table import Table
from rowferry.streaming.runner import (
    MicroBatch,
    StreamRunner,
    cached,
    deduplicate_stream,
)

STALL_SECONDS = 300
STATUS_SCHEMA = (
    "run_id bigint, chunks bigint, rows_written bigint, last_chunk_no int, last_logged_at timestamp_ntz,"
    " longest_silence_seconds double, stalls bigint"
)
PERIOD_SCHEMA = f"period bigint, {STATUS_SCHEMA}, opens bigint, closes bigint"


def monitor_loads(
    log: DataFrame,
    follower: StreamRunner,
    history: Table,
    periods: Table,
    status: Table,
    stall_seconds: float = STALL_SECONDS,
) -> StreamingQuery:
    """Incrementally update the `run_status` of every run.

    A late log entry splits an existing gap between entries, so the deduplicated entries are retained in `history`.
    Each batch recomputes only the affected `periods`, then rolls up all periods of the affected runs. Entries in
    other periods are never reprocessed, regardless of the run's length.
    """

    def update_periods(new_entries_df: DataFrame) -> None:
        keys_df = new_entries_df.select("run_id", "period").distinct()
        _replace_by_keys(
            periods,
            keys_df,
            period_status(_read_by_keys(history, keys_df, "chunk_no"), stall_seconds),
        )

    def update_status(new_entries_df: DataFrame) -> None:
        keys_df = new_entries_df.select("run_id").distinct()
        _replace_by_keys(
            status,
            keys_df,
            run_status(_read_by_keys(periods, keys_df, "period"), stall_seconds),
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            new_entries_df = batch_df.withColumn(
                "period", period_number(col("logged_at"))
            )
            batch.apply_once(history, partial(history.append, new_entries_df))
            batch.apply_once(periods, partial(update_periods, new_entries_df))
            batch.apply_once(status, partial(update_status, new_entries_df))

    entries_df = log.select("run_id", "chunk_no", "chunk_rows", "logged_at")
    return follower.start(
        deduplicate_stream(entries_df, ["run_id", "chunk_no"]), process_batch
    )


def _read_by_keys(table: Table, keys: DataFrame, salt_column: str) -> DataFrame:
    """Read the rows matching `keys`. Keys increase over time, so a range filter lets the scan skip older files."""
    key_ranges = keys.agg(
        *(array(F.min(name), F.max(name)) for name in keys.columns)
    ).first()
    in_range = reduce(
        and_,
        (col(name).between(*bounds) for name, bounds in zip(keys.columns, key_ranges)),
    )
    return skew_safe_join(
        table.read().filter(in_range), keys, keys.columns, salt_column, "left_semi"
    )


def _replace_by_keys(table: Table, keys: DataFrame, updates_df: DataFrame) -> None:
    join_keys = keys.columns
    table.merge(
        keys,
        join_keys,
        lambda df: df.join(keys, join_keys, "left_anti").unionByName(updates_df),
        unique_on=join_keys,
    )
