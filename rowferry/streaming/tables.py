"""Streaming table updates whose results are independent of batch boundaries, arrival order and restarts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.columns import all_not_null
from rowferry.operators.upsert import resolve_upsert_columns
from rowferry.session import run_concurrently
from rowferry.sources.table import Table
from rowferry.streaming.runner import MicroBatch, StreamRunner, deduplicate_stream


def copy_once(
    stream: DataFrame, follower: StreamRunner, target: Table, keys: Sequence[str]
) -> StreamingQuery:
    """Append the first row for each key, dropping duplicates no matter how late they arrive."""

    def process_batch(batch: MicroBatch) -> None:
        batch.apply_once(target, partial(target.append, batch.rows))

    return follower.start(deduplicate_stream(stream, keys), process_batch)


def upsert_latest(
    stream: DataFrame,
    follower: StreamRunner,
    target: Table,
    quarantine: Table,
    keys: Sequence[str],
    version: str,
) -> StreamingQuery:
    """Upsert the change with the highest `version` for each key. The target must also store the version column.

    A late-arriving lower version never overwrites a higher one. Changes with a null key are quarantined.
    """
    resolve_upsert_columns(target.schema.names, stream.columns, keys, [version], None)
    has_key = all_not_null(keys)

    def process_batch(batch: MicroBatch) -> None:
        upsert = partial(
            target.upsert, batch.rows.filter(has_key), keys, [version], version=version
        )
        reject = partial(quarantine.append, batch.rows.filter(~has_key))
        run_concurrently(
            target.spark,
            partial(batch.apply_once, target, upsert),
            partial(batch.apply_once, quarantine, reject),
        )

    return follower.start(stream, process_batch)


def keep_totals(
    stream: DataFrame,
    follower: StreamRunner,
    totals: Table,
    row_id: str,
    summarise: Callable[[DataFrame], DataFrame],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> StreamingQuery:
    """Merge each batch into a table of running totals, deduplicating on `row_id` and never dropping late data.

    `summarise` aggregates new rows. Its `sums` and `maxima` columns are merged with the stored values, and its
    other columns are the grouping keys. Totals are stored in the table, so the state store holds only row IDs.
    """
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    ]

    def update_totals(batch_df: DataFrame) -> None:
        batch_totals_df = summarise(batch_df)
        group_keys = [
            name for name in batch_totals_df.columns if name not in (*sums, *maxima)
        ]
        totals.replace(
            totals.read()
            .unionByName(batch_totals_df)
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.apply_once(totals, partial(update_totals, batch.rows))

    return follower.start(deduplicate_stream(stream, [row_id]), process_batch)
