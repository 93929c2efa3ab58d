"""Write a DataFrame to a table: insert, replace, upsert, insert-if-absent, and update or delete by parameter sets.

If a `quarantine` table is given, rows that violate the target's constraints are written to it with a `reason`,
replacing the previous run's rejects. Without one, any such row fails the load.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace as with_fields
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from rowferry.operators.columns import (
    all_not_null,
    constraint_violation,
    replace_nan_with_null,
    primary_key,
    require_keys,
    cast_to_schema,
)
from rowferry.operators.ordering import with_running_totals
from rowferry.operators.parameter_sets import (
    delete_older,
    count_deletions_per_set,
    older_rows,
    update_many,
)
from rowferry.operators.unique_keys import upsert_on_any_key
from rowferry.operators.upsert import (
    ONE_PER_KEY,
    Order,
    find_rows_to_insert,
    get_latest_per_key,
    with_merge_action,
    resolve_upsert_columns,
)
from rowferry.reporting import (
    DEFAULT_CHUNK_SIZE,
    LoadReport,
    LoadTimer,
    ProgressCallback,
    RowProgress,
)
from rowferry.session import run_concurrently
from rowferry.sources.connections import Target
from rowferry.sources.table import Table
from rowferry.workspace import materialise, materialise_measured, temporary_steps


def deferred_commit(target: Target) -> AbstractContextManager:
    """Defer a Parquet table's commit until the block exits. A database still commits batch by batch."""
    return target.transaction() if isinstance(target, Table) else nullcontext()


def with_progress_reporting(target: Target, progress: RowProgress) -> Target:
    """Return the target configured to report each committed chunk. A Parquet table commits all chunks at the end."""
    if isinstance(target, Table) or not progress.callback:
        return target
    return with_fields(
        target,
        database=with_fields(target.database, chunk_size=progress.chunk_size),
        progress=progress,
    )


def split_for_quarantine(
    rows: DataFrame, reason: Column, quarantine: Table | None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the valid rows, and a callable that quarantines and counts the rows with a non-null `reason`."""
    if quarantine is None:
        return rows, lambda: 0
    rejected_df = rows.filter(reason.isNotNull()).select(
        struct("*").alias("row"), reason.alias("reason")
    )
    return rows.filter(reason.isNull()), lambda: quarantine.replace(rejected_df)


def load(
    rows: DataFrame,
    target: Target,
    quarantine: Table | None = None,
    replace: bool = False,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    on_progress: ProgressCallback | None = None,
) -> LoadReport:
    """Insert rows by column name, or overwrite the table if `replace` is set. The table is created if missing.

    A duplicate primary key fails the load. `on_progress` is called for each chunk after it is committed.
    """
    timer = LoadTimer(target.name, "replace" if replace else "insert", chunk_size)
    spark = rows.sparkSession
    schema = target.schema if target.exists() else rows.schema.toNullable()
    valid_df, write_rejects = split_for_quarantine(
        rows, constraint_violation(schema, rows.columns), quarantine
    )
    progress = RowProgress(on_progress, chunk_size)
    target = with_progress_reporting(target, progress)
    with deferred_commit(target):
        written_count, rejected_count = run_concurrently(
            spark,
            partial(target.replace if replace else target.append, valid_df),
            write_rejects,
        )
    return timer.finish(progress.finish(written_count), rejected=rejected_count)


def load_frame(
    df: DataFrame, target: Target, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> LoadReport:
    """Insert a DataFrame, treating NaN as missing and writing it as null."""
    return load(replace_nan_with_null(df), target, chunk_size=chunk_size)


def upsert_feed(
    changes: DataFrame,
    target: Target,
    keys: Sequence[str],
    order_by: Order,
    update_columns: Sequence[str] | None = None,
    quarantine: Table | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    on_progress: ProgressCallback | None = None,
) -> LoadReport:
    """Upsert changes as if applied sequentially. Rows with a null key are inserted unless they violate NOT NULL."""
    timer = LoadTimer(target.name, "upsert", chunk_size)
    schema = target.schema
    resolve_upsert_columns(
        schema.names, changes.columns, keys, order_by, update_columns
    )
    valid_df, write_rejects = split_for_quarantine(
        changes, constraint_violation(schema, changes.columns), quarantine
    )
    progress = RowProgress(on_progress, chunk_size)
    with deferred_commit(target):
        write = partial(
            with_progress_reporting(target, progress).upsert,
            valid_df,
            keys,
            order_by,
            update_columns,
        )
        result, applied_count, rejected_count = run_concurrently(
            changes.sparkSession, write, valid_df.count, write_rejects
        )
    return timer.finish(
        progress.finish(applied_count),
        result.chunks if result else None,
        rejected=rejected_count,
    )


def upsert_feed_on_any_key(
    changes: DataFrame,
    target: Table,
    quarantine: Table,
    key: str,
    alternate_key: str,
    change_id: str,
) -> LoadReport:
    """Apply `upsert_on_any_key` atomically. If the table has a `hits` column, it stores this run's counts."""
    timer = LoadTimer(target.name, "upsert-any-key")
    _, update_columns = resolve_upsert_columns(
        target.schema.names, changes.columns, [key, alternate_key], [change_id], None
    )
    valid_df, write_rejects = split_for_quarantine(
        changes, when(col(key).isNull(), f"null {key}"), quarantine
    )

    def merge() -> int:
        with temporary_steps(target.spark):
            typed_df = cast_to_schema(target.schema, valid_df)
            merged_df = upsert_on_any_key(
                target.read().drop("hits"),
                typed_df,
                key,
                alternate_key,
                change_id,
                update_columns,
            )
            return target.replace(
                merged_df.select(*target.schema.names), unique_on=[key]
            )

    with target.transaction():
        written_count, rejected_count = run_concurrently(
            target.spark, merge, write_rejects
        )
    return timer.finish(written_count, rejected=rejected_count)


def insert_new_keys(
    changes: DataFrame, target: Table, keys: Sequence[str], order_by: Order
) -> LoadReport:
    """Append the first change for each key that is not yet in the table. Existing files are not modified."""
    timer = LoadTimer(target.name, "insert-if-absent")
    with target.transaction():
        write_columns, _ = resolve_upsert_columns(
            target.schema.names, changes.columns, keys, order_by, ()
        )
        new_df = find_rows_to_insert(
            target.read(), cast_to_schema(target.schema, changes), keys, order_by
        ).select(*write_columns)
        append = partial(target.append, new_df, unique_on=keys if order_by else ())
        inserted_count, input_count = run_concurrently(
            target.spark, append, changes.count
        )
    return timer.finish(inserted_count, skipped=input_count - inserted_count)


def merge_via_staging(
    changes: DataFrame,
    staging: Table,
    target: Table,
    quarantine: Table,
    keys: Sequence[str],
    change_id: str,
) -> DataFrame:
    """Stage deduplicated changes with non-null keys, merge them atomically, and return the merge log.

    The log contains each staged key's new values, its `staged_rows` count and the `action` from `with_merge_action`.
    """
    timer = LoadTimer(target.name, "staged-merge")
    write_columns, _ = resolve_upsert_columns(
        target.schema.names, changes.columns, keys, [change_id], None
    )
    changes = cast_to_schema(target.schema, changes)
    valid_df, write_rejects = split_for_quarantine(
        changes, when(~all_not_null(keys), "null key"), quarantine
    )
    staged_count, rejected_count = run_concurrently(
        target.spark, lambda: staging.replace(valid_df.distinct()), write_rejects
    )
    with target.transaction():
        latest_df = get_latest_per_key(
            staging.read(), keys, [change_id], staged_rows=count("*")
        )
        merge_log_df = materialise(with_merge_action(target.read(), latest_df, keys))
        target.upsert(
            merge_log_df.filter(col("action") != "unchanged").select(*write_columns),
            keys,
            ONE_PER_KEY,
        )
    timer.finish(staged_count, rejected=rejected_count)
    return merge_log_df.select(*write_columns, "staged_rows", "action")


def update_by_param_sets(
    param_sets: DataFrame,
    target: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str,
) -> int:
    """Apply `update_many` atomically, and return the affected row count summed over all parameter sets.

    Only files containing a matched row are rewritten. If the table has a column named by `count_as`, it is
    incremented once for each parameter set that matches the row.
    """
    timer = LoadTimer(target.name, "update")
    observation = Observation()
    param_sets, target_columns, pk_columns = (
        cast_to_schema(target.schema, param_sets),
        target.schema.names,
        primary_key(target.schema),
    )

    def apply_updates(rows: DataFrame) -> DataFrame:
        updated_df = update_many(rows, param_sets, keys, order_by, "_hits").observe(
            observation, F.sum("_hits").alias("rows")
        )
        counter_update = (
            {count_as: coalesce(count_as, lit(0)) + col("_hits")}
            if count_as in target_columns
            else {}
        )
        return updated_df.withColumns(counter_update).select(*target_columns)

    updated_pk_columns = set(pk_columns) & (set(param_sets.columns) - set(keys))
    target.merge(
        param_sets,
        keys,
        apply_updates,
        unique_on=() if updated_pk_columns else pk_columns,
    )
    return timer.finish(observation.get["rows"] or 0).rows_written


def delete_by_param_sets(
    param_sets: DataFrame,
    target: Table,
    keys: Sequence[str],
    time: str,
    cutoff: str,
    set_id: str,
    row_id: str,
) -> DataFrame:
    """Apply `delete_older` atomically, and return each parameter set's `rows_deleted` and the `rows_left` after it."""
    timer = LoadTimer(target.name, "delete")
    require_keys(keys, param_sets.columns)
    with target.transaction():
        existing_df = target.read()
        deletions_df = count_deletions_per_set(
            existing_df, param_sets, keys, time, cutoff, set_id, row_id
        )
        delete_kwargs = {
            "sets": param_sets,
            "keys": keys,
            "time": time,
            "cutoff": cutoff,
            "row_id": row_id,
        }
        _, (per_set_df, metrics) = run_concurrently(
            target.spark,
            lambda: target.rewrite(
                partial(older_rows, **delete_kwargs),
                partial(delete_older, **delete_kwargs),
                primary_key(target.schema),
            ),
            lambda: materialise_measured(deletions_df, deleted=F.sum("rows_deleted")),
        )
        remaining_count = target.row_count()
    deleted_count = timer.finish(
        metrics["deleted"] or 0, left=remaining_count
    ).rows_written
    totals_df = with_running_totals(per_set_df, set_id, {"gone": col("rows_deleted")})
    return totals_df.select(
        set_id,
        "rows_deleted",
        (remaining_count + deleted_count - col("gone")).alias("rows_left"),
    )
