"""Copy tables between systems: verified, batched, resumable, incremental and multi-table copies, plus drift repair."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from rowferry.errors import (
    LoadError,
    PartialLoadError,
    UsageError,
    require_positive,
    verify_equal,
)
from rowferry.jobs.database_changes import merge_staged, one_commit
from rowferry.jobs.loading import (
    deferred_commit,
    load,
    split_for_quarantine,
    upsert_feed,
)
from rowferry.operators.batches import batch_number, with_batch_no
from rowferry.operators.columns import (
    all_not_null,
    constraint_violation,
    column,
    define_schema,
    require_distinct_columns,
)
from rowferry.operators.ordering import COUNTER_BLOCK_BITS, with_running_totals
from rowferry.operators.reconcile import compare_rows, compare_tables
from rowferry.operators.upsert import ONE_PER_KEY, get_latest_per_key, upsert
from rowferry.reporting import (
    DEFAULT_CHUNK_SIZE,
    LoadReport,
    LoadTimer,
    ProgressCallback,
    RowProgress,
    log,
)
from rowferry.session import run_concurrently
from rowferry.sources.connections import Store, Target
from rowferry.sources.database import Database, DatabaseTable
from rowferry.sources.table import Table, TableFolder
from rowferry.workspace import materialise, materialise_measured, temporary_steps

_MAX_CONCURRENT_TABLES = 8
# Default commit limits for a resumable copy: minimum number of commits and maximum rows per commit.
_MIN_COMMITS = 4
_MAX_ROWS_PER_COMMIT = 100_000_000


@dataclass(frozen=True)
class Cleaning:
    """Cleaning applied during a copy: drop rows where `keep` is not true, then transform the rest with `reshape`."""

    keep: Column | None = None
    reshape: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def kept(self) -> Column:
        return lit(True) if self.keep is None else self.keep.eqNullSafe(True)

    def apply(self, df: DataFrame) -> DataFrame:
        return self.reshape(df if self.keep is None else df.filter(self.keep))


def copy_table(
    source: DataFrame,
    target: Target,
    cleaning: Cleaning = Cleaning(),
    quarantine: Table | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    on_progress: ProgressCallback | None = None,
) -> LoadReport:
    """Overwrite the target with a cleaned copy of the source. Reruns are idempotent.

    The target row count is verified against the retained source rows. A Parquet table is published only on a match.
    """
    timer = LoadTimer(target.name, "copy", chunk_size)
    observation = Observation()
    observed_df = source.observe(
        observation, count("*").alias("read"), count_if(cleaning.kept).alias("kept")
    )
    with deferred_commit(target), temporary_steps(source.sparkSession):
        # Spark may drop an observation upstream of an empty shuffle. Database writes shuffle, so materialise first.
        cleaned_df = (
            cleaning.apply(observed_df)
            if isinstance(target, Table)
            else materialise(cleaning.apply(observed_df))
        )
        valid_df, _ = split_for_quarantine(
            cleaned_df, _constraint_violation(target, cleaned_df), quarantine
        )
        _, write_rejects = split_for_quarantine(
            cleaning.apply(source),
            _constraint_violation(target, cleaned_df),
            quarantine,
        )
        written_count, rejected_count = run_concurrently(
            source.sparkSession, partial(target.replace, valid_df), write_rejects
        )
        read_count = observation.get["read"]
        retained_count = observation.get["kept"]
        verify_equal(
            f"rows in {target.name}",
            retained_count - rejected_count,
            target.row_count(),
        )
    RowProgress(on_progress, chunk_size).finish(written_count)
    return timer.finish(
        written_count,
        read=read_count,
        dropped=read_count - retained_count,
        rejected=rejected_count,
    )


def copy_then_upsert(
    source: DatabaseTable,
    target: Target,
    cleaning: Cleaning,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    on_progress: Callable[[str, int, int], None],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> tuple[LoadReport, LoadReport]:
    """Seed a table from a database, then upsert the latest change per key, verifying the row count after each step.

    `on_progress` is called for each chunk as the 'read', 'insert' and 'upsert' phases run.
    """
    with temporary_steps(source.database.spark):
        initial_count = target.row_count()
        cleaned_df = cleaning.apply(
            source.snapshot(on_progress=partial(on_progress, "read"))
        )
        insert_report = load(
            cleaned_df,
            target,
            chunk_size=chunk_size,
            on_progress=partial(on_progress, "insert"),
        )
        verify_equal(
            f"rows in {target.name}",
            initial_count + cleaned_df.count(),
            seeded_count := target.row_count(),
        )

        latest_df = materialise(
            get_latest_per_key(changes.filter(all_not_null(keys)), keys, order_by)
        )
        new_key_count = latest_df.join(
            target.snapshot(keys), list(keys), "left_anti"
        ).count()
        upserts_df = latest_df.select(
            *(name for name in latest_df.columns if name in target.schema.names)
        )
        upsert_report = upsert_feed(
            upserts_df,
            target,
            keys,
            ONE_PER_KEY,
            chunk_size=chunk_size,
            on_progress=partial(on_progress, "upsert"),
        )
        verify_equal(
            f"rows in {target.name}", seeded_count + new_key_count, target.row_count()
        )
    return insert_report, upsert_report


def copy_in_batches(
    source: DataFrame, target: Table, key: str, batch_size: int, keep: Column
) -> DataFrame:
    """Copy rows that satisfy `keep` and the target's constraints, and report metrics per key-ordered source batch.

    Returns one row per `batch_no` with `first_key`, `last_key`, the read, dropped, rejected and written row counts,
    and `running_written`.
    """
    timer = LoadTimer(target.name, "copy", batch_size)
    passes_filter = keep.eqNullSafe(True)
    is_valid = constraint_violation(target.schema, source.columns).isNull()
    flagged_df = source.select(
        key, passes_filter.alias("kept"), (passes_filter & is_valid).alias("written")
    )
    batch_stats_df = (
        with_batch_no(flagged_df, key, batch_size)
        .groupBy("batch_no")
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            count("*").alias("rows_read"),
            count_if(~col("kept")).alias("rows_dropped"),
            count_if(col("kept") & ~col("written")).alias("rows_rejected"),
            count_if("written").alias("rows_written"),
        )
    )
    with target.transaction():
        written_count, (batch_stats_df, metrics) = run_concurrently(
            target.spark,
            lambda: target.replace(source.filter(keep & is_valid)),
            partial(
                materialise_measured, batch_stats_df, written=F.sum("rows_written")
            ),
        )
        verify_equal(f"rows in {target.name}", metrics["written"] or 0, written_count)
    timer.finish(written_count, metrics["rows"])
    return with_running_totals(
        batch_stats_df,
        "batch_no",
        {"running_written": col("rows_written")},
        blocks=COUNTER_BLOCK_BITS,
    )


def copy_resumably(
    source: DataFrame,
    target: Table,
    key: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    chunks_per_commit: int | None = None,
    quarantine: Table | None = None,
    on_progress: ProgressCallback | None = None,
) -> LoadReport:
    """Copy in chunks by ascending unique integer `key`, resuming from the target's checkpoint.

    Rows are tagged with their `chunk_no` and the `run_no` that wrote them. Each commit reads only its own key range
    and publishes a bounded group of chunks together with the new checkpoint. A failed group is bisected to isolate
    the failing chunk, so all earlier chunks are committed; a `PartialLoadError` then reports the rows written.
    Rows with a null key cannot be ordered: they are written to `quarantine`, or fail the copy if none is given.
    """
    timer = LoadTimer(target.name, "resumable-copy", chunk_size)
    progress = RowProgress(on_progress, chunk_size)
    has_null_key = col(key).isNull()
    if quarantine is None and not source.filter(has_null_key).isEmpty():
        raise LoadError(
            f"rows with a null {key} cannot be copied in its order; give a quarantine for them"
        )
    reject_metrics = (
        {
            "rejected": split_for_quarantine(
                source, when(has_null_key, f"null {key}"), quarantine
            )[1]()
        }
        if quarantine
        else {}
    )
    run_no = target.properties.get("runs", 0) + 1
    resume_offset = target.properties.get("rows_committed", 0)
    target.record(runs=run_no, rows_committed=resume_offset)

    def get_written_count() -> int:
        return target.properties["rows_committed"] - resume_offset

    def get_remaining_rows() -> DataFrame:
        last_key = target.properties.get("last_key")
        return source.filter(~has_null_key if last_key is None else col(key) > last_key)

    def commit_up_to(end_key: int) -> None:
        with target.transaction():
            committed_count = target.properties["rows_committed"]
            numbered_df = with_running_totals(
                get_remaining_rows().filter(col(key) <= end_key),
                key,
                {"chunk_no": lit(1)},
            )
            audit_columns = {
                "chunk_no": batch_number(col("chunk_no") + committed_count, chunk_size),
                "run_no": lit(run_no),
            }
            target.record(
                rows_committed=committed_count
                + target.append(numbered_df.withColumns(audit_columns)),
                last_key=end_key,
            )

    with temporary_steps(target.spark):
        batches = with_batch_no(
            get_remaining_rows().select(key), key, chunk_size
        ).groupBy("batch_no")
        end_keys_df, chunk_metrics = materialise_measured(
            batches.agg(F.max(key).alias("end"))
        )
        default_group_size = min(
            -(-chunk_metrics["rows"] // _MIN_COMMITS),
            _MAX_ROWS_PER_COMMIT // chunk_size,
        )
        max_group_size, committed_chunks = (
            max(default_group_size, 1)
            if chunks_per_commit is None
            else chunks_per_commit
        ), 0
        require_positive("chunks per commit", max_group_size)
        while group_size := min(
            max_group_size, chunk_metrics["rows"] - committed_chunks
        ):
            try:
                commit_up_to(
                    end_keys_df.filter(col("batch_no") == committed_chunks + group_size)
                    .first()
                    .end
                )
            except Exception as error:
                if group_size == 1:
                    raise PartialLoadError(
                        target.name, get_written_count(), committed_chunks, error
                    ) from error
                max_group_size = group_size // 2
            else:
                committed_chunks += group_size
                progress.advance_to(get_written_count())
    return timer.finish(
        progress.finish(get_written_count()),
        resumed_from=resume_offset,
        **reject_metrics,
    )


def get_high_water_mark(target: Target, watermark_column: str) -> str | None:
    """Return the target's maximum `watermark_column` as a string, to avoid time zone shifts on the round trip."""
    if not target.exists():
        return None
    if isinstance(target, Table):
        return target.read().agg(F.max(watermark_column).cast("string")).first()[0]
    (watermark,) = target.measure(f"max({target.dialect.quote(watermark_column)})")
    return None if watermark is None else str(watermark)


def read_changes_since(
    source: DataFrame | Target, watermark_column: str, watermark: str | None
) -> DataFrame:
    """Read rows changed at or after `watermark`, or all rows if it is None.

    For a database source, the filter is pushed down with the watermark as a bind parameter.
    """
    if isinstance(source, DatabaseTable) and watermark is not None:
        filter_sql = (
            f"{source.dialect.quote(watermark_column)} >= {source.dialect.marks(1)[0]}"
        )
        return source.snapshot(where=filter_sql, params=[watermark])
    df = source if isinstance(source, DataFrame) else source.snapshot()
    if watermark is None:
        return df
    watermark_type = df.schema[watermark_column].dataType.simpleString()
    filter_sql = f"SELECT * FROM {{source}} WHERE IDENTIFIER(:column) >= CAST(:mark AS {watermark_type})"
    return df.sparkSession.sql(
        filter_sql, {"column": watermark_column, "mark": watermark}, source=df
    )


def copy_changes(
    source: DataFrame | Target,
    target: Target,
    keys: Sequence[str],
    watermark_column: str,
    set_once: Sequence[str] = (),
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Upsert source rows changed at or after the target's high-water mark, and return the cleaned rows.

    The source must be unique on `keys`. Rows exactly at the watermark are copied again, as some may be missing.
    The watermark is the target's maximum `watermark_column`. All rows are written in one commit, so it never
    advances past an unwritten row. `set_once` columns are insert-only. `cleaning` must not modify `watermark_column`.
    """
    with deferred_commit(target):
        watermark = get_high_water_mark(target, watermark_column)
        log.info("copying into %s what changed since %s", target.name, watermark)
        changes_df = cleaning.apply(
            read_changes_since(source, watermark_column, watermark)
        )
        if not target.exists():
            target.create(define_schema(changes_df.schema.toNullable(), keys))
        update_columns = [name for name in changes_df.columns if name not in set_once]
        if isinstance(target, Table):
            target.upsert(changes_df, keys, ONE_PER_KEY, update_columns)
        else:
            merge_staged(changes_df, target, keys, update_columns=update_columns)
    return changes_df


def synchronise(
    source: Target,
    target: Target,
    quarantine: Table,
    keys: Sequence[str],
    watermark_column: str,
    cleaning: Cleaning = Cleaning(),
    tolerances: dict[str, float] | None = None,
) -> DataFrame:
    """Run `copy_changes`, then `repair` any remaining drift. A difference in `watermark_column` alone is not drift.

    Returns the `action` per key: 'copied' if the incremental copy wrote it, otherwise the repair action.
    """
    copied_df = copy_changes(source, target, keys, watermark_column, cleaning=cleaning)
    copied_df = copied_df.select(*keys, lit("copied").alias("_first"))
    repaired_df = repair(
        cleaning.apply(source.snapshot()),
        target,
        quarantine,
        keys,
        tolerances,
        ignored=[watermark_column],
    )
    return repaired_df.join(copied_df, list(keys), "left").select(
        *keys, coalesce("_first", "action").alias("action")
    )


def copy_tables(
    source: Store, target: Store, table_names: Sequence[str], journal: TableFolder
) -> DataFrame:
    """Copy tables concurrently, each as one verified unit, skipping those that `journal` records as complete.

    Returns one row per table with the source and target row counts, the distinct count, minimum and maximum of its
    first column, and `differing_rows`.
    """
    if not table_names:
        raise UsageError("name at least one table to copy")
    require_distinct_columns(table_names)

    def copy_and_verify(name: str) -> DataFrame:
        target_table = target.table(name)
        journal_entry = journal.table(name)
        if "verified" not in journal_entry.properties:
            timer = LoadTimer(name, "copy")
            source_df = source.table(name).snapshot()
            with deferred_commit(target_table):
                target_table.replace(source_df)
                comparison = compare_tables(source_df, target_table.read())
                verify_equal(f"differing rows in {name}", 0, comparison.differing_rows)
            journal_entry.record(verified=asdict(comparison))
            timer.finish(comparison.target_rows)
        verification = journal_entry.properties["verified"]
        first_column = column(target_table.schema.names[0])
        return target_table.snapshot().agg(
            lit(name).alias("table_name"),
            lit(verification["source_rows"]).cast("bigint").alias("source_rows"),
            count("*").alias("target_rows"),
            count_distinct(first_column).alias("distinct_keys"),
            F.min(first_column).cast("string").alias("min_key"),
            F.max(first_column).cast("string").alias("max_key"),
            lit(verification["differing_rows"]).cast("bigint").alias("differing_rows"),
        )

    # Copy database tables sequentially, because a single table already uses all allowed connections.
    max_concurrency = (
        1
        if isinstance(source, Database) or isinstance(target, Database)
        else _MAX_CONCURRENT_TABLES
    )
    summary_dfs = run_concurrently(
        source.spark,
        *(partial(copy_and_verify, name) for name in table_names),
        at_once=max_concurrency,
    )
    return reduce(DataFrame.union, summary_dfs)


def repair(
    source: DataFrame,
    target: Target,
    quarantine: Table,
    keys: Sequence[str],
    tolerances: dict[str, float] | None = None,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Atomically apply only the inserts, updates and deletes needed to match the source, then verify the target.

    Returns the `action` per key: 'deleted', 'rejected' (the source row violates a target constraint, so the target
    row is unchanged), 'inserted', 'kept' or 'updated'. Columns missing from the source are preserved, and `ignored`
    columns are written but not compared.
    """
    timer, keys, action = LoadTimer(target.name, "repair"), list(keys), col("action")
    violation = _constraint_violation(target, source)
    valid_df, write_rejects = split_for_quarantine(source, violation, quarantine)
    action_counts = {
        name: count_if(action == name) for name in ("inserted", "updated", "deleted")
    }
    compared_columns = [
        name for name in source.columns if name in keys or name not in ignored
    ]
    with deferred_commit(target):
        comparison_df = compare_rows(
            source, target.snapshot(compared_columns), keys, tolerances, ignored
        )
        materialise_plan = partial(
            materialise_measured,
            _build_repair_plan(comparison_df, violation, keys),
            **action_counts,
        )
        (plan_df, metrics), rejected_count = run_concurrently(
            quarantine.spark, materialise_plan, write_rejects
        )
        deletes_df = plan_df.filter(action == "deleted").select(*keys)
        upserts_df = plan_df.filter("new IS NOT NULL").select(*keys, "new.*")
        if isinstance(target, Table):
            changes_df = plan_df.filter(action.isin(*action_counts))
            target.merge(
                changes_df,
                keys,
                lambda df: upsert(
                    df.join(deletes_df, keys, "left_anti"),
                    upserts_df,
                    keys,
                    ONE_PER_KEY,
                ),
            )
        else:
            with one_commit(target) as unit_of_work:
                unit_of_work.delete(deletes_df)
                unit_of_work.merge(upserts_df, keys, ONE_PER_KEY)
        repaired_df = target.snapshot(compared_columns).join(
            plan_df.filter(action == "rejected"), keys, "left_anti"
        )
        mismatched_df = compare_rows(
            valid_df, repaired_df, keys, tolerances, ignored
        ).filter(col("verdict") != "equal")
        verify_equal(
            f"rows of {target.name} that still differ", 0, mismatched_df.count()
        )
    timer.finish(
        metrics["inserted"] + metrics["updated"],
        deleted=metrics["deleted"],
        rejected=rejected_count,
    )
    return plan_df.drop("new")


def _constraint_violation(target: Target, df: DataFrame) -> Column:
    return constraint_violation(
        target.schema if target.exists() else df.schema.toNullable(), df.columns
    )


def _build_repair_plan(
    comparison_df: DataFrame, violation: Column, keys: list[str]
) -> DataFrame:
    """Return the `action` per key, with the `new` values for inserts and updates."""
    verdict = col("verdict")
    action = (
        when(verdict == "extra", "deleted")
        .when(violation.isNotNull(), "rejected")
        .when(verdict == "missing", "inserted")
        .when(verdict == "equal", "kept")
        .otherwise("updated")
    )
    new_values = when(col("action").isin("inserted", "updated"), col("source"))
    return (
        comparison_df.select("*", "source.*")
        .withColumn("action", action)
        .select(*keys, "action", new_values.alias("new"))
    )
