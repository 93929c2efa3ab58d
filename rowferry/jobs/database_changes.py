"""Apply database changes atomically or in strict order.

A transaction is bound to one connection, but Spark writes over several. Rows are therefore written in parallel to
staging tables, then applied to the target with set-based SQL. No rows pass through the process that submits the
job, and an interruption before that SQL runs leaves the target unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from rowferry.errors import LoadError, PartialLoadError, verify_equal
from rowferry.jobs.bulk_copy import copy_into_database
from rowferry.operators.columns import (
    all_not_null,
    column,
    define_schema,
    require_known_columns,
    require_keys,
    cast_to_schema,
)
from rowferry.operators.ordering import number_rows
from rowferry.operators.upsert import (
    ONE_PER_KEY,
    Order,
    get_latest_per_key,
    net_changes,
    resolve_upsert_columns,
)
from rowferry.reporting import LoadReport, LoadTimer, ProgressCallback, RowProgress
from rowferry.sources.database import DatabaseTable
from rowferry.workspace import temporary_steps

_SETS_COLUMN = "rowferry_sets"
_POSITION_COLUMN = "rowferry_position"


class UnitOfWork:
    """Pending changes to one table, applied by `one_commit`. Each method stages rows and returns the staged count."""

    def __init__(self, target: DatabaseTable, exit_stack: ExitStack):
        self._target, self._stages = target, exit_stack
        self.statements: list[tuple[str, str]] = []
        self.counts: dict[str, int] = {}

    def insert(self, rows: DataFrame) -> int:
        require_known_columns(
            "written columns", rows.columns, self._target.schema.names
        )
        staging_name, staged_count = self._stage(rows)
        self.statements.append(
            (
                "inserted",
                self._target.dialect.insert_from(
                    self._target.name, staging_name, rows.columns
                ),
            )
        )
        return staged_count

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Order,
        update_columns: Sequence[str] | None = None,
    ) -> int:
        """Stage an upsert with the same semantics as `rowferry.operators.upsert.upsert`."""
        target = self._target
        has_keys = all_not_null(keys)
        insert_columns, set_columns = resolve_upsert_columns(
            target.schema.names, rows.columns, keys, order_by, update_columns
        )
        rows = cast_to_schema(target.schema, rows)
        net_changes_df = net_changes(
            rows.filter(has_keys), keys, order_by, set_columns
        ).unionByName(rows.filter(~has_keys))
        staging_name, staged_count = self._stage(net_changes_df.select(*insert_columns))
        self.statements.append(
            (
                "merged",
                target.dialect.merge_from(
                    target.name, staging_name, insert_columns, keys, set_columns
                ),
            )
        )
        return staged_count

    def update(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        count_in: str | None = None,
    ) -> int:
        """Stage ordered updates to non-key columns, matching on `keys`. Each matching update increments `count_in`."""
        target = self._target
        _, set_columns = resolve_upsert_columns(
            target.schema.names, updates_df.columns, keys, order_by, None
        )
        keyed_df = cast_to_schema(target.schema, updates_df).filter(all_not_null(keys))
        latest_df = get_latest_per_key(
            keyed_df, keys, order_by, **{_SETS_COLUMN: count("*")}
        )
        staging_name, staged_count = self._stage(
            latest_df.select(*keys, *set_columns, _SETS_COLUMN), keys
        )
        increments = {count_in: _SETS_COLUMN} if count_in else {}
        self.statements.append(
            (
                "matched_sets",
                target.dialect.sum_matched(
                    staging_name, target.name, keys, _SETS_COLUMN
                ),
            )
        )
        self.statements.append(
            (
                "updated",
                target.dialect.update_from(
                    target.name, staging_name, keys, set_columns, increments
                ),
            )
        )
        return staged_count

    def delete(self, keys_df: DataFrame) -> int:
        """Stage a delete of the target rows that match a row of `keys_df` on all of its columns."""
        target, keys = self._target, keys_df.columns
        require_keys(keys, target.schema.names)
        staging_name, staged_count = self._stage(
            cast_to_schema(target.schema, keys_df)
            .filter(all_not_null(keys))
            .distinct(),
            keys,
        )
        self.statements.append(
            ("deleted", target.dialect.delete_matched(target.name, staging_name, keys))
        )
        return staged_count

    def _stage(self, rows: DataFrame, keys: Sequence[str] = ()) -> tuple[str, int]:
        schema = define_schema(rows.schema.toNullable(), keys)
        staging_table = self._stages.enter_context(
            self._target.database.temporary_table(schema)
        )
        return staging_table.name, copy_into_database(rows, staging_table).rows_written


@contextmanager
def one_commit(target: DatabaseTable) -> Iterator[UnitOfWork]:
    """Apply the staged changes on exit, in order and in one transaction. `counts` then holds affected row counts."""
    with ExitStack() as exit_stack:
        unit_of_work = UnitOfWork(target, exit_stack)
        yield unit_of_work
        try:
            affected_counts = target.database.execute_all(
                [sql for _, sql in unit_of_work.statements]
            )
        except Exception as error:
            raise LoadError(
                f"{target.name} refused the changes: {type(error).__name__}: {error}"
            ) from error
        for (operation, _), row_count in zip(unit_of_work.statements, affected_counts):
            unit_of_work.counts[operation] = (
                unit_of_work.counts.get(operation, 0) + row_count
            )


def append_atomically(rows: DataFrame, target: DatabaseTable) -> LoadReport:
    """Insert all rows atomically. If the database rejects any row, insert none and raise `LoadError` with the cause."""
    timer = LoadTimer(target.name, "atomic-insert", target.database.chunk_size)
    with one_commit(target) as unit_of_work:
        written_count = unit_of_work.insert(rows)
    return timer.finish(written_count)


def merge_staged(
    rows: DataFrame,
    target: DatabaseTable,
    keys: Sequence[str],
    order_by: Order = ONE_PER_KEY,
    update_columns: Sequence[str] | None = None,
) -> LoadReport:
    """Bulk-load a staging table and merge it into the target with a single statement."""
    timer = LoadTimer(target.name, "staged-merge")
    with one_commit(target) as unit_of_work:
        staged_count = unit_of_work.merge(rows, keys, order_by, update_columns)
    return timer.finish(unit_of_work.counts["merged"], staged=staged_count)


def get_resume_offset(rows: DataFrame, target: DatabaseTable, key: str) -> int:
    """Count the rows committed by earlier `load_in_order` runs on `key`. The target must contain no other rows."""
    committed_count, max_key = target.measure(
        "count(*)", f"max({target.dialect.quote(key)})"
    )
    if committed_count:
        verify_equal(
            f"rows of {target.name} up to its highest {key}",
            rows.filter(column(key) <= max_key).count(),
            committed_count,
        )
    return committed_count


def load_in_order(
    rows: DataFrame,
    target: DatabaseTable,
    order_by: Sequence[str],
    resume_from: int = 0,
    on_progress: ProgressCallback | None = None,
) -> LoadReport:
    """Insert rows in a total order, one commit per chunk, so the table always holds a prefix of the sorted input.

    Raises `PartialLoadError` on failure. Add its `rows_written` to `resume_from` to resume without resending rows.
    """
    database = target.database
    dialect = target.dialect
    timer = LoadTimer(target.name, "ordered-insert", database.chunk_size)
    progress = RowProgress(on_progress, database.chunk_size)
    require_known_columns("written columns", rows.columns, target.schema.names)
    with temporary_steps(database.spark):
        numbered_df = number_rows(
            rows.select(struct("*").alias("row")),
            [col("row")[name] for name in order_by],
        )
        remaining_df = numbered_df.select(
            "row.*", (col("position") - resume_from).alias(_POSITION_COLUMN)
        ).filter(col(_POSITION_COLUMN) > 0)
        with database.temporary_table(
            define_schema(remaining_df.schema.toNullable(), [_POSITION_COLUMN])
        ) as staging_table:
            staged_count, committed_count = (
                copy_into_database(remaining_df, staging_table).rows_written,
                0,
            )
            chunk_predicate = f"{dialect.quote(_POSITION_COLUMN)} BETWEEN {' AND '.join(dialect.marks(2))}"
            insert_sql = f"{dialect.insert_from(target.name, staging_table.name, rows.columns)} WHERE {chunk_predicate}"
            try:
                with database.endpoint.cursor() as cursor:
                    while committed_count < staged_count:
                        with database.endpoint.transaction(cursor):
                            cursor.execute(
                                insert_sql,
                                [
                                    committed_count + 1,
                                    committed_count + database.chunk_size,
                                ],
                            )
                        progress.advance_to(
                            committed_count := min(
                                committed_count + database.chunk_size, staged_count
                            )
                        )
            except Exception as error:
                committed_chunks = -(-committed_count // database.chunk_size)
                raise PartialLoadError(
                    target.name,
                    committed_count,
                    committed_chunks,
                    f"{type(error).__name__}: {error}",
                ) from error
    return timer.finish(progress.finish(staged_count), resumed_from=resume_from)
