"""Read and write SQL database tables from Spark tasks using a bounded number of connections."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, chain, groupby, pairwise
from numbers import Number
from pathlib import Path
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct
from pyspark.sql.types import StructType

from rowferry.arrow import to_tuples
from rowferry.errors import PartialLoadError, UsageError, require_positive
from rowferry.functions.csv_text import format_csv_line
from rowferry.functions.sql_text import DEFAULT_GUARD_MODE
from rowferry.operators.batches import batch_number
from rowferry.operators.columns import (
    align_to_schema,
    all_not_null,
    column,
    define_schema,
    replace_nan_with_null,
    primary_key,
    require_known_columns,
    cast_to_schema,
)
from rowferry.operators.ordering import number_rows_in_read_order
from rowferry.operators.upsert import Order, net_changes, resolve_upsert_columns
from rowferry.reporting import (
    DEFAULT_CHUNK_SIZE,
    ProgressCallback,
    RowProgress,
    TaskRowCounter,
)
from rowferry.session import create_task_partitions
from rowferry.sources.dialects import Dialect, parse_catalog_field
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.wire import cast_for_binding, to_record_batch, to_wire_schema
from rowferry.storage import Folder, to_mounted_path, make_unique_name
from rowferry.workspace import (
    materialise_measured,
    write_with_metrics,
    staging_folder,
    temporary_steps,
)

_RECEIPT = ("task_no", "batch_no")
_RECEIPT_COLUMNS = "task_no bigint, batch_no bigint, batch_rows bigint"

# Prepares a chunk of rows and returns a callable that writes it to a cursor, minimising work while locks are held.
# Unlike a `type` statement, a plain alias can be serialised to executors that do not have this package installed.
ChunkWriter = Callable[[Sequence[tuple]], Callable[[Any], None]]


class Sent(NamedTuple):
    rows: int
    chunks: int


@dataclass(frozen=True)
class Database:
    """A database client for running SQL statements. Use `DatabaseTable` to read and write table rows."""

    spark: SparkSession
    endpoint: Endpoint
    chunk_size: int = DEFAULT_CHUNK_SIZE
    sql_guard: str = DEFAULT_GUARD_MODE

    def __post_init__(self) -> None:
        require_positive("chunk size", self.chunk_size)

    def table(self, name: str) -> "DatabaseTable":
        """Return the table `name` or `schema.name`. The case must match the name stored in the database."""
        schema, _, name = name.rpartition(".")
        return DatabaseTable(
            replace(self, endpoint=self.endpoint.in_schema(schema)), name
        )

    def table_names(self) -> list[str]:
        return sorted(name for (name,) in self.ask(self.endpoint.dialect.tables_query))

    def ask(self, sql: str, params: Sequence[Any] = ()) -> list[tuple]:
        """Run a catalog or control query with retries and return all rows. Intended for small results."""

        def run_query() -> list[tuple]:
            with self.endpoint.cursor(reading=True) as cursor:
                cursor.execute(sql, params)
                return cursor.fetchall()

        return self.endpoint.with_retries(run_query)

    def scan(
        self,
        sql: str,
        params: Sequence[Any],
        schema: StructType,
        key: str | None = None,
        tally: TaskRowCounter | None = None,
    ) -> DataFrame:
        """Read a native SQL query in chunks, using one connection per range of `key`.

        `schema` describes the query's columns. `key` defaults to the primary key or first column. The database
        computes range bounds from quantiles of the key, so gaps in its values leave no connection idle. Every action
        on the returned DataFrame reruns the query.
        """
        endpoint, fetch_size, tally = (
            self.endpoint,
            self.chunk_size,
            tally or TaskRowCounter(),
        )
        key = key or [*primary_key(schema), *schema.names][0]
        require_known_columns("the range key", [key], schema.names)
        source = f"FROM ({sql}) scanned"
        queries = [
            (
                f"SELECT {endpoint.dialect.names(schema.names, 'scanned.')} {source} WHERE {predicate}",
                [*params, *bounds],
            )
            for predicate, bounds in self.key_ranges(
                source, params, f"scanned.{endpoint.dialect.quote(key)}"
            )
        ]

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows_read = 0
            for (task_no,) in to_tuples(batches):
                with endpoint.cursor(reading=True) as cursor:
                    for chunk in endpoint.dialect.fetch(
                        cursor, *queries[task_no], fetch_size
                    ):
                        yield to_record_batch(chunk, schema)
                        tally.note(rows_read := rows_read + len(chunk))

        return align_to_schema(
            create_task_partitions(self.spark, len(queries)).mapInArrow(
                fetch_partition, to_wire_schema(schema)
            ),
            schema,
        )

    def execute(
        self, *statements: str, params: Sequence[Any] | Mapping[str, Any] = ()
    ) -> int:
        """Run statements in one transaction, without retries, and return the last one's affected row count."""
        return self.execute_all(statements, params)[-1]

    def execute_all(
        self, statements: Sequence[str], params: Sequence[Any] | Mapping[str, Any] = ()
    ) -> list[int]:
        """Like `execute`, but return a count per statement: its numeric result if any, else its affected row count."""
        counts = []
        with self.endpoint.cursor() as cursor, self.endpoint.transaction(cursor):
            for statement in statements:
                cursor.execute(statement, *([params] if params else []))
                result = (
                    cursor.fetchall()
                    if cursor.description and "RETURNING" not in statement.upper()
                    else ()
                )
                is_number = bool(result) and isinstance(result[0][0], Number)
                counts.append(
                    int(result[0][0]) if is_number else max(cursor.rowcount, 0)
                )
        return counts

    @contextmanager
    def temporary_table(self, schema: StructType) -> Iterator["DatabaseTable"]:
        """Create a uniquely named table visible to all connections, and drop it on exit."""
        table = self.table(make_unique_name("rowferry")).create(schema)
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table.quoted_name}")

    def key_ranges(
        self,
        source: str,
        params: Sequence[Any] | Mapping[str, Any],
        key: str,
        placeholders: Sequence[str] = (),
    ) -> list[tuple[str, Sequence[Any]]]:
        """Return range predicates and the bounds to bind to the two `placeholders`. Each row matches exactly one."""
        dialect = self.endpoint.dialect
        num_ranges = self.endpoint.max_connections
        first, second = placeholders or dialect.marks(2, after=len(params))
        ntile_expr = f"ntile({num_ranges:d}) OVER (ORDER BY {key})"
        ntile_query = f"SELECT {key} AS tiled_key, {ntile_expr} AS tile {source} WHERE {key} IS NOT NULL"
        max_keys = self.ask(
            f"SELECT max(tiled_key) FROM ({ntile_query}) tiled GROUP BY tile ORDER BY tile",
            params,
        )
        bounds = list(dict.fromkeys(bound for (bound,) in max_keys))[:-1]
        if not bounds:
            return [("1 = 1", ())]
        return [
            (f"{key} IS NULL OR {key} <= {first}", bounds[:1]),
            *(
                (f"{key} > {first} AND {key} <= {second}", pair)
                for pair in pairwise(bounds)
            ),
            (f"{key} > {first}", bounds[-1:]),
        ]


@dataclass(frozen=True)
class DatabaseTable:
    """A database table. Writes commit per batch unless stated otherwise, and store NaN as null.

    A failed write raises `PartialLoadError`, which reports how many rows were committed.
    """

    database: Database
    name: str
    progress: RowProgress = field(default_factory=RowProgress)

    @property
    def dialect(self) -> Dialect:
        return self.database.endpoint.dialect

    @property
    def quoted_name(self) -> str:
        return self.dialect.quote(self.name)

    def exists(self) -> bool:
        return bool(self.database.ask(self.dialect.columns_query, [self.name]))

    @property
    def schema(self) -> StructType:
        columns = self.database.ask(self.dialect.columns_query, [self.name])
        if not columns:
            raise UsageError(f"the database has no table {self.name}")
        return StructType(
            [parse_catalog_field(*column_info) for column_info in columns]
        )

    def create(self, schema: StructType) -> Self:
        self.database.execute(self.dialect.create_table(self.name, schema))
        return self

    def read(
        self,
        where: str = "1 = 1",
        params: Sequence[Any] = (),
        key: str | None = None,
        columns: Sequence[str] | None = None,
        tally: TaskRowCounter | None = None,
    ) -> DataFrame:
        """Read the table with `Database.scan`, pushing `columns` and `where` down to the database."""
        schema = self.schema
        require_known_columns("read columns", columns or (), schema.names)
        schema = StructType([schema[name] for name in columns]) if columns else schema
        query = f"SELECT {self.dialect.names(schema.names)} FROM {self.quoted_name} WHERE {where}"
        return self.database.scan(query, params, schema, key, tally)

    def snapshot(
        self,
        columns: Sequence[str] | None = None,
        where: str = "1 = 1",
        params: Sequence[Any] = (),
        on_progress: ProgressCallback | None = None,
    ) -> DataFrame:
        """Read the rows once and materialise them in the shared folder for reuse."""
        progress = RowProgress(on_progress, self.database.chunk_size)
        with progress.following_tasks(self.database.spark) as tally:
            rows, metrics = materialise_measured(
                self.read(where, params, columns=columns, tally=tally)
            )
        progress.finish(metrics["rows"])
        return rows

    def measure(self, *aggregates: str) -> tuple:
        """Evaluate native SQL aggregates over the whole table in the database."""
        return self.database.ask(
            f"SELECT {', '.join(aggregates)} FROM {self.quoted_name}"
        )[0]

    def row_count(self) -> int:
        return self.measure("count(*)")[0]

    def append(self, rows: DataFrame) -> int:
        """Append rows by column name and return the row count. A missing table is created from their schema."""
        return self.insert_batches(rows).rows

    def insert_batches(self, rows: DataFrame) -> Sent:
        self._prepare_for(rows)
        return self._send(
            rows,
            _parameterized_writer(
                self.dialect, partial(self.dialect.insert, self.name, rows.columns)
            ),
        )

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        order_by: Order,
        update_columns: Sequence[str] | None = None,
    ) -> Sent:
        """Upsert in the database, with the same semantics as `rowferry.operators.upsert.upsert`.

        Spark first reduces the changes to one row per key, so connections never contend for the same row.
        """
        insert_cols, update_cols = resolve_upsert_columns(
            self.schema.names, changes.columns, keys, order_by, update_columns
        )
        changes = cast_to_schema(self.schema, changes)
        has_key = all_not_null(keys)
        deduplicated = net_changes(
            changes.filter(has_key), keys, order_by, update_cols
        ).unionByName(changes.filter(~has_key))
        build_statement = partial(
            self.dialect.upsert, self.name, insert_cols, keys, update_cols
        )
        return self._send(
            deduplicated.select(*insert_cols),
            _parameterized_writer(self.dialect, build_statement),
        )

    def replace(self, rows: DataFrame) -> int:
        """Atomically overwrite the table with `rows` via a staging table, and return the row count."""
        self._prepare_for(rows)
        with self.database.temporary_table(
            define_schema(rows.schema.toNullable())
        ) as staging_table:
            staged_count = staging_table.append(rows)
            insert_sql = self.dialect.insert_from(
                self.name, staging_table.name, rows.columns
            )
            self.database.execute(f"DELETE FROM {self.quoted_name}", insert_sql)
        return staged_count

    def bulk_load(self, rows: DataFrame, rows_per_file: int) -> Sent:
        """Load the rows as CSV with the database's native bulk loader, in a single commit.

        For a database server, tasks load a staging table in parallel. For an embedded database that allows only one
        writer process, tasks stage files that the database then reads.
        """
        self._prepare_for(rows)
        line = format_csv_line(
            [column(name) for name in rows.columns],
            self.dialect.bulk_null_marker,
            quote_marker=True,
        )
        load = (
            self._load_staged_files
            if self.dialect.file_reader_arguments
            else self._load_from_tasks
        )
        with staging_folder(self.database.spark) as folder:
            return load(
                replace_nan_with_null(rows).select(line.alias("line")),
                rows.schema,
                folder,
                rows_per_file,
            )

    def _load_staged_files(
        self, lines: DataFrame, schema: StructType, folder: str, rows_per_file: int
    ) -> Sent:
        endpoint = self.database.endpoint
        files = Folder(self.database.spark, f"{folder}/files")
        metrics = write_with_metrics(
            lines,
            lambda df: df.write.option("maxRecordsPerFile", rows_per_file).text(
                files.uri
            ),
        )
        part_files = [
            name
            for name in files.names()
            if name.startswith("part-") and metrics["rows"]
        ]
        with endpoint.cursor() as cursor, endpoint.transaction(cursor):
            for name in part_files:
                self.dialect.load_csv(
                    cursor, self.name, schema.names, to_mounted_path(files.path(name))
                )
        return Sent(metrics["rows"], len(part_files))

    def _load_from_tasks(
        self, lines: DataFrame, schema: StructType, folder: str, rows_per_file: int
    ) -> Sent:
        dialect = self.dialect
        endpoint = self.database.endpoint
        if dialect.bulk_folder_argument:
            endpoint = replace(
                endpoint,
                arguments={
                    **endpoint.arguments,
                    dialect.bulk_folder_argument: to_mounted_path(folder),
                },
            )
        database = replace(self.database, endpoint=endpoint, chunk_size=rows_per_file)
        with database.temporary_table(
            define_schema(schema.toNullable())
        ) as staging_table:
            result = staging_table._send(
                lines,
                _bulk_csv_writer(dialect, staging_table.name, schema.names, folder),
            )
            database.execute(
                dialect.insert_from(self.name, staging_table.name, schema.names)
            )
        return result

    def _prepare_for(self, rows: DataFrame) -> None:
        if self.exists():
            require_known_columns("written columns", rows.columns, self.schema.names)
        else:
            self.create(define_schema(rows.schema.toNullable()))

    def _send(self, rows: DataFrame, writer: ChunkWriter) -> Sent:
        """Write every row exactly once. Each batch commits with a receipt row, so retries skip committed batches."""
        database = self.database
        with (
            temporary_steps(database.spark),
            self.progress.following_tasks(database.spark) as tally,
            database.temporary_table(
                define_schema(_RECEIPT_COLUMNS, _RECEIPT)
            ) as receipts,
        ):
            write_partition = partial(
                send_batches,
                database.endpoint,
                writer,
                receipts.name,
                database.chunk_size,
                tally,
            )
            try:
                failure = (
                    self._dealt(rows)
                    .mapInArrow(write_partition, "refusal string")
                    .collect()
                )
                failure = failure and failure[0].refusal
            except Exception as error:
                failure = error
            rows_written, chunk_count = receipts.measure(
                f"coalesce(sum({self.dialect.quote('batch_rows')}), 0)", "count(*)"
            )
        if failure:
            raise PartialLoadError(self.name, int(rows_written), chunk_count, failure)
        return Sent(int(rows_written), chunk_count)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per connection, sorted deterministically so task retries see the same order.

        Rows are hash-partitioned and sorted on all columns, so each task may end with a partial batch. With a
        progress callback, rows are numbered and partitioned by batch instead, so only the final batch can be partial.
        """
        values = cast_for_binding(rows, self.dialect)
        num_partitions = self.database.endpoint.max_connections
        if not self.progress.callback:
            all_columns = [column(name) for name in rows.columns]
            return values.repartition(
                num_partitions, *all_columns
            ).sortWithinPartitions(*all_columns)
        numbered = number_rows_in_read_order(
            values.select(struct("*").alias("row")), spark_partition_id()
        )
        partitioned = numbered.repartition(
            num_partitions, batch_number(col("position"), self.database.chunk_size)
        )
        return partitioned.sortWithinPartitions("position").select("row.*")


def send_batches(
    endpoint: Endpoint,
    writer: ChunkWriter,
    receipts: str,
    size: int,
    tally: TaskRowCounter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Commit one task's rows in batches over a single connection, reconnecting after transient errors.

    A permanent error would recur if Spark retried the task, so the task stops and yields it in the `refusal` column.
    """
    dialect, task_no = endpoint.dialect, TaskContext.get().partitionId()
    predicates = (
        f"{dialect.quote(name)} = {placeholder}"
        for name, placeholder in zip(_RECEIPT, dialect.marks(2))
    )
    receipt_query = (
        f"SELECT 1 FROM {dialect.quote(receipts)} WHERE {' AND '.join(predicates)}"
    )
    cursor, rows_written = None, 0

    def commit_batch(batch_no: int, rows: int, write: Callable[[Any], None]) -> None:
        nonlocal cursor
        try:
            cursor = cursor or connection_stack.enter_context(endpoint.cursor())
            with endpoint.transaction(cursor):
                cursor.execute(receipt_query, (task_no, batch_no))
                if not cursor.fetchall():
                    cursor.execute(
                        dialect.insert(receipts, [*_RECEIPT, "batch_rows"]),
                        (task_no, batch_no, rows),
                    )
                    write(cursor)
        except Exception:
            cursor = None
            connection_stack.close()
            raise

    with ExitStack() as connection_stack:
        for batch_no, chunk in enumerate(batched(to_tuples(batches), size)):
            try:
                endpoint.with_retries(
                    partial(commit_batch, batch_no, len(chunk), writer(chunk))
                )
            except Exception as error:
                if dialect.is_passing(error):
                    raise
                yield pa.record_batch({"refusal": [f"{type(error).__name__}: {error}"]})
                return
            tally.note(rows_written := rows_written + len(chunk))


def _parameterized_writer(
    dialect: Dialect, build_statement: Callable[[int], str]
) -> ChunkWriter:
    """Return a chunk writer that uses bind parameters. `build_statement(n)` returns the SQL to write `n` rows."""
    statement_cache: dict[int, str] = {}

    def prepare(chunk: Sequence[tuple]) -> Callable[[Any], None]:
        groups = groupby(
            batched(chunk, max(1, dialect.values_per_statement // len(chunk[0]))), len
        )
        params_by_size = {
            num_rows: [tuple(chain(*batch)) for batch in group]
            for num_rows, group in groups
        }
        statement_cache.update(
            {
                num_rows: build_statement(num_rows)
                for num_rows in params_by_size.keys() - statement_cache.keys()
            }
        )

        def write(cursor: Any) -> None:
            for num_rows, parameter_sets in params_by_size.items():
                cursor.executemany(statement_cache[num_rows], parameter_sets)

        return write

    return prepare


def _bulk_csv_writer(
    dialect: Dialect, table: str, columns: Sequence[str], folder: str
) -> ChunkWriter:
    """Return a chunk writer that bulk loads CSV lines, either streamed or uploaded from a file staged in `folder`."""

    def prepare(chunk: Sequence[tuple]) -> Callable[[Any], None]:
        text = "".join(f"{line}\n" for (line,) in chunk)
        if dialect.streams_csv:
            return partial(dialect.stream_csv, table=table, columns=columns, text=text)
        file = Path(to_mounted_path(folder), f"{make_unique_name('chunk')}.csv")
        file.write_bytes(text.encode())
        return partial(dialect.load_csv, table=table, columns=columns, file=str(file))

    return prepare
