"""Run user-supplied SQL with bound parameters, subject to the SQL guard.

A database executes every statement natively, in its own dialect. For a folder of Parquet tables, queries run as
Spark SQL, and INSERT, UPDATE and DELETE are handled by `table_changes`.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, struct, to_json

from rowferry.errors import EXIT_OK, UsageError, exit_code
from rowferry.functions.masking import MASK
from rowferry.functions.sql_text import guard_action, guard_reason, parse_typed_literal
from rowferry.jobs.table_changes import (
    execute_dml,
    get_target_table,
    get_first_keyword,
    returns_rows,
    with_named_params,
)
from rowferry.operators.columns import column, define_schema
from rowferry.operators.ordering import number_rows_in_read_order
from rowferry.reporting import log
from rowferry.session import isolated_session
from rowferry.sources.connections import Store
from rowferry.sources.database import Database
from rowferry.sources.database_queries import read_query
from rowferry.sources.text_files import export_rows, read_export

type Params = Sequence[Any] | Mapping[str, Any]

_QUOTED_VALUE = re.compile(r"'[^']*'")


class Statement(NamedTuple):
    """A script statement with typed `literals`, an optional `guard` mode override and an optional row `limit`."""

    number: int
    sql: str | None
    literals: Sequence[str] | None = None
    guard: str | None = None
    limit: int | None = None


@dataclass(frozen=True)
class StatementResult:
    """The result `rows` of a query, or the `affected` row count of any other statement."""

    rows: DataFrame | None = None
    affected: int | None = None


def parse_typed_params(spark: SparkSession, literals: Sequence[str]) -> list[Any]:
    """Parse literals such as `int:7`, `float:1.5`, `bool:yes`, `null` or plain text into Python values."""
    parsed = [struct(*parse_typed_literal(lit(text)).values()) for text in literals]
    values = []
    for position, (value_type, *candidates) in enumerate(
        _evaluate_constants(spark, *parsed), 1
    ):
        if value_type == "invalid":
            raise UsageError(
                f"parameter {position} is not a number of the type it names"
            )
        values.append(next((value for value in candidates if value is not None), None))
    return values


def run_statement(
    store: Store,
    sql: str,
    params: Params = (),
    result_schema: str | None = None,
    limit: int | None = None,
    position: str | None = None,
) -> StatementResult:
    """Run one statement with bound parameters: a sequence for `?` placeholders, or a mapping for `:name`.

    Result rows (up to `limit`) are returned in query order, and numbered in that order if a `position` column is
    named. If `result_schema` is given, a database query is instead fetched in parallel, unordered. The same applies
    to a simple SELECT from database tables with no ordering, limit or position.
    """
    if result_schema is None:
        return _run(
            store if isinstance(store, Database) else _with_isolated_session(store),
            sql,
            params,
            limit,
            position,
        )
    if (
        not isinstance(store, Database)
        or not returns_rows(sql)
        or isinstance(params, Mapping)
    ):
        raise UsageError(
            "only a database's query with positional parameters can be fetched side by side"
        )
    _enforce_sql_guard(store, sql, bool(params))
    return StatementResult(
        rows=store.scan(
            sql.strip().removesuffix(";") + "\n", params, define_schema(result_schema)
        )
    )


def query(
    store: Store, sql: str, params: Params = (), limit: int | None = None
) -> DataFrame:
    """Run a query and return its rows. Raise `UsageError` if the statement is not a query."""
    if sql.strip() and not returns_rows(sql):
        raise UsageError("the statement returns no rows")
    return run_statement(store, sql, params, limit=limit).rows


def fetch_first_row(store: Store, sql: str, params: Params = ()) -> Row | None:
    """Return the first row in query order, or None. No other rows are retained, even for a sorted result."""
    return query(store, sql, params, limit=1).first()


def scalar(store: Store, sql: str, params: Params = ()) -> Any:
    """Return the first value of the first row, or None."""
    row = fetch_first_row(store, sql, params)
    return None if row is None else row[0]


def export_query(
    store: Store,
    sql: str,
    literals: Sequence[str],
    folder: str,
    file_format: str,
    limit: int | None = None,
) -> DataFrame:
    """Run a query with typed parameters, export its rows in order, and read the export back as a DataFrame."""
    result_df = query(store, sql, parse_typed_params(store.spark, literals))
    log.info(
        "exported %d row(s) to %s",
        export_rows(result_df, folder, file_format, limit),
        folder,
    )
    return read_export(store.spark, folder, file_format, result_df.schema)


def run_script(store: Store, statements: Sequence[Statement]) -> DataFrame:
    """Run statements sequentially, continuing on error, and return the outcome of each.

    Each statement reports its `statement_no`, `exit_code`, and `affected_rows` or its `error` with quoted values
    masked. A query repeats these for each result row, adding `row_no` and the `row` as JSON. An empty result is
    reported once, with a null `row`.
    """
    spark = store.spark
    store = _with_isolated_session(store)
    results = []
    null_row_df = spark.sql(
        "SELECT CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS STRING) AS row"
    )
    for statement_no, sql, literals, guard, limit in statements:
        result_df = null_row_df
        code = EXIT_OK
        affected_count = None
        error_message = None
        try:
            guarded_store, params = replace(
                store, sql_guard=guard or store.sql_guard
            ), parse_typed_params(spark, literals or ())
            outcome = _run(guarded_store, sql or "", params, limit, "_row_no")
            affected_count = outcome.affected
            if outcome.rows is not None and not outcome.rows.isEmpty():
                row_struct = struct(*map(column, outcome.rows.columns[1:]))
                result_df = outcome.rows.select(
                    "_row_no", to_json(row_struct, {"ignoreNullFields": "false"})
                )
        except Exception as error:
            first_line = str(error).strip().partition("\n")[0]
            code, error_message = (
                exit_code(error),
                f"{type(error).__name__}: {_QUOTED_VALUE.sub(MASK, first_line)}",
            )
            log.info("statement %d failed with %s", statement_no, error_message)
        results.append(
            result_df.select(
                *map(lit, (statement_no, code, affected_count, error_message)), "*"
            )
        )
    schema = "statement_no bigint, exit_code int, affected_rows bigint, error string, row_no bigint, row string"
    # Start the union from a DataFrame in the caller's session so that the result belongs to that session.
    return reduce(DataFrame.union, results, spark.createDataFrame([], schema).limit(0))


def _with_isolated_session(store: Store) -> Store:
    return replace(store, spark=isolated_session(store.spark))


def _run(
    store: Store, sql: str, params: Params, limit: int | None, position: str | None
) -> StatementResult:
    if not sql.strip():
        raise UsageError("the statement is blank")
    _enforce_sql_guard(store, sql, bool(params))
    params = dict(params) if isinstance(params, Mapping) else list(params)
    if isinstance(store, Database):
        if returns_rows(sql):
            return StatementResult(rows=read_query(store, sql, params, limit, position))
        return StatementResult(affected=store.execute(sql, params=params))
    sql, params = (
        with_named_params(sql, params) if isinstance(params, list) else (sql, params)
    )

    table_names = {name.lower(): name for name in store.table_names()}
    candidate_names = (
        table_names
        if get_first_keyword(sql) == "show"
        else set(re.findall(r"\w+", sql.lower()))
    )
    for name in (table_names[word] for word in candidate_names if word in table_names):
        # The no-op filter makes the view read-only: Spark allows writes to the files behind a view of a bare scan.
        store.table(name).read().filter(lit(True)).createOrReplaceTempView(f"`{name}`")
    if returns_rows(sql):
        result_df = store.spark.sql(sql, params)
        result_df = result_df.limit(limit) if limit else result_df
        if position:
            numbered_df = number_rows_in_read_order(
                result_df.select(struct("*").alias("row")), spark_partition_id()
            )
            result_df = numbered_df.select(col("position").alias(position), "row.*")
        return StatementResult(rows=result_df)
    target_name = get_target_table(sql)
    return StatementResult(
        affected=execute_dml(
            store.table(table_names.get(target_name.lower(), target_name)), sql, params
        )
    )


def _evaluate_constants(spark: SparkSession, *constants: Column) -> Row:
    """Evaluate constant expressions. Spark folds them during planning, so no job is triggered."""
    return spark.sql("VALUES (1)").select(*constants).first()


def _enforce_sql_guard(store: Store, sql: str, has_params: bool) -> None:
    reason_col = guard_reason(lit(sql), lit(has_params))
    reason, action = _evaluate_constants(
        store.spark,
        reason_col,
        guard_action(reason_col, lit(store.sql_guard).cast("string")),
    )
    message = f"the statement seems to be built by string formatting ({reason}); bind its values as parameters"
    if action == "block":
        raise UsageError(message)
    if action == "warn":
        log.warning("%s", message)
