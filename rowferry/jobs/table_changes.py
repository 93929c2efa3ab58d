"""INSERT, UPDATE and DELETE for Parquet tables, where Spark does not support them natively.

Statements are split only at top-level keywords. All expressions are passed to Spark SQL unchanged.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rowferry.errors import LoadError, UsageError
from rowferry.operators.columns import column, primary_key, require_known_columns
from rowferry.reporting import log
from rowferry.sources.table import Table

_COMMENT_OR_STRING = re.compile(
    r"""(--[^\n]*|/\*.*?\*/)|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""", re.DOTALL
)
# Leading keywords of statements that return rows.
_QUERY_KEYWORDS = (
    "select",
    "with",
    "values",
    "table",
    "from",
    "show",
    "describe",
    "desc",
    "explain",
)
_DML_PATTERN = re.compile(
    r"\b(INSERT\s+(INTO|OVERWRITE)|DELETE\s+FROM|MERGE\s+(INTO|WITH)|UPDATE\s+\w+\s+SET)\b",
    re.IGNORECASE,
)
_WHERE = r"(?:\bWHERE\b(?P<condition>.+?))?[\s;]*"
_STATEMENT_PATTERNS = {
    "insert": r"\s*INSERT\s+INTO\s+(?P<table>\w+)\s*(?P<columns>\(_+\))?\s*(?P<query>\b(?:VALUES|SELECT|WITH)\b.+)",
    "update": rf"\s*UPDATE\s+(?P<table>\w+)\s+SET\b(?P<assignments>.+?){_WHERE}",
    "delete": rf"\s*DELETE\s+FROM\s+(?P<table>\w+)\s*{_WHERE}",
}


def get_first_keyword(sql: str) -> str:
    """Return the statement's first keyword in lowercase, skipping comments and opening parentheses."""
    match = re.search(r"\w+", _COMMENT_OR_STRING.sub(" ", sql))
    return match[0].lower() if match else ""


def returns_rows(sql: str) -> bool:
    """Return whether the statement is a read-only query. One starting with WITH or FROM may still contain DML."""
    keyword = get_first_keyword(sql)
    return keyword in _QUERY_KEYWORDS and not (
        keyword in ("with", "from") and _DML_PATTERN.search(_mask_nested_sql(sql))
    )


def with_named_params(sql: str, params: Sequence[Any]) -> tuple[str, dict[str, Any]]:
    """Convert `?` placeholders and their values to named parameters. Spark 4.1 misbinds five or more by position."""
    masked = _COMMENT_OR_STRING.sub(lambda match: " " * len(match[0]), sql)
    offsets = [-1, *(match.start() for match in re.finditer(r"\?", masked))]
    if len(offsets) - 1 != len(params):
        raise LoadError(
            f"the statement takes {len(offsets) - 1} parameter(s), not {len(params)}"
        )
    named_params = {f"param{index}": value for index, value in enumerate(params, 1)}
    fragments = (
        f"{sql[start + 1 : end]} :{name} "
        for (start, end), name in zip(pairwise(offsets), named_params)
    )
    return "".join(fragments) + sql[offsets[-1] + 1 :], named_params


def get_target_table(sql: str) -> str:
    return _parse_clauses(sql)["table"].strip("`")


def execute_dml(table: Table, sql: str, params: list[Any] | dict[str, Any]) -> int:
    """Execute an INSERT, UPDATE or DELETE on `table` atomically, and return the number of affected rows.

    Rows whose condition evaluates to null are left unchanged. A NOT NULL or primary key violation fails the statement.
    """
    sql, params = (
        with_named_params(sql, params) if isinstance(params, list) else (sql, params)
    )
    clauses = _parse_clauses(sql)
    with table.transaction():
        affected_count = (
            _insert(table, clauses, params)
            if "query" in clauses
            else _update_or_delete(table, clauses, params)
        )
    log.info("%d row(s) of %s affected", affected_count, table.name)
    return affected_count


def _insert(table: Table, clauses: dict[str, str], params: dict[str, Any]) -> int:
    column_names = (
        [_parse_identifier(item) for item in _items(clauses["columns"][1:-1])]
        if "columns" in clauses
        else table.schema.names
    )
    source_df = table.spark.sql(clauses["query"], params)
    if len(source_df.columns) != len(column_names):
        raise UsageError(
            f"{len(source_df.columns)} value(s) do not fit {len(column_names)} column(s)"
        )
    return table.append(source_df.toDF(*column_names))


def _update_or_delete(
    table: Table, clauses: dict[str, str], params: dict[str, Any]
) -> int:
    assignment_parts = (
        item.partition("=") for item in _items(clauses.get("assignments", ""))
    )
    assignments = {
        _parse_identifier(name): value for name, _, value in assignment_parts
    }
    require_known_columns("updated columns", assignments, table.schema.names)
    select_exprs = [
        f"({value}\n) AS _new{index}"
        for index, value in enumerate(assignments.values())
    ]
    select_exprs.append(f"({clauses.get('condition', 'true')}\n) AS _hit")
    select_list = ", ".join(select_exprs).replace("{", "{{").replace("}", "}}")
    is_match = col("_hit")

    def evaluate_clauses(df: DataFrame) -> DataFrame:
        return table.spark.sql(
            f"SELECT *, {select_list} FROM {{rows}} AS {clauses['table']}",
            params,
            rows=df,
        )

    def apply_update(df: DataFrame) -> DataFrame:
        new_values = {
            name: when(
                is_match, col(f"_new{index}").cast(df.schema[name].dataType)
            ).otherwise(column(name))
            for index, name in enumerate(assignments)
        }
        return (
            evaluate_clauses(df)
            .withColumns(new_values)
            .select(*map(column, df.columns))
        )

    def apply_delete(df: DataFrame) -> DataFrame:
        return evaluate_clauses(df).filter(~is_match.eqNullSafe(True)).drop("_hit")

    keys = primary_key(table.schema)
    unique_on = () if set(assignments) & set(keys) else keys
    return table.rewrite(
        lambda df: evaluate_clauses(df).filter(is_match),
        apply_update if assignments else apply_delete,
        unique_on,
    )


def _parse_clauses(sql: str) -> dict[str, str]:
    pattern = _STATEMENT_PATTERNS.get(get_first_keyword(sql))
    match = pattern and re.fullmatch(
        pattern, _mask_nested_sql(sql), re.IGNORECASE | re.DOTALL
    )
    if not match:
        raise UsageError(
            "a Parquet table takes only queries, INSERT INTO, UPDATE ... SET and DELETE FROM"
        )
    return {
        name: sql[slice(*match.span(name))]
        for name, text in match.groupdict().items()
        if text
    }


def _items(text: str) -> list[str]:
    return [
        text[slice(*match.span())]
        for match in re.finditer("[^,]+", _mask_nested_sql(text))
    ]


def _parse_identifier(text: str) -> str:
    return (
        _COMMENT_OR_STRING.sub(lambda match: "" if match[1] else match[0], text)
        .strip()
        .strip("`")
    )


def _mask_nested_sql(sql: str) -> str:
    """Mask comments with spaces, and quoted or parenthesized text with underscores, preserving character offsets."""
    masked = _COMMENT_OR_STRING.sub(
        lambda match: (" " if match[1] else "_") * len(match[0]), sql
    )
    masked_chars, depth = [], 0
    for character in masked:
        depth -= character == ")"
        masked_chars.append("_" if depth > 0 else character)
        depth += character == "("
    return "".join(masked_chars)
