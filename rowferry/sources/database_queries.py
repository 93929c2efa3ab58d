"""Run a caller-supplied query in the database, preserving the result's columns and row order."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.arrow import to_tuples
from rowferry.operators.columns import primary_key, require_distinct_columns
from rowferry.reporting import log
from rowferry.session import create_task_partitions
from rowferry.sources.database import Database
from rowferry.sources.wire import infer_common_type, describe
from rowferry.workspace import materialise_measured

_VALUE_TYPE_STRUCT = pa.struct(
    [("kind", pa.string()), ("whole", pa.int32()), ("scale", pa.int32())]
)
_COLUMN_STRUCT = pa.struct(
    [("name", pa.string()), ("kinds", pa.list_(_VALUE_TYPE_STRUCT))]
)
_FETCH_SCHEMA = pa.schema(
    [
        ("position", pa.int64()),
        ("cells", pa.list_(pa.binary())),
        ("columns", pa.list_(_COLUMN_STRUCT)),
    ]
)

_COMMENT_OR_QUOTED_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|('[^']*')|["`](\w+)["`]|("[^"]*"|`[^`]*`)""", re.DOTALL
)
_SELECT_PATTERN = re.compile(
    r"\s*select\b(?:\s+distinct\b)?(.+?)\bfrom\b(.+?)(?:\b(?:where|group)\b.+)?",
    re.DOTALL,
)
# Keywords that imply an ordering or may return different rows when the statement is rerun.
_ORDERED_OR_NONDETERMINISTIC_PATTERN = re.compile(
    r"\b(order|limit|offset|fetch|top|rownum|over|(table)?sample|distinct\s+on|nextval|now|current_\w+|localtime\w*"
    r"|sysdate|systimestamp)\b"
)
_DETERMINISTIC_TOKENS_BEFORE_PAREN = frozenset(
    "select where having by on using and or not in between like case when then else as count sum min max avg abs round "
    "cast decimal varchar coalesce nullif length lower upper trim substr substring replace concat".split()
)
_RANGE_BOUND_PARAMS = ("rowferry_first_end", "rowferry_second_end")


def read_query(
    database: Database,
    sql: str,
    params: Sequence[Any] | Mapping[str, Any] = (),
    limit: int | None = None,
    position_column: str | None = None,
) -> DataFrame:
    """Run a native SQL query and return its rows in cursor order, or numbered in `position_column` if given.

    Only a single cursor can preserve order, so when order is required, one task streams the rows into the shared
    folder in chunks. Otherwise, each key range gets its own task if `_split_by_key_range` can split the query safely.
    Column names come from the cursor. Each column's type is inferred to fit all of its values, defaulting to string
    if it has none. Fetching stops once `limit` is reached.
    """
    endpoint = database.endpoint
    fetch_size = database.chunk_size
    statement = sql.strip().removesuffix(";")
    queries = (
        not (limit or position_column)
        and _split_by_key_range(database, statement, params)
    ) or [(statement, params)]

    def encode_value(value: object) -> bytes | None:
        return (
            value if value is None or isinstance(value, bytes) else str(value).encode()
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ((task_no,),) = to_tuples(batches)
        value_types: dict[int, set] = {}
        with endpoint.cursor(reading=True) as cursor:
            rows_read = 0
            for chunk in endpoint.dialect.fetch(cursor, *queries[task_no], fetch_size):
                rows = chunk[: limit - rows_read] if limit else chunk
                for index, values in enumerate(zip(*rows)):
                    value_types.setdefault(index, set()).update(describe(values))
                cells = [list(map(encode_value, row)) for row in rows]
                yield pa.record_batch(
                    [
                        range(rows_read + 1, rows_read + len(rows) + 1),
                        cells,
                        [None] * len(rows),
                    ],
                    _FETCH_SCHEMA,
                )
                if (rows_read := rows_read + len(rows)) == limit:
                    break
            names = [column_info[0] for column_info in cursor.description or ()]
        columns = [
            (name, sorted(value_types.get(index, ())))
            for index, name in enumerate(names)
        ]
        yield pa.record_batch([[None], [None], [columns]], _FETCH_SCHEMA)

    fetched = create_task_partitions(database.spark, len(queries)).mapInArrow(
        fetch_partition, from_arrow_schema(_FETCH_SCHEMA)
    )
    materialised, metrics = materialise_measured(
        fetched, columns=to_json(collect_list("columns"))
    )
    columns = [
        (
            entries[0]["name"],
            [
                tuple(value_type.values())
                for entry in entries
                for value_type in entry["kinds"]
            ],
        )
        for entries in zip(*json.loads(metrics["columns"]))
    ]
    require_distinct_columns(
        [*filter(None, [position_column]), *(name for name, _ in columns)]
    )
    typed_columns = [
        get("cells", index)
        .cast("string")
        .cast(infer_common_type(value_types))
        .alias(name)
        for index, (name, value_types) in enumerate(columns)
    ]
    rows = materialised.where(col("position").isNotNull())
    if position_column:
        return rows.select(col("position").alias(position_column), *typed_columns)
    return (rows.orderBy("position") if len(queries) == 1 else rows).select(
        *typed_columns
    )


def _split_by_key_range(
    database: Database, statement: str, params: Sequence[Any] | Mapping[str, Any]
) -> list[tuple]:
    """Return a `(query, params)` pair per key range, or an empty list if the statement cannot be split."""
    placeholders: Sequence[str] = ()
    if params and isinstance(params, Mapping):
        name = next(iter(params))
        if not (
            param_style := re.search(
                rf"([:$@]){re.escape(name)}\b|%\({re.escape(name)}\)s", statement
            )
        ):
            return []
        placeholders = [
            param_style[1] + bound if param_style[1] else f"%({bound})s"
            for bound in _RANGE_BOUND_PARAMS
        ]
    source = f"FROM ({statement}\n) scanned"
    try:
        if not (key := _find_partition_column(database, statement)):
            return []
        ranges = database.key_ranges(
            source,
            params,
            f"scanned.{database.endpoint.dialect.quote(key)}",
            placeholders,
        )
    except Exception as error:
        # Not every type is sortable. An error in the statement itself will be raised again when it runs unsplit.
        log.info(
            "fetching over one connection, as finding key ranges failed with %s",
            type(error).__name__,
        )
        return []
    return [
        (
            f"SELECT * {source} WHERE {predicate}",
            (
                {**params, **dict(zip(_RANGE_BOUND_PARAMS, bounds))}
                if placeholders
                else [*params, *bounds]
            ),
        )
        for predicate, bounds in ranges
        if len(ranges) > 1
    ]


def _find_partition_column(database: Database, statement: str) -> str | None:
    """Return a selected base table column to partition on, if the statement is unordered and deterministic.

    Each range reruns the statement, so views, subqueries and functions not known to be deterministic disqualify it.
    """
    normalised_sql = _COMMENT_OR_QUOTED_PATTERN.sub(
        lambda match: match[2] or ("''" if match[1] or match[3] else " "), statement
    ).lower()
    select_match = _SELECT_PATTERN.fullmatch(normalised_sql)
    calls = set(re.findall(r"(\w+|')\s*\(", normalised_sql))
    is_flat = len(re.findall(r"\b(select|from|table)\b", normalised_sql)) == 2
    if not (
        select_match and is_flat and calls <= _DETERMINISTIC_TOKENS_BEFORE_PAREN
    ) or _ORDERED_OR_NONDETERMINISTIC_PATTERN.search(normalised_sql):
        return None
    dialect = database.endpoint.dialect
    base_tables = {
        name.lower(): name
        for (name,) in database.ask(dialect.tables_query + dialect.without_views)
    }
    tables = re.findall(r"(?:^|,|\bjoin\b)\s*([^\s,]+)", select_match[2])
    if not set(tables) <= base_tables.keys():
        return None
    schemas = [database.table(base_tables[table]).schema for table in tables]
    all_columns = [name for schema in schemas for name in schema.names]
    select_items = [
        re.sub(r"^\w+\.", "", item.strip()) for item in select_match[1].split(",")
    ]
    select_items = [
        name.lower()
        for item in select_items
        for name in (all_columns if item == "*" else [item])
    ]
    # Wrapping the statement in a subquery would rename columns with duplicate names.
    if len({item.split()[-1] for item in select_items}) < len(select_items):
        return None
    return next(
        (
            name
            for name in (*primary_key(schemas[0]), *all_columns)
            if name.lower() in select_items
        ),
        None,
    )
