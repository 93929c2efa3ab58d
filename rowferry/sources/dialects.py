"""SQL dialects: per-database driver modules, SQL syntax, catalog queries and bulk loading."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, cycle
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.errors import UsageError
from rowferry.functions.connection_rules import BACKEND_ALIASES
from rowferry.functions.retry_rules import is_retryable
from rowferry.operators.columns import primary_key

# Catalog queries take a table name and return each column's name, type, NOT NULL flag, default and primary-key flag,
# plus its precision and scale if the type name does not include them.
_KEY_FLAG_SQL = """(SELECT count(*) FROM information_schema.key_column_usage k
    JOIN information_schema.table_constraints t ON t.constraint_name = k.constraint_name
        AND t.table_schema = k.table_schema AND t.table_name = k.table_name
    WHERE t.constraint_type = 'PRIMARY KEY' AND k.table_schema = c.table_schema
        AND k.table_name = c.table_name AND k.column_name = c.column_name)"""
_STANDARD_COLUMNS_SQL = """SELECT column_name, data_type, is_nullable = 'NO', column_default, {key_flag},
    numeric_precision, numeric_scale
    FROM information_schema.columns c WHERE table_schema = {schema} AND table_name = {mark} ORDER BY ordinal_position"""
_STANDARD_TABLES_SQL = (
    "SELECT table_name FROM information_schema.tables WHERE table_schema = {schema}"
)
# Oracle's DATE includes a time component, so report it as TIMESTAMP.
_ORACLE_COLUMNS_SQL = """SELECT column_name, decode(data_type, 'DATE', 'TIMESTAMP', data_type),
    decode(nullable, 'N', 1, 0), data_default,
    (SELECT count(*) FROM user_cons_columns k JOIN user_constraints t ON t.constraint_name = k.constraint_name
        WHERE t.constraint_type = 'P' AND k.table_name = c.table_name AND k.column_name = c.column_name),
    data_precision, data_scale
    FROM user_tab_columns c WHERE table_name = :1 ORDER BY column_id"""

# Default SQL types for Spark type names that cannot be used as is. Dialects can override these.
_STANDARD_TYPES = {
    "string": "TEXT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "binary": "BLOB",
}
# Maps SQL type patterns to Spark types. The first match is used, and unmatched types are read as strings.
_SQL_TO_SPARK_TYPES = (
    (r"\b(TINY|SMALL|MEDIUM|BIG)?INT(EGER|\d)?\b", LongType()),
    (r"DOUBLE|REAL|FLOAT", DoubleType()),
    (r"DECIMAL|NUMERIC|NUMBER", DecimalType(38, 18)),
    (r"BOOL", BooleanType()),
    (r"TIMESTAMP.*(WITH TIME ZONE|TZ$)(?<!NTZ)", TimestampType()),
    (r"TIMESTAMP|DATETIME", TimestampNTZType()),
    (r"DATE", DateType()),
    (r"BLOB|BYTEA|BINARY|RAW", BinaryType()),
)


@dataclass(frozen=True)
class Dialect:
    """A SQL dialect and its DB-API driver `module`, which is imported lazily when a connection is opened.

    `bulk_load` holds the statements for bulk loading CSV, if supported, either from a client-side `{file}` or
    streamed over the connection. `file_reader_arguments` let multiple processes read a database file that allows
    only one writer. For drivers that do not batch writes themselves, each statement includes as many rows as fit
    in `values_per_statement`.
    """

    name: str
    module: str
    mark: str
    upsert_style: str
    columns_query: str
    tables_query: str
    # Predicate appended to `tables_query` to exclude views.
    without_views: str = " AND table_type = 'BASE TABLE'"
    values_per_statement: int = 1
    quote_mark: str = '"'
    begin: str | None = "BEGIN"
    one_row_source: str = ""
    types: Mapping[str, str] = field(default_factory=dict)
    argument_names: Mapping[str, str] = field(default_factory=dict)
    file_reader_arguments: Mapping[str, object] = field(default_factory=dict)
    use_schema: str | None = None
    bulk_load: Sequence[str] = ()
    bulk_folder_argument: str | None = None
    bulk_null_marker: str = "\\N"
    binds_times_as_text: bool = False
    buffers_results: bool = False

    def quote(self, name: str) -> str:
        if not name:
            raise UsageError("a table or column name may not be empty")
        return (
            self.quote_mark
            + name.replace(self.quote_mark, self.quote_mark * 2)
            + self.quote_mark
        )

    def names(self, columns: Sequence[str], prefix: str = "") -> str:
        return ", ".join(prefix + self.quote(name) for name in columns)

    def marks(self, count: int, after: int = 0) -> list[str]:
        return [self.mark.format(number=after + offset + 1) for offset in range(count)]

    def create_table(self, table: str, schema: StructType) -> str:
        types = {**_STANDARD_TYPES, **self.types}
        parts = []
        for column in schema:
            spark_type = column.dataType.simpleString()
            default = (
                f" DEFAULT {literal(column.metadata['default'])}"
                if "default" in column.metadata
                else ""
            )
            not_null = "" if column.nullable else " NOT NULL"
            parts.append(
                f"{self.quote(column.name)} {types.get(spark_type, spark_type.upper())}{default}{not_null}"
            )
        if keys := primary_key(schema):
            parts.append(f"PRIMARY KEY ({self.names(keys)})")
        return f"CREATE TABLE {self.quote(table)} ({', '.join(parts)})"

    def insert(self, table: str, columns: Sequence[str], num_rows: int = 1) -> str:
        values = ", ".join(
            f"({', '.join(self.marks(len(columns), i * len(columns)))})"
            for i in range(num_rows)
        )
        return (
            f"INSERT INTO {self.quote(table)} ({self.names(columns)}) VALUES {values}"
        )

    def insert_from(
        self, table: str, staging_table: str, columns: Sequence[str]
    ) -> str:
        names = self.names(columns)
        return f"INSERT INTO {self.quote(table)} ({names}) SELECT {names} FROM {self.quote(staging_table)}"

    def upsert(
        self,
        table: str,
        columns: Sequence[str],
        keys: Sequence[str],
        update_columns: Sequence[str],
        num_rows: int = 1,
    ) -> str:
        """Build an upsert that binds `columns` once per row. With no `update_columns`, it only inserts new rows."""
        if self.upsert_style != "merge":
            return f"{self.insert(table, columns, num_rows)} {self._on_conflict(keys, update_columns)}"
        aliased = (
            f"{param} AS {self.quote(name)}"
            for param, name in zip(self.marks(num_rows * len(columns)), cycle(columns))
        )
        source_query = " UNION ALL ".join(
            f"SELECT {', '.join(row)}{self.one_row_source}"
            for row in batched(aliased, len(columns))
        )
        return self._merge(
            table,
            f"({source_query})",
            keys,
            self._each(update_columns, "{0} = sent.{0}"),
            columns,
        )

    def merge_from(
        self,
        table: str,
        staging_table: str,
        columns: Sequence[str],
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> str:
        """Build a statement that upserts all rows from a staging table."""
        if self.upsert_style == "merge":
            return self._merge(
                table,
                self.quote(staging_table),
                keys,
                self._each(update_columns, "{0} = sent.{0}"),
                columns,
            )
        # Without a WHERE clause, SQLite would parse the ON of ON CONFLICT as a join condition.
        on_conflict = self._on_conflict(keys, update_columns, f"{self.quote(table)}.")
        return f"{self.insert_from(table, staging_table, columns)} WHERE 1 = 1 {on_conflict}"

    def update_from(
        self,
        table: str,
        staging_table: str,
        keys: Sequence[str],
        update_columns: Sequence[str],
        increments: Mapping[str, str],
    ) -> str:
        """Build a statement that sets `update_columns` from the staging row with matching keys.

        `increments` maps other target columns to the staging columns they are incremented by.
        """
        use_merge = self.upsert_style == "merge"
        target = "kept" if use_merge else self.quote(table)
        join_condition = " AND ".join(
            f"sent.{key} = {target}.{key}" for key in map(self.quote, keys)
        )

        def staged_value(name: str) -> str:
            value = f"sent.{self.quote(name)}"
            return (
                value
                if use_merge
                else f"(SELECT {value} FROM {self.quote(staging_table)} sent WHERE {join_condition})"
            )

        values = {name: staged_value(name) for name in update_columns}
        values |= {
            name: f"{target}.{self.quote(name)} + {staged_value(delta)}"
            for name, delta in increments.items()
        }
        assignments = ", ".join(
            f"{self.quote(name)} = {value}" for name, value in values.items()
        )
        if use_merge:
            return self._merge(table, self.quote(staging_table), keys, assignments, ())
        return f"UPDATE {target} SET {assignments} WHERE {self._keys_in(staging_table, keys)}"

    def delete_matched(self, table: str, source_table: str, keys: Sequence[str]) -> str:
        return (
            f"DELETE FROM {self.quote(table)} WHERE {self._keys_in(source_table, keys)}"
        )

    def sum_matched(
        self, table: str, key_table: str, keys: Sequence[str], sum_column: str
    ) -> str:
        return f"SELECT sum({self.quote(sum_column)}) FROM {self.quote(table)} WHERE {self._keys_in(key_table, keys)}"

    def load_csv(
        self, cursor: Any, table: str, columns: Sequence[str], file: str
    ) -> None:
        """Bulk load a locally accessible CSV file into a table."""
        locations = {
            "file": literal(file),
            "uri": literal(f"file://{file}"),
            "name": literal(Path(file).name + ".gz"),
        }
        for statement in self.bulk_load:
            cursor.execute(
                statement.format(
                    table=self.quote(table), columns=self.names(columns), **locations
                )
            )

    def stream_csv(
        self, cursor: Any, table: str, columns: Sequence[str], text: str
    ) -> None:
        with cursor.copy(
            self.bulk_load[0].format(
                table=self.quote(table), columns=self.names(columns)
            )
        ) as stream:
            stream.write(text)

    @property
    def streams_csv(self) -> bool:
        return any("STDIN" in statement for statement in self.bulk_load)

    def fetch(
        self, cursor: Any, query: str, params: Sequence[Any], fetch_size: int
    ) -> Iterator[Sequence[tuple]]:
        """Yield query results in chunks, using a server-side cursor if the driver would buffer the full result."""
        cursor.execute(
            (
                f"DECLARE chunks NO SCROLL CURSOR FOR {query}"
                if self.buffers_results
                else query
            ),
            params,
        )
        while True:
            if self.buffers_results:
                cursor.execute(f"FETCH {fetch_size:d} FROM chunks")
            if not (rows := cursor.fetchmany(fetch_size)):
                return
            yield rows

    def is_passing(self, error: Exception) -> bool:
        """Return whether an error is transient and can be retried. Unknown errors are treated as permanent."""
        return is_retryable(self.name, error)

    def _each(self, names: Sequence[str], template: str, separator: str = ", ") -> str:
        return separator.join(template.format(self.quote(name)) for name in names)

    def _keys_in(self, table: str, keys: Sequence[str]) -> str:
        return f"({self.names(keys)}) IN (SELECT {self.names(keys)} FROM {self.quote(table)})"

    def _on_conflict(
        self, keys: Sequence[str], update_columns: Sequence[str], qualifier: str = ""
    ) -> str:
        if self.upsert_style == "on_conflict":
            action = (
                f"UPDATE SET {self._each(update_columns, '{0} = excluded.{0}')}"
                if update_columns
                else "NOTHING"
            )
            return f"ON CONFLICT ({self.names(keys)}) DO {action}"
        noop_assignment = f"{self.quote(keys[0])} = {qualifier}{self.quote(keys[0])}"
        return f"ON DUPLICATE KEY UPDATE {self._each(update_columns, '{0} = VALUES({0})') or noop_assignment}"

    def _merge(
        self,
        table: str,
        source: str,
        keys: Sequence[str],
        assignments: str,
        insert_columns: Sequence[str],
    ) -> str:
        update_clause = (
            f" WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else ""
        )
        insert_clause = f" WHEN NOT MATCHED THEN INSERT ({self.names(insert_columns)}) VALUES ({self.names(insert_columns, 'sent.')})"
        join_condition = self._each(keys, "kept.{0} = sent.{0}", " AND ")
        merge = f"MERGE INTO {self.quote(table)} kept USING {source} sent ON ({join_condition})"
        return merge + update_clause + (insert_clause if insert_columns else "")


def literal(value: object) -> str:
    """Format a value as a SQL literal, for use where bind parameters are not supported."""
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def parse_catalog_field(
    name: str,
    sql_type: str,
    not_null: int,
    default: str | None,
    is_key: int,
    precision: int | None = None,
    scale: int | None = None,
) -> StructField:
    """Convert a catalog query row to a Spark field. Only literal column defaults are recognized."""
    data_type = next(
        (
            dtype
            for pattern, dtype in _SQL_TO_SPARK_TYPES
            if re.search(pattern, sql_type.upper())
        ),
        StringType(),
    )
    if precision_match := re.search(r"\((\d+)(?:, *(\d+))?\)", sql_type):
        precision = int(precision_match[1])
        scale = int(precision_match[2] or 0)
    if isinstance(data_type, DecimalType) and scale is not None:
        precision = precision or data_type.precision
        data_type = (
            DecimalType(precision, scale)
            if 0 <= scale <= precision <= 38
            else StringType()
        )
    metadata = {"key": True} if is_key else {}
    if literal_match := re.fullmatch(
        r"'((?:[^']|'')*)'(?:::[\w ]+)?|(-?[\d.]+)", str(default).strip()
    ):
        metadata["default"] = literal_match[2] or literal_match[1].replace("''", "'")
    return StructField(name, data_type, not (not_null or is_key), metadata)


_DIALECTS: dict[str, Dialect] = {}


def register_dialect(dialect: Dialect) -> Dialect:
    """Register a dialect so that configured connections can refer to it by name."""
    _DIALECTS[dialect.name] = dialect
    return dialect


def list_dialects() -> list[str]:
    return sorted(_DIALECTS)


def get_dialect(name: str) -> Dialect:
    canonical = BACKEND_ALIASES.get(name.lower(), name.lower())
    if canonical not in _DIALECTS:
        raise UsageError(
            f"unknown database {name!r}; known are {', '.join(list_dialects())}"
        )
    return _DIALECTS[canonical]


_SERVER_ARGUMENTS = {
    "host": "host",
    "port": "port",
    "database": "database",
    "user": "user",
    "password": "password",
}

SQLITE = register_dialect(
    Dialect(
        name="sqlite",
        module="sqlite3",
        mark="?",
        upsert_style="on_conflict",
        columns_query='SELECT name, type, "notnull", dflt_value, pk FROM pragma_table_info(?)',
        tables_query="SELECT name FROM sqlite_master WHERE type IN ('table', 'view')",
        without_views=" AND type = 'table'",
        values_per_statement=999,
        begin="BEGIN IMMEDIATE",
        types={"bigint": "INTEGER"},
        argument_names={"database": "database"},
        binds_times_as_text=True,
    )
)
DUCKDB = register_dialect(
    Dialect(
        name="duckdb",
        module="duckdb",
        mark="?",
        upsert_style="on_conflict",
        columns_query=_STANDARD_COLUMNS_SQL.format(
            key_flag=_KEY_FLAG_SQL, schema="current_schema()", mark="?"
        ),
        tables_query=_STANDARD_TABLES_SQL.format(schema="current_schema()"),
        values_per_statement=10_000,
        argument_names={"database": "database"},
        file_reader_arguments={"read_only": True},
        use_schema="USE {schema}",
        bulk_load=(
            "COPY {table} ({columns}) FROM {file} (FORMAT csv, AUTO_DETECT false, HEADER false, QUOTE '\"',"
            " ESCAPE '\"', NEW_LINE '\\n', NULLSTR '\\N', ALLOW_QUOTED_NULLS false)",
        ),
    )
)
POSTGRES = register_dialect(
    Dialect(
        name="postgres",
        module="psycopg",
        mark="%s",
        upsert_style="on_conflict",
        columns_query=_STANDARD_COLUMNS_SQL.format(
            key_flag=_KEY_FLAG_SQL, schema="current_schema()", mark="%s"
        ),
        tables_query=_STANDARD_TABLES_SQL.format(schema="current_schema()"),
        values_per_statement=1000,
        begin=None,
        types={"binary": "BYTEA", "timestamp": "TIMESTAMPTZ"},
        argument_names={**_SERVER_ARGUMENTS, "database": "dbname"},
        use_schema="SET search_path TO {schema}",
        bulk_load=(
            "COPY {table} ({columns}) FROM STDIN WITH (FORMAT csv, NULL '\\N')",
        ),
        buffers_results=True,
    )
)
MYSQL = register_dialect(
    Dialect(
        name="mysql",
        module="mysql.connector",
        mark="%s",
        upsert_style="on_duplicate_key",
        columns_query=_STANDARD_COLUMNS_SQL.format(
            key_flag=_KEY_FLAG_SQL, schema="database()", mark="%s"
        ),
        tables_query=_STANDARD_TABLES_SQL.format(schema="database()"),
        quote_mark="`",
        types={
            "string": "LONGTEXT",
            "timestamp_ntz": "DATETIME(6)",
            "binary": "LONGBLOB",
        },
        argument_names=_SERVER_ARGUMENTS,
        use_schema="USE {schema}",
        bulk_load=(
            "LOAD DATA LOCAL INFILE {file} INTO TABLE {table} CHARACTER SET utf8mb4"
            " FIELDS TERMINATED BY ',' ENCLOSED BY '\"' ESCAPED BY '' ({columns})",
        ),
        bulk_folder_argument="allow_local_infile_in_path",
        bulk_null_marker="NULL",
    )
)
ORACLE = register_dialect(
    Dialect(
        name="oracle",
        module="oracledb",
        mark=":{number}",
        upsert_style="merge",
        columns_query=_ORACLE_COLUMNS_SQL,
        tables_query="SELECT table_name FROM user_tables",
        without_views="",
        begin=None,
        one_row_source=" FROM dual",
        types={
            "bigint": "NUMBER(19)",
            "string": "VARCHAR2(4000)",
            "double": "BINARY_DOUBLE",
        },
        argument_names={**_SERVER_ARGUMENTS, "database": "service_name"},
        use_schema="ALTER SESSION SET CURRENT_SCHEMA = {schema}",
    )
)
SNOWFLAKE = register_dialect(
    Dialect(
        name="snowflake",
        module="snowflake.connector",
        mark="%s",
        upsert_style="merge",
        columns_query=_STANDARD_COLUMNS_SQL.format(
            key_flag="0", schema="current_schema()", mark="%s"
        ),
        tables_query=_STANDARD_TABLES_SQL.format(schema="current_schema()"),
        types={
            "timestamp_ntz": "TIMESTAMP_NTZ",
            "timestamp": "TIMESTAMP_TZ",
            "binary": "BINARY",
        },
        argument_names=_SERVER_ARGUMENTS,
        use_schema="USE SCHEMA {schema}",
        bulk_load=(
            "PUT {uri} @%{table} AUTO_COMPRESS = TRUE OVERWRITE = TRUE",
            "COPY INTO {table} ({columns}) FROM @%{table} FILES = ({name}) FILE_FORMAT = (TYPE = CSV NULL_IF = ()"
            " EMPTY_FIELD_AS_NULL = TRUE ESCAPE_UNENCLOSED_FIELD = NONE FIELD_OPTIONALLY_ENCLOSED_BY = '\"')",
        ),
        bulk_null_marker="",
    )
)
