"""Tests for database reads and writes. Only embedded databases are used; no server is started."""

import sqlite3
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from rowferry.errors import LoadError, PartialLoadError, UsageError
from rowferry.jobs.bulk_copy import copy_into_database
from rowferry.operators.columns import define_schema
from rowferry.sources import database as database_module
from rowferry.sources import jdbc
from rowferry.sources.database import Database
from rowferry.sources.dialects import (
    DUCKDB,
    MYSQL,
    ORACLE,
    POSTGRES,
    SNOWFLAKE,
    SQLITE,
    parse_catalog_field,
    get_dialect,
)
from rowferry.sources.endpoint import Endpoint, look_up_secret
from rowferry.sources.registry import SourceRegistry
from rowferry.sources.sqlite_files import SqliteFilesDataSource, write_sqlite_files
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, get_query_plan


def open_database(spark, tmp_path, dialect=SQLITE, **settings):
    setup = ["PRAGMA busy_timeout = 60000"] if dialect.name == "sqlite" else []
    return Database(
        spark,
        Endpoint(
            dialect, {"database": str(tmp_path / "test.db")}, setup=setup, **settings
        ),
        chunk_size=7,
    )


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(
        list(enumerate([*EDGE_CASE_STRINGS, "NULL", "'; DROP TABLE t; --"])),
        'id bigint, `odd "name"` string',
    )


@pytest.mark.parametrize(
    "dialect, method", [(SQLITE, "copy-fallback"), (DUCKDB, "copy")]
)
def test_bulk_copy_preserves_strings_and_reports_method(
    spark, tmp_path, texts, dialect, method
):
    database = open_database(spark, tmp_path, dialect)
    report = copy_into_database(
        texts, database.table("t").create(define_schema(texts.schema, ["id"]))
    )
    assert (report.method, report.rows_written) == (method, texts.count())
    assert_same_rows(database.table("t").read(), texts)
    assert database.table_names() == ["t"]


@pytest.mark.parametrize("dialect", [SQLITE, DUCKDB])
def test_non_string_types_round_trip(spark, tmp_path, dialect):
    schema = "id bigint, flag boolean, day date, at timestamp_ntz, price decimal(10,2), raw binary"
    df = spark.createDataFrame(
        [
            (
                1,
                True,
                date(2026, 3, 8),
                datetime(2026, 3, 8, 2, 30, 0, 1),
                Decimal("1.50"),
                b"\x00",
            ),
            (2, *[None] * 5),
        ],
        schema,
    )
    table = open_database(spark, tmp_path, dialect, max_connections=1).table("t")
    table.append(df)
    assert table.read().dtypes == df.dtypes
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize(
    "declared, stored",
    [
        ("NUMERIC", 1.5e-20),
        ("DECIMAL(9,2)", 1.505),
        ("DATE", "2026-01-02 10:11:12"),
        ("INTEGER", 1.5),
    ],
)
def test_read_fails_if_declared_type_would_truncate_value(
    spark, tmp_path, declared, stored
):
    database = open_database(spark, tmp_path)
    database.execute(f"CREATE TABLE t (value {declared})")
    database.execute("INSERT INTO t VALUES (?)", params=[stored])
    with pytest.raises(PythonException, match="cannot; read it as text|truncated"):
        database.table("t").read().collect()
    assert_same_rows(
        database.scan("SELECT value FROM t", [], define_schema("value string")),
        [(str(stored),)],
    )


def test_parse_catalog_field_preserves_precision():
    fields = [
        parse_catalog_field("n", "numeric", 0, None, 0, *precision_and_scale)
        for precision_and_scale in ((30, 25), (None, 0), (60, 2))
    ]
    assert [field.dataType.simpleString() for field in fields] == [
        "decimal(30,25)",
        "decimal(38,0)",
        "string",
    ]


def test_supports_schema_qualified_table_names(spark, tmp_path):
    database = open_database(spark, tmp_path, DUCKDB)
    database.execute("CREATE SCHEMA reporting")
    copy_into_database(spark.range(3), database.table("reporting.t"))
    assert (
        database.table("reporting.t").read().count(),
        database.table("t").exists(),
    ) == (3, False)


def test_unsupported_bulk_copy_writes_nothing_when_fallback_is_disabled(
    spark, tmp_path, texts
):
    database = open_database(spark, tmp_path)
    with pytest.raises(UsageError):
        copy_into_database(texts, database.table("t"), fallback=False)
    assert database.table_names() == []


def test_native_copy_is_atomic_across_files(spark, tmp_path):
    table = (
        open_database(spark, tmp_path, DUCKDB)
        .table("t")
        .create(define_schema("id bigint", ["id"]))
    )
    with pytest.raises(Exception, match="(?i)duplicate key"):
        copy_into_database(spark.range(9).union(spark.range(1)), table, chunk_size=2)
    assert table.read().count() == 0


def test_range_partitions_are_balanced_and_cover_null_and_duplicate_keys(
    spark, tmp_path
):
    df = spark.range(200).selectExpr(
        "id", "CASE WHEN id > 2 THEN id div 2 * if(id < 100, 1, 1000000000) END AS k"
    )
    table = open_database(spark, tmp_path).table("t")
    table.append(df)
    actual_df = table.read("id <> ?", [50], key="k")
    assert_same_rows(actual_df, df.filter("id <> 50"))
    partition_sizes = [
        row["count"]
        for row in actual_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < 50


def test_task_retry_does_not_insert_duplicates(spark, tmp_path, monkeypatch):
    original_to_tuples = database_module.to_tuples
    failure_marker = tmp_path / "crashes"

    def fail_on_first_attempt(batches):
        for index, row in enumerate(original_to_tuples(batches)):
            if index == 20 and TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("the executor was lost")
            yield row

    monkeypatch.setattr(database_module, "to_tuples", fail_on_first_attempt)
    df = spark.range(300).selectExpr("id % 100 AS id")
    table = open_database(spark, tmp_path).table("keyless")
    assert table.append(df) == 300
    assert failure_marker.exists()
    assert_same_rows(table.read(), df)


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    database = open_database(spark, tmp_path)
    table = database.table("t").create(define_schema("id bigint", ["id"]))
    table.replace(spark.range(3))
    with pytest.raises(sqlite3.IntegrityError):
        table.replace(spark.range(5).union(spark.range(1)))
    with pytest.raises(PartialLoadError, match="IntegrityError"):
        table.append(spark.range(1))
    assert (table.read().count(), database.table_names()) == (3, ["t"])


@pytest.mark.parametrize(
    "error, attempts",
    [
        (sqlite3.OperationalError("database is locked"), 4),
        (ConnectionResetError(), 4),
        (sqlite3.IntegrityError("locked"), 1),
        (ValueError(), 1),
    ],
)
def test_retries_only_transient_errors(monkeypatch, error, attempts):
    backoff_delays = []
    monkeypatch.setattr("time.sleep", backoff_delays.append)

    def raise_error():
        raise error

    endpoint = Endpoint(
        SQLITE,
        {},
        retry={
            "max_attempts": 4,
            "initial_backoff": 1,
            "max_backoff": 3,
            "jitter": "none",
        },
    )
    with pytest.raises(type(error)):
        endpoint.with_retries(raise_error)
    assert backoff_delays == [1, 2, 3][: attempts - 1]


def test_connection_is_rolled_back_and_closed_on_failure(spark, tmp_path):
    database = open_database(spark, tmp_path)
    database.execute("CREATE TABLE t (id INTEGER)")
    with pytest.raises(
        LoadError
    ), database.endpoint.cursor() as cursor, database.endpoint.transaction(cursor):
        cursor.execute("INSERT INTO t VALUES (1)")
        raise LoadError("stopped")
    with pytest.raises(sqlite3.ProgrammingError, match="closed"):
        cursor.connection.execute("SELECT 1")
    assert database.ask("SELECT count(*) FROM t") == [(0,)]


@pytest.mark.parametrize("updated, expected", [(None, "last"), ([], "old")])
@pytest.mark.parametrize(
    "dialect",
    [SQLITE, replace(DUCKDB, upsert_style="merge")],
    ids=["on_conflict", "merge"],
)
def test_upsert_statements_run(spark, tmp_path, dialect, updated, expected):
    database = open_database(spark, tmp_path, dialect, max_connections=1)
    table = database.table("t").create(
        define_schema(
            "id bigint, name string, status string", ["id"], {"status": "it's new"}
        )
    )
    database.execute("INSERT INTO t VALUES (1, 'old', 'open')")
    table.upsert(
        spark.sql(
            "VALUES (1L, 'last', 2), (1L, 'first', 1), (2L, 'b', 3) AS t(id, name, turn)"
        ),
        ["id"],
        ["turn"],
        updated,
    )
    assert_same_rows(table.read(), [(1, expected, "open"), (2, "b", "it's new")])
    assert table.schema == define_schema(
        "id bigint, name string, status string", ["id"], {"status": "it's new"}
    )


def test_server_dialects_generate_upsert_sql():
    insert_sql = "INSERT INTO `t` (`a`, `b`) VALUES (%s, %s)"
    assert (
        MYSQL.upsert("t", "ab", "a", "b")
        == f"{insert_sql} ON DUPLICATE KEY UPDATE `b` = VALUES(`b`)"
    )
    assert MYSQL.upsert("t", "ab", "a", "").endswith("UPDATE `a` = `a`")
    assert POSTGRES.upsert("t", "ab", "a", "").endswith(
        'VALUES (%s, %s) ON CONFLICT ("a") DO NOTHING'
    )
    assert 'USING (SELECT :1 AS "a", :2 AS "b" FROM dual)' in ORACLE.upsert(
        "t", "ab", "a", "b"
    )
    assert 'USING (SELECT %s AS "a", %s AS "b")' in SNOWFLAKE.upsert(
        "t", "ab", "a", "b"
    )
    assert get_dialect("MariaDB") is MYSQL
    with pytest.raises(UsageError, match="sqlite"):
        get_dialect("db2")


def test_missing_client_error_includes_module_name():
    endpoint = Endpoint(replace(POSTGRES, module="no_such_client"), {})
    with pytest.raises(UsageError, match="no_such_client"), endpoint.cursor():
        pass


def test_secrets_are_resolved_and_excluded_from_repr(tmp_path, monkeypatch):
    # The password is a dummy value.
    monkeypatch.setenv("MADE_UP_PHRASE", "made-up")
    (tmp_path / "phrase").write_text("made-up\n")
    references = ("env:MADE_UP_PHRASE", f"file:{tmp_path}/phrase", "Literal:made-up")
    assert set(map(look_up_secret, references)) == {"made-up"}
    assert "made-up" not in repr(
        Endpoint(POSTGRES, {"token": "made-up"}, "literal:made-up")
    )
    with pytest.raises(UsageError):
        look_up_secret("env:MADE_UP_AND_UNSET")


def test_registered_source_reads_files_in_parallel(spark, tmp_path, texts):
    registry = SourceRegistry(spark)
    registry.register(SqliteFilesDataSource, aliases=["Branches"])
    assert (
        write_sqlite_files(texts, str(tmp_path / "files"), "t", "id", files=3)
        == texts.count()
    )
    actual_df = registry.reader("BRANCHES").load(str(tmp_path / "files"), table="t")
    assert_same_rows(actual_df, texts)
    assert actual_df.select(spark_partition_id()).distinct().count() == 3
    with pytest.raises(UsageError, match="branches, csv"):
        registry.reader("twigs")
    with pytest.raises(UsageError, match="already"):
        registry.register(SqliteFilesDataSource)


def test_jdbc_reads_range_partitions_and_pushes_down_filters(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:orders;create=true"
    df = spark.range(100).selectExpr("id AS ID", "double(id) AS AMOUNT")
    jdbc.append_rows(df, url, "ORDERS", chunk_size=10)
    actual_df = jdbc.scan_table(spark, url, "ORDERS", "ID").filter("AMOUNT > 9")
    assert_same_rows(actual_df, df.filter("AMOUNT > 9"))
    plan = get_query_plan(actual_df)
    assert "numPartitions=5" in plan and "GreaterThan(AMOUNT" in plan
