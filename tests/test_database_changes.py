"""Tests for in-database operations. Only embedded databases and a mock client are used; no server is started."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit, when

from rowferry.errors import LoadError, PartialLoadError
from rowferry.jobs.database_changes import (
    append_atomically,
    load_in_order,
    merge_staged,
    one_commit,
    get_resume_offset,
)
from rowferry.jobs.loading import load
from rowferry.jobs.statements import fetch_first_row, query, run_statement
from rowferry.operators.columns import define_schema
from rowferry.sources import database as database_module
from rowferry.sources.database import Database
from rowferry.sources.dialects import DUCKDB, MYSQL, POSTGRES, SNOWFLAKE, SQLITE
from tests.support import as_tuples, assert_same_rows
from tests.test_database import open_database


@pytest.fixture
def people(spark, tmp_path):
    return create_people_table(open_database(spark, tmp_path))


def create_people_table(database):
    table = database.table("people").create(
        define_schema(
            "id bigint, name string not null, hits bigint", ["id"], {"hits": 0}
        )
    )
    database.execute(
        "INSERT INTO people (id, name) VALUES (1, 'ada'), (2, 'bo'), (3, 'it''s')"
    )
    return table


def test_query_preserves_order_for_any_parameter_style_and_fetch_size(people):
    named_params_df = query(
        people.database,
        "SELECT name, id / 2.0 AS half FROM people WHERE name <> :n ORDER BY id DESC",
        {"n": "bo"},
    )
    assert as_tuples(named_params_df) == [("it's", 1.5), ("ada", 0.5)]
    unbatched_db = replace(people.database, chunk_size=1)
    result = run_statement(
        unbatched_db,
        "SELECT id FROM people WHERE name <> ? ORDER BY -id",
        ["' OR ''='"],
        position="n",
    )
    assert_same_rows(result.rows, [(1, 3), (2, 2), (3, 1)])
    assert (
        fetch_first_row(unbatched_db, "SELECT name FROM people ORDER BY id DESC").name
        == "it's"
    )
    assert query(
        unbatched_db, "SELECT id, name FROM people WHERE id < ?", [0]
    ).columns == ["id", "name"]


@pytest.mark.parametrize(
    "dialect, mark, params",
    [(SQLITE, "?", [0]), (SQLITE, ":low", {"low": 0}), (DUCKDB, "$low", {"low": 0})],
)
def test_unordered_query_is_fetched_in_parallel(spark, tmp_path, dialect, mark, params):
    database = create_people_table(open_database(spark, tmp_path, dialect)).database
    df = query(
        database,
        f"SELECT *, nullif(id, 1) AS other FROM people WHERE id > {mark}",
        params,
    )
    assert_same_rows(df, [(1, "ada", 0, None), (2, "bo", 0, 2), (3, "it's", 0, 3)])
    assert len(df.inputFiles()) > 1


def test_nondeterministic_query_runs_once(people):
    people.database.execute("CREATE VIEW drawn AS SELECT random() AS id FROM people")
    for sql in (
        "SELECT id FROM drawn",
        "SELECT id FROM people WHERE random() <> 0",
        "SELECT id FROM people LIMIT 3",
    ):
        df = query(people.database, sql)
        assert (df.count(), len(df.inputFiles())) == (3, 1)


def test_query_infers_lossless_result_types(spark, tmp_path):
    sql = """SELECT 1.25::DECIMAL(5, 2) AS a, 2::HUGEINT << 70 AS b, true AS c, DATE '2026-03-08' AS d,
        TIMESTAMP '2026-03-08 02:30:00.000001' AS e, '\\xFF'::BLOB AS f, NULL AS g, -1e-320::DOUBLE AS h"""
    expected = (
        Decimal("1.25"),
        2**71,
        True,
        date(2026, 3, 8),
        datetime(2026, 3, 8, 2, 30, 0, 1),
        b"\xff",
        None,
        -1e-320,
    )
    assert as_tuples(
        query(replace(open_database(spark, tmp_path, DUCKDB), sql_guard="off"), sql)
    ) == [expected]


def test_read_pushes_down_filter_and_projection_and_finds_partition_bounds_in_one_query(
    people, monkeypatch
):
    executed_sql, original_ask = [], Database.ask
    monkeypatch.setattr(
        Database,
        "ask",
        lambda self, sql, params=(): executed_sql.append(sql)
        or original_ask(self, sql, params),
    )
    assert_same_rows(people.read("id > ?", [1], columns=["name"]), [("bo",), ("it's",)])
    (bounds_sql,) = [sql for sql in executed_sql if "pragma" not in sql]
    assert 'SELECT "name" FROM "people" WHERE id > ?' in bounds_sql


@pytest.mark.parametrize(
    "dialect",
    [SQLITE, replace(DUCKDB, upsert_style="merge")],
    ids=["on_conflict", "merge"],
)
def test_transaction_applies_changes_in_order_and_reports_counts(
    spark, tmp_path, dialect
):
    people = create_people_table(open_database(spark, tmp_path, dialect))
    with one_commit(people) as transaction:
        updates_df = spark.sql(
            "VALUES (1, 'last', 2), (1, 'first', 1), (NULL, 'x', 3), (9, 'x', 4) AS t(id, name, turn)"
        )
        transaction.update(updates_df, ["id"], ["turn"], count_in="hits")
        transaction.delete(spark.sql("VALUES (2), (2), (NULL) AS t(id)"))
        transaction.merge(
            spark.sql("VALUES (2, 'back'), (3, 'new') AS t(id, name)"), ["id"], ["id"]
        )
        assert people.measure("sum(hits)") == (0,)
    assert transaction.counts == {
        "matched_sets": 2,
        "updated": 1,
        "deleted": 1,
        "merged": 2,
    }
    assert_same_rows(people.read(), [(1, "last", 2), (2, "back", 0), (3, "new", 0)])


def test_constraint_violation_or_interrupt_aborts_transaction(spark, people):
    df = spark.range(10, 40).withColumn("name", when(col("id") < 39, "x"))
    with pytest.raises(LoadError, match="NOT NULL"):
        append_atomically(df, people)
    with pytest.raises(LoadError, match="NOT NULL"), one_commit(people) as transaction:
        transaction.delete(spark.range(3))
        transaction.insert(df)
    with pytest.raises(KeyboardInterrupt), one_commit(people) as transaction:
        transaction.insert(df.dropna())
        raise KeyboardInterrupt
    assert (people.row_count(), people.database.table_names()) == (3, ["people"])


def test_staged_merge_is_idempotent(spark, people):
    for _ in range(2):
        report = merge_staged(
            spark.sql("VALUES (3, 'cy', 5), (4, 'di', 5) AS t(id, name, hits)"),
            people,
            ["id"],
            None,
            ["name"],
        )
        assert (report.rows_written, report.counts) == (2, {"staged": 2})
        assert_same_rows(
            people.read(), [(1, "ada", 0), (2, "bo", 0), (3, "cy", 0), (4, "di", 5)]
        )


def test_failed_loads_report_rows_written_and_ordered_load_resumes(spark, people):
    df = spark.range(100, 150).withColumn("name", when(col("id") != 130, "x"))
    with pytest.raises(
        PartialLoadError, match="people stopped after 28 row"
    ) as exc_info:
        load_in_order(df, people, ["id"])
    assert (exc_info.value.chunks, people.measure("max(id)")) == (4, (127,))
    assert (
        load_in_order(
            df.fillna("x"), people, ["id"], exc_info.value.rows_written
        ).rows_written
        == 22
    )

    with pytest.raises(PartialLoadError) as exc_info:
        people.append(df.withColumn("id", -col("id")))
    assert 0 < exc_info.value.rows_written == people.row_count() - 53


def test_resume_offset_requires_target_to_be_prefix_of_source(spark, people):
    assert get_resume_offset(spark.range(1, 9), people, "id") == 3
    with pytest.raises(LoadError, match="up to its highest id"):
        get_resume_offset(spark.range(9), people, "id")


def test_progress_is_reported_during_load_and_only_for_committed_rows(spark, people):
    slow_sql = "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 1000000) SELECT max(i) FROM n"
    people.database.execute(
        f"CREATE VIEW slow AS {slow_sql}",
        "CREATE TRIGGER t AFTER INSERT ON people BEGIN SELECT * FROM slow; END",
    )
    progress_calls = []

    def record_progress(rows_so_far, rows_in_chunk):
        progress_calls.append((rows_so_far, rows_in_chunk, people.row_count() - 3))

    load(
        spark.range(10, 35).withColumn("name", lit("x")),
        people,
        chunk_size=10,
        on_progress=record_progress,
    )
    assert [call[:2] for call in progress_calls] == [(10, 10), (20, 10), (25, 5)]
    assert (
        all(reported <= committed for reported, _, committed in progress_calls)
        and progress_calls[0][2] < 25
    )


def test_bulk_load_stages_in_parallel_and_publishes_in_one_statement(spark, tmp_path):
    server_like_dialect = replace(DUCKDB, file_reader_arguments={})
    people = create_people_table(
        open_database(spark, tmp_path, server_like_dialect, max_connections=1)
    )
    assert people.bulk_load(
        spark.range(4, 9).withColumn("name", lit('a,"b"')), rows_per_file=2
    ) == (5, 3)
    assert (people.measure("count(*)", "min(name)"), people.database.table_names()) == (
        (8, 'a,"b"'),
        ["people"],
    )


def test_server_dialects_bulk_load_from_client_instead_of_server_disk(tmp_path):
    cursors = {dialect.name: MagicMock() for dialect in (POSTGRES, MYSQL, SNOWFLAKE)}
    for dialect in (POSTGRES, MYSQL, SNOWFLAKE):
        database_module._bulk_csv_writer(dialect, "t", ["a"], str(tmp_path))(
            [("1",), ("2",)]
        )(cursors[dialect.name])
    assert (
        cursors["postgres"]
        .copy.call_args.args[0]
        .startswith('COPY "t" ("a") FROM STDIN')
    )
    cursors[
        "postgres"
    ].copy.return_value.__enter__.return_value.write.assert_called_once_with("1\n2\n")

    (load_data_sql,), (put_sql, copy_sql) = (
        [call.args[0] for call in cursors[name].execute.mock_calls]
        for name in ("mysql", "snowflake")
    )
    assert (
        load_data_sql.startswith("LOAD DATA LOCAL INFILE")
        and Path(load_data_sql.split("'")[1]).read_text() == "1\n2\n"
    )
    uploaded_path = Path(put_sql.split("'")[1].removeprefix("file://"))
    assert put_sql.startswith("PUT 'file://") and uploaded_path.read_text() == "1\n2\n"
    assert copy_sql.startswith(
        f"""COPY INTO "t" ("a") FROM @%"t" FILES = ('{uploaded_path.name}.gz')"""
    )
