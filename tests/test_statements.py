"""Tests for user-supplied SQL statements, using SQLite as the reference implementation."""

import json
import sqlite3
from contextlib import closing
from dataclasses import replace

import pytest

from rowferry.errors import LoadError, UsageError
from rowferry.jobs.statements import (
    Statement,
    export_query,
    fetch_first_row,
    query,
    run_statement,
    scalar,
    parse_typed_params,
)
from rowferry.operators.columns import define_schema
from rowferry.plans import reads
from tests.support import as_tuples, assert_same_rows, run_sql

ROWS = [(1, "a", 10), (2, "where, (x", None), (3, None, 0), (4, "{b}", 40)]


@pytest.fixture
def items(spark, store):
    table = store.table("items").create(
        define_schema("id bigint, name string, qty bigint", ["id"], {"qty": 1})
    )
    table.append(spark.createDataFrame(ROWS, table.schema).coalesce(2))
    return table


@pytest.mark.parametrize(
    "sql, params",
    [
        ("UPDATE items SET name = ?, qty = qty * ? WHERE qty > ?", ["it's", 2, 5]),
        ("update items set id = -id, qty = id;", []),
        ("UPDATE items SET qty = 100 / qty WHERE qty <> 0", []),
        (
            "/* where */ UPDATE items SET name = coalesce(name, 'a, where') -- where\n WHERE name IS NULL -- end",
            [],
        ),
        (
            "UPDATE `items` SET `qty` = (SELECT max(qty) FROM items WHERE id < :top) WHERE name = '{b}'",
            {"top": 4},
        ),
        ("DELETE FROM items WHERE qty <= ? OR items.name = ?", [0, "a"]),
        (
            "DELETE FROM items WHERE id IN (SELECT id + 1 FROM items WHERE name = ?)",
            ["where, (x"],
        ),
        ("DELETE FROM items WHERE id < 0", []),
        ("DELETE FROM ITEMS", []),
        ("INSERT INTO items (name, id) VALUES (?, ?), ('z', 6)", ["y", 5]),
        ("INSERT INTO items SELECT id + 10, name, qty FROM items WHERE id > ?", [2]),
    ],
)
def test_dml_results_match_sqlite(store, items, sql, params):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE items (id, name, qty DEFAULT 1)")
        conn.executemany("INSERT INTO items VALUES (?, ?, ?)", ROWS)
        affected = conn.execute(sql, params).rowcount
        assert run_statement(store, sql, params).affected == affected
        assert_same_rows(items.read(), conn.execute("SELECT * FROM items").fetchall())


@pytest.mark.parametrize(
    "sql",
    [
        " \n",
        "DROP TABLE items",
        "INSERT OVERWRITE items SELECT 1, 'x', 1",
        "WITH one AS (SELECT 1, 'x', 1) INSERT OVERWRITE items SELECT * FROM one",
        "FROM range(1) INSERT OVERWRITE items SELECT id, 'x', id",
        "UPDATE items SET colour = 1",
        "INSERT INTO items (id) VALUES (8, 9)",
        "DELETE FROM absent",
    ],
)
def test_invalid_or_unsupported_statements_are_rejected(store, items, sql):
    with pytest.raises(UsageError):
        run_statement(store, sql)
    assert_same_rows(items.read(), ROWS)


@pytest.mark.parametrize(
    "sql",
    ["INSERT INTO items (id) VALUES (9), (1)", "UPDATE items SET id = 1 WHERE id = 2"],
)
def test_primary_key_violation_is_rolled_back(store, items, sql):
    with pytest.raises(LoadError, match="primary key"):
        run_statement(store, sql)
    assert_same_rows(items.read(), ROWS)


@pytest.mark.usefixtures("nothing_is_small")
def test_delete_rewrites_only_affected_files(spark, store):
    num_files = spark.sparkContext.defaultParallelism + 2
    table = store.table("numbers")
    table.append(spark.range(num_files * 10, numPartitions=num_files))
    files_before = set(table.read().inputFiles())
    assert run_statement(store, "DELETE FROM numbers WHERE id < ?", [3]).affected == 3
    assert run_statement(store, "DELETE FROM numbers WHERE id < ?", [3]).affected == 0
    assert (
        len(files_before - set(table.read().inputFiles())),
        table.read().count(),
    ) == (1, num_files * 10 - 3)


def test_queries_bind_positional_and_named_parameters(spark, store, items):
    assert (
        fetch_first_row(
            store, "SELECT * FROM items WHERE qty >= ? ORDER BY qty DESC", [0]
        ).id
        == 4
    )
    named_param_sql = "WITH found AS (SELECT * FROM items WHERE name = :name) SELECT count(*) FROM found"
    assert scalar(store, named_param_sql, {"name": "a' OR 'a'='a"}) == 0
    assert scalar(store, "SELECT id FROM items WHERE id = ?", [99]) is None
    assert [row.col_name for row in query(store, "DESCRIBE items").collect()] == [
        "id",
        "name",
        "qty",
    ]
    assert not spark.catalog.tableExists("items")


def test_many_positional_parameters_bind_in_order(store):
    assert tuple(
        fetch_first_row(store, f"SELECT '?', {', '.join('?' * 11)} -- ?", range(11))
    ) == ("?", *range(11))


def test_named_and_positional_binding_return_same_totals(spark, data_dirs):
    named_totals_df = reads.bound_query_totals(
        spark, data_dirs["given"], {"kind": "purchase", "above": 50.0}
    )
    assert_same_rows(
        named_totals_df, reads.bound_query_totals(spark, data_dirs["given"])
    )


def test_sql_guard_error_warn_and_off_modes(store, items, caplog):
    inline_literal_sql = "SELECT count(*) FROM items WHERE name = 'a'"
    with pytest.raises(UsageError, match="string formatting"):
        run_statement(replace(store, sql_guard="error"), inline_literal_sql)
    assert (
        scalar(replace(store, sql_guard="off"), inline_literal_sql),
        caplog.text,
    ) == (1, "")
    assert scalar(store, inline_literal_sql) == 1 and "string formatting" in caplog.text


def test_parameters_are_parsed_by_type_prefix(spark):
    literals = ["007", "int:7", "float:1.5", "bool:no", "null", "str:null", ""]
    assert list(map(repr, parse_typed_params(spark, literals))) == list(
        map(repr, ["007", 7, 1.5, False, None, "null", ""])
    )
    with pytest.raises(UsageError, match="parameter 2"):
        parse_typed_params(spark, ["x", "int:seven"])


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_single_column_export_preserves_nulls_and_order(
    store, items, tmp_path, file_format
):
    exported_df = export_query(
        store,
        "SELECT name FROM items ORDER BY id DESC",
        [],
        str(tmp_path / "out"),
        file_format,
    )
    assert_same_rows(exported_df, [(5 - key, name) for key, name, _ in ROWS])


def test_script_returns_rows_affected_counts_and_exit_codes(spark, data_dir):
    def count_rows(from_clause):
        return as_tuples(run_sql(data_dir, f"SELECT count(*) FROM {from_clause}"))[0][0]

    script = [
        (
            "SELECT kind, count(*) AS events FROM app_events WHERE value > ? GROUP BY kind",
            ["float:50"],
        ),
        ("UPDATE warehouse_orders SET status = ? WHERE status = ?", ["open", "new"]),
        ("DELETE FROM warehouse_orders WHERE region = 'EMEA'", []),
        ("DELETE FROM warehouse_orders WHERE amount <= ?", ["int:0"]),
        (
            """INSERT INTO warehouse_orders (order_id, order_ref, customer, region, amount)
            SELECT order_id, order_id, coalesce(customer, ?), coalesce(region, ?), amount_cents / 100
            FROM source_orders ANTI JOIN warehouse_orders USING (order_id) WHERE amount_cents > ?""",
            ["unknown", "unknown", "int:0"],
        ),
        ("SELECT status, count(*) AS orders FROM warehouse_orders GROUP BY status", []),
    ]
    statements = [
        Statement(number, *step, guard="error") for number, step in enumerate(script, 1)
    ]
    results = reads.run_user_statement(spark, data_dir, statements).collect()
    remaining_sql = "(FROM warehouse_orders WHERE amount > 0)"
    inserted_count = count_rows(
        f"source_orders ANTI JOIN {remaining_sql} USING (order_id) WHERE amount_cents > 0"
    )
    assert {
        row.statement_no: (row.exit_code, row.affected_rows) for row in results
    } == {
        1: (0, None),
        2: (0, count_rows("warehouse_orders WHERE status = 'new'")),
        3: (2, None),
        4: (0, count_rows("warehouse_orders WHERE amount <= 0")),
        5: (0, inserted_count),
        6: (0, None),
    }
    status_counts = [
        json.loads(row.row) for row in results if row.statement_no == 6 and row.row
    ]
    assert (
        sum(group["orders"] for group in status_counts)
        == count_rows(remaining_sql) + inserted_count
    )


def test_stored_script_respects_ordering_limits_and_constraints(spark, data_dirs):
    results = (
        reads.run_user_statement(spark, data_dirs["given"]).orderBy("row_no").collect()
    )
    outcomes = {row.statement_no: row for row in results}

    def get_result_rows(statement_no):
        statement_rows = [row for row in results if row.statement_no == statement_no]
        assert [row.row_no for row in statement_rows] == list(
            range(1, len(statement_rows) + 1)
        )
        return [tuple(json.loads(row.row).values()) for row in statement_rows]

    codes = {
        code: sorted(
            number for number, row in outcomes.items() if row.exit_code == code
        )
        for code in (1, 2)
    }
    assert codes == {
        1: [150, 160, 180, 200, 220, 230],
        2: [50, 100, 190, 210, 240, 250, 260],
    }
    assert (
        "primary key" in outcomes[150].error
        and "customer may not be null" in outcomes[160].error
    )
    assert not any("'" in row.error for row in results if row.error)
    ordered_sql = "SELECT order_id, customer, amount_cents FROM source_orders WHERE region = 'LATAM' ORDER BY 3 DESC, 1"
    assert get_result_rows(20) == as_tuples(run_sql(data_dirs["given"], ordered_sql))
    assert len(get_result_rows(30)) == 25
    assert get_result_rows(270) == [(-7, "00420", "null", 62.5, "new")]
