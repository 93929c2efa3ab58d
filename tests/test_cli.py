"""End-to-end CLI tests, from config file to output rows and exit codes. Hosts and passwords are dummy values."""

import json
import sqlite3
from contextlib import closing

import pytest

from rowferry.cli import main
from rowferry.sources.connections import Connections
from rowferry.sources.table import TableFolder
from tests.support import assert_same_rows

CONFIG = """
defaults: {pool: {max_size: 2}}
default_profile: dev
connections:
  lake: {backend: parquet, database: "${env:MADE_UP_ROOT}/lake", sql_guard: error}
profiles:
  dev:
    connections:
      shop:
        backend: sqlite
        database: ${env:MADE_UP_ROOT}/shop.db
        secret: literal:made_up
        options: {busy_timeout: 60000}
  broken:
    connections:
      shop: {backend: postgres, port: 0}
"""


@pytest.fixture
def cli(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("MADE_UP_ROOT", str(tmp_path))
    (tmp_path / "connections.yaml").write_text(CONFIG)
    with closing(sqlite3.connect(tmp_path / "shop.db", autocommit=True)) as connection:
        connection.execute(
            "CREATE TABLE people (id INTEGER PRIMARY KEY, name TEXT NOT NULL, team TEXT DEFAULT 'none')"
        )
        connection.execute(
            "INSERT INTO people VALUES (1, 'ada', 'red'), (2, 'bo', NULL)"
        )
    return lambda *argv: main(
        ["--config", str(tmp_path / "connections.yaml"), *map(str, argv)]
    )


@pytest.fixture
def lake(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "lake"))


def read_people(tmp_path):
    with closing(sqlite3.connect(tmp_path / "shop.db")) as connection:
        return connection.execute("SELECT * FROM people ORDER BY id").fetchall()


def test_load_upserts_csv_into_database(cli, tmp_path, capsys):
    (tmp_path / "new.txt").write_bytes(
        "name;id\nzoë;1\ncy;3\n-;4\n".encode("iso-8859-1")
    )
    load_args = [
        "load",
        "shop",
        "people",
        tmp_path / "new.txt",
        "--delimiter",
        ";",
        "--encoding",
        "iso-8859-1",
        "--null-marker",
        "-",
    ]
    assert cli(*load_args, "--max-rejected", 0) == 1
    assert cli(*load_args, "--upsert-key", "id") == 0
    assert "2 row(s) into people" in capsys.readouterr().out
    assert read_people(tmp_path) == [
        (1, "zoë", "red"),
        (2, "bo", None),
        (3, "cy", "none"),
    ]


def test_copies_and_reconciles_table_between_named_connections(cli, lake, capsys):
    select_args = [
        "--select",
        "id",
        "--select",
        "upper(name) AS name",
        "--select",
        "team",
    ]
    assert cli("copy", "shop", "lake", "people", "--where", "id = 1", *select_args) == 0
    assert_same_rows(lake.table("people").read(), [(1, "ADA", "red")])
    assert cli("reconcile", "shop", "lake", "people", "--key", "id") == 0
    assert "missing" in capsys.readouterr().out
    assert cli("reconcile", "shop", "lake", "people", "--key", "id", "--repair") == 0
    assert_same_rows(lake.table("people").read(), [(1, "ada", "red"), (2, "bo", None)])


def test_load_lake_upserts_json_lines_into_database(cli, tmp_path):
    (tmp_path / "lake/in").mkdir(parents=True)
    (tmp_path / "lake/in/1.jsonl").write_text(
        '{"id": 2, "name": "new", "team": "blue"}\n{"id": "3"}\n'
    )
    assert (
        cli("load-lake", "lake", "shop", "people", "--prefix", "in/", "--key", "id")
        == 0
    )
    assert read_people(tmp_path) == [(1, "ada", "red"), (2, "new", "blue")]


def test_query_updates_rows_and_exports_results(cli, tmp_path, capsys):
    assert (
        cli(
            "query",
            "shop",
            "--sql",
            "UPDATE people SET name = ? WHERE id = ?",
            "-p",
            "007",
            "-p",
            "int:2",
        )
        == 0
    )
    assert "1 row(s) affected" in capsys.readouterr().out
    (tmp_path / "top.sql").write_text(
        "SELECT * FROM people WHERE id > ? ORDER BY id DESC"
    )
    export_args = ["--out", tmp_path / "out", "--format", "json", "--limit", 1]
    assert (
        cli(
            "query", "shop", "--file", tmp_path / "top.sql", "-p", "int:0", *export_args
        )
        == 0
    )
    assert [json.loads(path.read_text()) for path in tmp_path.glob("out/part-*")] == [
        {"id": 2, "name": "007", "team": None}
    ]


def test_query_can_be_pushed_down_to_database(cli, capsys):
    sql = (
        "SELECT id, printf('%03d-%s', id, name) AS badge FROM people WHERE name GLOB ?;"
    )
    assert (
        cli(
            "query",
            "shop",
            "--sql",
            sql,
            "-p",
            "a*",
            "--returns",
            "id bigint, badge string",
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "001-ada" in output and "002" not in output


def test_query_binds_named_parameters_and_preserves_order(cli, capsys):
    sql = "SELECT printf('%03d-%s', id, name) FROM people WHERE id >= :least ORDER BY id DESC"
    assert cli("query", "shop", "--sql", sql, "-n", "least=int:1") == 0
    output = capsys.readouterr().out
    assert output.index("002-bo") < output.index("001-ada")


def test_syncs_database_from_lake(spark, cli, lake, tmp_path):
    lake.table("people").append(
        spark.sql("VALUES (2L, 'bo', 'blue'), (3L, 'cy', NULL) AS t(id, name, team)")
    )
    assert cli("copy", "lake", "shop", "people", "--append") == 1
    assert (
        cli("sync", "lake", "shop", "people", "--key", "id", "--changed-at", "id") == 0
    )
    assert read_people(tmp_path) == [(2, "bo", "blue"), (3, "cy", None)]


@pytest.mark.parametrize("method", [["--bulk"], ["--resume-by", "id"], ["--append"]])
def test_each_copy_method_creates_target_table(cli, lake, method):
    assert cli("copy", "shop", "lake", "people", "--into", "staff", *method) == 0
    assert_same_rows(
        lake.table("staff").read().select("id", "name"), [(1, "ada"), (2, "bo")]
    )


def test_incremental_copy_skips_rows_below_watermark(cli, lake, tmp_path):
    copy_args = ["copy", "shop", "lake", "people", "--changed-at", "id", "--key", "id"]
    assert cli(*copy_args) == 0
    with closing(sqlite3.connect(tmp_path / "shop.db", autocommit=True)) as connection:
        connection.execute(
            "REPLACE INTO people (id, name) VALUES (1, 'unseen'), (2, 'seen'), (10, 'new')"
        )
    assert cli(*copy_args) == 0
    assert_same_rows(
        lake.table("people").read().select("id", "name"),
        [(1, "ada"), (2, "seen"), (10, "new")],
    )


def test_incremental_copy_supports_computed_watermark_column(cli, lake):
    for _ in range(2):
        select_args = ["--select", "id", "--select", "-id AS age"]
        assert (
            cli(
                "copy",
                "shop",
                "lake",
                "people",
                *select_args,
                "--changed-at",
                "age",
                "--key",
                "id",
            )
            == 0
        )
    assert_same_rows(lake.table("people").read(), [(1, -1), (2, -2)])


def test_load_without_input_files_does_not_truncate_table(cli, tmp_path):
    assert cli("load", "shop", "people", tmp_path, "--truncate") == 2
    assert len(read_people(tmp_path)) == 2


def test_creates_table_and_copies_multiple_tables(cli, lake, tmp_path):
    assert (
        cli(
            "create",
            "shop",
            "teams",
            "name string, size bigint",
            "--key",
            "name",
            "--default",
            "size=0",
        )
        == 0
    )
    assert (
        cli(
            "copy-tables",
            "shop",
            "lake",
            "people",
            "teams",
            "--journal",
            tmp_path / "journal",
        )
        == 0
    )
    assert lake.table_names() == ["people", "teams"]


@pytest.mark.parametrize(
    "argv, code, said",
    [
        (["validate"], 0, "2 of 2"),
        (["ping", "shop"], 0, "1 table(s)"),
        (["connections"], 0, "literal:***"),
        (["--profile", "broken", "validate"], 2, "shop: database, host, port"),
        (["--profile", "absent", "ping", "shop"], 2, "not defined"),
        (["--config", "absent.yaml", "validate"], 2, "absent.yaml"),
        (["ping", "nope"], 2, "lake, shop"),
        (
            ["query", "lake", "--sql", "SELECT 1 WHERE 'a' = 'a'"],
            2,
            "string formatting",
        ),
        (["query", "shop", "--sql", "DELETE FROM made_up"], 1, "no such table: ***"),
    ],
)
def test_exit_codes_distinguish_failures_from_misconfiguration(
    cli, capsys, argv, code, said
):
    assert cli(*argv) == code
    output = "".join(capsys.readouterr())
    assert said in output and "made_up" not in output


def test_runs_built_in_job_by_name(cli, data_dirs, capsys):
    assert cli("run", "first_row_and_summary", data_dirs["given"]) == 0
    assert "top_order_id" in capsys.readouterr().out


def test_env_vars_define_connection_and_explicit_arguments_override_them(spark):
    fields = {
        "BACKEND": "postgresql",
        "HOST": "db.invalid",
        "DATABASE": "d",
        "SCHEMA": "s",
        "PASSWORD": "made-up",
        "OPTION_SSLMODE": "require",
    }
    connections = Connections(
        spark,
        {},
        environment={f"DB_MAIN_DB_{field}": value for field, value in fields.items()},
    )
    endpoint = connections.open(
        "main-db", host="replica.invalid", pool={"max_size": 9}
    ).endpoint
    assert endpoint.arguments == {
        "host": "replica.invalid",
        "dbname": "d",
        "sslmode": "require",
    }
    assert (endpoint.secret, endpoint.max_connections, endpoint.setup) == (
        "env:DB_MAIN_DB_PASSWORD",
        9,
        ['SET search_path TO "s"'],
    )
