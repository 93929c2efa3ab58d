"""Test jobs on small datasets against manually computed results. All credentials are dummy values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowferry.plans.catalog import discover_jobs
from tests.support import assert_same_rows, get_data_dir


def at(seconds):
    return datetime(2026, 1, 1) + timedelta(seconds=seconds)


def pairs(*entries, **kwargs):
    return [*entries, *kwargs.items()]


TABLES = {
    "error_rules": (
        "rule_id stage backend tested_field comparison token retryable",
        (1, "code", "MySQL", "error_code", "equals", "1213", True),
        (2, "state", None, "sql_state", "prefix", "08", True),
        (3, "permanent", None, "text", "contains", "Syntax", False),
        (4, "transient", None, "text", "contains", "timeout", True),
        (5, "odd", None, "text", "regex", ".*", True),
    ),
    "driver_errors": (
        "error_id connection_id attempt elapsed_ms backend error_type error_code sql_state message recovered",
        *[
            (
                1,
                1,
                3,
                0,
                "MariaDB",
                "Error",
                "1213",
                None,
                "tried s3cret-long, then s3cret",
                True,
            )
        ]
        * 2,
        (2, 2, 1, 0, "oracle", "Error", "1213", None, "s3cret", None),
        (
            3,
            1,
            1,
            0,
            "postgresql",
            "Error",
            None,
            "42601",
            "SYNTAX error near TIMEOUT",
            True,
        ),
        (4, 1, 2, 9000, None, "TimeoutError", None, None, None, None),
        (5, 9, 3, 0, "sqlite", "Error", None, "08006", "gone", True),
    ),
    "connection_records": (
        "connection_id deployment_id connection_name backend host database_name port secret options pool retry",
        (
            1,
            1,
            "a",
            "MariaDB",
            "h",
            "d",
            1,
            "Literal:x",
            pairs(API_KEY=None, dsn="u:s3cret@h"),
            {"max_size": 2},
            {
                "max_attempts": 9,
                "initial_backoff": 1,
                "max_backoff": 3,
                "max_elapsed": 10,
            },
        ),
        (
            2,
            2,
            " ",
            "postgres",
            "",
            "d",
            65536,
            "ssm:x",
            None,
            {"min_size": 6},
            {"jitter": "half"},
        ),
        (3, 1, "c", "Azure_Blob", "acct", "raw", None, "Vault:sas", None, None, None),
        (4, 1, "d", "adls", None, "raw", None, None, None, None, None),
    ),
    "deployments": (
        "deployment_id secrets",
        (
            1,
            pairs(
                ("vault:a", "s3cret"),
                ("vault:b", "s3cret-long"),
                ("vault:c", ""),
                ("vault:sas", "sv=1&SIG=2"),
            ),
        ),
    ),
    "statement_log": (
        "statement_id connection_id sql_text",
        (1, 1, " SELECT\n\t's3cret'  "),
        (2, 1, "x" * 155 + "s3cret"),
        (3, 2, "s3cret"),
        (4, 1, None),
    ),
    "load_chunks": (
        "run_id chunk_no connection_id target_table load_method chunk_rows elapsed_ms logged_at",
        *[(1, 3, 1, "later", "copy", 2500, 255, at(1))] * 2,
        (1, 1, 1, "fares", "upsert", 10_000, 1000, at(1.5)),
        (2, 1, 1, "idle", "copy", 7, None, at(1)),
        (3, 1, 1, "next", "copy", 1, 2000, at(3.5)),
    ),
    "load_rows": (
        "load_id row_no named_values positional_values",
        (1, 5, pairs(("region", "x"), order_id="007", region=None), None),
        (1, 6, pairs(ORDER_ID="8", region="EMEA", amount="1", customer=""), None),
        (1, 7, None, ["9", None, "APAC", " 2"]),
        (2, 1, None, ["1,a,b,2"]),
        (3, 1, [], None),
    ),
    "source_orders": (
        "order_id customer region amount_cents",
        *[
            (1, "a", "X", None),
            (2, "a", "X", 5),
            (50, "a", "X", 5),
            (51, "A", "X", 9),
            (60, "b", None, 1),
            (70, "b", "Y", 1),
        ],
    ),
    "warehouse_orders": (
        "order_id customer region amount status created_at",
        *[
            (1, "a", "X", 1.0, "new", at(0)),
            (3, "a", "X", 2.0, "new", at(10)),
            (60, "b", "Y", 3.0, "open", at(0)),
        ],
    ),
    "order_changes": (
        "change_id order_id customer region amount status changed_at",
        *[(1, 1, "a", "X", 9.0, "cancelled", at(10))] * 2,
        (2, 1, "a", "X", 1.0, "new", at(99)),
        (3, 60, "b", None, 3.0, "cancelled", at(99)),
        (4, 7, "a", "X", None, "cancelled", at(11)),
        (5, None, "b", "Y", 1.0, "open", at(99)),
    ),
}

EXPECTED = {
    "classify_errors": [
        (1, "mysql", 1, "code", True),
        (2, "oracle", None, "unknown", False),
        (3, "postgres", 3, "permanent", False),
        (4, None, 4, "transient", True),
        (5, "sqlite", 2, "state", True),
    ],
    "error_rule_scorecard": [
        (1, "code", True, 1, 1, 1, "sound"),
        (2, "state", True, 1, 1, 1, "sound"),
        (3, "permanent", False, 1, 1, 0, "contradicted"),
        (4, "transient", True, 1, 0, 0, "untested"),
        (5, "odd", True, 0, 0, 0, "unused"),
    ],
    "retry_decisions": [
        (1, "retry", 3.0),
        (2, "permanent", None),
        (3, "permanent", None),
        (4, "time_spent", None),
        (5, "attempts_spent", None),
    ],
    "redact_error_messages": [
        (1, "tried ***, then ***", True),
        (2, "s3cret", False),
        (3, "SYNTAX error near TIMEOUT", False),
        (4, None, False),
        (5, "gone", False),
    ],
    "redact_connections": [
        (1, 0, "secret", "literal:***"),
        (1, 1, "API_KEY", "***"),
        (1, 2, "dsn", "u:***@h"),
        (2, 0, "secret", "ssm:x"),
        (3, 0, "secret", "Vault:sas"),
        (4, 0, "secret", None),
    ],
    "sql_log_snippets": [
        (1, "SELECT '***'", True),
        (2, "x" * 155 + "s3...", True),
        (3, "s3cret", False),
        (4, None, False),
    ],
    "validate_connections": [
        (2, name)
        for name in ("name", "host", "port", "secret", "pool.min_size", "retry.jitter")
    ],
    "lake_connection_endpoints": [
        (3, "ok", "raw", "https://acct.blob.core.windows.net", "sas"),
        (4, "no_account", None, None, None),
    ],
    "load_report": [
        (
            1,
            "fares",
            "upsert",
            12_500,
            2,
            1.255,
            12_500 / 1.255,
            "12,500 row(s) into fares in 2 chunk(s), 1.26s, 9,960 rows/s [upsert]",
        ),
        (
            2,
            "idle",
            "copy",
            7,
            1,
            0.0,
            0.0,
            "7 row(s) into idle in 1 chunk(s), 0.00s, 0 rows/s [copy]",
        ),
        (
            3,
            "next",
            "copy",
            1,
            1,
            2.0,
            0.5,
            "1 row(s) into next in 1 chunk(s), 2.00s, 1 rows/s [copy]",
        ),
    ],
    "load_progress": [
        (1, 1, 10_000, 10_000, 1000),
        (1, 3, 2500, 12_500, 1255),
        (2, 1, 7, 7, 0),
        (3, 1, 1, 1, 2000),
    ],
    "connection_pool_pressure": [(1, 3, 2, at(0.745), 2, True)],
    "normalise_mapping_rows": [
        (1, 5, "007", None, None, None, "customer,amount"),
        (1, 6, None, "", "EMEA", "1", "order_id"),
        (3, 1, None, None, None, None, "order_id,customer,region,amount"),
    ],
    "normalise_sequence_rows": [
        (1, 7, 4, True, "9", None, "APAC", " 2"),
        (2, 1, 1, False, None, None, None, None),
    ],
    "load_infer_columns": [
        (1, "bad_rows", "region,order_id", 2, 6, 3),
        (2, "columns_required", None, None, None, None),
        (3, "empty_first_row", None, None, None, None),
    ],
    "staged_merge": [
        (1, "a", "X", 1.0, "new", 2, "unchanged"),
        (60, "b", None, 3.0, "cancelled", 1, "updated"),
        (7, "a", "X", None, "cancelled", 1, "inserted"),
    ],
    "delete_many_by_key": [(1, 1, 2), (3, 0, 2), (4, 1, 1)],
    "lookup_many_by_key": [
        (1, 3, 2, 5),
        (2, 3, 2, 5),
        (3, 0, None, None),
        (4, 3, 2, 5),
        (5, 1, 70, 1),
    ],
    "reconcile_missing_ranges": [(2, 51, 3, 1), (70, 70, 1, 5)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    jobs = discover_jobs()
    for name, (columns, *rows) in TABLES.items():
        source_schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        schema = pa.schema(field.with_nullable(True) for field in source_schema)
        table = pa.Table.from_pylist(
            [dict(zip(columns.split(), row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, input_dir / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: job(spark, str(input_dir)).toArrow(), jobs[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
