"""Edge-case tests for error classification rules and retry policies."""

import pytest

from rowferry.functions.retry_rules import is_retryable
from rowferry.operators.retries import build_retry_schedules
from rowferry.operators.triage import classify
from rowferry.plans.failures import classify_errors_default_rules
from rowferry.plans.run import read_inputs
from tests.support import assert_same_rows, table_rows

CONNECTION_SCHEMA = """connection_id bigint, retry struct<max_attempts: int, initial_backoff: double,
    max_backoff: double, multiplier: double, max_elapsed: double, jitter: string>"""


@pytest.mark.parametrize(
    "attempts, limit, waits",
    [
        (6, 0.0, [1, 2, 4, 8, 8]),
        (2**31 - 1, 10.0, [1, 2, 4]),
        (9, 7.0, [1, 2, 4]),
        (9, 0.5, []),
        (1, 0.0, []),
        (25_001, 0.0, [1, 2, 4] + [8] * 24_997),
    ],
    ids=[
        "capped",
        "endless attempts",
        "exactly at the limit",
        "no time",
        "no retries",
        "very long",
    ],
)
def test_retry_schedule_stops_at_attempt_or_time_limit(spark, attempts, limit, waits):
    connections_df = spark.createDataFrame(
        [(1, (attempts, 1.0, 8.0, 2.0, limit, None))], CONNECTION_SCHEMA
    )
    schedule = sorted(build_retry_schedules(connections_df).collect())
    assert [row.delay_seconds for row in schedule] == waits
    assert sum(row.waited_seconds for row in schedule[-1:]) == sum(waits)


def test_classification_is_independent_of_rules_per_pass(spark, data_dirs):
    errors_df, rules_df = read_inputs(
        spark, data_dirs["awkward"], "driver_errors", "error_rules"
    )
    assert_same_rows(
        classify(errors_df, rules_df, rules_per_pass=5), classify(errors_df, rules_df)
    )
    assert {row.stage for row in classify(errors_df, rules_df.limit(0)).collect()} == {
        "unknown"
    }


BUILT_IN_CASES = [
    ("postgres", "ValueError", None, "08003", "connection reset", False),
    ("postgres", "DatabaseError", None, "40p01", "", True),
    ("postgres", "OperationalError", None, "28P01", "timeout", False),
    ("postgres", "InterfaceError", None, None, "", True),
    ("mysql", "DatabaseError", "1290", None, "", True),
    ("mysql", "DatabaseError", "2077", None, "", True),
    ("mysql", "DatabaseError", "1364", "HY000", "", False),
    ("mysql", "DatabaseError", "3981", "HY000", "", True),
    ("oracle", "DatabaseError", "25408", None, "", True),
    ("oracle", "DatabaseError", "1017", None, "ORA-03113", False),
    ("oracle", "DatabaseError", None, None, "ORA-00054: resource busy", True),
    ("oracle", "DatabaseError", "1213", None, "", False),
    ("snowflake", "ProgrammingError", "000604", None, "", True),
    ("snowflake", "OperationalError", "2003", None, "", False),
    ("snowflake", "DatabaseError", None, None, "Expired\nsession token", True),
    ("snowflake", "DatabaseError", None, "08001", "timeout", False),
    ("sqlite", "OperationalError", None, None, "database table is locked", True),
    ("sqlite", "OperationalError", None, None, "timeout", False),
    ("adls", "HttpResponseError", "429", None, "", True),
    ("adls", "HttpResponseError", "403", None, "try again", False),
    (None, "RuntimeError", None, None, "syntax error near TIMEOUT", False),
    (None, "OSError", None, None, "Permission denied", False),
    (None, "BrokenPipeError", None, None, "", True),
    (None, "FileNotFoundError", None, None, "", False),
    (None, "RuntimeError", None, None, "Server is THROTTLING", True),
]


def test_built_in_rules_classify_logged_and_raised_errors_consistently(spark):
    schema = "backend string, error_type string, error_code string, sql_state string, message string, expected boolean"
    assert (
        classify(spark.createDataFrame(BUILT_IN_CASES, schema))
        .filter("retryable <> expected")
        .collect()
        == []
    )
    for backend, error_type, error_code, sql_state, message, expected in BUILT_IN_CASES:
        error = type(
            error_type, (Exception,), {"errno": error_code, "sqlstate": sql_state}
        )(message)
        assert is_retryable(backend, error) == expected


def test_built_in_rules_classify_each_error_exactly_once(spark, data_dir):
    ids = {(row["error_id"],) for row in table_rows(data_dir, "driver_errors")}
    assert_same_rows(
        classify_errors_default_rules(spark, data_dir)
        .dropna(subset="retryable")
        .select("error_id"),
        ids,
    )
