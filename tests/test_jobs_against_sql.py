"""Test that jobs match the columns and rows of their reference SQL on provided, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry.plans.catalog import discover_jobs, reference_sql
from rowferry.session import isolated_session
from tests.support import LARGE_TABLE_CONF, assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if reference_sql(job)
}
# Jobs that switch to salted joins or range- and block-based sorts when tables are too large to broadcast.
SIZE_DEPENDENT_JOBS = [
    "copy_resume_after_stop",
    "delete_many_by_key",
    "events_chunked_scan",
    "lake_connection_endpoints",
    "lake_delivery_check",
    "lake_manifest",
    "lake_overwrite_days",
    "load_all_or_nothing",
    "load_commit_per_chunk",
    "load_infer_columns",
    "lookup_many_by_key",
    "query_export_csv",
    "reconcile_missing_ranges",
    "redact_connections",
    "redact_error_messages",
    "retry_decisions",
    "sql_guard_audit",
    "stream_load_monitor",
    "unique_key_conflict_groups",
    "upsert_unique_key_conflicts",
]
CASES = [
    (name, dataset, "small")
    for dataset in ("given", "awkward", "empty")
    for name in JOBS_WITH_REFERENCE_SQL
]
CASES += [(name, "awkward", "large") for name in SIZE_DEPENDENT_JOBS]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Map each selected case to a future. Jobs run concurrently because one small job leaves most cores idle."""
    sessions = {"small": spark, "large": isolated_session(spark)}
    for setting, value in LARGE_TABLE_CONF.items():
        sessions["large"].conf.set(setting, value)

    def run_job(name, dataset, size_mode):
        return JOBS_WITH_REFERENCE_SQL[name](
            sessions[size_mode], data_dirs[dataset]
        ).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(results, data_dirs, case):
    name, dataset, _ = case
    actual = results[case].result()
    expected = run_sql(data_dirs[dataset], reference_sql(JOBS_WITH_REFERENCE_SQL[name]))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
