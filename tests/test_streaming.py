"""Tests for streaming jobs with mid-batch failures, late data and duplicate rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from rowferry.operators.columns import define_schema
from rowferry.streaming.landing import LEDGER_SCHEMA, load_landing_folder
from rowferry.streaming.monitor import PERIOD_SCHEMA, STATUS_SCHEMA, monitor_loads
from rowferry.streaming.runner import MicroBatch, StreamRunner, watch_folder
from rowferry.streaming.tables import copy_once, keep_totals, upsert_latest
from tests.support import assert_same_rows


@pytest.fixture
def run_with_a_crash(tmp_path, monkeypatch):
    """Fail a job after its first table commit but before Spark checkpoints the batch, then restart it."""
    apply_once = MicroBatch.apply_once

    def apply_and_crash(batch, table, change):
        apply_once(batch, table, change)
        raise OSError("the machine was lost")

    def run(job):
        runner = StreamRunner(str(tmp_path / "progress"))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine was lost"
        ):
            patch.setattr(MicroBatch, "apply_once", apply_and_crash)
            job(runner).awaitTermination()
        job(runner).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input folder and return a streaming DataFrame that reads from it."""

    def append_rows(rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return watch_folder(spark, str(tmp_path / "inbox"), schema)

    return append_rows


def test_each_key_is_copied_exactly_once(spark, store, deliver, run_with_a_crash):
    for rows in ([(1,), (1,), (2,)], [(2,), (3,)]):
        stream = deliver(rows, "id bigint")
        run_with_a_crash(
            lambda runner: copy_once(stream, runner, store.table("t"), ["id"])
        )
    assert_same_rows(store.table("t").read(), [(1,), (2,), (3,)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_processing_time_trigger_picks_up_new_files(store, deliver, tmp_path):
    runner = StreamRunner(str(tmp_path / "progress"), every="100 milliseconds")
    query = copy_once(deliver([(1,)], "id bigint"), runner, store.table("t"), ["id"])
    try:
        query.processAllAvailable()
        deliver([(1,), (2,)], "id bigint")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.table("t").read(), [(1,), (2,)])


def test_upsert_ignores_late_rows_with_older_version(store, deliver, run_with_a_crash):
    schema = "id bigint, name string, version bigint"
    target = store.table("t").create(define_schema(schema, ["id"]))
    for rows in (
        [(1, None, 5), (2, "b", 1), (None, "keyless", 2)],
        [(1, "late", 4), (2, "newer", 3)],
    ):
        stream = deliver(rows, schema)
        run_with_a_crash(
            lambda runner: upsert_latest(
                stream, runner, target, store.table("refused"), ["id"], "version"
            )
        )
    assert_same_rows(target.read(), [(1, None, 5), (2, "newer", 3)])
    assert_same_rows(store.table("refused").read(), [(None, "keyless", 2)])


def test_replayed_batch_is_not_double_counted(store, deliver, run_with_a_crash):
    totals = store.table("totals").create(define_schema("kind string, events bigint"))

    def count_by_kind(df):
        return df.groupBy("kind").agg(count("*").alias("events"))

    for rows in ([(1, "a"), (2, None)], [(1, "a"), (3, None)]):
        stream = deliver(rows, "id bigint, kind string")
        run_with_a_crash(
            lambda runner: keep_totals(
                stream, runner, totals, "id", count_by_kind, ["events"]
            )
        )
    assert_same_rows(totals.read(), [("a", 1), (None, 2)])


@pytest.fixture
def monitor(store, deliver, run_with_a_crash):
    """Process one run's (chunk_no, seconds) log events and return its chunk count, longest gap and stall count."""
    periods = store.table("periods").create(define_schema(PERIOD_SCHEMA))
    status = store.table("status").create(define_schema(STATUS_SCHEMA))

    def process_events(events):
        rows = [
            (7, chunk_no, 10, datetime(2026, 1, 1) + timedelta(seconds=seconds))
            for chunk_no, seconds in events
        ]
        stream = deliver(
            rows, "run_id bigint, chunk_no int, chunk_rows int, logged_at timestamp_ntz"
        )
        run_with_a_crash(
            lambda runner: monitor_loads(
                stream, runner, store.table("history"), periods, status
            )
        )
        return status.read().select("chunks", "longest_silence_seconds", "stalls")

    return process_events


def test_late_event_splits_gap_and_clears_stall(monitor):
    assert_same_rows(monitor([(1, 0), (3, 500.5)]), [(2, 500.5, 1)])
    assert_same_rows(monitor([(2, 300), (1, 0)]), [(3, 300.0, 0)])


def test_status_update_does_not_require_history_from_other_periods(store, monitor):
    day, history = 86_400, store.table("history")
    assert_same_rows(
        monitor([(1, 0), (2, 400), (4, 3 * day)]), [(3, 3.0 * day - 400, 2)]
    )
    history.replace(history.read().limit(0))
    assert_same_rows(monitor([(3, day)]), [(4, 2.0 * day, 3)])


def test_landing_folder_load_keeps_ledger_and_staging_consistent(
    spark, store, tmp_path, run_with_a_crash
):
    staging = store.table("staging").create(
        define_schema("id bigint not null, amount double")
    )
    ledger = store.table("ledger").create(define_schema(LEDGER_SCHEMA))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "empty.csv").touch()
    folder = str(tmp_path / "landing")
    quarantine = store.table("refused")
    for name in ("first.csv", "same again.CSV"):
        (tmp_path / "landing" / name).write_text("id,amount\n1,2.5\n1,2.5\nx,1\n")
        run_with_a_crash(
            lambda runner: load_landing_folder(
                folder, runner, staging, quarantine, ledger, "amount"
            )
        )
    loaded_entries = [
        (name, True, 2, 1, 5.0) for name in ("first.csv", "same again.CSV")
    ]
    assert_same_rows(ledger.read(), [*loaded_entries, ("empty.csv", False, 0, 0, 0.0)])
    assert (staging.read().count(), quarantine.read().count()) == (4, 3)
