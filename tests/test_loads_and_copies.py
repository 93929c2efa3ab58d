"""Tests for load and copy reporting, quarantining, verification and restarts."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit, raise_error, upper, when

from rowferry.errors import LoadError, PartialLoadError, UsageError
from rowferry.functions.numbers import sum_money
from rowferry.jobs.bulk_copy import copy_through_stage
from rowferry.jobs.copying import (
    Cleaning,
    copy_changes,
    copy_resumably,
    copy_table,
    copy_tables,
    repair,
)
from rowferry.jobs.loading import (
    insert_new_keys,
    load,
    load_frame,
    update_by_param_sets,
    upsert_feed,
)
from rowferry.jobs.offered_loads import (
    load_chunks_until_error,
    load_whole_or_not_at_all,
)
from rowferry.operators.columns import define_schema
from rowferry.operators.offered_rows import project_sequences
from rowferry.operators.reconcile import TableComparison, compare_tables
from rowferry.plans.run import INPUT_COLUMNS
from rowferry.reporting import LoadReport
from rowferry.sources.table import TableFolder
from tests.support import assert_same_rows

REGION_EXPR = "element_at(array('EMEA', 'AMER', 'APAC'), int(id % 3 + 1)) AS region"


@pytest.fixture
def strict(store):
    return store.table("strict").create(
        define_schema("id bigint, name string not null", ["id"])
    )


def test_large_load_preserves_exact_totals(spark, store):
    table, progress = store.table("orders"), []
    orders_df = spark.range(1, 50_001).selectExpr(
        "id", REGION_EXPR, "id * 37 % 9973 / 100 AS amount"
    )
    report = load(
        orders_df,
        table,
        chunk_size=5000,
        on_progress=lambda *args: progress.append(args),
    )
    assert (report.rows_written, report.chunks) == (50_000, 10)
    assert progress == [(row_count, 5000) for row_count in range(5000, 50_001, 5000)]
    assert_same_rows(
        table.read()
        .where("amount > 10")
        .groupBy("region")
        .agg(count("*"), sum_money("amount")),
        [
            ("AMER", 14_989, 821_496.88),
            ("APAC", 14_989, 821_480.41),
            ("EMEA", 14_990, 821_523.35),
        ],
    )


def test_load_reports_progress_and_tolerates_callback_errors(spark, store, caplog):
    progress = []

    def failing_callback(*args):
        progress.append(args)
        raise OSError("no display")

    load(spark.range(25), store.table("t"), chunk_size=10, on_progress=failing_callback)
    assert (progress, store.table("t").row_count()) == (
        [(10, 10), (20, 10), (25, 5)],
        25,
    )
    assert "no display" in caplog.text


def test_load_report_formats_as_single_line():
    report = LoadReport("t", "copy", 50_000, 10, 2.0)
    assert (
        str(report)
        == "50,000 row(s) into t in 10 chunk(s), 2.00s, 25,000 rows/s [copy]"
    )
    assert LoadReport("t", "copy", 5, 1, 0.0).rows_per_second == 0


def test_empty_load_succeeds(spark, store):
    report = load(spark.range(0), store.table("t"))
    assert (report.rows_written, report.chunks, store.table("t").read().count()) == (
        0,
        0,
        0,
    )


def test_load_with_duplicate_primary_key_is_not_committed(spark, strict):
    df = spark.sql("SELECT 1L AS id, 'a' AS name")
    load(df, strict)
    with pytest.raises(LoadError, match="primary key"):
        load(df, strict)
    assert strict.read().count() == 1


def test_staged_copy_and_upsert_enforce_primary_key(spark, strict):
    df = spark.sql("SELECT 1L AS id, 'a' AS name")
    copy_through_stage(df, strict)
    with pytest.raises(LoadError, match="primary key"):
        copy_through_stage(df, strict)
    with pytest.raises(LoadError, match="primary key"):
        upsert_feed(spark.sql("SELECT 1L AS id, 'b' AS name"), strict, ["name"], ["id"])
    upsert_feed(
        spark.sql("VALUES ('7', 'x', 1), ('007', 'y', 2) AS t(id, name, turn)"),
        strict,
        ["id"],
        ["turn"],
    )
    assert_same_rows(strict.read(), [(1, "a"), (7, "y")])


def test_update_by_param_sets_rewrites_only_affected_file(spark, strict):
    strict.append(spark.range(30, numPartitions=3).withColumn("name", lit("old")))
    files_before = set(strict.read().inputFiles())
    assert (
        update_by_param_sets(
            spark.sql("SELECT 5L AS id, 'new' AS name, 1 AS turn"),
            strict,
            ["id"],
            ["turn"],
            "times",
        )
        == 1
    )
    assert (
        len(files_before - set(strict.read().inputFiles())),
        strict.row_count(),
    ) == (1, 30)


def test_pandas_missing_values_load_as_null(spark, store):
    pdf = pd.DataFrame(
        {
            "text": ["NaN", None],
            "value": [float("nan"), 1.5],
            "at": [pd.NaT, pd.Timestamp("2026-01-01")],
        }
    )
    load_frame(spark.createDataFrame(pdf), store.table("t"))
    assert_same_rows(
        store.table("t").read().selectExpr("text", "value", "at IS NULL"),
        [("NaN", None, True), (None, 1.5, False)],
    )


def test_constraint_violations_are_quarantined_with_reason(spark, store, strict):
    changes_df = spark.sql(
        "VALUES (1L, 'a', 1), (NULL, 'b', 2), (1L, NULL, 3) AS t(id, name, turn)"
    )
    report = upsert_feed(
        changes_df, strict, ["id"], ["turn"], quarantine=store.table("refused")
    )
    assert (report.rows_written, report.counts) == (1, {"rejected": 2})
    assert_same_rows(
        store.table("refused").read().select("row.turn", "reason"),
        [(2, "null id"), (3, "null name")],
    )


def test_inserted_skipped_and_affected_rows_are_counted(spark, strict):
    changes_df = spark.sql(
        "VALUES (1L, 'a', 1), (1L, 'b', 2), (2L, 'c', 3) AS t(id, name, turn)"
    )
    report = insert_new_keys(changes_df, strict, ["id"], ["turn"])
    assert (report.rows_written, report.counts) == (2, {"skipped": 1})
    assert (
        update_by_param_sets(changes_df, strict, ["id"], ["turn"], count_as="times")
        == 3
    )
    assert (
        update_by_param_sets(
            changes_df.limit(0), strict, ["id"], ["turn"], count_as="times"
        )
        == 0
    )
    assert_same_rows(strict.read(), [(1, "b"), (2, "c")])


def test_copy_with_cleaning_reconciles_row_counts_and_is_idempotent(
    spark, store, strict
):
    source_df = spark.sql(
        "VALUES (1L, 'größe', 5), (2L, NULL, 5), (3L, 'x', 0), (4L, 'x', NULL) AS t(id, name, cents)"
    )
    cleaning = Cleaning(
        col("cents") > 0, lambda df: df.select("id", upper("name").alias("name"))
    )
    for _ in range(2):
        report = copy_table(source_df, strict, cleaning, store.table("refused"))
    assert (report.rows_written, report.counts) == (
        1,
        {"read": 4, "dropped": 2, "rejected": 1},
    )
    assert_same_rows(strict.read(), [(1, "GRÖSSE")])
    assert store.table("refused").read().count() == 1


def test_copy_with_row_count_mismatch_is_not_committed(spark, store):
    with pytest.raises(LoadError):
        copy_table(
            spark.range(5),
            store.table("t"),
            Cleaning(reshape=lambda df: df.where("id > 0")),
        )
    assert not store.table("t").exists()


def test_failed_copy_resumes_from_last_commit(spark, store):
    source_df = spark.range(0, 75, 3).withColumn("value", col("id"))
    failing_df = source_df.withColumn(
        "value", when(col("id") == 39, raise_error("disk full")).otherwise(col("id"))
    )
    with pytest.raises(PartialLoadError, match="disk full"):
        copy_resumably(
            failing_df, store.table("t"), "id", chunk_size=5, chunks_per_commit=2
        )
    committed_paths = set(store.table("t").paths)

    report = copy_resumably(source_df, store.table("t"), "id", chunk_size=5)
    assert (report.rows_written, report.counts) == (15, {"resumed_from": 10})
    assert committed_paths < set(store.table("t").paths)
    assert (
        copy_resumably(source_df, store.table("t"), "id", chunk_size=5).rows_written
        == 0
    )
    assert_same_rows(
        store.table("t").read(),
        [(3 * n, 3 * n, n // 5 + 1, 1 if n < 10 else 2) for n in range(25)],
    )


def test_resumable_copy_commits_all_chunks_before_failure_by_default(spark, store):
    failing_expr = when(col("id") == 49_990, raise_error("disk full")).otherwise(0)
    with pytest.raises(PartialLoadError) as exc_info:
        copy_resumably(
            spark.range(50_000).withColumn("value", failing_expr),
            store.table("t"),
            "id",
        )
    assert (
        exc_info.value.rows_written,
        exc_info.value.chunks,
        store.table("t").row_count(),
    ) == (49_000, 49, 49_000)


def test_resumable_copy_rejects_or_quarantines_null_keys(spark, store):
    source_df = spark.sql("VALUES (1L), (NULL), (2L) AS t(id)")
    with pytest.raises(LoadError, match="null id"):
        copy_resumably(source_df, store.table("t"), "id")
    report = copy_resumably(
        source_df, store.table("t"), "id", quarantine=store.table("refused")
    )
    assert (
        report.rows_written,
        report.counts["rejected"],
        store.table("refused").row_count(),
    ) == (2, 1, 1)


def test_incremental_copy_selects_rows_at_or_after_watermark(spark, store):
    source_df = spark.sql(
        "VALUES (1, 10), (2, 20), (3, 20), (4, 30), (5, NULL) AS t(id, changed)"
    )
    target = store.table("t")
    target.append(source_df.where("id = 2"))
    assert_same_rows(
        copy_changes(source_df, target, ["id"], "changed"), [(2, 20), (3, 20), (4, 30)]
    )
    assert_same_rows(copy_changes(source_df, target, ["id"], "changed"), [(4, 30)])
    assert target.read().count() == 3


def test_copy_tables_skips_completed_tables_on_restart(spark, store, tmp_path):
    target = TableFolder(spark, str(tmp_path / "target"))
    journal = TableFolder(spark, str(tmp_path / "journal"))
    store.table("first").append(spark.range(3))
    with pytest.raises(UsageError):
        copy_tables(store, target, ["first", "second"], journal)
    committed_paths = target.table("first").paths
    store.table("second").append(spark.range(0))
    summary_df = copy_tables(store, target, ["first", "second"], journal)
    assert_same_rows(
        summary_df,
        [("first", 3, 3, 3, "0", "2", 0), ("second", 0, 0, 0, None, None, 0)],
    )
    assert target.table("first").paths == committed_paths


def test_tables_are_compared_as_multisets(spark):
    def make_df(*rows):
        return spark.createDataFrame(
            [*rows, ("x", "y", float("nan"))], "a string, b string, c double"
        )

    row, shifted = ("v", None, 1.0), (None, "v", 1.0)
    assert compare_tables(
        make_df(row, shifted), make_df(shifted, row)
    ) == TableComparison(3, 3, 0)
    assert compare_tables(
        make_df(row, row), make_df(shifted, shifted)
    ) == TableComparison(3, 3, 4)
    assert compare_tables(make_df(row, row), make_df(row)) == TableComparison(3, 2, 1)


@pytest.mark.parametrize(
    "left, right, differing",
    [
        ("struct('x', string(NULL))", "struct(string(NULL), 'x')", 2),
        ("array('p', NULL)", "array('p')", 2),
        ("array(map(1, 'a', 2, NULL))", "array(map(2, NULL, 1, 'a'))", 0),
        ("struct(map(1, map(2, 3)))", "struct(map(1, map(2, 4)))", 2),
    ],
)
def test_nested_values_are_compared_exactly(spark, left, right, differing):
    assert (
        compare_tables(
            *(spark.sql(f"SELECT {value} AS v") for value in (left, right))
        ).differing_rows
        == differing
    )


def test_repair_is_idempotent(spark, store, strict):
    strict.append(
        spark.sql(
            "VALUES (1L, 'a'), (2L, 'drifted'), (3L, 'gone'), (4L, 'd') AS t(id, name)"
        )
    )
    source_df = spark.sql(
        "VALUES (1L, 'a'), (2L, 'b'), (4L, NULL), (5L, 'e') AS t(id, name)"
    )
    first_run_df = repair(source_df, strict, store.table("refused"), ["id"])
    assert_same_rows(
        first_run_df,
        [(1, "kept"), (2, "updated"), (3, "deleted"), (4, "rejected"), (5, "inserted")],
    )
    second_run_df = repair(source_df, strict, store.table("refused"), ["id"])
    assert {row.action for row in second_run_df.collect()} == {"kept", "rejected"}


def test_staged_copy_reports_null_marker_collisions_and_commits_atomically(
    spark, store, strict
):
    df = spark.createDataFrame(
        [(1, "a"), (2, "\\N"), (3, "")], "id bigint, name string"
    )
    report = copy_through_stage(df, store.table("lenient"), chunk_size=2)
    assert (report.method, report.rows_written, report.chunks, report.counts) == (
        "copy",
        3,
        2,
        {"marker_collisions": 1},
    )
    with pytest.raises(PySparkException, match="name may not be null"):
        copy_through_stage(df, strict)
    assert strict.read().count() == 0


@pytest.fixture
def offered(spark):
    """Return input for two five-row loads; the second has a duplicate key in its fourth row."""
    rows = [
        (load_id, n, None, [str(0 if (load_id, n) == (2, 3) else n)])
        for load_id in (1, 2)
        for n in range(5)
    ]
    return spark.createDataFrame(rows, INPUT_COLUMNS["load_rows"])


def test_only_committed_chunks_are_written(store, offered):
    load_chunks_until_error(
        offered, store.table("t"), store.table("outcomes"), ["id"], "id", chunk_size=2
    )
    assert_same_rows(
        store.table("outcomes").read(),
        [(1, 5, 5, 3, None, None), (2, 5, 2, 1, 3, "duplicate")],
    )
    assert_same_rows(
        store.table("t").read().groupBy("load_id", "chunk_no").count(),
        [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 1, 2)],
    )


def test_rejected_loads_are_recorded_with_reason(store, offered):
    assert (
        load_whole_or_not_at_all(
            offered, store.table("t"), store.table("refused"), ["id"], "id"
        ).rows_written
        == 5
    )
    assert_same_rows(store.table("refused").read(), [(2, 5, 3, "duplicate")])


def test_loads_require_columns_and_positive_chunk_size(store, offered):
    with pytest.raises(UsageError):
        project_sequences(offered, [])
    with pytest.raises(UsageError):
        load_chunks_until_error(
            offered,
            store.table("t"),
            store.table("outcomes"),
            ["id"],
            "id",
            chunk_size=0,
        )
