"""Test model training and error clustering, evaluating predictions on held-out data."""

import math
import statistics
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from rowferry.jobs.training import train_and_score
from rowferry.operators.error_families import cluster_errors
from rowferry.operators.learning import DurationModel, RecoveryModel
from rowferry.plans import failures, load_history
from tests.support import as_tuples, assert_same_rows, get_data_dir, run_sql, table_rows

CUTOFF = datetime(2026, 2, 1)
ERROR_SCHEMA = "error_id bigint, error_type string, message string, recovered boolean"


def test_recovery_model_outperforms_base_rate_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    errors = {row["error_id"]: row for row in table_rows(data_dir, "driver_errors")}
    labelled = [row for row in errors.values() if row["recovered"] is not None]
    base_rate = statistics.mean(
        row["recovered"] for row in labelled if row["occurred_at"] < CUTOFF
    )
    holdout = [row for row in labelled if row["occurred_at"] >= CUTOFF]
    predictions = failures.learn_error_recovery(spark, data_dir).collect()
    probabilities = {row.error_id: row.recovery_chance for row in predictions}
    squared_error = sum(
        (probabilities[row["error_id"]] - row["recovered"]) ** 2 for row in holdout
    )
    assert squared_error <= 0.85 * sum(
        (base_rate - row["recovered"]) ** 2 for row in holdout
    )
    assert sorted(failures.learn_error_recovery(spark, data_dir).collect()) == sorted(
        predictions
    )


def test_duration_model_outperforms_median_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    chunks = {
        (row["run_id"], row["chunk_no"]): row
        for row in table_rows(data_dir, "load_chunks")
        if row["elapsed_ms"] is not None
    }
    median = statistics.median(
        row["elapsed_ms"] for row in chunks.values() if row["logged_at"] < CUTOFF
    )
    holdout = {
        key: math.log1p(row["elapsed_ms"])
        for key, row in chunks.items()
        if row["logged_at"] >= CUTOFF
    }
    predictions = {
        (run, chunk): ms
        for run, chunk, ms in as_tuples(
            load_history.learn_chunk_duration(spark, data_dir)
        )
    }
    absolute_error = sum(
        abs(math.log1p(predictions[key]) - actual) for key, actual in holdout.items()
    )
    assert absolute_error <= 0.7 * sum(
        abs(math.log1p(median) - actual) for actual in holdout.values()
    )


def test_every_holdout_row_has_a_valid_prediction(spark, data_dir):
    scores = failures.learn_error_recovery(spark, data_dir).collect()
    holdout_keys = {
        row["error_id"]
        for row in table_rows(data_dir, "driver_errors")
        if row["occurred_at"] >= CUTOFF
    }
    assert sorted(row.error_id for row in scores) == sorted(holdout_keys)
    assert all(
        0 <= row.recovery_chance <= 1
        and row.retry_advised == (row.recovery_chance >= 0.5)
        for row in scores
    )

    durations = as_tuples(load_history.learn_chunk_duration(spark, data_dir))
    holdout_keys = {
        (row["run_id"], row["chunk_no"])
        for row in table_rows(data_dir, "load_chunks")
        if row["logged_at"] >= CUTOFF
    }
    assert sorted(row[:2] for row in durations) == sorted(holdout_keys)
    assert all(0 <= ms < math.inf for _, _, ms in durations)


def test_predicts_zero_when_training_set_is_empty(spark, data_dirs):
    scores = failures.learn_error_recovery(
        spark, data_dirs["given"], cutoff="2000-01-01"
    ).collect()
    durations = load_history.learn_chunk_duration(
        spark, data_dirs["given"], cutoff="2000-01-01"
    ).collect()
    assert (
        {row.recovery_chance for row in scores}
        == {row.predicted_ms for row in durations}
        == {0.0}
    )


def test_single_training_class_is_predicted_with_probability_one(spark):
    schema = f"{ERROR_SCHEMA}, backend string, error_code string, sql_state string"
    errors_df = spark.createDataFrame(
        [(1, "Lost", None, True, None, None, None)], schema
    )
    assert (
        RecoveryModel.fit(errors_df).predict(errors_df).first().recovery_chance == 1.0
    )


def test_model_save_and_load_preserves_predictions(spark, tmp_path):
    chunks_df = spark.range(1, 200).selectExpr(
        "'t' AS target_table",
        "'copy' AS load_method",
        "int(id * 10) AS chunk_rows",
        "int(id * 30) AS elapsed_ms",
    )
    scored_df = train_and_score(
        DurationModel, chunks_df, chunks_df, str(tmp_path), ["elapsed_ms"]
    )
    assert_same_rows(
        DurationModel.load(spark, str(tmp_path))
        .predict(chunks_df)
        .select("elapsed_ms", "predicted_ms"),
        scored_df,
    )
    assert all(
        row.predicted_ms == pytest.approx(row.elapsed_ms, rel=0.15)
        for row in scored_df.collect()
    )
    assert "model_error" in (tmp_path / "quality.json").read_text()


@pytest.mark.parametrize(
    "job, table, time, label",
    [
        (failures.learn_error_recovery, "driver_errors", "occurred_at", "recovered"),
        (load_history.learn_chunk_duration, "load_chunks", "logged_at", "elapsed_ms"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, data_dirs, tmp_path, job, table, time, label
):
    df = spark.read.parquet(f"{data_dirs['given']}/{table}.parquet")
    is_training_row = col(time) < lit(str(CUTOFF)).cast("timestamp_ntz")
    modified_label = when(is_training_row, col(label)).otherwise(
        lit(1).cast(df.schema[label].dataType)
    )
    df.withColumn(label, modified_label).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, data_dirs["given"]))


def test_similar_messages_are_clustered_together(spark):
    # The messages, and the password in one of them, are made up.
    templates = [
        ("shard of t_{0} is moving to host-{0}.invalid", 20, True),
        ("shard of orders is moving to standby\n  at step {0}", 2, True),
        ("monthly quota is spent, ticket {0} password=made-up-{0}", 9, False),
        ("Warteschlange läuft über ({0})", 5, None),
    ]
    messages = [
        (template.format(i), recovered)
        for template, count, recovered in templates
        for i in range(count)
    ]
    messages.append((None, True))
    errors_df = spark.createDataFrame(
        [(error_id, "Odd", *message) for error_id, message in enumerate(messages)],
        ERROR_SCHEMA,
    )
    assert_same_rows(
        cluster_errors(errors_df).select(
            "family_id", "template", "errors", "suggested_token", "suggested_retryable"
        ),
        [
            (0, "shard of * is moving to *", 22, "is moving to", True),
            (
                22,
                "monthly quota is spent, ticket * *",
                9,
                "monthly quota is spent, ticket",
                False,
            ),
            (31, "warteschlange läuft über *", 5, "warteschlange läuft über", False),
            (36, "odd:", 1, "odd:", True),
        ],
    )


def test_cluster_sizes_sum_to_unclassified_error_count(spark, data_dir):
    unclassified = [
        row
        for row in as_tuples(run_sql(data_dir, failures.CLASSIFY_ERRORS_SQL))
        if row[2] is None
    ]
    assert sum(
        cluster.errors
        for cluster in failures.learn_error_families(spark, data_dir).collect()
    ) == len(unclassified)
