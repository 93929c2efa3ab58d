"""Triage failed database calls: identify retryable errors, compute backoff delays and cluster unmatched errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowferry.jobs.training import train_and_score
from rowferry.operators.error_families import cluster_errors
from rowferry.operators.learning import RecoveryModel
from rowferry.operators.retries import (
    build_retry_schedules,
    with_decision,
    with_jittered_delay,
)
from rowferry.operators.triage import classify, rule_scorecard
from rowferry.plans.run import JobRun, read_input, read_inputs

CLASSIFIED_ERRORS_SQL = """
WITH errors AS (
    SELECT DISTINCT * REPLACE (
        CASE lower(backend) WHEN 'postgresql' THEN 'postgres' WHEN 'mariadb' THEN 'mysql' WHEN 'azure_blob' THEN 'adls'
            ELSE lower(backend) END AS backend)
    FROM driver_errors),
tests AS (
    SELECT error_id, rule_id, comparison, lower(token) AS token,
        lower(CASE tested_field WHEN 'error_type' THEN error_type WHEN 'error_code' THEN error_code
            WHEN 'sql_state' THEN sql_state WHEN 'text' THEN concat(error_type, ': ', message) END) AS tested
    FROM errors e JOIN error_rules r ON r.backend IS NULL OR lower(r.backend) = e.backend),
verdicts AS (
    SELECT error_id, min(rule_id) AS rule_id FROM tests
    WHERE CASE comparison WHEN 'equals' THEN tested = token WHEN 'prefix' THEN starts_with(tested, token)
        WHEN 'contains' THEN contains(tested, token) END
    GROUP BY 1)
SELECT e.*, rule_id, coalesce(stage, 'unknown') AS stage, coalesce(retryable, false) AS retryable
FROM errors e LEFT JOIN verdicts USING (error_id) LEFT JOIN error_rules USING (rule_id)"""
_VALID_POLICIES = """
policies AS (
    FROM (
        SELECT connection_id, coalesce(retry.max_attempts, 3) AS max_attempts,
            coalesce(retry.initial_backoff, 0.2) AS initial_backoff, coalesce(retry.max_backoff, 10) AS max_backoff,
            coalesce(retry.multiplier, 2) AS multiplier, coalesce(retry.max_elapsed, 60) AS max_elapsed,
            coalesce(retry.jitter, 'full') AS jitter
        FROM connection_records)
    WHERE isfinite(initial_backoff) AND isfinite(max_backoff) AND isfinite(multiplier) AND isfinite(max_elapsed)
        AND max_attempts >= 1 AND initial_backoff > 0 AND initial_backoff <= max_backoff AND multiplier >= 1
        AND max_elapsed >= 0 AND jitter IN ('full', 'none'))"""


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged error as retryable or not using the first matching rule."""
    return _read_classified_errors(
        spark, data_dir, "backend", "rule_id", "stage", "retryable"
    ).distinct()


CLASSIFY_ERRORS_SQL = f"SELECT error_id, backend, rule_id, stage, retryable FROM ({CLASSIFIED_ERRORS_SQL})"


def classify_errors_default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged error as retryable or not using the built-in rules for all backends."""
    classified_df = classify(read_input(spark, data_dir, "driver_errors"))
    return classified_df.select(
        "error_id", "backend", "rule_id", "stage", "retryable"
    ).distinct()


def error_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate retry rules, flagging those that are unused or contradicted by observed retry outcomes."""
    classified_df = _read_classified_errors(
        spark, data_dir, "rule_id", "retryable", "recovered"
    ).distinct()
    return rule_scorecard(classified_df, read_input(spark, data_dir, "error_rules"))


ERROR_RULE_SCORECARD_SQL = f"""
SELECT r.rule_id, r.stage, r.retryable, count(error_id) AS errors, count(recovered) AS labelled,
    count(*) FILTER (recovered = r.retryable) AS borne_out,
    CASE WHEN errors = 0 THEN 'unused' WHEN labelled = 0 THEN 'untested'
        WHEN borne_out / labelled < 0.5 THEN 'contradicted' ELSE 'sound' END AS finding
FROM error_rules r LEFT JOIN ({CLASSIFIED_ERRORS_SQL}) c ON c.rule_id = r.rule_id GROUP BY 1, 2, 3"""


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's backoff schedule within its retry policy's attempt and time limits."""
    return build_retry_schedules(read_input(spark, data_dir, "connection_records"))


RETRY_SCHEDULE_SQL = f"""
WITH {_VALID_POLICIES},
waits AS (
    SELECT *, least(max_backoff, initial_backoff * multiplier ** (retry_no - 1)) AS delay_seconds
    FROM (SELECT *, unnest(range(1, max_attempts))::INTEGER AS retry_no FROM policies))
SELECT connection_id, retry_no, delay_seconds,
    sum(delay_seconds) OVER (PARTITION BY connection_id ORDER BY retry_no) AS waited_seconds
FROM waits QUALIFY max_elapsed = 0 OR waited_seconds - max_elapsed <= 1e-9"""


def retry_jitter_delays(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Compute a jittered delay for each failed attempt so clients don't retry simultaneously after an outage."""
    attempts_df = read_input(spark, data_dir, "driver_errors").select(
        "error_id", "connection_id", "attempt"
    )
    delays_df = with_jittered_delay(
        attempts_df, read_input(spark, data_dir, "connection_records"), seed
    )
    return delays_df.select("error_id", "jitter", "ceiling_seconds", "delay_seconds")


def retry_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to retry each failed attempt under its connection's policy, giving the reason if not."""
    attempts_df = _read_classified_errors(
        spark, data_dir, "connection_id", "attempt", "elapsed_ms", "retryable"
    )
    decisions_df = with_decision(
        attempts_df, read_input(spark, data_dir, "connection_records")
    )
    return decisions_df.select("error_id", "decision", "delay_seconds")


RETRY_DECISIONS_SQL = f"""
WITH {_VALID_POLICIES},
attempts AS (
    SELECT *, coalesce(max_elapsed, 60) AS time_limit, least(coalesce(max_backoff, 10),
        coalesce(initial_backoff, 0.2) * coalesce(multiplier, 2) ** greatest(0, attempt::BIGINT - 1)) AS wait
    FROM ({CLASSIFIED_ERRORS_SQL}) LEFT JOIN policies USING (connection_id))
SELECT error_id,
    CASE WHEN NOT retryable THEN 'permanent' WHEN attempt >= coalesce(max_attempts, 3) THEN 'attempts_spent'
        WHEN time_limit <> 0 AND elapsed_ms / 1000 + wait - time_limit > 1e-9 THEN 'time_spent'
        ELSE 'retry' END AS decision,
    CASE WHEN decision = 'retry' THEN wait END AS delay_seconds
FROM attempts"""


def learn_error_recovery(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-02-01"
) -> DataFrame:
    """Train on errors before `cutoff` and predict the probability of a successful retry for each later error."""
    run = JobRun(spark, data_dir)
    errors_df = (
        run.read("driver_errors")
        .drop("statement_id", "connection_id", "attempt", "elapsed_ms")
        .distinct()
    )
    is_before_cutoff = col("occurred_at") < lit(cutoff).cast("timestamp_ntz")
    train_df = errors_df.filter(is_before_cutoff)
    test_df = errors_df.filter(~is_before_cutoff)
    scored_df = train_and_score(
        RecoveryModel, train_df, test_df, run.path("model"), ["error_id"]
    )
    return scored_df.select(
        "error_id",
        "recovery_chance",
        (col("recovery_chance") >= 0.5).alias("retry_advised"),
    )


def learn_error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster errors that match no rule by message similarity, and suggest a rule for each cluster."""
    classified_df = _read_classified_errors(
        spark, data_dir, "rule_id", "error_type", "message", "recovered"
    )
    return cluster_errors(classified_df.filter(col("rule_id").isNull()).distinct())


def _read_classified_errors(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    errors_df, rules_df = read_inputs(spark, data_dir, "driver_errors", "error_rules")
    return classify(errors_df, rules_df).select("error_id", *columns)
