"""Retry policies applied to DataFrames: backoff schedules and retry decisions for failed attempts.

Connections have a `connection_id` and a `retry` struct with the fields of `RETRY_DEFAULTS`. The delay before retry n
is `initial_backoff * multiplier ** (n - 1)`, capped at `max_backoff`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expm1,
    greatest,
    least,
    lit,
    log,
    when,
)

from rowferry.functions.connection_rules import (
    JITTER_MODES,
    RETRY_DEFAULTS,
    with_defaults,
)
from rowferry.functions.numbers import deterministic_uniform
from rowferry.operators.sizing import explode_range
from rowferry.operators.skew import skew_safe_join

# Cumulative delays may exceed the time limit by this much, to allow for floating-point error.
_TOLERANCE_SECONDS = 1e-9


def get_valid_policies(connections_df: DataFrame) -> DataFrame:
    """Return the retry settings as columns, with defaults applied, for each connection with a valid policy."""
    initial_backoff, max_backoff, multiplier, max_elapsed = map(
        col, ("initial_backoff", "max_backoff", "multiplier", "max_elapsed")
    )
    is_finite = (
        greatest(initial_backoff, max_backoff, multiplier, max_elapsed) < math.inf
    )
    in_range = (
        (col("max_attempts") >= 1)
        & (initial_backoff > 0)
        & (initial_backoff <= max_backoff)
        & (multiplier >= 1)
        & (max_elapsed >= 0)
    )
    return (
        connections_df.withColumns(with_defaults(col("retry"), RETRY_DEFAULTS))
        .select("connection_id", *RETRY_DEFAULTS)
        .filter(is_finite & in_range & col("jitter").isin(*JITTER_MODES))
    )


def build_retry_schedules(connections_df: DataFrame) -> DataFrame:
    """Return `retry_no`, `delay_seconds` and `waited_seconds` for every retry a valid policy allows, without jitter.

    The cumulative delay is a geometric series followed by constant delays of `max_backoff`, so each row is computed
    independently and retries far beyond the time limit are never generated.
    """
    initial_backoff, max_backoff, multiplier, max_elapsed = map(
        col, ("initial_backoff", "max_backoff", "multiplier", "max_elapsed")
    )
    retry_no = col("retry_no")
    waits_below_cap = col("_waits_below_cap")
    waits_below_cap_expr = when(
        multiplier > 1,
        ceil((log(max_backoff) - log(initial_backoff)) / log(multiplier)),
    ).otherwise(math.inf)
    policies_df = (
        get_valid_policies(connections_df)
        .filter(col("max_attempts") > 1)
        .withColumn("_waits_below_cap", waits_below_cap_expr)
    )

    time_limit = max_elapsed + _TOLERANCE_SECONDS
    max_retries_by_time = when(
        max_elapsed > 0,
        least(time_limit / initial_backoff, waits_below_cap + time_limit / max_backoff)
        + 1,
    )
    max_retries = least(col("max_attempts") - 1, max_retries_by_time).cast("bigint")

    uncapped_retries = least(retry_no, waits_below_cap)
    # Use expm1 to avoid catastrophic cancellation when the multiplier is close to 1.
    growth_minus_one = when(
        multiplier > 1.001, F.pow(multiplier, uncapped_retries) - 1
    ).otherwise(expm1(uncapped_retries * log(multiplier)))
    cumulative_delay = initial_backoff * when(
        multiplier > 1, growth_minus_one / (multiplier - 1)
    ).otherwise(uncapped_retries) + max_backoff * (retry_no - uncapped_retries)
    return (
        explode_range(
            policies_df, "retry_no", lit(1), max_retries, identity="connection_id"
        )
        .withColumns(
            {"delay_seconds": _backoff(retry_no), "waited_seconds": cumulative_delay}
        )
        .filter(~_exceeds_max_elapsed(col("waited_seconds")))
        .select(
            "connection_id", retry_no.cast("int"), "delay_seconds", "waited_seconds"
        )
    )


def with_policy(attempts_df: DataFrame, connections_df: DataFrame) -> DataFrame:
    """Join each failed attempt to its connection's policy and add `ceiling_seconds`, the next delay without jitter.

    Attempts with the same `error_id` are exact duplicates and are counted once. Unknown connections and invalid
    policies fall back to the defaults for every setting.
    """
    joined_df = skew_safe_join(
        attempts_df.distinct(),
        get_valid_policies(connections_df),
        ["connection_id"],
        "error_id",
        census=attempts_df,
    )
    filled_df = joined_df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in RETRY_DEFAULTS.items()}
    )
    return filled_df.withColumn(
        "ceiling_seconds", _backoff(greatest("attempt", lit(1)))
    )


def with_jittered_delay(
    attempts_df: DataFrame, connections_df: DataFrame, seed: int
) -> DataFrame:
    """Add `delay_seconds`. Full jitter samples it uniformly up to `ceiling_seconds` to avoid synchronized retries."""
    jitter_factor = when(
        col("jitter") == "full", deterministic_uniform(seed, "error_id")
    ).otherwise(1.0)
    return with_policy(attempts_df, connections_df).withColumn(
        "delay_seconds", col("ceiling_seconds") * jitter_factor
    )


def with_decision(classified_df: DataFrame, connections_df: DataFrame) -> DataFrame:
    """Add a `decision` for each classified attempt and, if it is 'retry', the `delay_seconds` without jitter."""
    delay = col("ceiling_seconds")
    decision = (
        when(~col("retryable"), "permanent")
        .when(col("attempt") >= col("max_attempts"), "attempts_spent")
        .when(_exceeds_max_elapsed(col("elapsed_ms") / 1000 + delay), "time_spent")
        .otherwise("retry")
    )
    decisions_df = with_policy(classified_df, connections_df).withColumn(
        "decision", decision
    )
    return decisions_df.withColumn(
        "delay_seconds", when(col("decision") == "retry", delay)
    )


def _backoff(retry_no: Column) -> Column:
    return least(
        "max_backoff", col("initial_backoff") * F.pow("multiplier", retry_no - 1)
    )


def _exceeds_max_elapsed(seconds: Column) -> Column:
    return (col("max_elapsed") != 0) & (
        seconds - col("max_elapsed") > _TOLERANCE_SECONDS
    )
