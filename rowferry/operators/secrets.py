"""Redaction of each deployment's secrets from its logs and records, and reporting on secret usage.

Secret values only move between executors as column data. They are never collected to the driver, written to shared
storage or embedded in a query plan, so they cannot leak into these jobs' logs or error messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from rowferry.functions.masking import (
    MASK,
    contains_secret,
    mask_inline_secret,
    is_inline_secret,
    is_sensitive_name,
    mask_secrets,
    sort_secrets_longest_first,
)
from rowferry.functions.sql_text import abbreviate_sql
from rowferry.operators.skew import skew_safe_join

SNIPPET_WIDTH = 160


def redact_log(
    log_df: DataFrame,
    row_id: str,
    text: str,
    connections_df: DataFrame,
    deployments_df: DataFrame,
) -> DataFrame:
    """Mask the owning deployment's secrets in each distinct log row's `text`, and flag changed rows as `redacted`."""
    joined_df = _with_secrets(log_df, row_id, text, connections_df, deployments_df)
    masked_df = joined_df.withColumn(
        "_masked", mask_secrets(col(text), col("_secrets"))
    )
    return masked_df.select(
        row_id,
        col("_masked").alias(text),
        (~col(text).eqNullSafe(col("_masked"))).alias("redacted"),
    )


def statement_snippets(
    statements_df: DataFrame,
    connections_df: DataFrame,
    deployments_df: DataFrame,
    width: int = SNIPPET_WIDTH,
) -> DataFrame:
    """Return a masked one-line `snippet` per distinct statement; `had_secret` flags a secret in its full text."""
    sql_text = col("sql_text")
    secrets = col("_secrets")
    return _with_secrets(
        statements_df, "statement_id", "sql_text", connections_df, deployments_df
    ).select(
        "statement_id",
        mask_secrets(abbreviate_sql(sql_text, width), secrets).alias("snippet"),
        contains_secret(sql_text, secrets).alias("had_secret"),
    )


def redact_settings(connections_df: DataFrame, deployments_df: DataFrame) -> DataFrame:
    """List each connection's secret reference (`position` 0) and options (from 1), with redacted values in `shown`."""
    secret_entry = struct(lit("secret").alias("name"), col("secret").alias("value"))
    settings = concat(array(secret_entry), coalesce("options", array()))
    entries_df = skew_safe_join(
        connections_df,
        _get_deployment_secrets(deployments_df),
        ["deployment_id"],
        "connection_id",
    ).select(
        "connection_id", "_secrets", posexplode(settings).alias("position", "entry")
    )
    name = col("entry.name")
    value = col("entry.value")
    is_option = col("position") > 0
    redacted_value = (
        when(~is_option & is_inline_secret(value), mask_inline_secret(value))
        .when(is_option & is_sensitive_name(name), MASK)
        .otherwise(mask_secrets(value, col("_secrets")))
    )
    return entries_df.select(
        "connection_id", "position", name, redacted_value.alias("shown")
    )


def find_secret_consumers(
    connections_df: DataFrame, statements_df: DataFrame
) -> DataFrame:
    """Count the connections, deployments and statements using each secret `reference`, and report its last use."""
    usage_df = (
        statements_df.select("statement_id", "connection_id", "started_at")
        .distinct()
        .groupBy("connection_id")
        .agg(count("*").alias("statements"), F.max("started_at").alias("last_used_at"))
    )
    return (
        connections_df.filter(col("secret") != "")
        .select(
            "connection_id",
            "deployment_id",
            mask_inline_secret(col("secret")).alias("reference"),
        )
        .join(usage_df, "connection_id", "left")
        .groupBy("reference")
        .agg(
            count("*").alias("connections"),
            count_distinct("deployment_id").alias("deployments"),
            coalesce(F.sum("statements"), lit(0)).alias("statements"),
            F.max("last_used_at").alias("last_used_at"),
            count_if(col("statements").isNull()).alias("idle_connections"),
        )
    )


def _get_deployment_secrets(deployments_df: DataFrame) -> DataFrame:
    return deployments_df.select(
        "deployment_id", sort_secrets_longest_first(col("secrets")).alias("_secrets")
    )


def _with_secrets(
    log_df: DataFrame,
    row_id: str,
    text: str,
    connections_df: DataFrame,
    deployments_df: DataFrame,
) -> DataFrame:
    connection_deployments_df = connections_df.select("connection_id", "deployment_id")
    secrets_df = skew_safe_join(
        connection_deployments_df,
        _get_deployment_secrets(deployments_df),
        ["deployment_id"],
        "connection_id",
        "inner",
    )
    deduplicated_df = log_df.select(row_id, "connection_id", text).distinct()
    return skew_safe_join(
        deduplicated_df,
        secrets_df.select("connection_id", "_secrets"),
        ["connection_id"],
        row_id,
        census=log_df,
    )
