"""Audits of a statement log: SQL built by string formatting, and the literals that were bound.

A logged statement has `statement_id`, `connection_id`, `sql_text`, `params` and `started_at`. Rows with the same
id are copies; they are reduced to a verdict before they are made distinct, so the texts are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode, when

from rowferry.functions.sql_text import (
    DEFAULT_GUARD_MODE,
    guard_action,
    guard_reason,
    parse_typed_literal,
)
from rowferry.operators.skew import skew_safe_join


def audit_statements(statements: DataFrame, connections: DataFrame) -> DataFrame:
    """Return each statement with its connection's `guard_mode`, the `reason` it is flagged, and the guard `action`."""
    flag_reason = guard_reason(col("sql_text"), array_size("params") > 0)
    classified_df = statements.select(
        "statement_id", "connection_id", flag_reason.alias("reason")
    ).distinct()
    modes_df = connections.select("connection_id", "sql_guard")
    joined_df = skew_safe_join(
        classified_df, modes_df, ["connection_id"], "statement_id", census=statements
    )
    mode = coalesce("sql_guard", lit(DEFAULT_GUARD_MODE))
    reason = when(mode != "off", col("reason"))
    return joined_df.select(
        "statement_id",
        mode.alias("guard_mode"),
        reason.alias("reason"),
        guard_action(reason, mode).alias("action"),
    )


def parse_bound_parameters(statements: DataFrame) -> DataFrame:
    """Return one row per statement parameter: its 1-based `position`, and type and value from `parse_typed_literal`."""
    params_df = (
        statements.filter(array_size("params") > 0)
        .select("statement_id", "params")
        .distinct()
    )
    literals_df = params_df.select(
        "statement_id", posexplode("params").alias("index", "literal")
    )
    parsed_cols = [
        value.alias(name) for name, value in parse_typed_literal(col("literal")).items()
    ]
    return literals_df.select(
        "statement_id", (col("index") + 1).alias("position"), *parsed_cols
    )
