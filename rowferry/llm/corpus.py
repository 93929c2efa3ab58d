"""Helpers for keying corpus rows and joining findings back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from rowferry.operators.sizing import broadcast_if_small, repartition_if_small

# Spark's minimum file split size. A small corpus leaves cores idle unless it is repartitioned.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key(text_hash: Column | None = None) -> Column:
    """Build a 128-bit join key from the id and text, so different texts stay distinct despite null or duplicate ids."""
    text_hash = xxhash64(text_or_empty()) if text_hash is None else text_hash
    return struct(xxhash64(doc_id()).alias("id"), text_hash.alias("text")).alias(
        "row_key"
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, repartitioning small inputs to use every core."""
    return repartition_if_small(
        docs.select(doc_id(), text_or_empty()), split_bytes=_MIN_SPLIT_BYTES
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    payload_bytes: Column | int = 0,
    how: str = "left",
) -> DataFrame:
    """Join findings to documents on `row_key`, nesting document columns in a `doc` struct to avoid name collisions."""
    nested = docs.select(struct("*").alias("doc"), row_key())
    return nested.join(
        broadcast_if_small(findings, lit(payload_bytes) + 32), "row_key", how
    )


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` appears in `rejected`, preserving all columns."""
    return join_findings(
        docs, rejected.select("row_key").distinct(), how="left_anti"
    ).select("doc.*")


def rewritten(joined: DataFrame, text: Column) -> DataFrame:
    """Flatten the `doc` struct produced by `join_findings`, replacing its text with `text`."""
    return joined.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
