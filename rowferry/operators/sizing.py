"""DataFrame size estimation and partitioning helpers that balance work across tasks."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
)

from rowferry.functions.collections import evaluate_once
from rowferry.workspace import materialise, materialise_measured

_ITEMS_PER_SLICE = 5000
_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
_INPUT_BYTES_PER_PARTITION = 16 * 1024 * 1024
_MAX_VALUE_BYTES = 2**31
# Spark reports an unknown size as Long.MaxValue, which downstream projections then scale.
_UNKNOWN_BYTES = 2**55


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which Spark uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast threshold, and so fits in a single task."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def materialize_with_stats(summary_df: DataFrame) -> DataFrame:
    """Materialize a small result of a large input so that joins see its actual size and can avoid a shuffle."""
    return summary_df if is_broadcastable(summary_df) else materialise(summary_df)


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize and measure one side of a join. Broadcast it up to 32 MiB; otherwise leave it to a shuffle join.

    `payload_bytes` is the per-row size of string and array data. No hint is added if the session disables broadcasts.
    """
    materialized_df, metrics = materialise_measured(
        df, payload=F.sum(lit(payload_bytes).cast("bigint"))
    )
    is_small = (
        metrics["rows"] * len(df.columns) * _BYTES_PER_FIELD + (metrics["payload"] or 0)
        <= _BROADCAST_BYTES
    )
    return (
        broadcast(materialized_df)
        if is_small and _get_sql_conf(df).autoBroadcastJoinThreshold() >= 0
        else materialized_df
    )


def repartition_if_small(
    df: DataFrame, *keys: str, split_bytes: int | None = None
) -> DataFrame:
    """Repartition an input that is too small to give every core a split, before expensive per-row work.

    An input known to be larger is returned unchanged, without a shuffle.
    """
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= _UNKNOWN_BYTES:
        return df.repartition(target_parallelism(df), *keys)
    has_enough_splits = size_bytes >= num_cores * (
        split_bytes or _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df if has_enough_splits else df.repartition(num_cores, *keys)


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for shuffles that AQE cannot tune: the session setting, or fewer if `df` is small."""
    sql_conf = _get_sql_conf(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        sql_conf.numShufflePartitions(),
        max(num_cores, estimated_bytes(df) // _INPUT_BYTES_PER_PARTITION),
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce without a shuffle before a sketch aggregation, since one task must merge every partition's sketch."""
    return df.coalesce(target_parallelism(df))


def explode_evenly(
    df: DataFrame,
    items: Column,
    identity: Sequence[str],
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Explode `items` into `item` and a 1-based `item_no` alongside `keep_cols`; both are null if there are no items.

    Arrays are sliced and distributed across partitions first, so a row holding much of the input, such as a very
    large file, does not skew the work onto a single task.
    """
    start = col("_start")
    items_col = col("_items")
    slice_starts = sequence(
        lit(1), greatest(array_size(items_col), lit(1)), lit(_ITEMS_PER_SLICE)
    )
    slices = transform(
        slice_starts,
        lambda pos: struct(
            pos.alias("_start"),
            F.slice(items_col, pos, _ITEMS_PER_SLICE).alias("_slice"),
        ),
    )
    sliced_df = (
        df.select(*keep_cols, evaluate_once(items).alias("_items"))
        .select("*", inline(slices))
        .drop("_items")
    )
    partitioned_df = repartition_if_small(
        sliced_df, *identity, "_start", split_bytes=_MAX_VALUE_BYTES
    )
    exploded_df = partitioned_df.select(
        "*", posexplode_outer("_slice").alias("_offset", "item")
    )
    return exploded_df.withColumn(
        "item_no", (start + col("_offset")).cast("bigint")
    ).drop("_start", "_slice", "_offset")


def explode_range(
    df: DataFrame,
    output_col: str,
    first: Column,
    last: Column,
    identity: str | None = None,
) -> DataFrame:
    """Repeat each row for every integer `output_col` from `first` to `last`, in slices to bound the array size.

    If `identity` names a row ID column, the slices are also repartitioned to spread very long ranges across tasks.
    """
    start = col("_start")
    sliced_df = df.withColumn(
        "_start", explode(sequence(first, last, lit(_ITEMS_PER_SLICE)))
    )
    partitioned_df = sliced_df.repartition(identity, start) if identity else sliced_df
    return partitioned_df.withColumn(
        output_col, explode(sequence(start, least(start + _ITEMS_PER_SLICE - 1, last)))
    ).drop("_start")


def target_parallelism(df: DataFrame) -> int:
    """Return a task count large enough to keep the whole cluster busy."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        _get_sql_conf(df).numShufflePartitions(),
    )


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
