"""Compute row numbers and running aggregates without moving a whole table or group into a single partition."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from rowferry.operators.sizing import is_broadcastable, broadcast_if_small
from rowferry.workspace import materialise

# Block widths in bits, from the finest level up. A window spans at most 2**width distinct keys, and the top-level
# window spans the key's remaining high-order bits.
ID_BLOCK_BITS = (12, 16, 18)
COUNTER_BLOCK_BITS = (12,)
TIMESTAMP_BLOCK_BITS = (24,)


@dataclass(frozen=True)
class Measure:
    """An associative aggregate over `value`; `combine` merges two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_measure(value: Column) -> Measure:
    return Measure(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def min_measure(value: Column) -> Measure:
    return Measure(value, F.min, least)


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Measure],
    within: Sequence[str] = (),
    blocks: Sequence[int] = ID_BLOCK_BITS,
) -> DataFrame:
    """Add each measure, aggregated over the rows in the same `within` group that have a lower `key`.

    `key` must be an integer that is unique within a group, and neither it nor the group columns may be null. Windows
    are partitioned into blocks of adjacent keys, and each block is combined with the aggregate of the preceding
    blocks, which is computed recursively. Window size is therefore bounded by the key's bits, regardless of group size.
    """
    return _with_preceding_aggregates(
        df,
        key,
        measures,
        within,
        blocks[:1] if len(blocks) > 1 and is_broadcastable(df) else blocks,
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
    blocks: Sequence[int] = ID_BLOCK_BITS,
) -> DataFrame:
    """Add cumulative sums that include the current row, treating nulls as 0. See `with_preceding_aggregates`."""
    measures = {name: sum_measure(value) for name, value in totals.items()}
    preceding_totals = with_preceding_aggregates(df, key, measures, within, blocks)
    return preceding_totals.withColumns(
        {name: m.combine(col(name), m.value) for name, m in measures.items()}
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number per `within` group, following any total order.

    The `within` columns must be non-null. A single range-partitioned sort spreads large groups across tasks.
    """
    return number_rows_in_read_order(
        df.orderBy(*within, *order_by), spark_partition_id(), within
    )


def number_rows_in_read_order(
    df: DataFrame, split_id: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add `position` to rows that are already ordered within each split, such as a partition or a file.

    The rows are materialised before counting because Spark may partition them differently on recomputation.
    """
    materialised = materialise(
        df.withColumns({"_piece": split_id, "_serial": monotonically_increasing_id()})
    )
    split_keys = [*within, "_piece"]
    split_sizes = materialised.groupBy(*split_keys).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*within)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = split_sizes.select(
        *split_keys,
        (cumulative_size - col("_size") - col("_first") + 1).alias("_shift"),
    )
    joined = materialised.join(
        offsets if is_broadcastable(offsets) else broadcast_if_small(offsets),
        split_keys,
    )
    return joined.withColumn("position", col("_serial") + col("_shift")).drop(
        "_piece", "_serial", "_shift"
    )


def _with_preceding_aggregates(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Measure],
    within: Sequence[str],
    blocks: Sequence[int],
) -> DataFrame:
    block_key = f"_block{len(blocks)}"
    partition_keys = [*within, block_key] if blocks else list(within)
    prior_block_aggregates = dict.fromkeys(measures, lit(None))
    result = df
    if blocks:
        result = df.withColumn(
            block_key, shiftright(col(key).cast("bigint"), blocks[0])
        )
        partials = result.groupBy(*partition_keys).agg(
            *(m.aggregate(m.value).alias(name) for name, m in measures.items())
        )
        block_measures = {
            f"{block_key}_{name}": replace(m, value=col(name))
            for name, m in measures.items()
        }
        result = result.join(
            _with_preceding_aggregates(
                partials, block_key, block_measures, within, blocks[1:]
            ).drop(*measures),
            partition_keys,
            "left",
        )
        prior_block_aggregates = {name: col(f"{block_key}_{name}") for name in measures}

    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregate_columns = [
        m.combine(
            prior_block_aggregates[name], m.aggregate(m.value).over(preceding_window)
        ).alias(name)
        for name, m in measures.items()
    ]
    return result.select(*df.columns, *aggregate_columns)
