"""Weighted rendezvous hashing: assign each key to its highest-scoring shard (Schindelhauer and Schomaker, 2005).

A score depends only on the key, the shard number and the shard's weight. Adding, removing or reweighting a shard
therefore only moves keys to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from rowferry.errors import UsageError
from rowferry.operators.ordering import number_rows
from rowferry.workspace import materialise, temporary_steps

type Shards = int | Mapping[int, float]


def shard_for_key(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for a key. `shards` is a count of equally weighted shards, or maps shard numbers to weights.

    A shard's expected share of the keys is proportional to its weight. Keys are hashed as strings, so widening their
    type does not reassign them. Null is treated like any other key. Ties go to the higher shard number.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise UsageError("give at least one shard, and only positive, finite weights")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key.cast("string"), shard), 12) + 0.5
        ) / 2**52
        return struct((ln(uniform) / weight).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(
            lit(list(weights)), lit([float(w) for w in weights.values()]), score_shard
        )
    )["shard"]


def assign_shards(df: DataFrame, key: str, shards: Shards, seed: int = 0) -> DataFrame:
    """Return each row as a `record` struct with its `shard` and `slot`, a contiguous 0-based index in key order.

    Null keys sort first within their shard. Rows with the same key, including duplicates, get the same shard and
    adjacent slots in arbitrary order. Slots come from a range-partitioned sort, so a shard need not fit in one task.
    """
    sharded_df = df.select(
        struct("*").alias("record"),
        shard_for_key(col(key), shards, seed).alias("shard"),
        monotonically_increasing_id().alias("row_no"),
    )
    with temporary_steps(df.sparkSession) as keep:
        numbered_df = number_rows(
            materialise(sharded_df), [col("record")[key], "row_no"], within=["shard"]
        )
        return keep(
            numbered_df.select("record", "shard", (col("position") - 1).alias("slot"))
        )


def compute_shard_moves(
    df: DataFrame, key: str, old_shards: Shards, new_shards: Shards, seed: int = 0
) -> DataFrame:
    """Return the rows that resharding moves, as `record`, `from_shard` and `to_shard`. Requires no shuffle."""
    return df.select(
        struct("*").alias("record"),
        shard_for_key(col(key), old_shards, seed).alias("from_shard"),
        shard_for_key(col(key), new_shards, seed).alias("to_shard"),
    ).filter(col("from_shard") != col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
