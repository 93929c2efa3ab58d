"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rowferry.operators.sizing import (
    target_parallelism,
    is_broadcastable,
    coalesce_to_cores,
)

# A join key is hot if it accounts for at least this fraction of rows, so there are at most 1,000 hot keys.
_HOT_KEY_THRESHOLD = 0.001
# Salts are hash-partitioned, so an even distribution needs many salts per partition.
_SALTS_PER_PARTITION = 32


def find_frequent_keys(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Find the non-null keys estimated to account for at least `min_share` of the rows with a non-null key.

    Returns `key_value`, `estimated_rows` and `share`. Runs in a single pass using a fixed-size mergeable sketch.
    The estimation error is less than a fifth of `min_share`.
    """
    max_keys = int(1 / min_share) + 1
    top_k = call_function("approx_top_k", col("key"), lit(max_keys), lit(20 * max_keys))
    return (
        coalesce_to_cores(df.select(key.alias("key")))
        .filter(col("key").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(inline("top"), "total")
        .selectExpr(
            "item AS key_value", "count AS estimated_rows", "count / total AS share"
        )
        .filter(col("share") >= min_share)
    )


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    identity: str,
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup `table` that is unique on `keys`, handling skew from hot keys, including null.

    If either side is within the session's broadcast threshold, a plain join is safe from skew. Otherwise each hot
    key gets salt buckets in proportion to its frequency, and its lookup row is replicated to every bucket. Salts are
    hashes of `identity`, a column that distinguishes rows, so they are deterministic across task retries.

    Hot key detection takes one pass over `df`. Pass `census` to use a cheaper DataFrame with a similar key
    distribution instead, such as the scan that `df` is derived from.
    """
    if is_broadcastable(table) or is_broadcastable(df):
        return df.join(table, list(keys), how)

    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    total_salts = _SALTS_PER_PARTITION * target_parallelism(df)
    hot_keys_df = find_frequent_keys(
        df if census is None else census, key_hash, _HOT_KEY_THRESHOLD
    )
    salt_counts = {
        row.key_value: math.ceil(row.share * total_salts)
        for row in hot_keys_df.collect()
    }
    if not salt_counts:
        return df.join(table, list(keys), how)

    salt_count_map = expr(
        f"map({', '.join(f'{hash_value}L, {count}' for hash_value, count in salt_counts.items())})"
    )
    num_salts = when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(identity), num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
