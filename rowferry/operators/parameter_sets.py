"""Apply a statement for every row of a parameter table, using joins instead of a loop.

Both sides are aggregated per key before joining, which avoids a many-to-many join between parameter sets and rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, min_by, struct

from rowferry.functions.numbers import epoch_micros
from rowferry.operators.columns import all_not_null
from rowferry.operators.ordering import (
    TIMESTAMP_BLOCK_BITS,
    min_measure,
    with_preceding_aggregates,
)
from rowferry.operators.skew import skew_safe_join
from rowferry.operators.upsert import (
    get_latest_per_key,
    overwrite_columns,
    resolve_upsert_columns,
)
from rowferry.workspace import materialise


def lookup_many(
    sets: DataFrame, table: DataFrame, keys: Sequence[str], set_id: str, rank: Column
) -> DataFrame:
    """Return each distinct parameter set with its number of `matches` and the lowest-`rank` match as the struct `first`."""
    matches_per_key = (
        table.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("matches"),
            min_by(
                struct(*(name for name in table.columns if name not in keys)), rank
            ).alias("first"),
        )
    )
    joined = skew_safe_join(sets.distinct(), matches_per_key, keys, set_id, census=sets)
    return joined.withColumn("matches", coalesce("matches", lit(0)))


def update_many(
    target: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str,
) -> DataFrame:
    """Return the target after applying `UPDATE ... SET <the sets' other columns> WHERE <keys match>` per set, in order.

    The `count_as` column holds the number of parameter sets that matched each row.
    """
    _, update_columns = resolve_upsert_columns(
        target.columns, sets.columns, keys, order_by, None
    )
    latest_sets = get_latest_per_key(
        sets.filter(all_not_null(keys)), keys, order_by, _sets=count("*")
    )
    joined = target.join(
        latest_sets.select(*keys, struct(*update_columns).alias("_new"), "_sets"),
        list(keys),
        "left",
    )
    updated_rows = overwrite_columns(joined, "_new", update_columns).select(
        *target.columns, "_sets"
    )
    return updated_rows.withColumn(count_as, coalesce("_sets", lit(0))).drop("_sets")


def delete_older(
    target: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    time: str,
    cutoff: str,
    row_id: str,
) -> DataFrame:
    """Return the target after applying `DELETE ... WHERE <keys match> AND time < cutoff` for every parameter set."""
    return (
        _flag_older_rows(target, sets, keys, time, cutoff, row_id)
        .filter(~col("_older"))
        .select(*target.columns)
    )


def older_rows(
    target: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    time: str,
    cutoff: str,
    row_id: str,
) -> DataFrame:
    """Return the rows that `delete_older` removes."""
    return (
        _flag_older_rows(target, sets, keys, time, cutoff, row_id)
        .filter("_older")
        .select(*target.columns)
    )


def count_deletions_per_set(
    target: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    time: str,
    cutoff: str,
    set_id: str,
    row_id: str,
) -> DataFrame:
    """Count the rows that `delete_older` removes per parameter set, as `rows_deleted`, when sets run in `set_id` order.

    A row is attributed to the lowest `set_id` with a later cutoff. To find it, rows and sets are merged into one
    timeline per key, latest first, with a running minimum of `set_id`. All rows older than the cutoff of their key's
    lowest `set_id` are attributed to that set, so they are collapsed into a single timeline entry.
    """
    has_keys, age = all_not_null(keys), col("_age")
    cutoffs = sets.filter(has_keys & col(cutoff).isNotNull()).select(
        *keys,
        (-epoch_micros(col(cutoff))).alias("_age"),
        col(set_id).alias("_set"),
        lit(0).alias("_rows")
    )
    first_set_cutoffs = cutoffs.groupBy(*keys).agg(
        min_by(age, "_set").alias("_lowest_age")
    )
    candidate_rows = skew_safe_join(
        target.filter(has_keys & col(time).isNotNull()),
        first_set_cutoffs,
        keys,
        row_id,
        "inner",
    )
    row_events = candidate_rows.select(
        *keys,
        least(-epoch_micros(col(time)), col("_lowest_age") + 1),
        lit(None),
        lit(1)
    )
    timeline = (
        cutoffs.union(row_events)
        .groupBy(*keys, age)
        .agg(F.min("_set").alias("_set"), F.sum("_rows").alias("_rows"))
    )
    attributed = with_preceding_aggregates(
        materialise(timeline),
        "_age",
        {set_id: min_measure(col("_set"))},
        keys,
        TIMESTAMP_BLOCK_BITS,
    )
    deletion_counts = attributed.filter(col(set_id).isNotNull()).select(set_id, "_rows")
    zero_counts = sets.select(set_id, lit(0).alias("_rows"))
    return (
        deletion_counts.unionByName(zero_counts)
        .groupBy(set_id)
        .agg(F.sum("_rows").alias("rows_deleted"))
    )


def _flag_older_rows(
    target: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    time: str,
    cutoff: str,
    row_id: str,
) -> DataFrame:
    latest_cutoffs = (
        sets.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.max(cutoff).alias("_cutoff"))
    )
    is_older = coalesce(col(time) < col("_cutoff"), lit(False))
    return skew_safe_join(target, latest_cutoffs, keys, row_id).withColumn(
        "_older", is_older
    )
