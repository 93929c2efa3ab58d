"""Source-to-target reconciliation: row-level diffs, group totals, missing key ranges and full-table comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_entries,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from rowferry.errors import UsageError
from rowferry.functions.collections import matching_names
from rowferry.functions.numbers import sum_money, deterministic_uniform
from rowferry.operators.columns import align_to_schema, column
from rowferry.operators.ordering import sum_measure, with_preceding_aggregates
from rowferry.workspace import materialise

HALF_CENT_TOLERANCE = 0.005


def compare_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Join two tables that are unique on `keys` and compare the source's non-key columns, except `ignored_cols`.

    Returns one row per key in either table, with the `source` and `target` rows as structs, `changed_columns`, and a
    `verdict` of 'missing' (source only), 'extra' (target only), 'changed' or 'equal'. Comparison is exact and
    null-safe. Columns with a tolerance match if their absolute difference is below it, which is never true for NaN.
    """
    return _compare(source, target, keys, tolerances or {}, "full", ignored_cols)


def compare_sample(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    rate: float,
    seed: int,
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compare rows as in `compare_rows`, for a deterministic random sample of the source keys.

    Sampling depends only on the key, so both tables are filtered before the join and only the sample is shuffled.
    """
    if not 0 <= rate <= 1:
        raise UsageError(f"the sampling rate must lie between 0 and 1, not {rate}")
    is_sampled = (
        deterministic_uniform(
            seed, *(col(key).cast(source.schema[key].dataType) for key in keys)
        )
        < rate
    )
    return _compare(
        source.filter(is_sampled),
        target.filter(is_sampled),
        keys,
        tolerances or {},
        "left",
    )


def compare_totals(
    source: DataFrame, target: DataFrame, group_cols: Sequence[str], amount: str
) -> DataFrame:
    """Compare row counts and `amount` totals (to the cent) per group. Null keys form their own group."""
    sides = {"source": source, "target": target}
    combined_df = DataFrame.unionByName(
        *(
            df.select(*group_cols, amount, lit(side).alias("_side"))
            for side, df in sides.items()
        )
    )
    counts = [count_if(col("_side") == side).alias(f"{side}_rows") for side in sides]
    totals = [
        coalesce(sum_money(when(col("_side") == side, col(amount))), lit(0.0)).alias(
            f"{side}_total"
        )
        for side in sides
    ]
    counts_match = col("source_rows") == col("target_rows")
    totals_match = (
        F.abs(col("source_total") - col("target_total")) < HALF_CENT_TOLERANCE
    )
    return (
        combined_df.groupBy(*group_cols)
        .agg(*counts, *totals)
        .withColumn("agrees", counts_match & totals_match)
    )


def find_missing_ranges(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Find the maximal ranges of consecutive source rows missing from the target, using a unique integer key.

    Returns `first_key`, `last_key`, `missing_rows` and `rows_before`, the source offset to resume from. Uses
    gaps-and-islands grouping: every row in a missing range is preceded by the same number of matched rows.
    """
    flagged_df = materialise(
        source.select(key).join(
            target.select(key, lit(1).alias("_present")), key, "left"
        )
    )
    indexed_df = with_preceding_aggregates(
        flagged_df,
        key,
        {"_offset": sum_measure(lit(1)), "_run": sum_measure(col("_present"))},
    )
    return (
        indexed_df.filter(col("_present").isNull())
        .groupBy("_run")
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            count("*").alias("missing_rows"),
            F.min("_offset").alias("rows_before"),
        )
        .drop("_run")
    )


@dataclass(frozen=True)
class TableComparison:
    source_rows: int
    target_rows: int
    differing_rows: int


def compare_tables(source: DataFrame, target: DataFrame) -> TableComparison:
    """Count total and unmatched rows in both tables, including duplicates. Null matches null and NaN matches NaN.

    Rows are compared by value, including nested fields. Map entry order is ignored.
    """
    normalized_cols = [
        _normalize_maps(column(field.name), field.dataType).alias(f"_{i}")
        for i, field in enumerate(source.schema)
    ]
    aligned_df = align_to_schema(
        target.select(*map(column, source.columns)), source.schema.toNullable()
    )
    combined_df = source.select(*normalized_cols, lit(True).alias("is_source")).union(
        aligned_df.select(*normalized_cols, lit(False))
    )
    counts_df = combined_df.groupBy(*combined_df.columns[:-1]).agg(
        count_if("is_source").alias("source"),
        count_if(~col("is_source")).alias("target"),
    )
    totals_df = counts_df.agg(
        F.sum("source"), F.sum("target"), F.sum(F.abs(col("source") - col("target")))
    )
    return TableComparison(*(total or 0 for total in totals_df.first()))


def _normalize_maps(value: Column, data_type: DataType) -> Column:
    """Recursively convert every map in `value` to a sorted array of its entries."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        return array_sort(
            map_entries(
                transform_values(
                    value, lambda _, item: _normalize_maps(item, data_type.valueType)
                )
            )
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _normalize_maps(item, data_type.elementType)
        )
    fields = (
        _normalize_maps(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*fields))


def _compare(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    how: str,
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    def nest_value_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*(name for name in df.columns if name not in keys)).alias(side),
        )

    def column_differs(name: str) -> Column:
        left = col("source")[name]
        right = col("target")[name]
        if name in tolerances:
            return ~coalesce(
                F.abs(left - right) < tolerances[name], left.isNull() & right.isNull()
            )
        return ~left.eqNullSafe(right)

    diff_conditions = {
        name: column_differs(name)
        for name in source.columns
        if name not in (*keys, *ignored_cols)
    }
    verdict = when(col("target").isNull(), "missing").when(
        col("source").isNull(), "extra"
    )
    for condition in diff_conditions.values():
        verdict = verdict.when(condition, "changed")
    return (
        nest_value_columns(source, "source")
        .join(nest_value_columns(target, "target"), list(keys), how)
        .withColumn("verdict", verdict.otherwise("equal"))
        .withColumn(
            "changed_columns",
            when(col("verdict") == "changed", matching_names(diff_conditions)),
        )
    )
