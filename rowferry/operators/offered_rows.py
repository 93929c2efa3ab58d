"""Project and validate the input rows of a bulk load.

Input rows have a `load_id` and a `row_no` that orders them within their load. A row is a mapping if its list of
`named_values` pairs is not null, and otherwise a sequence of `positional_values`. The data may be heavily skewed
towards one load, so per-load results use partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from rowferry.errors import UsageError
from rowferry.functions.collections import first_matching_name, has_name, get_last_value
from rowferry.operators.columns import all_not_null, require_distinct_columns
from rowferry.operators.skew import skew_safe_join
from rowferry.workspace import materialise


def project_mappings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project mapping rows onto `columns`, ignoring extra names. `missing` lists absent columns, or is null if none."""
    _require_columns(columns)
    values = [get_last_value(col("named_values"), name).alias(name) for name in columns]
    return df.filter(_is_mapping()).select(
        "load_id", "row_no", *values, _missing_columns(columns).alias("missing")
    )


def project_sequences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project sequence rows onto `columns`. A row with the wrong `width` is not `valid` and its values are all null."""
    _require_columns(columns)
    is_valid = _width() == len(columns)
    values = [
        when(is_valid, get("positional_values", index)).alias(name)
        for index, name in enumerate(columns)
    ]
    return df.filter(~_is_mapping()).select(
        "load_id", "row_no", _width().alias("width"), is_valid.alias("valid"), *values
    )


def infer_columns(df: DataFrame) -> DataFrame:
    """Infer each load's columns from its first row, and count non-conforming rows and extra column names."""
    names, columns = col("names"), col("columns")
    row_schemas = materialise(
        df.groupBy("load_id", col("named_values.name").alias("names"))
        .agg(count("*").alias("rows"), F.min("row_no").alias("row_no"))
        .withColumn("names", array_distinct(array_compact(names)))
    )
    inferred_schemas = row_schemas.groupBy("load_id").agg(
        min_by(names, "row_no").alias("columns")
    )
    joined = skew_safe_join(row_schemas, inferred_schemas, ["load_id"], "row_no")

    is_bad = names.isNull() | (array_size(array_except(columns, names)) > 0)
    bad_row_stats = joined.groupBy("load_id", "columns").agg(
        F.sum(when(is_bad, col("rows")).otherwise(0)).alias("bad_rows"),
        F.min(when(is_bad, col("row_no"))).alias("first_bad_row_no"),
    )
    extra_names = joined.select(
        "load_id", explode(array_except(names, columns)).alias("name")
    )
    ignored_counts = extra_names.groupBy("load_id").agg(
        count_distinct("name").alias("ignored_names")
    )

    has_columns = array_size(columns) > 0
    verdict = (
        when(columns.isNull(), "columns_required")
        .when(~has_columns, "empty_first_row")
        .when(col("bad_rows") > 0, "bad_rows")
        .otherwise("ok")
    )
    return bad_row_stats.join(ignored_counts, "load_id", "left").select(
        "load_id",
        verdict.alias("verdict"),
        when(has_columns, array_join(columns, ",")).alias("column_names"),
        when(has_columns, col("bad_rows")).alias("bad_rows"),
        when(has_columns, col("first_bad_row_no")).alias("first_bad_row_no"),
        when(has_columns, coalesce("ignored_names", lit(0))).alias("ignored_names"),
    )


def validate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project mapping and sequence rows onto `columns`, adding `is_mapping` and any row-level error as `fault`.

    `fault` is 'missing' for a mapping that lacks a column, 'width' for a sequence of the wrong length, and 'null'
    for a null value.
    """
    _require_columns(columns)
    values = [
        when(_is_mapping(), get_last_value(col("named_values"), name))
        .otherwise(get("positional_values", index))
        .alias(name)
        for index, name in enumerate(columns)
    ]
    schema_error = first_matching_name(
        {
            "missing": _missing_columns(columns).isNotNull(),
            "width": ~_is_mapping() & (_width() != len(columns)),
        }
    )
    projected = df.select(
        "load_id",
        "row_no",
        *values,
        _is_mapping().alias("is_mapping"),
        schema_error.alias("fault")
    )
    return projected.withColumn(
        "fault", coalesce("fault", when(~all_not_null(columns), "null"))
    )


def find_first_failures(
    validated: DataFrame, key: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `rows_offered` and the first `failure` (null if none) for each load in the output of `validate_rows`.

    The `failure` struct has the row's `row_no`, its `carry` columns and the first `reason` that applies: 'mixed' (its
    format differs from the load's first row), its row-level `fault`, or 'duplicate' (an earlier row has the same `key`).
    """

    def build_failure(precedence: int, reason: Column) -> Column:
        return struct(
            "row_no",
            lit(precedence).alias("precedence"),
            reason.alias("reason"),
            *carry
        )

    # Spark's window group limit keeps only two rows per key, both before and after the shuffle.
    occurrence = row_number().over(Window.partitionBy("load_id", key).orderBy("row_no"))
    duplicates = validated.withColumn("_occurrence", occurrence).filter(
        col("_occurrence") == 2
    )
    group_stats = validated.groupBy("load_id", "is_mapping", "fault").agg(
        count("*").alias("rows"),
        *(min_by(name, "row_no").alias(name) for name in ("row_no", *carry))
    )
    first_mapping, first_sequence = (
        F.min(when(col("is_mapping") == is_mapping, build_failure(0, lit("mixed"))))
        for is_mapping in (True, False)
    )
    mixed_failure = when(
        first_mapping.isNotNull() & first_sequence.isNotNull(),
        greatest(first_mapping, first_sequence),
    )
    row_failure = F.min(when(col("fault").isNotNull(), build_failure(1, col("fault"))))
    return (
        group_stats.groupBy("load_id")
        .agg(
            F.sum("rows").alias("rows"),
            least(mixed_failure, row_failure).alias("failure"),
        )
        .union(duplicates.select("load_id", lit(0), build_failure(2, lit("duplicate"))))
        .groupBy("load_id")
        .agg(F.sum("rows").alias("rows_offered"), F.min("failure").alias("failure"))
    )


def _require_columns(columns: Sequence[str]) -> None:
    if not columns:
        raise UsageError("rows can only be loaded under a declared list of columns")
    require_distinct_columns(columns)


def _is_mapping() -> Column:
    return col("named_values").isNotNull()


def _width() -> Column:
    return coalesce(array_size("positional_values"), lit(0))


def _missing_columns(columns: Sequence[str]) -> Column:
    missing_names = concat_ws(
        ",", *(when(~has_name(col("named_values"), name), name) for name in columns)
    )
    return nullif(missing_names, lit(""))
