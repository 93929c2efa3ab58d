"""Define table schemas and align DataFrames to them by column name.

A table schema is a plain `StructType`. NOT NULL maps to field nullability; the primary key, column defaults and text
formats are stored in field metadata.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from rowferry.errors import UsageError
from rowferry.functions.collections import first_matching_name
from rowferry.functions.numbers import nan_to_null


def define_schema(
    columns: StructType | str,
    key: Sequence[str] = (),
    defaults: Mapping[str, Any] | None = None,
    formats: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> StructType:
    """Build a table schema from a `StructType` or from DDL such as `id bigint not null, name string`.

    `formats` maps columns to patterns that text must fully match to be loaded. Key and `required` columns are NOT NULL.
    """
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    rules = {
        "key": dict.fromkeys(key, True),
        "default": defaults or {},
        "format": formats or {},
    }
    require_distinct_columns(schema.names)
    for kind, by_column in rules.items():
        require_known_columns(f"{kind} columns", by_column, schema.names)

    def build_field(field: StructField) -> StructField:
        metadata = {
            kind: by_column[field.name]
            for kind, by_column in rules.items()
            if field.name in by_column
        }
        return StructField(
            field.name,
            field.dataType,
            field.nullable and field.name not in (*key, *required),
            metadata,
        )

    return StructType([build_field(field) for field in schema])


def primary_key(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.metadata.get("key")]


def default_value(field: StructField) -> Column:
    """Return the value to use when a column is missing from the input: its default, or null."""
    return lit(field.metadata.get("default")).cast(field.dataType)


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(names: Iterable[str]) -> Column:
    return reduce(and_, (column(name).isNotNull() for name in names), lit(True))


def require_distinct_columns(names: Sequence[str]) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise UsageError(f"repeated column names: {', '.join(duplicates)}")


def require_known_columns(
    description: str, names: Iterable[str], available: Sequence[str]
) -> None:
    unknown = [name for name in names if name not in available]
    if unknown:
        raise UsageError(
            f"{description} must be among ({', '.join(available)}), unlike {', '.join(unknown)}"
        )


def require_keys(keys: Sequence[str], written: Sequence[str]) -> None:
    if not keys:
        raise UsageError("at least one key column is needed")
    require_known_columns("key columns", keys, written)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match the schema's columns, order and types. Missing columns get their default; unknown ones raise an error."""
    input_cols = df.columns
    require_distinct_columns(input_cols)
    require_known_columns("written columns", input_cols, schema.names)
    exprs = (
        (
            column(field.name).cast(field.dataType)
            if field.name in input_cols
            else default_value(field)
        )
        for field in schema
    )
    return df.select(*(expr.alias(name) for expr, name in zip(exprs, schema.names)))


def cast_to_schema(schema: StructType, df: DataFrame) -> DataFrame:
    """Cast the columns that appear in `schema` to their declared types. Return `df` unchanged if no cast is needed."""
    mismatched_cols = (
        name
        for name, dtype in df.dtypes
        if name in schema.names and dtype != schema[name].dataType.simpleString()
    )
    casts = {name: column(name).cast(schema[name].dataType) for name in mismatched_cols}
    return df.withColumns(casts) if casts else df


def constraint_violation(schema: StructType, input_cols: Sequence[str]) -> Column:
    """Return a row's first NOT NULL violation among `input_cols`, such as 'null region', or null if there is none."""
    required_cols = [
        field.name
        for field in schema
        if not field.nullable and field.name in input_cols
    ]
    return first_matching_name(
        {f"null {name}": column(name).isNull() for name in required_cols}
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to the schema and add checks that fail the write job on a NOT NULL violation."""
    null_checks = {
        field.name: coalesce(
            column(field.name), raise_error(f"{field.name} may not be null")
        )
        for field in schema
        if not field.nullable
    }
    return align_to_schema(df, schema).withColumns(null_checks)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since NaN means "missing" in pandas but not in databases."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})
