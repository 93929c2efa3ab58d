"""Convert values between Spark and database clients. Lossy conversions fail the job."""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rowferry.errors import LoadError
from rowferry.operators.columns import column, replace_nan_with_null
from rowferry.sources.dialects import Dialect

# These types are transferred natively. All others are transferred as strings and cast by Spark.
_WIRE_TYPES = IntegralType | DoubleType | FloatType | BinaryType
# Detect a nonzero time of day and sub-microsecond precision, respectively.
_TIME_OF_DAY_PATTERN = re.compile(r"[ T][0:.]*[1-9]")
_NANOSECONDS_PATTERN = re.compile(r"\.\d{6}0*[1-9]")
_PYTHON_TO_SPARK_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    bytes: "binary",
    date: "date",
    Decimal: "decimal",
}
_MAX_DECIMAL_PRECISION = 38


def cast_for_binding(df: DataFrame, dialect: Dialect) -> DataFrame:
    """Convert values so that the dialect's client can bind them as query parameters."""
    columns_to_cast = [
        f.name
        for f in df.schema
        if not isinstance(f.dataType, _WIRE_TYPES | BooleanType)
    ]
    string_casts = {
        name: column(name).cast("string")
        for name in columns_to_cast
        if dialect.binds_times_as_text
    }
    return replace_nan_with_null(df).withColumns(string_casts)


def to_wire_schema(schema: StructType) -> StructType:
    """Return the schema used to fetch rows, with strings for types that are not transferred natively."""
    return StructType(
        [
            StructField(
                f.name,
                f.dataType if isinstance(f.dataType, _WIRE_TYPES) else StringType(),
            )
            for f in schema
        ]
    )


def to_record_batch(rows: Sequence[tuple], schema: StructType) -> pa.RecordBatch:
    """Convert fetched rows to an Arrow record batch with the types from `to_wire_schema(schema)`."""
    arrow_schema = to_arrow_schema(to_wire_schema(schema))
    columns = []
    for values, field, arrow_type in zip(zip(*rows), schema, arrow_schema.types):
        if arrow_type == pa.string():
            values = [None if value is None else str(value) for value in values]
            if _would_truncate(filter(None, values), field.dataType):
                raise LoadError(
                    f"{field.name} holds a value that {field.dataType.simpleString()} cannot; read it as text"
                )
        # A safe cast rejects fractional values, whereas building an integer array directly would truncate them.
        columns.append(
            pa.array(values).cast(arrow_type)
            if pa.types.is_integer(arrow_type)
            else pa.array(values, arrow_type)
        )
    return pa.record_batch(columns, schema=arrow_schema)


def describe(values: Sequence) -> set[tuple[str, int, int]]:
    """Return `(Spark type, integer digits, scale)` for each type of non-null value in a column."""
    type_stats = set()
    for python_type in set(map(type, values)) - {type(None)}:
        typed_values = [value for value in values if type(value) is python_type]
        if python_type is int:
            fits_bigint = -(2**63) <= min(typed_values) and max(typed_values) < 2**63
            type_stats.add(
                (
                    "bigint" if fits_bigint else "decimal",
                    len(str(max(map(abs, typed_values)))),
                    0,
                )
            )
        elif python_type is Decimal and all(
            value.is_finite() for value in typed_values
        ):
            scale = max(-value.as_tuple().exponent for value in typed_values)
            type_stats.add(
                (
                    "decimal",
                    max(max(map(Decimal.adjusted, typed_values)) + 1, 0),
                    max(scale, 0),
                )
            )
        elif python_type is datetime:
            type_stats.update(
                ("timestamp" if value.tzinfo else "timestamp_ntz", 0, 0)
                for value in typed_values
            )
        else:
            type_stats.add(
                (
                    (
                        "string"
                        if python_type is Decimal
                        else _PYTHON_TO_SPARK_TYPES.get(python_type, "string")
                    ),
                    0,
                    0,
                )
            )
    return type_stats


def infer_common_type(type_stats: Sequence[tuple[str, int, int]]) -> str:
    """Infer a Spark type that losslessly represents all values summarized by `describe`, falling back to string."""
    type_names = {type_name for type_name, _, _ in type_stats}
    integer_digits, scale = (
        max((entry[index] for entry in type_stats), default=0) for index in (1, 2)
    )
    if "decimal" in type_names:
        fits_decimal = (
            type_names <= {"decimal", "bigint"}
            and integer_digits + scale <= _MAX_DECIMAL_PRECISION
        )
        return (
            f"decimal({_MAX_DECIMAL_PRECISION},{scale})" if fits_decimal else "string"
        )
    if type_names == {"bigint", "double"} and integer_digits <= 15:
        return "double"
    return type_names.pop() if len(type_names) == 1 else "string"


def _would_truncate(values: Iterable[str], data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return any(
            10**data_type.scale % Decimal(value).as_integer_ratio()[1]
            for value in values
        )
    if isinstance(data_type, DateType):
        return any(map(_TIME_OF_DAY_PATTERN.search, values))
    return isinstance(data_type, TimestampType | TimestampNTZType) and any(
        map(_NANOSECONDS_PATTERN.search, values)
    )
