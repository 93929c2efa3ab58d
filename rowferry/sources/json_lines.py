"""Read JSON Lines files with strict schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from rowferry.functions.collections import first_matching_name
from rowferry.functions.csv_text import decode_text
from rowferry.operators.sizing import explode_evenly
from rowferry.sources.record_files import records_before

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def read_lines(objects: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty `line` into a `row` struct, with its `line_no` and its file's `path` and `last_modified`.

    `reason` is null if the line is exactly one JSON object that matches the schema's types and has a value for every
    non-nullable field. Extra fields are ignored. A file that cannot be decoded produces one row with a null `line`.
    """
    line, parsed = col("line"), col("_parsed")
    text = decode_text(
        col("content"),
        col("encoding") if "encoding" in objects.columns else lit("utf-8"),
    )
    passthrough_columns = ["path", "last_modified", records_before(objects)]
    lines_df = explode_evenly(
        objects, split(text, "\n"), ["path", "records_before"], passthrough_columns
    )
    line_no = (col("records_before") + col("item_no")).alias("line_no")

    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the line in an
    # array and check that the second and last element is a sentinel containing the line's own hash.
    wrapped = concat(
        lit("["),
        line,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        xxhash64(line).cast("string"),
        lit("}]"),
    )
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in (*schema.names, _SENTINEL_FIELD)]
    )
    record = get(parsed, 0)
    fully_parsed = (array_size(parsed) == 2) & (
        get(parsed, 1)[_SENTINEL_FIELD].try_cast("bigint") == xxhash64(line)
    )
    error_conditions = {
        "undecodable": line.isNull(),
        "not a JSON object": record.isNull() | ~coalesce(fully_parsed, lit(False)),
    }

    typed_columns = []
    for field in schema:
        value = record[field.name]
        is_null = value.isNull() | is_variant_null(value)
        typed_columns.append(
            when(_has_json_type(value, field), value.try_cast(field.dataType)).alias(
                field.name
            )
        )
        error_conditions[f"bad {field.name}"] = col("row")[field.name].isNull() & (
            ~is_null if field.nullable else lit(True)
        )

    return (
        lines_df.select("path", "last_modified", col("item").alias("line"), line_no)
        .filter(~line.eqNullSafe(""))
        .withColumn(
            "_parsed",
            from_json(wrapped, ArrayType(variant_schema), _STRICT_JSON_OPTIONS),
        )
        .withColumn("row", struct(*typed_columns))
        .withColumn("reason", first_matching_name(error_conditions))
        .drop("_parsed")
    )


def typed_lines(objects: DataFrame, schema: StructType) -> DataFrame:
    """Return the output of `read_lines` in the same format as `csv_objects.typed_records`.

    Each line is treated as a full row, with missing fields set to null.
    """
    return read_lines(objects, schema).select(
        *("path", "last_modified", col("line_no").alias("record_no"), "row"),
        struct(lit(True).alias("_all")).alias("given"),
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("record"),
    )


def _has_json_type(value: Column, field: StructField) -> Column:
    actual_type = schema_of_variant(value)
    if isinstance(field.dataType, IntegralType):
        return actual_type == "BIGINT"
    if isinstance(field.dataType, NumericType):
        return substring_index(actual_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
    return actual_type == (
        "BOOLEAN" if isinstance(field.dataType, BooleanType) else "STRING"
    )
