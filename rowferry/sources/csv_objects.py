"""Read CSV files of mixed dialects as strings, without schema inference.

Each object has `path`, `last_modified`, `content` and its producer's read options: `encoding` (null: UTF-8),
`delimiter` (null: comma), `null_marker` (null: the empty string) and `column_names` (null or empty: the header). It
may also be a slice of a larger file, from `record_files`, with record numbers offset by `records_before`.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

from rowferry.errors import UsageError
from rowferry.functions.collections import (
    evaluate_once,
    first_matching_name,
    last_index_of,
)
from rowferry.functions.csv_text import (
    ENCODINGS,
    decode_text,
    is_delimiter,
    split_fields,
    split_records,
    unquote,
)
from rowferry.operators.columns import default_value
from rowferry.operators.sizing import explode_evenly
from rowferry.sources.record_files import (
    RecordLayout,
    records_before,
    decompress_slices,
)

_NON_LINE_ENDING_PATTERN = r"[^\r\n]|\r(?!\n)"
_NUMBER_PATTERN = r"[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|Infinity)|NaN"


@dataclass(frozen=True)
class CsvOptions:
    """Default read options for files that do not specify their own."""

    encoding: str = "utf-8"
    delimiter: str = ","
    null_marker: str = ""
    column_names: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(self.layout.delimiter) != 1 or self.delimiter in '"\r\n':
            raise UsageError(
                f"the delimiter must be one character that can separate fields, not {self.delimiter!r}"
            )

    @property
    def layout(self) -> RecordLayout:
        return RecordLayout(
            self.encoding, self.delimiter, has_header=not self.column_names
        )

    def fill(self, objects: DataFrame) -> DataFrame:
        """Fill missing or null read option columns with these defaults."""
        encoding_by_codec = {codecs.lookup(name).name: name for name in ENCODINGS}
        defaults = {
            "encoding": lit(
                encoding_by_codec.get(codecs.lookup(self.encoding).name, self.encoding)
            ),
            "delimiter": lit(self.delimiter),
            "null_marker": lit(self.null_marker),
            "column_names": lit(list(self.column_names)).cast("array<string>"),
        }
        return objects.withColumns(
            {
                name: coalesce(name, value) if name in objects.columns else value
                for name, value in defaults.items()
            }
        )


def gunzip(objects: DataFrame) -> DataFrame:
    """Decompress objects into slices. A corrupt or truncated archive yields an undecodable slice with no content."""
    return decompress_slices(CsvOptions().fill(objects), ENCODINGS)


def unreadable_files(objects: DataFrame) -> DataFrame:
    """Return each unreadable file's `path` and `unreadable` reason: 'undecodable', 'bad_delimiter' or 'no_header'."""
    return (
        _decode_content(objects)
        .select("path", "unreadable")
        .filter(col("unreadable").isNotNull())
    )


def read_records(objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, plus one with a null `record_no` for each file that is `unreadable` or has no records.

    Each record has its file's `path` and `last_modified`, a 1-based `record_no`, its raw text as `record`, and
    `surplus_fields`, negative if fields are missing. The `fields` struct holds the requested columns, null where a
    value is missing or equals the null marker; the `given` struct flags which columns are present in the file.
    """
    delimiter, lines, column_names, positions = map(
        col, ("delimiter", "_lines", "_names", "_places")
    )
    header = transform(split_fields(get(lines, 0), delimiter), unquote)
    files_df = (
        _decode_content(objects)
        .withColumn(
            "_lines",
            when(is_delimiter(delimiter), split_records(col("_text"), delimiter)),
        )
        .withColumn(
            "_names", when(_has_declared_names(), col("column_names")).otherwise(header)
        )
        .withColumn(
            "_places",
            struct(
                *(last_index_of(column_names, name).alias(name) for name in columns)
            ),
        )
    )
    file_cols = ("path", "last_modified", "unreadable")
    data_lines = when(_has_declared_names(), lines).otherwise(
        F.slice(lines, 2, array_size(lines))
    )
    dialect_cols = [
        delimiter,
        "null_marker",
        positions,
        array_size(column_names).alias("_width"),
    ]
    records_df = explode_evenly(
        files_df,
        data_lines,
        ["path", "records_before"],
        [*file_cols, records_before(objects), *dialect_cols],
    )

    def extract_field(name: str) -> Column:
        return nullif(unquote(get("_fields", positions[name])), "null_marker").alias(
            name
        )

    return records_df.withColumn(
        "_fields", split_fields(col("item"), delimiter)
    ).select(
        *file_cols,
        (col("records_before") + col("item_no")).alias("record_no"),
        col("item").alias("record"),
        (array_size("_fields") - col("_width")).alias("surplus_fields"),
        struct(*map(extract_field, columns)).alias("fields"),
        struct(*(positions[name].isNotNull().alias(name) for name in columns)).alias(
            "given"
        ),
    )


def validate_files(objects: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each file's `verdict`, `missing_columns` and record counts: total, too few fields and too many fields."""
    missing_columns = concat_ws(
        ",", *(when(~col("given")[name], name) for name in required_columns)
    )
    is_readable = col("unreadable").isNull()
    surplus_fields = col("surplus_fields")
    metrics = {
        "records": count("record_no"),
        "short_records": count_if(surplus_fields < 0),
        "long_records": count_if(surplus_fields > 0),
    }
    counts_df = (
        read_records(objects, required_columns)
        .groupBy("path", "unreadable", missing_columns.alias("missing_columns"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    verdict = coalesce(
        "unreadable",
        when(col("missing_columns") != "", "missing_columns").otherwise("ok"),
    )
    detail_cols = (
        when(is_readable, col(name)).alias(name)
        for name in ("missing_columns", *metrics)
    )
    return counts_df.select("path", verdict.alias("verdict"), *detail_cols)


def typed_records(
    objects: DataFrame, schema: StructType, exact_width: bool = False
) -> DataFrame:
    """Cast the output of `read_records` to `schema`, adding a typed `row` struct and any rejection `reason`.

    Columns missing from a file take their defaults. Values are not trimmed, and numbers may use scientific notation
    unless their column defines a format. For an unreadable file, `reason` is its `unreadable` value.
    """
    rejection_rules = {"wrong width": lit(exact_width) & (col("surplus_fields") != 0)}
    typed_cols = []
    for field in schema:
        raw_value = col("fields")[field.name]
        typed_value = col("row")[field.name]
        cast_expr = raw_value.try_cast(field.dataType)
        if pattern := field.metadata.get(
            "format", isinstance(field.dataType, NumericType) and _NUMBER_PATTERN
        ):
            cast_expr = when(raw_value.rlike(rf"\A(?:{pattern})\z"), cast_expr)
        typed_cols.append(
            when(col("given")[field.name], cast_expr)
            .otherwise(default_value(field))
            .alias(field.name)
        )
        rejection_rules[f"bad {field.name}"] = (
            raw_value.isNotNull() & typed_value.isNull()
        )
        if not field.nullable:
            rejection_rules[f"null {field.name}"] = typed_value.isNull()
    reason = coalesce(
        "unreadable",
        when(col("record_no").isNotNull(), first_matching_name(rejection_rules)),
    )
    records_df = (
        read_records(objects, schema.names)
        .withColumn("row", struct(*typed_cols))
        .withColumn("reason", reason)
    )
    rejected_record = when(col("reason").isNotNull(), col("record")).alias("record")
    return records_df.select(
        "path", "last_modified", "record_no", "row", "given", "reason", rejected_record
    )


def summarize_rejections(objects: DataFrame, schema: StructType) -> DataFrame:
    """Count the records rejected by `typed_records` per file and `reason`, with each group's first record number."""
    reasons_df = typed_records(objects, schema).select(
        "path", "record_no", evaluate_once(col("reason")).alias("reason")
    )
    return (
        reasons_df.filter(col("reason").isNotNull())
        .groupBy("path", "reason")
        .agg(
            count("record_no").alias("records"),
            F.min("record_no").alias("first_record_no"),
        )
    )


def _has_declared_names() -> Column:
    return array_size("column_names") > 0


def _decode_content(objects: DataFrame) -> DataFrame:
    text = col("_text")
    unreadable_reason = first_matching_name(
        {
            "undecodable": text.isNull(),
            "bad_delimiter": ~is_delimiter(col("delimiter")),
            "no_header": ~_has_declared_names() & ~text.rlike(_NON_LINE_ENDING_PATTERN),
        }
    )
    decoded_df = (
        CsvOptions()
        .fill(objects)
        .withColumn("_text", decode_text(col("content"), col("encoding")))
    )
    return decoded_df.withColumn("unreadable", unreadable_reason)
