"""Read and write tables as text files, including ordered exports and CSV for bulk loaders."""

import codecs
import posixpath
import shutil
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    length,
    lit,
    nullif,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.errors import LoadError, UsageError, require_positive
from rowferry.functions.csv_text import (
    NULL_MARKER,
    format_csv_line,
    marker_collisions,
    split_fields,
)
from rowferry.operators.batches import with_batch_no
from rowferry.operators.columns import column, require_distinct_columns
from rowferry.operators.ordering import number_rows_in_read_order
from rowferry.session import create_task_partitions
from rowferry.sources.record_files import SLICE_BYTES, RecordLayout
from rowferry.storage import Folder, literal_path, resolve_filesystem, make_unique_name
from rowferry.workspace import write_with_metrics

BULK_CHUNK_SIZE = 50_000

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# `charToEscapeQuoteEscaping` defaults to NUL, which would drop NUL characters from quoted text.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Spark CSV options that round-trip whitespace, quotes, backslashes, line endings and microseconds.
LOSSLESS_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    **_QUOTE_ESCAPE_OPTIONS,
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_FORMATS = {
    "csv": {**LOSSLESS_CSV_OPTIONS, "header": "true", "emptyValue": ""},
    "json": {**_TIMESTAMP_OPTIONS, "lineSep": "\n", "ignoreNullFields": "false"},
}


def read_csv(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    null_marker: str | None = "",
    column_names: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files of any size that share a dialect as string columns, named by `column_names` or else the header.

    Fields equal to `null_marker` become null, even if quoted. For files with mixed dialects, see `csv_objects`.
    """
    dialect = {
        **_QUOTE_ESCAPE_OPTIONS,
        "sep": delimiter,
        "encoding": encoding,
        "multiLine": True,
        "header": not column_names,
    }
    names = (
        list(column_names)
        or spark.read.options(**dialect).csv(literal_path(path)).columns
    )
    if not names:
        raise UsageError(f"{path} has no header, and no column names were given")
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, "_uneven")]
    )
    reader = spark.read.schema(schema).options(
        **dialect, columnNameOfCorruptRecord="_uneven", enforceSchema=False
    )

    # Spark returns null for both empty fields and fields missing from a short record. The corrupt record column keeps
    # a short record's raw text, which distinguishes the two, but only if all columns are read.
    has_null = greatest(lit(False), *(column(name).isNull() for name in names))
    field_count = when(
        has_null, array_size(split_fields(col("_uneven"), lit(delimiter)))
    )
    fields = (
        coalesce(column(name), when(coalesce(field_count > i, lit(True)), ""))
        for i, name in enumerate(names)
    )
    values = (
        nullif(field, lit(null_marker)).alias(name)
        for field, name in zip(fields, names)
    )
    return reader.csv(literal_path(path)).select(*values)


def export_rows(
    rows: DataFrame, folder: str, file_format: str, limit: int | None = None
) -> int:
    """Write rows to a new folder as CSV or JSON Lines, and return the row count.

    Reading the files in name order preserves the DataFrame's row order. `limit` is applied in the query plan, so a
    sorted query only retains its top N rows.
    """
    options = _get_export_options(file_format)
    require_distinct_columns(rows.columns)
    if limit is not None:
        require_positive("limit", limit)
        rows = rows.limit(limit)
    if file_format == "csv" and len(rows.columns) == 1:
        # Without quotes, a single empty field would produce an empty line, which readers skip.
        options = {**options, "quoteAll": "true"}
    return write_with_metrics(
        rows, lambda df: df.write.options(**options).format(file_format).save(folder)
    )["rows"]


def export_file(
    rows: DataFrame,
    path: str,
    file_format: str,
    encoding: str = "utf-8",
    errors: str = "strict",
) -> int:
    """Write rows in order to a single new CSV or JSON Lines file, and return the row count.

    Sorting, formatting and encoding run in parallel. A file supports only one writer, so a single task concatenates
    the part files. Unencodable characters fail the export, or become '?' if `errors` is 'replace'.
    """
    spark, options, encoding = (
        rows.sparkSession,
        _get_export_options(file_format),
        RecordLayout(encoding).encoding,
    )
    require_distinct_columns(rows.columns)
    if file_format == "csv":
        line = format_csv_line([column(name) for name in rows.columns], null_marker="")
        header = (
            spark.sql("VALUES (1)")
            .select(format_csv_line(list(map(lit, rows.columns))))
            .first()[0]
            + "\n"
        )
        lines_df = rows.select(
            when(line == "", '""').otherwise(line) if len(rows.columns) == 1 else line
        )
    else:
        header, lines_df = "", rows.select(to_json(struct("*"), dict(options)))
    parent, name = posixpath.split(Folder(spark, path).uri)
    folder = Folder(spark, parent)
    if folder.exists(name):
        raise LoadError(f"{path} already exists")

    with folder.temporary("_export") as staging_uri:

        def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (filesystem, base_path), part_name, row_count = (
                resolve_filesystem(staging_uri),
                make_unique_name("part"),
                0,
            )
            encoder = codecs.getincrementalencoder(encoding)(errors)
            # Discard the encoder's initial byte order mark, which belongs only at the start of the final file.
            encoder.encode("")
            with filesystem.open_output_stream(
                f"{base_path}/{part_name}", compression=None
            ) as stream:
                for batch in batches:
                    stream.write(
                        encoder.encode("\n".join([*batch["line"].to_pylist(), ""]))
                    )
                    row_count += batch.num_rows
                stream.write(encoder.encode("", final=True))
            yield pa.record_batch({"part": [part_name], "rows": [row_count]})

        part_row_counts = dict(
            lines_df.toDF("line")
            .mapInArrow(write_part, "part string, rows bigint")
            .collect()
        )

        def concat_parts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (filesystem, base_path), temp_name = resolve_filesystem(
                staging_uri
            ), make_unique_name("draft")
            with filesystem.open_output_stream(
                f"{base_path}/{temp_name}", compression=None
            ) as output:
                output.write(header.encode(encoding, errors))
                for part_name in part_row_counts:
                    with filesystem.open_input_stream(
                        f"{base_path}/{part_name}", compression=None
                    ) as stream:
                        shutil.copyfileobj(stream, output, SLICE_BYTES)
            yield pa.record_batch({"draft": [temp_name]})

        ((temp_name,),) = (
            create_task_partitions(spark, 1)
            .mapInArrow(concat_parts, "draft string")
            .collect()
        )
        folder.rename(f"{posixpath.basename(staging_uri)}/{temp_name}", name)
    return sum(part_row_counts.values())


def read_export(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export, prepending a 1-based `position` column."""
    reader = spark.read.schema(schema).options(
        **_get_export_options(file_format), mode="FAILFAST"
    )
    file_name = col("_metadata.file_name")
    split_key = struct(
        length(file_name).alias("name_length"),
        file_name,
        col("_metadata.file_block_start"),
    )
    numbered_df = number_rows_in_read_order(
        reader.load(literal_path(folder), format=file_format), split_key
    )
    return numbered_df.select("position", *map(column, schema.names))


def get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def encode_for_copy(
    rows: DataFrame,
    key: str,
    chunk_size: int = BULK_CHUNK_SIZE,
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Encode each row as a CSV `line`, along with its `key` and a `chunk_no` assigned in key order.

    `ambiguous` flags rows with a string value that collides with the null marker.
    """
    collisions = marker_collisions(
        [column(name) for name in get_string_columns(rows)], null_marker
    )
    line = format_csv_line([column(name) for name in rows.columns], null_marker)
    encoded_df = rows.select(
        key, line.alias("line"), (collisions > 0).alias("ambiguous")
    )
    return with_batch_no(encoded_df, key, chunk_size, "chunk_no").select(
        key, "chunk_no", "line", "ambiguous"
    )


def write_chunk_files(encoded_df: DataFrame, key: str, folder: str) -> None:
    """Write the lines from `encode_for_copy` to a new folder, one file per chunk under `chunk_no=<n>`."""
    sorted_df = encoded_df.repartition("chunk_no").sortWithinPartitions("chunk_no", key)
    sorted_df.select("chunk_no", "line").write.partitionBy("chunk_no").text(folder)


def _get_export_options(file_format: str) -> Mapping[str, str]:
    if file_format not in EXPORT_FORMATS:
        raise UsageError(
            f"the format must be one of {', '.join(EXPORT_FORMATS)}, not {file_format!r}"
        )
    return EXPORT_FORMATS[file_format]
