"""List, read and write data lake objects in parallel as DataFrames.

An object has a relative `path`, `last_modified` and `content`. Spark's file sources skip empty files and names
that start with `_` or `.`, and give no control over output file names, so tasks access storage through Arrow instead.
"""

import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    left,
    length,
    lit,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from rowferry.errors import LoadError, UsageError, require_positive
from rowferry.functions.csv_text import decode_text
from rowferry.operators.ordering import number_rows
from rowferry.operators.sizing import repartition_if_small
from rowferry.operators.skew import skew_safe_join
from rowferry.session import create_task_partitions
from rowferry.storage import Folder, resolve_filesystem

SUCCESS_MARKER = "_SUCCESS"

_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size", pa.int64()),
        ("last_modified", pa.timestamp("us")),
        ("is_folder", pa.bool_()),
    ]
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 1024 * 1024


def list_objects(
    spark: SparkSession, root: str, prefix: str = "", fan_out_levels: int = 2
) -> DataFrame:
    """List the `path`, `size` and `last_modified` of every file under `root` whose path starts with `prefix`.

    Folders in the top `fan_out_levels` levels are distributed across tasks, which then list them recursively.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise UsageError(f"there is nothing at {root}")
    uri = folder.uri

    def list_partition(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for entry_batch in batched(
            _expand_folders(uri, entries, prefix, recursive), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)

    start_path = lit(posixpath.dirname(prefix)).alias("path")
    listing_df = create_task_partitions(spark, 1).select(
        start_path, lit(True).alias("is_folder")
    )
    for level in range(fan_out_levels + 1):
        expanded_df = listing_df.mapInArrow(
            partial(list_partition, level == fan_out_levels),
            from_arrow_schema(_ENTRY_SCHEMA, True),
        )
        listing_df = repartition_if_small(expanded_df, "path")
    return listing_df.drop("is_folder")


def read_objects(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the object at each row's `path` under `root` into a new `content` column."""
    uri = Folder(listing_df.sparkSession, root).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), 1):
                with filesystem.open_input_stream(
                    _resolve_path(base_path, path), compression=None
                ) as stream:
                    buffer.append(stream.read())
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == batch.num_rows:
                    yield batch.slice(
                        num_read - len(buffer), len(buffer)
                    ).append_column("content", pa.array(buffer, pa.binary()))
                    buffer, buffered_bytes = [], 0

    return listing_df.mapInArrow(
        read_partition,
        StructType([*listing_df.schema, StructField("content", BinaryType())]),
    )


def read_folder(
    spark: SparkSession, path: str, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Read the objects under a folder whose paths match `prefix` and `suffix`, or the single file at `path`."""
    folder = Folder(spark, path)
    if folder.is_file():
        root, name = posixpath.split(folder.uri)
        return read_objects(
            list_objects(spark, root, name, fan_out_levels=1).where(
                col("path") == name
            ),
            root,
        )
    return read_objects(
        filter_by_path(list_objects(spark, path, prefix), suffix=suffix), path
    )


def write_objects(objects_df: DataFrame, root: str, overwrite: bool = True) -> int:
    """Write each object's `content`, byte for byte, to its `path` under `root` and return the object count.

    If `overwrite` is false, all paths are checked before any is written, so a retried task can rewrite its own files.
    """
    uri = Folder(objects_df.sparkSession, root).uri

    def count_existing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            infos = filesystem.get_file_info(
                [_resolve_path(base_path, path) for path in batch["path"].to_pylist()]
            )
            yield pa.record_batch(
                {"objects": [sum(info.type != fs.FileType.NotFound for info in infos)]}
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = _resolve_path(base_path, path)
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"objects": [batch.num_rows]})

    def sum_counts(counts_df: DataFrame) -> int:
        return counts_df.agg(F.sum("objects")).first()[0] or 0

    if not overwrite and (
        num_existing := sum_counts(
            objects_df.select("path").mapInArrow(count_existing, "objects bigint")
        )
    ):
        raise LoadError(f"{num_existing} object(s) already exist under {root}")
    return sum_counts(
        objects_df.select("path", "content").mapInArrow(
            write_partition, "objects bigint"
        )
    )


def filter_by_path(
    objects_df: DataFrame, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Filter objects by a literal path prefix and suffix."""
    return objects_df.where(
        col("path").startswith(prefix) & col("path").endswith(suffix)
    )


def manifest(
    listing_df: DataFrame, prefix: str = "", limit: int | None = None
) -> DataFrame:
    """Return the objects under `prefix`, or the first `limit`, with their `position` by path in code point order."""
    filtered_df = filter_by_path(listing_df, prefix)
    if limit is not None:
        require_positive("limit", limit)
        filtered_df = filtered_df.orderBy("path").limit(limit)
    return number_rows(filtered_df, ["path"])


def get_delivery_states(listing_df: DataFrame) -> DataFrame:
    """Summarize each folder's data files and state: 'complete', 'changed' since its success marker, or 'unmarked'."""
    file_name = substring_index("path", "/", -1)
    files_df = listing_df.select(
        "path",
        "size",
        "last_modified",
        left("path", length("path") - length(file_name) - 1).alias("folder"),
        (file_name != SUCCESS_MARKER).alias("is_data"),
    )
    markers_df = files_df.where(~col("is_data")).select(
        "folder", col("last_modified").alias("marked_at")
    )
    state = when(col("marked_at").isNull(), "unmarked").when(
        col("files_after_marker") > 0, "changed"
    )
    return (
        skew_safe_join(files_df, markers_df, ["folder"], "path")
        .groupBy("folder")
        .agg(
            count_if("is_data").alias("files"),
            F.sum(when(col("is_data"), col("size")).otherwise(0)).alias("total_bytes"),
            F.max("marked_at").alias("marked_at"),
            count_if(col("last_modified") > col("marked_at")).alias(
                "files_after_marker"
            ),
        )
        .withColumn("state", state.otherwise("complete"))
    )


def read_text(objects_df: DataFrame) -> DataFrame:
    """Decode each object using its `encoding`, without charset detection. `text` is null if it is not `decodable`."""
    text = col("text")
    return objects_df.withColumn(
        "text", decode_text(col("content"), col("encoding"))
    ).select(
        "path",
        length("content").cast("bigint").alias("size"),
        text.isNotNull().alias("decodable"),
        length(text).cast("bigint").alias("characters"),
        text,
    )


def _resolve_path(base_path: str, path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise LoadError(
            f"the object path {path!r} does not name a file inside the target folder"
        )
    return f"{base_path}/{path}"


def _expand_folders(
    uri: str, entries: Iterator[dict], prefix: str, recursive: bool
) -> Iterator[dict]:
    """Yield file entries unchanged and replace each folder entry with its contents that match `prefix`."""
    filesystem, base_path = resolve_filesystem(uri)
    for entry in entries:
        if not entry["is_folder"]:
            yield entry
            continue
        selector = fs.FileSelector(
            f"{base_path}/{entry['path']}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        for info in filesystem.get_file_info(selector):
            path = info.path[len(base_path) + 1 :]
            is_folder = info.type == fs.FileType.Directory
            if path.startswith(prefix) and not (is_folder and recursive):
                yield {
                    "path": path,
                    "size": info.size,
                    "last_modified": info.mtime,
                    "is_folder": is_folder,
                }
