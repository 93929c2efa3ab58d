"""Read CSV and JSON Lines files of any size, encoding and compression as record-aligned slices.

A slice is a small, self-contained UTF-8 file, header included, so `csv_objects` and `json_lines` parse it like any
other object. It has the source file's `path` and `last_modified`, its `content`, and its record offset in
`records_before`. A file that cannot be decompressed or decoded produces one slice with null content.

Files are read in parallel by byte range. A line break may fall inside a quoted field, so a first pass scans each
range for both initial quote states. Combining these summaries in order gives the byte offset and index of each
range's first record. Only gzip files and stateful encodings must be read sequentially by a single task.
"""

import codecs
import gzip
import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    lower,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.errors import UsageError
from rowferry.operators.sizing import explode_range, target_parallelism
from rowferry.sources.lake import list_objects
from rowferry.storage import Folder, resolve_filesystem

RANGE_BYTES = 16 << 20
SLICE_BYTES = 1 << 20

_UNREADABLE = (UnicodeError, gzip.BadGzipFile, EOFError, zlib.error)
_WITH_SHIFT_STATES = ("iso2022", "utf-7", "hz")
# Candidate codecs for encodings that may start with a byte order mark (BOM). The first applies if there is no BOM.
_MARKED = {
    "utf-8-sig": ["utf-8"],
    "utf-16": ["utf-16-le", "utf-16-be"],
    "utf-32": ["utf-32-le", "utf-32-be"],
}
_CASE = pa.struct(
    [("first_record", pa.int64()), ("records", pa.int64()), ("ends_quoted", pa.bool_())]
)
_EXAMINED = pa.schema(
    [("path", pa.string()), ("range_no", pa.int64()), ("cases", pa.list_(_CASE))]
)
_STRETCH = pa.schema(
    [
        ("path", pa.string()),
        *((name, pa.int64()) for name in ("start", "end", "records_before")),
    ]
)


@dataclass(frozen=True)
class RecordLayout:
    """A file's record format: CSV if `delimiter` is set, otherwise one record per line, including empty lines."""

    encoding: str = "utf-8"
    delimiter: str | None = None
    has_header: bool = False

    def __post_init__(self) -> None:
        try:
            "\n".encode(self.encoding)
        except LookupError:
            raise UsageError(f"{self.encoding!r} is not a text encoding") from None

    def split(self, text: str) -> tuple[list[str], str]:
        """Split `text` into complete records, including their line breaks, and the unterminated remainder."""
        pattern = r"[^\n]*+\n?"
        if self.delimiter and '"' in text:
            pattern = rf'(?:[^"\n]++|(?<![^{re.escape(self.delimiter)}\n])"(?:[^"]++|"")*+"?|")*+\n?'
        *records, remainder, _ = re.findall(pattern, text + "?")
        return records, remainder[:-1]

    def counted(self, records: Sequence[str]) -> list[str]:
        skipped = ("", "\n", "\r\n") if self.delimiter else ("",)
        return [record for record in records if record not in skipped]

    def blocks(self, chunks: Iterator[bytes], codec: str) -> Iterator[list[str]]:
        """Decode a byte stream incrementally and yield blocks of records."""
        remainder = ""
        for text in codecs.iterdecode(chunks, codec):
            records, remainder = self.split(remainder + text)
            yield self.counted(records)
        yield self.counted([remainder])

    def slices(
        self, blocks: Iterator[list[str]], header: str = "", offset: int = 0
    ) -> Iterator[tuple[bytes, int]]:
        """Yield `(content, records_before)` per block. An expected `header` defaults to the first record."""
        is_empty = True
        for records in filter(None, blocks):
            if self.has_header and not header:
                header, *records = records
            yield (header + "".join(records)).encode(), offset
            offset, is_empty = offset + len(records), False
        if is_empty:
            yield header.encode(), offset


def records_before(objects: DataFrame) -> Column:
    """Return the `records_before` column for slices, or a literal 0 for whole objects."""
    return (
        col("records_before") if "records_before" in objects.columns else lit(0)
    ).alias("records_before")


def find_files(
    spark: SparkSession, path: str, suffixes: Sequence[str], prefix: str = ""
) -> tuple[DataFrame, str]:
    """List a single file or a folder, and return the listing and the root its paths are relative to.

    `wanted` is true if `path` names the file, or if it matches a suffix (case-insensitive, with an optional `.gz`).
    """
    folder = Folder(spark, path)
    if folder.is_file():
        root, name = posixpath.split(folder.uri)
        listing_df = list_objects(spark, root, name, fan_out_levels=1).where(
            col("path") == name
        )
        return listing_df.withColumn("wanted", lit(True)), root
    matches_suffix = col("path").rlike(
        rf"(?i)({'|'.join(map(re.escape, suffixes))})(\.gz)?\z"
    )
    return (
        list_objects(spark, path, prefix).withColumn("wanted", matches_suffix),
        folder.uri,
    )


def read_slices(
    listing_df: DataFrame,
    root: str,
    layout: RecordLayout,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read files under `root` as slices, given a listing with `path`, `size` and `last_modified` columns."""
    uri = Folder(listing_df.sparkSession, root).uri
    num_partitions = target_parallelism(listing_df)
    is_stateful_encoding = codecs.lookup(layout.encoding).name.startswith(
        _WITH_SHIFT_STATES
    )
    is_unsplittable = lower("path").endswith(".gz") | lit(is_stateful_encoding)
    last_range = when(is_unsplittable, 0).otherwise(floor(col("size") / range_bytes))
    ranges_df = explode_range(
        listing_df.select("path", last_range.alias("last")),
        "range_no",
        lit(0),
        col("last"),
    )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                with filesystem.open_input_file(
                    f"{base_path}/{row['path']}"
                ) as file, suppress(*_UNREADABLE):
                    reader, start = (
                        _RecordFile(file, row["path"], layout),
                        row["range_no"] * range_bytes,
                    )
                    row["cases"] = (
                        reader.cases(start, start + range_bytes)
                        if row["last"]
                        else reader.cases_of_whole()
                    )
            yield pa.RecordBatch.from_pylist(rows, _EXAMINED)

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = [
                {"path": file["path"], **split}
                for file in batch.to_pylist()
                for split in _align_ranges_to_records(file["ranges"])
            ]
            yield pa.RecordBatch.from_pylist(splits, _STRETCH)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            for index, row in enumerate(batch.select(_STRETCH.names).to_pylist()):
                metadata, path = batch.select(["path", "last_modified"]).slice(
                    index, 1
                ), row.pop("path")
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    slices = (
                        [(None, 0)]
                        if row["start"] is None
                        else _RecordFile(file, path, layout).slices(**row)
                    )
                    yield from (
                        _build_slice_batch(metadata, *file_slice)
                        for file_slice in slices
                    )

    range_stats_df = ranges_df.repartition(num_partitions).mapInArrow(
        scan_ranges, from_arrow_schema(_EXAMINED)
    )
    files_df = range_stats_df.groupBy("path").agg(
        sort_array(collect_list(struct("range_no", "cases")))["cases"].alias("ranges")
    )
    splits_df = files_df.mapInArrow(plan_splits, from_arrow_schema(_STRETCH)).join(
        listing_df.select("path", "last_modified"), "path"
    )
    schema = "path string, last_modified timestamp_ntz, content binary, records_before bigint"
    return (
        splits_df.repartition(num_partitions)
        .mapInArrow(read_splits, schema)
        .withColumn("encoding", lit("utf-8"))
    )


def decompress_slices(objects: DataFrame, encodings: Sequence[str]) -> DataFrame:
    """Incrementally decompress each row's gzipped CSV `content` into slices, using that row's read options."""
    metadata_df = objects.drop("content", "encoding")

    def decompress_object(
        compressed: bytes, encoding: str, delimiter: str, column_names: list[str]
    ) -> Iterator[tuple[bytes | None, int]]:
        def read_blocks() -> Iterator[list[str]]:
            return layout.blocks(_decompress_stream(io.BytesIO(compressed)), encoding)

        can_split = len(delimiter) == 1 and delimiter not in '"\r\n'
        layout = RecordLayout(
            delimiter=delimiter if can_split else None, has_header=not column_names
        )
        if compressed and encoding in encodings:
            with suppress(*_UNREADABLE):
                sum(map(len, read_blocks()))
                return layout.slices(read_blocks() if can_split else iter(()))
        return iter([(None, 0)])

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            args = (
                row[name][0].as_py()
                for name in ("content", "encoding", "delimiter", "column_names")
            )
            yield from (
                _build_slice_batch(
                    row.drop_columns(["content", "encoding"]), *file_slice
                )
                for file_slice in decompress_object(*args)
            )

    slices_df = objects.mapInArrow(
        decompress_batches,
        f"{metadata_df.schema.toDDL()}, content binary, records_before bigint",
    )
    return slices_df.withColumn("encoding", lit("utf-8"))


class _RecordFile:
    """Record reader for an open file. `_origin` is the byte offset where the text starts, after any BOM."""

    def __init__(self, file: pa.NativeFile, path: str, layout: RecordLayout):
        self._file = file
        self._layout = layout
        self._is_gzip = path.lower().endswith(".gz")
        self._codec = codecs.lookup(layout.encoding).name
        self._origin = 0
        if not self._is_gzip and (candidates := _MARKED.get(self._codec)):
            head = file.read_at(4, 0)
            boms = {codec: "\N{BYTE ORDER MARK}".encode(codec) for codec in candidates}
            matches = (
                (codec, len(bom)) for codec, bom in boms.items() if head.startswith(bom)
            )
            self._codec, self._origin = next(matches, (candidates[0], 0))

    def cases_of_whole(self) -> list[dict]:
        return [
            {
                "first_record": self._origin,
                "records": sum(map(len, self._blocks(self._origin, None))),
            }
        ]

    def cases(self, low: int, high: int) -> list[dict]:
        """Summarize the records that start in a byte range for both initial states: unquoted, then quoted."""
        start = self._line_start(low)
        end = self._line_start(high)
        text = self._file.read_at(end - start, start).decode(self._codec)

        def build_case(
            first_record: int | None, records: list[str], remainder: str
        ) -> dict:
            return {
                "first_record": first_record,
                "records": len(self._layout.counted(records)),
                "ends_quoted": bool(remainder),
            }

        records, remainder = self._layout.split(text)
        unquoted_case = build_case(start, [*records, remainder], remainder)
        if not self._layout.delimiter:
            return [unquoted_case, unquoted_case]
        records, remainder = self._layout.split('"' + text)
        if not records:
            return [unquoted_case, build_case(None, [], remainder)]
        return [
            unquoted_case,
            build_case(
                start + len(records[0][1:].encode(self._codec)),
                [*records[1:], remainder],
                remainder,
            ),
        ]

    def slices(
        self, start: int, end: int | None, records_before: int
    ) -> Iterator[tuple[bytes, int]]:
        header = ""
        if self._layout.has_header and records_before:
            header = next(filter(None, self._blocks(self._origin, start)))[0]
            records_before = records_before - 1
        return self._layout.slices(self._blocks(start, end), header, records_before)

    def _blocks(self, start: int, end: int | None) -> Iterator[list[str]]:
        end = self._file.size() if end is None else end
        raw_chunks = (
            self._file.read_at(min(SLICE_BYTES, end - pos), pos)
            for pos in range(start, end, SLICE_BYTES)
        )
        return self._layout.blocks(
            _decompress_stream(self._file) if self._is_gzip else raw_chunks, self._codec
        )

    def _line_start(self, offset: int) -> int:
        """Return the position following the first line break at or after `offset`, or `_origin` for offset 0."""
        if not offset:
            return self._origin
        line_break = "\n".encode(self._codec)
        code_unit_size = len(line_break)
        line_pattern = re.compile(
            b"(?:.{%d})*?%b" % (code_unit_size, re.escape(line_break)), re.DOTALL
        )
        for pos in range(
            offset - offset % code_unit_size, self._file.size(), SLICE_BYTES
        ):
            if line_match := line_pattern.match(self._file.read_at(SLICE_BYTES, pos)):
                return pos + line_match.end()
        return self._file.size()


def _align_ranges_to_records(ranges: list[list[dict] | None]) -> list[dict]:
    """Build record-aligned splits from range summaries. If any range is unreadable, return one split with no start."""
    if None in ranges:
        return [{}]
    splits, in_quotes, record_count = [], False, 0
    for cases in ranges:
        case = cases[in_quotes]
        if not splits or (record_count and case["records"]):
            splits.append(
                {"start": case["first_record"], "records_before": record_count}
            )
        in_quotes = case["ends_quoted"]
        record_count = record_count + case["records"]
    return [
        {**split, "end": next_split.get("start")}
        for split, next_split in zip(splits, [*splits[1:], {}])
    ]


def _decompress_stream(stream: BinaryIO) -> Iterator[bytes]:
    return iter(
        partial(gzip.GzipFile(fileobj=stream, mode="rb").read, SLICE_BYTES), b""
    )


def _build_slice_batch(
    metadata: pa.RecordBatch, content: bytes | None, records_before: int
) -> pa.RecordBatch:
    with_content = metadata.append_column("content", pa.array([content], pa.binary()))
    return with_content.append_column(
        "records_before", pa.array([records_before], pa.int64())
    )
