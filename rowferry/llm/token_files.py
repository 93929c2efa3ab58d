"""Store a corpus as a single stream of token ids, in compressed files that a trainer can read from any offset.

Each file contains blocks encoded by `frame_blocks`, the byte offset of each block, a document table, and a trailer
with the counts. All numbers are little-endian. The folder's `manifest` lists the files and their `start` offsets.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from rowferry.errors import UsageError, require_positive
from rowferry.llm.arrays import (
    sizes_to_offsets,
    releasing_memory,
    slices_by_weight,
    text_slices,
)
from rowferry.llm.corpus import doc_id, text_or_empty
from rowferry.llm.frame_blocks import BLOCK, decode_blocks, encode_blocks
from rowferry.llm.tokens import ENCODING_BYTES, Encoder, broadcast_tokenizer
from rowferry.operators.ordering import with_running_totals
from rowferry.operators.sizing import target_parallelism
from rowferry.storage import Folder, literal_path, resolve_filesystem

MAGIC = b"RFPFOR01"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
_TRAILER = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_MANIFEST = "file_name string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_TOKENS_PER_STEP = 1024 * BLOCK


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    percentile: float = 90,
    tokens_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize each text, append EOS, write the tokens to a new folder in `doc_id` order, and return the manifest.

    A null or empty text produces only `eos_token_id`. Null document ids sort last, ties are ordered by text hash, and
    duplicate rows are all written. A document is never split across files. Empty input produces no token files.

    Each task attempt uses unique file names and only successful tasks are recorded in the manifest, so losing an
    executor can leave an orphaned file but cannot corrupt the stream.
    """
    require_positive("tokens_per_file", tokens_per_file)
    if not 0 < percentile <= 100:
        raise UsageError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise UsageError(f"{path} is not empty")
    folder.make()
    uri = folder.uri
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        encoder = None
        for batch in text_slices(batches, ENCODING_BYTES):
            encoder = encoder or Encoder(tokenizer_bc.value)
            ids, offsets = encoder.encode(batch["text"])
            sizes = np.diff(offsets) + 1
            for start, end in slices_by_weight(
                sizes, min(tokens_per_file, _TOKENS_PER_STEP)
            ):
                ids_with_eos = np.insert(
                    ids[offsets[start] : offsets[end]],
                    offsets[start + 1 : end + 1] - offsets[start],
                    eos_token_id,
                )
                yield batch["doc_id"][start:end], sizes[start:end], ids_with_eos

    @releasing_memory
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(uri)
        chunks = tokenize_batches(batches)
        for first_chunk in chunks:
            file_name = f"{uuid.uuid4().hex}.pfor"
            with fs.open_output_stream(
                f"{base_path}/{file_name}", compression=None
            ) as stream:
                writer = TokenFileWriter(stream, percentile)
                for chunk in chain([first_chunk], chunks):
                    if writer.append(*chunk) >= tokens_per_file:
                        break
                file_stats = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file_name": file_name, **file_stats}])

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    text_df = docs.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("split")
    )
    sorted_df = text_df.repartitionByRange(
        target_parallelism(docs), *sort_keys, "split"
    ).sortWithinPartitions(*sort_keys)
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST).withColumn(
        "file_no", monotonically_increasing_id()
    )
    manifest_df.write.parquet(folder.path("manifest"))
    return read_token_manifest(spark, path)


def read_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per token file, with its counts and the `start` offset of its first token in the stream."""
    manifest_df = spark.read.schema(f"{_MANIFEST}, file_no bigint").parquet(
        literal_path(f"{path}/manifest")
    )
    # Bits 33 and up of `file_no` hold the partition id, so each block covers the files of 1,024 tasks.
    totals_df = with_running_totals(
        manifest_df, "file_no", {"end": col("n_tokens")}, blocks=(43,)
    )
    return totals_df.withColumn("start", col("end") - col("n_tokens")).drop("end")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""
    uri = Folder(spark, path).uri

    @releasing_memory
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{entry['file_name']}") as file:
                yield from TokenFile(file).document_batches(entry["start"])

    manifest_df = read_token_manifest(spark, path).select("file_name", "start")
    return manifest_df.repartition(target_parallelism(manifest_df)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFileWriter:
    """Streaming writer for one token file. Buffers only the current partial block and the indexes."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._pending = np.zeros(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        self._n_tokens = 0

    def append(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> int:
        """Append documents from their concatenated token `ids`, and return the file's token count so far."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            sizes,
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT))
        self._n_tokens += len(ids)
        values = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(values, [len(values) // BLOCK * BLOCK])
        self._write_blocks(full_blocks)
        return self._n_tokens

    def finish(self) -> dict[str, int]:
        """Pad and flush the last block, write the indexes and trailer, and return the file's counts."""
        self._write_blocks(np.resize(self._pending, BLOCK if len(self._pending) else 0))
        offsets = sizes_to_offsets(np.concatenate(self._block_sizes))
        documents = np.concatenate(self._documents)
        for part in (
            offsets.astype("<i8"),
            documents,
            np.array((len(offsets) - 1, len(documents), MAGIC), _TRAILER),
        ):
            self._stream.write(part.tobytes())
        return {
            "n_documents": len(documents),
            "n_tokens": self._n_tokens,
            "n_bytes": self._stream.tell(),
        }

    def _write_blocks(self, values: np.ndarray) -> None:
        for start in range(0, len(values), _TOKENS_PER_STEP):
            data, sizes = encode_blocks(
                values[start : start + _TOKENS_PER_STEP], self._percentile
            )
            self._stream.write(data)
            self._block_sizes.append(sizes)


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.itemsize
        if (
            trailer_offset < 0
            or (trailer := self._read(_TRAILER, trailer_offset, 1)[0])["magic"] != MAGIC
        ):
            raise ValueError("this is not a complete token file")
        docs_offset = trailer_offset - trailer["documents"] * _DOCUMENT.itemsize
        self.documents = self._read(_DOCUMENT, docs_offset, trailer["documents"])
        self._offsets = self._read(
            np.dtype("<i8"),
            docs_offset - 8 * (trailer["blocks"] + 1),
            trailer["blocks"] + 1,
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that contain them."""
        chunks = [np.zeros(0, np.uint32)]
        for chunk_start in range(start, end, _TOKENS_PER_STEP):
            count = min(end - chunk_start, _TOKENS_PER_STEP)
            offsets = self._offsets[
                chunk_start // BLOCK : (chunk_start + count - 1) // BLOCK + 2
            ]
            data = self._read(np.dtype(np.uint8), offsets[0], offsets[-1] - offsets[0])
            chunks.append(
                decode_blocks(data, offsets[:-1] - offsets[0])[chunk_start % BLOCK :][
                    :count
                ]
            )
        return np.concatenate(chunks)

    def document_batches(self, file_start: int) -> Iterator[pa.RecordBatch]:
        sizes = self.documents["n_tokens"].astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        for start, end in slices_by_weight(sizes, _TOKENS_PER_STEP):
            documents = self.documents[start:end]
            ids = self.tokens(offsets[start], offsets[end]).astype("<u4")
            byte_offsets = (4 * sizes_to_offsets(sizes[start:end])).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                    ),
                    "start": file_start + offsets[start:end],
                    "n_tokens": sizes[start:end],
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        end - start,
                        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
                    ),
                }
            )

    def _read(self, kind: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * kind.itemsize, offset), kind)
