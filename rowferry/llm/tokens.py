"""Tokenize texts and count tokens using a `tokenizers` JSON file."""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rowferry.errors import UsageError
from rowferry.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    range_sums,
    releasing_memory,
    slices_by_weight,
    text_slices,
    utf8_buffer,
)
from rowferry.llm.corpus import texts
from rowferry.storage import resolve_filesystem

# Use large slices, because each distinct word is encoded only once per slice.
ENCODING_BYTES = 18 << 20
_MAX_TOKENIZER_BYTES = 64 << 20
_PIECES_PER_CALL = 256
# Splitting and encoding use many times the input size in memory, so counting processes each slice in chunks.
_CHUNK_BYTES = 1 << 18


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition (at most 64 MiB), so executors do not need a copy of the file."""
    fs, file_path = resolve_filesystem(path)
    with fs.open_input_file(file_path) as file:
        if file.size() > _MAX_TOKENIZER_BYTES:
            raise UsageError(f"{path} is too large to be a tokenizer")
        return spark.sparkContext.broadcast(file.read().decode())


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and `n_tokens`, including one EOS token. A null or empty text has a count of 1."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @releasing_memory
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches, ENCODING_BYTES):
            encoder = encoder or Encoder(tokenizer_bc.value)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": encoder.count(batch["text"]) + 1,
                }
            )

    return texts(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_tokens bigint"
    )


class Encoder:
    """Batch encoder that produces the same ids as tokenizing each full text, without adding special tokens.

    A plain byte-level BPE never merges across word boundaries, so texts are split at guaranteed boundaries and each
    distinct piece is encoded once, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._edges = _build_word_boundary_table()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json), self._edges)

    def encode(self, doc_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if self._token_bytes is None:
            encoded = [
                np.array(self._ids(text.as_py()), np.uint32) for text in doc_texts
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )

        pieces, text_offsets = self._cut(doc_texts)
        dict_array = pieces.dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def count(self, doc_texts: pa.Array) -> np.ndarray:
        """Count the ids that `encode` would return for each text, without holding them all in memory."""
        if self._token_bytes is None:
            return np.array(
                [len(self._ids(text.as_py())) for text in doc_texts], np.int64
            )

        splits = [
            (pieces.cast(pa.string()), offsets)
            for pieces, offsets in map(self._cut, _iter_chunks(doc_texts))
        ]
        # The system allocator releases old hash tables immediately on resize; Arrow's default pool retains them.
        dict_array = pc.dictionary_encode(
            pa.chunked_array([pieces for pieces, _ in splits]),
            memory_pool=pa.system_memory_pool(),
        )
        if not len(dict_array):
            return np.zeros(len(doc_texts), np.int64)
        encoded = map(
            self._encode_pieces, _iter_chunks(dict_array.chunks[-1].dictionary)
        )
        tokens_per_piece = np.concatenate(
            [ids.value_lengths().to_numpy() for ids in encoded]
        )
        piece_indices = pa.chunked_array([chunk.indices for chunk in dict_array.chunks])
        counts = [
            range_sums(
                tokens_per_piece[piece_indices.slice(start, len(pieces)).to_numpy()],
                offsets[:-1],
                offsets[1:],
            )
            for start, (pieces, offsets) in zip(
                sizes_to_offsets([len(pieces) for pieces, _ in splits]), splits
            )
        ]
        return np.concatenate(counts)

    def _cut(self, doc_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries. Return the flattened pieces and the offsets that delimit each text."""
        data, text_offsets = utf8_buffer(doc_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._edges[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(boundaries, text_offsets)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. Space-prefixed words are joined to reduce calls, then separated by token byte lengths."""
        data, byte_offsets = utf8_buffer(pieces)
        sizes = np.diff(byte_offsets)
        starts = byte_offsets[:-1]
        joinable = (
            (sizes > 1)
            & (data[starts] == ord(" "))
            & _is_non_whitespace_lead_byte(data.take(starts + 1, mode="clip"))
        )
        order = np.argsort(~joinable, kind="stable")
        words = pieces.filter(joinable).to_numpy(zero_copy_only=False)
        inputs = chain(
            map("".join, batched(words, _PIECES_PER_CALL)),
            pieces.filter(~joinable).to_pylist(),
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, inputs)), np.uint32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes[order])
        )
        return to_list_array(ids, token_offsets).take(np.argsort(order))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _iter_chunks(strings: pa.Array) -> Iterator[pa.Array]:
    for start, end in slices_by_weight(
        pc.binary_length(strings).to_numpy(), _CHUNK_BYTES
    ):
        yield strings.slice(start, end - start)


def _is_non_whitespace_lead_byte(lead_bytes: np.ndarray) -> np.ndarray:
    """Check which UTF-8 lead bytes cannot start whitespace. Non-ASCII whitespace starts with C2 or E1 to E3."""
    return (lead_bytes > 0x20) & ~np.isin(lead_bytes, [0xC2, 0xE1, 0xE2, 0xE3])


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits between."""
    # Final UTF-8 bytes of non-ASCII whitespace characters.
    whitespace_end_bytes = {*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
    non_whitespace_end_bytes = [
        byte for byte in range(0x21, 0xC0) if byte not in whitespace_end_bytes
    ]
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(non_whitespace_end_bytes, list(b" \t\r\n"))] = True
    is_boundary[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True
    return is_boundary


def _token_bytes(config: dict, is_boundary: np.ndarray) -> np.ndarray | None:
    """Return the byte length of each token, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    contents = [
        np.frombuffer(token["content"].encode(), np.uint8) for token in added_tokens
    ]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            is_boundary[content[:-1], content[1:]].any() or (content <= 0x20).any()
            for content in contents
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(content) for token, content in zip(added_tokens, contents)
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
