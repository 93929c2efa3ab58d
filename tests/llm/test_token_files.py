import os
import tracemalloc
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from rowferry.errors import UsageError
from rowferry.llm import token_files
from rowferry.llm.arrays import sizes_to_offsets
from rowferry.llm.frame_blocks import BLOCK, HEADER, decode_blocks, encode_blocks
from rowferry.llm.queries import token_stream_digests
from rowferry.llm.token_files import TokenFile, read_token_files, write_token_files
from rowferry.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.support import make_corpus, make_text
from tests.support import assert_same_rows, get_data_dir, table_rows

FRAGMENTS = [
    "a",
    "Bé",
    "à",
    "'s",
    "'",
    "7",
    ".",
    ",",
    "中",
    "😀",
    "\0",
    "<|endoftext|>",
    " ",
    "  ",
    "\n",
    "\t",
]
FRAGMENTS += ["\x1c", "\x85", "\xa0", " ", " ", "　"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_encodes_like(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [[*ids[start:end], 0] for start, end in pairwise(offsets)] == [
        encode_text(tokenizer, text) for text in texts
    ]
    assert (
        encoder.count(pa.array(["skipped", *texts])[1:]).tolist()
        == np.diff(offsets).tolist()
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert_encodes_like(tokenizer, encoder, texts)


def test_token_count_peak_traced_memory_is_below_input_size(encoder):
    texts = pa.array(
        [
            "",
            *[make_text(300, seed) for seed in range(50)] * 100,
            make_text(50_000, "long"),
            "",
            "",
        ]
    )
    tracemalloc.start()
    try:
        counts = encoder.count(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts.tolist() == np.diff(encoder.encode(texts)[1]).tolist()
    assert peak_bytes < texts.nbytes


def test_normalising_tokenizer_encodes_full_texts():
    normalising_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert_encodes_like(
        normalising_tokenizer,
        Encoder(normalising_tokenizer.to_str()),
        ["Two  Words.\n", "", make_text(50, 1)],
    )


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = [
        rng.integers(0, 1 << width, BLOCK) >> rng.integers(0, 9, BLOCK)
        for width in range(33)
    ]
    values = np.concatenate(
        [
            *blocks,
            [2**32 - 1] * BLOCK,
            [0] * (BLOCK - 1) + [2**32 - 1],
            [0] + [2**32 - 1] * (BLOCK - 1),
        ]
    )
    data, sizes = encode_blocks(values, percentile)
    assert decode_blocks(data, sizes_to_offsets(sizes)[:-1]).tolist() == values.tolist()


def test_outliers_become_exceptions_instead_of_widening_the_block():
    values = 1000 + np.arange(BLOCK) % 8
    values[[5, 77]] = 50_000
    data, _ = encode_blocks(values, 90)
    assert data[: HEADER.itemsize].view(HEADER).tolist() == [(1000, 3, 2, 2)]
    assert len(data) == HEADER.itemsize + BLOCK * 3 // 8 + 2 + 2 * 2


def test_edge_case_rows_round_trip_in_id_order_across_files(spark, tokenizer, tmp_path):
    rows = [
        (None, "no id"),
        (9, None),
        (-4, ""),
        (3, "twice"),
        (3, "twice"),
        (2**62, "big id"),
        (5, make_text(200_000, 5)),
    ]
    rows += [(100 - i, make_text(i, i)) for i in range(60)]
    manifest_df = write_token_files(
        make_corpus(spark, rows),
        str(tmp_path / "[a]"),
        default_tokenizer_path(),
        tokens_per_file=300,
    )
    (tmp_path / "[a]" / "left_by_a_lost_task.pfor").write_bytes(b"half")
    actual = read_token_files(spark, str(tmp_path / "[a]")).orderBy("start").collect()
    expected = [
        (doc_id, encode_text(tokenizer, text))
        for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    stream = [token for _, ids in expected for token in ids]
    largest_file = manifest_df.orderBy("n_tokens").tail(1)[0]
    with pa.OSFile(str(tmp_path / "[a]" / largest_file.file_name)) as file:
        assert (
            TokenFile(file).tokens(70_001, 70_700).tolist()
            == stream[largest_file.start :][70_001:70_700]
        )
    assert manifest_df.count() > 10


def test_token_stream_is_complete_after_tasks_fail_mid_write(
    spark, tokenizer, tmp_path, monkeypatch
):
    def fail_on_first_attempt(values, percentile):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return encode_blocks(values, percentile)

    monkeypatch.setattr(token_files, "encode_blocks", fail_on_first_attempt)
    rows = [(doc_id, make_text(300, doc_id)) for doc_id in range(3)]
    manifest_df = write_token_files(
        make_corpus(spark, rows), str(tmp_path), default_tokenizer_path()
    )
    assert len(list(tmp_path.glob("*.pfor"))) == 2 * manifest_df.count()
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == [
        encode_text(tokenizer, text) for _, text in rows
    ]


def test_empty_table_writes_empty_stream_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    write_token_files(make_corpus(spark, []), str(tmp_path), default_tokenizer_path())
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(UsageError, match="not empty"):
        write_token_files(
            make_corpus(spark, []), str(tmp_path), default_tokenizer_path()
        )


def test_truncated_file_is_rejected():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_token_stream_digests_match_reference(spark, tokenizer):
    data_dir = get_data_dir("sf0.001")
    expected = []
    start = 0
    for row in sorted(table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = encode_text(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_same_rows(token_stream_digests(spark, data_dir), expected)
