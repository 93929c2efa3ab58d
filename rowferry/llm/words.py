"""Hash words and word shingles. A word is a case-insensitive sequence of non-whitespace characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_ranges,
    mix64,
    utf8_buffer,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# The characters Arrow treats as whitespace, for use inside a Spark regex character class.
WHITE_SPACE = r"\t-\r\x1C-\x20\x85\p{Z}"


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words, the byte offsets of the words, and the word offsets of the texts."""
    word_lists = pc.utf8_split_whitespace(texts)
    data, offsets = utf8_buffer(word_lists.flatten())
    sizes = np.diff(offsets)
    return (
        data,
        sizes_to_offsets(sizes[sizes > 0]),
        sizes_to_offsets(sizes > 0)[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words as a flat array, and the offsets that delimit each text."""
    data, byte_offsets, text_offsets = split_words(pc.utf8_lower(texts))
    return hash_ranges(data, byte_offsets[:-1], np.diff(byte_offsets)), text_offsets


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of `size` consecutive words. The result is empty if there are fewer than `size` words."""
    n_shingles = max(len(words) - size + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += words[offset : offset + n_shingles]
    return mix64(hashes)
