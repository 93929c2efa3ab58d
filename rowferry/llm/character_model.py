"""A character 4-gram language model fitted on a whole corpus.

Characters are mapped to 32 symbols: a word separator, a digit, the 26 Latin letters, and four classes for all other
letters. The model is therefore a table of 2**20 values, regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import releasing_memory, text_slices
from rowferry.llm.corpus import texts

ORDER = 4
BITS = 5
GAP = 0
DIGIT = 1
FIRST_LETTER = 2
FIRST_OTHER = 28
SYMBOLS = 1 << BITS
CELLS = SYMBOLS**ORDER


def char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return FIRST_LETTER + ord(character) - ord("a")
    if character.isalpha():
        return FIRST_OTHER + ord(character) % (SYMBOLS - FIRST_OTHER)
    return DIGIT if character.isdigit() else GAP


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def code_points_to_symbols(codes: np.ndarray) -> np.ndarray:
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint8)
    lookup[unique_codes] = [char_to_symbol(chr(code)) for code in unique_codes.tolist()]
    return lookup[codes]


def ngram_cell_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the flat table index of each 4-gram along the last axis."""
    count = symbols.shape[-1] - ORDER + 1
    cells = symbols[..., :count].astype(np.int32)
    for offset in range(1, ORDER):
        cells <<= BITS
        cells |= symbols[..., offset : offset + count]
    return cells


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Return -ln P(last symbol | context) for each 4-gram. An empty corpus gives a uniform model."""
    grouped = (
        texts(docs)
        .select("text")
        .mapInArrow(_count_cells, "cell bigint, seen bigint")
        .groupBy("cell")
    )
    totals = grouped.agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["seen"].to_numpy(), CELLS
    ).reshape([SYMBOLS] * ORDER)
    # Witten-Bell smoothing: weight the lower-order model by the number of distinct symbols that follow each context.
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(ORDER - order)))
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


@releasing_memory
def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in text_slices(batches):
        # Pad each text to start from the same context, so the counts do not depend on partitioning.
        padded = "".join(
            f"{' ' * (ORDER - 1)}{text} "
            for text in pc.utf8_lower(batch["text"]).to_pylist()
        )
        counts += np.bincount(
            ngram_cell_indices(
                code_points_to_symbols(code_points(padded + " " * (ORDER - 1)))
            ),
            minlength=CELLS,
        )
    cells = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"cell": cells, "seen": counts[cells]})
