"""Occurrence-labelled k-mers, their Order MinHash sketches, and banded alignment of two sequences."""

import numpy as np

from rowferry.llm.arrays import GOLDEN_RATIO_64, mix64, hash_with_tags

_STRIPE = 256
_SKETCH_CELLS = 1 << 20


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make repeated k-mers distinct by hashing each with its occurrence index."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    occurrence_index = np.empty(len(kmers), np.uint64)
    occurrence_index[order] = np.arange(len(kmers)) - np.searchsorted(
        sorted_kmers, sorted_kmers
    )
    return mix64(kmers + occurrence_index * GOLDEN_RATIO_64)


def order_min_hash(
    labelled: np.ndarray, seeds: np.ndarray, num_samples: int
) -> np.ndarray:
    """For each seed, return a hash of its `num_samples` lowest-ranked k-mers, taken in text order."""
    num_samples = min(num_samples, len(labelled))
    positions = np.empty((len(seeds), num_samples), np.int64)
    batch_size = max(_SKETCH_CELLS // len(labelled), 1)
    for start in range(0, len(seeds), batch_size):
        ranks = np.outer(
            seeds[start : start + batch_size].astype(np.uint32) | 1,
            labelled.astype(np.uint32),
        )
        for sample in range(num_samples):
            min_positions = positions[start : start + batch_size, sample] = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
    positions.sort(axis=1)
    return (
        hash_with_tags(labelled[positions], np.arange(num_samples)).sum(axis=1) + seeds
    )


def edit_similarity(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> float | None:
    """Return 1 - edit distance / max length, or None if the similarity is below `threshold`."""
    max_length = max(len(left), len(right))
    max_distance = int(max_length * (1 - threshold) + 1e-9)
    # Each unmatched k-mer costs an edit, which gives a lower bound on the band width.
    band = max_length - len(
        np.intersect1d(
            label_occurrences(left), label_occurrences(right), assume_unique=True
        )
    )
    if band > max_distance:
        return None
    rows, columns = left.tolist(), right.tolist()
    while True:
        band = min(2 * band + 16, max_distance)
        if (distance := banded_edit_distance(rows, columns, band)) is not None:
            return 1 - distance / max_length
        if band == max_distance:
            return None


def banded_edit_distance(rows: list, columns: list, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds `limit`. Only diagonals reachable within `limit` are computed.

    Each column of the DP matrix is stored as two bit vectors, `pv` and `mv`, marking its +1 and -1 vertical deltas
    (Myers, JACM 1999). They cover rows `top` to `bottom`, and slide down the band with each stripe of columns.
    """
    length_diff = len(rows) - len(columns)
    if abs(length_diff) > limit:
        return None
    slack = (limit - abs(length_diff)) // 2
    upper_width = slack + max(-length_diff, 0)
    lower_width = slack + max(length_diff, 0)
    top = bottom = pv = mv = top_score = 0
    for start in range(0, len(columns), _STRIPE):
        stripe = columns[start : start + _STRIPE]
        new_top = max(start - upper_width, 0)
        new_bottom = min(start + len(stripe) + lower_width, len(rows))
        pv |= (1 << new_bottom - top) - (1 << bottom - top)
        dropped_mask = (1 << new_top - top) - 1
        top_score += (
            (pv & dropped_mask).bit_count()
            - (mv & dropped_mask).bit_count()
            + len(stripe)
        )
        pv = pv >> new_top - top
        mv = mv >> new_top - top
        top = new_top
        bottom = new_bottom
        match_masks = dict.fromkeys(stripe, 0)
        for bit, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << bit
        band_mask = (1 << bottom - top) - 1
        for symbol in stripe:
            eq = match_masks[symbol]
            xv, xh = eq | mv, ((eq & pv) + pv ^ pv) | eq
            ph = (mv | band_mask ^ (xh | pv)) << 1 | 1
            pv = ((pv & xh) << 1 | band_mask ^ (xv | ph)) & band_mask
            mv = ph & xv
    distance = top_score + pv.bit_count() - mv.bit_count() + len(rows) - bottom
    return distance if distance <= limit else None
