"""Compact windows over hashed tokens, and related interval operations (Peng, Wang and Deng, SIGMOD 2023).

A passage is `length` consecutive tokens, identified by its start position. In the Cartesian tree of a text's token
hashes, every passage that contains a node and stays inside that node's subtree has the node as its minimum. One compact
window, an `anchor` with a range of starts from `first` to `last`, therefore represents all passages with that min-hash.
"""

import numpy as np

from rowferry.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    range_sums,
    hash_with_tags,
    segment_indices,
)


def compact_windows(
    hashes: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `anchor`, `first` and `last` of each Cartesian tree node that spans a passage.

    `hashes` are 32 bits wide and `is_start` marks the passages that lie within one text. A passage's node is the
    lowest common ancestor of its endpoints, which is a range minimum (the leftmost on ties). Doubling computes these
    for all passages at once, without visiting the many nodes whose subtrees are shorter than a passage.
    """
    minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < length:
        step = min(span, length - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    anchors = np.where(is_start[: len(minima)], minima.astype(np.int32), -1)
    bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
    is_valid = anchors[bounds[:-1]] >= 0
    return (
        anchors[bounds[:-1]][is_valid],
        bounds[:-1][is_valid],
        bounds[1:][is_valid] - 1,
    )


def merge_repeated_anchors(
    tokens: np.ndarray,
    anchor: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent windows whose anchors are the same token, as happens in repetitive text.

    A merged window keeps its first anchor, and only merged windows can have `last` greater than `anchor`. Windows
    are merged only within blocks of `block_size` start positions.
    """
    can_merge = (
        (np.diff(tokens[anchor]) == 0)
        & (first[1:] == last[:-1] + 1)
        & (np.diff(first // block_size) == 0)
    )
    merge_idx = np.flatnonzero(can_merge)
    return (
        np.delete(anchor, merge_idx + 1),
        np.delete(first, merge_idx + 1),
        np.delete(last, merge_idx),
    )


def trim_to_overlap_depth(
    groups: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each closed interval to its outermost points covered by at least `depth` intervals of its group.

    An interval with no such point is returned with first > last.
    """
    base = groups.astype(np.int64) << 32
    starts = np.sort(base + first)
    ends = np.sort(base + last)

    def filter_by_depth(points: np.ndarray) -> np.ndarray:
        return points[
            np.searchsorted(starts, points, "right") - np.searchsorted(ends, points)
            >= depth
        ]

    lows = np.append(filter_by_depth(starts), 1 << 62)
    highs = np.append(-(1 << 62), filter_by_depth(ends))
    low = lows[np.searchsorted(lows, base + first)]
    high = highs[np.searchsorted(highs, base + last, "right") - 1]
    return low - base, high - base


def merged(
    groups: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent closed intervals within each group.

    For each merged interval, returns the index of one of its input intervals, its `first` and its `last`.
    """
    order = np.lexsort((first, groups))
    base = groups[order].astype(np.int64) << 32
    max_end = np.maximum.accumulate(base + last[order])
    run_starts = np.flatnonzero(base + first[order] > np.append(-2, max_end[:-1]) + 1)
    return (
        order[run_starts],
        first[order[run_starts]],
        np.maximum.reduceat(last[order], run_starts),
    )


def copies(
    tokens: np.ndarray, indices: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count how often the token at each of `indices` occurs in the corresponding range [low, high)."""
    base = np.unique(tokens, return_inverse=True)[1] << 32
    keys = np.sort(base + np.arange(len(tokens)))
    return np.searchsorted(keys, base[indices] + high) - np.searchsorted(
        keys, base[indices] + low
    )


def surroundings(
    tokens: np.ndarray, positions: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summarise the context within `radius` of each token. `positions` must be in ascending order.

    Returns a rolling hash of each context's tokens and gaps, its token count, and how often its centre token occurs.
    """
    idx = np.arange(len(tokens))
    low = np.searchsorted(positions, positions - radius)
    high = np.searchsorted(positions, positions + radius, "right")
    powers, inverses = (
        np.cumprod(
            np.full(len(idx), pow(int(GOLDEN_RATIO_64), sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    gap_hashes = hash_with_tags(tokens, np.diff(positions, prepend=0))
    # The gap before the first token is outside the context, so it counts as 0.
    hashes = (
        hash_with_tags(tokens[low], 0) * powers[low]
        + range_sums(gap_hashes * powers, low + 1, high)
    ) * inverses
    return hashes, high - low, copies(tokens, idx, low, high)


def select_probe_tokens(
    freqs: np.ndarray, first: np.ndarray, last: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select probe tokens for each range, such that any matching text contains at least one of them.

    A matching text contains both endpoints of the range and at least `min_matches` of its tokens. It is enough to
    probe either one endpoint or all but `min_matches - 1` tokens, so the option with the lowest total frequency is
    used. Returns the `first` of each probe's range and the probe's position.
    """
    sizes = last - first + 1
    offsets = np.arange(sizes.max())
    costs = np.where(
        offsets < sizes[:, None],
        freqs[np.minimum(first[:, None] + offsets, last[:, None])],
        np.inf,
    )
    probes = (
        first[:, None]
        + np.argsort(costs, kind="stable")[:, : len(offsets) - min_matches + 1]
    )
    selected = offsets[: probes.shape[1]] <= (sizes - min_matches)[:, None]
    endpoint = np.where(freqs[first] <= freqs[last], first, last)
    use_endpoint = freqs[endpoint] <= (
        freqs[np.minimum(probes, last[:, None])] * selected
    ).sum(axis=1)
    probes[use_endpoint, 0], selected[use_endpoint, 1:] = endpoint[use_endpoint], False
    return first[np.nonzero(selected)[0]], probes[selected]


def find_similar_starts(
    source: np.ndarray,
    target: np.ndarray,
    sizes: np.ndarray,
    length: int,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region and start of each passage with both endpoints and at least `min_matches` tokens matched.

    `source` holds concatenated regions of the given `sizes`. Each has a counterpart in `target` that is longer by
    `length - min_matches` tokens at both ends, the furthest that edits can shift a token. Matching is one-to-one.
    """
    max_shift = length - min_matches
    region, position = segment_indices(sizes)
    aligned_idx = sizes_to_offsets(sizes + 2 * max_shift)[region] + position + max_shift
    matched = np.zeros(len(source), bool)
    target_matched = np.zeros(len(target), bool)
    for shift in sorted(range(-max_shift, max_shift + 1), key=abs):
        unmatched = np.flatnonzero(~matched)
        candidates = aligned_idx[unmatched] + shift
        is_match = (source[unmatched] == target[candidates]) & ~target_matched[
            candidates
        ]
        matched[unmatched[is_match]] = target_matched[candidates[is_match]] = True
    starts = np.flatnonzero(matched & (position + length <= sizes[region]))
    starts = starts[
        matched[starts + length - 1]
        & (range_sums(matched, starts, starts + length) >= min_matches)
    ]
    return region[starts], position[starts]
