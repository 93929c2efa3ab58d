"""Scan candidates one block of dimensions at a time, with early termination (Gao and Long, SIGMOD 2023).

Vectors are decomposed into a norm and a randomly rotated direction. A candidate's inner product exceeds s only if the
squared distance between the directions is below 2 - 2s / (the product of the norms). After a random rotation, the
fraction of that distance in the first d of D dimensions follows a Beta(d / 2, (D - d) / 2) distribution. A partial
distance that is too large under that distribution rejects the hypothesis that the candidate is close enough.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Tolerance for rounding directions to single precision, so that ties are not pruned.
_ROUNDING = 1e-4
_VALUES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class Vectors:
    """Vectors with their ids and norms (`lengths`); `blocks` holds their rotated directions, split by column."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def rotate(
        cls,
        ids: np.ndarray,
        originals: np.ndarray,
        rotation: np.ndarray,
        block_size: int,
    ) -> "Vectors":
        directions, norms = normalised(originals)
        rotated = (directions @ rotation).astype(np.float32)
        blocks = np.hsplit(rotated, range(block_size, rotated.shape[1], block_size))
        return cls(
            ids, originals, norms, [np.ascontiguousarray(block) for block in blocks]
        )


def normalised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit directions and L2 norms of non-zero vectors, avoiding overflow and underflow."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return vectors / scale / norms, (scale * norms).ravel()


def scan(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    k: int,
    deviations: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate id and exact score of each query's top `k` candidates meeting `min_scores`.

    A candidate is pruned once its partial distance is `deviations` standard deviations above the expected value for
    one that just beats the current k-th best. Candidates must be sorted by id, so that ties keep the lower id.
    """
    limits = _partial_distance_thresholds(
        [block.shape[1] for block in queries.blocks], deviations
    )
    best_scores = np.full((len(min_scores), k), -np.inf)
    best_ids = np.zeros((len(min_scores), k), np.int64)
    max_batch_size = max(_VALUES_PER_STEP // queries.originals.size, 1)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches, because pruning needs a score threshold from earlier candidates.
        batch = slice(start, start := start + min(max(start, k), max_batch_size))
        thresholds = np.maximum(min_scores, best_scores[:, -1])
        with np.errstate(all="ignore"):
            cosines = thresholds[:, None] / np.outer(
                queries.lengths, candidates.lengths[batch]
            )
        query, candidate = _survivors(
            queries,
            [block[batch] for block in candidates.blocks],
            2 - 2 * cosines,
            limits,
        )
        ids = np.broadcast_to(candidates.ids[batch], cosines.shape)
        scores = np.full(cosines.shape, -np.inf)
        products = queries.originals[query] * candidates.originals[batch][candidate]
        scores[query, candidate] = np.cumsum(products, axis=1)[:, -1]
        scores[(ids == queries.ids[:, None]) | (scores < min_scores[:, None])] = -np.inf
        scores = np.hstack([best_scores, scores])
        ids = np.hstack([best_ids, ids])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best_scores = np.take_along_axis(scores, order, 1)
        best_ids = np.take_along_axis(ids, order, 1)
    query, rank = np.nonzero(best_scores > -np.inf)
    return query, best_ids[query, rank], best_scores[query, rank]


def _partial_distance_thresholds(
    block_sizes: list[int], deviations: float
) -> list[float]:
    """Return an upper confidence bound on the fraction of the squared distance accumulated after each block."""
    total = sum(block_sizes)
    means = [n_dims / total for n_dims in accumulate(block_sizes[:-1])]
    return [
        *(
            min(mean + deviations * (2 * mean * (1 - mean) / (total + 2)) ** 0.5, 1.0)
            for mean in means
        ),
        1.0,
    ]


def _survivors(
    queries: Vectors, blocks: list[np.ndarray], radii: np.ndarray, limits: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) pairs that pass every distance test, skipping later blocks for pruned pairs."""
    query_block = queries.blocks[0]
    candidate_block = blocks[0]
    partial = (
        (query_block**2).sum(axis=1)[:, None]
        + (candidate_block**2).sum(axis=1)
        - 2 * query_block @ candidate_block.T
    )
    query, candidate = np.nonzero(~(partial > radii * limits[0] + _ROUNDING))
    partial = partial[query, candidate]
    radii = radii[query, candidate]
    for query_block, candidate_block, limit in zip(
        queries.blocks[1:], blocks[1:], limits[1:]
    ):
        differences = query_block.take(query, axis=0) - candidate_block.take(
            candidate, axis=0
        )
        partial += np.einsum("ij,ij->i", differences, differences)
        active = np.flatnonzero(~(partial > radii * limit + _ROUNDING))
        query = query[active]
        candidate = candidate[active]
        partial = partial[active]
        radii = radii[active]
    return query, candidate
