"""Length-bucketed batching, with bucket boundaries that minimise padding and a token budget per batch."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    get,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from rowferry.errors import UsageError, require_positive
from rowferry.llm.corpus import doc_id
from rowferry.operators.ordering import number_rows
from rowferry.operators.sizing import explode_range
from rowferry.workspace import materialise, temporary_steps


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the upper bounds of at most `buckets` buckets that minimise padding for a sequence length histogram.

    The bucket cost satisfies the quadrangle inequality, so each dynamic programming layer uses divide and conquer.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths.tolist())], np.int64
    )
    # min_costs[end] is the minimum number of tokens, including padding, needed for the `end` shortest lengths.
    min_costs = cum_counts * np.concatenate([[0], lengths])
    last_bucket_starts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_costs, starts = np.zeros_like(min_costs), np.zeros_like(min_costs)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = np.arange(min_start, min(max_start, end - 1) + 1)
                costs = (
                    min_costs[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                next_costs[end], starts[end] = costs.min(), candidates[costs.argmin()]
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        min_costs = next_costs
        last_bucket_starts.append(starts)
    ends = accumulate(
        reversed(last_bucket_starts),
        lambda end, starts: starts[end],
        initial=len(lengths),
    )
    return sorted(int(lengths[end - 1]) for end in ends if end)


def batch_by_length(
    counts: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents, given by `doc_id` and `n_tokens`, to padded batches and return one row per sequence.

    A document longer than `max_length` is split into several sequences (`piece`, `token_start`, `n_tokens`), never
    truncated. Each gets a `bucket`, that bucket's `padded_length`, a `batch_id` and a `slot` in the batch; indices
    are consecutive from 0. A batch holds as many padded sequences as fit in `token_budget`, and only a bucket's last
    batch may hold fewer. Each bucket is shuffled deterministically using `seed`. Duplicate rows and null ids are
    batched like any others; rows whose `n_tokens` is null or below 1 produce no sequences.
    """
    require_positive("max_length", max_length)
    require_positive("buckets", buckets)
    if token_budget < max_length:
        raise UsageError(
            f"a budget of {token_budget} tokens cannot hold a sequence of {max_length}"
        )

    total = col("n_tokens").cast("bigint")
    start = col("piece") * max_length
    last_piece = call_function("div", total - 1, lit(max_length))
    pieces = explode_range(
        counts.select(doc_id(), "n_tokens").filter(total > 0),
        "piece",
        lit(0),
        last_piece,
    )
    with temporary_steps(counts.sparkSession) as persist:
        sequences = materialise(
            pieces.select(
                "doc_id",
                col("piece").cast("int"),
                start.alias("token_start"),
                least(total - start, lit(max_length)).alias("n_tokens"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        # Safe to collect: the histogram covers every sequence but has at most `max_length` rows.
        histogram = dict(sequences.groupBy("n_tokens").count().collect())
        boundaries = optimal_boundaries(histogram, buckets) or [max_length]
        capacities = [token_budget // boundary for boundary in boundaries]
        sizes = np.bincount(
            np.searchsorted(boundaries, list(histogram)),
            list(histogram.values()),
            len(boundaries),
        )
        batch_offsets = [
            0,
            *accumulate(
                -(-int(size) // capacity) for size, capacity in zip(sizes, capacities)
            ),
        ]

        bucket = array_size(
            F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
        )
        sort_keys = [
            xxhash64(lit(seed), "doc_id", "piece"),
            "doc_id",
            "piece",
            "n_tokens",
            "row_no",
        ]
        numbered = number_rows(
            sequences.withColumn("bucket", bucket), sort_keys, within=["bucket"]
        )
        rank = col("position") - 1
        capacity = get(lit(capacities), "bucket")
        return persist(
            numbered.select(
                *("doc_id", "piece", "token_start", "n_tokens", "bucket"),
                get(lit(boundaries), "bucket").alias("padded_length"),
                (
                    get(lit(batch_offsets), "bucket")
                    + call_function("div", rank, capacity)
                ).alias("batch_id"),
                (rank % capacity).cast("int").alias("slot"),
            )
        )
