import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rowferry.llm import dimension_scan
from rowferry.llm.dimension_scan import Vectors, scan
from rowferry.llm.neighbours import VectorIndex, compute_recall
from rowferry.llm.queries import nearest_embeddings
from tests.support import assert_same_rows, get_data_dir, table_rows


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        dict.fromkeys(("vector", "score", "list_no", "rank"), lit("mine"))
    )


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id])).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(actual, ground_truth):
    return len(
        {(row[0], row[2]) for row in actual}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_meets_target_recall_with_exact_scores_on_sample_data(spark):
    input_dir = get_data_dir("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(input_dir, "embeddings")
    }
    actual = nearest_embeddings(spark, input_dir).collect()
    ground_truth = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    )
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.95
    assert all(
        row.score
        == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in actual
    )


def test_handles_varying_norms_and_skew_from_duplicate_vectors(spark, nothing_is_small):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((12, 200))
    matrix = (
        centroids[rng.integers(0, 12, 2400)] + 0.5 * rng.standard_normal((2400, 200))
    ) * rng.uniform(0.5, 2, (2400, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = VectorIndex.build(vectors_df)
    queries = vectors_df.filter("vec_id % 50 = 0")
    exact_neighbours = index.exact_search(queries, 10)
    assert_same_rows(exact_neighbours, brute_force_knn(vectors, range(0, 2400, 50), 10))
    assert compute_recall(index.search(queries, 10), exact_neighbours) >= 0.95
    assert index.pieces.count() > np.count_nonzero(index.list_sizes)


def test_most_candidates_are_pruned_before_last_block(monkeypatch):
    rng = np.random.default_rng(2)
    unpruned_counts = []
    matrix = rng.standard_normal((20, 128))[
        rng.integers(0, 20, 4000)
    ] + 0.3 * rng.standard_normal((4000, 128))
    rotation, _ = np.linalg.qr(rng.standard_normal((128, 128)))
    candidates, queries = (
        Vectors.rotate(np.arange(count), matrix[:count], rotation, 16)
        for count in (4000, 50)
    )
    original_survivors = dimension_scan._survivors

    def spy_survivors(query_batch, blocks, radii, limits):
        unpruned_counts.append(
            len(original_survivors(query_batch, blocks[:2], radii, limits[:2])[0])
        )
        return original_survivors(query_batch, blocks, radii, limits)

    monkeypatch.setattr(dimension_scan, "_survivors", spy_survivors)
    query_ids, neighbour_ids, _ = scan(
        queries, candidates, np.full(50, -np.inf), 5, 3.0
    )
    assert sum(unpruned_counts) < 0.15 * 50 * 4000
    assert (
        recall(
            zip(query_ids, query_ids, neighbour_ids),
            list(brute_force_knn(dict(enumerate(matrix)), range(50), 5)),
        )
        >= 0.98
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [2.0, 1.0],
        3: [2.0, 1.0],
        4: [-1.0, 1e-30],
        5: [3e30, -3e30],
    }
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [1.0, -math.inf]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            *invalid_rows,
            (12, [1.0, 2.0, 3.0]),
            (None, [1.0, 1.0]),
            (2, [2.0, 1.0]),
            (3, [1.0, 9.0]),
        ],
    )
    assert_same_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 20),
        brute_force_knn(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert VectorIndex.build(vectors_df).search(vectors_df, 3).count() == 0
