"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index and `dimension_scan`.

Input rows have an integer `vec_id` and an `embedding`. A row is excluded, as both query and candidate, if its id is
null or its vector is null, empty or zero, has a null or non-finite component, or differs from the most common
dimension. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rowferry.errors import require_positive
from rowferry.llm.arrays import to_list_array, sizes_to_offsets
from rowferry.llm.dimension_scan import Vectors, normalised, scan
from rowferry.operators.sizing import target_parallelism
from rowferry.workspace import materialise, materialise_measured, temporary_steps

_BLOCK_DIMENSIONS = 16
# Approximate sizes, in vector components, of a stored IVF list chunk and of a block of queries probing that list.
_VALUES_PER_CHUNK = 1 << 17
_VALUES_PER_QUERY_BLOCK = 1 << 15
_SAMPLE_PER_LIST = 16
_CALIBRATION_QUERIES = 200
_KMEANS_ITERATIONS = 10
_ROWS_PER_MATMUL = 1024


@dataclass(frozen=True)
class VectorIndex:
    """IVF index that assigns each valid vector to its nearest centroid's list.

    `pieces` stores the lists in chunks. The size of the other fields is bounded by the training sample.
    """

    pieces: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_values: int = 1 << 22, seed: int = 0
    ) -> "VectorIndex":
        """Fit centroids on a hash-based sample of at most `sample_values` components, then index all rows."""
        require_positive("sample_values", sample_values)
        with temporary_steps(vectors.sparkSession) as persist_result:
            dimension_counts = (
                _filter_valid_vectors(vectors)
                .groupBy(array_size("vector").alias("dimension"))
                .count()
            )
            dimension, row_count = dimension_counts.orderBy(
                desc("count"), "dimension"
            ).first() or (1, 0)
            valid_vectors = materialise(_prepare_vectors(vectors, dimension))
            rng = np.random.default_rng(seed)
            sample = _to_matrix(
                _sample_by_hash(
                    valid_vectors, row_count, max(sample_values // dimension, 1)
                ).toArrow()["vector"],
                dimension,
            )
            num_lists = max(
                min(round(math.sqrt(row_count) / 4), len(sample) // _SAMPLE_PER_LIST), 1
            )
            centroids = (
                _spherical_kmeans(sample, num_lists)
                if len(sample)
                else np.ones((1, dimension))
            )
            rotation, _ = np.linalg.qr(rng.standard_normal((dimension, dimension)))

            assigned = materialise(
                _assign_ivf_lists(
                    valid_vectors, centroids, np.ones(num_lists), 1, 0
                ).withColumn("list_no", get("lists", 0))
            )
            list_sizes = _list_counts(assigned, num_lists)

            def serialise_chunk(key: tuple, table: pa.Table) -> pa.Table:
                chunk = _rotate_vectors(table.sort_by("vec_id"), rotation)
                columns = chunk.ids, chunk.originals, chunk.lengths
                buffers = dict(
                    zip(
                        ("ids", "originals", "lengths"),
                        (values.tobytes() for values in columns),
                    )
                )
                blocks = [block.tobytes() for block in chunk.blocks]
                return pa.Table.from_pylist(
                    [
                        {
                            "list_no": key[0].as_py(),
                            "piece": key[1].as_py(),
                            **buffers,
                            "blocks": blocks,
                        }
                    ]
                )

            chunked = assigned.withColumn(
                "piece",
                _hash_partition_id(
                    _num_list_partitions(list_sizes * dimension, _VALUES_PER_CHUNK)
                ),
            )
            schema = "list_no bigint, piece bigint, ids binary, originals binary, lengths binary, blocks array<binary>"
            return cls(
                persist_result(
                    chunked.groupBy("list_no", "piece").applyInArrow(
                        serialise_chunk, schema
                    )
                ),
                centroids,
                list_sizes,
                rotation,
            )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        probes: int | None = None,
        deviations: float = 3.0,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and exact float64 `score`.

        A query's own id is excluded, ties go to the lower id, and all candidates are returned if there are fewer than
        `k`. By default, `probes` is the smallest number of lists that achieves `recall` on a sample of up to 200
        queries, measured against brute-force ground truth.
        """
        require_positive("k", k)
        with temporary_steps(queries.sparkSession) as persist_result:
            valid_queries, metrics = materialise_measured(
                _prepare_vectors(queries, len(self.rotation))
            )
            probes = probes or self._probes_for(
                _sample_by_hash(valid_queries, metrics["rows"], _CALIBRATION_QUERIES),
                k,
                recall,
            )
            routed_queries = materialise(
                _assign_ivf_lists(
                    valid_queries, self.centroids, self.list_sizes, probes, k + 1
                )
            )
            # Scan the nearest lists first. Their k-th score is a lower bound that prunes most candidates in the rest.
            initial_probes = -(-probes // 8)
            first_pass = routed_queries.withColumn(
                "lists", F.slice("lists", 1, initial_probes)
            )
            initial_top_k = materialise(
                _top_k_per_query(
                    self._scan(
                        first_pass.withColumn("floor", lit(-math.inf)), k, deviations
                    ),
                    k,
                )
            )
            lower_bounds = (
                initial_top_k.filter(col("rank") == k)
                .select("query_id", "score")
                .toDF("vec_id", "floor")
            )
            second_pass = routed_queries.withColumn(
                "lists", F.slice("lists", initial_probes + 1, len(self.centroids))
            )
            second_pass = materialise(
                second_pass.join(lower_bounds, "vec_id", "left").fillna(
                    {"floor": -math.inf}
                )
            )
            return persist_result(
                _top_k_per_query(
                    initial_top_k.drop("rank").unionByName(
                        self._scan(second_pass, k, deviations)
                    ),
                    k,
                ).drop("list_no")
            )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search that scans every list with probabilistic pruning disabled."""
        return self.search(queries, k, probes=len(self.centroids), deviations=math.inf)

    def _probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        routed_queries = materialise(
            _assign_ivf_lists(
                queries, self.centroids, self.list_sizes, len(self.centroids), 0
            )
        )
        ground_truth = _top_k_per_query(
            self._scan(routed_queries.withColumn("floor", lit(-math.inf)), k, math.inf),
            k,
        )
        with_probe_order = ground_truth.join(
            routed_queries.select(col("vec_id").alias("query_id"), "lists"), "query_id"
        )
        required_probes = with_probe_order.agg(
            percentile(array_position("lists", col("list_no")), recall)
        ).first()[0]
        return math.ceil(required_probes or 1)

    def _scan(self, routed_queries: DataFrame, k: int, deviations: float) -> DataFrame:
        """Score each chunk of an IVF list against each block of queries that probe that list."""
        rotation_broadcast = routed_queries.sparkSession.sparkContext.broadcast(
            self.rotation
        )

        def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (tile for batch in batches for tile in batch.to_struct_array()):
                query_block = pa.Table.from_struct_array(tile["queries"].values)
                queries, ids = _rotate_vectors(
                    query_block, rotation_broadcast.value
                ), np.frombuffer(tile["ids"].as_py(), np.int64)
                originals, norms = (
                    np.frombuffer(tile[name].as_py())
                    for name in ("originals", "lengths")
                )
                blocks = [
                    np.frombuffer(buffer, np.float32).reshape(len(ids), -1)
                    for buffer in tile["blocks"].as_py()
                ]
                candidates = Vectors(
                    ids, originals.reshape(len(ids), -1), norms, blocks
                )
                query_indices, vec_ids, scores = scan(
                    queries, candidates, query_block["floor"].to_numpy(), k, deviations
                )
                list_no = np.full(len(query_indices), tile["list_no"].as_py())
                yield pa.record_batch(
                    {
                        "query_id": queries.ids[query_indices],
                        "vec_id": vec_ids,
                        "score": scores,
                        "list_no": list_no,
                    }
                )

        dimension = len(self.rotation)
        query_probes = routed_queries.withColumn("list_no", explode("lists"))
        block_no = _hash_partition_id(
            _num_list_partitions(
                _list_counts(query_probes, len(self.centroids)) * dimension,
                _VALUES_PER_QUERY_BLOCK,
            )
        )
        query_blocks = query_probes.groupBy("list_no", block_no.alias("block_no")).agg(
            collect_list(struct("vec_id", "vector", "floor")).alias("queries")
        )
        chunk_no = explode(
            sequence(
                lit(0),
                _num_list_partitions(self.list_sizes * dimension, _VALUES_PER_CHUNK)
                - 1,
            )
        )
        replicated_blocks = query_blocks.withColumn("piece", chunk_no).repartition(
            target_parallelism(routed_queries), "list_no", "piece"
        )
        tiles = replicated_blocks.join(self.pieces.hint("merge"), ["list_no", "piece"])
        return tiles.mapInArrow(
            scan_tiles, "query_id bigint, vec_id bigint, score double, list_no bigint"
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (`query_id`, `vec_id`) pairs in `results`, or 1 if `ground_truth` is empty."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # NaN sorts above infinity, so the infinity check also rejects it.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = array_size(array_compact("vector")) == array_size("vector")
    return df.filter(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _prepare_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        array_size("vector") == dimension
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _sample_by_hash(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest hashes, pre-filtering so that few rows reach the final task."""
    hash_fraction = pmod(xxhash64("vec_id", lit("sample")), 1 << 52) / (1 << 52)
    return (
        df.filter(hash_fraction * row_count < 2 * sample_size + 100)
        .orderBy(hash_fraction, "vec_id")
        .limit(sample_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _rotate_vectors(table: pa.Table, rotation: np.ndarray) -> Vectors:
    return Vectors.rotate(
        table["vec_id"].to_numpy(),
        _to_matrix(table["vector"], len(rotation)),
        rotation,
        _BLOCK_DIMENSIONS,
    )


def _spherical_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    unit_vectors, _ = normalised(sample)
    centroids = unit_vectors[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(
            unit_vectors, -(-len(unit_vectors) // _ROWS_PER_MATMUL)
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalised(sums[is_nonzero])[0]
    return centroids


def _assign_ivf_lists(
    df: DataFrame,
    centroids: np.ndarray,
    list_sizes: np.ndarray,
    probes: int,
    min_candidates: int,
) -> DataFrame:
    """Add a `lists` column with the `probes` nearest IVF lists, extended as needed to cover `min_candidates` rows."""
    index_broadcast = df.sparkSession.sparkContext.broadcast((centroids, list_sizes))

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_matrix, sizes = index_broadcast.value
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_MATMUL):
                batch_slice = batch.slice(start, _ROWS_PER_MATMUL)
                unit_vectors, _ = normalised(
                    _to_matrix(batch_slice["vector"], centroid_matrix.shape[1])
                )
                probe_order = np.argsort(-unit_vectors @ centroid_matrix.T, axis=1)
                preceding_rows = (
                    np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
                )
                probe_mask = (np.arange(len(centroid_matrix)) < probes) | (
                    preceding_rows < min_candidates
                )
                yield batch_slice.append_column(
                    "lists",
                    to_list_array(
                        probe_order[probe_mask],
                        sizes_to_offsets(probe_mask.sum(axis=1)),
                    ),
                )

    return df.mapInArrow(
        assign_lists, "vec_id bigint, vector array<double>, lists array<bigint>"
    )


def _list_counts(df: DataFrame, num_lists: int) -> np.ndarray:
    counts = df.groupBy("list_no").count().toArrow()
    return np.bincount(
        counts["list_no"].to_numpy(), counts["count"].to_numpy(), num_lists
    )


def _num_list_partitions(
    values_per_list: np.ndarray, values_per_partition: int
) -> Column:
    """Return the partition count for the row's IVF list, given the number of vector components in each list."""
    counts = np.maximum(np.ceil(values_per_list / values_per_partition), 1)
    return get(
        expr(f"array({', '.join(f'{count:.0f}L' for count in counts)})"),
        col("list_no").cast("int"),
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions)


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list_no"
    ).filter(col("rank") <= k)
