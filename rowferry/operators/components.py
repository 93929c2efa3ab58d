"""Connected components of a graph with integer nodes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rowferry.arrow import to_tuples
from rowferry.operators.skew import skew_safe_join
from rowferry.workspace import materialise, materialise_measured

EDGES_PER_TASK = 50_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the (`left`, `right`) edges with a representative of its `component`, ignoring self-loops.

    Each iteration contracts every node into its lowest-hash neighbour. This shrinks any graph, even a long chain, by
    a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once at most
    `edges_per_task` edges remain, a single task finishes with union-find.
    """
    contractions: list[DataFrame] = []
    edges, metrics = materialise_measured(_normalize_edges(edges))
    while metrics["rows"] > edges_per_task:
        representatives = materialise(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted = edges
        for side, other_side in (("left", "right"), ("right", "left")):
            contracted = skew_safe_join(
                contracted,
                representatives.toDF(side, f"new_{side}"),
                [side],
                other_side,
                census=edges,
            )
        edges, metrics = materialise_measured(
            _normalize_edges(
                contracted.select("new_left", "new_right").toDF("left", "right")
            )
        )

    labels = edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
    for representatives in reversed(contractions):
        joined_df = skew_safe_join(
            representatives,
            materialise(labels).toDF("leader", "component"),
            ["leader"],
            "node",
        )
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("left") != col("right"))
    return non_loop_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    lower_hash_node = when(
        hash_node("left") < hash_node("right"), col("left")
    ).otherwise(col("right"))
    candidates_df = edges.select(
        explode(array("left", "right")).alias("node"), lower_hash_node.alias("leader")
    )
    return candidates_df.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in to_tuples(batches):
        parent[find_root(right)] = find_root(left)
    nodes = list(parent)
    columns = [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())]
    yield pa.record_batch(columns, names=["node", "component"])
