"""Near-duplicate detection with Order MinHash (Marçais et al., Bioinformatics 2019).

Each text is represented as a sequence of five-word k-mers. Two texts are connected by an edge if they share a
signature and a banded alignment shows that their edit similarity, 1 - edit distance / max length, meets the threshold.
Unlike set-based similarity, this distinguishes a lightly edited copy from the same passages in a different order.
Duplicate classes are the connected components of this graph.

The algorithm avoids all-pairs comparison within buckets without capping bucket size:

1. Texts with identical words are deduplicated into a single node.
2. Each text is aligned with the most central text in its buckets, which resolves duplicate groups of any size.
3. Only buckets that still span several classes go on to prefix filtering. Two texts that can meet the threshold must
   share one of their rarest k-mers, so a bucket filled by boilerplate yields no candidate pairs, and no edge is lost.
4. If that would still yield many pairs, each text is first compared with one member of each k-mer's largest class.
   Duplicates that missed the central text can then join their class without being compared with every member, and
   only the remaining texts are paired.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from rowferry.errors import UsageError, require_positive
from rowferry.llm.alignment import edit_similarity, label_occurrences, order_min_hash
from rowferry.llm.arrays import releasing_memory, hash_with_tags, text_slices
from rowferry.llm.corpus import row_key, texts, join_findings
from rowferry.llm.words import SHINGLE_WORDS, SIMILARITY, shingle_hashes, word_hashes
from rowferry.operators.components import connected_components
from rowferry.operators.sizing import explode_range, broadcast_if_small
from rowferry.workspace import materialise, materialise_measured, temporary_steps

_ROW_KEY = "row_key struct<id: bigint, text: bigint>"
_PAIRS_PER_BLOCK = 256


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters.

    Each signature holds `samples` k-mers. A pair exactly at `threshold` shares no signature with probability
    `miss_rate`.
    """

    threshold: float = SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    samples: int = 4
    miss_rate: float = 0.001

    def __post_init__(self):
        require_positive("shingle_words", self.shingle_words)
        require_positive("samples", self.samples)
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise UsageError("threshold and miss_rate must lie between 0 and 1")

    @property
    def signatures(self) -> int:
        """Number of signatures needed to achieve `miss_rate`.

        At threshold t, aligned k-mers make up at least t / (2 - t) of a pair's union, and a signature collides if it
        samples only aligned k-mers.
        """
        collision_probability = (self.threshold / (2 - self.threshold)) ** self.samples
        return math.ceil(math.log(self.miss_rate) / math.log(1 - collision_probability))

    def needed(self, length: Column) -> Column:
        """Return the minimum number of k-mers a text of this length must share with another to meet the threshold."""
        return ceil(lit(self.threshold) * length - 1e-9)

    def kmers(self, text_array: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's k-mer hashes. A text shorter than one k-mer, even if empty, counts as a single k-mer."""
        words, bounds = word_hashes(text_array)
        shingles = shingle_hashes(words, self.shingle_words)
        for start, end in pairwise(bounds.tolist()):
            count = end - start - self.shingle_words + 1
            yield (
                shingles[start : start + count]
                if count > 0
                else shingle_hashes(words[start:end], end - start)
            )


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the lowest id in its class) and `class_size` (the class's row count).

    Case and whitespace are ignored, so null, empty and blank texts form one class. Long texts are aligned in full.
    Rows are grouped by text even if their id is duplicated or null; a class with only null ids has a null `class_id`.
    """
    with temporary_steps(docs.sparkSession) as persist_result:
        return persist_result(
            _assign_duplicate_classes(docs, method).select(
                "doc_id", col("first.doc_id").alias("class_id"), "class_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the lowest id in each duplicate class, with all its columns. Ties are broken arbitrarily."""
    with temporary_steps(docs.sparkSession) as persist_result:
        duplicates = _assign_duplicate_classes(docs, method).filter(
            col("class_size") > 1
        )
        duplicate_keys = duplicates.groupBy(
            "row_key", (col("row_key") == col("first.row_key")).alias("is_first")
        ).count()
        duplicate_keys = persist_result(
            duplicate_keys.filter(~col("is_first") | (col("count") > 1)).drop("count")
        )
    retained_rows = join_findings(docs, duplicate_keys, how="left_anti")
    deduplicated_rows = join_findings(
        docs, duplicate_keys.filter("is_first"), how="left_semi"
    ).dropDuplicates(["row_key"])
    return retained_rows.unionByName(deduplicated_rows).select("doc.*")


def with_both_texts(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add `left_text` and `right_text` to materialised (`left`, `right`) pairs. `bodies` has one `text` per `node`.

    The original of a large group is paired with every copy, making it a hot key. Pair rows are too small for adaptive
    query execution to detect the skew, yet each output row carries a full text. The join is therefore salted: a
    node's pairs are hashed into blocks of about 256, and its text is replicated once per block.
    """
    degrees = (
        pairs.select(explode(array("left", "right")).alias("node"))
        .groupBy("node")
        .count()
    )
    block_counts = degrees.select(
        "node", ceil(col("count") / _PAIRS_PER_BLOCK).alias("blocks")
    )
    hot_keys = broadcast_if_small(block_counts.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    replicated = explode_range(
        bodies.join(hot_keys, "node"), "block", lit(0), num_blocks - 1, identity="node"
    ).drop("blocks")
    salted_bodies = (
        bodies.join(hot_keys, "node", "left_anti")
        .withColumn("block", lit(0))
        .unionByName(replicated)
    )
    for side in ("left", "right"):
        salted_pairs = pairs.join(
            hot_keys.withColumnRenamed("node", side), side, "left"
        )
        salted_pairs = salted_pairs.withColumn(
            "block", pmod(xxhash64("left", "right"), num_blocks)
        ).drop("blocks")
        pairs = salted_pairs.join(
            salted_bodies.toDF(side, f"{side}_text", "block").hint("merge"),
            [side, "block"],
        ).drop("block")
    return pairs


def _assign_duplicate_classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `class_size`, with the keys of its class's canonical row in `first`."""
    sketches = materialise(_compute_sketches(docs, method))
    canonical_row = F.min(
        struct(col("doc_id").isNull().alias("is_null"), "doc_id", "row_key")
    ).alias("first")
    distinct_sketches = sketches.groupBy("digest", "signatures").agg(
        canonical_row, F.count("*").alias("copies")
    )
    nodes = materialise(
        distinct_sketches.withColumn("node", monotonically_increasing_id())
    )

    node_signatures = nodes.select("node", explode("signatures").alias("signature"))
    buckets = (
        node_signatures.groupBy("signature")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = materialise(
        node_signatures.join(broadcast_if_small(buckets), "signature")
    )
    candidate_nodes = nodes.join(
        members.select("node").distinct(), "node", "left_semi"
    ).select("node", "first.row_key")
    candidate_docs = join_findings(
        docs.select("doc_id", "text"), candidate_nodes, how="inner"
    )
    bodies = materialise(
        candidate_docs.select(
            "node", coalesce("doc.text", lit("")).alias("text")
        ).distinct()
    )

    compared_pairs = materialise(_central_pairs(members))
    edges = materialise(_aligned(compared_pairs, bodies, method))
    unresolved_nodes = _find_unresolved_nodes(
        members, materialise(connected_components(edges))
    )
    prefixes = _rare_kmer_prefixes(
        bodies.join(broadcast_if_small(unresolved_nodes), "node"), method
    )
    edges = edges.unionByName(
        _find_cross_class_edges(prefixes, compared_pairs, nodes, bodies, method)
    )

    node_classes = materialise(
        _with_class(nodes.drop("signatures"), materialise(connected_components(edges)))
    )
    classes = node_classes.groupBy("class").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    class_by_digest = materialise(
        node_classes.select("digest", "class").join(materialise(classes), "class")
    )
    return sketches.select("doc_id", "row_key", "digest").join(
        class_by_digest, "digest"
    )


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    seeds = hash_with_tags(np.uint64(0), np.arange(method.signatures))

    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            digests, signatures = [], []
            for kmers in method.kmers(batch["text"]):
                digests.append(blake2b(kmers, digest_size=16).digest())
                signatures.append(
                    order_min_hash(
                        label_occurrences(kmers), seeds, method.samples
                    ).view(np.int64)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "digest": digests,
                    "signatures": signatures,
                }
            )

    keyed_docs = texts(docs).select("doc_id", row_key(), "text")
    return keyed_docs.mapInArrow(
        sketch_batches,
        f"doc_id bigint, {_ROW_KEY}, digest binary, signatures array<bigint>",
    )


def _ordered_pair(node_a: Column | str, node_b: Column | str) -> list[Column]:
    return [
        least(node_a, node_b).alias("left"),
        greatest(node_a, node_b).alias("right"),
    ]


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the node in its buckets that has the most collisions, which is likely the original.

    The pair from every two-node bucket is also included.
    """
    centrality = members.groupBy("node").agg(F.sum(col("size") - 1).alias("collisions"))
    by_signature = members.join(centrality, "node").groupBy("signature")
    centres = materialise(
        by_signature.agg(F.max(struct("collisions", "node")).alias("centre"))
    )
    candidates = members.join(centres, "signature").filter(
        col("node") != col("centre.node")
    )
    best_centres = candidates.groupBy("node").agg(F.max("centre").alias("centre"))
    pairs = best_centres.unionByName(
        candidates.filter(col("size") == 2).select("node", "centre")
    )
    return pairs.select(*_ordered_pair("node", "centre.node")).distinct()


def _aligned(pairs: DataFrame, bodies: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the pairs whose edit similarity meets the threshold."""

    @releasing_memory
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, columns=("left_text", "right_text")):
            kmer_pairs = zip(
                method.kmers(batch["left_text"]), method.kmers(batch["right_text"])
            )
            is_similar = [
                edit_similarity(left, right, method.threshold) is not None
                for left, right in kmer_pairs
            ]
            yield batch.select(["left", "right"]).filter(is_similar)

    return with_both_texts(pairs, bodies).mapInArrow(
        verify_pairs, "left bigint, right bigint"
    )


def _with_class(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        rows.join(components, "node", "left")
        .withColumn("class", coalesce("component", "node"))
        .drop("component")
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `node` and `class` of texts in buckets that span several classes and are not yet fully compared."""
    member_classes = materialise(
        _with_class(members.filter(col("size") > 2), components)
    )
    buckets = member_classes.groupBy("signature").agg(
        (F.min("class") != F.max("class")).alias("is_mixed")
    )
    mixed_buckets = broadcast_if_small(buckets.filter("is_mixed").select("signature"))
    return (
        member_classes.join(mixed_buckets, "signature", "left_semi")
        .select("node", "class")
        .distinct()
    )


def _rare_kmer_prefixes(bodies: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each text's rarest k-mers for prefix filtering.

    Up to a fraction 1 - threshold of a text's k-mers may go unmatched. Those found in no other class can never match;
    if that leaves a budget of r mismatches, a similar text must contain one of the r + 1 rarest remaining k-mers.
    A k-mer's `reach` is the number of the text's cross-class k-mers from that one onward, in rarest-first order.
    """

    @releasing_memory
    def label_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            labelled = [
                label_occurrences(kmers).view(np.int64)
                for kmers in method.kmers(batch["text"])
            ]
            yield pa.record_batch(
                {"node": batch["node"], "class": batch["class"], "kmers": labelled}
            )

    labelled = bodies.mapInArrow(
        label_kmers, "node bigint, class bigint, kmers array<bigint>"
    )
    kmers = labelled.select(
        "node",
        "class",
        array_size("kmers").alias("length"),
        explode("kmers").alias("kmer"),
    )
    counts = kmers.groupBy("kmer").agg(
        F.count("*").alias("texts"), (F.min("class") != F.max("class")).alias("crosses")
    )
    cross_class_kmers = kmers.join(
        broadcast_if_small(counts.filter("crosses").drop("crosses")), "kmer"
    )
    by_rarity = sort_array(collect_list(struct("texts", "kmer")))["kmer"].alias("kmers")
    sorted_kmers = (
        cross_class_kmers.groupBy("node", "class", "length")
        .agg(by_rarity)
        .withColumn("shared", array_size("kmers"))
    )
    prefix = F.slice(
        "kmers", 1, greatest(col("shared") - method.needed(col("length")) + 1, lit(0))
    )
    prefixes = sorted_kmers.select(
        "node", "class", "length", "shared", posexplode(prefix).alias("rank", "kmer")
    )
    max_overlap = (col("shared") - col("rank")).alias("reach")
    return materialise(prefixes.select("kmer", "node", "class", "length", max_overlap))


def _find_cross_class_edges(
    prefixes: DataFrame,
    compared_pairs: DataFrame,
    nodes: DataFrame,
    bodies: DataFrame,
    method: OrderMinHash,
) -> DataFrame:
    """Return edges that connect all classes with a pair of similar texts between them.

    Comparing against the k-mer leaders yields at most one pair per prefix row. This repeats while the remaining pairs
    outnumber those rows and at least halve on each pass. A final pass compares all remaining cross-class pairs.
    """
    edges = compared_pairs.limit(0)
    prev_pair_count = math.inf
    while True:
        leaders, metrics = materialise_measured(
            _select_kmer_leaders(prefixes), pairs=F.sum("pairs"), texts=F.sum("texts")
        )
        probe_prefixes = prefixes.join(leaders, ["kmer", "class"], "left_anti")
        is_last_pass = (
            not metrics["rows"]
            or not metrics["texts"] < metrics["pairs"] <= prev_pair_count / 2
        )
        pairs = _find_candidate_pairs(
            probe_prefixes, prefixes if is_last_pass else leaders, method
        )
        pairs = materialise(
            _filter_by_shared_signature(
                pairs.join(compared_pairs, compared_pairs.columns, "left_anti"), nodes
            )
        )
        new_edges = materialise(_aligned(pairs, bodies, method))
        edges = edges.unionByName(new_edges)
        compared_pairs = compared_pairs.unionByName(pairs)
        prev_pair_count = metrics["pairs"]
        if is_last_pass:
            return edges
        prefixes = materialise(_with_merged_classes(prefixes, new_edges))


def _select_kmer_leaders(prefixes: DataFrame) -> DataFrame:
    """Return a leader for each k-mer, along with the k-mer's `texts` and `pairs` counts.

    The leader is the member of the k-mer's largest class with the highest `reach` / `length` ratio. That class is
    excluded from the probe side of the join, so a duplicate group is never joined to itself.
    """
    member = struct(
        (col("reach") / col("length")).alias("spare"), "node", "length", "reach"
    )
    classes = prefixes.groupBy("kmer", "class").agg(
        F.count("*").alias("size"), F.max(member).alias("member")
    )
    kmers = classes.groupBy("kmer").agg(
        F.max(struct("size", "class", "member")).alias("largest"),
        F.sum("size").alias("texts"),
    )
    pair_count = (
        (col("texts") - col("largest.size")).cast("double") * col("texts")
    ).alias("pairs")
    return kmers.select(
        "kmer", "largest.class", "largest.member.*", "texts", pair_count
    ).drop("spare")


def _find_candidate_pairs(
    probe_prefixes: DataFrame, target_prefixes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return cross-class pairs sharing a prefix k-mer whose overlap bound (`reach`) is sufficient on both sides."""
    is_candidate = (col("one.class") != col("other.class")) & (
        least("one.reach", "other.reach")
        >= method.needed(greatest("one.length", "other.length"))
    )
    joined = probe_prefixes.alias("one").join(target_prefixes.alias("other"), "kmer")
    return (
        joined.filter(is_candidate)
        .select(*_ordered_pair("one.node", "other.node"))
        .distinct()
    )


def _with_merged_classes(prefixes: DataFrame, edges: DataFrame) -> DataFrame:
    node_classes = prefixes.select("node", "class").distinct()
    for side in ("left", "right"):
        edges = edges.join(node_classes.toDF(side, f"{side}_class"), side)
    class_mapping = broadcast_if_small(
        connected_components(
            edges.select("left_class", "right_class").toDF("left", "right")
        )
    )
    merged = prefixes.join(class_mapping.toDF("class", "merged"), "class", "left")
    return merged.withColumn("class", coalesce("merged", "class")).drop("merged")


def _filter_by_shared_signature(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.select("node", "signatures").toDF(side, f"{side}_signatures"), side
        )
    return pairs.filter(arrays_overlap("left_signatures", "right_signatures")).select(
        "left", "right"
    )
