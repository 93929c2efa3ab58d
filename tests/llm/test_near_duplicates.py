from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from rowferry.llm import alignment, near_duplicates
from rowferry.llm.alignment import (
    banded_edit_distance,
    label_occurrences,
    order_min_hash,
)
from rowferry.llm.arrays import hash_with_tags
from rowferry.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    with_both_texts,
)
from rowferry.llm.queries import near_duplicate_groups
from tests.llm.support import (
    make_corpus,
    apply_random_edits,
    collect_retained_rows,
    make_text,
)
from tests.support import assert_same_rows, get_data_dir, table_rows


def full_edit_distance(left, right):
    offsets = row = np.arange(len(right) + 1)
    for i, symbol in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (np.array(right) != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(rows):
    tokens = {doc_id: text.lower().split() for doc_id, text in rows}
    kmers = {
        doc_id: [hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, 1))]
        for doc_id, w in tokens.items()
    }
    kmer_counts, clusters = {
        doc_id: Counter(hashes) for doc_id, hashes in kmers.items()
    }, {doc_id: {doc_id} for doc_id in kmers}
    for left, right in combinations(kmers, 2):
        max_length = max(len(kmers[left]), len(kmers[right]))
        if (
            right not in clusters[left]
            and 5 * (kmer_counts[left] & kmer_counts[right]).total() >= 4 * max_length
        ):
            if 5 * full_edit_distance(kmers[left], kmers[right]) <= max_length:
                clusters |= dict.fromkeys(
                    merged := clusters[left] | clusters[right], merged
                )
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


@settings(max_examples=600)
@given(
    *[st.lists(st.integers(0, 2), max_size=25)] * 2,
    st.integers(0, 20),
    st.integers(1, 8),
)
def test_banded_edit_distance_matches_full_distance_within_limit(
    monkeypatch, left, right, limit, stripe
):
    monkeypatch.setattr(alignment, "_STRIPE", stripe)
    distance = full_edit_distance(left, right)
    assert banded_edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_minhash_collision_rate_matches_theory_and_depends_on_order_and_repeats():
    seeds = hash_with_tags(np.uint64(1), np.arange(3000))
    kmers = hash_with_tags(np.uint64(2), np.arange(240))

    def collision_rate(left, right):
        return np.equal(
            *(
                order_min_hash(label_occurrences(side), seeds, 4)
                for side in (left, right)
            )
        ).mean()

    assert collision_rate(kmers[:200], kmers[40:]) == pytest.approx(
        (160 / 240) ** 4, abs=0.03
    )
    assert collision_rate(kmers, kmers[::-1]) == 0
    assert collision_rate(kmers[:10], np.tile(kmers[:10], 10)) < 0.01


def test_matches_brute_force_on_chains_large_clusters_and_boilerplate(
    spark, nothing_is_small
):
    original = make_text(200, "original")
    boilerplate = make_text(70, "boilerplate")
    chain = [make_text(150, "chain")]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 4, step))
    boilerplate_texts = [
        f"{boilerplate} {make_text(8 + i % 40, i)}" for i in range(120)
    ]
    copies = [apply_random_edits(original, i % 12, i) for i in range(100)]
    rows = list(
        enumerate(
            [
                *boilerplate_texts,
                *copies,
                *chain,
                *(apply_random_edits(text, 1, text) for text in boilerplate_texts[::7]),
            ]
        )
    )
    expected = brute_force_clusters(rows)
    assert 50 < len({row[1] for row in expected}) < 150
    assert_same_rows(near_duplicate_classes(make_corpus(spark, rows)), expected)


def test_duplicates_not_paired_with_centre_are_clustered_without_all_pairs_comparison(
    spark, monkeypatch
):
    original_central_pairs = near_duplicates._central_pairs
    original_aligned = near_duplicates._aligned
    pair_counts = []

    def spy_aligned(pairs, *args):
        pair_counts.append(pairs.count())
        return original_aligned(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", spy_aligned)
    monkeypatch.setattr(
        near_duplicates,
        "_central_pairs",
        lambda members: original_central_pairs(members).limit(150),
    )
    rows = [
        (doc_id, f"{make_text(100, 'original')} {make_text(3, doc_id)}")
        for doc_id in range(300)
    ]
    assert_same_rows(
        near_duplicate_classes(make_corpus(spark, rows)),
        [(doc_id, 0, len(rows)) for doc_id, _ in rows],
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_reordered_passages_are_not_duplicates(spark):
    passages = [make_text(150, seed) for seed in range(4)]
    rows = [
        (1, " ".join(passages)),
        (2, " ".join(reversed(passages))),
        (3, "\n".join(passages).upper()),
    ]
    assert_same_rows(
        near_duplicate_classes(make_corpus(spark, rows)),
        [(1, 1, 2), (2, 2, 1), (3, 1, 2)],
    )


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    long_text = make_text(100_000, "long")
    retained_rows = [
        (1, None),
        (4, "two words"),
        (5, "two other"),
        (6, "twice"),
        (6, "same id"),
        (None, "no id"),
        (8, long_text),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (None, "Two  words"),
        (6, "twice"),
        (None, "no id"),
        (9, apply_random_edits(long_text, 40, 1)),
    ]
    docs = make_corpus(spark, duplicate_rows + retained_rows)
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (None, 4, 2),
        (5, 5, 1),
        (6, 6, 2),
        (6, 6, 2),
        (6, 6, 1),
    ]
    assert_same_rows(
        near_duplicate_classes(docs),
        [*expected, (None, None, 2), (None, None, 2), (8, 8, 2), (9, 8, 2)],
    )
    assert collect_retained_rows(drop_near_duplicates(docs)) == sorted(
        retained_rows, key=repr
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_corpus(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark):
    input_dir = get_data_dir("sf0.001")
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in table_rows(input_dir, "documents")]
    )
    assert_same_rows(
        near_duplicate_groups(spark, input_dir),
        [(*row, row[0] != row[1]) for row in expected],
    )


@pytest.mark.parametrize("ends", [("left", "right"), ("right", "left")])
def test_text_join_spreads_skewed_key_across_partitions(spark, configure, ends):
    configure("spark.sql.adaptive.enabled", "false")
    num_copies = 30_000
    pairs = (
        spark.range(1, num_copies + 1).select(lit(0).cast("bigint"), "id").toDF(*ends)
    )
    texts = spark.range(num_copies + 1).selectExpr(
        "id AS node", "concat('text ', id) AS text"
    )
    joined = (
        with_both_texts(pairs, texts)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined[ends[1]]) == list(range(1, num_copies + 1))
    assert all(
        (joined[f"{side}_text"] == "text " + joined[side].astype(str)).all()
        for side in ends
    )
    assert joined["task"].value_counts().max() < num_copies / 4
