from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rowferry.errors import UsageError
from rowferry.llm.length_buckets import batch_by_length, optimal_boundaries
from rowferry.llm.tokens import default_tokenizer_path, count_tokens
from tests.llm.support import make_corpus
from tests.support import assert_same_rows


def compute_total_padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(histogram, num_buckets)
    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    assert len(boundaries) <= num_buckets
    assert compute_total_padding(histogram, boundaries) == min(
        compute_total_padding(histogram, [*candidate, max(histogram)])
        for candidate in candidates
    )


def test_batches_cover_each_token_once_and_fill_token_budget(spark, nothing_is_small):
    rows = [
        (doc_id, 7 if doc_id % 3 else doc_id * 37 % 150 + 1) for doc_id in range(900)
    ]
    rows += [
        (None, 5),
        (1, 7),
        (1, 7),
        (901, 64),
        (902, 65),
        (903, 6000),
        (904, 0),
        (905, None),
    ]
    token_counts = spark.createDataFrame(rows, "doc_id long, n_tokens int").withColumns(
        {"piece": lit(9), "bucket": lit(9)}
    )
    actual = batch_by_length(
        token_counts, max_length=64, buckets=4, token_budget=200
    ).collect()

    chunks = [
        (doc_id, offset // 64, offset, min(64, size - offset))
        for doc_id, size in rows
        for offset in range(0, size or 0, 64)
    ]
    assert_same_rows([row[:4] for row in actual], chunks)
    boundaries = optimal_boundaries(Counter(chunk[3] for chunk in chunks), 4)
    batches = defaultdict(list)
    for row in actual:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) * size <= 200
        for (_, size), slots in batches.items()
    )
    assert (
        max(
            Counter(
                size for (_, size), slots in batches.items() if len(slots) < 200 // size
            ).values()
        )
        == 1
    )
    assert_same_rows(
        batch_by_length(
            token_counts.repartition(3), max_length=64, buckets=4, token_budget=200
        ),
        actual,
    )


def test_null_and_empty_texts_count_as_one_eos_token(spark):
    token_counts = count_tokens(
        make_corpus(spark, [(1, None), (2, ""), (None, "a b")]),
        default_tokenizer_path(),
    )
    assert_same_rows(token_counts, [(1, 1), (2, 1), (None, 3)])


def test_empty_input_returns_no_batches(spark):
    assert (
        batch_by_length(
            count_tokens(make_corpus(spark, []), default_tokenizer_path())
        ).count()
        == 0
    )


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(UsageError):
        batch_by_length(spark.range(0), max_length=64, token_budget=63)
