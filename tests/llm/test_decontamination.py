import random

import pytest

from rowferry.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from rowferry.llm.phrase_index import PhraseIndex
from rowferry.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.support import make_corpus, collect_retained_rows, make_text, words
from tests.support import assert_same_rows, get_data_dir, run_sql

QUESTION = make_text(14, "question")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Élan, VITAL!"),
    (3, None),
    (4, " ? "),
    (None, "orphan"),
    (5, "x"),
]
CLEAN_ROWS = [
    (1, None),
    (2, ""),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "élan vital"),
    (None, "fine"),
    (6, "same id"),
]
CONTAMINATED_ROWS = [
    (None, QUESTION),
    (6, "Élan_vital"),
    (6, "Élan_vital"),
    (7, "an ORPHAN x"),
    (8, f"{make_text(100_000, 8)}\n{QUESTION}"),
]


def make_repetitive_texts(count, max_words, seed):
    """Generate texts from a two-word vocabulary so that windows frequently overlap and repeat."""
    rng = random.Random(seed)
    return [
        (text_id, " ".join(rng.choices("ab", k=rng.randint(1, max_words))))
        for text_id in range(count)
    ]


def assert_matches_sql(spark, input_dir):
    assert_same_rows(
        benchmark_contamination(spark, input_dir).drop("n_near_items"),
        run_sql(input_dir, BENCHMARK_CONTAMINATION_SQL),
    )


def test_matches_sql_on_sample_data(spark):
    assert_matches_sql(spark, get_data_dir("sf0.01"))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (CLEAN_ROWS + CONTAMINATED_ROWS[:-1], BENCHMARK_ITEMS),
        (make_repetitive_texts(40, 80, 1), make_repetitive_texts(12, 25, 2)),
        ([], BENCHMARK_ITEMS),
        (CLEAN_ROWS, []),
    ],
)
def test_matches_sql_on_edge_case_repetitive_and_empty_tables(
    spark, nothing_is_small, tmp_path, rows, items
):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_corpus(spark, items, "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_matches_sql(spark, str(tmp_path))


def test_only_contaminated_rows_are_dropped(spark):
    clean_docs = drop_contaminated(
        make_corpus(spark, CLEAN_ROWS + CONTAMINATED_ROWS),
        make_corpus(spark, BENCHMARK_ITEMS, "item_id"),
    )
    assert collect_retained_rows(clean_docs) == sorted(CLEAN_ROWS, key=repr)


def test_proximity_search_matches_lightly_edited_items(spark, tmp_path):
    item = words(10, "item")
    variants = [
        item,
        item[:5] + ["um"] + item[5:],
        [item[1], item[0], *item[2:]],
        item[:5] + ["um"] * 3 + item[5:],
        item[1:],
    ]
    docs = make_corpus(
        spark,
        [
            (doc_id, " ".join(["lead"] * 30 + variant))
            for doc_id, variant in enumerate(variants)
        ],
    )
    items = make_corpus(spark, [(7, " ".join(item))], "item_id")
    expected = [
        (0, 10, ["7"], []),
        (1, 0, [], ["7"]),
        (2, 0, [], ["7"]),
        (3, 0, [], []),
        (4, 0, [], []),
    ]
    assert_same_rows(
        contamination_report(docs, items, slop=2).drop("n_words"), expected
    )

    PhraseIndex.build(docs, str(tmp_path / "index"))
    reloaded_index = PhraseIndex(spark, str(tmp_path / "index"))
    assert reloaded_index.postings.count() == sum(
        30 + len(variant) for variant in variants
    )
    assert_same_rows(
        find_benchmark_matches(reloaded_index, items), [(0, 7, 30, 10, True)]
    )
