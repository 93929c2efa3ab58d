import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from rowferry.llm.character_model import SYMBOLS, fit_character_model
from rowferry.llm.deobfuscation import Decoder
from rowferry.llm.queries import (
    is_held_out,
    read_table,
    train_toxicity_model,
    toxicity_scores,
)
from rowferry.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    restore_texts,
    score_toxicity,
)
from tests.llm.support import make_corpus, collect_retained_rows, make_text
from tests.support import assert_same_rows, get_data_dir, table_rows

# The insults and their obfuscated spellings are synthetic test data.
OBFUSCATED_TERMS = {
    "1d10t": "idiot",
    "m0r0n": "moron",
    "$tup!d": "stupid",
    "p4th3t1c": "pathetic",
    "l o s e r": "loser",
    "w.o.r.t.h.l.e.s.s": "worthless",
    "tr-ash": "trash",
    "m 0 r 0 n": "moron",
    "stuuuupiiid": "stupid",
    "iddiot": "idiot",
    "wooorthless": "worthless",
    "L000SER": "loser",
    "scu\N{ZERO WIDTH SPACE}m": "scum",
    "mоrоn": "moron",
}


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def model(spark, folder):
    return train_toxicity_model(read_table(spark, folder, "documents"), folder)


@pytest.mark.parametrize(("written", "meant"), OBFUSCATED_TERMS.items())
def test_restores_obfuscated_word(model, written, meant):
    restored = Decoder(model.character_costs).restore(
        pa.array([f"The {written} of it", written])
    )
    assert restored == [f"the {meant} of it", meant]


# These obfuscated spellings are synthetic test data.
@pytest.mark.parametrize(
    "written", ["i  d  i  o  t", "i. d. i. o. t", "m--o--r--o--n", "mo - ron", "id iot"]
)
def test_restores_word_with_repeated_separators_or_embedded_space(model, written):
    expected = "".join(filter(str.isalpha, written))
    restored = Decoder(model.character_costs).restore(
        pa.array([f"The {written} of it", written])
    )
    assert restored == [f"the {expected} of it", expected]


def test_restores_word_with_every_character_substituted(spark):
    # The text and its obfuscated spellings are synthetic test data. The first uses Cyrillic homoglyphs.
    decoder = Decoder(
        fit_character_model(make_corpus(spark, [(1, "the ass of it " * 50)]))
    )
    assert (
        decoder.restore(pa.array(["the аѕѕ", "the @55", "the 4$$"])) == ["the ass"] * 3
    )


def test_deobfuscation_preserves_plain_text_and_numbers(model, folder):
    decoder = Decoder(model.character_costs)
    assert decoder.restore(pa.array(["in 2024, 15 of 300 (5%)", "", " \n"])) == [
        "in 2024, 15 of 300 (5%)",
        "",
        " \n",
    ]
    texts = [row["text"] for row in table_rows(folder, "documents")[:300]]
    original, restored = (
        [set(text.lower().split()) for text in corpus]
        for corpus in (texts, decoder.restore(pa.array(texts)))
    )
    assert sum(
        len(before - after) for before, after in zip(original, restored)
    ) < 0.01 * sum(map(len, original))


def test_character_model_is_normalised_and_independent_of_partitioning(spark):
    docs_df = make_corpus(
        spark, [(doc_id, make_text(doc_id, doc_id)) for doc_id in range(40)]
    )
    costs = fit_character_model(docs_df)
    assert np.exp(-costs).reshape(-1, SYMBOLS).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert np.array_equal(
        costs, fit_character_model(docs_df.orderBy("text").coalesce(1))
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = get_data_dir("sf0.1")
    labelled_df = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, folder, model, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, folder, "documents")
    assert_same_rows(
        score_toxicity(docs_df, train_toxicity_model(docs_df, str(tmp_path))),
        score_toxicity(docs_df, model),
    )


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    rng = random.Random(0)
    toxic_rows = [
        (
            doc_id,
            f"{make_text(30, doc_id)} {' and '.join(rng.sample(list(OBFUSCATED_TERMS), 3))} {make_text(30, -doc_id)}",
        )
        for doc_id in range(40)
    ]
    clean_rows = [(doc_id, make_text(60, doc_id)) for doc_id in range(40, 80)]
    retained_rows = collect_retained_rows(
        drop_toxic(make_corpus(spark, toxic_rows + clean_rows), model)
    )
    assert set(clean_rows) <= set(retained_rows) and len(retained_rows) <= 42


def test_elongated_word_matches_by_stem_even_if_double_letter_collapses(spark, model):
    assert drop_toxic(
        make_corpus(spark, [(1, "so worthlesssss, so worthlessssssss")]), model
    ).isEmpty()


def test_handles_edge_case_rows(spark, model):
    insults = "idiot moron stupid loser "
    long_text = make_text(100_000, 1)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "!"),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
        (5, long_text),
        (7, "a1" * 5000),
    ]
    toxic_rows = [(None, insults), (4, insults), (6, f"{long_text} {insults * 300}")]
    assert collect_retained_rows(
        drop_toxic(make_corpus(spark, clean_rows + toxic_rows), model)
    ) == sorted(clean_rows, key=repr)
    min_score = -np.expm1(-model.leak).item()
    assert_same_rows(
        score_toxicity(make_corpus(spark, clean_rows[:3]), model),
        [(1, min_score), (2, min_score), (3, min_score)],
    )
    assert_same_rows(
        restore_texts(make_corpus(spark, [(1, None), (2, "M0R0N")]), model),
        [(1, ""), (2, "moron")],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "text"), (2, "text"), (None, "text")]]
)
def test_retains_all_rows_without_usable_toxic_labels(spark, rows):
    docs_df = make_corpus(spark, rows)
    labels_df = spark.createDataFrame(
        [(1, None), (2, 0), (None, 1), (9, 1)], "doc_id long, toxic int"
    )
    assert collect_retained_rows(
        drop_toxic(docs_df, fit_toxicity(docs_df, labels_df))
    ) == sorted(rows, key=repr)
