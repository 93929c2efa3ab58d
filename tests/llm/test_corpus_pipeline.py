import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rowferry.llm.queries import read_table
from rowferry.workspace import materialise
from tests.llm.support import CONFLICTING_COLUMNS, apply_random_edits, make_text
from tests.support import get_data_dir, table_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame(
        [
            (doc_id, text, None, "test", text and len(text) or 0)
            for doc_id, text in rows
        ],
        COLUMNS,
    )


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark):
    input_dir = get_data_dir("sf0.01")
    benchmark_text = table_rows(input_dir, "benchmark")[0]["text"]
    clean_texts = {doc_id: make_text(200, doc_id) for doc_id in range(5000, 5012)}
    # The footer and the insults are synthetic test data.
    injected_texts = {
        doc_id: f"{text}\nSent from my phone at {doc_id}"
        for doc_id, text in clean_texts.items()
    } | {
        6000: f"{make_text(60, 1)} 1d10t and m o r o n and stuuupid and loser",
        6001: clean_texts[5000],
        6002: apply_random_edits(clean_texts[5001], 3, 0),
        6003: f"{make_text(100, 2)} {benchmark_text}",
    }
    docs = read_table(spark, input_dir, "documents").unionByName(
        documents(spark, injected_texts.items())
    )
    remaining_ids = set(injected_texts)
    schema = docs.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{6000}, set(), {6001, 6002}, {6003}]
    ):
        docs = materialise(stage(spark, docs, input_dir))
        remaining_ids -= removed_ids
        assert docs.dtypes == schema
        assert {
            row.doc_id for row in docs.filter("doc_id >= 5000").collect()
        } == remaining_ids
    assert (
        dict(docs.filter("doc_id >= 5000").select("doc_id", "text").collect())
        == clean_texts
    )
    assert docs.filter("n_chars != length(text)").isEmpty() and docs.count() > 700
    packed = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, input_dir)
    assert {row.doc_id for row in packed.collect()} == {
        row.doc_id for row in docs.collect()
    }


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, "twice"),
    (3, "twice"),
    (4, make_text(50_000, 4)),
]


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), (EDGE_CASE_ROWS, [1, 3, 4, None])],
    ids=["empty", "odd"],
)
def test_end_to_end_on_empty_and_edge_case_tables(spark, tmp_path, rows, packed):
    docs = documents(spark, rows).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read_table(spark, get_data_dir("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    first_chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").collect()
    )
    assert sorted((row.doc_id for row in first_chunks), key=str) == packed
