"""Turn raw documents into training batches: toxicity filtering, line and near deduplication, decontamination, packing.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Null ids, null
texts and duplicate rows get no special handling until near-duplicate removal keeps one row per text. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.length_buckets import batch_by_length
from rowferry.llm.line_templates import drop_template_lines
from rowferry.llm.near_duplicates import drop_near_duplicates
from rowferry.llm.queries import read_table, train_toxicity_model
from rowferry.llm.tokens import default_tokenizer_path, count_tokens
from rowferry.llm.toxicity import drop_toxic
from rowferry.session import start_session
from rowferry.workspace import materialise, temporary_steps


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on the `labels` table in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def strip_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines whose template recurs across documents and recompute `n_chars`. No documents are dropped."""
    stripped_df = drop_template_lines(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's token sequences to a length bucket, a batch and a slot."""
    return batch_by_length(count_tokens(docs, default_tokenizer_path()))


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_template_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_steps(spark) as persist_result:
        for _, stage in PIPELINE_STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir))
        return persist_result(PIPELINE_STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the batches")
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
