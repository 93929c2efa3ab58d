"""Predefined corpus jobs over a directory with the `documents`, `labels`, `benchmark` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from rowferry.llm.corpus import doc_id, text_or_empty
from rowferry.llm.decontamination import contamination_report
from rowferry.llm.length_buckets import batch_by_length
from rowferry.llm.licenses import scan_licenses
from rowferry.llm.line_templates import template_line_report
from rowferry.llm.near_duplicates import near_duplicate_classes
from rowferry.llm.neighbours import VectorIndex
from rowferry.llm.repeated_passages import find_repeated_passages
from rowferry.llm.sharding import assign_shards, shard_for_key
from rowferry.llm.token_files import read_token_files, write_token_files
from rowferry.llm.tokens import default_tokenizer_path, count_tokens
from rowferry.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rowferry.storage import literal_path
from rowferry.workspace import make_temp_path

SHARDS = 40
NEIGHBOURS = 20
QUERY_STRIDE = 20
FOLDS = 5

BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, row_no, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN lengths ON side = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.size)) AS word_no
    FROM windows d JOIN windows i USING (phrase) WHERE d.side = 'document' AND i.side = 'item'
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE side = 'document' GROUP BY row_no
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def token_stream_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's `start`, `n_tokens` and `ids_crc32`."""
    path = make_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, default_tokenizer_path()
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def length_bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each token sequence of every document."""
    return batch_by_length(
        count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer_path())
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 equal shards, and its `grown_shard` after adding a 41st.

    `size` is the text's UTF-8 byte length plus 16 bytes of record framing. Null text is treated as empty, so its
    checksum is 0.
    """
    records = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (octet_length(text_or_empty()).cast("bigint") + 16).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    grown_shard = shard_for_key(col("record.doc_id"), SHARDS + 1).alias("grown_shard")
    return assign_shards(records, "doc_id", SHARDS).select(
        "record.*", lit("key").alias("law"), "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every twentieth `vec_id` by inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, flagging those preceded by another document in their group."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's lines that match a recurring template, and its text with those lines removed."""
    return template_line_report(read_table(spark, data_dir, "documents"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words that occur in an earlier document, and its text without them."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold used to evaluate the classifier. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `data_dir`, excluding the holdout fold."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and `held_out` flag."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids.

    `n_near_items` counts additional items with an n-gram whose words are all within two positions of an exact match.
    """
    report = contamination_report(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_size("near_item_ids").cast("bigint").alias("n_near_items"),
    )
