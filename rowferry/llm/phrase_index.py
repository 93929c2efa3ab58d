"""Positional inverted index with phrase and proximity search, implemented using only DataFrame functions.

The index is partitioned by document: each input split streams its (term, document, position) postings into a
segment, so the build needs no shuffle or sort and never collects a frequent term's postings in one place. A search
starts from each phrase's rarest term, filters by the second rarest, and intersects the long posting lists of the
other terms only for the remaining candidate documents.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    struct,
    when,
)

from rowferry.errors import UsageError
from rowferry.functions.collections import evaluate_once
from rowferry.llm.corpus import row_key, texts
from rowferry.operators.sizing import broadcast_if_small
from rowferry.storage import literal_path
from rowferry.workspace import materialise, temporary_steps

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEGMENT = """term string, doc_no bigint, position int,
    document struct<doc_id: bigint, row_key: struct<id: bigint, text: bigint>, n_words: bigint>"""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Byte-wise replacements are much faster than `translate`."""
    for upper, lower in zip(ascii_uppercase, ascii_lowercase):
        text = replace(text, lit(upper), lit(lower))
    return text


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0)


class PhraseIndex:
    """A persisted inverted index. Each corpus row gets a unique `doc_no`, even if its id is duplicated or null."""

    def __init__(self, spark: SparkSession, path: str):
        segments = spark.read.schema(_SEGMENT).parquet(literal_path(path))
        self.postings = segments.filter(col("term").isNotNull()).drop("document")
        self.documents = segments.filter(col("position") < 0).select(
            "doc_no", "document.*"
        )

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index all terms in `docs` into a new directory. Null or empty texts become documents with no postings."""
        numbered = texts(docs).select(
            "doc_id", row_key(), monotonically_increasing_id().alias("doc_no"), "text"
        )
        tokenized = numbered.select(
            "doc_id",
            "row_key",
            "doc_no",
            evaluate_once(extract_terms(col("text"))).alias("terms"),
        )
        # Store document metadata as a null-term posting, so one task attempt numbers and writes it with the postings.
        entries = tokenized.select(
            "doc_no",
            struct(
                "doc_id", "row_key", array_size("terms").cast("bigint").alias("n_words")
            ).alias("document"),
            posexplode(array_prepend("terms", lit(None).cast("string"))).alias(
                "entry", "term"
            ),
        )
        position = (col("entry") - 1).alias("position")
        segments = entries.select(
            "term",
            "doc_no",
            position,
            when(position < 0, col("document")).alias("document"),
        )
        segments.write.option("compression", "zstd").parquet(path)
        return cls(docs.sparkSession, path)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, given as rows with a unique `phrase_no` and its `terms`.

        Returns `phrase_no`, `doc_no`, `length`, and the `start` implied by the phrase's rarest term. A match is
        `exact` if every other term is at its expected position, and a proximity match if each is within `slop` words
        of it. In a proximity match, one word may satisfy two positions that require the same term. Empty phrases
        never match.
        """
        if slop < 0:
            raise UsageError(f"slop must not be negative, as {slop} is")
        with temporary_steps(phrases.sparkSession) as keep_result:
            phrase_terms = materialise(self._by_rarity(phrases))
            anchors = broadcast_if_small(
                phrase_terms.filter(col("rarity") == 1), octet_length("term")
            )
            start = (col("position") - col("offset")).alias("start")
            matches = self.postings.join(anchors, "term").select(
                "phrase_no", "doc_no", start, "length"
            )
            matches = matches.withColumn("exact", lit(True))
            matches = self._narrowed(
                materialise(matches), phrase_terms, 2, lit(2), slop
            )
            matches = self._narrowed(
                materialise(matches), phrase_terms, 3, col("length"), slop
            )
            return keep_result(matches)

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its `offset` and `rarity` rank in the phrase (1 is the rarest)."""
        length = array_size("terms").alias("length")
        phrase_terms = phrases.select(
            "phrase_no", length, posexplode("terms").alias("offset", "term")
        )
        term_counts = (
            self._lists_of(phrase_terms)
            .groupBy("term")
            .agg(count("*").alias("frequency"))
        )
        rarity_window = Window.partitionBy("phrase_no").orderBy(
            col("frequency").asc_nulls_first(), "offset"
        )
        with_frequency = phrase_terms.join(
            broadcast_if_small(term_counts, octet_length("term")), "term", "left"
        )
        return with_frequency.withColumn(
            "rarity", row_number().over(rarity_window)
        ).drop("frequency")

    def _lists_of(self, phrase_terms: DataFrame) -> DataFrame:
        distinct_terms = broadcast_if_small(
            phrase_terms.select("term").distinct(), octet_length("term")
        )
        return self.postings.join(distinct_terms, "term", "left_semi")

    def _narrowed(
        self,
        candidates: DataFrame,
        phrase_terms: DataFrame,
        min_rank: int,
        max_rank: Column,
        slop: int,
    ) -> DataFrame:
        """Intersect candidates with the offset-adjusted postings of terms with rarity `min_rank` to `max_rank`."""
        pending = candidates.filter(col("length") >= min_rank)
        phrase_terms = phrase_terms.filter(col("rarity").between(min_rank, max_rank))
        postings = self._lists_of(phrase_terms).join(
            broadcast_if_small(pending.select("doc_no").distinct()),
            "doc_no",
            "left_semi",
        )
        query_terms = broadcast_if_small(
            phrase_terms.select("phrase_no", "term", "offset"), octet_length("term")
        )

        # Join on position blocks to avoid comparing against every occurrence of a frequent term in a long document.
        block_size = 16 * slop + 1
        expected_pos = col("start") + col("offset")
        blocks = sequence(
            floor((expected_pos - slop) / block_size),
            floor((expected_pos + slop) / block_size),
        )
        probes = pending.join(query_terms, "phrase_no").withColumn(
            "block", explode(blocks)
        )
        joined = probes.join(
            postings.withColumn("block", floor(col("position") / block_size)),
            ["doc_no", "term", "block"],
        )
        distance = F.abs(col("position") - expected_pos)
        nearest = (
            joined.filter(distance <= slop)
            .groupBy(*candidates.columns, "offset")
            .agg(F.min(distance).alias("distance"))
        )
        totals = nearest.groupBy(*candidates.columns).agg(
            count("*").alias("terms"), F.max("distance").alias("distance")
        )
        full_matches = totals.filter(col("terms") == max_rank - min_rank + 1)
        confirmed = full_matches.withColumn(
            "exact", col("exact") & (col("distance") == 0)
        ).select(*candidates.columns)
        return confirmed.unionByName(candidates.filter(col("length") < min_rank))
