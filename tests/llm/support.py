"""Helpers for building small test corpora from synthetic text made of random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba be ko ku la li ma mo na ne pi ra ro sa se ta ti va zu é ño".split()
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row_key",
    "score",
    "spans",
    "dropped_lines",
    "node",
    "class",
    "position",
    "count",
    "a.b",
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for word in words(num_edits, f"edit {seed}"):
        pos, (num_removed, inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, [word]), (0, [word]), (1, [])]
        )
        tokens[pos : pos + num_removed] = inserted
    return " ".join(tokens)


def make_corpus(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from (id, text) rows and add all CONFLICTING_COLUMNS."""
    ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_retained_rows(docs: DataFrame) -> list[tuple]:
    """Return a filtered corpus's sorted (id, text) rows, asserting that its other columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return sorted((row[:2] for row in rows), key=repr)
