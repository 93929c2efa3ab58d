"""Detect benchmark contamination by searching a training corpus's positional index for the items' word windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    when,
)

from rowferry.errors import require_positive
from rowferry.functions.collections import evaluate_once
from rowferry.llm.corpus import text_or_empty, drop_rejected_rows
from rowferry.llm.phrase_index import PhraseIndex, extract_terms
from rowferry.workspace import materialise, staging_folder, temporary_steps

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PhraseIndex, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find every occurrence of a word window from `items`, which must have `item_id` and `text` columns.

    Returns `doc_id`, `item_id`, the `start` and `length` in words, and `exact` (false if only matched within `slop`).
    """
    with temporary_steps(items.sparkSession) as persist:
        hits, phrase_items = _search_windows(index, items, window, slop)
        matches = hits.join(phrase_items, "phrase_no").join(index.documents, "doc_no")
        return persist(matches.select("doc_id", "item_id", "start", "length", "exact"))


def contamination_report(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `near_item_ids` for each row of `docs`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. `n_hit` counts the words
    covered by exact window matches, and `item_ids` lists the matched items, sorted as strings. `near_item_ids` lists
    items with only proximity matches. Null and empty texts in either input have no words. Duplicate items count
    once, and items with a null id contribute to `n_hit` but are not listed.
    """
    with temporary_steps(docs.sparkSession) as persist, staging_folder(
        docs.sparkSession
    ) as folder:
        index = PhraseIndex.build(docs, f"{folder}/index")
        hits, phrase_items = _search_windows(index, items, window, slop)
        per_phrase = hits.groupBy("doc_no", "phrase_no").agg(
            F.max("exact").alias("exact")
        )
        per_item = (
            per_phrase.join(phrase_items, "phrase_no")
            .groupBy("doc_no", "item_id")
            .agg(F.max("exact").alias("exact"))
        )

        def collect_item_ids(condition: Column) -> Column:
            return sort_array(
                collect_list(when(condition, col("item_id").cast("string")))
            )

        per_doc = per_item.groupBy("doc_no").agg(
            collect_item_ids(col("exact")).alias("item_ids"),
            collect_item_ids(~col("exact")).alias("near_item_ids"),
        )
        report = index.documents.join(
            _count_matched_words(hits), "doc_no", "left"
        ).join(per_doc, "doc_no", "left")
        item_cols = (
            coalesce(name, array()).alias(name)
            for name in ("item_ids", "near_item_ids")
        )
        return persist(
            report.select(
                "doc_id",
                "n_words",
                coalesce("n_hit", lit(0)).alias("n_hit"),
                *item_cols,
            )
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark item window, exactly or within `slop`, preserving all columns."""
    with temporary_steps(docs.sparkSession) as persist, staging_folder(
        docs.sparkSession
    ) as folder:
        index = PhraseIndex.build(docs, f"{folder}/index")
        hits, _ = _search_windows(index, items, window, slop)
        rejected = persist(
            index.documents.join(hits.select("doc_no").distinct(), "doc_no").select(
                "row_key"
            )
        )
    return drop_rejected_rows(docs, rejected)


def _search_windows(
    index: PhraseIndex, items: DataFrame, window: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the matches of each distinct window, with their `length`, and a `phrase_no` to `item_id` mapping."""
    require_positive("window", window)
    tokenised = items.select(
        "item_id", evaluate_once(extract_terms(text_or_empty())).alias("words")
    )
    starts = sequence(lit(1), greatest(array_size("words") - window + 1, lit(1)))
    windows = tokenised.filter(array_size("words") > 0).withColumn(
        "at", explode(starts)
    )
    windows = materialise(
        windows.select(
            "item_id", F.slice("words", "at", window).alias("terms")
        ).distinct()
    )
    phrases = materialise(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_no", monotonically_increasing_id())
    )
    return index.search(phrases, slop), windows.join(phrases, "terms").drop("terms")


def _count_matched_words(hits: DataFrame) -> DataFrame:
    """Count the words covered by exact matches in each document, without double-counting overlaps."""
    end = col("start") + col("length")
    preceding = (
        Window.partitionBy("doc_no")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added = greatest(end - greatest("start", F.max(end).over(preceding)), lit(0))
    return (
        hits.filter("exact")
        .withColumn("added", added)
        .groupBy("doc_no")
        .agg(F.sum("added").alias("n_hit"))
    )
