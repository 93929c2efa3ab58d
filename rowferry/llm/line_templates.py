"""Boilerplate line detection by template mining with a fixed-depth parse tree (after He et al., "Drain", ICWS 2017).

Tokens containing a digit are masked as variables up front. Each line is then routed to a leaf by its token count and
leading tokens. The rest of the line is split into fields, and lines in a leaf that differ in only a few fields share a
template. A sequential parser would build templates greedily in arrival order. Here each line emits every template it
matches in its leaf, so the tree reduces to a group-by: results do not depend on row order or partitioning, and no
leaf is ever collected in one place.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rowferry.errors import UsageError, require_positive
from rowferry.functions.collections import bind
from rowferry.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash_ranges,
    range_sums,
    releasing_memory,
    hash_with_tags,
    text_slices,
    segment_indices,
)
from rowferry.llm.corpus import rewritten, row_key, texts, join_findings
from rowferry.llm.words import split_words
from rowferry.operators.sizing import broadcast_if_small
from rowferry.workspace import materialise, temporary_steps

WILDCARD = "<*>"
MIN_TEXTS = 10
_MIN_NON_NUMERIC_WORDS = 2


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree parameters. Any `variable_fields` of a line's `fields` may vary if `constant_words` words remain."""

    leading_tokens: int = 2
    fields: int = 5
    variable_fields: int = 2
    constant_words: int = 4

    def __post_init__(self):
        require_positive("leading_tokens", self.leading_tokens)
        if not 0 <= self.variable_fields < self.fields:
            raise UsageError("a template needs at least one field that does not vary")

    def parse(self, lines: pa.Array) -> pa.ListArray:
        """Return the ids of the templates each line matches. Blank lines match none.

        A line with too few words to allow variable fields gets one template, with only its numbers masked. A line
        with fewer than two words, such as a row of numbers, is its own template.
        """
        data, offsets, bounds = split_words(lines)
        starts = offsets[:-1]
        token_counts = np.diff(bounds)
        has_digit = np.logical_or.reduceat(data - ord("0") < 10, starts)
        is_word = (
            np.logical_or.reduceat(
                ((data | 0x20) - ord("a") < 26) | (data >= 0x80), starts
            )
            & ~has_digit
        )
        line_indices, positions = segment_indices(token_counts)
        word_counts = range_sums(is_word, bounds[:-1], bounds[1:])
        token_hashes = hash_ranges(data, starts, np.diff(offsets))
        token_hashes[
            has_digit & (word_counts >= _MIN_NON_NUMERIC_WORDS)[line_indices]
        ] = 0
        token_hashes = hash_with_tags(token_hashes, positions)

        prefix_lengths = np.minimum(token_counts, self.leading_tokens)
        leaf_hashes = hash_with_tags(
            range_sums(token_hashes, bounds[:-1], bounds[:-1] + prefix_lengths),
            token_counts,
        )[:, None]
        field_bounds = (bounds[:-1] + prefix_lengths)[:, None] + np.outer(
            token_counts - prefix_lengths, range(self.fields + 1)
        ) // self.fields
        field_hashes, field_word_counts = (
            range_sums(values, field_bounds[:, :-1], field_bounds[:, 1:])
            for values in (token_hashes, is_word)
        )
        wildcard_fields = np.array(
            list(combinations(range(self.fields), self.variable_fields)), np.int64
        )
        line_hashes = leaf_hashes + field_hashes.sum(axis=1, keepdims=True)
        template_hashes = hash_with_tags(
            line_hashes - field_hashes[:, wildcard_fields].sum(axis=2),
            np.arange(len(wildcard_fields)),
        )
        has_enough_words = (
            word_counts[:, None] - field_word_counts[:, wildcard_fields].sum(axis=2)
            >= self.constant_words
        )
        emit_mask = np.column_stack(
            [has_enough_words, ~has_enough_words.any(axis=1) & (token_counts > 0)]
        )
        return to_list_array(
            np.hstack([template_hashes, line_hashes])[emit_mask].view(np.int64),
            sizes_to_offsets(emit_mask.sum(axis=1)),
        )


def template_line_report(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `dropped_lines` (zero-based line numbers) and remaining `text`.

    Every occurrence of a line is dropped if it matches a template found in at least `min_texts` distinct texts. Exact
    duplicates and repeated rows count once, so their lines are left for document-level deduplication. Lines are split
    on line feeds and have no length limit; blank lines are kept. Null and empty texts have zero lines and are
    returned unchanged.
    """
    text = col("doc.text")
    return _with_dropped_lines(docs.select("doc_id", "text"), min_texts, tree).select(
        col("doc.doc_id").cast("bigint").alias("doc_id"),
        when(text != "", array_size(split(text, "\n"))).otherwise(0).alias("n_lines"),
        coalesce("dropped_lines", array()).alias("dropped_lines"),
        _remaining_text().alias("text"),
    )


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Remove boilerplate lines from `text` as in `template_line_report`, preserving all rows and columns."""
    return rewritten(_with_dropped_lines(docs, min_texts, tree), _remaining_text())


def find_recurring_templates(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return each recurring `template` and its `n_texts`, with `<*>` replacing tokens that vary between its lines."""

    @releasing_memory
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(batch["text"]))
            yield pa.record_batch(
                {"tokens": tokens, "templates": tree.parse(batch["text"])}
            )

    lines = texts(docs).select(explode(split("text", "\n")).alias("text"))
    parsed_lines = lines.mapInArrow(
        parse_batches, "tokens array<string>, templates array<bigint>"
    )
    matched_lines = parsed_lines.select(
        "tokens", explode("templates").alias("template_id")
    ).join(
        broadcast_if_small(_count_recurring_templates(_parsed(docs, tree), min_texts)),
        "template_id",
    )
    token_positions = matched_lines.select(
        "template_id", "n_texts", posexplode("tokens").alias("place", "token")
    )
    token = (
        when(F.min("token") == F.max("token"), F.min("token"))
        .otherwise(WILDCARD)
        .alias("token")
    )
    template = array_join(
        sort_array(collect_list(struct("place", "token")))["token"], " "
    ).alias("template")
    rendered = (
        token_positions.groupBy("template_id", "n_texts", "place")
        .agg(token)
        .groupBy("template_id", "n_texts")
        .agg(template)
    )
    return rendered.groupBy("template").agg(F.max("n_texts").alias("n_texts"))


def _parsed(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each row's `row_key` and a `lines` array holding the template ids for each line."""

    @releasing_memory
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            template_ids = to_list_array(
                tree.parse(lines.flatten()), lines.offsets.to_numpy()
            )
            yield pa.record_batch({"row_key": batch["row_key"], "lines": template_ids})

    keyed_docs = texts(docs).select(row_key(), "text")
    return keyed_docs.mapInArrow(
        parse_batches,
        "row_key struct<id: bigint, text: bigint>, lines array<array<bigint>>",
    )


def _count_recurring_templates(parsed_docs: DataFrame, min_texts: int) -> DataFrame:
    templates_per_text = parsed_docs.select(
        "row_key.text", array_distinct(flatten("lines")).alias("templates")
    ).distinct()
    by_template = templates_per_text.select(
        explode("templates").alias("template_id")
    ).groupBy("template_id")
    return by_template.agg(count("*").alias("n_texts")).filter(
        col("n_texts") >= min_texts
    )


def _with_dropped_lines(
    docs: DataFrame, min_texts: int, tree: TemplateTreeConfig
) -> DataFrame:
    require_positive("min_texts", min_texts)
    with temporary_steps(docs.sparkSession) as persist_result:
        parsed_docs = materialise(_parsed(docs, tree))
        lines = parsed_docs.select(
            "row_key", posexplode("lines").alias("line_no", "templates")
        )
        line_templates = lines.select(
            "row_key", "line_no", explode("templates").alias("template_id")
        )
        matched_lines = line_templates.join(
            broadcast_if_small(
                _count_recurring_templates(parsed_docs, min_texts).drop("n_texts")
            ),
            "template_id",
            "left_semi",
        )
        dropped_lines = persist_result(
            matched_lines.groupBy("row_key").agg(
                sort_array(collect_set("line_no")).alias("dropped_lines")
            )
        )
    return join_findings(docs, dropped_lines, 4 * array_size("dropped_lines"))


def _remaining_text() -> Column:
    text = col("doc.text")
    dropped_lines = col("dropped_lines")

    def remove_dropped_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), dropped_lines
        )
        return array_join(
            transform(retained_indices, lambda line_no: get(lines, line_no)), "\n"
        )

    return when(dropped_lines.isNull(), text).otherwise(
        bind(split(text, "\n"), remove_dropped_lines)
    )
