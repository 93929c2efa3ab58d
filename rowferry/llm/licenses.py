"""License notice detection using MinHash LSH and containment verification, built only on DataFrame functions.

Shingles are word bigrams, ignoring case and punctuation. A notice can be three words in a book-length document, so
MinHash is computed over small sliding windows of shingles rather than the whole text, and their band keys are joined
to those of the template windows. Each collision gives a candidate start position, which is verified by the fraction
of template shingles actually present there. The scan shuffles only the few words around each collision.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    try_element_at,
    xxhash64,
    zip_with,
)

from rowferry.errors import UsageError, require_positive
from rowferry.functions.collections import evaluate_once
from rowferry.llm.corpus import doc_id, row_key, texts
from rowferry.llm.license_notices import LICENSE_NOTICES
from rowferry.llm.phrase_index import ascii_lower
from rowferry.operators.sizing import broadcast_if_small
from rowferry.workspace import materialise, temporary_steps

_WORD = r"[a-z0-9\p{L}\p{N}]+"
_HASH_MASK = (1 << 31) - 1
# Maximum number of template bands per corpus scan. Bounds the broadcast size.
_BANDS_PER_PASS = 1_000_000
# Longer templates are verified in sections of this many shingles. Bounds the words shuffled per collision.
_SECTION_SHINGLES = 64


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: a window of `window` shingles every `stride` words, and `rows` MinHash values per band.

    A passage containing 80% of a template includes two of its shingles consecutively. Because windows overlap, some
    window contains both, giving a Jaccard similarity of at least 2 / `window` with that pair. `bands` is chosen so
    that even this worst case collides with probability `recall`; longer templates have many chances to collide.
    """

    window: int = 4
    stride: int = 3
    rows: int = 2
    recall: float = 0.9999

    def __post_init__(self):
        require_positive("rows", self.rows)
        if not (
            0 < self.stride < self.window and self.window > 2 and 0 < self.recall < 1
        ):
            raise UsageError(
                "windows must overlap and hold three shingles or more, and recall lies between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - (2 / self.window) ** self.rows)
        )

    def keys(self, tokenized: DataFrame, width: int, stride: int) -> DataFrame:
        """Return one row per band of each window over `words`, with its `position`, shingle hashes and `band_key`."""
        position = col("position")
        last_shingle = array_size("words") - 2
        windows = tokenized.filter(last_shingle >= 0).withColumn(
            "position",
            explode(sequence(lit(0), greatest(last_shingle - 1, lit(0)), lit(stride))),
        )
        # Pad windows that run past the end with the last shingle, which does not change their MinHash values.
        indices = (least(position + step, last_shingle) for step in range(width))
        hashes = (
            xxhash64(get("words", index), get("words", index + 1)) for index in indices
        )
        shingles = {
            f"shingle_{step}": value.bitwiseAND(_HASH_MASK)
            for step, value in enumerate(hashes)
        }

        rng = random.Random(0)
        factors = [
            [rng.getrandbits(31) | 1 for _ in range(self.rows)]
            for _ in range(self.bands)
        ]
        banded = windows.withColumns(shingles).withColumn(
            "factors", explode(lit(factors))
        )
        min_hashes = (
            least(
                *(
                    (col(name) * get("factors", row)).bitwiseAND(_HASH_MASK)
                    for name in shingles
                )
            )
            for row in range(self.rows)
        )
        return banded.withColumn("band_key", xxhash64(*min_hashes)).drop("factors")


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, its sorted `licenses`, and their `matches` ordered by position in the text.

    `notices` maps each license to its templates, each at least three words long. A match holds the `start_word`,
    `end_word`, `license` and `containment` of a template's best occurrence, with ties going to the earliest. A match
    is dropped if a higher-scoring one covers the same words, which distinguishes versions of a license; matches with
    equal scores are all reported. Null and empty texts have no matches, and long texts are never truncated.
    """
    if not 0.8 <= min_containment <= 1:
        raise UsageError(
            "the bands guarantee retrieval only for a min_containment from 0.8 to 1"
        )
    with temporary_steps(docs.sparkSession) as persist_result:
        section_batches = [
            materialise(_split_into_sections(batch))
            for batch in _batch_templates(docs.sparkSession, notices, banding)
        ]
        regions = reduce(
            DataFrame.unionByName,
            (
                _find_candidate_regions(docs, sections, banding)
                for sections in section_batches
            ),
        )
        best_matches = _verified(
            regions, reduce(DataFrame.unionByName, section_batches), min_containment
        )
        matches_by_row = best_matches.groupBy("row_key").agg(
            sort_array(collect_list("match")).alias("matches")
        )
        report = docs.select(doc_id(), row_key()).join(
            materialise(matches_by_row), "row_key", "left"
        )
        matches = report.select(
            "doc_id",
            _drop_dominated_matches(coalesce("matches", array())).alias("matches"),
        )
        licenses = sort_array(array_distinct("matches.license")).alias("licenses")
        return persist_result(matches.select("doc_id", licenses, "matches"))


def _tokenize(text: Column) -> Column:
    return evaluate_once(regexp_extract_all(ascii_lower(text), lit(_WORD), 0)).alias(
        "words"
    )


def _shingles(words: Column) -> Column:
    count = greatest(array_size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: concat_ws(" ", left, right),
    )


def _batch_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], banding: BandingConfig
) -> list[DataFrame]:
    """Split templates into batches of (`template_no`, `license`, `words`) whose bands fit in a broadcast."""
    batches, batch_bands = [[]], 0
    for template_no, (name, template_text) in enumerate(
        (name, text) for name, variants in notices.items() for text in variants if text
    ):
        max_bands = (len(template_text) + 1) // 2 * banding.bands
        if max_bands > _BANDS_PER_PASS:
            raise UsageError(
                f"a template of {name} is too long; give its sections as separate templates"
            )
        if batch_bands + max_bands > _BANDS_PER_PASS:
            batches, batch_bands = [*batches, []], 0
        batches[-1].append(struct(lit(template_no), lit(name), lit(template_text)))
        batch_bands += max_bands
    template_arrays = (
        array(*batch).cast(
            "array<struct<template_no: int, license: string, text: string>>"
        )
        for batch in batches
    )
    batch_dfs = (
        spark.range(1, numPartitions=1).select(inline(templates))
        for templates in template_arrays
    )
    return [
        df.select("template_no", "license", _tokenize(col("text"))) for df in batch_dfs
    ]


def _split_into_sections(templates: DataFrame) -> DataFrame:
    """Return each section's `words`, its distinct shingles (`wants`) and its template's shingle count (`total`)."""
    starts = sequence(lit(1), array_size("words") - 1, lit(_SECTION_SHINGLES))
    sections = templates.filter(array_size("words") > 1).withColumn(
        "section", explode(starts)
    )
    sections = sections.withColumn(
        "words", F.slice("words", "section", _SECTION_SHINGLES + 1)
    )
    with_shingles = sections.withColumn(
        "wants", array_distinct(_shingles(col("words")))
    )
    return with_shingles.withColumn(
        "total", F.sum(array_size("wants")).over(Window.partitionBy("template_no"))
    )


def _find_candidate_regions(
    docs: DataFrame, sections: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return, for each band collision, the `region` that could contain its section, starting at word index `first`."""
    template_bands = banding.keys(sections, width=2, stride=1).select(
        *("band_key", "template_no", "section"),
        col("position").alias("offset"),
        array_size("words").alias("size"),
        col("shingle_0").alias("one"),
        col("shingle_1").alias("other"),
    )
    doc_bands = banding.keys(
        texts(docs).select(row_key(), _tokenize(col("text"))),
        banding.window,
        banding.stride,
    )
    window_shingles = [col(f"shingle_{step}") for step in range(banding.window)]
    # One common shingle can supply all of a band's MinHash values. The recall guarantee only needs windows with both.
    collisions = doc_bands.join(broadcast(materialise(template_bands)), "band_key")
    collisions = collisions.filter(
        col("one").isin(*window_shingles) & col("other").isin(*window_shingles)
    )

    # Pad the region, since inserted or deleted words can shift parts of a notice relative to each other by this much.
    padding = ceil(col("size") / 4).cast("int") + 2
    start = col("position") - col("offset")
    region_start = greatest(start - pmod(start, padding) - padding, lit(0))
    region = array_join(
        F.slice("words", region_start + 1, col("size") + 4 * padding), " "
    ).alias("region")
    return collisions.select(
        "row_key", "template_no", "section", region_start.alias("first"), region
    ).distinct()


def _verified(
    regions: DataFrame, sections: DataFrame, min_containment: float
) -> DataFrame:
    """Return a `match` per row and template whose exact containment is at least `min_containment`.

    Containment is computed from the best region for each of the template's sections.
    """
    section_shingles = broadcast_if_small(
        sections.drop("words"), octet_length(array_join("wants", " " * 16))
    )
    candidates = regions.join(section_shingles, ["template_no", "section"])
    candidates = candidates.withColumn(
        "present", evaluate_once(_shingles(split("region", " ")))
    )
    candidates = candidates.withColumn(
        "held", evaluate_once(array_intersect("wants", "present"))
    )
    endpoints = [
        array_position("present", try_element_at("held", lit(index))) + col("first")
        for index in (1, -1)
    ]
    section_match = struct(
        (array_size("wants") - array_size("held")).alias("missing"),
        (least(*endpoints) - 1).alias("start_word"),
        (greatest(*endpoints) + 1).alias("end_word"),
        array_size("held").alias("held"),
    )
    group_keys = ["row_key", "template_no", "license", "total"]
    best_per_section = candidates.groupBy(*group_keys, "section").agg(
        F.min(section_match).alias("best")
    )
    containment = (F.sum("best.held") / col("total")).alias("containment")
    span = F.min("best.start_word").alias("start_word"), F.max("best.end_word").alias(
        "end_word"
    )
    matches = best_per_section.groupBy(*group_keys).agg(
        struct(*span, "license", containment).alias("match")
    )
    return matches.filter(col("match.containment") >= min_containment)


def _drop_dominated_matches(matches: Column) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        overlap = least(other["end_word"], match["end_word"]) - greatest(
            other["start_word"], match["start_word"]
        )
        return (2 * overlap > match["end_word"] - match["start_word"]) & (
            other["containment"] > match["containment"]
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: dominates(other, match))
    )
