"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first restored by `deobfuscation`. Its words and stems become features (`cues`) of a noisy-OR model: any
one can make the text toxic, so the score is 1 - exp(-(leak + sum of weight x strength)). A feature's strength is its
count, normalized by the square root of the length. Long texts are split into sections and take the maximum section
score, so chance matches do not accumulate and toxic passages are not diluted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    sqrt,
    xxhash64,
)

from rowferry.errors import require_positive
from rowferry.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_offsets,
    hash_ranges,
    releasing_memory,
    text_slices,
    segment_indices,
)
from rowferry.llm.character_model import (
    GAP,
    code_points,
    fit_character_model,
    code_points_to_symbols,
)
from rowferry.llm.corpus import (
    doc_id,
    row_key,
    texts,
    text_or_empty,
    drop_rejected_rows,
)
from rowferry.llm.deobfuscation import Decoder
from rowferry.operators.sizing import target_parallelism, broadcast_if_small
from rowferry.workspace import materialise_measured, temporary_steps

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_FEWEST_WORDS = 50
_USUAL_WORDS = 250
_SECTION_WORDS = 1000
# Feature selection thresholds: the minimum number of toxic examples with the feature, and that count's minimum z-score.
_LEAST_EXAMPLES, _LEAST_SURPRISE = 2, 3.0
_REGULARIZATION = 1.0
_ITERATIONS = 200
_MIN_WEIGHT = 1e-4
_HASH_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A 4 MiB character model, and a weight for each of the sorted feature hashes in `cues`."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_cues: int = 4096
) -> ToxicityModel:
    """Fit the character model on all `docs`, and the classifier on those with a `toxic` label of 0 or 1.

    The classifier trains on a deterministic, hash-based sample of up to `per_class` distinct texts per label and uses
    at most `max_cues` features. Null and unmatched labels are ignored. Identical texts are deduplicated and count as
    toxic if any of their labels is toxic. Without toxic examples, every text gets the same low score.
    """
    require_positive("per_class", per_class)
    require_positive("max_cues", max_cues)
    spark = docs.sparkSession
    costs = fit_character_model(docs)
    costs_bc = spark.sparkContext.broadcast(costs)

    @releasing_memory
    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs_bc.value)
        for batch in text_slices(batches):
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "cues": _build_feature_lists(decoder.restore(batch["text"])),
                }
            )

    with temporary_steps(spark):
        sample_df, class_counts = _sample_training_data(docs, labels, per_class)
        features_df = sample_df.mapInArrow(
            featurize_partition,
            "toxic boolean, cues array<struct<cue: bigint, strength: float>>",
        )
        examples_df, sample_counts = materialise_measured(
            features_df.withColumn("example", monotonically_increasing_id()),
            toxic=count_if("toxic"),
        )
        occurrences_df = examples_df.select("example", "toxic", inline("cues"))
        top_features_df = _select_top_features(
            occurrences_df,
            (sample_counts["toxic"] + 1) / (sample_counts["rows"] + 2),
            max_cues,
        )
        train_table = occurrences_df.join(
            broadcast_if_small(top_features_df), "cue"
        ).toArrow()
    # Reweight clean examples to match the class ratio of the full labelled dataset.
    weighted_n_clean = (
        class_counts["clean"]
        * max(sample_counts["toxic"], 1)
        / max(class_counts["toxic"], 1)
    )
    clean_weight = weighted_n_clean / max(
        sample_counts["rows"] - sample_counts["toxic"], 1
    )
    return ToxicityModel(
        costs,
        *_fit_noisy_or(
            train_table, sample_counts["toxic"], weighted_n_clean, clean_weight
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1, computed over the full text.

    A null or empty text has no features and gets the model's lowest score. Identical texts get identical scores.
    """
    return _compute_scores(docs, model).drop("row_key")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return drop_rejected_rows(
        docs, _compute_scores(docs, model).filter(col("score") >= threshold)
    )


def restore_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and the deobfuscated, lowercase `restored` text used for scoring."""
    costs_bc = docs.sparkSession.sparkContext.broadcast(model.character_costs)

    @releasing_memory
    def deobfuscate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs_bc.value)
        for batch in text_slices(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "restored": decoder.restore(batch["text"])}
            )

    return texts(docs).mapInArrow(
        deobfuscate_partition, "doc_id bigint, restored string"
    )


def _compute_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.character_costs, model.cues, model.weights, model.leak)
    )

    @releasing_memory
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, vocab, weights, leak = model_bc.value
        decoder = Decoder(costs)
        hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
        hash_filter[vocab >> 64 - _HASH_FILTER_BITS] = True
        for batch in text_slices(batches):
            section_idx, features, text_idx, length_norm = _extract_features(
                decoder.restore(batch["text"])
            )
            candidates = np.flatnonzero(hash_filter[features >> 64 - _HASH_FILTER_BITS])
            hits = candidates[np.isin(features[candidates], vocab)]
            evidence = (
                np.bincount(
                    section_idx[hits],
                    weights[np.searchsorted(vocab, features[hits])],
                    len(text_idx),
                )
                * length_norm
            )
            max_evidence = np.maximum.reduceat(
                evidence, np.searchsorted(text_idx, np.arange(batch.num_rows))
            )
            yield batch.drop_columns("text").append_column(
                "score", pa.array(-np.expm1(-leak - max_evidence))
            )

    keyed_df = texts(docs).select("doc_id", row_key(), "text")
    return keyed_df.mapInArrow(
        score_partition, keyed_df.drop("text").withColumn("score", lit(0.0)).schema
    )


def _extract_features(restored: list[str]) -> tuple[np.ndarray, ...]:
    """Return the section index and hash per word or stem occurrence, and the text index and length norm per section."""
    codes = code_points(" ".join(["", *restored, ""]))
    starts, ends = (
        (np.flatnonzero(np.diff(code_points_to_symbols(codes) != GAP)) + 1)
        .reshape(-1, 2)
        .T
    )
    sizes = ends - starts
    word_counts = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in restored]))
    )
    section_counts = word_counts // _SECTION_WORDS + 1
    text_idx, position_in_text = segment_indices(section_counts)
    words_per_section = (word_counts[text_idx] + position_in_text) // section_counts[
        text_idx
    ]
    section_idx = np.repeat(np.arange(len(text_idx), dtype=np.int32), words_per_section)

    occurrences = [
        (
            section_idx,
            hash_ranges(codes.astype("<u2").view(np.uint8), 2 * starts, 2 * sizes),
        )
    ]
    stem_hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, _LONGEST_STEM + 1):
        eligible_idx = np.flatnonzero(sizes >= length)
        section_idx = section_idx[eligible_idx]
        starts = starts[eligible_idx]
        sizes = sizes[eligible_idx]
        stem_hashes = (
            stem_hashes[eligible_idx] + codes[starts + length - 1]
        ) * GOLDEN_RATIO_64
        if length >= _SHORTEST_STEM:
            occurrences.append((section_idx, stem_hashes))
    section_idx, features = map(np.concatenate, zip(*occurrences))
    return (
        section_idx,
        features.view(np.int64),
        text_idx,
        np.sqrt(_USUAL_WORDS / np.maximum(words_per_section, _FEWEST_WORDS)),
    )


def _build_feature_lists(restored: list[str]) -> pa.ListArray:
    """Return each text's features, with their strengths averaged over its sections."""
    section_idx, features, text_idx, length_norm = _extract_features(restored)
    strength = (length_norm / np.bincount(text_idx)[text_idx])[section_idx]
    occurrences = pa.table(
        {"owner": text_idx[section_idx], "cue": features, "strength": strength}
    )
    summed = (
        occurrences.group_by(["owner", "cue"], use_threads=False)
        .aggregate([("strength", "sum")])
        .sort_by("owner")
    )
    text_idx, features, strength = (
        summed[name].to_numpy() for name in ("owner", "cue", "strength_sum")
    )
    entries = pa.StructArray.from_arrays(
        [features, strength.astype(np.float32)], ["cue", "strength"]
    )
    return to_list_array(
        entries, np.searchsorted(text_idx, np.arange(len(restored) + 1))
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of texts with their `toxic` label, and the class counts before sampling."""
    keyed_df = docs.select(
        doc_id(), text_or_empty(), xxhash64(text_or_empty()).alias("text_hash")
    )
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy(doc_id())
    labelled_df = keyed_df.drop("text").join(
        labels_by_doc.agg((F.max(col("toxic").cast("int")) > 0).alias("toxic")),
        "doc_id",
    )
    deduped_df, class_counts = materialise_measured(
        labelled_df.groupBy("text_hash").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        ),
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    toxic_df, clean_df = (
        deduped_df.filter(col("toxic") == label).orderBy("text_hash").limit(per_class)
        for label in (True, False)
    )
    sample_df = keyed_df.join(
        broadcast_if_small(toxic_df.unionByName(clean_df)), ["doc_id", "text_hash"]
    )
    return (
        sample_df.select("text", "toxic")
        .distinct()
        .repartition(target_parallelism(docs), "text"),
        class_counts,
    )


def _select_top_features(
    occurrences_df: DataFrame, toxic_rate: float, max_cues: int
) -> DataFrame:
    counts_df = occurrences_df.groupBy("cue").agg(
        count("*").alias("examples"), count_if("toxic").alias("toxic")
    )
    expected = col("examples") * toxic_rate
    z_score = (col("toxic") - expected) / sqrt(expected * (1 - toxic_rate))
    candidates_df = counts_df.filter(
        (col("toxic") >= _LEAST_EXAMPLES) & (z_score >= _LEAST_SURPRISE)
    )
    return candidates_df.orderBy(z_score.desc(), "cue").limit(max_cues).select("cue")


def _fit_noisy_or(
    train_table: pa.Table, n_toxic: int, weighted_n_clean: float, clean_weight: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Maximise the penalised likelihood (a convex problem) with EM, and return the features, weights and leak."""
    train_table = train_table.sort_by([("cue", "ascending"), ("strength", "ascending")])
    features, feature_idx = np.unique(
        train_table["cue"].to_numpy(), return_inverse=True
    )
    is_toxic = train_table["toxic"].to_numpy()
    strength = train_table["strength"].to_numpy().astype(float)
    exposure = (
        np.bincount(
            feature_idx, np.where(is_toxic, 1, clean_weight) * strength, len(features)
        )
        + _REGULARIZATION
    )
    _, example_idx = np.unique(
        train_table["example"].to_numpy()[is_toxic], return_inverse=True
    )
    feature_idx = feature_idx[is_toxic]
    strength = strength[is_toxic]
    weights, leak = np.full(len(features), 0.05), 0.01
    for _ in range(_ITERATIONS):
        inv_prob = 1 / -np.expm1(
            -leak - np.bincount(example_idx, weights[feature_idx] * strength, n_toxic)
        )
        weights = np.maximum(
            weights
            * np.bincount(feature_idx, strength * inv_prob[example_idx], len(features))
            / exposure,
            1e-30,
        )
        leak = (leak * inv_prob.sum() + 0.1) / (n_toxic + weighted_n_clean + 1)
    return (
        features[weights >= _MIN_WEIGHT],
        weights[weights >= _MIN_WEIGHT],
        float(leak),
    )
