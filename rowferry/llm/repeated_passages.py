"""Find passages that are exact or near duplicates of text in a document with a lower id.

Tokens are five-word shingles. For each of several hash functions, a text is reduced to `compact_windows`, about one
per 23 words. Each window is matched to the earliest window with the same min-hash, so even a passage shared by a
third of the corpus costs one row per occurrence. An interval join keeps the start positions at which enough hash
functions point to the same position in the same document, and only those regions are fetched and verified.

The earliest window may belong to a third document that shares only part of a passage. Start positions that matched
under every hash function but failed verification are therefore resolved by exact matching against all windows with
the same min-hash. This guarantees that exact duplicates are never missed.

A third document can mask a near duplicate in the same way. Unresolved start positions that matched under enough hash
functions are verified against every distinct earlier region with the same min-hashes. A region is pruned only if it
lacks shingles required to pass verification, which prevents a common line from pairing all documents that contain it.
Regions are deduplicated on the shingles they share with later unresolved passages, since no other shingles affect
verification. A common passage therefore counts as one source, regardless of how many contexts it appears in.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rowferry.errors import UsageError
from rowferry.functions.collections import bind
from rowferry.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    releasing_memory,
    slices_by_weight,
    hash_with_tags,
    text_slices,
    segment_indices,
)
from rowferry.llm.compact_windows import (
    compact_windows,
    copies,
    merged,
    trim_to_overlap_depth,
    find_similar_starts,
    surroundings,
    select_probe_tokens,
    merge_repeated_anchors,
)
from rowferry.llm.corpus import rewritten, row_key, texts, join_findings
from rowferry.llm.words import (
    SHINGLE_WORDS,
    SIMILARITY,
    WHITE_SPACE,
    shingle_hashes,
    word_hashes,
)
from rowferry.operators.sizing import broadcast_if_small
from rowferry.workspace import materialise, materialise_measured, temporary_steps

_WINDOW = ("doc_id", "anchor", "first", "last")
_PROBE = (
    "doc_id",
    "token",
    "place",
    "first",
    "last",
    "opening",
    "closing",
    "least_copies",
)
_SHINGLE = ("doc_id", "text_hash", "place", "token")
_SOURCE = ("doc_id", "place", "token", "surroundings", "copies")
_SPAN = "row_key struct<id: bigint, text: bigint>, doc_id bigint, source_id bigint, start_word bigint, end_word bigint"
_NO_SPANS = "CAST(array() AS array<struct<start_word: bigint, end_word: bigint, source_id: bigint>>)"
_VALUES_PER_SLICE = 1 << 18
# A window is packed into one integer: its first start, plus 16-bit offsets to its anchor and its last start.
_LONGEST_STRETCH = 1 << 15
# Match kinds for start positions: enough hashes match one source, all match any sources, or enough match any sources.
_IN_ONE_SOURCE, _EVERYWHERE, _SCATTERED = _KINDS = range(3)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. A `min_words` passage is a candidate if `agreeing` of `hashes` min-hashes match one source."""

    min_words: int = 50
    similarity: float = SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 6
    agreeing: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words < _LONGEST_STRETCH
            and 0 < self.agreeing <= self.hashes
        ):
            raise UsageError(
                "need 0 < shingle_words <= min_words < 32768 and 0 < agreeing <= hashes"
            )
        if not 0 < self.similarity <= 1:
            raise UsageError("similarity must be above 0 and at most 1")

    @property
    def length(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """Minimum number of shingles two passages must share for their Jaccard similarity to reach `similarity`."""
        return math.ceil(
            2 * self.length * self.similarity / (1 + self.similarity) - 1e-9
        )

    @property
    def reach(self) -> int:
        """Maximum distance from a shingle at which the passages containing it can match their other shingles."""
        return 2 * self.length - self.needed


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `repeated_words`, duplicate `spans` and `text` with those spans removed.

    A span covers the zero-based range [`start_word`, `end_word`) and records the lowest `source_id` matched by any
    part of it. The first occurrence of a passage is kept, as are repeats within a single document. Null, empty and
    short texts are returned unchanged. Rows with a null id are excluded from matching. A few rows may share an id;
    each is cleaned based on its own text, but they are not compared with each other.
    """
    spans = coalesce("spans", F.expr(_NO_SPANS))
    repeated_words = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    return _with_spans(docs.select("doc_id", "text"), search).select(
        col("doc.doc_id").cast("bigint").alias("doc_id"),
        repeated_words.alias("repeated_words"),
        spans.alias("spans"),
        _remaining_text().alias("text"),
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages` from each text, preserving all rows and columns."""
    return rewritten(_with_spans(docs, search), _remaining_text())


def _with_spans(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    corpus = texts(docs.filter(col("doc_id").isNotNull()))
    with temporary_steps(docs.sparkSession) as keep_result:
        windows = materialise(_find_shared_windows(corpus, search))
        anchor_count = count("*") + count_if(col("last") > col("anchor"))
        regions = materialise(
            _interval_join(
                _with_source(windows, "signature", _WINDOW, uses=anchor_count), search
            )
        )
        candidates, all_hash_matches, any_source_matches = (
            regions.filter(col("kind") == kind) for kind in _KINDS
        )
        verified = _verified(candidates, corpus, search)
        exact_repeats = _find_exact_repeats(
            _rival_windows(windows, all_hash_matches, verified, search), corpus, search
        )
        resolved = materialise(
            _merge_spans(verified.unionByName(exact_repeats), "row_key", "doc_id").drop(
                "span_no"
            )
        )
        # Windows identify documents only by id, so one row's spans cannot resolve another row with the same id.
        fallback_windows = _rival_windows(
            windows,
            any_source_matches,
            resolved.join(_find_duplicate_ids(corpus), "doc_id", "left_anti"),
            search,
        )
        spans = _merge_spans(
            resolved.unionByName(
                _find_near_repeats(fallback_windows, resolved, corpus, search)
            ),
            "row_key",
        )
        sorted_spans = sort_array(
            collect_list(struct("start_word", "end_word", "source_id"))
        ).alias("spans")
        findings = keep_result(spans.groupBy("row_key").agg(sorted_spans))
    return join_findings(docs, findings, 40 * array_size("spans"))


def _find_shared_windows(corpus: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return windows whose `signature` occurs in multiple documents. `signature % hashes` is the hash function index.

    Within a batch, only a signature's first document needs to be compared across batches. The others are already known
    to share it and are salted by id, so no signature becomes a hot key. Rows are sorted first, so that a retried task
    builds the same batches and sends each window to the same partition.
    """

    def extract_windows(chunk: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        words, offsets = word_hashes(chunk["text"])
        tokens = shingle_hashes(words, search.shingle_words)
        doc_ids = chunk["doc_id"].to_numpy()
        doc_idx, position = segment_indices(np.diff(offsets))
        is_start = position + search.min_words <= np.diff(offsets)[doc_idx]
        tokens_u32 = tokens.astype(np.uint32)
        for hash_idx, multiplier in enumerate(
            hash_with_tags(np.uint64(0), np.arange(search.hashes)).astype(np.uint32) | 1
        ):
            raw_windows = compact_windows(
                tokens_u32 * multiplier, is_start, search.length
            )
            anchor, first, last = merge_repeated_anchors(
                tokens, *raw_windows, _LONGEST_STRETCH
            )
            signature = (
                tokens[anchor].view(np.int64) // (2 * search.hashes) * search.hashes
                + hash_idx
            )
            yield signature, doc_ids[doc_idx[anchor]], position[first] << 32 | (
                anchor - first
            ) << 16 | last - first

    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            window_arrays = (
                columns
                for chunk in text_slices([batch])
                for columns in extract_windows(chunk)
            )
            signature, doc_id, extent = map(np.concatenate, zip(*window_arrays))
            _, first_idx, group = np.unique(
                signature, return_index=True, return_inverse=True
            )
            is_salted = doc_id != doc_id[first_idx][group]
            doc_counts = np.zeros(len(signature), np.int64)
            # A signature's first window records whether it occurs in one or multiple documents in the batch.
            doc_counts[first_idx], doc_counts[first_idx[group[is_salted]]] = 1, 2
            columns = [signature, doc_id, extent, pa.array(doc_counts, mask=is_salted)]
            yield from pa.table(
                columns, ["signature", "doc_id", "extent", "documents"]
            ).to_batches(_VALUES_PER_SLICE)

    sorted_corpus = corpus.sortWithinPartitions("doc_id", "text")
    windows = sorted_corpus.mapInArrow(
        sketch_batches,
        "signature bigint, doc_id bigint, extent bigint, documents bigint",
    )
    is_salted = col("documents").isNull()
    salted_spec = Window.partitionBy("signature", when(is_salted, col("doc_id")))
    with_counts = windows.withColumn("total", F.sum("documents").over(salted_spec))
    first, anchor_offset, last_offset = (
        shiftright("extent", bits) for bits in (32, 16, 0)
    )
    return with_counts.filter(is_salted | (col("total") > 1)).select(
        "signature",
        "doc_id",
        (first + anchor_offset.bitwiseAND(0xFFFF)).alias("anchor"),
        first.alias("first"),
        (first + last_offset.bitwiseAND(0xFFFF)).alias("last"),
    )


def _with_source(
    rows: DataFrame, key: str, fields: tuple[str, ...], **aggregates: Column
) -> DataFrame:
    """Return rows whose `key` occurs in an earlier document, with its first row as `source` and its `aggregates`."""
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"latest": F.max("doc_id"), **aggregates}.items()
    )
    first_per_key = rows.groupBy(key).agg(
        F.min(struct(*fields)).alias("source"), *agg_exprs
    )
    sources = materialise(
        first_per_key.filter(col("latest") > col("source.doc_id")).drop("latest")
    )
    return rows.join(sources, key).filter(col("doc_id") > col("source.doc_id"))


def _interval_join(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return start ranges to verify against a `source_id` at a `shift` or to look up by `signature`, per `kind`."""

    @releasing_memory
    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _list_slices(batches, "matches"):
            row, _ = segment_indices(chunk["matches"].value_lengths().to_numpy())
            columns = (
                values.to_numpy() for values in chunk["matches"].flatten().flatten()
            )
            (
                signature,
                anchor_count,
                first,
                last,
                source_id,
                shift,
                source_first,
                source_last,
            ) = columns
            pair_id = _assign_group_ids(row, source_id)
            overlaps_in_doc = np.less_equal(
                *trim_to_overlap_depth(pair_id, first, last, search.agreeing)
            )
            overlaps_in_source = np.less_equal(
                *trim_to_overlap_depth(
                    pair_id, source_first, source_last, search.agreeing
                )
            )
            all_hash_first, all_hash_last = trim_to_overlap_depth(
                row, first, last, search.hashes
            )
            all_hashes_match = (all_hash_first <= all_hash_last) & (
                signature % search.hashes == 0
            )

            candidate_idx = np.flatnonzero(
                overlaps_in_doc & overlaps_in_source | all_hashes_match
            )
            merged_idx, starts, ends = merged(
                _assign_group_ids(pair_id[candidate_idx], shift[candidate_idx]),
                first[candidate_idx],
                last[candidate_idx],
            )
            # A signature with only two anchors has no third occurrence that verification could miss.
            all_hash_idx = np.flatnonzero(all_hashes_match & (anchor_count > 2))
            any_source_first, any_source_last = trim_to_overlap_depth(
                row, first, last, search.agreeing
            )
            any_source_idx = np.flatnonzero(
                (any_source_first <= any_source_last) & (anchor_count > 2)
            )
            output_idx = np.concatenate(
                [candidate_idx[merged_idx], all_hash_idx, any_source_idx]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row[output_idx]),
                    "source_id": source_id[output_idx],
                    "shift": shift[output_idx],
                    "first": np.concatenate(
                        [
                            starts,
                            all_hash_first[all_hash_idx],
                            any_source_first[any_source_idx],
                        ]
                    ),
                    "last": np.concatenate(
                        [
                            ends,
                            all_hash_last[all_hash_idx],
                            any_source_last[any_source_idx],
                        ]
                    ),
                    "signature": pa.array(
                        signature[output_idx],
                        mask=np.arange(len(output_idx)) < len(merged_idx),
                    ),
                    "kind": np.repeat(
                        _KINDS,
                        [len(merged_idx), len(all_hash_idx), len(any_source_idx)],
                    ),
                }
            )

    match = struct(
        *("signature", "uses", "first", "last"),
        col("source.doc_id").alias("source_id"),
        (col("source.anchor") - col("anchor")).alias("shift"),
        *(
            col(f"source.{bound}").alias(f"source_{bound}")
            for bound in ("first", "last")
        ),
    )
    by_document = matches.groupBy("doc_id").agg(collect_set(match).alias("matches"))
    columns = ("doc_id", "source_id", "shift", "first", "last", "signature", "kind")
    return by_document.mapInArrow(join_intervals, _bigint_schema(columns))


def _verified(
    candidates: DataFrame, corpus: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the spans of candidate passages that meet the similarity threshold against their source."""
    slack = search.length - search.needed
    trailing_words = search.shingle_words - 1

    def hash_padded_shingles(
        word_lists: pa.ListArray, left_pad: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return `sizes` shingle hashes per word list, after padding it to start `left_pad` words into its region."""
        offsets = sizes_to_offsets(sizes + trailing_words)
        padded = np.zeros(offsets[-1], np.uint64)
        region, position = segment_indices(word_lists.value_lengths().to_numpy())
        padded[offsets[region] + left_pad[region] + position] = (
            word_lists.flatten().to_numpy().view(np.uint32)
        )
        region, position = segment_indices(sizes)
        return shingle_hashes(padded, search.shingle_words)[offsets[region] + position]

    @releasing_memory
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _list_slices(batches, "words"):
            sizes = chunk["words"].value_lengths().to_numpy() - trailing_words
            doc_tokens = hash_padded_shingles(
                chunk["words"], np.zeros_like(sizes), sizes
            )
            source_tokens = hash_padded_shingles(
                chunk["source_words"], chunk["lead"].to_numpy(), sizes + 2 * slack
            )
            region, start = find_similar_starts(
                doc_tokens, source_tokens, sizes, search.length, search.needed
            )
            merged_idx, starts, ends = merged(
                region, start, start + search.min_words - 1
            )
            spans = chunk.select(["row_key", "doc_id", "source_id"]).take(
                region[merged_idx]
            )
            region_start = chunk["first"].to_numpy()[region[merged_idx]]
            spans = spans.append_column("start_word", pa.array(region_start + starts))
            yield spans.append_column("end_word", pa.array(region_start + ends + 1))

    source_start = col("first") + col("shift") - slack
    left_pad = greatest(-source_start, lit(0))
    size = greatest(array_size("words") + 2 * slack - left_pad, lit(0))
    source_words = F.slice("source", source_start + left_pad + 1, size).alias(
        "source_words"
    )
    with temporary_steps(corpus.sparkSession) as keep_result:
        doc_ids = candidates.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        )
        words = _deduplicate_rows(materialise(_get_hashed_words(corpus, doc_ids)))
        sources = _filter_by_doc_ids(
            words, candidates.select(col("source_id").alias("doc_id"))
        ).select("doc_id", "words")
        regions = _with_region(
            candidates, _filter_by_doc_ids(words, candidates), search
        )
        pairs = regions.join(sources.toDF("source_id", "source"), "source_id")
        pairs = pairs.select(
            "row_key",
            "doc_id",
            "source_id",
            "first",
            "words",
            source_words,
            left_pad.alias("lead"),
        )
        return keep_result(pairs.mapInArrow(verify_batches, _SPAN))


def _rival_windows(
    windows: DataFrame,
    elsewhere: DataFrame,
    verified: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return all windows that share a signature with a match in `elsewhere` not covered by a verified span."""
    covered = _merge_spans(verified, "doc_id").select(
        col("doc_id").alias("covered_id"), "start_word", "end_word"
    )
    is_covered = (col("start_word") <= col("first")) & (
        col("last") + search.min_words <= col("end_word")
    )
    unresolved = elsewhere.join(
        covered, (col("doc_id") == col("covered_id")) & is_covered, "left_anti"
    )
    return windows.join(
        broadcast_if_small(unresolved.select("signature").distinct()), "signature"
    )


def _find_exact_repeats(
    windows: DataFrame, corpus: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the spans of passages in `windows` that exactly match a passage in an earlier document."""
    with temporary_steps(corpus.sparkSession) as keep_result:
        regions = _extract_regions(
            windows.select("doc_id", "first", "last").distinct(), corpus, search
        )
        repeats = _with_source(
            materialise(_extract_shingles(regions, search.min_words)),
            "token",
            ("doc_id",),
        )
        # Passages that start in the same block overlap, so they merge into a single span.
        blocks = repeats.groupBy(
            "doc_id", "text_hash", floor(col("place") / search.min_words)
        ).agg(
            F.min("source.doc_id").alias("source_id"),
            F.min("place").alias("start_word"),
            (F.max("place") + search.min_words).alias("end_word"),
        )
        return keep_result(
            blocks.select(
                row_key(col("text_hash")),
                "doc_id",
                "source_id",
                "start_word",
                "end_word",
            )
        )


def _find_near_repeats(
    windows: DataFrame,
    resolved: DataFrame,
    corpus: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return the spans of passages in `windows` that are similar to an earlier one and not in a `resolved` span."""
    sorted_spans = sort_array(collect_list(struct("start_word", "end_word"))).alias(
        "spans"
    )
    with temporary_steps(corpus.sparkSession) as keep_result:
        window_regions = _extract_regions(
            _merge_ranges(windows, search), corpus, search
        )
        regions = materialise(
            window_regions.join(
                resolved.groupBy("row_key").agg(sorted_spans), "row_key", "left"
            ).distinct()
        )
        shingles = _extract_shingles(regions, search.shingle_words)
        unresolved = _extract_shingles(
            _trim_to_unmatched(regions, search), search.shingle_words
        )
        probes = materialise(_build_probes(shingles, unresolved, resolved, search))
        candidates = keep_result(
            _find_candidates(
                probes,
                materialise(_filter_probed_by_later_docs(shingles, probes)),
                corpus,
                search,
            )
        )
    return _verified(candidates, corpus, search)


def _trim_to_unmatched(regions: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Trim regions to the passages not covered by their text's `spans`. Subregions around a short span overlap."""
    first = col("first")
    spans = coalesce("spans", array())
    last = first + array_size("words") - search.min_words
    gaps = zip_with(
        array_prepend(
            transform(spans, lambda span: span["end_word"] - search.min_words + 1),
            first,
        ),
        array_append(transform(spans, lambda span: span["start_word"] - 1), last),
        lambda low, high: struct(
            greatest(low, first).alias("low"), least(high, last).alias("high")
        ),
    )
    subregions = regions.select(
        "*", inline(F.filter(gaps, lambda gap: gap["low"] <= gap["high"]))
    )
    words = F.slice(
        "words", col("low") - first + 1, col("high") - col("low") + search.min_words
    )
    return subregions.select(
        "doc_id", "row_key", col("low").alias("first"), words.alias("words")
    )


def _find_candidates(
    probes: DataFrame, hits: DataFrame, corpus: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Pair each probe's start range with the `source_id` and `shift` of distinct earlier `hits` that could match."""
    context_ranges = hits.groupBy("doc_id").agg(
        greatest(F.min("place") - search.reach, lit(0)).alias("first"),
        (F.max("place") + search.reach - search.length + 1).alias("last"),
    )
    ranges = context_ranges.withColumn("asks", lit(False)).unionByName(
        _merge_ranges(probes, search).withColumn("asks", lit(True))
    )
    regions = materialise(_extract_regions(ranges, corpus, search))
    source_shingles, probe_shingles = (
        _extract_shingles(regions.filter(col("asks") == is_probe), search.shingle_words)
        for is_probe in (False, True)
    )
    shared_shingles = materialise(
        _filter_probed_by_later_docs(source_shingles, probe_shingles)
    )

    # Verification depends only on the shared shingles around a token, so keep the earliest hit per distinct context.
    hit_contexts = _with_context(shared_shingles, search).join(
        hits, ["doc_id", "place", "token"], "left_semi"
    )
    earliest_hits = hit_contexts.groupBy("token", "surroundings").agg(
        F.min(struct("doc_id", "place", "copies")).alias("source")
    )
    by_source = earliest_hits.groupBy("token", col("source.doc_id").alias("source_id"))
    sources = materialise(by_source.agg(collect_list("source").alias("sources")))

    # Periodic text produces a probe per start position, so group identical probes and look up their sources once.
    probe_keys = ["token", "opening", "closing"]
    probe_groups = probes.groupBy(*probe_keys).agg(
        F.max("doc_id").alias("latest"), F.min("least_copies").alias("fewest")
    )
    matches = sources.select(
        "token", "source_id", array_max("sources.copies").alias("most")
    ).join(probe_groups, "token")
    matches = matches.filter(
        (col("source_id") < col("latest")) & (col("most") >= col("fewest"))
    )
    extent = struct(F.min("place").alias("low"), F.max("place").alias("high")).alias(
        "extent"
    )
    token_extents = materialise(shared_shingles.groupBy("token", "doc_id").agg(extent))
    slack = search.length - search.needed
    shift = col("shift")
    is_valid_shift = lit(True)
    for boundary, offset in (("opening", 0), ("closing", search.length - 1)):
        matches = matches.join(
            token_extents.toDF(boundary, "source_id", f"{boundary}s"),
            [boundary, "source_id"],
        )
        low = col(f"{boundary}s.low") - offset - slack
        high = col(f"{boundary}s.high") - offset + slack
        is_valid_shift &= (col(boundary) == col("token")) | shift.between(
            low - col("last"), high - col("first")
        )
    pairs = matches.join(sources, ["token", "source_id"]).join(probes, probe_keys)
    eligible_sources = F.filter(
        "sources", lambda source: source["copies"] >= col("least_copies")
    )
    shifts = explode(
        transform(eligible_sources, lambda source: source["place"] - col("place"))
    )
    with_shifts = pairs.filter(col("doc_id") > col("source_id")).withColumn(
        "shift", shifts
    )
    return (
        with_shifts.filter(is_valid_shift)
        .select("doc_id", "source_id", "shift", "first", "last")
        .distinct()
    )


def _filter_probed_by_later_docs(shingles: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the shingles whose `token` appears in `probes` for a document with a higher id."""
    max_doc_ids = broadcast_if_small(
        probes.groupBy("token").agg(F.max("doc_id").alias("latest"))
    )
    return (
        shingles.join(max_doc_ids, "token")
        .filter(col("doc_id") < col("latest"))
        .drop("latest")
    )


def _with_context(shingles: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Keep shingles with enough neighbours to match a passage, adding their `surroundings` and local `copies` count."""

    @releasing_memory
    def compute_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _list_slices(batches, "shingles"):
            row, _ = segment_indices(chunk["shingles"].value_lengths().to_numpy())
            position, token = (
                values.to_numpy() for values in chunk["shingles"].flatten().flatten()
            )
            context_hashes, context_sizes, copy_counts = surroundings(
                token.view(np.uint64), row << 32 | position, search.reach
            )
            columns = [
                chunk["doc_id"].take(row),
                position,
                token,
                context_hashes.view(np.int64),
                copy_counts,
            ]
            yield pa.record_batch(columns, list(_SOURCE)).filter(
                context_sizes >= search.needed
            )

    sorted_shingles = sort_array(collect_set(struct("place", "token"))).alias(
        "shingles"
    )
    by_text = (
        shingles.groupBy("doc_id", "text_hash")
        .agg(sorted_shingles)
        .filter(array_size("shingles") >= search.needed)
    )
    return by_text.mapInArrow(compute_context, _bigint_schema(_SOURCE))


def _extract_shingles(regions: DataFrame, size: int) -> DataFrame:
    """Return the hash (`token`) and position (`place`) of every `size`-word shingle in the regions."""

    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _list_slices(batches, "words"):
            word_counts = chunk["words"].value_lengths().to_numpy()
            region, position = segment_indices(word_counts - size + 1)
            words = chunk["words"].flatten().to_numpy().view(np.uint32)
            tokens = shingle_hashes(words, size)[
                sizes_to_offsets(word_counts)[region] + position
            ]
            doc_id, text_hash, first = (
                chunk[name].to_numpy()[region]
                for name in ("doc_id", "text_hash", "first")
            )
            yield pa.record_batch(
                [doc_id, text_hash, first + position, tokens.view(np.int64)],
                list(_SHINGLE),
            )

    keyed_regions = regions.select(
        "doc_id", col("row_key.text").alias("text_hash"), "first", "words"
    )
    return keyed_regions.mapInArrow(shingle_batches, _bigint_schema(_SHINGLE))


def _build_probes(
    shingles: DataFrame,
    unresolved: DataFrame,
    resolved: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Select probe tokens for the unresolved start positions from `first` to `last`.

    Any source that matches a start contains at least one of its probe tokens. A start is skipped if all earlier
    documents combined contain too few of its tokens, or lack its first or last token. A source must also contain
    `least_copies` of the probe token, plus the `opening` and `closing` tokens, which distinguish periodic texts.
    """

    @releasing_memory
    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _list_slices(batches, "known"):
            row, _ = segment_indices(chunk["known"].value_lengths().to_numpy())
            position, token, frequency = (
                values.to_numpy() for values in chunk["known"].flatten().flatten()
            )
            is_new = np.diff(row << 32 | position, prepend=-1) > 0
            row, position, token, frequency = (
                values[is_new] for values in (row, position, token, frequency)
            )
            span_row, _ = segment_indices(
                chunk["spans"].value_lengths().fill_null(0).to_numpy()
            )
            span_starts, span_ends = (
                span_row << 32 | values.to_numpy()
                for values in chunk["spans"].flatten().flatten()
            )
            packed_pos = row << 32 | position
            is_resolved = (
                np.append(-1, span_ends)[
                    np.searchsorted(span_starts, packed_pos, "right")
                ]
                >= packed_pos + search.min_words
            )
            end = np.searchsorted(packed_pos, packed_pos + search.length) - 1
            can_match = (packed_pos[end] == packed_pos + search.length - 1) & (
                end - np.arange(len(packed_pos)) + 1 >= search.needed
            )
            starts = np.flatnonzero(can_match & ~is_resolved)
            run_id = sizes_to_offsets(token[1:] != token[:-1])
            for low, high in slices_by_weight(
                np.full(len(starts), search.length), _VALUES_PER_SLICE
            ):
                start, probe_idx = select_probe_tokens(
                    frequency, starts[low:high], end[starts[low:high]], search.needed
                )
                merged_idx, first, last = merged(probe_idx, start, start)
                output_idx = probe_idx[merged_idx]
                # If the passages differ in a boundary token, fall back to the probe token for that boundary.
                boundaries = ((first, last), (end[first], end[last]))
                opening, closing = (
                    token[np.where(run_id[left] == run_id[right], left, output_idx)]
                    for left, right in boundaries
                )
                min_copies = copies(token, output_idx, last, end[first] + 1) - (
                    search.length - search.needed
                )
                columns = [
                    token[output_idx],
                    position[output_idx],
                    position[first],
                    position[last],
                    opening,
                    closing,
                    min_copies,
                ]
                yield pa.record_batch(
                    [chunk["doc_id"].take(row[output_idx]), *columns], list(_PROBE)
                )

    token_stats = shingles.groupBy("token").agg(
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        count("*").alias("uses"),
    )
    shared_tokens = materialise(
        token_stats.filter(col("latest") > col("earliest")).drop("latest")
    )
    previously_seen = unresolved.join(shared_tokens, "token").filter(
        col("doc_id") > col("earliest")
    )
    by_text = previously_seen.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_list(struct("place", "token", "uses"))).alias("known")
    )
    spans = resolved.groupBy("doc_id", col("row_key.text").alias("text_hash")).agg(
        sort_array(collect_list(struct("start_word", "end_word"))).alias("spans")
    )
    joined = by_text.filter(array_size("known") >= search.needed).join(
        spans, ["doc_id", "text_hash"], "left"
    )
    return joined.mapInArrow(select_probes, _bigint_schema(_PROBE))


def _get_hashed_words(corpus: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the `doc_id`, `row_key` and hashed `words` of the documents whose ids appear in `wanted`."""

    @releasing_memory
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches):
            words, offsets = word_hashes(chunk["text"])
            yield chunk.drop_columns("text").append_column(
                "words", to_list_array(words.astype(np.int32), offsets)
            )

    schema = "doc_id bigint, row_key struct<id: bigint, text: bigint>, words array<int>"
    return (
        _filter_by_doc_ids(corpus, wanted)
        .select("doc_id", row_key(), "text")
        .mapInArrow(hash_words, schema)
    )


def _filter_by_doc_ids(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _deduplicate_rows(words: DataFrame) -> DataFrame:
    """Drop duplicate rows, shuffling only the rows that share a `doc_id`."""
    duplicate_ids, size = materialise_measured(_find_duplicate_ids(words))
    if not size["rows"]:
        return words
    deduplicated = materialise(
        words.join(duplicate_ids, "doc_id", "left_semi").distinct()
    )
    return words.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def _find_duplicate_ids(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")


def _extract_regions(
    ranges: DataFrame, corpus: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Apply `_with_region` while scanning the corpus, to avoid materialising full word arrays."""
    lookup_ranges = broadcast_if_small(ranges)
    return _with_region(lookup_ranges, _get_hashed_words(corpus, lookup_ranges), search)


def _merge_ranges(ranges: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Merge each document's start ranges (`first` to `last`) whose passages overlap or are adjacent."""
    end = (col("last") + search.min_words).alias("end_word")
    spans = ranges.select(
        "doc_id",
        col("doc_id").alias("source_id"),
        col("first").alias("start_word"),
        end,
    )
    last = (col("end_word") - search.min_words).alias("last")
    return _merge_spans(spans, "doc_id").select(
        "doc_id", col("start_word").alias("first"), last
    )


def _with_region(
    ranges: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add the `words` covered by the passages starting from `first` to `last`, and the `row_key` of their text."""
    region = F.slice(
        "words", col("first") + 1, col("last") - col("first") + search.min_words
    )
    has_min_words = array_size("words") >= col("first") + search.min_words
    return (
        ranges.join(words, "doc_id").filter(has_min_words).withColumn("words", region)
    )


def _merge_spans(spans: DataFrame, *key: str) -> DataFrame:
    """Merge overlapping or adjacent spans for each `key`."""
    window_spec = Window.partitionBy(*key).orderBy(
        "start_word", "end_word", "source_id"
    )
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start_word") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn(
        "span_no", F.sum(col("opens").cast("int")).over(window_spec)
    )
    return numbered.groupBy(*key, "span_no").agg(
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
        F.min("source_id").alias("source_id"),
    )


def _remaining_text() -> Column:
    text, spans = col("doc.text"), col("spans")

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans["end_word"], lit(0).cast("bigint"))
        ends = array_append(spans["start_word"], array_size(words).cast("bigint"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
        )
        return array_join(segments, "")

    words = regexp_extract_all(
        text, lit(f"(?:^[{WHITE_SPACE}]+)?[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0
    )
    return when(spans.isNull(), text).otherwise(bind(words, remove_spans))


def _list_slices(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices_by_weight(
            batch[name].value_lengths().to_numpy(), _VALUES_PER_SLICE
        ):
            yield batch.slice(start, end - start)


def _bigint_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _assign_group_ids(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct (group, value) pair. Group numbers must be small; values can be arbitrary."""
    return np.unique(
        groups << 32 | np.unique(values, return_inverse=True)[1], return_inverse=True
    )[1]
