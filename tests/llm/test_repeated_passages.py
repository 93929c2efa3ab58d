import os
from urllib.parse import unquote, urlparse

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import repeated_passages as passages_module
from rowferry.llm.arrays import mix64
from rowferry.llm.compact_windows import (
    compact_windows,
    trim_to_overlap_depth,
    surroundings,
)
from rowferry.llm.queries import copied_passages
from rowferry.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import make_corpus, collect_retained_rows, make_text, words
from tests.support import assert_same_rows, get_data_dir, table_rows


def cartesian_windows(hashes, low, high, length):
    """Recursively compute the windows of the Cartesian tree over hashes[low:high]."""
    if high - low < length:
        return []
    root = min(range(low, high), key=hashes.__getitem__)
    root_window = (root, max(low, root - length + 1), min(root, high - length))
    return [
        *cartesian_windows(hashes, low, root, length),
        root_window,
        *cartesian_windows(hashes, root + 1, high, length),
    ]


def assert_between_exact_and_similar(actual, rows):
    """Assert that removals cover all exact repeats and stay within passages with at least 41 of 46 shingles seen before."""
    removed = {
        row.doc_id: {pos for span in row.spans for pos in range(*span[:2])}
        for row in actual.collect()
    }
    seen_passages, seen_shingles = set(), set()
    for doc_id, text in sorted(rows):
        tokens = text.lower().split()
        passages, shingles = (
            [tuple(tokens[pos : pos + size]) for pos in range(len(tokens) - size + 1)]
            for size in (50, 5)
        )
        is_seen = [shingle in seen_shingles for shingle in shingles]
        exact = {
            pos + offset
            for pos, passage in enumerate(passages)
            if passage in seen_passages
            for offset in range(50)
        }
        similar = {
            pos + offset
            for pos in range(len(passages))
            if sum(is_seen[pos : pos + 46]) >= 41
            for offset in range(50)
        }
        assert exact <= removed[doc_id] <= similar, doc_id
        seen_passages.update(passages)
        seen_shingles.update(shingles)
    assert any(removed.values())


def brute_force_similar_passages(rows):
    """Return the word positions covered by near-duplicate passages in each document.

    A passage qualifies if a single earlier document has at least 41 of its 46 shingles, including the first and last.
    """
    similar, earlier_shingle_sets = {}, []
    for doc_id, text in sorted(rows):
        tokens = text.split()
        shingles = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
        similar[doc_id] = {
            pos + offset
            for is_seen in (
                [shingle in source_shingles for shingle in shingles]
                for source_shingles in earlier_shingle_sets
            )
            for pos in range(len(shingles) - 45)
            if is_seen[pos] and is_seen[pos + 45] and sum(is_seen[pos : pos + 46]) >= 41
            for offset in range(50)
        }
        earlier_shingle_sets.append(set(shingles))
    return similar


@settings(max_examples=300)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_compact_windows_match_recursive_cartesian_tree(hashes, length):
    actual = compact_windows(
        np.array(hashes, np.uint32), np.ones(len(hashes), bool), length
    )
    assert list(zip(*actual)) == cartesian_windows(hashes, 0, len(hashes), length)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 20), st.integers(0, 8)), min_size=1
    ),
    st.integers(1, 4),
)
def test_trims_intervals_to_minimum_overlap_depth(interval_specs, depth):
    intervals = [(group, first, first + size) for group, first, size in interval_specs]
    for (group, first, last), low, high in zip(
        intervals, *trim_to_overlap_depth(*map(np.array, zip(*intervals)), depth)
    ):
        covered = [
            p
            for p in range(first, last + 1)
            if sum(g == group and a <= p <= b for g, a, b in intervals) >= depth
        ]
        assert (low, high) == (covered[0], covered[-1]) if covered else low > high


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 2), min_size=1),
    st.integers(0, 5),
)
def test_context_hashes_match_iff_tokens_within_radius_match(token_by_position, radius):
    positions = sorted(token_by_position)
    tokens = mix64(np.array([token_by_position[pos] for pos in positions], np.uint64))
    hashes, sizes, occurrences = surroundings(tokens, np.array(positions), radius)
    contexts = [
        tuple(map(token_by_position.get, range(pos - radius, pos + radius + 1)))
        for pos in positions
    ]
    assert len(set(hashes)) == len(set(contexts)) == len(set(zip(hashes, contexts)))
    assert list(zip(sizes, occurrences)) == [
        (len(context) - context.count(None), context.count(context[radius]))
        for context in contexts
    ]


def test_flags_later_occurrences_of_at_least_fifty_words(spark):
    rows = [
        (
            doc_id,
            f"{make_text(doc_id % 7, doc_id)}\n{make_text(49 + doc_id % 2, doc_id % 2)}\n{make_text(30, -doc_id)}",
        )
        for doc_id in range(2, 60)
    ]
    expected = [
        (
            doc_id,
            [(doc_id % 7, doc_id % 7 + 50, 3)] if doc_id % 2 and doc_id > 3 else [],
        )
        for doc_id, _ in rows
    ]
    actual = find_repeated_passages(make_corpus(spark, rows)).collect()
    assert sorted((row.doc_id, row.spans) for row in actual) == expected


def test_detects_edited_passage_without_exact_fifty_word_match(spark):
    rows = []
    for seed in range(60):
        passage = words(70, seed)
        edited = (
            passage[:35] + [["new"], ["new", passage[35]], []][seed % 3] + passage[36:]
        )
        rows += [
            (seed, " ".join(passage)),
            (100 + seed, f"{make_text(20, -seed - 1)} {' '.join(edited)}"),
        ]
    removed = dict(
        find_repeated_passages(make_corpus(spark, rows))
        .select("doc_id", "repeated_words")
        .collect()
    )
    assert not any(removed[doc_id] for doc_id in range(60))
    assert sum(removed[100 + doc_id] >= 60 for doc_id in range(60)) >= 58


def test_earlier_partial_matches_do_not_mask_exact_duplicate(spark, nothing_is_small):
    rows = []
    for seed in range(20):
        passage = words(60, seed)
        parts = (passage[:30], passage[15:45], passage[30:], passage, passage)
        rows += [
            (
                100 * i + seed,
                f"{make_text(40, (i, seed))} {' '.join(part)} {make_text(40, [i, seed])}",
            )
            for i, part in enumerate(parts)
        ]
    assert_between_exact_and_similar(
        find_repeated_passages(make_corpus(spark, rows)), rows
    )


def test_earlier_partial_matches_do_not_mask_near_duplicate(spark, nothing_is_small):
    rows = []
    for seed in range(30):
        passage = words(60, seed)
        edited = (
            passage[:30] + [["new"], ["new", passage[30]], []][seed % 3] + passage[31:]
        )
        parts = (
            passage[:30],
            passage[15:45],
            passage[30:],
            passage[:45],
            passage[15:],
            passage,
            edited,
        )
        rows += [
            (
                100 * i + seed,
                f"{make_text(40, (i, seed))} {' '.join(part)} {make_text(40, [i, seed])}",
            )
            for i, part in enumerate(parts)
        ]
    actual = find_repeated_passages(make_corpus(spark, rows)).collect()
    sources = {
        row.doc_id: [span.source_id for span in row.spans]
        for row in actual
        if row.spans
    }
    assert len(sources) == 30
    assert sources == {600 + seed: [500 + seed] for seed in range(30)}
    removed = {
        row.doc_id: {pos for span in row.spans for pos in range(*span[:2])}
        for row in actual
    }
    assert removed == brute_force_similar_passages(rows)


def test_deduplicates_sources_of_common_passage_regardless_of_context(
    spark, monkeypatch
):
    original_verified = passages_module._verified
    source_counts = []

    def spy_verified(candidates, *args):
        source_counts.append(candidates.select("source_id").distinct().count())
        return original_verified(candidates, *args)

    monkeypatch.setattr(passages_module, "_verified", spy_verified)
    passage = words(60, "common")
    edited = [[*passage[:pos], "new", *passage[pos + 1 :]] for pos in range(20, 40)]
    parts = [
        passage[:30],
        passage[15:45],
        passage[30:],
        passage[:45],
        passage[15:],
        *[passage] * 150,
        *edited,
    ]
    rows = [
        (
            doc_id,
            f"{make_text(20, (doc_id,))} {' '.join(part)} {make_text(20, [doc_id])}",
        )
        for doc_id, part in enumerate(parts)
    ]
    actual = find_repeated_passages(make_corpus(spark, rows)).collect()
    removed = {
        row.doc_id: {pos for span in row.spans for pos in range(*span[:2])}
        for row in actual
    }
    assert removed == brute_force_similar_passages(rows)
    assert 0 < source_counts[-1] < 40


def test_matches_periodic_texts_at_any_length_and_offset(spark):
    rows = []
    for period in (1, 2, 7, 30, 60):
        periodic_words = words(period, period) * 2000
        parts = (
            periodic_words[:130],
            periodic_words[3:900],
            [*periodic_words[1:70], "break", *periodic_words[:400]],
        )
        rows += [
            (100 * i + period, " ".join(part))
            for i, part in enumerate(parts[: 2 + period % 2])
        ]
    assert_between_exact_and_similar(
        find_repeated_passages(make_corpus(spark, rows)), rows
    )


def test_materialised_word_files_are_deleted_between_passes(spark, monkeypatch):
    original_materialise = passages_module.materialise
    original_rival_windows = passages_module._rival_windows
    files, remaining_file_counts = [], []

    def spy_materialise(df):
        materialised_df = original_materialise(df)
        if "words" in df.columns:
            files.extend(
                unquote(urlparse(file).path) for file in materialised_df.inputFiles()
            )
        return materialised_df

    def spy_rival_windows(*args):
        remaining_file_counts.append(sum(map(os.path.exists, files)))
        return original_rival_windows(*args)

    monkeypatch.setattr(passages_module, "materialise", spy_materialise)
    monkeypatch.setattr(passages_module, "_rival_windows", spy_rival_windows)
    actual = find_repeated_passages(
        make_corpus(spark, [(doc_id, make_text(60, "shared")) for doc_id in range(3)])
    )
    assert_same_rows(
        actual.select("doc_id", "repeated_words"), [(0, 0), (1, 60), (2, 60)]
    )
    assert files and remaining_file_counts == [0, 0]


def test_handles_edge_case_rows(spark):
    shared = make_text(60, "shared")
    long_text = make_text(100_000, "long")
    periodic_text = "over and over " * 3000
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, shared),
        (5, f"{shared} {shared}"),
        (8, long_text),
        (10, periodic_text),
    ]
    rows_with_repeats = [
        (6, shared),
        (6, shared),
        (6, f" A\xa0b\n{shared.upper()}\n\nc"),
        (9, f"{long_text} tail"),
        (11, periodic_text),
    ]
    expected = [
        *unchanged_rows,
        (6, ""),
        (6, ""),
        (6, " A\xa0b\nc"),
        (9, "tail"),
        (11, ""),
    ]
    assert collect_retained_rows(
        remove_repeated_passages(make_corpus(spark, unchanged_rows + rows_with_repeats))
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_passages(spark):
    assert_same_rows(find_repeated_passages(make_corpus(spark, [])), [])


def test_flags_all_exact_and_only_similar_passages_on_sample_data(spark):
    input_dir = get_data_dir("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in table_rows(input_dir, "documents")]
    assert_between_exact_and_similar(copied_passages(spark, input_dir), rows)
