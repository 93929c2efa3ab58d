import re

import pytest

from rowferry.errors import UsageError
from rowferry.llm import licenses
from rowferry.llm.license_notices import LICENSE_NOTICES
from rowferry.llm.licenses import BandingConfig, scan_licenses
from rowferry.llm.queries import license_findings
from tests.llm.support import make_corpus, apply_random_edits, make_text
from tests.support import assert_same_rows, get_data_dir, table_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:]))


def containment(notice, text):
    return len(shingles(notice) & shingles(text)) / len(shingles(notice))


def test_identifies_correct_license_for_every_notice_and_offset(spark):
    notices = [
        (name, notice)
        for name, templates in LICENSE_NOTICES.items()
        for notice in templates
    ]
    cases = [(name, notice, offset) for name, notice in notices for offset in range(7)]
    rows = [
        (
            doc_id,
            f"{make_text(offset, doc_id)} {notice.upper()}. {make_text(doc_id % 3, -doc_id)}",
        )
        for doc_id, (_, notice, offset) in enumerate(cases)
    ]
    actual = {
        row.doc_id: row for row in scan_licenses(make_corpus(spark, rows)).collect()
    }
    for doc_id, (name, notice, offset) in enumerate(cases):
        assert actual[doc_id].licenses == [name]
        assert (
            offset,
            offset + len(re.findall(r"[^\W_]+", notice)),
            name,
            1.0,
        ) in actual[doc_id].matches


def test_edited_notices_match_iff_containment_meets_threshold(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(licenses, "_BANDS_PER_PASS", 9000)
    notices = {f"made-up-{size}": [make_text(size, size)] for size in (6, 12, 25, 60)}
    rows = [
        (
            doc_id,
            f"{make_text(20 + doc_id % 5, -doc_id)} {apply_random_edits(templates[0], doc_id % 7, doc_id)} {make_text(20, f'end {doc_id}')}",
        )
        for doc_id, templates in enumerate(list(notices.values()) * 60, 100)
    ]
    scores = (
        (doc_id, name, containment(templates[0], text))
        for doc_id, text in rows
        for name, templates in notices.items()
    )
    actual = scan_licenses(make_corpus(spark, rows), notices).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_same_rows(
        actual.select("doc_id", "license", "containment"),
        [row for row in scores if row[2] >= 0.8],
    )


def test_long_template_matches_full_text_but_not_excerpt(spark):
    license_text = make_text(400, "terms")
    rows = [
        (1, f"{make_text(9, 1)} {license_text}"),
        (2, apply_random_edits(license_text, 20, 2)),
        (3, " ".join(license_text.split()[:250])),
    ]
    actual = dict(
        scan_licenses(make_corpus(spark, rows), {"made-up": [license_text]})
        .select("doc_id", "matches")
        .collect()
    )
    assert (actual[1], actual[3]) == ([(9, 409, "made-up", 1.0)], [])
    assert actual[2][0].containment == pytest.approx(
        containment(license_text, rows[1][1])
    )


def test_scattered_shingles_do_not_match(spark):
    scattered = f"released under the {make_text(40, 1)} under the MIT {make_text(40, 2)} the MIT license"
    assert scan_licenses(make_corpus(spark, [(1, scattered)])).first().licenses == []


def test_handles_edge_case_rows(spark):
    mit = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "all"),
        (None, mit),
        (4, mit),
        (4, mit),
        (4, "other"),
        (5, f"{make_text(200_000, 5)} {mit}"),
    ]
    rows.append((6, f"All rights\nreserved. {mit} {mit}"))
    expected = [
        [],
        [],
        [],
        ["MIT"],
        ["MIT"],
        ["MIT"],
        [],
        ["MIT"],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    ]
    assert_same_rows(
        scan_licenses(make_corpus(spark, rows)).drop("matches"),
        [(r[0], e) for r, e in zip(rows, expected)],
    )


def test_handles_empty_corpus_or_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    assert scan_licenses(
        make_corpus(spark, [(1, "All rights reserved")]), {}
    ).collect() == [(1, [], [])]


def test_matches_substring_search_on_sample_data(spark):
    input_dir = get_data_dir("sf0.01")
    expected = [
        (
            row["doc_id"],
            [
                name
                for name, templates in LICENSE_NOTICES.items()
                if any(n.lower() in row["text"].lower() for n in templates)
            ],
        )
        for row in table_rows(input_dir, "documents")
    ]
    assert sum(bool(names) for _, names in expected) > 10
    assert_same_rows(license_findings(spark, input_dir).drop("matches"), expected)


def test_band_count_is_minimal_for_target_recall():
    banding = BandingConfig(window=6, stride=3, rows=2, recall=0.99)
    assert (1 - 1 / 9) ** banding.bands <= 0.01 < (1 - 1 / 9) ** (banding.bands - 1)
    with pytest.raises(UsageError):
        BandingConfig(window=4, stride=4)
