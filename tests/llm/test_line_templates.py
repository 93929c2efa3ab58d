from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa

from rowferry.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_templates,
    template_line_report,
)
from rowferry.llm.queries import boilerplate_lines
from tests.llm.support import make_corpus, collect_retained_rows, make_text, words
from tests.support import assert_same_rows, get_data_dir, table_rows


def extract_templates(line):
    def has_digit(token):
        return any(character in "0123456789" for character in token)

    def count_words(tokens):
        return sum(
            not has_digit(token) and any(c.isalpha() or c > "\x7f" for c in token)
            for token in tokens
        )

    tokens = line.split()
    tokens = [
        "0" if has_digit(token) and count_words(tokens) >= 2 else token
        for token in tokens
    ]
    prefix, suffix = tokens[:2], tokens[2:]
    fields = [
        suffix[len(suffix) * i // 5 : len(suffix) * (i + 1) // 5] for i in range(5)
    ]
    templates = set()
    for wildcard_fields in combinations(range(5), 2):
        constant_tokens = prefix + [
            token
            for i, field in enumerate(fields)
            if i not in wildcard_fields
            for token in field
        ]
        if count_words(constant_tokens) >= 4:
            templates.add((len(tokens), wildcard_fields, *constant_tokens))
    return templates or ({tuple(tokens)} if tokens else set())


def brute_force_line_removal(rows, min_texts):
    parsed = {
        text: [extract_templates(line) for line in text.split("\n")] for _, text in rows
    }
    counts = Counter(
        template for lines in parsed.values() for template in set().union(*lines)
    )
    for doc_id, text in rows:
        dropped_lines = [
            i
            for i, templates in enumerate(parsed[text])
            if any(counts[t] >= min_texts for t in templates)
        ]
        yield doc_id, len(parsed[text]), dropped_lines, "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in dropped_lines
        )


def make_templated_pages(count):
    # The bylines and footers are synthetic test data.
    for doc_id, (name, town) in enumerate(
        zip(words(count, "names"), words(count, "towns"))
    ):
        yield doc_id, f"Posted by {name} from {town} in the forum\n{make_text(30, doc_id)}\n\nPage {doc_id} of 99\n{doc_id} 1.5 17"


def test_drops_unique_lines_that_share_a_template(spark, nothing_is_small):
    docs = make_corpus(spark, list(make_templated_pages(30)))
    assert collect_retained_rows(drop_template_lines(docs)) == sorted(
        [(n, f"{make_text(30, n)}\n\n{n} 1.5 17") for n in range(30)], key=repr
    )
    assert_same_rows(
        find_recurring_templates(docs),
        [("Posted by <*> from <*> in the forum", 30), ("Page <*> of 99", 30)],
    )


def test_templates_are_grouped_by_token_count_and_prefix():
    lines = [
        "read more about cats on our site",
        "read more about dogs on our site",
        "read less about cats on our site",
    ]
    lines_by_template = defaultdict(set)
    for i, templates in enumerate(
        TemplateTreeConfig().parse(pa.array([*lines, lines[0] + " now"])).to_pylist()
    ):
        for template in templates:
            lines_by_template[template].add(i)
    assert {
        frozenset(group) for group in lines_by_template.values() if len(group) > 1
    } == {frozenset({0, 1})}


def test_template_requires_minimum_distinct_texts(spark):
    rows = [
        *make_templated_pages(9),
        *[(50, "one text\nin many rows")] * 20,
        (51, "one text, many times\n" * 20),
    ]
    assert collect_retained_rows(
        drop_template_lines(make_corpus(spark, rows))
    ) == sorted(rows, key=repr)


def test_handles_edge_case_rows(spark):
    long_text = make_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, "menu\nx"),
        (4, "menu"),
        (4, "menu"),
        (4, "y\r\n menu\r\nz"),
    ]
    rows.append((5, "menu\n" * 50_000 + long_text))
    expected = [
        (1, 0, [], None),
        (2, 0, [], ""),
        (3, 3, [], " \n\n"),
        (None, 2, [0], "x"),
        (4, 1, [0], ""),
        (4, 1, [0], ""),
    ]
    expected += [(4, 3, [1], "y\r\nz"), (5, 50_001, list(range(50_000)), long_text)]
    assert_same_rows(
        template_line_report(make_corpus(spark, rows), min_texts=3), expected
    )


def test_empty_input_returns_empty_report(spark):
    assert template_line_report(make_corpus(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark):
    input_dir = get_data_dir("sf0.001")
    expected = list(
        brute_force_line_removal(
            [
                (row["doc_id"], row["text"])
                for row in table_rows(input_dir, "documents")
            ],
            10,
        )
    )
    assert any(row[2] for row in expected)
    assert_same_rows(boilerplate_lines(spark, input_dir), expected)
