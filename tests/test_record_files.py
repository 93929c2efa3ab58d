"""Tests that files of any size and encoding are split without dropping, duplicating or renumbering records."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import desc

from rowferry.errors import LoadError, UsageError
from rowferry.jobs.file_loads import load_files
from rowferry.operators.columns import define_schema
from rowferry.sources import record_files
from rowferry.sources.csv_objects import CsvOptions, read_records
from rowferry.sources.json_lines import read_lines
from rowferry.sources.record_files import RecordLayout, find_files, read_slices
from rowferry.sources.text_files import export_file, export_rows
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows

FIELDS = [
    "",
    "plain",
    "é€",
    'in"side',
    '"a,b"',
    '"two\nlines"',
    '"""\n\n"",\r\n"',
    '"' + "long\n" * 40 + '"',
    '"closed"on"',
]


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(record_files, "SLICE_BYTES", 32)


def make_edge_case_csv(seed):
    rng = random.Random(seed)
    records = [
        ",".join(rng.choices(FIELDS, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(seed * 7)
    ]
    return (
        "\n" * (seed % 3 * 70)
        + 'a,"b"\n'
        + "".join(records)
        + rng.choice(["", "last,one", 'last,"open\n'])
    )


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-8-sig", "UTF-16", "utf-32-be", "cp1252", "utf-7"]
)
def test_byte_range_reads_match_whole_file_read(spark, tmp_path, encoding):
    expected = []
    for seed in range(8):
        text, name = make_edge_case_csv(seed), f"{seed}.csv" + ".gz" * (seed == 7)
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode(encoding)) if seed == 7 else text.encode(encoding)
        )
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (name, record_no, a or None, b or None)
            for record_no, (a, b) in enumerate(records, 1)
        ]
    options = CsvOptions(encoding)
    slices = read_slices(
        *find_files(spark, str(tmp_path), [".csv"]), options.layout, range_bytes=50
    )
    actual_df = read_records(options.fill(slices), ["a", "b"]).filter(
        "record_no IS NOT NULL OR unreadable IS NOT NULL"
    )
    assert_same_rows(actual_df.select("path", "record_no", "fields.*"), expected)


@pytest.mark.usefixtures("small_slices")
def test_json_lines_preserve_line_numbers(spark, tmp_path):
    # In UTF-16, the line feed byte sequence also appears across the boundary between these two characters.
    lines = [
        f'{{"id": {number}, "note": "ੁĀ"}}' if number % 5 else ""
        for number in range(1, 60)
    ]
    (tmp_path / "a.jsonl").write_bytes("\n".join(lines).encode("utf-16"))
    slices = read_slices(
        *find_files(spark, str(tmp_path / "a.jsonl"), []),
        RecordLayout("utf-16"),
        range_bytes=100,
    )
    actual_df = read_lines(slices, define_schema("id bigint")).select(
        "line_no", "row.id"
    )
    assert_same_rows(
        actual_df, [(number, number) for number in range(1, 60) if number % 5]
    )


def test_folder_load_reports_rejected_and_skipped_files(store, tmp_path, caplog):
    # The last two files are deliberately corrupted.
    files = {
        "a.CSV": b"id\n1\n",
        "b.csv.gz": gzip.compress(b"id\n2\n"),
        "empty.csv": b"",
        "notes.txt": b"x",
        "_SUCCESS": b"",
    }
    files |= {
        "bad.csv": b"id\n" + b"3\n" * 9_000_000 + b"\xff",
        "cut.csv.gz": gzip.compress(b"id\n4\n")[:-5],
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    target = store.table("t").create(define_schema("id bigint"))
    report = load_files(str(tmp_path / "in"), "csv", target, store.table("refused"))
    assert_same_rows(target.read(), [(1,), (2,)])
    expected_rejects = [
        ("empty.csv", "no_header"),
        ("bad.csv", "undecodable"),
        ("cut.csv.gz", "undecodable"),
    ]
    assert_same_rows(
        store.table("refused").read().select("path", "reason"), expected_rejects
    )
    assert report.counts["skipped_files"] == 1 and "notes.txt" in caplog.text


@pytest.mark.parametrize("written, read", [("csv", "csv"), ("json", "jsonl")])
@pytest.mark.parametrize("export", [export_rows, export_file])
def test_export_and_load_round_trip(spark, store, tmp_path, export, written, read):
    amounts = [1.2e7, 5.0e-4, -1e300, 0.1, None]
    rows = [
        (i, text or None, amounts[i % 5]) for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    target = store.table("t").create(
        define_schema("id bigint, note string, amount double")
    )
    export(spark.createDataFrame(rows, target.schema), str(tmp_path / "out"), written)
    assert (
        load_files(str(tmp_path / "out"), read, target, store.table("refused")).counts[
            "rejected"
        ]
        == 0
    )
    assert_same_rows(target.read(), rows)


def test_export_file_preserves_order_and_raises_on_overwrite_or_encoding_error(
    spark, tmp_path, nothing_is_small
):
    df = spark.range(40).selectExpr("id", "'é中' AS note").orderBy(desc("id"))
    with pytest.raises(PythonException, match="UnicodeEncodeError"):
        export_file(df, str(tmp_path / "a.csv"), "csv", "latin-1")
    export_file(df, str(tmp_path / "a.csv"), "csv", "latin-1", errors="replace")
    assert (tmp_path / "a.csv").read_text("latin-1").split() == [
        "id,note",
        *(f"{n},é?" for n in range(39, -1, -1)),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["a.csv"]
    with pytest.raises(LoadError, match="already exists"):
        export_file(df, str(tmp_path / "a.csv"), "csv")


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16", "iso2022_jp"])
def test_per_partition_encoding_matches_whole_file_encoding(spark, tmp_path, encoding):
    df = spark.range(0, 3, 1, 4).selectExpr("id", "'中' AS note")
    assert export_file(df, str(tmp_path / "new" / "a.csv"), "csv", encoding) == 3
    assert (
        tmp_path / "new" / "a.csv"
    ).read_bytes() == "id,note\n0,中\n1,中\n2,中\n".encode(encoding)


def test_text_is_encoded_when_writing_part_files(spark, tmp_path):
    with pytest.raises(PythonException, match="UnicodeEncodeError") as exc_info:
        export_file(
            spark.range(0, 2, 1, 2).selectExpr("'中' AS note"),
            str(tmp_path / "a.csv"),
            "csv",
            "latin-1",
        )
    assert "join_parts" not in str(exc_info.value)


def test_non_text_encoding_is_rejected():
    with pytest.raises(UsageError, match="not a text encoding"):
        CsvOptions("base64")
