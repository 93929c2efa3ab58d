"""Test lake file jobs against a reference reader that parses one character and one record at a time."""

import gzip
import json
import random
import re
import zlib

import pytest
from pyspark.sql.functions import col, lit, transform

from rowferry.functions.csv_text import split_fields, split_records, unquote
from rowferry.plans import files, lake, streams
from tests.support import assert_same_rows, table_rows

ORDER_COLUMNS = ["order_id", "customer", "region", "amount", "status"]
ID = re.compile("[0-9]{1,18}")
AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def objects(data_dir, prefix, suffix):
    matches = [
        row
        for row in table_rows(data_dir, "lake_objects")
        if row["path"].startswith(prefix) and row["path"].endswith(suffix)
    ]
    return sorted(matches, key=lambda row: (row["last_modified"], row["path"]))


def decode_content(file):
    if file["content"] is None or file["encoding"] not in (None, "utf-8", "iso-8859-1"):
        return None
    try:
        return file["content"].decode(file["encoding"] or "utf-8")
    except UnicodeDecodeError:
        return None


def split_csv(text, delimiter):
    fields = []
    field = ""
    pos = 0
    field_start = 0
    in_quotes = False
    while pos <= len(text):
        lookahead = text[pos : pos + 2]
        if in_quotes and lookahead:
            in_quotes = lookahead[0] != '"' or lookahead == '""'
            field += lookahead[0] if in_quotes else ""
            pos += lookahead == '""'
        elif lookahead[:1] == '"' and pos == field_start:
            in_quotes = True
        elif lookahead[:1] == delimiter:
            fields = [*fields, field]
            field = ""
            field_start = pos + 1
        elif lookahead[:1] in ("", "\n") or lookahead == "\r\n":
            if fields or pos > field_start:
                yield [*fields, field]
            pos += lookahead == "\r\n"
            fields, field, field_start = [], "", pos + 1
        else:
            field += lookahead[0]
        pos += 1


def read_csv(file):
    """Return the read error (or None), the column names, and each record's field count and values by column."""
    text = decode_content(file)
    delimiter = "," if file["delimiter"] is None else file["delimiter"]
    if text is None or len(delimiter) != 1 or delimiter in '"\r\n':
        return "undecodable" if text is None else "bad_delimiter", [], []
    lines = split_csv(text, delimiter)
    if not (columns := file["column_names"] or next(lines, None)):
        return "no_header", [], []
    null_marker = file["null_marker"] or ""
    padded_records = (
        (
            len(line),
            [None if field == null_marker else field for field in line]
            + [None] * len(columns),
        )
        for line in lines
    )
    return (
        None,
        columns,
        [
            (field_count, dict(zip(columns, values)))
            for field_count, values in padded_records
        ],
    )


def parse_order(record):
    values = [{"status": "new", **record}.get(name) for name in ORDER_COLUMNS]
    if None in values or not ID.fullmatch(values[0]) or not AMOUNT.fullmatch(values[3]):
        return None
    return int(values[0]), values[1], values[2], float(values[3]), values[4]


def read_landed_orders(data_dir):
    for file in objects(data_dir, "landing/", ".csv"):
        for _, record in read_csv(file)[2]:
            if order := parse_order(record):
                yield file["path"], "status" in record, order


def warehouse(data_dir):
    return {
        row["order_id"]: tuple(row[name] for name in ORDER_COLUMNS)
        for row in table_rows(data_dir, "warehouse_orders")
    }


def test_reads_records_with_per_file_csv_dialect(spark, data_dir):
    expected = [
        (
            file["path"],
            record_no,
            *(record.get(name) for name in (*ORDER_COLUMNS, "depot")),
        )
        for file in objects(data_dir, "landing/", ".csv")
        for record_no, (_, record) in enumerate(read_csv(file)[2], 1)
    ]
    assert_same_rows(files.csv_read_records(spark, data_dir), expected)


def test_csv_splitting_matches_reference_on_fuzzed_input(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('ab,,"""\r\n\n \\', k=rng.randrange(30)))
        for _ in range(3000)
    ]
    comma = lit(",")
    records = transform(
        split_records(col("text"), comma),
        lambda record: transform(split_fields(record, comma), unquote),
    )
    actual_df = spark.createDataFrame(zip(texts), "text string").select("text", records)
    assert_same_rows(actual_df, [(text, list(split_csv(text, ","))) for text in texts])


def test_file_check_reports_read_errors_and_schema_mismatches(spark, data_dir):
    expected = []
    for file in objects(data_dir, "landing/", ".csv"):
        error, columns, records = read_csv(file)
        missing = ",".join(name for name in ORDER_COLUMNS[:4] if name not in columns)
        short_count = sum(n < len(columns) for n, _ in records)
        long_count = sum(n > len(columns) for n, _ in records)
        details = (
            "missing_columns" if missing else "ok",
            missing,
            len(records),
            short_count,
            long_count,
        )
        expected.append(
            (file["path"], *((error, None, None, None, None) if error else details))
        )
    assert_same_rows(files.csv_file_check(spark, data_dir), expected)


def test_rejected_records_are_counted_by_first_validation_error(spark, data_dir):
    def iter_validation_errors(record):
        for name in ORDER_COLUMNS:
            value = {"status": "new", **record}.get(name)
            pattern = {"order_id": ID, "amount": AMOUNT}.get(name)
            if value is None or (pattern and not pattern.fullmatch(value)):
                yield f"null {name}" if value is None else f"bad {name}"

    expected = []
    for file in objects(data_dir, "landing/", ".csv"):
        error, _, records = read_csv(file)
        reasons = [next(iter_validation_errors(record), None) for _, record in records]
        expected += [
            (file["path"], reason, reasons.count(reason), reasons.index(reason) + 1)
            for reason in set(reasons) - {None}
        ]
        expected += [(file["path"], error, 0, None)] if error else []
    assert_same_rows(files.csv_refusal_reasons(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job, keeps_old_rows",
    [(files.csv_load_append, True), (files.csv_load_replace, False)],
)
def test_load_keeps_first_row_per_key(spark, data_dir, job, keeps_old_rows):
    expected = warehouse(data_dir) if keeps_old_rows else {}
    for _, _, order in read_landed_orders(data_dir):
        expected.setdefault(order[0], order)
    assert_same_rows(job(spark, data_dir), expected.values())


def test_upsert_updates_only_columns_present_in_source_file(spark, data_dir):
    expected = {key: (*row, None) for key, row in warehouse(data_dir).items()}
    for path, has_status, order in read_landed_orders(data_dir):
        status = (
            order[4]
            if has_status or order[0] not in expected
            else expected[order[0]][4]
        )
        expected[order[0]] = (*order[:4], status, path)
    assert_same_rows(files.csv_load_upsert(spark, data_dir), expected.values())


def test_landing_stream_counts_each_file_once(spark, data_dir):
    expected = []
    for file in objects(data_dir, "landing/", ".csv"):
        error, _, records = read_csv(file)
        amounts = [order[3] for _, record in records if (order := parse_order(record))]
        expected.append(
            (
                file["path"],
                not error,
                len(amounts),
                len(records) - len(amounts),
                sum(amounts, 0.0),
            )
        )
    assert_same_rows(streams.stream_csv_landing(spark, data_dir), expected)


def test_staged_files_load_under_both_error_policies(spark, data_dir):
    expected = []
    for file in objects(data_dir, "stage/", ".csv.gz"):
        try:
            content = gzip.decompress(file["content"]) if file["content"] else None
        except (OSError, EOFError, zlib.error):
            content = None
        error, columns, records = read_csv({**file, "content": content})
        valid_count = sum(
            field_count == len(columns)
            and bool(ID.fullmatch(record.get("order_id") or ""))
            and (
                record.get("amount") is None or bool(AMOUNT.fullmatch(record["amount"]))
            )
            for field_count, record in records
        )
        invalid_count = len(records) - valid_count
        for policy, loaded in (
            ("abort", 0 if invalid_count else valid_count),
            ("continue", valid_count),
        ):
            outcome = (
                "unreadable"
                if error
                else (
                    "loaded" if not invalid_count else "partial" if loaded else "failed"
                )
            )
            expected.append(
                (file["path"], policy, len(records), invalid_count, loaded, outcome)
            )
    assert_same_rows(files.copy_staged_files_on_error(spark, data_dir), expected)


def event_in(line):
    def is_long(value):
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        event = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(event, dict) or not is_long(event.get("event_id")):
        return None
    kind, user_id, value, payload = map(
        event.get, ("kind", "user_id", "value", "payload")
    )
    has_valid_strings = isinstance(kind, str | None) and isinstance(payload, str | None)
    if (
        has_valid_strings
        and (user_id is None or is_long(user_id))
        and (value is None or type(value) in (int, float))
    ):
        return (
            event["event_id"],
            kind,
            user_id,
            None if value is None else float(value),
            payload,
        )
    return None


def test_load_keeps_last_valid_json_line_per_event(spark, data_dir):
    expected = {}
    for file in objects(data_dir, "events/", ".jsonl"):
        for event in filter(
            None, map(event_in, (decode_content(file) or "").split("\n"))
        ):
            expected[event[0]] = (*event, file["path"])
    assert_same_rows(files.lake_events_to_table(spark, data_dir), expected.values())


def test_text_is_decoded_strictly(spark, data_dir):
    decoded_files = [
        (file, decode_content(file)) for file in objects(data_dir, "", ".txt")
    ]
    expected = [
        (
            file["path"],
            len(file["content"]),
            text is not None,
            None if text is None else len(text),
            text,
        )
        for file, text in decoded_files
    ]
    assert_same_rows(lake.lake_read_text(spark, data_dir), expected)
