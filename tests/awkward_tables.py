"""Small input tables covering edge cases: nulls, NaN, duplicates, hot keys, extreme IDs and malformed files.

All data is synthetic, including the credentials and the deliberately corrupted text.
"""

import gzip
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "plain",
    "plain ",
    "Größe",
    "\\N",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "😀",
    "NaN",
]
REGIONS = ["EMEA", "EMEA", "EMEA", "APAC", "APAC", "emea", " EMEA", "", "\\N"]
STATUSES = [
    "new",
    "open",
    "shipped",
    "shipped",
    "cancelled",
    "cancelled",
    "Cancelled",
    "",
]
CUSTOMERS = ["hot"] * 8 + EDGE_CASE_STRINGS[1:]
AMOUNTS = [0.0, -1.5, 10.0, 10.01, 50.0, 99.99, 12345.67, math.nan]
ORDER_IDS = [
    -(2**63),
    -70_000,
    -1,
    *range(60),
    65_535,
    65_536,
    2**40,
    2**40 + 1,
    2**53 + 1,
    2**63 - 1,
]
SECRETS = ["s3cr3t", "s3cr3t-next", "a.*b", "$1\\", "*", "", "two  blanks", "ü"]
ROW_FAULTS = ["mixed", "short", "long", "null", "duplicate", "bare"]
ORDER_COLUMNS = ["order_id", "customer", "region", "amount", "status"]


def write(schema_dir: str, output_dir: Path) -> str:
    """Write all edge-case tables, using the schemas of the tables in `schema_dir`."""
    for name, build_rows in _TABLE_BUILDERS.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        rows = build_rows(random.Random(name))
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in _SHARED_TABLES:
        table = pq.read_table(f"{schema_dir}/{name}.parquet").slice(0, 30)
        nan_values = {
            field.name: math.nan
            for field in table.schema
            if pa.types.is_floating(field.type)
        }
        extra_rows = [
            {**nan_values, table.column_names[0]: 900},
            {table.column_names[0]: 901},
        ]
        duplicates = table.slice(0, 3 if name in ("lineitem", "events") else 0)
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(extra_rows, table.schema), duplicates]
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(schema_dir: str, output_dir: Path) -> str:
    for name in (*_TABLE_BUILDERS, *_SHARED_TABLES):
        pq.write_table(
            pq.read_schema(f"{schema_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_timestamp(rng, nullable=True):
    if nullable and rng.random() < 0.1:
        return None
    # The last start time falls in the daylight saving gap of the test time zone.
    start = rng.choice(
        [
            datetime(1969, 12, 31, 23, 58),
            datetime(2026, 1, 31, 23, 55),
            datetime(2026, 3, 8, 2),
        ]
    )
    return start + timedelta(
        minutes=rng.choice([0, 1, 5, 6, 11, 90]),
        microseconds=rng.choice([0, 0, 1, 999_999]),
    )


def _choice_or_null(rng, values):
    return None if rng.random() < 0.1 else rng.choice(values)


def _add_duplicates(rng, rows):
    """Duplicate a sample of the rows, and repeat one row until it makes up about a third of the table."""
    return (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )


def _make_name_value_pairs(rng, items):
    null_entries = [
        None,
        {"name": None, "value": "x"},
        {"name": "unset", "value": None},
    ]
    return [{"name": name, "value": value} for name, value in items] + rng.sample(
        null_entries, rng.choice([0, 0, 1, 3])
    )


def _make_source_orders(rng):
    return [
        {
            "order_id": order_id,
            "customer": _choice_or_null(rng, CUSTOMERS),
            "region": _choice_or_null(rng, REGIONS),
            "amount_cents": _choice_or_null(
                rng, [0, -150, 1000, 1001, 5000, 9999, 10**13]
            ),
            "status": _choice_or_null(rng, STATUSES),
            "note": rng.choice([*EDGE_CASE_STRINGS, "long " * 5000]),
            "created_at": _random_timestamp(rng),
            "updated_at": _random_timestamp(rng),
        }
        for order_id in [*rng.sample(ORDER_IDS, 60), *range(1000, 8000, 3)]
    ]


def _make_warehouse_orders(rng):
    source_by_id = {
        row["order_id"]: row
        for row in _make_source_orders(random.Random("source_orders"))
    }
    rows = []
    for index, order_id in enumerate(
        [*rng.sample(ORDER_IDS, 30), *rng.sample(range(1000, 4000), 2000)]
    ):
        row = {
            "order_id": order_id,
            "order_ref": f"R{index}",
            "customer": rng.choice(CUSTOMERS),
            "region": rng.choice(REGIONS),
            "amount": rng.choice(AMOUNTS),
            "status": rng.choice(STATUSES),
            "created_at": _random_timestamp(rng),
            "updated_at": _choice_or_null(
                rng, [datetime(2026, 1, 1), datetime(2026, 3, 8, 3, 30, 0, 1)]
            ),
        }
        if (source_row := source_by_id.get(order_id)) and rng.random() < 0.7:
            row |= {
                name: source_row[name]
                for name in ("customer", "region", "status")
                if source_row[name] is not None
            }
            row["amount"] = (source_row["amount_cents"] or 0) / 100 + rng.choice(
                [0, 0, 0, 0.00401, 0.00601]
            )
        rows.append(row)
    return rows


def _make_order_changes(rng):
    random_keys = [
        (
            _choice_or_null(rng, ORDER_IDS + [7] * 30),
            _choice_or_null(
                rng, [f"{prefix}{n}" for prefix in "RN" for n in range(40)]
            ),
        )
        for _ in range(200)
    ]
    chained_keys = [(9000 + (step + 1) // 2, f"C{step // 2}") for step in range(60)]
    change_ids = sorted(rng.sample(range(-(2**45), 2**45), 130) + list(range(130)))
    rows = [
        {
            "change_id": change_id,
            "order_id": order_id,
            "order_ref": order_ref,
            "customer": _choice_or_null(rng, CUSTOMERS),
            "region": _choice_or_null(rng, REGIONS),
            "amount": _choice_or_null(rng, AMOUNTS),
            "status": _choice_or_null(rng, STATUSES),
            "changed_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng, nullable=False),
        }
        for change_id, (order_id, order_ref) in zip(
            change_ids, random_keys + chained_keys
        )
    ]
    return _add_duplicates(rng, rows)


def _make_app_events(rng):
    rows = [
        {
            "event_id": event_id,
            "kind": _choice_or_null(
                rng, ["view", "purchase", "purchase", "Purchase", "", "NaN"]
            ),
            "user_id": _choice_or_null(rng, [1, 1, 1, 2, 3, 2**62]),
            "value": math.inf if event_id == 17 else _choice_or_null(rng, AMOUNTS),
            "payload": rng.choice(EDGE_CASE_STRINGS),
            "event_time": _random_timestamp(rng),
            "received_at": _random_timestamp(rng, nullable=False),
        }
        for event_id in [*ORDER_IDS, *range(70_000, 270_000, 50)]
    ]
    return _add_duplicates(rng, rows)


def _make_csv_text(rng, columns, delimiter, include_header):
    values_by_column = {
        "order_id": [
            *map(str, range(40)),
            "007",
            "-1",
            "1" * 18,
            "1" * 19,
            "٣",
            " 5",
            "5\n",
            "",
        ],
        "amount": [
            "1",
            "-2.50",
            "3.125",
            "0",
            "4.75",
            "10",
            "1e3",
            ".5",
            "5.",
            "n/a",
            "",
            "NULL",
        ],
    }

    def make_field(column):
        text = rng.choice(
            values_by_column.get(
                column,
                ["Müller", "open", "EMEA", "x"] * 4
                + ["", "\\N", "NULL", " a ", 'q"q', "a\rb", "l\nb", "a;b,c|d"],
            )
        )
        needs_quotes = delimiter in text or "\n" in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    lines = [delimiter.join(columns)] if include_header else []
    for _ in range(rng.choice([0, 1, 3, 12])):
        num_fields = len(columns) + rng.choice([0] * 8 + [-2, 1])
        lines += [delimiter.join(map(make_field, [*columns, "extra"][:num_fields]))] + [
            ""
        ] * (rng.random() < 0.1)
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _make_lake_objects(rng):
    objects = {}
    for index in range(50):
        columns = rng.choice(
            [ORDER_COLUMNS] * 3
            + [
                ORDER_COLUMNS[:4],
                ORDER_COLUMNS[::-1],
                ["region", "depot", *ORDER_COLUMNS],
                ORDER_COLUMNS[1:],
            ]
        )
        delimiter = rng.choice([None, ";", "\t", "|", "^", "]", "\\", "§"])
        encoding = rng.choice([None, "utf-8", "iso-8859-1"])
        declared_columns = rng.choice([None, [], columns])
        options = {
            "delimiter": delimiter,
            "encoding": encoding,
            "column_names": declared_columns,
            "null_marker": rng.choice([None, "\\N", "NULL"]),
        }
        content = _make_csv_text(
            rng, columns, delimiter or ",", not declared_columns
        ).encode(encoding or "utf-8", "replace")
        objects[f"landing/d{index % 5}/orders {index}.csv"] = {
            "content": content,
            **options,
        }
        objects[f"stage/d{index % 3}/{index}.csv.gz"] = {
            "content": gzip.compress(content, mtime=0),
            **options,
        }

    header = ",".join(ORDER_COLUMNS).encode() + b"\n"
    edge_case_files = [
        {"content": b""},
        {"content": b"", "column_names": ORDER_COLUMNS},
        {"content": b"\n\r\n"},
        {"content": b"\n" + header + b'1,"a"b,"",2,"never closed\n2,x'},
        {"content": b"\xef\xbb\xbf" + header + b"1,a,b,2,new"},
        {"content": header + b"1,\xff,b,2,new"},
        {"content": header + b'""\n \n,,,,\n3,a\x00b,c,1,new\r\r\n'},
        {"content": header, "encoding": "UTF-8"},
        {"content": header, "delimiter": ""},
        {"content": header, "delimiter": "||"},
        {
            "content": b"4,x,y,1,new\n",
            "column_names": ["order_id", None, "region", "amount", "status"],
        },
    ]
    for index, file_spec in enumerate(edge_case_files):
        objects[f"landing/odd/{index}.csv"] = file_spec
        objects[f"stage/odd/{index}.csv.gz"] = {
            **file_spec,
            "content": gzip.compress(file_spec["content"], mtime=0),
        }
    for name, content in {
        "cut": gzip.compress(header * 9)[:-5],
        "plain": header,
        "empty": b"",
    }.items():
        objects[f"stage/broken/{name}.csv.gz"] = {
            "content": content,
            "column_names": ORDER_COLUMNS,
        }

    json_suffixes = [
        "",
        ',"kind":null',
        ',"kind":"ü\\n"',
        ',"kind":3',
        ',"user_id":7',
        ',"user_id":"7"',
        ',"user_id":7.0',
        ',"value":2',
        ',"value":1e400',
        ',"value":NaN',
        ',"value":"1"',
        ',"value":true',
        ',"payload":{}',
        ',"payload":""',
        ',"Kind":1',
        ',"kind":1,"kind":"b"',
        ',"x":{"a":1,"a":2}',
        ',"_seal":1',
        ",",
    ]
    invalid_lines = [
        "",
        " ",
        "null",
        "[]",
        "{}",
        '[{"event_id":1}]',
        '{"event_id":1',
        '{"event_id":1} x',
        '{"event_id":1}]',
        '{"event_id":1},{"event_id":2}',
        "{'event_id':1}",
        '{"event_id":1e2}',
        '{"event_id":9223372036854775808}',
        '{"event_id":01}',
        '\ufeff{"event_id":1}',
    ]
    for index in range(8):
        event_lines = [
            f'{{"event_id":{rng.choice(ORDER_IDS)}{suffix}}}{rng.choice(["", " ", chr(13)])}'
            for suffix in json_suffixes
        ]
        objects[f"events/2026/{index % 2}/{index}.jsonl"] = {
            "content": "\n".join(rng.sample(event_lines + invalid_lines, 25)).encode()
        }
    objects["events/2026/bad.jsonl"] = {"content": b'{"event_id":1,"kind":"\xfc"}'}

    for index, content in enumerate(
        [
            b"",
            b"\xef\xbb\xbfa\r\n",
            "😀ü".encode(),
            b"\xfc",
            b"\xed\xa0\x80",
            b"\xc0\x80",
        ]
    ):
        for encoding in (None, "iso-8859-1", "utf-16"):
            objects[f"reports/{index}-{encoding}.txt"] = {
                "content": content,
                "encoding": encoding,
            }
    empty_files = [
        "_SUCCESS",
        "top.txt",
        "landing/d0/_SUCCESS",
        "landing/d1/_SUCCESS",
        "only/_SUCCESS",
        "events/2026/.hidden",
        "events/2026/\uffff",
        "events/2026/😀",
        "Events/2026/x",
        "odd/[a]*%20:b",
        "odd/x_SUCCESS",
    ]
    for path in empty_files:
        objects[path] = {"content": b""}
    return [
        {
            "path": path,
            "last_modified": _random_timestamp(rng, nullable=False),
            "etag": "e",
            **fields,
        }
        for path, fields in objects.items()
    ]


def _make_load_rows(rng):
    rows = []
    for load_id, num_rows in enumerate(
        [450, 230, 200, 100, *[rng.choice([1, 2, 6]) for _ in range(60)]]
    ):
        as_mapping = rng.random() < 0.6
        row_no = rng.choice([-5, 0, 2**40])
        for index in range(num_rows):
            row_no += rng.choice([1, 1, 3, 70_000])
            fault = rng.choice(ROW_FAULTS) if rng.random() < 0.7 / num_rows else None
            values = [
                str(0 if fault == "duplicate" else index),
                "c",
                None if fault == "null" else "",
                "1.5",
                "more",
            ]
            items = list(zip(ORDER_COLUMNS, values))[
                : {"short": 3, "long": 5, "bare": 0}.get(fault, 4)
            ]
            row = {"load_id": load_id, "row_no": row_no}
            if as_mapping != (fault == "mixed"):
                overridden = (
                    [("region", "overruled"), ("AMOUNT", "9")]
                    if items and rng.random() < 0.1
                    else []
                )
                row["named_values"] = _make_name_value_pairs(
                    rng, overridden + rng.sample(items, len(items))
                )
            else:
                row["positional_values"] = [value for _, value in items] or rng.choice(
                    [None, []]
                )
            rows.append(row)
    return rows


def _make_load_chunks(rng):
    rows = [
        {
            "run_id": run_id,
            "chunk_no": chunk_no,
            "target_table": rng.choice(["a", "A", "100%s", ""]),
            "load_method": rng.choice(["copy", "copy-fallback", "upsert", "COPY"]),
            "chunk_rows": rng.choice([0, -3, 1, 9, 10, 999, 1000, 12_500, 2**31 - 1]),
            "elapsed_ms": _choice_or_null(rng, [0, -7, 5, 400, 1005, 1250, 2**31 - 1]),
            "logged_at": _random_timestamp(rng, nullable=False),
        }
        for run_id in range(40)
        for chunk_no in rng.sample(
            [-1, *range(1, 200), 65_536, 2**31 - 1],
            rng.choice([1, 2, 4]) if run_id else 200,
        )
    ]
    return _add_duplicates(rng, rows)


def _make_statement_log(rng):
    prefixes = [
        "select",
        "SELECT 1 from t",
        " \n\u2003Create",
        "create(",
        "SET",
        "settle",
        "\xa0drop",
        "-- drop",
        "",
    ]
    fragments = [
        "a = 'x'",
        "a='",
        "a <> \u2003( 'x'",
        "b LiKe'x'",
        "ilike ''",
        "xin ('a')",
        "éin 'a'",
        "in (('a'))",
        "{}",
        "{näme_1}",
        "{a b}",
        "= ?",
        "x" * 150,
        "\r\n\t",
        "😀" * 80,
        *SECRETS,
    ]
    literals = [
        None,
        "null",
        "NULL",
        "",
        "007",
        "str:null",
        "str:",
        "int:7",
        "int: -8 ",
        "int:+9",
        "int:",
        "int:1.0",
        "int:٣",
        "int:7\n",
        "int:9223372036854775808",
        "int:-9223372036854775808",
        "INT:7",
        " int:7",
        "float:1.",
        "float:.5e-3",
        "float: +2 ",
        "float:.",
        "float:1e",
        "float:nan",
        "float:1f",
        "bool: YES ",
        "bool:on",
        "bool:y",
        "bool:",
        "a:b",
    ]
    rows = [
        {
            "statement_id": statement_id,
            "connection_id": _choice_or_null(rng, [1] * 30 + list(range(90))),
            "sql_text": _choice_or_null(
                rng,
                [
                    " ".join(
                        [rng.choice(prefixes), *rng.sample(fragments, rng.randrange(4))]
                    )
                ],
            ),
            "params": rng.choice([None, [], rng.sample(literals, 3)]),
            "started_at": _random_timestamp(rng, nullable=False),
        }
        for statement_id in range(500)
    ]
    return _add_duplicates(rng, rows)


def _make_driver_errors(rng):
    rows = [
        {
            "error_id": error_id,
            "connection_id": _choice_or_null(rng, [1] * 30 + list(range(90))),
            "attempt": rng.choice([-(2**31), 0, 1, 1, 2, 3, 9, 2**31 - 1]),
            "elapsed_ms": rng.choice([0, 900, 59_800, 59_801, 10**9]),
            "backend": _choice_or_null(
                rng,
                ["postgres", "PostgreSQL", "mariadb", "AZURE_BLOB", " mysql", "other"],
            ),
            "error_type": rng.choice(["ValueError", "OPERATIONALERROR", "Odd", ""]),
            "error_code": _choice_or_null(rng, ["1", "10", "", "429"]),
            "sql_state": _choice_or_null(rng, ["08006", "40p01", "23505", "0"]),
            "message": _choice_or_null(
                rng,
                [
                    " ".join(
                        rng.sample(
                            [
                                "Timeout",
                                "it's 100% {odd}\\",
                                "DÉJÀ",
                                "${x}",
                                "lost",
                                *SECRETS,
                            ],
                            3,
                        )
                    )
                ],
            ),
            "occurred_at": _random_timestamp(rng, nullable=False),
            "recovered": _choice_or_null(rng, [True, False]),
        }
        for error_id in range(300)
    ]
    return _add_duplicates(rng, rows)


def _make_error_rules(rng):
    rules = [
        (None, "error_type", "equals", "valueError"),
        ("POSTGRES", "sql_state", "prefix", "40P"),
        ("postgresql", "sql_state", "prefix", ""),
        ("mysql", "error_code", "equals", "1"),
        ("adls", "error_code", "contains", ""),
        (None, "message", "contains", "lost"),
        (None, "text", "regex", ".*"),
        (None, "text", "contains", "it's 100% {odd}\\"),
        (None, "text", "contains", "déjà"),
        ("mysql", "text", "contains", "${x}"),
        (None, "text", "equals", "odd: "),
        (None, "text", "prefix", ": a.*b"),
    ]
    columns = ("backend", "tested_field", "comparison", "token")
    return [
        {
            "rule_id": 10 * index - 20,
            "stage": f"stage '{index}'",
            "retryable": index % 4 > 0,
            **dict(zip(columns, rule)),
        }
        for index, rule in enumerate(rules)
    ]


def _make_connection_records(rng):
    def make_settings(choices):
        return _choice_or_null(
            rng,
            [
                {
                    name: rng.choice(values)
                    for name, values in choices.items()
                    if rng.random() < 0.4
                }
            ],
        )

    option_names = ["sslmode", "API_Key", "PassWord", "monkey", "dsn"]
    return [
        {
            "connection_id": connection_id,
            "deployment_id": rng.choice([1, 1, rng.randrange(90)]),
            "connection_name": _choice_or_null(rng, ["main", "main", "", "  ", "\t"]),
            "backend": _choice_or_null(
                rng,
                [
                    "sqlite",
                    "PostgreSQL",
                    "mariadb",
                    "oracle",
                    "snowflake",
                    "azure_blob",
                    "db2",
                    " mysql",
                ],
            ),
            **{
                name: _choice_or_null(rng, ["x", "x", "", " "])
                for name in ("host", "database_name", "user_name")
            },
            "port": _choice_or_null(rng, [1, 5432, 65_535, 65_536, 0]),
            "secret": _choice_or_null(
                rng,
                [
                    "env:A",
                    "ENV:A",
                    "Literal:s3cr3t",
                    "literal:",
                    "bare",
                    "ssm:s3cr3t",
                    ":x",
                    "",
                ],
            ),
            "options": _choice_or_null(
                rng,
                [
                    _make_name_value_pairs(
                        rng,
                        [
                            (name, rng.choice([None, "u:s3cr3t-next@a.*b"]))
                            for name in rng.sample(option_names, 2)
                        ],
                    )
                ],
            ),
            "pool": make_settings(
                {
                    "min_size": [-1, 0, 6],
                    "max_size": [-1, 0, 9],
                    "timeout": [0.0, 1.0, math.nan],
                    "recycle": [-1.0, -0.0, math.nan],
                }
            ),
            "retry": make_settings(
                {
                    "max_attempts": [0, 1, 2, 12, 12, 1500],
                    "initial_backoff": [-0.0, 0.1, 1.0, 10.0, math.nan],
                    "max_backoff": [0.1, 8.0, 1e6, math.inf],
                    "multiplier": [0.5, 1.0, 1.0000001, 1.5, 1e200],
                    "max_elapsed": [-1.0, 0.0, 0.3, 0.6, 10.0, math.nan],
                    "jitter": ["none", "none", "full", "FULL"],
                }
            ),
            "sql_guard": _choice_or_null(rng, ["warn", "error", "off", "OFF"]),
            "extra_keys": rng.choice([None, [], [None], ["port", "colour", "colour"]]),
        }
        for connection_id in range(80)
    ]


def _make_deployments(rng):
    templates = [
        "${env:A}",
        "${env: A }/${env:EMPTY:-x}",
        "${env:NONE:-a:-b}",
        "${env:NONE}",
        "${env:NESTED}",
        "${vault:k}${file:/none}",
        "${ssm:k}",
        "${env:A",
        "${env:${env:A}}",
        "$${env:A:-}$",
        "${env:INLINE}",
        "Literal:x",
        "plain",
        "ü\n",
    ]

    def make_value(depth):
        if depth and rng.random() < 0.5:
            return {
                name: make_value(depth - 1)
                for name in rng.sample(
                    ["max_size", "timeout", "a/b~c", "", "sslmode"], rng.randrange(3)
                )
            }
        return rng.choice(
            [
                None,
                5,
                1.0,
                True,
                [],
                [1.50, {"k": "${env:A}"}, "ü"],
                *rng.sample(templates, 3),
            ]
        )

    def make_connection():
        settings = {
            name: make_value(0)
            for name in rng.sample(
                ["backend", "host", "database", "schema", "user", "secret", "port"], 3
            )
        }
        settings |= {
            name: make_value(3)
            for name in rng.sample(["pool", "options", "host"], rng.randrange(3))
        }
        return rng.choice([settings] * 8 + [None, 3, {}])

    def make_connections():
        return rng.choice(
            [
                {
                    name: make_connection()
                    for name in rng.sample(
                        ["main", "main-pool", " dépôt ", "a/b", ""], 3
                    )
                }
            ]
            * 8
            + [None, [], {}]
        )

    def make_section():
        return {"defaults": make_connection(), "connections": make_connections()}

    env_vars = [
        ("A", "old"),
        ("A", "$1\\"),
        ("EMPTY", ""),
        ("NESTED", "${env:A}"),
        ("INLINE", "literal:x"),
        ("DB_MAIN_HOST", "${env:A}"),
        ("DB_MAIN_host", "no"),
        (
            "DB_MAIN_POOL_MAX_SIZE",
            "3",
        ),
        ("DB_MAIN_POOL_USER", "u"),
        ("DB_MAIN_PASSWORD", ""),
        ("DB_MAIN_SECRET", ""),
        ("DB_D_P_T_PASSWORD", "s3cr3t"),
        ("DB__USER", "nameless"),
        ("DB__OPTIONS", "{}"),
        (
            "DB_MAIN_OPTIONS",
            '{"sslmode": {"a": 1e2}, "timeout": null}',
        ),
        ("DB_A_B_OPTIONS", "{oops"),
        ("DB_MAIN_OPTION_SSLMODE", "on"),
        (
            "DB_MAIN_OPTION_SslMode",
            "off",
        ),
        ("DB_A_B_OPTION_A/B~C", "v"),
    ]
    rows = []
    for deployment_id in range(80):
        config = make_section() | {
            "default_profile": rng.choice(["dev", "dev", "", None, 4]),
            "profiles": rng.choice(
                [{"dev": make_section(), "prod": None}] * 4 + [{}, 7]
            ),
        }
        text = json.dumps(config).replace("1.5", "1.50")
        rows.append(
            {
                "deployment_id": deployment_id,
                "profile": rng.choice([None, None, "", "dev", "prod", "gone"]),
                "config_json": rng.choice(
                    [text] * 20
                    + [None, "", "[]", "{}", text[:-9], text + "x", '{"a": NaN}']
                ),
                "overrides_json": rng.choice(
                    [
                        None,
                        "{oops",
                        json.dumps(make_connections()),
                        json.dumps(make_connections()),
                    ]
                ),
                "env_vars": _choice_or_null(
                    rng,
                    [
                        _make_name_value_pairs(
                            rng, [item for item in env_vars if rng.random() < 0.6]
                        )
                    ],
                ),
                "secrets": _choice_or_null(
                    rng,
                    [
                        _make_name_value_pairs(
                            rng,
                            [
                                (rng.choice(["vault:k", f"vault:{n}"]), secret)
                                for n, secret in enumerate(rng.sample(SECRETS, 6))
                            ],
                        )
                    ],
                ),
            }
        )
    return rows


def _make_pool_leases(rng: random.Random) -> list[dict]:
    def make_timestamp() -> datetime:
        return datetime(2026, 3, 8, 2) + timedelta(
            seconds=rng.choice([0, 0, 0.000001, 1.5, 90])
        )

    rows = [
        {
            "lease_id": lease_id,
            "connection_id": rng.choice([None, 1, 1, 1, 2, lease_id]),
            "requested_at": make_timestamp(),
            "borrowed_at": rng.choice([None, make_timestamp(), make_timestamp()]),
            "returned_at": rng.choice([None, make_timestamp(), make_timestamp()]),
            "discarded": rng.choice([None, True, False]),
        }
        for lease_id in range(120)
    ]
    return rows + rows[::5]


_SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)
_TABLE_BUILDERS = {
    "source_orders": _make_source_orders,
    "warehouse_orders": _make_warehouse_orders,
    "order_changes": _make_order_changes,
    "app_events": _make_app_events,
    "lake_objects": _make_lake_objects,
    "load_rows": _make_load_rows,
    "load_chunks": _make_load_chunks,
    "statement_log": _make_statement_log,
    "driver_errors": _make_driver_errors,
    "error_rules": _make_error_rules,
    "connection_records": _make_connection_records,
    "deployments": _make_deployments,
    "pool_leases": _make_pool_leases,
}
