"""Round-trip tests for random text containing CSV and JSON special characters."""

import random

import pytest

from rowferry.jobs.bulk_copy import copy_into_database, copy_through_stage
from rowferry.sources.database import Database
from rowferry.sources.dialects import DUCKDB
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.text_files import export_rows, read_export
from tests.support import assert_same_rows

ALPHABET = 'ab,"""\r\n \t\\#\x00\x1a\x85 \ufeff\uffff😀'


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)

    def random_text():
        return (
            "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 2, 3, 5, 9, 200])))
            or None
        )

    return [(random_text(), row_id, random_text()) for row_id in range(20_000)]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "first string, id bigint, last string")


def test_staged_copy_round_trip(store, frame, rows):
    copy_through_stage(frame, store.table("t"), chunk_size=1000)
    assert_same_rows(store.table("t").read(), rows)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trip(spark, tmp_path, frame, rows, file_format):
    export_rows(frame.orderBy("id"), str(tmp_path / "out"), file_format)
    actual_df = read_export(spark, str(tmp_path / "out"), file_format, frame.schema)
    assert_same_rows(
        actual_df, [(position, *row) for position, row in enumerate(rows, 1)]
    )


def test_native_bulk_load_round_trip(spark, tmp_path, frame, rows):
    table = Database(
        spark, Endpoint(DUCKDB, {"database": str(tmp_path / "test.db")})
    ).table("t")
    copy_into_database(frame, table)
    assert_same_rows(table.read(), rows)
