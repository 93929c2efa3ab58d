"""Test listing, copying, daily partition exports and CSV loads against the local filesystem."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import col, raise_error, when

from rowferry.errors import LoadError, UsageError
from rowferry.jobs.file_loads import load_csv, load_staged_files
from rowferry.jobs.lake_copies import copy_objects
from rowferry.operators.columns import define_schema
from rowferry.sources.csv_objects import CsvOptions
from rowferry.sources.day_folders import DailyExport
from rowferry.sources.lake import (
    get_delivery_states,
    list_objects,
    manifest,
    read_folder,
)
from rowferry.sources.text_files import encode_for_copy, read_csv, write_chunk_files
from tests.support import assert_same_rows

FILES = {
    "a/_SUCCESS": b"",
    "a/one (copy).gz": b"not gzip",
    "a/b/c/d/.deep": b"\x00\xff",
    "ab/x": b"x",
    "top": b"t",
}


def write_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


@pytest.fixture
def lake(tmp_path):
    return write_files(tmp_path / "lake", FILES)


@pytest.mark.parametrize("prefix", ["", "a", "a/", "a/b/c/d/.d", "nothing/here"])
def test_listing_includes_empty_and_hidden_files_recursively(spark, lake, prefix):
    expected = [
        (path, len(content))
        for path, content in FILES.items()
        if path.startswith(prefix)
    ]
    assert_same_rows(list_objects(spark, lake, prefix).select("path", "size"), expected)


def test_manifest_limit_returns_first_paths(spark, lake):
    assert_same_rows(
        manifest(list_objects(spark, lake), "a", 2).select("position", "path"),
        [(1, "a/_SUCCESS"), (2, "a/b/c/d/.deep")],
    )


def test_copy_preserves_bytes_and_respects_overwrite_flag(spark, lake, tmp_path):
    target = write_files(tmp_path / "copy", {"top": b"older and longer"})
    with pytest.raises(LoadError, match="already exist"):
        copy_objects(read_folder(spark, lake), target, overwrite=False)
    assert [path.name for path in Path(target).iterdir()] == ["top"]
    copy_objects(read_folder(spark, lake), target)
    assert {path: (Path(target) / path).read_bytes() for path in FILES} == FILES


def test_copy_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the target folder"):
        copy_objects(
            spark.sql("SELECT 'a/../../escaped' AS path, X'00' AS content"),
            str(tmp_path / "copy"),
        )
    assert not (tmp_path / "escaped").exists()


def test_daily_export_writes_success_markers_and_overwrites_by_partition(spark, store):
    root = Path(store.root, "events")
    export = DailyExport(spark, str(root))
    day = col("day")
    df = spark.sql(
        "VALUES (1, DATE '2026-01-05'), (2, DATE '2026-01-06'), (3, NULL) AS t(id, day)"
    )

    def read_published_ids():
        """Return the IDs a consumer would read from each partition that has a _SUCCESS marker."""
        partitions = [
            marker.parent
            for marker in root.rglob("_SUCCESS")
            if marker.read_bytes() == b""
        ]
        return {
            str(folder.relative_to(root)): pq.read_table(folder)["id"].to_pylist()
            for folder in partitions
        }

    for _ in range(2):
        export.publish(df, day)
    assert read_published_ids() == {
        "2026/01/05": [1],
        "2026/01/06": [2],
        "unknown": [3],
    }
    states_df = get_delivery_states(list_objects(spark, str(root))).filter(
        "folder <> ''"
    )
    assert [row.state for row in states_df.collect()] == ["complete"] * 3
    with pytest.raises(LoadError):
        export.publish(df, day, overwrite=False)

    original_mtimes = {
        path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")
    }
    export.overwrite_days(
        spark.sql(
            "VALUES (20, DATE '2026-01-06'), (4, DATE '2026-01-07') AS t(id, day)"
        ),
        day,
    )
    assert read_published_ids() == {
        "2026/01/05": [1],
        "2026/01/06": [20],
        "2026/01/07": [4],
        "unknown": [3],
    }
    assert (
        sum(
            path.exists() and path.stat().st_mtime_ns == mtime
            for path, mtime in original_mtimes.items()
        )
        == 2
    )
    expected = [
        (1, "events/2026/01/05"),
        (20, "events/2026/01/06"),
        (4, "events/2026/01/07"),
        (3, "events/unknown"),
    ]
    assert_same_rows(export.read().select("id", "folder"), expected)

    with pytest.raises(PySparkException, match="stopped"):
        export.publish(
            df.withColumn(
                "id", when(day.isNull(), raise_error("stopped")).otherwise(0)
            ),
            day,
        )
    assert export.read().count() == 4
    export.publish(df.filter("id = 1"), day)
    assert read_published_ids() == {"2026/01/05": [1]}


def test_writes_one_file_per_chunk_in_key_order(spark, tmp_path):
    df = spark.range(5).withColumn("note", when(col("id") == 1, "a,b")).repartition(3)
    write_chunk_files(
        encode_for_copy(df, "id", chunk_size=3), "id", str(tmp_path / "out")
    )
    chunks = [
        path.read_text() for path in sorted(tmp_path.glob("out/chunk_no=*/part-*"))
    ]
    assert chunks == ['0,\\N\n1,"a,b"\n2,\\N\n', "3,\\N\n4,\\N\n"]


@pytest.mark.parametrize(
    "marker, empty, spelled",
    [("", None, "NULL"), ("NULL", "", None), (None, "", "NULL")],
)
def test_plain_csv_is_read_as_strings(spark, tmp_path, marker, empty, spelled):
    (tmp_path / "people.csv").write_text(
        'id,name,team\n007,"",NULL\n\n2,short\n3,,x\\y,extra\n4,"q""u\note", sp \n'
    )
    expected = [
        ("007", empty, spelled),
        ("2", "short", None),
        ("3", empty, "x\\y"),
        ("4", 'q"u\note', " sp "),
    ]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "people.csv"), null_marker=marker), expected
    )


@pytest.fixture
def people(spark, store):
    table = store.table("people").create(
        define_schema(
            "id bigint, name string not null, team string", ["id"], {"team": "none"}
        )
    )
    table.append(spark.sql("SELECT 1L AS id, 'old' AS name, 'red' AS team"))
    return table


@pytest.fixture
def landed(spark, tmp_path):
    # The last file is deliberately not UTF-8.
    files = {
        "a.csv": b"id,name\n1,ada\n2,bo\n2,cy\nx,di\n3,\n",
        "ignored.txt": b"id,name\n9,z\n",
        "z.csv": b"\xff",
    }
    return read_folder(spark, write_files(tmp_path / "landing", files), suffix=".csv")


def test_every_record_is_written_or_quarantined_with_a_reason(store, people, landed):
    report = load_csv(landed, people, store.table("refused"))
    assert (report.rows_written, report.counts["rejected"]) == (1, 5)
    assert_same_rows(people.read(), [(1, "old", "red"), (2, "bo", "none")])
    assert_same_rows(
        store.table("refused").read().select("path", "record_no", "reason"),
        [
            ("a.csv", 1, "duplicate key"),
            ("a.csv", 3, "duplicate key"),
            ("a.csv", 4, "bad id"),
            ("a.csv", 5, "null name"),
            ("z.csv", None, "undecodable"),
        ],
    )


def test_csv_upsert_is_idempotent_and_preserves_omitted_columns(store, people, landed):
    for _ in range(2):
        assert (
            load_csv(
                landed, people, store.table("refused"), upsert_keys=["id"]
            ).rows_written
            == 3
        )
        assert_same_rows(people.read(), [(1, "ada", "red"), (2, "cy", "none")])


def test_truncate_reports_removed_row_count(store, people, landed):
    assert (
        load_csv(
            landed, people, store.table("refused"), upsert_keys=["id"], truncate=True
        ).counts["removed"]
        == 1
    )
    assert_same_rows(people.read(), [(1, "ada", "none"), (2, "cy", "none")])


def test_aborted_load_preserves_existing_rows(store, people, landed):
    with pytest.raises(LoadError):
        load_csv(landed, people, store.table("refused"), truncate=True, max_rejected=2)
    with pytest.raises(UsageError):
        load_csv(landed, people, store.table("refused"), upsert_keys=["badge"])
    with pytest.raises(UsageError):
        CsvOptions(delimiter="||")
    assert_same_rows(people.read(), [(1, "old", "red")])


def test_each_error_policy_loads_its_own_table(spark, store, tmp_path):
    files = {
        "good.gz": gzip.compress(b"id\n1\n1\n"),
        "mixed.gz": gzip.compress(b"id\n2\n3,4\n"),
    }
    targets = {
        policy: store.table(policy).create(define_schema("id bigint"))
        for policy in ("abort", "continue")
    }
    load_staged_files(
        read_folder(spark, write_files(tmp_path / "stage", files)),
        targets,
        store.table("refused"),
    )
    assert_same_rows(targets["abort"].read(), [(1,), (1,)])
    assert_same_rows(targets["continue"].read(), [(1,), (1,), (2,)])
    assert_same_rows(
        store.table("refused").read(), [("mixed.gz", 2, "3,4", "wrong width")]
    )
