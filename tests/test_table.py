"""Tests for atomic writes to Parquet tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rowferry.errors import LoadError, UsageError
from rowferry.operators.columns import define_schema
from rowferry.operators.upsert import ONE_PER_KEY
from rowferry.sources.table import Table
from rowferry.storage import to_mounted_path
from rowferry.workspace import (
    materialise,
    get_shared_folder,
    staging_folder,
    temporary_steps,
)
from tests.support import assert_same_rows


@pytest.fixture
def people(store):
    return store.table("people").create(
        define_schema(
            "id bigint, name string not null, team string", ["id"], {"team": "none"}
        )
    )


def test_append_matches_columns_by_name_and_applies_defaults(spark, store, people):
    assert people.append(spark.sql("SELECT 'ada' AS name, 1 AS id")) == 1
    assert_same_rows(store.table("people").read(), [(1, "ada", "none")])


@pytest.mark.parametrize(
    "columns", ["1 AS id, 'a' AS name, 2 AS age", "1 AS id, 'a' AS name, 'b' AS name"]
)
def test_unknown_and_duplicate_columns_are_rejected(spark, people, columns):
    with pytest.raises(UsageError):
        people.append(spark.sql(f"SELECT {columns}"))


def test_failed_write_preserves_existing_rows(spark, people):
    people.append(spark.sql("SELECT 1 AS id, 'ada' AS name"))
    with pytest.raises(PySparkException, match="name may not be null"):
        people.replace(spark.range(100).withColumn("name", when(col("id") < 99, "x")))
    assert people.read().count() == 1


def test_transaction_is_isolated_until_commit(spark, store, people):
    with people.transaction():
        people.append(spark.sql("SELECT 1 AS id, 'ada' AS name"))
        with people.transaction():
            people.record(step=1)
        assert (people.read().count(), store.table("people").read().count()) == (1, 0)
    assert (store.table("people").read().count(), store.table("people").properties) == (
        1,
        {"step": 1},
    )


def test_transaction_rolls_back_on_exception(spark, people):
    with pytest.raises(ZeroDivisionError), people.transaction():
        people.append(spark.sql("SELECT 1 AS id, 'ada' AS name"))
        people.record(step=1 / 0)
    assert people.read().count() == 0


def test_concurrent_write_conflict_fails_later_commit(store, people):
    with pytest.raises(LoadError), people.transaction():
        people.record(writer="slow")
        store.table("people").record(writer="fast")
    assert people.properties == {"writer": "fast"}


def test_dataframe_reads_snapshot_and_can_overwrite_its_source_table(spark, store):
    table = store.table("numbers")
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") * 10))
    assert_same_rows(
        snapshot_df.union(table.read()), [(0,), (1,), (2,), (0,), (10,), (20,)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_upsert_rewrites_only_affected_files(spark, store):
    num_files = spark.sparkContext.defaultParallelism + 2
    table = store.table("numbers")
    table.append(
        spark.range(num_files * 10, numPartitions=num_files).withColumn(
            "value", lit("old")
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(
        spark.sql("VALUES (5L, 'new'), (-1L, 'new') AS t(id, value)"), ["id"], ["id"]
    )
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert_same_rows(
        table.read(),
        [
            (key, "new" if key in (-1, 5) else "old")
            for key in range(-1, num_files * 10)
        ],
    )


def test_compaction_clusters_files_by_key_range(spark, people, nothing_is_small):
    for remainder in range(2):
        people.append(
            spark.range(remainder, 400, 2).withColumn("name", lit("x")).repartition(4)
        )
    people.compact()
    file_stats = (
        people.read()
        .groupBy("_metadata.file_path")
        .agg(F.max("id") - F.min("id") + 1, count("*"))
        .collect()
    )
    assert (
        all(key_span == row_count for _, key_span, row_count in file_stats)
        and people.row_count() == 400
    )


def test_one_per_key_upsert_rejects_duplicate_keys(spark, people):
    with pytest.raises(LoadError, match="primary key"):
        people.upsert(
            spark.sql("VALUES ('7', 'a'), ('007', 'b') AS t(id, name)"),
            ["id"],
            ONE_PER_KEY,
        )
    assert people.row_count() == 0


def test_plain_parquet_dataset_is_readable_and_not_modified_in_place(spark, store):
    spark.range(4).write.parquet(f"{store.root}/numbers.parquet")
    files_before = sorted(Path(f"{store.root}/numbers.parquet").iterdir())
    assert store.table("numbers").read().count() == 4
    store.table("numbers").replace(spark.range(1))
    assert (store.table("numbers").read().count(), store.table_names()) == (
        1,
        ["numbers"],
    )
    assert sorted(Path(f"{store.root}/numbers.parquet").iterdir()) == files_before


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "change", [Table.append, lambda table, df: table.upsert(df, ["id"], ["id"])]
)
def test_writes_preserve_partition_columns_and_layout(spark, store, change):
    df = spark.range(40).selectExpr("id", "int(id % 20) AS day")
    df.filter("id > 0").write.partitionBy("day").parquet(
        f"{store.root}/numbers.parquet"
    )
    table = store.table("numbers")
    files_before = set(table.read().inputFiles())
    change(table, df.filter("id = 0"))
    assert_same_rows(store.table("numbers").read(), df)
    (added_file,) = set(table.read().inputFiles()) ^ files_before
    assert "/day=0/" in added_file

    table.upsert(spark.sql("VALUES (0L, 7), (1L, 7) AS t(id, day)"), ["id"], ["id"])
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert_same_rows(
        table.read().filter("day = 7").select("id"), [(0,), (1,), (7,), (27,)]
    )
    assert table.row_count() == 40


@pytest.mark.parametrize("name", ["absent", "../outside", ""])
def test_read_requires_existing_table(store, name):
    with pytest.raises(UsageError):
        store.table(name).read()


def test_materialise_writes_to_session_checkpoint_dir(spark):
    file, *_ = materialise(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert to_mounted_path(file).startswith(to_mounted_path(checkpoint_dir))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_folder_is_deleted_after_failure(spark):
    with pytest.raises(LoadError), staging_folder(spark) as staging_dir:
        spark.range(1).write.csv(f"{staging_dir}/files")
        raise LoadError("stopped")
    assert not Path(to_mounted_path(staging_dir)).exists()


def test_temporary_steps_deletes_intermediate_files_and_retains_result(spark):
    with temporary_steps(spark) as retain:
        intermediate_df = materialise(spark.range(3))
        result_df = retain(intermediate_df)
    assert not any(
        Path(to_mounted_path(file)).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3
