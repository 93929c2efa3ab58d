"""Validate and load the CSV and JSON Lines files that upstream producers deliver to the data lake."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowferry.jobs.file_loads import (
    ERROR_POLICIES,
    load_csv,
    load_json_lines,
    load_staged_files,
    open_files,
)
from rowferry.operators.columns import define_schema
from rowferry.operators.sizing import repartition_if_small
from rowferry.plans.run import (
    ORDER_COLUMNS,
    ORDER_KEY,
    STRICT_ORDER_COLUMNS,
    JobRun,
    read_input,
)
from rowferry.sources.csv_objects import (
    validate_files,
    read_records,
    summarize_rejections,
    unreadable_files,
)
from rowferry.sources.lake import filter_by_path

# Producers must format IDs as digits only and amounts as plain decimals.
_ORDER_FORMATS = {"order_id": "[0-9]{1,18}", "amount": r"-?[0-9]+(\.[0-9]+)?"}


def landed_order_schema(
    *extra_columns: str, key: Sequence[str] = ORDER_KEY
) -> StructType:
    """Return the warehouse schema that landed order files must conform to."""
    return define_schema(
        ", ".join([STRICT_ORDER_COLUMNS, *extra_columns]),
        key,
        {"status": "new"},
        _ORDER_FORMATS,
    )


def landed_files(objects_df: DataFrame) -> DataFrame:
    return _files(objects_df, "landing/", ".csv")


def csv_read_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read landed files, or those in `folder`, as strings using each file's CSV dialect, and record unreadable files."""
    run = JobRun(spark, data_dir)
    files_df = (
        open_files(spark, folder, "csv")[0]
        if folder
        else landed_files(run.read("lake_objects"))
    )
    run.table("unreadable_files").replace(unreadable_files(files_df))
    records_df = read_records(
        files_df, ["order_id", "customer", "region", "amount", "status", "depot"]
    )
    return records_df.filter(col("record_no").isNotNull()).select(
        "path", "record_no", "fields.*"
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before loading that each landed file is readable, with the required columns and consistent field counts."""
    files_df = landed_files(read_input(spark, data_dir, "lake_objects"))
    return validate_files(files_df, ["order_id", "customer", "region", "amount"])


def csv_refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and summarize rejected records by file and reason, including the first occurrence of each."""
    return summarize_rejections(
        landed_files(read_input(spark, data_dir, "lake_objects")), landed_order_schema()
    )


def csv_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert landed orders that are not already in the warehouse."""
    return _load_landed(JobRun(spark, data_dir), landed_order_schema())


def csv_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically overwrite the warehouse orders with the landed orders."""
    return _load_landed(JobRun(spark, data_dir), landed_order_schema(), truncate=True)


def csv_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed orders into the warehouse, recording the latest source file for each order."""
    schema = landed_order_schema("source_path string")
    return _load_landed(
        JobRun(spark, data_dir),
        schema,
        upsert_keys=ORDER_KEY,
        path_column="source_path",
    )


def copy_staged_files_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gzipped staging files under both error policies, and report the result for each file."""
    run = JobRun(spark, data_dir)
    keyless_schema = define_schema(
        ORDER_COLUMNS.replace("bigint", "bigint not null"), formats=_ORDER_FORMATS
    )
    targets = {
        policy: run.table(f"orders_on_{policy}", keyless_schema)
        for policy in ERROR_POLICIES
    }
    return load_staged_files(
        _files(run.read("lake_objects"), "stage/", ".csv.gz"),
        targets,
        run.table("quarantine"),
    )


def lake_events_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert JSON Lines events from the data lake into a table keyed by event ID."""
    run = JobRun(spark, data_dir)
    schema_ddl = "event_id bigint, kind string, user_id bigint, value double, payload string, source_path string"
    events = run.table("events", define_schema(schema_ddl, ["event_id"]))
    files_df = _files(run.read("lake_objects"), "events/", ".jsonl")
    load_json_lines(
        files_df,
        events,
        run.table("quarantine"),
        ["event_id"],
        path_column="source_path",
    )
    return events.read()


def _files(objects_df: DataFrame, prefix: str, suffix: str) -> DataFrame:
    return repartition_if_small(filter_by_path(objects_df, prefix, suffix), "path")


def _load_landed(run: JobRun, schema: StructType, **load_options: Any) -> DataFrame:
    target = run.copy_of("warehouse_orders", schema)
    load_csv(
        landed_files(run.read("lake_objects")),
        target,
        run.table("quarantine"),
        **load_options,
    )
    return target.read()
