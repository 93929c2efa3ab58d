"""List, read, copy and publish data lake objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    length,
    lit,
)

from rowferry.functions.numbers import sum_money, sum_ignoring_nan
from rowferry.jobs.lake_copies import copy_objects, refresh_changed_days
from rowferry.plans.run import JobRun, convert_cents_to_amount, read_input
from rowferry.sources.day_folders import DailyExport
from rowferry.sources.lake import (
    get_delivery_states,
    manifest,
    filter_by_path,
    read_text,
)


def lake_manifest(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "events/2026/",
    limit: int | None = None,
) -> DataFrame:
    """List the objects under a prefix in path order, with their size and metadata."""
    manifest_df = manifest(_read_object_listing(spark, data_dir), prefix, limit)
    return manifest_df.select(
        "path", "position", "size", "last_modified", "content_type", "etag"
    )


LAKE_MANIFEST_SQL = """
SELECT path, row_number() OVER (ORDER BY path) AS position, octet_length(content) AS size, last_modified,
    content_type, etag
FROM lake_objects WHERE starts_with(path, 'events/2026/')"""


def lake_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which directories are ready to load: those with a `_SUCCESS` marker and no files modified after it."""
    return get_delivery_states(_read_object_listing(spark, data_dir))


LAKE_DELIVERY_CHECK_SQL = """
WITH located AS (
    SELECT *, regexp_replace(path, '/?[^/]*$', '') AS folder, string_split(path, '/')[-1] <> '_SUCCESS' AS is_data
    FROM lake_objects),
marked AS (SELECT *, max(last_modified) FILTER (NOT is_data) OVER (PARTITION BY folder) AS marked_at FROM located)
SELECT folder, count(*) FILTER (is_data) AS files,
    coalesce(sum(octet_length(content)) FILTER (is_data), 0)::BIGINT AS total_bytes, marked_at,
    count(*) FILTER (last_modified > marked_at) AS files_after_marker,
    CASE WHEN marked_at IS NULL THEN 'unmarked' WHEN files_after_marker > 0 THEN 'changed' ELSE 'complete' END AS state
FROM marked GROUP BY folder, marked_at"""


def lake_read_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read whole text files using their declared encoding, flagging those that cannot be decoded."""
    return read_text(
        filter_by_path(read_input(spark, data_dir, "lake_objects"), suffix=".txt")
    )


def lake_copy_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every object to a file under `curated/`, then read the copies back to compute sizes and checksums."""
    run = JobRun(spark, data_dir)
    objects_df = run.read("lake_objects").select(
        concat(lit("curated/"), "path").alias("path"), "content"
    )
    return copy_objects(objects_df, run.path("lake")).withColumnRenamed(
        "path", "target_path"
    )


LAKE_COPY_OBJECTS_SQL = """
SELECT 'curated/' || path AS target_path, octet_length(content) AS size, sha256(content) AS sha256 FROM lake_objects"""


def table_to_lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events partitioned by day, overwrite them to simulate a rerun, and return per-partition metrics."""
    run = JobRun(spark, data_dir)
    export = DailyExport(spark, run.path("events"))
    for _ in range(2):
        export.publish(run.read("app_events"), col("event_time"))
    return (
        export.read()
        .groupBy("folder")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("events"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
            sum_ignoring_nan("value").alias("value_sum"),
        )
    )


TABLE_TO_LAKE_PUBLISH_SQL = """
SELECT 'events/' || coalesce(strftime(event_time, '%Y/%m/%d'), 'unknown') AS folder, count(*) AS row_count,
    count(DISTINCT event_id) AS events, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
    coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS value_sum
FROM app_events GROUP BY 1"""


def lake_overwrite_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export warehouse orders by day, overwrite only partitions with newer source changes, and return daily totals."""
    run = JobRun(spark, data_dir)
    export = DailyExport(spark, run.path("orders"))
    partition_date = col("created_at").cast("date")
    export.publish(run.read("warehouse_orders").drop("order_ref"), partition_date)
    initial_publications = [
        row.publication for row in export.read().select("publication").take(1)
    ]
    refresh_changed_days(
        convert_cents_to_amount(run.read("source_orders")).drop("note"),
        export,
        partition_date,
        "updated_at",
    )
    return (
        export.read()
        .groupBy(
            partition_date.alias("created_on"),
            (~col("publication").isin(initial_publications)).alias("rewritten"),
        )
        .agg(
            count("*").alias("orders"),
            coalesce(sum_money("amount"), lit(0.0)).alias("total"),
        )
    )


LAKE_OVERWRITE_DAYS_SQL = """
WITH mark AS (SELECT max(updated_at) AS mark FROM warehouse_orders),
fresh AS (
    SELECT created_at::DATE AS created_on, true AS rewritten, count(*) AS orders,
        coalesce(sum(amount_cents) / 100, 0) AS total
    FROM source_orders GROUP BY 1
    HAVING (FROM mark) IS NULL OR max(updated_at) > (FROM mark))
FROM fresh
UNION ALL
SELECT created_at::DATE, false, count(*), coalesce(round(fsum(amount) FILTER (NOT isnan(amount)), 2), 0)
FROM warehouse_orders ANTI JOIN fresh ON created_on IS NOT DISTINCT FROM created_at::DATE GROUP BY 1"""


def _read_object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    size = length("content").cast("bigint").alias("size")
    return read_input(spark, data_dir, "lake_objects").select(
        "path", size, "last_modified", "content_type", "etag"
    )
