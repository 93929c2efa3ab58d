"""Bulk copy jobs that report the load method used and any data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import UsageError, verify_equal
from rowferry.functions.csv_text import NULL_MARKER, marker_collisions
from rowferry.operators.columns import align_to_schema, column
from rowferry.reporting import LoadReport, LoadTimer
from rowferry.sources.database import DatabaseTable
from rowferry.sources.table import Table
from rowferry.sources.text_files import (
    BULK_CHUNK_SIZE,
    LOSSLESS_CSV_OPTIONS,
    get_string_columns,
)
from rowferry.storage import literal_path
from rowferry.workspace import write_with_metrics, staging_folder


def with_null_marker_collisions(
    rows: DataFrame, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Add a `collisions` column counting the string values in each row that equal the null marker."""
    return rows.withColumn(
        "collisions",
        marker_collisions(
            [column(name) for name in get_string_columns(rows)], null_marker
        ),
    )


def copy_through_stage(
    rows: DataFrame,
    target: Table,
    chunk_size: int = BULK_CHUNK_SIZE,
    null_marker: str = NULL_MARKER,
) -> LoadReport:
    """Append rows atomically via gzipped CSV staging files of at most `chunk_size` rows each.

    Strings equal to the null marker are loaded as null and counted in the report. Staging files are always deleted.
    """
    timer = LoadTimer(target.name, "copy", chunk_size)
    schema = target.schema if target.exists() else rows.schema
    csv_options = {**LOSSLESS_CSV_OPTIONS, "nullValue": null_marker, "header": "true"}
    with staging_folder(target.spark) as staging_dir, target.transaction():
        csv_path = f"{staging_dir}/files"
        staging_metrics = write_with_metrics(
            align_to_schema(rows, schema),
            lambda df: df.write.options(
                **csv_options, compression="gzip", maxRecordsPerFile=chunk_size
            ).csv(csv_path),
            collisions=F.sum(
                marker_collisions(
                    [column(name) for name in get_string_columns(rows)], null_marker
                )
            ),
        )
        loaded_count = target.append(
            target.spark.read.schema(schema)
            .options(**csv_options, mode="FAILFAST")
            .csv(literal_path(csv_path))
        )
        verify_equal("rows read from the stage", staging_metrics["rows"], loaded_count)
    return timer.finish(
        loaded_count, marker_collisions=staging_metrics["collisions"] or 0
    )


def copy_into_database(
    rows: DataFrame,
    target: DatabaseTable,
    fallback: bool = True,
    chunk_size: int = BULK_CHUNK_SIZE,
) -> LoadReport:
    """Load rows in a single commit with the database's native bulk loader, reported as method 'copy'.

    If the database has no bulk loader and `fallback` is enabled, use batched inserts, reported as 'copy-fallback'.
    A failed bulk load raises an error and never falls back.
    """
    if target.dialect.bulk_load:
        timer = LoadTimer(target.name, "copy", chunk_size)
        return timer.finish(*target.bulk_load(rows, chunk_size))
    if not fallback:
        raise UsageError(
            f"{target.dialect.name} has no bulk path, and falling back to inserts is forbidden"
        )
    timer = LoadTimer(target.name, "copy-fallback")
    return timer.finish(*target.insert_batches(rows))
