"""Streaming ingestion of CSV files from a landing folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, substr, when
from pyspark.sql.streaming import StreamingQuery

from rowferry.jobs.file_loads import get_rejected_records, get_valid_records
from rowferry.session import run_concurrently
from rowferry.sources.csv_objects import CsvOptions, typed_records
from rowferry.sources.record_files import find_files, read_slices
from rowferry.sources.table import Table
from rowferry.storage import Folder, literal_path
from rowferry.streaming.runner import MicroBatch, StreamRunner, cached

LEDGER_SCHEMA = "path string, readable boolean, rows_loaded bigint, rows_rejected bigint, total double"


def load_landing_folder(
    folder: str,
    follower: StreamRunner,
    staging: Table,
    quarantine: Table,
    ledger: Table,
    amount: str,
    options: CsvOptions = CsvOptions(),
) -> StreamingQuery:
    """Run `load_landed_files` on plain or gzipped CSV files of any size as they arrive under `folder`."""
    spark = ledger.spark
    root = Folder(ledger.spark, folder).uri
    reader_options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.{[cC][sS][vV],[cC][sS][vV].[gG][zZ]}",
    }
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_stream = (
        spark.readStream.format("binaryFile")
        .options(**reader_options)
        .schema(schema)
        .load(literal_path(root))
    )
    metadata_df = file_stream.select(
        substr("path", lit(len(root) + 2)).alias("path"),
        col("length").alias("size"),
        col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )

    def read_files(batch_df: DataFrame) -> DataFrame:
        # Spark's file source triggers a batch for an empty file but emits no row for it.
        empty_files_df = (
            find_files(spark, root, [".csv"])[0]
            .filter("wanted AND size = 0")
            .drop("wanted")
        )
        files_df = batch_df.unionByName(
            empty_files_df.join(ledger.read(), "path", "left_anti")
        )
        return options.fill(read_slices(files_df, root, options.layout))

    return load_landed_files(
        metadata_df, follower, staging, quarantine, ledger, amount, read_files
    )


def load_landed_files(
    objects: DataFrame,
    follower: StreamRunner,
    staging: Table,
    quarantine: Table,
    ledger: Table,
    amount: str,
    open_files: Callable[[DataFrame], DataFrame] = lambda objects: objects,
) -> StreamingQuery:
    """Append each new file's valid records to `staging` exactly once, and write one `ledger` row per file.

    The ledger records each file's loaded and rejected row counts and the `total` of `amount` over its loaded rows.
    It is committed last, so it never reports unstaged rows. A restart completes any interrupted table writes.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            typed_records(open_files(batch.rows), staging.schema)
        ) as records_df, ledger.transaction():
            outputs = (
                (staging, get_valid_records(records_df).select("row.*")),
                (quarantine, get_rejected_records(records_df)),
                (ledger, _build_ledger_entries(records_df, amount)),
            )
            writes = (
                partial(batch.apply_once, table, partial(table.append, df))
                for table, df in outputs
            )
            run_concurrently(ledger.spark, *writes)

    return follower.start(objects, process_batch)


def _build_ledger_entries(records_df: DataFrame, amount: str) -> DataFrame:
    is_record = col("record_no").isNotNull()
    is_valid = col("reason").isNull()
    return records_df.groupBy("path").agg(
        bool_or(is_record | is_valid).alias("readable"),
        count_if(is_record & is_valid).alias("rows_loaded"),
        count_if(is_record & ~is_valid).alias("rows_rejected"),
        coalesce(F.sum(when(is_record & is_valid, col("row")[amount])), lit(0.0)).alias(
            "total"
        ),
    )
