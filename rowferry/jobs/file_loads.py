"""Load landed CSV and JSON Lines files into tables.

Files are parsed once and materialized in the shared folder, which feeds both the target and the quarantine table.
Records are applied in order of file modification time, file path, and position within the file.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rowferry.errors import LoadError, UsageError
from rowferry.jobs.loading import deferred_commit, with_progress_reporting
from rowferry.operators.columns import (
    all_not_null,
    default_value,
    primary_key,
    require_keys,
)
from rowferry.operators.sizing import materialize_with_stats
from rowferry.operators.skew import skew_safe_join
from rowferry.operators.upsert import (
    ONE_PER_KEY,
    find_rows_to_insert,
    get_latest_per_key,
)
from rowferry.reporting import (
    DEFAULT_CHUNK_SIZE,
    LoadReport,
    LoadTimer,
    ProgressCallback,
    RowProgress,
    log,
)
from rowferry.session import run_concurrently
from rowferry.sources.connections import Target
from rowferry.sources.csv_objects import CsvOptions, gunzip, typed_records
from rowferry.sources.json_lines import typed_lines
from rowferry.sources.lake import SUCCESS_MARKER
from rowferry.sources.record_files import RecordLayout, find_files, read_slices
from rowferry.sources.table import Table
from rowferry.workspace import materialise, materialise_measured, temporary_steps

ERROR_POLICIES = ("abort", "continue")
FILE_SUFFIXES = {"csv": (".csv",), "jsonl": (".jsonl", ".ndjson", ".json")}

_ORDER_COLUMN = "_order"


def open_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    options: CsvOptions = CsvOptions(),
    prefix: str = "",
) -> tuple[DataFrame, int]:
    """Return the slices of a file, or of a folder's files in the given format, and the number of files skipped."""
    if file_format not in FILE_SUFFIXES:
        raise UsageError(
            f"the format must be one of {', '.join(FILE_SUFFIXES)}, not {file_format!r}"
        )
    listing_df, root = find_files(spark, path, FILE_SUFFIXES[file_format], prefix)
    file_name = substring_index("path", "/", -1)
    skipped_path = when(
        ~col("wanted") & (file_name != SUCCESS_MARKER) & ~file_name.like(".%.crc"),
        col("path"),
    )
    listing_df, metrics = materialise_measured(
        listing_df,
        wanted=count_if("wanted"),
        skipped=count(skipped_path),
        example=F.min(skipped_path),
    )
    if not metrics["wanted"]:
        raise UsageError(f"there is no {file_format} file in {path}")
    if metrics["skipped"]:
        log.warning(
            "skipping %d file(s) that are not %s, such as %s",
            metrics["skipped"],
            file_format,
            metrics["example"],
        )
    layout = options.layout if file_format == "csv" else RecordLayout(options.encoding)
    return read_slices(listing_df.filter("wanted"), root, layout), metrics["skipped"]


def load_files(
    path: str,
    file_format: str,
    target: Target,
    quarantine: Table,
    options: CsvOptions = CsvOptions(),
    prefix: str = "",
    **how: Any,
) -> LoadReport:
    """Load a 'csv' or 'jsonl' file or folder of any size and encoding. `how` is forwarded to `load_records`."""
    slices, skipped_count = open_files(
        quarantine.spark, path, file_format, options, prefix
    )
    parse = (
        partial(typed_records, options.fill(slices))
        if file_format == "csv"
        else partial(typed_lines, slices)
    )
    report = load_records(parse, target, quarantine, **how)
    return replace(report, counts={**report.counts, "skipped_files": skipped_count})


def load_csv(
    objects: DataFrame,
    target: Target,
    quarantine: Table,
    options: CsvOptions = CsvOptions(),
    **how: Any,
) -> LoadReport:
    """Load CSV objects, matching columns by name. `how` is forwarded to `load_records`."""
    return load_records(
        partial(typed_records, options.fill(objects)), target, quarantine, **how
    )


def load_json_lines(
    objects: DataFrame,
    target: Target,
    quarantine: Table,
    keys: Sequence[str],
    path_column: str | None = None,
) -> LoadReport:
    """Upsert the lines that match the target schema, and quarantine the rest with their source path."""
    require_keys(keys, target.schema.names)
    return load_records(
        partial(typed_lines, objects), target, quarantine, keys, path_column=path_column
    )


def load_records(
    parse: Callable[[StructType], DataFrame],
    target: Target,
    quarantine: Table,
    upsert_keys: Sequence[str] = (),
    truncate: bool = False,
    path_column: str | None = None,
    number_column: str | None = None,
    max_rejected: int | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    on_progress: ProgressCallback | None = None,
) -> LoadReport:
    """Load the records returned by `parse` into an existing table. Each is either written or quarantined.

    By default, records are inserted and duplicate primary keys are rejected. With `upsert_keys`, records overwrite
    the columns present in their source file. With `truncate`, existing rows are removed in the same operation.
    `path_column` and `number_column` name the columns that store each record's source path and record number. If
    invalid records and unreadable files together exceed `max_rejected`, the load fails before writing to the target.
    """
    timer = LoadTimer(target.name, "upsert" if upsert_keys else "insert", chunk_size)
    schema = StructType(
        [
            field
            for field in target.schema
            if field.name not in (path_column, number_column)
        ]
    )
    if upsert_keys:
        require_keys(upsert_keys, schema.names)
    lineage_cols = [
        col(source).alias(name)
        for source, name in (("path", path_column), ("record_no", number_column))
        if name
    ]
    order_col = struct("last_modified", "path", "record_no").alias(_ORDER_COLUMN)
    progress = RowProgress(on_progress, chunk_size)
    target = with_progress_reporting(target, progress)

    with temporary_steps(quarantine.spark), deferred_commit(target):
        records_df, metrics = materialise_measured(
            parse(schema),
            invalid=count("reason"),
            valid=count_if(col("record_no").isNotNull() & col("reason").isNull()),
        )
        rejected_df = get_rejected_records(records_df)
        if max_rejected is not None and metrics["invalid"] > max_rejected:
            rejected_count = quarantine.replace(rejected_df)
            raise LoadError(
                f"{rejected_count} record(s) or file(s) were refused; see {quarantine.folder.uri}"
            )
        valid_df = get_valid_records(records_df).select(
            "row.*", *lineage_cols, order_col, col("given").alias("_given")
        )

        def read_existing(columns: Sequence[str]) -> DataFrame:
            return (
                valid_df.select(*columns).limit(0)
                if truncate
                else target.snapshot(columns)
            )

        if upsert_keys:
            new_df = _merge_partial_records(
                valid_df, read_existing, schema, upsert_keys
            )
        elif keys := primary_key(schema):
            new_df = find_rows_to_insert(
                read_existing(keys), valid_df.drop("_given"), keys, [_ORDER_COLUMN]
            )
            rejected_df = rejected_df.unionByName(
                _to_duplicate_rejects(
                    valid_df.join(new_df, _ORDER_COLUMN, "left_anti"), schema
                )
            )
        else:
            new_df = valid_df.drop("_given")

        if upsert_keys and not truncate:
            write = partial(
                target.upsert, new_df.drop(_ORDER_COLUMN), upsert_keys, ONE_PER_KEY
            )
        else:
            write = partial(
                target.replace if truncate else target.append,
                new_df.drop(_ORDER_COLUMN),
            )
        removed_count = target.row_count() if truncate else 0
        _, rejected_count = run_concurrently(
            quarantine.spark, write, partial(quarantine.replace, rejected_df)
        )
    written_count = progress.finish(
        metrics["valid"] + metrics["invalid"] - rejected_count
    )
    return timer.finish(written_count, rejected=rejected_count, removed=removed_count)


def load_staged_files(
    objects: DataFrame, targets: Mapping[str, Table], quarantine: Table
) -> DataFrame:
    """Load gzipped CSV files into one table per error policy, and return a report row per file and policy.

    'abort' skips any file that contains a bad record; 'continue' skips only the bad records. The `outcome` is
    'loaded', 'partial', 'failed' or 'unreadable'. All targets must have the same schema.
    """
    if not targets or set(targets) - set(ERROR_POLICIES):
        raise UsageError(
            f"give a target for at least one of the policies {', '.join(ERROR_POLICIES)}"
        )
    schema = next(iter(targets.values())).schema
    records_df = materialise(typed_records(gunzip(objects), schema, exact_width=True))
    is_record = col("record_no").isNotNull()
    is_rejected = col("reason").isNotNull()
    bad_count = col("bad_records")
    file_stats_df = materialize_with_stats(
        records_df.groupBy("path").agg(
            count_if(is_record).alias("records"),
            count_if(is_record & is_rejected).alias("bad_records"),
            bool_or(~is_record & is_rejected).alias("unreadable"),
        )
    )

    def load_with_policy(policy: str) -> DataFrame:
        timer = LoadTimer(targets[policy].name, "copy")
        valid_df = get_valid_records(records_df)
        rows_loaded = col("records") - bad_count
        if policy == "abort":
            valid_df = skew_safe_join(
                valid_df,
                file_stats_df.filter(bad_count > 0).select("path"),
                ["path"],
                "record_no",
                "left_anti",
            )
            rows_loaded = when(bad_count > 0, 0).otherwise(rows_loaded)
        timer.finish(targets[policy].append(valid_df.select("row.*")))
        outcome = (
            when(col("unreadable"), "unreadable")
            .when(bad_count == 0, "loaded")
            .when(rows_loaded == 0, "failed")
        )
        return file_stats_df.select(
            "path",
            lit(policy).alias("on_error"),
            "records",
            bad_count,
            rows_loaded.alias("rows_loaded"),
            outcome.otherwise("partial").alias("outcome"),
        )

    load_tasks = (partial(load_with_policy, policy) for policy in targets)
    _, *reports = run_concurrently(
        objects.sparkSession,
        partial(quarantine.replace, get_rejected_records(records_df)),
        *load_tasks,
    )
    return reduce(DataFrame.union, reports)


def get_valid_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("record_no").isNotNull() & col("reason").isNull())


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("reason").isNotNull()).select(
        "path", "record_no", "record", "reason"
    )


def _to_duplicate_rejects(duplicates_df: DataFrame, schema: StructType) -> DataFrame:
    return duplicates_df.select(
        col(_ORDER_COLUMN)["path"].alias("path"),
        col(_ORDER_COLUMN)["record_no"].alias("record_no"),
        to_json(struct(*schema.names)).alias("record"),
        lit("duplicate key").alias("reason"),
    )


def _merge_partial_records(
    valid_df: DataFrame,
    read_existing: Callable[[Sequence[str]], DataFrame],
    schema: StructType,
    keys: Sequence[str],
) -> DataFrame:
    """Build one full row per key, using each column's latest provided value, else its existing value or default."""
    maybe_missing = set(valid_df.schema["_given"].dataType.names) - set(keys)
    optional_fields = [
        f
        for f in schema
        if f.name in maybe_missing and (f.nullable or "default" in f.metadata)
    ]
    has_key = all_not_null(keys)
    latest_aggs = {
        f"_given_{f.name}": max_by(
            struct(f.name), when(col("_given")[f.name], col(_ORDER_COLUMN))
        )
        for f in optional_fields
    }
    merged_df = get_latest_per_key(
        valid_df.filter(has_key), keys, [_ORDER_COLUMN], **latest_aggs
    )
    if optional_fields:
        names = [f.name for f in optional_fields]
        existing_df = (
            read_existing([*keys, *names])
            .filter(has_key)
            .select(*keys, struct(*names).alias("_old"))
        )
        merged_df = merged_df.join(existing_df, list(keys), "left")
    for field, provided in zip(optional_fields, map(col, latest_aggs)):
        value = when(provided.isNotNull(), provided[field.name]).when(
            col("_old").isNotNull(), col("_old")[field.name]
        )
        merged_df = merged_df.withColumn(
            field.name, value.otherwise(default_value(field))
        )
    return (
        merged_df.select(*valid_df.columns)
        .unionByName(valid_df.filter(~has_key))
        .drop("_given")
    )
