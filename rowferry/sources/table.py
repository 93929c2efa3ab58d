"""A versioned Parquet table with atomic commits.

Spark's save modes cannot overwrite a table that the job is reading, and an interrupted job leaves partial output.
Data folders here are therefore immutable, and a small version file lists the ones that make up the table. A commit
is a single rename of that file:

    <root>/data/<unique name>/part-*.parquet
    <root>/versions/0000000007.json

Readers only see complete versions, and no version has duplicate primary keys. A table supports one writer at a time.
Nothing is deleted; files that the latest version does not reference are left to the storage retention policy.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegralType, StringType, StructType

from rowferry.errors import LoadError, UsageError
from rowferry.functions.sql_text import DEFAULT_GUARD_MODE
from rowferry.operators.columns import (
    all_not_null,
    column,
    define_schema,
    enforce_schema,
    primary_key,
    require_known_columns,
    cast_to_schema,
)
from rowferry.operators.upsert import ONE_PER_KEY, Order, resolve_upsert_columns, upsert
from rowferry.session import run_concurrently
from rowferry.storage import (
    NO_SUCCESS_MARKER,
    Folder,
    decoded_path,
    literal_path,
    make_unique_name,
)
from rowferry.workspace import write_with_metrics

type Change = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    number: int = 0
    schema: StructType | None = None
    paths: tuple[str, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    # Partition columns, whose values are stored in folder names.
    partition_by: tuple[str, ...] = ()


class Table:
    """A versioned table at `root`. Falls back to a plain Parquet dataset at `<root>.parquet` until the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.name = self.folder.uri.rpartition("/")[2]
        self._published: TableVersion | None = None
        self._pending: TableVersion | None = None

    def exists(self) -> bool:
        return self._version().schema is not None

    @property
    def schema(self) -> StructType:
        return self._existing_version().schema

    @property
    def paths(self) -> tuple[str, ...]:
        """The data files and folders in the current version."""
        return self._version().paths

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata that jobs have committed with the data, such as progress checkpoints."""
        return self._version().properties

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame is unaffected by later commits."""
        return self._scan(self._existing_version().paths)

    def snapshot(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return a snapshot for repeated reads. Versions are immutable, so no copy is needed."""
        return (
            self.read()
            if columns is None
            else self.read().select(*map(column, columns))
        )

    def row_count(self) -> int:
        return self.read().count()

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Commit all changes made in the block as one version, or roll them back if it raises.

        Inside the block, this instance sees its own uncommitted changes. Nested transactions join the outer one.
        """
        if self._pending is not None:
            yield self
            return
        base_version = self._pending = self._latest()
        try:
            yield self
            if self._pending is not base_version:
                self._publish(replace(self._pending, number=base_version.number + 1))
        finally:
            self._pending = None

    def create(
        self,
        schema: StructType,
        paths: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Create or replace the table, either empty or as a shallow clone of the Parquet files at `paths`.

        The source files are never modified.
        """
        require_known_columns("partition columns", partition_by, schema.names)
        qualified_paths = tuple(Folder(self.spark, path).uri for path in paths)
        self._change(
            schema=schema,
            paths=qualified_paths,
            properties={},
            partition_by=tuple(partition_by),
        )
        return self

    def record(self, **properties: Any) -> None:
        with self.transaction():
            self._change(properties={**self.properties, **properties})

    def append(self, rows: DataFrame, unique_on: Sequence[str] = ()) -> int:
        """Append rows by column name and return the number written. A new table takes its schema from `rows`.

        As in the other write methods, new rows are checked for duplicate primary keys unless the caller guarantees
        through `unique_on` that the result is unique on some or all of the primary key columns.
        """
        with self.transaction():
            return self._write(rows, self.paths, unique_on)

    def replace(self, rows: DataFrame, unique_on: Sequence[str] = ()) -> int:
        """Overwrite the table with `rows`, which may be derived from the table itself, and return the row count."""
        with self.transaction():
            return self._write(rows, (), unique_on)

    def rewrite(
        self, row_filter: Change, transform: Change, unique_on: Sequence[str] = ()
    ) -> int:
        """Apply `transform` to the files with rows matching `row_filter`, and return the matched row count."""
        with self.transaction():
            # Safe to collect: one row per file is no larger than the listing Spark already holds to plan the scan.
            match_counts_df = (
                row_filter(self._scan(self.paths, with_file=True))
                .groupBy("_file")
                .count()
            )
            matches_by_file = {
                decoded_path(uri): row_count
                for uri, row_count in match_counts_df.collect()
            }
            self._write(
                transform(self._scan(list(matches_by_file))),
                self._paths_without(matches_by_file),
                unique_on,
            )
            return sum(matches_by_file.values())

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        transform: Change,
        unique_on: Sequence[str] = (),
    ) -> None:
        """Rewrite the files containing a key from `changes`. Skip file pruning if the table has at most one file."""
        keys_not_null = all_not_null(keys)
        with self.transaction():
            current_df = self.read()
            if len(self.paths) <= 1 and len(current_df.inputFiles()) <= 1:
                self.replace(transform(current_df), unique_on)
            else:
                keys_df = changes.select(*keys).filter(keys_not_null).distinct()
                self.rewrite(
                    lambda df: df.filter(keys_not_null).join(
                        keys_df, list(keys), "left_semi"
                    ),
                    transform,
                    unique_on,
                )

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        order_by: Order,
        update_columns: Sequence[str] | None = None,
        version: str | None = None,
    ) -> None:
        """Apply `rowferry.operators.upsert.upsert` atomically. Keys are cast to the table's types for comparison."""
        resolve_upsert_columns(
            self.schema.names, changes.columns, keys, order_by, update_columns
        )
        typed_df = cast_to_schema(self.schema, changes)
        transform = partial(
            upsert,
            changes=typed_df,
            keys=keys,
            order_by=order_by,
            update_columns=update_columns,
            version=version,
        )
        steps = [partial(self.merge, typed_df, keys, transform, unique_on=keys)]
        if order_by is ONE_PER_KEY and set(keys) <= set(primary_key(self.schema)):
            # The merge assumes the change feed has no duplicate keys, so validate that concurrently.
            steps.append(
                partial(
                    self._verify_keys,
                    typed_df.filter(all_not_null(keys)),
                    None,
                    list(keys),
                )
            )
        with self.transaction():
            run_concurrently(self.spark, *steps)

    def compact(self) -> None:
        """Rewrite the table clustered by primary key, so later writes and key checks touch fewer files."""
        keys, df = primary_key(self.schema), self.read()
        sort_columns = list(map(column, [*self._version().partition_by, *keys]))
        self.replace(
            df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance"),
            unique_on=keys,
        )

    def _paths_without(self, files: Collection[str]) -> list[str]:
        """Return the table's paths excluding `files`. Only affected folders are expanded into individual files."""
        affected_paths = {
            file[:end]
            for file in files
            for end, char in enumerate(f"{file}/")
            if char == "/"
        }
        expanded_files = self._scan(
            [path for path in self.paths if path in affected_paths]
        ).inputFiles()
        return [
            path
            for path in (*self.paths, *map(decoded_path, expanded_files))
            if path not in affected_paths
        ]

    def _scan(self, paths: Sequence[str], with_file: bool = False) -> DataFrame:
        version = self._existing_version()
        if not paths:
            null_columns = (
                lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
                for f in version.schema
            )
            return (
                self.spark.range(0)
                .select(*null_columns, *[lit("").alias("_file")] * with_file)
                .limit(0)
            )

        def read_parquet(group: Sequence[str], **options: Any) -> DataFrame:
            df = (
                self.spark.read.schema(version.schema)
                .options(**options)
                .parquet(*map(literal_path, group))
            )
            return (
                df.withColumn("_file", col("_metadata.file_path")) if with_file else df
            )

        if not version.partition_by:
            return read_parquet(paths, recursiveFileLookup=True)
        # Partition discovery supports one base path per read: the table's data folder or a source dataset.
        data_path = self.folder.path("data")
        paths_by_base = {}
        for path in paths:
            base_path = (
                data_path
                if path.startswith(data_path)
                else path.partition(f"/{version.partition_by[0]}=")[0]
            )
            paths_by_base.setdefault(base_path, []).append(path)
        columns = [*map(column, version.schema.names), *["_file"] * with_file]
        return reduce(
            DataFrame.union,
            (
                read_parquet(group, basePath=base_path).select(*columns)
                for base_path, group in paths_by_base.items()
            ),
        )

    def _write(
        self, rows: DataFrame, retained_paths: Sequence[str], unique_on: Sequence[str]
    ) -> int:
        schema = (
            self.schema if self.exists() else define_schema(rows.schema.toNullable())
        )
        partition_by = self._version().partition_by
        keys = primary_key(schema)
        needs_key_check = bool(keys) and not (unique_on and set(unique_on) <= set(keys))
        use_key_range = needs_key_check and isinstance(
            schema[keys[0]].dataType, IntegralType | StringType
        )
        path = self.folder.path(
            f"data/{'_write=' if partition_by else ''}{make_unique_name('rows')}"
        )
        metrics = write_with_metrics(
            enforce_schema(rows, schema),
            lambda df: df.write.options(**NO_SUCCESS_MARKER).parquet(
                path, partitionBy=list(partition_by) or None
            ),
            **(
                {"lowest": F.min(column(keys[0])), "highest": F.max(column(keys[0]))}
                if use_key_range
                else {}
            ),
        )
        self._change(schema=schema)
        if needs_key_check and metrics["rows"]:
            in_range = (
                column(keys[0]).between(metrics["lowest"], metrics["highest"])
                if use_key_range
                else lit(True)
            )
            self._verify_keys(
                self._scan([path]),
                self._scan(retained_paths).filter(in_range) if retained_paths else None,
                keys,
            )
        self._change(
            paths=(*retained_paths, path) if metrics["rows"] else tuple(retained_paths)
        )
        return metrics["rows"]

    def _verify_keys(
        self, new_df: DataFrame, existing_df: DataFrame | None, keys: list[str]
    ) -> None:
        """Raise if a new key is duplicated or already in `existing_df`. Only keys found in `new_df` are aggregated."""
        keys_df = new_df.select(*map(column, keys))
        if existing_df is not None:
            keys_df = keys_df.union(
                existing_df.select(*map(column, keys)).join(keys_df, keys, "left_semi")
            )
        key_counts_df = keys_df.groupBy(*map(column, keys)).agg(
            count("*").alias("_rows")
        )
        if (
            duplicate_key := key_counts_df.filter(col("_rows") > 1)
            .drop("_rows")
            .first()
        ):
            raise LoadError(
                f"the primary key of {self.name} would repeat: {duplicate_key.asDict()}"
            )

    def _change(self, **fields: Any) -> None:
        with self.transaction():
            self._pending = replace(self._pending, **fields)

    def _version(self) -> TableVersion:
        return self._pending or self._latest()

    def _existing_version(self) -> TableVersion:
        version = self._version()
        if version.schema is None:
            raise UsageError(f"there is no table at {self.folder.uri}")
        return version

    def _latest(self) -> TableVersion:
        if self._published is None or self.folder.exists(
            _version_file_path(self._published.number + 1)
        ):
            versions = [
                int(name.removesuffix(".json"))
                for name in self.folder.names("versions")
                if name[0].isdigit()
            ]
            self._published = (
                self._load(max(versions)) if versions else self._plain_dataset()
            )
        return self._published

    def _plain_dataset(self) -> TableVersion:
        dataset = Folder(self.spark, f"{self.folder.uri}.parquet")
        if not dataset.exists():
            return TableVersion()
        df = self.spark.read.parquet(literal_path(dataset.uri))
        sample_path = (
            decoded_path(df.inputFiles()[0]).removeprefix(dataset.uri)
            if dataset.has_entry_like("*=*")
            else ""
        )
        return TableVersion(
            0,
            df.schema,
            (dataset.uri,),
            partition_by=tuple(re.findall("/([^/=]+)=", sample_path)),
        )

    def _load(self, version_number: int) -> TableVersion:
        metadata = json.loads(self.folder.read_text(_version_file_path(version_number)))
        schema = metadata["schema"] and StructType.fromJson(metadata["schema"])
        partition_by = (
            self._plain_dataset().partition_by
            if metadata.get("partitioned")
            else metadata.get("partition_by", ())
        )
        return TableVersion(
            version_number,
            schema,
            tuple(metadata["paths"]),
            metadata["properties"],
            tuple(partition_by),
        )

    def _publish(self, version: TableVersion) -> None:
        schema = None if version.schema is None else version.schema.jsonValue()
        temp_path = f"versions/{make_unique_name('_draft')}"
        self.folder.write_text(
            temp_path, json.dumps({**vars(version), "schema": schema})
        )
        self.folder.rename(temp_path, _version_file_path(version.number))
        self._published = version


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


@dataclass(frozen=True)
class TableFolder:
    """A folder of tables, each stored at `<root>/<name>`."""

    spark: SparkSession
    root: str
    sql_guard: str = DEFAULT_GUARD_MODE

    def table(self, name: str) -> Table:
        if not name or "/" in name or name.startswith("."):
            raise UsageError(f"{name!r} is not a table name")
        return Table(self.spark, f"{self.root}/{name}")

    def table_names(self) -> list[str]:
        return sorted(
            {
                name.removesuffix(".parquet")
                for name in Folder(self.spark, self.root).names()
            }
        )
