"""Publish a table to the data lake as one Parquet folder per day.

An export consists of plain folders: `<export>/YYYY/MM/DD`, plus `<export>/unknown` for rows with a null date. A folder
is safe for any reader once its `_SUCCESS` marker exists. Days are staged and then renamed into place, so an
interrupted job never leaves a marked folder partially written. Nothing is deleted: replaced days are archived in
`_superseded` next to the export, where a retention policy can remove them.
"""

import json
import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract
from pyspark.sql.types import StructType

from rowferry.errors import LoadError, UsageError
from rowferry.operators.columns import align_to_schema
from rowferry.session import run_concurrently
from rowferry.sources.lake import SUCCESS_MARKER
from rowferry.storage import NO_SUCCESS_MARKER, Folder, literal_path, make_unique_name

_UNKNOWN_DAY = "unknown"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE = "_schema.json"


def format_day(day: Column) -> Column:
    return coalesce(day.cast("date").cast("string"), lit(_UNKNOWN_DAY))


class DailyExport:
    """A date-partitioned Parquet export under `root`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        parent, self.name = posixpath.split(self.folder.uri)
        self._parent = Folder(spark, parent)

    def days(self) -> list[str]:
        """List the day folders, relative to the export root."""
        paths = [
            name
            for name in self.folder.names()
            if name not in (_UNKNOWN_DAY, _SCHEMA_FILE)
        ]
        for _ in ("month", "day"):
            paths = [
                f"{prefix}/{name}"
                for prefix in paths
                for name in self.folder.names(prefix)
            ]
        return paths + [_UNKNOWN_DAY] * self.folder.exists(_UNKNOWN_DAY)

    def read(self) -> DataFrame:
        """Read the export, adding each row's source `folder` and `publication` (the ID of the job that wrote it)."""
        reader = self.spark.read.schema(self._schema()).option(
            "recursiveFileLookup", True
        )
        day = regexp_extract(
            "_metadata.file_path", rf"/([^/]+/\d\d/\d\d|{_UNKNOWN_DAY})/[^/]+\z", 1
        )
        publication_id = regexp_extract(
            "_metadata.file_name", r"part-\d+-([0-9a-f-]{36})", 1
        )
        lineage_columns = {
            "folder": concat(lit(f"{self.name}/"), day),
            "publication": publication_id,
        }
        return reader.parquet(literal_path(self.folder.uri)).withColumns(
            lineage_columns
        )

    def publish(self, rows: DataFrame, day: Column, overwrite: bool = True) -> None:
        """Replace the entire export with `rows`. Raise `LoadError` if output exists and `overwrite` is false."""
        if self.folder.names() and not overwrite:
            raise LoadError(f"{self.folder.uri} has already been published")
        self._swap_in(rows, day, retired=self.days())

    def overwrite_days(self, rows: DataFrame, day: Column) -> None:
        """Overwrite or create the day partitions present in `rows`, leaving all others unchanged."""
        self._swap_in(align_to_schema(rows, self._schema()), day, retired=[])

    def _schema(self) -> StructType:
        if not self.folder.exists(_SCHEMA_FILE):
            raise UsageError(f"nothing has been published at {self.folder.uri}")
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))

    def _swap_in(self, rows: DataFrame, day: Column, retired: list[str]) -> None:
        parent = self._parent
        archive_dir = f"_superseded/{make_unique_name(self.name)}"

        def archive_existing(name: str) -> None:
            if self.folder.exists(name):
                parent.rename(f"{self.name}/{name}", f"{archive_dir}/{name}")

        def promote_staged(staged_path: str, name: str) -> None:
            archive_existing(name)
            parent.rename(staged_path, f"{self.name}/{name}")

        def commit_partition(partition: str) -> str:
            name = "/".join(
                partition.removeprefix("_day=")
                .replace(_NULL_PARTITION, _UNKNOWN_DAY)
                .rsplit("-", 2)
            )
            promote_staged(f"{staging_dir}/days/{partition}", name)
            self.folder.write_text(f"{name}/{SUCCESS_MARKER}", "")
            return name

        with parent.temporary("_staging") as path:
            staging_dir = posixpath.basename(path)
            # Rebalancing coalesces small day partitions into one task and splits skewed ones across several.
            writer = (
                rows.withColumn("_day", day.cast("date"))
                .hint("rebalance", "_day")
                .write
            )
            writer.options(**NO_SUCCESS_MARKER).partitionBy("_day").parquet(
                f"{path}/days"
            )
            parent.write_text(f"{staging_dir}/{_SCHEMA_FILE}", rows.schema.json())
            promote_staged(f"{staging_dir}/{_SCHEMA_FILE}", _SCHEMA_FILE)
            partitions = [
                name
                for name in parent.names(f"{staging_dir}/days")
                if name.startswith("_day=")
            ]
            committed_days = run_concurrently(
                self.spark,
                *(partial(commit_partition, partition) for partition in partitions),
            )
        run_concurrently(
            self.spark,
            *(
                partial(archive_existing, name)
                for name in set(retired) - set(committed_days)
            ),
        )
