"""Read and write a table sharded across SQLite files, such as those delivered by devices or branch offices.

Files are transferred as bytes and opened in memory, so any storage backend works, but each file must fit in a single
task's memory.
"""

import sqlite3
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from rowferry.arrow import to_tuples
from rowferry.errors import LoadError, UsageError, require_positive
from rowferry.operators.columns import define_schema
from rowferry.sources.dialects import SQLITE, parse_catalog_field
from rowferry.sources.wire import cast_for_binding, to_record_batch, to_wire_schema
from rowferry.storage import Folder, resolve_filesystem

_FETCH_SIZE = 10_000


class SqliteFilesDataSource(DataSource):
    """Data source that reads the configured `table` from every `*.db` file in `path`, one task per file."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_files"

    def schema(self) -> StructType:
        if not (files := self._files()):
            raise UsageError(
                f"{self.options['path']} holds no database to take the schema from"
            )
        with _open_database(files[0]) as connection:
            catalog_columns = connection.execute(
                SQLITE.columns_query, [self.options["table"]]
            ).fetchall()
        return to_wire_schema(
            StructType([parse_catalog_field(*column) for column in catalog_columns])
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SqliteFilesReader(self._files(), self.options["table"], schema)

    def _files(self) -> list[str]:
        filesystem, base_path = resolve_filesystem(self.options["path"])
        names = (
            info.base_name
            for info in filesystem.get_file_info(
                fs.FileSelector(base_path, allow_not_found=True)
            )
        )
        return sorted(
            f"{self.options['path']}/{name}" for name in names if name.endswith(".db")
        )


class _SqliteFilesReader(DataSourceReader):
    def __init__(self, files: list[str], table: str, schema: StructType):
        self._files, self._schema = files, schema
        self._query = f"SELECT {SQLITE.names(schema.names, 'stored.')} FROM {SQLITE.quote(table)} stored"

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(file) for file in self._files]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            with _open_database(partition.value) as connection:
                for rows in SQLITE.fetch(
                    connection.cursor(), self._query, (), _FETCH_SIZE
                ):
                    yield to_record_batch(rows, self._schema)


def write_sqlite_files(
    df: DataFrame, folder: str, table: str, key: str, files: int
) -> int:
    """Hash-partition rows by `key` into `files` SQLite databases in a new folder, and return the row count.

    Each file is moved to its final path only once complete, so task retries do not duplicate rows.
    """
    require_positive("the number of files", files)
    target = Folder(df.sparkSession, folder)
    if target.exists():
        raise LoadError(f"{folder} already exists")
    target.make()
    create_sql = SQLITE.create_table(table, define_schema(df.schema.toNullable()))
    insert_sql = SQLITE.insert(table, df.columns)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, (filesystem, base_path) = TaskContext.get(), resolve_filesystem(
            uri
        )
        temp_path = f"{base_path}/attempt-{task_context.taskAttemptId()}.draft"
        with closing(
            sqlite3.connect(":memory:")
        ) as connection, filesystem.open_output_stream(temp_path) as stream:
            connection.execute(create_sql)
            row_count = connection.executemany(insert_sql, to_tuples(batches)).rowcount
            connection.commit()
            stream.write(connection.serialize())
        filesystem.move(
            temp_path, f"{base_path}/part-{task_context.partitionId():05d}.db"
        )
        yield pa.record_batch({"written": [max(row_count, 0)]})

    counts_df = (
        cast_for_binding(df, SQLITE)
        .repartition(files, key)
        .mapInArrow(write_partition, "written bigint")
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


@contextmanager
def _open_database(uri: str) -> Iterator[sqlite3.Connection]:
    filesystem, path = resolve_filesystem(uri)
    with closing(sqlite3.connect(":memory:")) as connection:
        with filesystem.open_input_stream(path, compression=None) as stream:
            content = bytearray(stream.read())
        # Reset the journal mode header bytes, because in-memory databases do not support write-ahead logging.
        content[18:20] = b"\x01\x01"
        connection.deserialize(content)
        yield connection
