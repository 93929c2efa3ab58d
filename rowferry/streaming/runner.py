"""File stream sources and exactly-once micro-batch writes to tables."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowferry.session import session_setting
from rowferry.sources.table import Table
from rowferry.storage import literal_path

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it on disk, off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType | str, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, reading each file once and at most `max_files` per batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    )
    return reader.parquet(literal_path(folder))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, dropping duplicates no matter how late they arrive.

    Spark shuffles all duplicates of a key to the task that holds its state, so most are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed_keys.group_by(keys, use_threads=False)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    keys = list(keys)
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. On restart, Spark replays an uncommitted batch with the same batch ID (`number`)."""

    rows: DataFrame
    number: int
    stream_id: str

    def apply_once(self, table: Table, write: Callable[[], object]) -> None:
        """Commit `write` and the batch ID in one transaction, unless this batch was already applied to the table."""
        last_batch_key = f"last_batch_of_{self.stream_id}"
        with table.transaction():
            if table.properties.get(last_batch_key, -1) < self.number:
                write()
                table.record(**{last_batch_key: self.number})
            else:
                # Consume the batch anyway to update the state store, or later duplicates would go undetected.
                self.rows.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamRunner:
    """Runs a checkpointed stream with `every` as its trigger interval, or with an available-now trigger if unset.

    `partitions` sets the number of state partitions for the checkpoint's lifetime (default: session shuffle partitions).
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        def on_batch(rows: DataFrame, batch_id: int) -> None:
            process_batch(
                MicroBatch(
                    rows,
                    batch_id,
                    rows.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                )
            )

        writer = stream.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", self.checkpoint
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with _override_conf(stream.sparkSession, _STATE_STORE_CONF | shuffle_conf):
            return writer.trigger(**trigger).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for reuse across several table writes, and unpersist it on exit."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield
