"""Progress reporting and summary metrics for loads."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import TaskContext
from pyspark.sql import SparkSession

from rowferry.errors import require_positive
from rowferry.storage import Folder, resolve_filesystem
from rowferry.workspace import staging_folder

log = logging.getLogger("rowferry")

DEFAULT_CHUNK_SIZE = 1000
_PROGRESS_INTERVAL_SECONDS = 0.5

# Called with the cumulative row count and the row count of the latest chunk.
type ProgressCallback = Callable[[int, int], None]


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a completed load. `counts` holds counters specific to the load type, such as rejected rows."""

    table: str
    method: str
    rows_written: int
    chunks: int
    seconds: float
    counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def rows_per_second(self) -> float:
        return self.rows_written / self.seconds if self.seconds > 0 else 0.0

    def __str__(self) -> str:
        counts_suffix = "".join(
            f", {count:,} {name}" for name, count in self.counts.items()
        )
        return (
            f"{self.rows_written:,} row(s) into {self.table} in {self.chunks} chunk(s), "
            f"{self.seconds:.2f}s, {self.rows_per_second:,.0f} rows/s [{self.method}]{counts_suffix}"
        )


class LoadTimer:
    """Times a load, starting when the timer is created, and logs a report on completion."""

    def __init__(self, table: str, method: str, chunk_size: int = DEFAULT_CHUNK_SIZE):
        require_positive("chunk size", chunk_size)
        self._table = table
        self._method = method
        self._chunk_size = chunk_size
        self._started = time.monotonic()

    def finish(
        self, rows_written: int, chunks: int | None = None, **counts: int
    ) -> LoadReport:
        """Log and return the load report. `chunks` defaults to the row count divided by the chunk size, rounded up."""
        chunks = -(-rows_written // self._chunk_size) if chunks is None else chunks
        report = LoadReport(
            self._table,
            self._method,
            rows_written,
            chunks,
            time.monotonic() - self._started,
            counts,
        )
        log.info("%s", report)
        return report


def log_progress(rows_so_far: int, rows_in_chunk: int) -> None:
    log.info("... %s row(s), %s of them new", f"{rows_so_far:,}", f"{rows_in_chunk:,}")


@dataclass
class TaskRowCounter:
    """Writes a running task's processed row count to a small per-partition file. No-op if `folder` is unset."""

    folder: str | None = None
    noted_at: float = 0.0

    def note(self, rows: int) -> None:
        if (
            self.folder
            and time.monotonic() - self.noted_at >= _PROGRESS_INTERVAL_SECONDS
        ):
            filesystem, base_path = resolve_filesystem(self.folder)
            with filesystem.open_output_stream(
                f"{base_path}/{TaskContext.get().partitionId()}"
            ) as stream:
                stream.write(str(rows).encode())
            self.noted_at = time.monotonic()


class RowProgress:
    """Invokes a progress callback for each completed chunk. Callback exceptions are logged and suppressed."""

    def __init__(
        self,
        callback: ProgressCallback | None = None,
        chunk_size: int = DEFAULT_CHUNK_SIZE,
    ):
        self.callback = callback
        self.chunk_size = chunk_size
        self._told = 0

    def advance_to(self, rows: int) -> None:
        """Report any full chunks not yet reported, up to the cumulative count `rows`."""
        while self.callback and rows - self._told >= self.chunk_size:
            self._tell(self.chunk_size)

    def finish(self, rows: int) -> int:
        """Report the remaining chunks up to `rows`, including any final partial chunk, and return `rows`."""
        self.advance_to(rows)
        if self.callback and rows > self._told:
            self._tell(rows - self._told)
        return rows

    @contextmanager
    def following_tasks(self, spark: SparkSession) -> Iterator[TaskRowCounter]:
        """Yield a task row counter, polling its counts in the background to report progress until the block exits."""
        if not self.callback:
            yield TaskRowCounter()
            return
        with staging_folder(spark) as path:
            folder = Folder(spark, path)
            stop_event = threading.Event()

            def poll_progress() -> None:
                while not stop_event.wait(_PROGRESS_INTERVAL_SECONDS):
                    self.advance_to(
                        sum(int(folder.read_text(name) or 0) for name in folder.names())
                    )

            polling_thread = threading.Thread(target=poll_progress, daemon=True)
            polling_thread.start()
            try:
                yield TaskRowCounter(path)
            finally:
                stop_event.set()
                polling_thread.join()

    def _tell(self, rows: int) -> None:
        self._told += rows
        try:
            self.callback(self._told, rows)
        except Exception as error:
            log.warning(
                "the progress callback failed with %s: %s", type(error).__name__, error
            )
