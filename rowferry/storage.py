"""Lightweight metadata operations on any file system available through the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject, is_instance_of
from pyarrow import fs
from pyspark.sql import SparkSession

from rowferry.errors import LoadError, UsageError

# Writer options that skip the _SUCCESS marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_CHECKSUM_FILESYSTEM_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


class Folder:
    """A folder on shared storage. Names passed to its methods are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(hadoop_path).toString()
        if self.uri.startswith("file:") and is_instance_of(
            spark.sparkContext._gateway, self._system, _CHECKSUM_FILESYSTEM_CLASS
        ):
            # Otherwise Hadoop writes a checksum file next to every marker, which would be mistaken for late data.
            self._system = self._system.getRawFileSystem()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}" if name else self.uri

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._location(name))

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._location(name))

    def has_entry_like(self, pattern: str) -> bool:
        return bool(
            self._system.globStatus(
                self._path_class(f"{literal_path(self.uri)}/{pattern}")
            )
        )

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location(name))
        )
        return sorted(entry for entry in entries if not entry.startswith("."))

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._location(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._location(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._location(name), target
        ):
            raise LoadError(
                f"could not publish {self.path(new_name)}; another writer may have got there first"
            )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._location(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._location(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit, even if the block raises."""
        name = make_unique_name(prefix)
        self.make(name)
        try:
            yield self.path(name)
        finally:
            self._system.delete(self._location(name), True)

    def _location(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))


def make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decoded_path(uri: str) -> str:
    """Convert a percent-encoded file URI reported by Spark to the format returned by `Folder.path`."""
    parts = urlsplit(uri)
    return f"{parts.scheme}:{'//' if parts.netloc else ''}{parts.netloc}{unquote(parts.path)}"


def is_mounted(path: str) -> bool:
    """Return whether `path` is on a local or mounted file system."""
    return urlsplit(path).scheme in ("", "file")


def to_mounted_path(path: str) -> str:
    """Convert `path` to an OS path, for libraries that open files directly."""
    if not is_mounted(path):
        raise UsageError(
            f"{path} must lie on a file system that is mounted on every node"
        )
    return re.sub(r"^file:(//)?", "", path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that let a task access `uri` without Spark's readers and writers."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), to_mounted_path(uri)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
