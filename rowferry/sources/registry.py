"""Register and look up data sources by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.datasource import DataSource

from rowferry.errors import UsageError

_BUILT_IN_FORMATS = ("csv", "jdbc", "json", "orc", "parquet", "text")


class SourceRegistry:
    """Case-insensitive registry of names and aliases for built-in Spark formats and Python data sources."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._formats = {name: name for name in _BUILT_IN_FORMATS}

    def names(self) -> list[str]:
        return sorted(self._formats)

    def register(
        self,
        source: type[DataSource],
        aliases: Sequence[str] = (),
        replace: bool = False,
    ) -> None:
        """Register `source` under its name and aliases. Raise on a name conflict unless `replace` is set."""
        names = [name.lower() for name in (source.name(), *aliases)]
        if not replace and (
            conflicts := [name for name in names if name in self._formats]
        ):
            raise UsageError(
                f"a source is already registered as {', '.join(conflicts)}"
            )
        self._spark.dataSource.register(source)
        self._formats.update(dict.fromkeys(names, source.name()))

    def reader(self, name: str) -> DataFrameReader:
        if name.lower() not in self._formats:
            raise UsageError(
                f"unknown source {name!r}; registered are {', '.join(self.names())}"
            )
        return self._spark.read.format(self._formats[name.lower()])
