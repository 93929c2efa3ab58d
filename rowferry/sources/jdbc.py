"""Database access through Spark's JDBC source, for clusters that have the driver JAR but no Python driver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import require_positive
from rowferry.functions.connection_rules import POOL_DEFAULTS
from rowferry.operators.columns import replace_nan_with_null
from rowferry.reporting import DEFAULT_CHUNK_SIZE


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    max_connections: int = POOL_DEFAULTS["max_size"],
    fetch_size: int = DEFAULT_CHUNK_SIZE,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table partitioned into equal-width ranges of an integer column. Spark pushes down later filters.

    `table` and `partition_column` are used verbatim in SQL, so quote them as the database requires.
    """
    require_positive("fetch size", fetch_size)
    jdbc_options = {**(options or {}), "url": url}
    bounds_df = spark.read.format("jdbc").load(
        query=f"SELECT min({partition_column}) AS lowest, max({partition_column}) AS highest FROM {table}",
        **jdbc_options,
    )
    lower_bound, upper_bound = (int(bound or 0) for bound in bounds_df.first())
    return spark.read.format("jdbc").load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=max_connections,
        fetchsize=fetch_size,
        **jdbc_options,
    )


def append_rows(
    df: DataFrame,
    url: str,
    table: str,
    max_connections: int = POOL_DEFAULTS["max_size"],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Insert rows by column name in batches, with one transaction per connection.

    Unlike `DatabaseTable.append`, this writes duplicates if a task is retried after it has committed.
    """
    require_positive("chunk size", chunk_size)
    writer = replace_nan_with_null(df).write.format("jdbc").options(**(options or {}))
    writer.save(
        mode="append",
        url=url,
        dbtable=table,
        numPartitions=max_connections,
        batchsize=chunk_size,
    )
