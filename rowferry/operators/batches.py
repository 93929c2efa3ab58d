"""Split an ordered table into fixed-size batches."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from rowferry.errors import require_positive
from rowferry.functions.numbers import integer_divide
from rowferry.operators.ordering import (
    sum_measure,
    with_preceding_aggregates,
    with_running_totals,
)
from rowferry.operators.sizing import explode_range


def batch_number(position: Column, size: int) -> Column:
    """Return the 1-based batch number for a 1-based row position."""
    require_positive("batch size", size)
    return integer_divide(position - 1, size) + 1


def with_batch_no(
    rows: DataFrame, key: str, size: int, name: str = "batch_no"
) -> DataFrame:
    """Add a batch number column, with `size` rows per batch, ordered by a unique integer key.

    For any other ordering, apply `batch_number` to the positions returned by `number_rows`.
    """
    numbered_df = with_running_totals(rows, key, {name: lit(1)})
    return numbered_df.withColumn(name, batch_number(col(name), size))


def batches_with_copies(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Batch a table in which rows with the same integer key are exact duplicates.

    Returns each distinct row once per batch it appears in, with `batch_no` and its count in that batch as `copies`.
    Duplicates are aggregated before any shuffle, so the cost of a heavily duplicated row scales with the number of
    batches it spans.
    """
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    offsets_df = with_preceding_aggregates(
        counts_df, key, {"_before": sum_measure(col("copies"))}
    )
    start = col("_before")
    end = col("_before") + col("copies")
    batch_no = col("batch_no")
    batched_df = explode_range(
        offsets_df, "batch_no", batch_number(start + 1, size), batch_number(end, size)
    )
    copies_in_batch = least(end, batch_no * size) - greatest(
        start, (batch_no - 1) * size
    )
    return batched_df.withColumn("copies", copies_in_batch).drop("_before")


def map_batches(
    rows: DataFrame,
    key: str,
    size: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each whole batch, sorted by key, and return the output with `batch_no` as the first column.

    `schema` is the output schema of `func`. Batches run in parallel, and each task holds one in memory at a time.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_cols = rows.columns
    output_schema = to_arrow_schema(schema)

    def process_batch(deduped: pa.Table) -> pa.Table:
        order = np.argsort(deduped[key].to_numpy())
        batch = deduped.select(input_cols).take(
            np.repeat(order, deduped["copies"].to_numpy()[order])
        )
        result = func(batch).select(output_schema.names).cast(output_schema)
        return result.add_column(
            0, "batch_no", pa.repeat(deduped["batch_no"][0], result.num_rows)
        )

    batches = batches_with_copies(rows, key, size).groupBy("batch_no")
    return batches.applyInArrow(
        process_batch, StructType([StructField("batch_no", LongType()), *schema])
    )


def wrap_pandas_function(
    func: Callable[[pd.DataFrame], pd.DataFrame],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap a pandas function for `map_batches`, using nullable integer dtypes to avoid precision loss."""

    def wrapper(batch: pa.Table) -> pa.Table:
        pdf = batch.to_pandas(
            types_mapper={pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}.get
        )
        return pa.Table.from_pandas(func(pdf), preserve_index=False)

    return wrapper
