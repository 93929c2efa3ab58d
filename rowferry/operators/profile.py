"""Profile a table with single-pass sketches to plan its read ranges and schema before copying it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from rowferry.errors import require_positive
from rowferry.operators.columns import column
from rowferry.operators.sizing import coalesce_to_cores

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_DISTINCT_SKETCH_BITS = 14
# A KLL quantile sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def scan_bounds(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return integer bounds that split a table into nearly equal ranges, as `bound_no` and an inclusive `upper_key`.

    Bounds are quantiles, so gaps in the keys do not matter. Unlike `percentile_approx`, which works in doubles,
    the sketch preserves the key's full 64-bit precision.
    """
    require_positive("the number of ranges", num_ranges)
    probabilities = lit([i / num_ranges for i in range(1, num_ranges + 1)])
    quantiles = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint(key, _QUANTILE_SKETCH_SIZE), probabilities
    )
    upper_bounds = coalesce_to_cores(df).agg(
        when(count(key) > 0, quantiles).alias("ends")
    )
    split_points = upper_bounds.select(
        posexplode(F.slice("ends", 1, num_ranges - 1)).alias("index", "upper_key")
    )
    return split_points.select((col("index") + 1).alias("bound_no"), "upper_key")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact `row_count`, `null_count` and string `max_length`, and approximate `distinct_values`."""

    def profile_field(field: StructField) -> Column:
        value = column(field.name)
        max_length = (
            F.max(length(value))
            if isinstance(field.dataType, StringType)
            else lit(None).cast("int")
        )
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            max_length.alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    profiles = array(*map(profile_field, df.schema))
    return (
        coalesce_to_cores(df).agg(profiles.alias("profiles")).select(inline("profiles"))
    )
