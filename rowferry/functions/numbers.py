"""Numeric expressions whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    isnan,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)


def nan_to_null(value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return when(~isnan(value), value)


def sum_ignoring_nan(value: Column | str) -> Column:
    """Sum a column, ignoring nulls and NaN. Return 0 if there are no valid values."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def sum_money(amount: Column | str) -> Column:
    """Sum a column and round to cents, ignoring nulls and NaN. Return null if there are no valid values.

    Whole cents add up exactly in a double, so they are summed separately from fractional cents. A naive sum over
    billions of rows would accumulate more floating-point error than the one-cent precision of control total checks.
    """
    cents = nan_to_null(amount) * 100
    whole_cents = rint(cents)
    return F.round(
        (F.sum(whole_cents) + F.sum(nanvl(cents - whole_cents, lit(0.0)))) / 100, 2
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers using exact arithmetic, rounding half away from zero. The divisor must be positive."""
    abs_quotient = integer_divide(
        F.abs(dividend.cast("decimal(30,0)")) * 2 + divisor, lit(divisor) * 2
    )
    return when(dividend < 0, -abs_quotient).otherwise(abs_quotient)


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch, regardless of the session time zone."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("bigint")
