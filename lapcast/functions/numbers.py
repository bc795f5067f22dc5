"""Numeric helpers with the null handling and rounding rules shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    lit,
    size,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = _to_column(value)
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return when(F.abs(value) < float("inf"), value)


def ms_to_seconds(milliseconds: Column | str) -> Column:
    """Convert milliseconds to fractional seconds."""
    return _to_column(milliseconds) / 1000.0


def square(value: Column | str) -> Column:
    """Return the square of the value."""
    value = _to_column(value)
    return value * value


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(array_sum(non_null), size(non_null))


def zero_below(value: Column | str, tolerance: float) -> Column:
    """Zero out values with magnitude below ``tolerance`` to remove floating-point noise."""
    value = _to_column(value)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def to_decimal(value: Column | str) -> Column:
    """Cast seconds to decimal so that sums and means don't depend on row order.

    The last digits of a sum of doubles change with partitioning, which is enough to reorder
    results that are ranked by it.
    """
    return _to_column(value).cast("decimal(32,15)")


def decimal_mean(value: Column | str) -> Column:
    """Return the aggregate mean of the ``to_decimal`` values as a double."""
    return avg(to_decimal(value)).cast("double")
