"""Numeric column expression helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full ``bigint`` range."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent_change(start: Column | str, end: Column | str) -> Column:
    """Compute the percentage change from the positive price ``start`` to ``end``."""
    return 100 * (as_column(end) / as_column(start) - 1)


def log_return(start: Column | str, end: Column | str) -> Column:
    """Compute the log return ``ln(end / start)`` for positive prices."""
    return F.log(as_column(end) / as_column(start))


def pearson_corr(left: Column | str, right: Column | str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns.

    The result is null if either column is constant, whereas the built-in ``corr`` would fail the job in ANSI mode.
    """
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return clamp(F.try_divide(F.covar_pop(left, right), stddev_product), -1.0, 1.0)


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls, or null if empty. Even sizes average the two middle values."""
    sorted_values = F.sort_array(values)
    size = F.array_size(values)
    low = F.get(sorted_values, F.shiftright(size - 1, 1))
    high = F.get(sorted_values, F.shiftright(size, 1))
    return low / 2 + high / 2


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
