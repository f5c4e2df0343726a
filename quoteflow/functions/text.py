"""Display formats for prices, changes and volumes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions.numbers import as_column

# Large numbers are multiplied in nine-digit chunks by at most 2**29, so the carry never exceeds nine digits.
_DOUBLINGS = 29


def format_currency(value: Column | str) -> Column:
    """Format as ``$1234.50``, with two decimal places and no thousands separators."""
    return F.concat(F.lit("$"), _format_two_decimals(as_column(value)))


def percent(value: Column | str, signed: bool = False) -> Column:
    """Format as ``1.50%``, or ``+1.50%`` if ``signed``."""
    return F.concat(
        _format_two_decimals(as_column(value), "+" if signed else ""), F.lit("%")
    )


def format_thousands(value: Column | str) -> Column:
    """Format with thousands separators, e.g. ``1,234,567``."""
    return F.format_number(value, 0)


def _format_two_decimals(value: Column, positive_sign: str = "") -> Column:
    """Format the exact binary value to two decimal places, rounding half to even like C's ``%.2f``.

    The JVM prints at most 17 digits of a double, so the integer and fractional parts are formatted separately.
    """
    magnitude = F.abs(value)
    pattern = F.lit("0.00")
    fraction = F.call_function("format_number", magnitude % 1, pattern).cast(
        "decimal(3, 2)"
    )
    digits = (
        F.when(
            magnitude < 2.0**63, (magnitude.cast("bigint") + fraction).cast("string")
        )
        .when(F.isnan(magnitude), "nan")
        .when(magnitude == math.inf, "inf")
        .otherwise(F.concat(_format_large_double(magnitude), F.lit(".00")))
    )
    # Read the sign from the string form, because numeric comparison cannot distinguish -0.0 from 0.0.
    return F.concat(
        F.when(value.cast("string").startswith("-"), "-").otherwise(positive_sign),
        digits,
    )


def _format_large_double(magnitude: Column) -> Column:
    """Return the exact digits of a finite double beyond the ``bigint`` range by long multiplication of its mantissa."""
    exponent = F.floor(F.log2(magnitude)).cast("int") - 54

    def multiply_by_power_of_two(digits: Column, remaining_exponent: Column) -> Column:
        factor = F.pow(F.lit(2), F.least(remaining_exponent, F.lit(_DOUBLINGS))).cast(
            "bigint"
        )

        def multiply_chunk(acc: Column, chunk: Column) -> Column:
            # The first nine digits of the accumulator hold the carry.
            product = chunk.cast("bigint") * factor + acc.substr(1, 9).cast("bigint")
            return F.format_string("%018d%s", product, F.substr(acc, F.lit(10)))

        return F.aggregate(
            F.reverse(F.regexp_extract_all(digits, F.lit(".{9}"), 0)),
            F.lit("0" * 9),
            multiply_chunk,
        )

    mantissa = F.format_string(
        "%018d", (magnitude / F.pow(F.lit(2), exponent)).cast("bigint")
    )
    digits = F.aggregate(
        F.sequence(exponent, F.lit(1), F.lit(-_DOUBLINGS)),
        mantissa,
        multiply_by_power_of_two,
    )
    return F.regexp_replace(digits, "^0+", "")
