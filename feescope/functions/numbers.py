"""Numeric parsing, rounding and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, rint, when

# Spark's cast alone would also accept "7d", "3f", "0x1p3", "nan" and "inf".
_DECIMAL_NOTATION = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double. Return null for any other input."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NOTATION) & (F.abs(value) < math.inf), value)


def is_number_between(text: Column, low: float, high: float) -> Column:
    """Check whether ``parse_number`` would return a value in ``[low, high]``. Null input returns null."""
    return text.rlike(_DECIMAL_NOTATION) & text.try_cast("double").between(low, high)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double, round to the nearest integer with ties to even, and scale back.

    This matches NumPy. ``round`` and ``bround`` use the decimal representation instead: both
    round 1.015 to 1.02, although the underlying double is below the midpoint.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def two_decimals(value: Column) -> Column:
    """Format with two decimal places and no thousands separator. Adding zero converts -0.0 to 0.0."""
    return when(
        value.isNotNull(), format_string("%.2f", round_half_even(value, 2) + 0.0)
    )
