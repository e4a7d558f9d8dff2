"""Small array literals used as lookup tables in column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, lit


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal with one JVM call instead of one per element."""
    elements = ", ".join(f"double('{float(value)!r}')" for value in values)
    return expr(f"cast(array({elements}) AS array<double>)")


def position_in(values: Iterable[str], value: Column) -> Column:
    """Return the 1-based position of ``value`` in ``values``, or 0 if it is not found."""
    return array_position(lit(list(values)).cast("array<string>"), value).cast("int")
