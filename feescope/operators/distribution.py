"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` buffers a group's values in a single task's memory. This module reduces each
group to a frequency table of distinct values with counts and ranks, so a quantile becomes a regular
aggregate over those rows::

    build_frequency_table(quotes, ["region"], F.col("cost")).groupBy("region").agg(quantile(0.5), mean())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from feescope.operators.ordering import running_totals


def build_frequency_table(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and non-null ``value``, with ``n``, ``preceding`` and ``group_total``."""
    counts = df.select(*group_cols, value.alias("value")).groupBy(*group_cols, "value")
    # Filter on the count so that predicate pushdown does not evaluate the value expression twice.
    counts = counts.agg(F.count("value").alias("n")).filter(col("n") > 0)
    return running_totals(counts, group_cols, ["value"], col("n"))


def count(condition: Column | None = None) -> Column:
    """Count all values, or only those that satisfy ``condition``."""
    n = col("n") if condition is None else when(condition, col("n"))
    return coalesce(F.sum(n), lit(0))


def mean() -> Column:
    return F.sum(col("value") * col("n")) / F.sum("n")


def sample_std() -> Column:
    """Return the sample standard deviation, or null for a single observation."""
    sum_sq_dev = (
        F.sum(col("value") * col("value") * col("n")) - count() * mean() * mean()
    )
    return sqrt(try_divide(greatest(sum_sq_dev, lit(0.0)), F.sum("n") - 1))


def quantile(p: float) -> Column:
    """Return the value at zero-based position p * (n - 1), using linear interpolation."""
    position = p * (col("group_total") - 1)
    lower = F.max(when(col("preceding") <= floor(position), col("value")))
    upper = F.max(when(col("preceding") <= ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
