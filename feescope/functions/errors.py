"""Aggregate expressions for prediction error metrics. Null residuals are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from feescope.schema import COST, PREDICTION


def residual(prediction_col: str = PREDICTION) -> Column:
    """Return actual minus predicted cost, which is positive when a sender pays more than predicted."""
    return col(COST) - col(prediction_col)


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    return avg(F.abs(error))


def has_variance(value: Column) -> Column:
    """Check whether a group has at least two distinct values. A computed variance is rarely exactly 0."""
    return F.min(value) < F.max(value)


def r_squared(error: Column, actual: Column) -> Column:
    """Return the coefficient of determination, or null if ``actual`` has no variance."""
    return when(
        has_variance(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )
