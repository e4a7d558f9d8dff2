"""Helpers for passing input columns through an operator and binding values within an expression."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, sequence, transform, when


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add ``working_columns`` and alias the columns of ``df`` to internal names to avoid collisions."""
    passthrough_columns = (
        col("`" + name.replace("`", "``") + "`").alias(f"_carried_{i}")
        for i, name in enumerate(df.columns)
    )
    return df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in working_columns.items()),
    )


def restore_with_results(
    stashed_df: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo ``stash_columns`` and add ``results``, replacing any original columns with the same name."""
    columns = {
        name.lower() if name.lower() in results else name: col(f"_carried_{i}")
        for i, name in enumerate(original_df.columns)
    }
    return stashed_df.select(
        *(value.alias(name) for name, value in (columns | results).items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: body(x))[0]


def sequence_up_to(n: Column) -> Column:
    """Return the integers 1 to ``n``, or an empty array if ``n`` < 1, where ``sequence`` would count down."""
    return when(n >= 1, sequence(lit(1), n)).otherwise(array().cast("array<int>"))
