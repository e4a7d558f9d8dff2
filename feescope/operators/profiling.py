"""Data profiling of the raw quote table, before any cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from feescope.schema import ROUTE, SERVICE, select_required
from feescope.workspace import materialize

_PROFILE_COLUMNS = (
    *ROUTE,
    "firm_type",
    "payment_instrument",
    "pickup_method",
    "speed_actual",
    "send_amount_raw",
)

# Catalog attributes that can differ between quotes for the same service.
_VERSION_COLUMNS = (
    "speed_actual",
    "firm_type",
    "source_name",
    "source_region",
    "source_income",
    "destination_name",
    "destination_region",
    "destination_income",
)


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count, computed in a single pass."""

    def build_column_stats(name: str) -> Column:
        quoted_name = "`" + name.replace("`", "``") + "`"
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(quoted_name).alias("n_filled"),
        )

    column_stats = df.agg(array(*map(build_column_stats, df.columns)).alias("columns"))
    return column_stats.select(inline("columns")).withColumn(
        "dropped", col("n_filled") == 0
    )


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` without its all-null columns, and the ``count_non_nulls`` result used to find them."""
    column_stats = materialize(count_non_nulls(df))
    empty_columns = [
        row.column_name for row in column_stats.filter("dropped").collect()
    ]
    return df.drop(*empty_columns), column_stats


def corridor_first_values(quotes: DataFrame) -> DataFrame:
    """Return each column's first non-null value per corridor. A row may combine several quotes."""
    quotes = select_required(
        quotes, ("quote_id", "corridor", *_PROFILE_COLUMNS), "quotes"
    )
    first_non_nulls = [
        min_by(name, when(isnotnull(name), col("quote_id"))).alias(name)
        for name in _PROFILE_COLUMNS
    ]
    by_corridor = quotes.dropna(subset="corridor").groupBy("corridor")
    return by_corridor.agg(count("*").alias("n_quotes"), *first_non_nulls)


def conflicting_service_quotes(quotes: DataFrame) -> DataFrame:
    """Find services with conflicting attributes within a quarter, and the quote the catalog keeps."""
    group_keys = (*SERVICE, "period")
    versions = (
        select_required(quotes, ("quote_id", *group_keys, *_VERSION_COLUMNS), "quotes")
        .dropna(subset="period")
        .groupBy(*group_keys, *_VERSION_COLUMNS)
        .agg(count("*").alias("n"), F.min("quote_id").alias("first_id"))
    )
    return (
        versions.groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_quotes"),
            count("*").alias("n_versions"),
            F.min("first_id").alias("kept_quote_id"),
            min_by("speed_actual", "first_id").alias("kept_speed"),
        )
        .filter(col("n_versions") > 1)
    )
