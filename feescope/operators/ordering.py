"""Order-dependent operations on groups that may be too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from feescope.operators.joins import join_lookup
from feescope.workspace import (
    materialize,
    max_splits,
    materialize_with_size,
    rows_per_task,
)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the row with the maximum ``order_by`` for each key, using map-side partial aggregation."""
    value_columns = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), order_by).alias("_row")
    )
    return max_rows.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def latest_then_lowest_id_order(recency_column: str, id_column: str) -> Column:
    """Build a sort key for ``get_max_row_per_key`` that prefers the latest row, then the lowest id.

    Bitwise NOT reverses the id order without overflow.
    """
    return struct(recency_column, bitwise_not(id_column))


def running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``preceding``, the cumulative weight of earlier rows in the group, and ``group_total``.

    A plain window sends a whole group to one task, so it is used only when the row count is small.
    Larger inputs are range-partitioned evenly and summed within each partition, so only the partition
    totals need to be combined. ``order_by`` must be unique within a group.
    """
    spark = df.sparkSession
    weighted = materialize_with_size(df.withColumn("_weight", weight))
    n_partitions = min(
        math.ceil(weighted.n_rows / rows_per_task(spark)), max_splits(spark)
    )
    if n_partitions <= 1:
        return _with_offsets_and_totals(weighted.frame, group_keys, order_by)

    # Materialize so that the aggregation and the join below see the same partition boundaries.
    partitioned = materialize(
        weighted.frame.repartitionByRange(
            n_partitions, *group_keys, *order_by
        ).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*group_keys, "_slice"]
    partition_weights = partitioned.groupBy(*partition_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = _with_offsets_and_totals(partition_weights, group_keys, ["_slice"])
    return (
        join_lookup(
            partitioned, offsets, partition_keys, spread_by=None, nulls_match=True
        )
        .withColumn(
            "preceding",
            col("preceding") + _preceding_weight_sum(partition_keys, order_by),
        )
        .drop("_weight")
    )


def with_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but safe for any group size."""
    totals = running_totals(df, group_keys, order_by, lit(1))
    return totals.select(*df.columns, (col("preceding") + 1).alias(output_column))


def with_run_number(
    df: DataFrame, group_keys: Sequence[str], order_by: str, value_column: str
) -> DataFrame:
    """Add ``run``, which starts at 1 and increments when ``value_column`` changes in ``order_by`` order.

    Intended for groups that are small by construction, such as those with one row per quarter.
    """
    window = Window.partitionBy(*group_keys).orderBy(order_by)
    has_changed = ~col(value_column).eqNullSafe(lag(value_column).over(window))
    return df.withColumn("run", has_changed.cast("int")).withColumn(
        "run", F.sum("run").over(window)
    )


def _preceding_weight_sum(
    group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(window) - col("_weight")


def _with_offsets_and_totals(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    group_total = F.sum("_weight").over(Window.partitionBy(*group_keys))
    totals = {
        "preceding": _preceding_weight_sum(group_keys, order_by),
        "group_total": group_total,
    }
    return df.withColumns(totals).drop("_weight")
