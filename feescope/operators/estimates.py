"""Single-pass approximate aggregates with known error bounds, using bounded-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from feescope.functions.errors import residual
from feescope.operators.audit import QUARTILES, REGION
from feescope.operators.catalog import RECENT_PERIODS
from feescope.operators.ordering import with_row_number
from feescope.operators.preparation import clean_target, fill_categoricals
from feescope.schema import COST, SERVICE, select_required

# At this size, a KLL sketch has a normalized rank error below 0.025% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384

# 2 ** 14 HyperLogLog registers give distinct counts a standard error below 1%.
_REGISTER_BITS = 14

# Pre-merge each group's per-task sketches into this many buckets, so no single task merges them all.
_NUM_SKETCH_BUCKETS = 1024


def _sketch_bucket() -> Column:
    return (spark_partition_id() % _NUM_SKETCH_BUCKETS).alias("lot")


def _build_partial_sketches(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute the count, sum and quantile sketch per group and bucket."""
    sketch = kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch")
    buckets = df.select(*group_cols, _sketch_bucket(), value.alias("value")).groupBy(
        *group_cols, "lot"
    )
    return buckets.agg(count("*").alias("n"), F.sum("value").alias("total"), sketch)


def _estimate_quantiles(quantiles: Mapping[str, float]) -> list[Column]:
    """Estimate all quantiles from the same merged sketch, so that they are monotonic."""
    merged = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return [
        kll_sketch_get_quantile_double(merged, lit(p)).alias(name)
        for name, p in quantiles.items()
    ]


def residual_quartiles(scored: DataFrame, group_col: str = REGION) -> DataFrame:
    """Compute each group's exact count and mean residual, and its approximate residual quartiles."""
    grouped = _build_partial_sketches(scored, [group_col], residual()).groupBy(
        group_col
    )
    mean = (F.sum("total") / F.sum("n")).alias("mean_residual")
    return grouped.agg(
        F.sum("n").alias("n_quotes"), mean, *_estimate_quantiles(QUARTILES)
    )


def cost_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate cost quantiles by quarter and source region; null keys mark rollup totals."""
    keys = ("period", "source_region")
    clean = clean_target(
        select_required(quotes, (*keys, "total_cost_raw"), "quotes")
    ).dropna(subset="period")
    grouped = _build_partial_sketches(fill_categoricals(clean), keys, col(COST)).rollup(
        *keys
    )
    return grouped.agg(
        F.sum("n").alias("n_quotes"),
        *_estimate_quantiles({"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    )


def trailing_coverage(quotes: DataFrame, n_periods: int = RECENT_PERIODS) -> DataFrame:
    """Estimate distinct services, firms and corridors over the ``n_periods`` ending at each period.

    Quotes are sketched once per period, and only the sketches are merged into rolling windows.
    """
    sketch_inputs = {
        # JSON includes field names, so services that differ only in which field is null stay distinct.
        "approx_services": to_json(struct(*SERVICE)),
        # HLL sketches ignore empty strings; the prefix ensures they are counted.
        "approx_firms": concat(lit(":"), "firm"),
        "approx_corridors": concat(lit(":"), "corridor"),
    }
    period_sketches = (
        select_required(quotes, ("period", *SERVICE), "quotes")
        .dropna(subset="period")
        .select("*", _sketch_bucket())
        .groupBy("period", "lot")
        .agg(
            count("*").alias("n"),
            *(
                hll_sketch_agg(value, _REGISTER_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .groupBy("period")
        .agg(
            F.sum("n").alias("n"),
            *(hll_union_agg(name).alias(name) for name in sketch_inputs),
        )
    )
    position = col("position")
    return (
        with_row_number(period_sketches, [], ["period"], "position")
        .withColumn("window_end", explode(sequence(position, position + n_periods - 1)))
        .groupBy("window_end")
        .agg(
            F.max(when(position == col("window_end"), col("period"))).alias("period"),
            F.min("period").alias("first_period"),
            F.sum("n").alias("n_quotes"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .dropna(subset="period")
        .drop("window_end")
    )
