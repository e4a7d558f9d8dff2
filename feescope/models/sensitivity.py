"""Sensitivity of a least-squares audit's regional premiums to data preparation and split settings."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, lit, posexplode

from feescope.functions.quotes import holdout_bucket
from feescope.models.features import FeatureSpace
from feescope.models.linear import Moments, prediction_by
from feescope.operators.audit import REGION
from feescope.operators.preparation import prepare_quotes
from feescope.operators.quantiles import describe
from feescope.schema import COST, MODEL_INPUTS
from feescope.workspace import store


def audit_sensitivity(
    quotes: DataFrame,
    min_volumes: Sequence[int],
    held_out_pcts: Sequence[int],
    seeds: Sequence[int],
) -> DataFrame:
    """Summarize holdout residuals by region and parameter combination, and count runs with a premium."""
    runs = (
        _held_out_residuals(
            quotes, min_quotes, sorted(set(held_out_pcts)), sorted(set(seeds))
        )
        for min_quotes in sorted(set(min_volumes))
    )
    keys = ["min_quotes", "test_pct", "seed", REGION, "n_train"]
    audits = describe(
        store(reduce(DataFrame.union, runs), "residuals"),
        keys,
        {"median_residual": 0.5},
    )
    # Each region has one row per run.
    region_window = Window.partitionBy(REGION)
    return audits.select(
        *keys,
        col("n").alias("n_test"),
        col("mean").alias("mean_residual"),
        "median_residual",
        count("*").over(region_window).alias("n_runs"),
        count_if(F.round("mean", 6) > 0).over(region_window).alias("n_runs_above"),
    )


def _held_out_residuals(
    quotes: DataFrame, min_quotes: int, pcts: list[int], seeds: list[int]
) -> DataFrame:
    """Fit all splits in a single pass and return their holdout residuals.

    For each seed, ``tier`` is the number of holdout percentages that put the quote in the training set.
    """
    prepared = store(
        prepare_quotes(quotes, min_quotes).select("quote_id", *MODEL_INPUTS, COST),
        "prepared",
    )
    buckets = array(*(holdout_bucket(col("quote_id"), seed) for seed in seeds))
    bucketed = prepared.select("*", posexplode(buckets).alias("draw", "lot"))
    bucketed = bucketed.withColumn(
        "tier", sum((col("lot") >= pct).cast("int") for pct in pcts)
    )
    run_offset = col("draw") * len(pcts)
    features = FeatureSpace.learn(prepared)
    moments = Moments.of(
        bucketed.filter("tier > 0"), features, run_offset + col("tier") - 1
    )
    models = [
        moments.fit(
            range(seed_index * len(pcts) + pct_index, (seed_index + 1) * len(pcts))
        )
        for seed_index, pct_index in product(range(len(seeds)), range(len(pcts)))
    ]
    run_index = run_offset + col("share")
    return (
        bucketed.select("*", posexplode(lit(pcts)).alias("share", "test_pct"))
        .withColumn(
            "n_train",
            get(lit([model.n_rows for model in models]), run_index).cast("long"),
        )
        .filter((col("lot") < col("test_pct")) & (col("n_train") > 0))
        .select(
            lit(min_quotes).alias("min_quotes"),
            "test_pct",
            get(lit(seeds), "draw").alias("seed"),
            REGION,
            "n_train",
            (col(COST) - prediction_by(models, run_index)).alias("value"),
        )
    )
