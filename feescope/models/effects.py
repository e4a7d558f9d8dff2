"""Cost effects of firms, firm types and channels, controlling for corridor and service attributes."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from feescope.functions.services import is_fast
from feescope.models.features import FeatureSpace
from feescope.models.linear import Moments
from feescope.models.products import (
    DistributedProducts,
    Products,
    as_matrix,
    kept_cells,
    smallest_solution,
)
from feescope.operators.joins import join_lookup
from feescope.schema import COST, NUMERICS
from feescope.workspace import materialize, create_small_dataframe


def _aggregate_costs(prepared: DataFrame, *keys: str) -> DataFrame:
    """Aggregate quotes to a count and total cost per key, the sufficient statistics for the fits."""
    return materialize(
        prepared.groupBy(*keys).agg(count("*").alias("n"), F.sum(COST).alias("cost"))
    )


def firm_type_premium(prepared: DataFrame) -> DataFrame:
    """Estimate each firm type's OLS effect relative to the first, controlling for corridor and instrument.

    Corridor fixed effects are absorbed by demeaning within corridors (Frisch and Waugh, 1933), so the
    system has one unknown per firm type and instrument, regardless of the number of corridors.
    """
    totals = _aggregate_costs(prepared, "corridor", "firm_type", "payment_instrument")
    types = sorted(totals.groupBy("firm_type").agg(F.sum("n"), F.sum("cost")).collect())
    instruments = (
        totals.groupBy("payment_instrument").agg(F.sum("n"), F.sum("cost")).collect()
    )
    for column, levels, start in (
        ("firm_type", types, 0),
        ("payment_instrument", instruments, len(types)),
    ):
        terms = [(level[0], term) for term, level in enumerate(levels, start)]
        term_lookup = create_small_dataframe(
            prepared.sparkSession, terms, f"{column} string, {column}_term int"
        )
        totals = join_lookup(totals, term_lookup, [column], spread_by=["corridor"])

    counts = np.array([n for _, n, _ in types + instruments], float)
    centred = _within_corridor_products(totals, cost_term=len(counts))
    effects = smallest_solution(
        lambda x: centred.times(x)[:-1], centred.column(len(counts))[:-1], counts
    )
    return create_small_dataframe(
        prepared.sparkSession,
        [
            (name, n, cost / n, effects[i] - effects[0])
            for i, (name, n, cost) in enumerate(types)
        ],
        "firm_type string, n_quotes long, mean_cost_pct double, premium_pp double",
    )


def _within_corridor_products(
    totals: DataFrame, cost_term: int
) -> Products | DistributedProducts:
    """Compute the cross-product matrix of the indicators and cost, demeaned within each corridor."""
    terms = (
        ("firm_type_term", "n"),
        ("payment_instrument_term", "n"),
        (lit(cost_term), "cost"),
    )
    entries = (
        struct(*term).cast("struct<second: int, total: double>") for term in terms
    )
    totals = totals.select("*", inline(array(*entries)))
    raw = totals.withColumn(
        "first", explode(array("firm_type_term", "payment_instrument_term"))
    )

    sums = totals.groupBy("corridor", "second").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    sums = materialize(sums)
    sizes = sums.filter(col("second") == cost_term).select(
        "corridor", col("n").alias("size")
    )
    means = join_lookup(sums, sizes, ["corridor"], spread_by=["second"]).select(
        "corridor",
        col("second").alias("first"),
        (col("total") / col("size")).alias("mean"),
    )
    between = join_lookup(sums, means, ["corridor"], spread_by=["second"])
    keys = ("first", "second")
    combined = raw.select(*keys, "total").union(
        between.select(*keys, -col("mean") * col("total"))
    )
    within = (
        combined.filter(col("first") <= col("second"))
        .groupBy(*keys)
        .agg(F.sum("total").alias("total"))
    )
    return as_matrix(cost_term + 1, kept_cells(within, n_unknowns=cost_term))


def cost_speed_drivers(prepared: DataFrame) -> DataFrame:
    """Estimate each feature's OLS effects on cost and fast-transfer probability, in percentage points.

    Both models are fitted in a single pass. The speed labels are excluded from the features.
    """
    all_features = FeatureSpace.learn(prepared)
    features = replace(
        all_features, indicators={**all_features.indicators, "speed_actual": []}
    )
    fast_pct = 100 * is_fast(col("speed_actual")).cast("double")
    moments = Moments.of(prepared, features, targets=(COST, fast_pct.alias("fast_pct")))
    cost_model, speed_model = (moments.fit(target=target) for target in range(2))
    counts = moments.products().diagonal()[: len(features.names)].round().astype(int)
    counts[: len(NUMERICS)] = cost_model.n_rows
    effects = zip(
        features.names, counts, cost_model.slopes, speed_model.slopes, strict=True
    )
    return create_small_dataframe(
        prepared.sparkSession,
        list(effects) if cost_model.n_rows else [],
        "feature_name string, n_quotes long, cost_effect_pp double, fast_effect_pp double",
    ).withColumn(
        "cheaper_is_faster",
        F.round("cost_effect_pp", 6) * F.round("fast_effect_pp", 6) < 0,
    )


def firm_price_effects(prepared: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate each firm's corridor-adjusted cost by backfitting firm and corridor fixed effects.

    Iterations run over firm-corridor aggregates, not individual quotes. ``join_lookup`` checkpoints
    each set of effects, so the query plan does not grow between iterations.
    """
    totals = _aggregate_costs(prepared.dropna(subset="firm"), "firm", "corridor")
    mean_cost = totals.agg(F.sum("cost") / F.sum("n")).first()[0]
    residual_sum = col("cost") - col("n") * (lit(mean_cost) + col("effect"))

    def estimate_effects(
        key: str, other_effects: DataFrame, other_key: str
    ) -> DataFrame:
        joined = join_lookup(totals, other_effects, [other_key], spread_by=[key])
        return joined.groupBy(key).agg(
            (F.sum(residual_sum) / F.sum("n")).alias("effect")
        )

    firms = totals.groupBy("firm").agg(
        F.sum("n").alias("n_quotes"),
        count("*").alias("n_corridors"),
        (F.sum("cost") / F.sum("n")).alias("mean_cost_pct"),
    )
    effects = firms.select("firm", lit(0.0).alias("effect"))
    for _ in range(n_iterations):
        effects = estimate_effects(
            "firm", estimate_effects("corridor", effects, "firm"), "corridor"
        )
    adjusted_cost = (lit(mean_cost) + col("effect")).alias("adjusted_cost_pct")
    return firms.join(effects.select("firm", adjusted_cost), "firm")
