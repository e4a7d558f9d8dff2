"""Explain predicted prices with exact Shapley values over five groups of model inputs."""

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from feescope.functions.arrays import double_array
from feescope.functions.quotes import DEFAULT_AMOUNT_USD, log_send_amount
from feescope.models.ensemble import TreeEnsemble
from feescope.operators.encoding import LEVEL_KEY, unpivot_categoricals
from feescope.schema import CATEGORICALS, NUMERICS, PREDICTION, SERVICE

FACTORS = {
    "amount": ("log_send_usd",),
    "competition": ("corridor_firm_count",),
    "firm_type": ("firm_type",),
    "channel": (
        "payment_instrument",
        "sending_location",
        "speed_actual",
        "pickup_method",
    ),
    "geography": (
        "source_region",
        "destination_region",
        "source_income",
        "destination_income",
    ),
}


def typical_quote(prepared: DataFrame) -> dict[str, float | str | None]:
    """Return the mean of each numeric input and the mode of each categorical."""
    means = prepared.agg(
        *(coalesce(avg(name), lit(0.0)).alias(name) for name in NUMERICS)
    )
    mode_expr = min_by("category_level", struct(-col("count"), "category_level"))
    modes = (
        unpivot_categoricals(prepared)
        .groupBy(*LEVEL_KEY)
        .count()
        .groupBy("input_column")
        .agg(mode_expr)
    )
    return means.first().asDict() | dict.fromkeys(CATEGORICALS) | dict(modes.collect())


def explain_prices(
    catalog: DataFrame,
    model: TreeEnsemble,
    baseline: dict[str, float | str | None],
    amount: float = DEFAULT_AMOUNT_USD,
) -> DataFrame:
    """Decompose the price difference between each service and the ``baseline`` quote by factor.

    Each service is scored for all 32 factor coalitions, with absent factors set to baseline values.
    A factor's Shapley value is its marginal contribution averaged over all factor permutations,
    so ``base_pct`` and the five Shapley values sum to ``pred_cost_pct``.
    """
    n_coalitions = 2 ** len(FACTORS)
    coalition, price = col("mix"), col(PREDICTION)
    inputs = {
        name: when(getbit(coalition, lit(bit)) == 1, col(name)).otherwise(
            lit(baseline[name])
        )
        for bit, names in enumerate(FACTORS.values())
        for name in names
    }
    coalitions = (
        catalog.withColumn("log_send_usd", log_send_amount(lit(amount)))
        .withColumn("mix", explode(sequence(lit(0), lit(n_coalitions - 1))))
        .withColumns({f"own_{name}": col(name) for name in SERVICE} | inputs)
    )
    return (
        model.predict(coalitions)
        .groupBy(*(col(f"own_{name}").alias(name) for name in SERVICE))
        .agg(
            lit(float(amount)).alias("amount_usd"),
            F.max(when(coalition == n_coalitions - 1, price)).alias("pred_cost_pct"),
            F.max(when(coalition == 0, price)).alias("base_pct"),
            *(
                _shapley_value(bit).alias(f"{factor}_pp")
                for bit, factor in enumerate(FACTORS)
            ),
        )
    )


def _shapley_value(bit: int) -> Column:
    """Return the Shapley value of the factor at ``bit``, as an aggregate over a service's coalitions."""
    n = len(FACTORS)

    def signed_weight(coalition: int) -> int:
        """Count permutations where adding the factor forms this coalition (+) or extends it (-)."""
        is_member = coalition >> bit & 1
        n_preceding = coalition.bit_count() - is_member
        return (
            (1 if is_member else -1)
            * factorial(n_preceding)
            * factorial(n - 1 - n_preceding)
        )

    weights = double_array(map(signed_weight, range(2**n)))
    return F.sum(weights[col("mix")] * col(PREDICTION)) / factorial(n)
