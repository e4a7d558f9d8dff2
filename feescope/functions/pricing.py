"""Fees, payouts and price classifications derived from a percentage cost."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from feescope.functions.numbers import round_half_even, two_decimals

# The international transfer cost target and the high-cost threshold.
TARGET_COST_PCT = 3.0
HIGH_COST_PCT = 8.0

# A price above this multiple of the fair price is overpriced.
OVERPRICED_RATIO = 1.25


def fee(cost_pct: Column, amount: Column) -> Column:
    return cost_pct / 100 * amount


def payout(cost_pct: Column, amount: Column) -> Column:
    return amount - fee(cost_pct, amount)


def meets_target(cost_pct: Column) -> Column:
    return cost_pct <= TARGET_COST_PCT


def target_gap(cost_pct: Column) -> Column:
    """Return the percentage points above the target, or null if the target is met."""
    return when(~meets_target(cost_pct), cost_pct - TARGET_COST_PCT)


def is_high_cost(cost_pct: Column) -> Column:
    return cost_pct >= HIGH_COST_PCT


def price_band(rank: Column, cost_pct: Column) -> Column:
    """Return ``best`` for rank 1 regardless of price, otherwise ``low``, ``high`` or ``mid``."""
    return (
        when(rank == 1, "best")
        .when(meets_target(cost_pct), "low")
        .when(is_high_cost(cost_pct), "high")
        .otherwise("mid")
    )


def is_overpriced(
    actual_pct: Column, fair_pct: Column, ratio: float = OVERPRICED_RATIO
) -> Column:
    """Flag overpricing, rounding both prices to two decimals so the flag matches the displayed values."""
    return round_half_even(actual_pct, 2) > round_half_even(fair_pct, 2) * ratio


def format_percent(cost_pct: Column) -> Column:
    return concat(two_decimals(cost_pct), lit("%"))


def format_dollars(amount: Column) -> Column:
    return concat(lit("$"), two_decimals(amount))
