"""Speed filters, sort keys and display labels for services."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from feescope.schema import SERVICE, UNKNOWN

SPEED_CHOICES = ("any", "same_day", "one_hour")

# Delivery speed labels matched by each filter, as they appear in quotes.
ONE_HOUR_LABEL = "Less than one hour"
FAST_LABELS = ("Less than one hour", "Within minutes", "Real time")
SAME_DAY_LABELS = ("Less than one hour", "Within minutes", "Same day", "Real time")


def fits_speed(label: Column, choice: Column) -> Column:
    """Check whether a speed label satisfies the sender's choice. A null label matches only ``any``."""
    is_match = (
        when(choice == "any", True)
        .when(choice == "same_day", label.isin(*SAME_DAY_LABELS))
        .when(choice == "one_hour", label.contains(ONE_HOUR_LABEL))
    )
    return coalesce(is_match, lit(False))


def is_fast(label: Column) -> Column:
    """Check whether a speed label mentions delivery within an hour. Broader than the ``one_hour`` filter."""
    return coalesce(label.rlike("|".join(FAST_LABELS)), lit(False))


def price_sort_key(cost_pct: Column) -> Column:
    """Build a sort key that orders by ascending cost, breaking ties by service key with nulls last."""
    tie_breakers = (expr for name in SERVICE for expr in (isnull(name), col(name)))
    return struct(cost_pct, *tie_breakers)


def service_label(service: Column, with_speed: bool) -> Column:
    """Format a struct of catalog columns as a label, e.g. ``Acme — cash → phone wallet (same day)``."""

    def format_field(field: str) -> Column:
        return lower(coalesce(service[field], lit(UNKNOWN)))

    parts = [service["firm"], lit(" — "), format_field("payment_instrument")]
    parts += [lit(" → "), format_field("pickup_method")]
    if with_speed:
        parts += [lit(" ("), format_field("speed_actual"), lit(")")]
    return concat(*parts)
